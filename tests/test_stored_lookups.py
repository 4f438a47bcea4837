"""Test that materialized lookups are broadcast based on uncompressed size, using synthetic rows."""

import pytest

from tests.support import TRADE, at, frame
from tradeloom.operators.legs import ReferenceData, look_up_executions


@pytest.mark.parametrize(("n_banks", "broadcasts"), [(10, 4), (10_000, 2)])
def test_large_lookups_are_not_broadcast_despite_small_file_size(
    spark, n_banks, broadcasts
):
    country = "Testland" * 60
    tables = {
        "banks": [
            {"bank_id": n, "swift": str(n), "country": country} for n in range(n_banks)
        ],
        "symbols": [TRADE | {"symbol_id": 0}],
        "ccps": [{"bic_code": "HOUSE"}],
    }
    reference = ReferenceData(
        *(frame(spark, name, rows) for name, rows in tables.items())
    ).stored()
    overrides = {
        "execution_id": 1,
        "trade_time": at(0),
        "party": "1",
        "counterparty": "2",
    }
    enriched_df = look_up_executions(
        frame(spark, "executions", [TRADE | overrides]), reference
    )
    plan = enriched_df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") == broadcasts
    (row,) = enriched_df.collect()
    assert (row.party_row, row.counterparty_row, row.party_country) == (1, 2, country)
