"""Compare sketch-based estimates with exact results, within each sketch's error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, format_string, lit, sqrt

from tests import brute_force as slow
from tests.support import collect_records, stored
from tradeloom.operators.scoring import BASELINE_CENTERS
from tradeloom.operators.statistics import quantile_summary
from tradeloom.operators.tokens import frequent_tokens
from tradeloom.plans import archive, messages, scoring


@pytest.fixture(params=["tables", "larger_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(values: list, estimates: dict[float, float]) -> None:
    values, tolerance = sorted(values), 0.002 * len(values) + 1
    for quantile, estimate in estimates.items():
        first = bisect_left(values, estimate) + 1
        last = bisect_right(values, estimate)
        assert (
            first <= last
            and first - tolerance <= quantile * len(values) <= last + tolerance
        )


def assert_frequent_items(rows: list[dict], counts: Counter) -> None:
    total = counts.total()
    estimates = {row["token"]: row["estimate"] for row in rows}
    assert {row["total"] for row in rows} == {total} and len(estimates) == len(rows)
    assert {token for token, count in counts.items() if count >= 0.001 * total} <= set(
        estimates
    )
    for token, estimate in estimates.items():
        assert counts[token] >= 0.0005 * total >= abs(estimate - counts[token])


def test_arrival_delays(spark, any_tables):
    delays = defaultdict(list)
    for leg in stored(any_tables, "trade_legs"):
        if leg["exchange"] is not None and leg["trade_time"]:
            delay = leg["arrival_time"] - leg["trade_time"]
            delays[leg["exchange"]].append(delay // timedelta(milliseconds=1))
    rows = archive.approx_arrival_delays(spark, any_tables).collect()
    assert len(rows) == len(delays)
    for row in rows:
        exact = delays[row.exchange]
        assert (row.n, row.min_ms, row.max_ms) == (len(exact), min(exact), max(exact))
        assert_quantiles(exact, {0.5: row.p50_ms, 0.9: row.p90_ms, 0.99: row.p99_ms})


def test_distance_thresholds(spark, any_tables):
    clusters, sq_distances = slow.assign_clusters(
        slow.matrix(slow.archived(any_tables)), BASELINE_CENTERS
    )
    rows = scoring.approx_distance_thresholds(spark, any_tables).collect()
    assert {row.cluster for row in rows} == set(clusters)
    for row in rows:
        exact = np.sqrt(sq_distances[clusters == row.cluster]).tolist()
        assert (row.n, row.max_distance) == (len(exact), max(exact))
        assert_quantiles(exact, {0.5: row.p50, 0.95: row.p95, 0.99: row.p99})


def test_quantiles_beyond_sketch_capacity(spark):
    n = 2_000_000
    quantiles = {"low": 0.01, "middle": 0.5, "high": 0.99}
    permuted_df = spark.range(n).select(
        lit(1).alias("group"), (col("id") * 7919 % n).alias("id")
    )
    row = quantile_summary(permuted_df, "group", "id", quantiles).first()
    assert (row.n, row.lowest, row.highest) == (n, 0, n - 1)
    assert_quantiles(
        range(n), {quantile: row[name] for name, quantile in quantiles.items()}
    )


def test_daily_distinct_counts(spark, any_tables):
    legs = [leg for leg in stored(any_tables, "trade_legs") if leg["trade_date"]]
    rows = archive.approx_daily_distincts(spark, any_tables).collect()
    assert sum(row.legs for row in rows) == len(legs)
    for row in rows:
        daily_legs = [leg for leg in legs if leg["trade_date"] == row.trade_date]
        exact = {
            "parties": {(leg["party"],) for leg in daily_legs},
            "instruments": {(leg["exchange"], leg["symbol"]) for leg in daily_legs},
            "bank_pairs": {
                frozenset((leg["party"], leg["counterparty"])) for leg in daily_legs
            },
            "parties_to_date": {
                (x["party"],) for x in legs if x["trade_date"] <= row.trade_date
            },
        }
        assert row.legs == len(daily_legs)
        for name, values in exact.items():
            assert row[name] == pytest.approx(
                sum(None not in v for v in values), rel=0.05, abs=2
            )


def test_frequent_tokens(spark, any_tables):
    flat_trades = [
        row for row in stored(any_tables, "messages") if row["topic"] == "flat_trades"
    ]
    values = filter(None, ((row["value"] or "").rstrip(",") for row in flat_trades))
    counts = Counter(token for value in values for token in value.split(","))
    assert_frequent_items(
        collect_records(messages.approx_frequent_tokens(spark, any_tables)), counts
    )


def test_frequent_tokens_beyond_sketch_capacity(spark):
    repeated_id = floor(sqrt(col("id") * 7919 % 300_000))
    messages_df = spark.range(300_000).select(
        format_string("u%d,r%d", "id", repeated_id).alias("value")
    )
    counts = Counter(
        token
        for row in collect_records(messages_df)
        for token in row["value"].split(",")
    )
    assert_frequent_items(collect_records(frequent_tokens(messages_df)), counts)
