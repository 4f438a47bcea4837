"""Tests that run plans on synthetic inputs and compare against hand-calculated results."""

import json
from datetime import UTC, date, datetime

import pytest

from tests.support import (
    TRADE,
    assert_same_rows,
    at,
    append_to_table,
    message,
    collect_records,
    trade_json,
)
from tradeloom.plans.catalog import PLANS
from tradeloom.streaming.archiving import TradeArchive

A, B, C = "AAAAXX11", "BBBBXX22", "CCCCXX33"
A_WEIGHT = "0.65065065065"
B_WEIGHT = "0.66066066066"
DAY = date(2024, 3, 18)
BUY = TRADE | {"trade_date": DAY, "trade_time": at(0), "counterparty_weight": B_WEIGHT}
SELL = BUY | {"side": "S", "party": B, "counterparty": A}
SELL |= {"party_weight": B_WEIGHT, "counterparty_weight": A_WEIGHT}
MISMATCHED_SELL = SELL | {"party": C, "counterparty": C}


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(name: str, *columns: str, **tables: list[dict]) -> list[dict]:
        for table, rows in tables.items():
            append_to_table(tmp_path, table, rows)
        return collect_records(
            PLANS[name](spark, str(tmp_path)).select(*(columns or "*"))
        )

    return run_plan


def legs(*rows: dict) -> list[dict]:
    return [
        row | {"row_id": index, "arrival_time": at(index)}
        for index, row in enumerate(rows)
    ]


def test_execution_produces_two_opposite_legs(run):
    trade_time = datetime(2024, 3, 18, 23, 59, 59, 999_900, tzinfo=UTC)
    execution = TRADE | {
        "execution_id": 1,
        "trade_time": trade_time,
        "side": "S",
        "ccp": "UNKNOWN",
    }
    published = run(
        "publish_trade_legs",
        *(
            "leg",
            "party",
            "counterparty",
            "side",
            "country",
            "party_weight",
            "country_weight",
        ),
        *("trade_time", "ccp", "currency", "currency_weight", "max_bank"),
        executions=[execution, execution, execution | {"execution_id": 2, "party": C}],
        banks=[
            {"bank_id": 1, "swift": A, "country": "Ab"},
            {"bank_id": 2, "swift": A, "country": "Shadowed"},
            {"bank_id": 3, "swift": B},
        ],
        symbols=[
            {"symbol_id": 1, "symbol": "ODD.ZZ", "exchange": "TST", "currency": "jpy"}
        ],
        ccps=[],
    )
    common_values = ("2024-03-18T23:59:59.999Z", None, "JPY", "0.", 66066066066.0)
    assert_same_rows(
        published,
        [
            (0, A, B, "S", "Ab", A_WEIGHT, "0.65098", *common_values),
            (1, B, A, "B", None, B_WEIGHT, "0.00000000001", *common_values),
        ],
    )


def test_bank_directory_follows_links_and_parses_nested_cells(run):
    def make_page(seq: int, kind: str, key: str, path: str, **results: list) -> dict:
        body = json.dumps({"query": {"results": results}})
        return {
            "seq": seq,
            "kind": kind,
            "request_key": key,
            "path": path,
            "body": body,
        }

    nested = {"a": {"content": "BBBB"}, "content": "XX22"}
    header = {"td": ["No", "Bank", "City", "Branch", "Swift"]}
    pages = [
        make_page(
            1, "index", "t", "/t/", a=[{"href": "/testland/", "content": "Testland"}]
        ),
        make_page(
            2,
            "country",
            "Testland",
            "/testland/",
            a=[{"href": "/testland/2/", "content": "2"}],
        ),
        make_page(
            3,
            "banks",
            "Testland",
            "/testland/",
            tr=[header, {"td": ["1.", "One", "X", "Y", A]}],
        ),
        make_page(
            4,
            "banks",
            "Testland",
            "/testland/2/",
            tr=[{"td": ["2.", "Two", "X", "Z", nested]}],
        ),
        make_page(
            5,
            "banks",
            "Testland",
            "/unlinked/",
            tr=[{"td": ["3.", "Three", "X", "Z", C]}],
        ),
    ]
    assert_same_rows(
        run(
            "build_bank_directory",
            "name",
            "country",
            "branch",
            "swift",
            crawl_responses=pages,
        ),
        [("One", "Testland", "Y", A), ("Two", "Testland", "Z", B)],
    )


def test_validation_reports_schema_violations(run):
    invalid_json = trade_json(
        party=None, side="X", price="1", trade_date="2023-02-29", unit=None
    )
    messages = [message(1, trade_json()), message(2, invalid_json), message(3, "[]")]
    violations = {
        "party": "missing",
        "side": "option",
        "price": "type",
        "trade_date": "type",
    }
    expected = [(2, *violation) for violation in violations.items()]
    assert_same_rows(run("validate_trades", messages=messages), expected)


def test_duplicate_nested_keys_and_spoofed_sentinel_do_not_drop_messages(
    spark, run, tmp_path
):
    nested_price = '{"b": {"a": 1, "a": 2}, "volume": "inner"}'
    payload = trade_json(price=1234.5, unit="7").replace("1234.5", nested_price)
    messages = [
        message(1, payload),
        message(2, trade_json() + ',{"end_of_json_text":true}]} junk'),
    ]
    assert_same_rows(run("validate_trades", messages=messages), [(1, "price", "type")])
    types = {row["field"]: row["inferred_type"] for row in run("infer_message_schema")}
    assert (types["price"], types["volume"], types["unit"]) == (
        "struct",
        "bigint",
        "string",
    )
    archived = PLANS["archive_trades"](spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(
        collect_records(archived.select("message_id", "price", "volume")),
        [(1, None, 100)],
    )
    rejects = TradeArchive(spark, f"{tmp_path}/out").rejects()
    assert_same_rows(
        collect_records(rejects.select("message_id", "reason")), [(2, "malformed")]
    )


def test_reconciliation(run):
    vol_2, vol_3, vol_4 = ({"volume": volume} for volume in (2, 3, 4))
    rows = legs(
        BUY, SELL, SELL, BUY | vol_2, MISMATCHED_SELL | vol_2, SELL | vol_3, BUY | vol_4
    )
    rows += [BUY | vol_4 | {"party": C, "row_id": 9}]
    assert_same_rows(
        run("reconcile_legs", "first_row_id", "legs", "status", trade_legs=rows),
        [
            (0, 2, "matched"),
            (3, 2, "party_mismatch"),
            (5, 1, "single"),
            (6, 2, "irregular"),
        ],
    )


def test_net_positions_are_deduplicated_and_cumulative(run):
    later_date = date(2024, 3, 20)
    rows = legs(
        BUY, BUY, SELL, BUY | {"side": "S", "volume": 30, "trade_date": later_date}
    )
    positions = run("net_positions", trade_legs=rows)
    assert_same_rows(
        positions,
        [
            (A, "TST", "ODD.ZZ", DAY, 100, 0, 100),
            (A, "TST", "ODD.ZZ", later_date, 0, 30, 70),
            (B, "TST", "ODD.ZZ", DAY, 0, 100, -100),
        ],
    )


def test_trading_hours_use_exchange_local_time(run):
    hours = {"open_hour": "9.5", "close_hour": "16", "utc_offset": "-5.5"}
    utc_times = [(14, 59), (15, 0), (21, 29), (21, 30), (5, 29)]
    timestamps = (
        datetime(2024, 3, 18, *utc_time, tzinfo=UTC) for utc_time in utc_times
    )
    counts = run(
        "off_hours_trades",
        trade_legs=legs(*(BUY | {"trade_time": timestamp} for timestamp in timestamps)),
        exchanges=[{"exchange": "Test", "suffix": ".ZZ"} | hours],
    )
    assert_same_rows(
        counts, [("Test", DAY, 4, 1, 2, 1), ("Test", date(2024, 3, 17), 1, 0, 0, 1)]
    )


def test_leg_repair_uses_opposite_leg_parties_and_preserves_weights(run):
    rows = legs(
        BUY,
        MISMATCHED_SELL,
        MISMATCHED_SELL | {"volume": 1},
        {},
        BUY | {"party_weight": "0,6"},
    )
    assert_same_rows(
        run("repair_misnamed_legs", trade_legs=rows),
        [(1, C, C, B, A, 0), (2, C, C, None, None, None)],
    )
    usd_weight = "0.85083068"
    assert_same_rows(
        run(
            "reencode_archive", "party_weight", "counterparty_weight", "currency_weight"
        ),
        [(A_WEIGHT, B_WEIGHT, usd_weight)] * 2
        + [(B_WEIGHT, A_WEIGHT, usd_weight)] * 2
        + [(None, None, None)],
    )


def test_price_bar_moving_average_covers_fifty_calendar_days(run):
    def make_trade(days: int, price: float, volume: int = 100) -> dict:
        return BUY | {"trade_time": at(86_400 * days), "price": price, "volume": volume}

    rows = legs(
        BUY,
        SELL,
        make_trade(0, 2.5, 300),
        make_trade(0, 99, 0),
        make_trade(49, 7.5),
        make_trade(50, 2.5),
    )
    bars = run("daily_price_bars", trade_legs=rows)
    assert_same_rows(
        [list(bar.values())[2:] for bar in bars],
        [
            (DAY, 2, 2.5, 12.5, 2.5, 12.5, 400, 5.0, 12.5),
            (date(2024, 5, 6), 1, 7.5, 7.5, 7.5, 7.5, 100, 7.5, 10.0),
            (date(2024, 5, 7), 1, 2.5, 2.5, 2.5, 2.5, 100, 2.5, 5.0),
        ],
    )
