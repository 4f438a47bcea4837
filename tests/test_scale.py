"""Physical plan checks for cluster scale: skew join handling, filter pushdown and column pruning."""

import re

import pytest
from pyspark.sql.functions import array, col, explode, lit, sequence, unix_seconds

from tests.support import TRADE, assert_same_rows, frame, message, trade_json
from tradeloom.operators.legs import enrich_trade_names
from tradeloom.operators.live_trades import match_new_legs, pairable_legs
from tradeloom.operators.messages import message_vectors
from tradeloom.operators.scoring import score_by_version
from tradeloom.operators.symbols import latest_quotes, refresh_quotes
from tradeloom.plans.catalog import PLANS
from tradeloom.plans.common import load_reference_data
from tradeloom.schemas import TABLE_SCHEMAS
from tradeloom.session import session_settings
from tradeloom.sources.tables import read_table
from tradeloom.workspace import materialize

# Disable broadcast joins and lower the AQE skew thresholds so that test-sized data triggers them.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}

HOT_KEY_FILTERS = {
    "messages": 'value LIKE \'%"side": "B"%\'',
    "trade_legs": "symbol = 'ODD.ZZ'",
    "executions": "symbol = 'ODD.ZZ'",
    "symbols": "symbol = 'ODD.ZZ' AND currency = 'gbP'",
    "symbol_lines": "line LIKE 'NEWA,%'",
    "vector_lines": "line LIKE '[ 0.84%'",
    "crawl_responses": "path = '/odd-index/'",
}


@pytest.fixture(scope="module")
def hot_tables(spark, tables, tmp_path_factory) -> str:
    """Write the test tables, skewing each unbounded table with thousands of copies of one row."""
    folder = tmp_path_factory.mktemp("hot")
    for name in TABLE_SCHEMAS:
        df = read_table(spark, tables, name)
        if name in HOT_KEY_FILTERS:
            new_ids = explode(sequence(lit(10**13), lit(10**13 + 20_000)))
            hot_row = df.filter(HOT_KEY_FILTERS[name]).limit(1)
            df = df.union(hot_row.withColumn(df.columns[0], new_ids))
        df.repartition(8).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def named_trades(spark, tables):
    return enrich_trade_names(
        read_table(spark, tables, "messages"), load_reference_data(spark, tables)
    )


def paired_legs(spark, tables):
    return match_new_legs(pairable_legs(read_table(spark, tables, "messages")))


def scored_by_version(spark, tables):
    vectors = message_vectors(read_table(spark, tables, "messages"))
    batched = materialize(
        vectors.withColumn("batch", unix_seconds("arrival_time")), "vectors"
    )
    batches = batched.select(col("batch").alias("in_force_after")).distinct()
    versions = batches.withColumn("centers", array(lit([0.0] * 4)))
    return score_by_version(batched, materialize(versions, "versions"))


def refreshed_symbols(spark, tables):
    quotes = latest_quotes(read_table(spark, tables, "quote_responses"))
    return refresh_quotes(read_table(spark, tables, "symbols"), quotes)


@pytest.mark.parametrize(
    ("plan", "hot_joins"),
    [
        (PLANS["unmatched_executions"], 4),
        (PLANS["prices_outside_year_range"], 1),
        (PLANS["off_hours_trades"], 1),
        (PLANS["label_vectors"], 4),
        (PLANS["quote_work_list"], 1),
        (named_trades, 4),
        (paired_legs, 1),
        (scored_by_version, 1),
        (refreshed_symbols, 1),
    ],
)
def test_skewed_partitions_are_split_when_broadcast_is_disabled(
    spark, hot_tables, plan, hot_joins
):
    with session_settings(spark, LARGE_SCALE_CONF):
        physical_plan = get_final_plan(plan(spark, hot_tables))
    assert "Broadcast" not in physical_plan
    assert physical_plan.count("skew=true") >= hot_joins


@pytest.mark.parametrize(
    "name", ["cluster_examples", "farthest_trades", "adaptive_sample"]
)
def test_rank_limit_is_applied_before_shuffle(spark, tables, name):
    plan = get_final_plan(PLANS[name](spark, tables))
    assert re.search(r"WindowGroupLimit .*shard.*Partial", plan)


@pytest.mark.parametrize(
    "name", ["batch_counts", "batch_feature_stats", "validate_trades"]
)
def test_topic_filter_is_pushed_down_and_json_is_parsed_once(spark, tables, name):
    lines = get_final_plan(PLANS[name](spark, tables)).splitlines()
    assert sum("from_json" in line for line in lines) == 1
    assert all("EqualTo(topic,trades)" in line for line in lines if "FileScan" in line)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("assign_clusters", 5),
        ("farthest_trades", 8),
        ("currency_bucket_shares", 1),
        ("reconcile_legs", 9),
        ("approx_daily_distincts", 5),
    ],
)
def test_archive_scan_prunes_unused_columns(spark, tables, name, columns):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_final_plan(PLANS[name](spark, tables))
    )
    assert {len(scan.split(",")) for scan in scans} == {columns}


def test_legs_match_across_time_bucket_boundaries(spark):
    sell_json = trade_json(
        side="S", party=TRADE["counterparty"], counterparty=TRADE["party"]
    )
    buys = range(0, 2000, 26)
    sells = range(1, 2000, 34)
    rows = [message(t, trade_json(), t) for t in buys] + [
        message(t, sell_json, t) for t in sells
    ]
    pairs = match_new_legs(pairable_legs(frame(spark, "messages", rows)))
    expected = [(buy, sell) for buy in buys for sell in sells if abs(buy - sell) <= 60]
    assert_same_rows(
        pairs.select("buy_message_id", "sell_message_id").collect(), expected
    )
