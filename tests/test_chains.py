"""Integration tests for pipelines in which one job reads another's output."""

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr, raise_error

from tests import brute_force as slow
from tests.support import (
    ABSENT,
    assert_same_rows,
    at,
    append_to_table,
    connect_duckdb,
    delete_last_commits,
    frame,
    message,
    collect_records,
    stored,
    trade_json,
)
from tradeloom.plans import archive, chains, reference, scoring
from tradeloom.plans import symbols as symbol_plans
from tradeloom.plans.executions_sql import PUBLISH_TRADE_LEGS
from tradeloom.schemas import FEATURE_WEIGHTS, SYMBOL_FIELDS
from tradeloom.sources.compaction import CompactedTable
from tradeloom.sources.symbol_table import SymbolTable
from tradeloom.sources.tables import Tables, read_table
from tradeloom.sources.topics import (
    FolderSink,
    publish_json,
    read_topic_stream,
    read_topics,
)
from tradeloom.sources.versions import VersionedTable
from tradeloom.streaming.archiving import ConsolidatedArchive, TradeArchive


def symbol_line(symbol: str, name: str = "Made up") -> list[dict]:
    line = f"{symbol},{name},TST,,,USD,,,,,,"
    return [
        {
            "line_id": 1,
            "dataset": "symbols",
            "file_name": "f",
            "line_no": 2,
            "line": line,
        }
    ]


def test_row_counts_reconcile_from_delivery_to_positions(spark, tables, tmp_path):
    positions = collect_records(
        chains.delivery_to_positions(spark, tables, str(tmp_path))
    )
    delete_last_commits(tmp_path)
    assert_same_rows(
        collect_records(chains.delivery_to_positions(spark, tables, str(tmp_path))),
        positions,
    )
    counts = VersionedTable(spark, f"{tmp_path}/load_counts").read_latest().drop("job")
    counts = dict(counts.collect())
    execution_ids = {row["execution_id"] for row in stored(tables, "executions")}
    assert (
        counts["published"]
        == 2 * (len(execution_ids) - counts["executions_set_aside"])
        > 0
    )
    locations = Tables(tables, trade_legs=f"{tmp_path}/archive")
    assert scoring.assign_clusters(spark, locations).count() == counts["archived"]
    assert archive.net_positions(spark, locations).count() == len(positions)


def test_every_published_hour_is_reported_once(spark, tables, tmp_path):
    features_by_hour = defaultdict(list)
    sql = f"SELECT trade_time, price, {', '.join(FEATURE_WEIGHTS)} FROM ({PUBLISH_TRADE_LEGS})"
    for trade_time, price, *weights in connect_duckdb(tables).execute(sql).fetchall():
        batch_end = datetime.fromisoformat(f"{trade_time[:13]}:00Z") + timedelta(
            hours=1
        )
        features_by_hour[batch_end].append(
            None if price is None else list(map(float, weights))
        )
    chains.executions_to_reports(spark, tables, str(tmp_path))
    delete_last_commits(tmp_path)
    rows = collect_records(chains.executions_to_reports(spark, tables, str(tmp_path)))
    assert sorted(row["batch_end"] for row in rows) == sorted(features_by_hour)
    for row in rows:
        vectors = np.array(list(filter(None, features_by_hour[row["batch_end"]])))
        assert (row["published"], row["n"]) == (
            len(features_by_hour[row["batch_end"]]),
            len(vectors),
        )
        if len(vectors):
            assert row["means"] == pytest.approx(vectors.mean(axis=0))
            slow.assert_centers_converged(vectors, row["cluster_centers"], 5)
    reports = FolderSink(spark, f"{tmp_path}/topics").read("kmstats")
    assert reports.count() == sum(row["n"] > 0 for row in rows) < len(rows)


def test_folder_sink_assigns_sequential_offsets(spark, tmp_path):
    sink = FolderSink(spark, str(tmp_path))
    for batch_id, count in ((0, 3), (1, 0), (2, 2), (2, 2)):
        publish_json(spark.range(count).coalesce(1), sink, "numbers", batch_id)
    messages = (
        read_topics(spark, sink.log("numbers"), "numbers")
        .orderBy("offset_no")
        .collect()
    )
    assert [(row.offset_no, row.value) for row in messages] == [
        (offset, f'{{"id":{n}}}') for offset, n in enumerate([0, 1, 2, 0, 1])
    ]


def test_rejects_input_with_missing_column(spark, tables, tmp_path):
    for name, column in (("banks", "swift"), ("messages", "arrival_time")):
        read_table(spark, tables, name).drop(column).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    with pytest.raises(ValueError, match="swift"):
        read_table(spark, str(tmp_path), "banks")
    with pytest.raises(ValueError, match="arrival_time"):
        read_topic_stream(spark, f"{tmp_path}/messages.parquet")


def test_timestamp_ntz_is_read_as_utc(spark, tmp_path):
    timestamp_ntz = expr("timestamp_ntz '2024-03-18 00:04:00'")
    messages = frame(spark, "messages", [message(1, "x")]).withColumn(
        "arrival_time", timestamp_ntz
    )
    messages.write.parquet(f"{tmp_path}/messages.parquet")
    assert collect_records(read_table(spark, str(tmp_path), "messages"))[0][
        "arrival_time"
    ] == at(0)


def test_replay_is_idempotent(spark, tmp_path):
    values = [
        trade_json(currency="eur", currency_weight="0,69", party_weight=ABSENT),
        trade_json(country=7, country_weight=None),
        trade_json(price=None),
        "made-up junk",
    ]
    append_to_table(
        tmp_path, "messages", [message(i, value) for i, value in enumerate(values)]
    )
    features = [0.84083084, 0.65065065065, 0.84101115116, 0.69085082]
    for _ in range(2):
        assert_same_rows(
            collect_records(
                chains.replay_rejected_messages(spark, str(tmp_path), f"{tmp_path}/out")
            ),
            [
                (0, "replayed", ["party_weight", "currency_weight"], features),
                (1, "no_name", None, None),
                (2, "no_price", None, None),
            ],
        )
    job = TradeArchive(spark, f"{tmp_path}/out")
    assert_same_rows(
        collect_records(job.trades().select("message_id", "currency")), [(0, "eur")]
    )
    assert {row.message_id for row in job.quarantined().collect()} == {1, 2, 3}


def test_compaction_is_incremental_and_recovers_from_failure(
    spark, tables, tmp_path, monkeypatch
):
    job = ConsolidatedArchive(spark, f"{tmp_path}/out")
    n_initial = len(stored(tables, "trade_legs"))
    job.load(read_table(spark, tables, "trade_legs"))

    def ingest_messages(*message_ids: int) -> None:
        for n in message_ids:
            log_path = append_to_table(
                tmp_path, "messages", [message(n, trade_json(trade_date="2024-03-10"))]
            )
        job.run(read_topic_stream(spark, log_path, per_trigger=1))

    def read_legs():
        return read_table(spark, Tables(tables, trade_legs=job.archive), "trade_legs")

    ingest_messages(1, 2)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        original_read = CompactedTable._read
        error_expr = raise_error("made-up failure").cast("string")
        patch.setattr(
            CompactedTable,
            "_read",
            lambda *args: original_read(*args).withColumn("side", error_expr),
        )
        job.table.compact()
    assert read_legs().count() == n_initial + 2
    job.table.compact()
    (compacted_file,) = [
        file for file in read_legs().inputFiles() if "appended/revision=0" not in file
    ]
    assert "trade_date=2024-03-10" in compacted_file
    delete_last_commits(tmp_path)
    ingest_messages(3)
    assert (
        read_legs().count()
        == read_legs().select("row_id").distinct().count()
        == n_initial + 3
    )


def test_symbol_deliveries_match_standalone_loads(spark, larger_tables, tmp_path):
    rows = collect_records(
        chains.apply_symbol_deliveries(spark, larger_tables, str(tmp_path))
    )
    assert len({row["symbol_id"] for row in rows} - {None}) == len(rows)

    def select_fields(records, revisions=None) -> list:
        selected = (
            row for row in records if revisions is None or row["added_in"] in revisions
        )
        return [[row[name] for name in SYMBOL_FIELDS] for row in selected]

    def get_tables_as_of(revision: int) -> Tables:
        return Tables(larger_tables, symbols=f"{tmp_path}/symbols/revision={revision}")

    merged = collect_records(reference.upsert_symbols(spark, larger_tables))
    assert_same_rows(select_fields(rows, (0, 1)), select_fields(merged))
    n_changed = sum(row["action"] in ("inserted", "updated") for row in merged)
    assert sum(row["changed_in"] == 1 for row in rows) == n_changed
    quotes = collect_records(
        symbol_plans.load_first_quotes(spark, get_tables_as_of(1)).orderBy(
            desc("line_id")
        )
    )
    first_quotes = {(row["exchange"], row["symbol"]): row for row in quotes}
    assert_same_rows(select_fields(rows, [2]), select_fields(first_quotes.values()))
    onboarded = collect_records(
        symbol_plans.onboard_raw_symbols(spark, get_tables_as_of(2))
    )
    assert_same_rows(select_fields(rows, [3]), select_fields(onboarded))
    assert first_quotes and onboarded


def test_successive_symbol_merges_accumulate_changes(spark, tmp_path):
    table = SymbolTable(spark, str(tmp_path))
    table.start_from(
        frame(spark, "symbols", [{"symbol_id": 5, "symbol": "A", "exchange": "TST"}])
    )
    for line in (
        symbol_line("B"),
        symbol_line("C"),
        *[symbol_line("B", "Renamed")] * 2,
    ):
        table.merge_csv(frame(spark, "reference_lines", line))
    current_df = table.read().select("symbol", "name", "added_in", "changed_in")
    expected = [("A", None, 0, 0), ("B", "Renamed", 1, 3), ("C", "Made up", 2, 2)]
    assert_same_rows(collect_records(current_df), expected)
    assert (
        read_table(spark, Tables("", symbols=table.newest_path()), "symbols").count()
        == 3
    )


def test_upsert_merges_into_previous_output(spark, tmp_path):
    for symbol in "BC":
        append_to_table(
            tmp_path / symbol,
            "symbols",
            [{"symbol_id": 5, "symbol": "A", "exchange": "TST"}],
        )
        append_to_table(tmp_path / symbol, "reference_lines", symbol_line(symbol))
        merged_df = reference.upsert_symbols(
            spark, f"{tmp_path}/{symbol}", f"{tmp_path}/out"
        )
    assert sorted(row.symbol for row in merged_df.collect()) == ["A", "B", "C"]
