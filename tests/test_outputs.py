"""Tests for job output files and rerun behaviour."""

import csv
import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, expr, raise_error

from tests.support import (
    assert_same_rows,
    at,
    append_to_table,
    frame,
    message,
    collect_records,
    stored,
    trade_json,
)
from tradeloom.operators import inference
from tradeloom.plans import (
    archive,
    clustering,
    crawl,
    executions,
    messages,
    reference,
    streams,
    symbols,
)
from tradeloom.schemas import (
    BANK_FIELDS,
    CSV_HEADERS,
    MAX_ID_FIELDS,
    WEIGHT_FIELDS,
    WIRE_FIELDS,
)
from tradeloom.session import session_settings
from tradeloom.sources import files, topics
from tradeloom.sources.versions import UpsertTable, VersionedTable
from tradeloom.streaming.archiving import TradeArchive
from tradeloom.streaming.intake import TokenFileWriter
from tradeloom.streaming.publishing import run_trade_stream


def parts(folder: Path) -> list[Path]:
    return sorted(folder.rglob("part-*"))


def read_csv_rows(folder: Path) -> list[list[str]]:
    lines_per_file = (
        part.read_text().splitlines(keepends=True) for part in parts(folder)
    )
    return [row for lines in lines_per_file for row in csv.reader(lines)]


def test_archive_is_partitioned_and_preserves_all_messages(spark, tables, tmp_path):
    archived = collect_records(streams.archive_trades(spark, tables, str(tmp_path)))
    rejects = collect_records(TradeArchive(spark, str(tmp_path)).rejects())
    input_rows = [
        m for m in stored(tables, "messages") if m["topic"] == "trades" and m["value"]
    ]
    output_id_counts = Counter(row["message_id"] for row in archived + rejects)
    assert output_id_counts == Counter(row["message_id"] for row in input_rows)
    reasons = {row["reason"] for row in rejects}
    assert reasons == {"malformed", "not_object", "missing_field", "bad_weight"}
    assert (tmp_path / "archive" / "trade_date=2024-03-18").is_dir()


def test_only_listed_topics_are_routed(spark, tables, tmp_path):
    streams.route_by_topic(spark, tables, str(tmp_path), topics=" ttrades , kmstats,")
    assert {p.name for p in tmp_path.glob("topics/topic=*")} == {
        "topic=ttrades",
        "topic=kmstats",
    }


def test_written_tokens_match_token_counts(spark, tables, tmp_path):
    counts = streams.stream_token_counts(spark, tables, str(tmp_path))
    line_counts = (
        TokenFileWriter(spark, str(tmp_path)).lines().groupBy("batch_end").count()
    )
    assert_same_rows(
        collect_records(line_counts),
        collect_records(counts.groupBy("batch_end").sum("occurrences")),
    )


def test_vector_output_respects_files_per_batch(spark, tmp_path):
    append_to_table(
        tmp_path, "messages", [message(i, trade_json(), i % 10) for i in range(200)]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        streams.write_vector_batches(
            spark, str(tmp_path), f"{tmp_path}/out", files_per_batch=3
        )
    file_counts = Counter(part.parent for part in parts(tmp_path / "out" / "vectors"))
    assert len(file_counts) == 2 and 1 < max(file_counts.values()) <= 3


def test_legs_are_published_as_unkeyed_json_with_wire_fields(spark, tables, tmp_path):
    executions.publish_trade_legs(spark, tables, str(tmp_path), topic="legs")
    for record in topics.FolderSink(spark, f"{tmp_path}/topics").read("legs").collect():
        trade = json.loads(record.value)
        assert record.message_key is None and list(trade) == list(WIRE_FIELDS)
        assert all(isinstance(trade[name], str) for name in WEIGHT_FIELDS)
        assert all(isinstance(trade[name], float) for name in MAX_ID_FIELDS)


def test_trade_stream_rejects_missing_locations(spark):
    with pytest.raises(ValueError, match="topics, reports"):
        run_trade_stream(
            spark, source="log", topics=" , ", reports="", folder="f", dictionary=None
        )


def test_messages_are_written_with_inferred_schema(spark, tmp_path):
    payloads = [
        '{"n": 1, "N": 1.5, "mixed": 1, "a.b": {"x": [1], "VOID": {}}, "twice": "a", "twice": 2}',
        '{"n": 2, "N": 2, "mixed": "x", "a.b": null, "none": null, "list": [{"y": 0.5}]}',
    ]
    append_to_table(
        tmp_path,
        "messages",
        [message(i, payload) for i, payload in enumerate(payloads)],
    )
    messages.infer_message_schema(spark, str(tmp_path), f"{tmp_path}/out")
    first, second = (
        pq.read_table(f"{tmp_path}/out/trades/revision=0").sort_by("n").to_pylist()
    )
    assert (first["N"], first["mixed"], first["twice"]) == (1.5, "1", 2)
    assert first["a.b"] == {"VOID": "{}", "x": [1]}
    assert (second["list"], second["none"]) == ([{"y": 0.5}], None)


def test_inferred_schema_keeps_all_fields_or_raises_if_too_large(spark, monkeypatch):
    fields = {f"field{i}": i for i in range(1_005)}
    messages_df = frame(spark, "messages", [message(1, json.dumps(fields))])
    assert collect_records(
        inference.apply_inferred_schema(
            messages_df, inference.infer_fields(messages_df)
        )
    ) == [fields]
    monkeypatch.setattr(inference, "MAX_SCHEMA_CHARACTERS", 1_000)
    with pytest.raises(ValueError, match="inferred schema"):
        inference.apply_inferred_schema(
            messages_df, inference.infer_fields(messages_df)
        )


def test_clean_lines_are_appended(spark, larger_tables, tmp_path, caplog):
    caplog.set_level("INFO", "tradeloom")
    for _ in range(2):
        valid_count = symbols.clean_symbol_list(
            spark, larger_tables, str(tmp_path)
        ).count()
    assert len(read_csv_rows(tmp_path / "clean_symbols.csv")) == 2 * valid_count
    assert f"lines_passed={valid_count}" in caplog.text


def test_initial_quote_load_is_idempotent(spark, tables, tmp_path):
    added_df = symbols.load_first_quotes(spark, tables, str(tmp_path)).drop("line_id")
    assert symbols.load_first_quotes(spark, tables, str(tmp_path)).isEmpty()
    assert_same_rows(
        read_csv_rows(tmp_path / "quoted_symbols.csv"),
        collect_records(added_df.fillna("")),
    )
    load_counts = VersionedTable(spark, f"{tmp_path}/load_counts")
    first, second = (
        dict(load_counts.read(revision).drop("job").collect()) for revision in (0, 1)
    )
    assert (first["added"], second["added"]) == (added_df.count(), 0)
    assert second["already_present"] == first["already_present"] + first["added"]


def test_symbol_onboarding_is_idempotent(spark, tables, tmp_path):
    added_count = symbols.onboard_raw_symbols(spark, tables, str(tmp_path)).count()
    assert (
        added_count
        and symbols.onboard_raw_symbols(spark, tables, str(tmp_path)).isEmpty()
    )
    symbols_df = VersionedTable(spark, f"{tmp_path}/symbols").read_all()
    assert symbols_df.count() == len(stored(tables, "symbols")) + added_count


def test_quote_refresh_does_not_overwrite_existing_output(spark, tables, tmp_path):
    refreshed_df = symbols.refresh_symbol_quotes(spark, tables, str(tmp_path)).drop(
        "symbol_id"
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        symbols.refresh_symbol_quotes(spark, tables, str(tmp_path))
    assert_same_rows(
        read_csv_rows(tmp_path / "refreshed_symbols.csv"),
        collect_records(refreshed_df.fillna("")),
    )


def test_reference_tables_use_csv_headers_and_never_overwrite(spark, tables, tmp_path):
    reference.build_reference_tables(spark, tables, f"{tmp_path}/new")
    for name, header in CSV_HEADERS.items():
        assert pq.read_table(f"{tmp_path}/new/{name}.parquet").column_names == [
            *header,
            "line_id",
        ]
    (tmp_path / "used" / "symbols.parquet").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        reference.build_reference_tables(spark, tables, f"{tmp_path}/used")
    assert parts(tmp_path / "used") == []


def test_symbol_upsert_is_idempotent(spark, tables, tmp_path):
    merged = collect_records(reference.upsert_symbols(spark, tables).drop("action"))
    append_to_table(
        tmp_path, "symbols", [row | {"symbol_id": i} for i, row in enumerate(merged)]
    )
    append_to_table(tmp_path, "reference_lines", stored(tables, "reference_lines"))
    rerun_df = reference.upsert_symbols(spark, str(tmp_path))
    assert {row["action"] for row in collect_records(rerun_df)} == {"kept", "unchanged"}
    assert_same_rows(collect_records(rerun_df.drop("action")), merged)


def test_bank_directory_sync_is_idempotent(spark, tables, tmp_path):
    reference.sync_bank_directory(spark, tables, f"{tmp_path}/out")
    synced = collect_records(
        VersionedTable(spark, f"{tmp_path}/out/banks").read_latest()
    )
    assert len({bank["swift"] for bank in synced}) == len(synced)
    append_to_table(
        tmp_path, "banks", [row | {"bank_id": i} for i, row in enumerate(synced)]
    )
    append_to_table(tmp_path, "reference_lines", stored(tables, "reference_lines"))
    assert reference.sync_bank_directory(spark, str(tmp_path)).isEmpty()


def test_bank_exports_are_overwritten_and_fully_quoted(spark, tables, tmp_path):
    for _ in range(2):
        banks = collect_records(
            crawl.build_bank_directory(spark, tables, str(tmp_path)).fillna("")
        )
    rows = [
        row for row in read_csv_rows(tmp_path / "banks.csv") if row != list(BANK_FIELDS)
    ]
    assert_same_rows(rows, banks)
    for part in parts(tmp_path / "banks.csv"):
        assert part.read_text().startswith('"name","country"')


def test_archive_deduplication_is_idempotent(spark, tables, tmp_path):
    first = collect_records(archive.dedupe_archive(spark, tables, str(tmp_path)))
    second = collect_records(archive.dedupe_archive(spark, tables, str(tmp_path)))
    assert_same_rows(first, second)
    quarantined = VersionedTable(spark, f"{tmp_path}/quarantine").read_latest().count()
    assert quarantined + sum(row["copies"] for row in first) == len(
        stored(tables, "trade_legs")
    )


def test_replaying_a_day_overwrites_only_its_partition(spark, tables, tmp_path):
    all_reports = collect_records(
        clustering.replay_daily_reports(spark, tables, str(tmp_path))
    )
    files_before = set(parts(tmp_path))
    rerun_df = clustering.replay_daily_reports(
        spark, tables, str(tmp_path), days=["2024-03-05"]
    )
    assert {part.parent.name for part in files_before ^ set(parts(tmp_path))} == {
        "trade_date=2024-03-05"
    }
    assert_same_rows(collect_records(rerun_df), all_reports)


def test_failed_write_preserves_previous_revision(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.write(spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        table.write(
            spark.range(3).select(
                raise_error("made-up failure").cast("int").alias("id")
            )
        )
    assert table.read_latest().count() == 3
    table.write(spark.range(5))
    assert table.read_latest().count() == 5


def test_revisions_are_marked_complete_regardless_of_session_config(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by=["part"])
    config_overrides = {
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    with session_settings(spark, config_overrides):
        table.write(spark.range(2).withColumn("part", col("id")), revision=4)
    assert table.revisions() == [4]


def test_upserts_across_snapshots(spark, tmp_path):
    schema = "key int, value string"
    table = UpsertTable(VersionedTable(spark, str(tmp_path), schema), ["key"], 2)
    expected = {}
    changes = [
        (0, {1: "a", 2: "b"}),
        (1, {2: None}),
        (2, {3: "c"}),
        (2, {3: "c"}),
        (3, {1: "d"}),
    ]
    for revision, updates in changes:
        table.upsert(spark.createDataFrame(list(updates.items()), schema), revision)
        expected |= updates
        assert_same_rows(collect_records(table.read()), expected.items())
    assert not any("revision=0" in file for file in table.read().inputFiles())


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    for name in "ba":
        (tmp_path / name).write_text("".join(f"{name}{i}\n" for i in range(1, 501)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = collect_records(
            files.read_lines(spark, str(tmp_path)).drop("file_name")
        )
    ordered_lines = [(i, f"{name}{i}") for name in "ab" for i in range(1, 501)]
    expected = [(line_id, *line) for line_id, line in enumerate(ordered_lines, start=1)]
    assert_same_rows(lines, expected)


def test_reads_pretty_printed_json_array(spark, tmp_path):
    (tmp_path / "banks.json").write_text(
        "\n" + json.dumps([{"name": "A"}, {"name": ""}], indent=4)
    )
    df = files.infer_json_table(
        spark, f"{tmp_path}/banks.json", expected=["name", "swift"]
    )
    assert_same_rows(collect_records(df), [("A", None), ("", None)])


def test_json_format_is_detected_per_file(spark, tmp_path):
    (tmp_path / "a 1.json").write_text(json.dumps([{"n": 1, "code": 7}] * 6, indent=4))
    (tmp_path / "b [1].json").write_text('{"n": 0.5, "code": "x", "more": true}\n' * 4)
    df = files.infer_json_table(spark, str(tmp_path))
    assert_same_rows(
        collect_records(df), [("7", None, 1.0)] * 6 + [("x", True, 0.5)] * 4
    )


def test_kafka_records_map_to_messages_and_back(spark):
    assert topics.kafka_options("kafka://a:1,b:2", "x, y") == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "startingOffsets": "earliest",
        "subscribe": "x,y",
    }
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    kafka_df = spark.createDataFrame([(None, b"v", "t", 1, 2, at(0))], schema)
    messages_df = topics.from_kafka_records(kafka_df)
    assert_same_rows(
        collect_records(messages_df), [(2 * 65536 + 1, "t", 1, 2, at(0), None, "v")]
    )
    output_df = topics.to_kafka_records(
        messages_df.withColumn("headers", expr("map('leg', '1')"))
    )
    assert_same_rows(collect_records(output_df), [(None, "v", [("leg", b"1")])])


def test_limits_apply_per_work_list(spark, tables):
    limits = {"currency": 3, "equity": 1}
    all_rows = collect_records(symbols.quote_work_list(spark, tables))
    expected = [row for row in all_rows if row["position"] <= limits[row["work_list"]]]
    assert len(expected) == 4
    assert_same_rows(
        collect_records(symbols.quote_work_list(spark, tables, limits)), expected
    )
