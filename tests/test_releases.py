"""Tests for atomic reference table releases and exactly-once publishing of held executions."""

import time
from dataclasses import replace
from itertools import product

import pytest

from tests.support import (
    TRADE,
    assert_matches_sql,
    assert_same_rows,
    at,
    append_to_table,
    failing_write,
    delete_last_commits,
    frame,
    collect_records,
    stored,
)
from tradeloom.operators.deliveries import DeliveryLimits
from tradeloom.operators.legs import ReferenceData
from tradeloom.plans import (
    chains,
    chains_sql,
    reference,
    reference_sql,
    releases,
    releases_sql,
)
from tradeloom.schemas import CSV_HEADERS, MAX_ID_FIELDS, TABLE_SCHEMAS
from tradeloom.sources.files import round_trip_csv
from tradeloom.sources.releases import Release, ReleaseSeries
from tradeloom.sources.tables import read_table, stream_parquet
from tradeloom.sources.topics import FolderSink
from tradeloom.streaming.holding import HoldingPublisher
from tradeloom.streaming.job import Schedule
from tradeloom.workspace import frame_from_rows


def test_failed_reference_build_leaves_no_partial_output(spark, tables, tmp_path):
    for name in (*CSV_HEADERS, "quarantine"):
        with failing_write(f"{name}.parquet"):
            reference.build_reference_tables(spark, tables, f"{tmp_path}/out")
        assert list(tmp_path.iterdir()) == []
    (tmp_path / "_draft-made-up-remains" / "banks.parquet").mkdir(parents=True)
    result = reference.build_reference_tables(spark, tables, f"{tmp_path}/out")
    assert_matches_sql(result, tables, reference_sql.BUILD_REFERENCE_TABLES)


def test_positions_recover_from_any_write_failure(spark, tables, tmp_path):
    for name in (*CSV_HEADERS, "quarantine"):
        with failing_write(f"{name}.parquet"):
            chains.delivery_to_positions(spark, tables, str(tmp_path))
    result = chains.delivery_to_positions(spark, tables, str(tmp_path))
    assert_matches_sql(result, tables, chains_sql.DELIVERY_TO_POSITIONS)
    assert not Release(spark, f"{tmp_path}/reference").read()["quarantine"].isEmpty()


def test_draft_is_isolated_and_never_overwrites_concurrent_commit(spark, tmp_path):
    release = Release(spark, f"{tmp_path}/a b")
    with pytest.raises(FileExistsError), release.draft() as draft:
        draft.write({"numbers": spark.range(1)})
        assert release.read() == {}
        with release.draft() as concurrent_draft:
            concurrent_draft.write({"numbers": spark.range(2)})
    assert release.read()["numbers"].count() == 2
    assert not list(tmp_path.glob("**/_draft*"))
    next(tmp_path.glob("*/numbers.parquet/part*")).write_bytes(b"made-up torn copy")
    assert not release.exists()


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    chars = ["", *' \t\r\n",\\#\0a\x85\N{BYTE ORDER MARK}\N{LINE SEPARATOR}\U0001f4b9']
    texts = [text for parts in product(chars, repeat=3) if (text := "".join(parts))] + [
        None
    ]
    rows = [{"a": a, "b": b} for a, b in zip(texts, reversed(texts))] + [
        {"a": None, "b": None}
    ]
    result = round_trip_csv(
        frame_from_rows(spark, rows, "a string, b string"), f"{tmp_path}/csv"
    )
    assert_same_rows(collect_records(result), rows)


def test_source_release_is_atomic_and_idempotent(spark, tables, tmp_path):
    for name in ("quoted_symbols.csv", "quarantine.parquet"):
        with failing_write(name):
            releases.sources_to_reference_tables(spark, tables, str(tmp_path))
        assert list(tmp_path.iterdir()) == []
    releases.sources_to_reference_tables(spark, tables, str(tmp_path))
    files_before = set(tmp_path.glob("reference/**/part*"))
    result = releases.sources_to_reference_tables(spark, tables, str(tmp_path))
    assert files_before == set(tmp_path.glob("reference/**/part*"))
    assert_matches_sql(result, tables, releases_sql.SOURCES_TO_REFERENCE_TABLES)

    released_tables = Release(spark, f"{tmp_path}/reference").read()
    counts = {row.stage: row for row in released_tables["stage_counts"].collect()}
    quarantine_counts = dict(
        released_tables["quarantine"].groupBy("dataset").count().collect()
    )
    assert counts["clean"].read - counts["clean"].kept == quarantine_counts["raw"]
    assert counts["ccps"].read - counts["ccps"].kept == quarantine_counts["ccps"]
    assert (
        counts["refresh"].read == len(stored(tables, "symbols")) + counts["quote"].kept
    )
    assert released_tables["symbols"].columns == [*CSV_HEADERS["symbols"], "line_id"]
    assert released_tables["unparsed"].select("source").distinct().count() == 2


class Desk:
    """Publisher test harness in which each synthetic execution uses the bank with the same ID."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.sink = FolderSink(spark, f"{folder}/topics")

    def knowing(self, *bank_ids: int, **options) -> HoldingPublisher:
        table_rows = {
            "banks": [
                {"bank_id": bank_id, "swift": str(bank_id)} for bank_id in bank_ids
            ],
            "symbols": [TRADE | {"symbol_id": 0}],
            "ccps": [],
        }
        lookups = ReferenceData(
            *(frame(self.spark, name, rows) for name, rows in table_rows.items())
        )
        max_ids_df = self.spark.range(1).selectExpr(
            *(f"0D AS {name}" for name in MAX_ID_FIELDS)
        )
        folder = f"{self.folder}/job"
        return HoldingPublisher(
            self.spark, folder, lookups, max_ids_df, self.sink, **options
        )

    def executions(self, *ids: int):
        overrides = (
            {"execution_id": n, "party": str(n), "counterparty": str(n)} for n in ids
        )
        rows = [
            TRADE | row | {"trade_time": at(-(10**6) * row["execution_id"])}
            for row in overrides
        ]
        path = append_to_table(self.folder, "executions", rows)
        return stream_parquet(self.spark, path, TABLE_SCHEMAS["executions"])

    def sent(self) -> list[int]:
        """Return the sorted execution IDs of all first legs published to the topic."""
        legs = self.sink.read("trades").collect()
        assert len({leg.message_id for leg in legs}) == len(legs)
        return sorted(
            int(leg.headers["execution_id"])
            for leg in legs
            if leg.headers["leg"] == "0"
        )


def test_held_executions_are_published_once_despite_failures_and_duplicates(
    spark, tmp_path
):
    desk = Desk(spark, tmp_path)

    def get_held_ids() -> list[int]:
        return sorted(row.execution_id for row in desk.knowing().held().collect())

    with failing_write("topics/trades"):
        desk.knowing(1).publish(desk.executions(1, 2, 2, 3, 4))
    # Replaying the failed micro-batch with different bank data must not change its outcome.
    desk.knowing(2).publish(desk.executions())
    assert (desk.sent(), get_held_ids()) == ([1], [2, 3, 4])

    for failing_path in ("held.parquet", "topics/trades"):
        with failing_write(failing_path):
            desk.knowing(2).retry()
    delete_last_commits(tmp_path)
    desk.knowing(3, 5).publish(desk.executions(1, 2, 3, 5, 6))
    assert (desk.sent(), get_held_ids()) == ([1, 2, 5], [3, 4, 6])
    for _ in range(2):
        desk.knowing(1, 2, 3, 6).retry()
        assert (desk.sent(), get_held_ids()) == ([1, 2, 3, 5, 6], [4])


def test_running_publisher_loads_each_new_release(spark, tmp_path):
    desk = Desk(spark, tmp_path)
    series = ReleaseSeries(spark, f"{tmp_path}/releases", "unused")

    def publish_release(*bank_ids: int) -> None:
        with series.upcoming().draft() as draft:
            draft.add("banks", desk.knowing(*bank_ids).reference.banks)

    def load_reference(tables: str) -> tuple:
        return (
            replace(job.reference, banks=read_table(spark, tables, "banks")),
            job.maxima,
        )

    job = desk.knowing(1, releases=series, load=load_reference)
    schedule = Schedule(every_seconds=1)
    (query,) = job.start(desk.executions(1, 2, 3), schedule)
    try:
        query.processAllAvailable()
        publish_release(2, 4)
        desk.executions(1, 2, 4, 5)
        query.processAllAvailable()
        assert desk.sent() == [1, 2, 4]
        publish_release(3)
        job.caught_up(schedule)
    finally:
        query.stop()
    assert desk.sent() == [1, 2, 3, 4] and [
        row.execution_id for row in job.held().collect()
    ] == [5]


def test_delivery_is_released_only_if_changed_and_within_limits(
    spark, tables, tmp_path
):
    series = ReleaseSeries(spark, str(tmp_path), tables)
    lines_df = read_table(spark, tables, "reference_lines")
    truncated_df = lines_df.filter("dataset != 'banks' OR line_no < 5")
    for delivery_df, limit_pct, should_release in (
        (lines_df, 100, True),
        (lines_df, 100, False),
        (truncated_df, 25, False),
    ):
        audit = releases.release_delivery(
            delivery_df, series, DeliveryLimits(limit_pct, 100)
        ).collect()
        assert {row.released for row in audit} == {
            should_release
        } and series.newest() == 1
    assert [row.dataset for row in audit if not row.within_limits] == ["banks"]


def test_deduplicates_within_horizon_without_dropping_late_trades(spark, tmp_path):
    desk = Desk(spark, tmp_path)
    for ids in ((1, 1, 2), (2, 3)):
        desk.knowing(1, 2, 3, horizon_seconds=3_600).publish(desk.executions(*ids))
    assert desk.sent() == [1, 2, 3]


def test_deduplication_horizon_bounds_state_size(spark, tmp_path):
    desk, state_sizes = Desk(spark, tmp_path), []
    for start_id in range(0, 30, 10):
        job = desk.knowing(*range(30), horizon_seconds=1)
        (query,) = job.start(desk.executions(*range(start_id, start_id + 10)))
        time.sleep(3)
        query.awaitTermination()
        state_sizes.append(
            sum(state.numRowsTotal for state in query.lastProgress.stateOperators)
        )
    assert state_sizes[0] == state_sizes[-1] > 0
    assert desk.sent() == list(range(30))
