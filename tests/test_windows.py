"""Tests for token window finalization and streaming ingestion metrics, using synthetic messages."""

import logging
import time
from datetime import timedelta

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    append_to_table,
    failing_write,
    delete_last_commits,
    message,
    collect_records,
    stored,
    trade_json,
)
from tradeloom.operators.windows import Windows
from tradeloom.plans.common import read_message_stream
from tradeloom.plans.streams_sql import CLOSE_TOKEN_WINDOWS
from tradeloom.sources.topics import FolderSink, read_topic_stream
from tradeloom.streaming.job import Schedule
from tradeloom.streaming.publishing import MomentReportPublisher
from tradeloom.streaming.windowing import TokenWindows

SHORT_WINDOWS = Windows(length=20, slide=10, lateness=5)


def flat(token: str, trade_seconds: float, arrival_seconds: float) -> dict:
    timestamp = (
        at(trade_seconds).isoformat(timespec="milliseconds").replace("+00:00", "Z")
    )
    return message(0, f"{token}, {timestamp} ,,", arrival_seconds, "flat_trades")


def single_letter_counts(df) -> list[tuple]:
    """Return single-letter token counts, identifying each window by its start offset in seconds."""
    rows = (row.values() for row in collect_records(df.filter("length(token) = 1")))
    return sorted(
        ((start - at(0)) // timedelta(seconds=1), *rest) for start, _, *rest in rows
    )


def test_windows_close_exactly_once_at_deadline_across_restarts(spark, tmp_path):
    job = TokenWindows(spark, f"{tmp_path}/out", windows=SHORT_WINDOWS)

    def append_and_run(*rows: dict) -> list[tuple]:
        job.run(
            read_topic_stream(spark, append_to_table(tmp_path, "messages", list(rows)))
        )
        delete_last_commits(tmp_path)
        return single_letter_counts(job.published())

    bad_timestamp = message(1, "x,2024-03-18T00:04:01Z", 14.999999, "flat_trades")
    assert (
        append_and_run(
            flat("a", 1, 2), flat("a", 9.999, 14), flat("f", 10**9, 3), bad_timestamp
        )
        == []
    )
    with failing_write("out/counts"):
        append_and_run(flat("b", 1, 15))
    assert append_and_run(message(2, None, 24, "flat_trades")) == [(-10, "a", 2)]
    initial_files = set(tmp_path.glob("out/windows/hour*/part*"))
    expected = [(-10, "a", 2), (0, "a", 2), (0, "b", 1), (0, "c", 1)]
    assert (
        append_and_run(flat("c", 2, 3), message(3, "", 25, "flat_trades")) == expected
    )
    assert initial_files < set(tmp_path.glob("out/windows/hour*/part*"))

    assert single_letter_counts(job.newest()) == expected[1:]
    assert [row.reason for row in job.set_aside().sort("reason").collect()] == [
        *("late", "no_time", "overtaken")
    ]
    assert single_letter_counts(job.with_late().filter("late_occurrences > 0")) == [
        *((-10, "b", 0, 1), (-10, "c", 0, 1))
    ]
    with pytest.raises(ValueError, match="holds windows"):
        TokenWindows(spark, job.folder).run(read_message_stream(spark, str(tmp_path)))


def test_handles_reverse_ordered_backlog_across_micro_batches(spark, tables, tmp_path):
    rows = sorted(
        stored(tables, "messages"), key=lambda row: row["arrival_time"], reverse=True
    )
    for offset in range(0, len(rows), 200):
        log_path = append_to_table(tmp_path, "messages", rows[offset : offset + 200])
    job = TokenWindows(spark, f"{tmp_path}/out")
    job.run(read_topic_stream(spark, log_path, "flat_trades", per_trigger=1))
    assert_matches_sql(job.with_late(), tables, CLOSE_TOKEN_WINDOWS)


def test_running_job_evicts_closed_windows_from_state(spark, tmp_path):
    log_path = append_to_table(tmp_path, "messages", [])
    state_sizes = []
    job = TokenWindows(spark, f"{tmp_path}/out", windows=SHORT_WINDOWS)
    queries = job.start(read_topic_stream(spark, log_path), Schedule(every_seconds=1))
    try:
        for second in (0, 4_000, 8_000):
            append_to_table(tmp_path, "messages", [flat("a", second, second)])
            for query in queries:
                query.processAllAvailable()
            states = [
                state for p in queries[-1].recentProgress for state in p.stateOperators
            ]
            state_sizes.append(states[-1].numRowsTotal)
    finally:
        for query in queries:
            query.stop()
    assert state_sizes == [4, 4, 4]
    assert single_letter_counts(job.published()) == [
        (start, "a", 1) for start in (-10, 0, 3_990, 4_000)
    ]
    latest_df = job.newest()
    assert single_letter_counts(latest_df) == [(4_000, "a", 1)]
    assert (
        "PartitionFilters: [isnotnull(hour"
        in latest_df._jdf.queryExecution().toString()
    )


def test_arrival_windows_close_on_later_messages_or_wall_clock(spark, tmp_path):
    job = TokenWindows(
        spark, f"{tmp_path}/out", windows=Windows(20, 10, 0, by_arrival=True)
    )
    messages = [message(0, "a,b", 1, "flat_trades"), flat("a", -500, 10)]
    stream = read_topic_stream(spark, append_to_table(tmp_path, "messages", messages))
    expected = [(-10, "a", 1), (-10, "b", 1)]
    assert single_letter_counts(job.run(stream).published()) == expected
    expected += [(0, "a", 2), (0, "b", 1), (10, "a", 1)]
    assert (
        single_letter_counts(job.run(stream, Schedule(by_clock=True)).published())
        == expected
    )
    assert job.set_aside().isEmpty()


def test_ingestion_metrics_require_no_logging_or_extra_spark_jobs(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.ERROR, "tradeloom")
    session = spark.newSession()
    log_path = append_to_table(tmp_path, "messages", [])
    sink = FolderSink(session, f"{tmp_path}/topics")
    job = MomentReportPublisher(session, f"{tmp_path}/out", sink=sink, grace_batches=9)
    (query,) = job.start(
        read_topic_stream(session, log_path), Schedule(every_seconds=1)
    )
    try:
        query.processAllAvailable()
        for batch in (
            {1: trade_json(), 2: None, 11: " "},
            {3: trade_json(), 4: "junk"},
        ):
            append_to_table(
                tmp_path,
                "messages",
                [message(s, value, s) for s, value in batch.items()],
            )
            query.processAllAvailable()
        deadline = time.monotonic() + 60
        while (
            not (tmp_path / "out/intake/2.json").exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        assert (
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)) <= 3
        )
        expected = [(at(5), 4, 1, 1, 2), (at(10), 0, 0, 0, 0), (at(15), 1, 0, 1, 0)]
        assert_same_rows(collect_records(job.intake.counts()), expected)
    finally:
        query.stop()
    job.intake.wait()
    assert not session.streams._jsqm.listListeners()
