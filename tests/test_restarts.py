"""Test that streaming results are unaffected by input batching, stops, retries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from inspect import signature

import pytest

from tests.brute_force import message_batches
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    append_to_table,
    delete_last_commits,
    message,
    collect_records,
    stored,
    trade_json,
)
from tests.test_plans import sql_of
from tradeloom.operators.messages import with_features
from tradeloom.operators.online_kmeans import OnlineKMeans
from tradeloom.operators.reference import max_ids
from tradeloom.plans import online, streams
from tradeloom.plans.catalog import PLANS
from tradeloom.plans.common import read_banks_and_symbols, load_reference_data
from tradeloom.schemas import TABLE_SCHEMAS
from tradeloom.sources.tables import read_table, stream_parquet
from tradeloom.sources.topics import FolderSink, read_topic_stream
from tradeloom.streaming.archiving import TradeArchive
from tradeloom.streaming.intake import VectorFileWriter
from tradeloom.streaming.job import Schedule, run_concurrently
from tradeloom.streaming.models import ModelTraining
from tradeloom.streaming.publishing import LegPublisher, MomentReportPublisher

STREAMED_TABLES = ("messages", "vector_lines")
STREAM_PLANS = [
    name for name in PLANS if hasattr(streams, name) or hasattr(online, name)
]
TIMED_PLANS = [
    name for name in STREAM_PLANS if "complete" in signature(PLANS[name]).parameters
]


def run_with_interruptions(spark, plan, tables, folder):
    """Process half the stream, simulate a crash before commit, resume with the rest, then rerun."""
    input_dir = f"{folder}/tables"
    output_dir = f"{folder}/out"
    remaining_rows = {}
    for table in EDGE_CASE_ROWS:
        rows = stored(tables, table)
        if table in STREAMED_TABLES:
            rows.sort(key=lambda row: row["arrival_time"])
            rows, remaining_rows[table] = rows[: len(rows) // 2], rows[len(rows) // 2 :]
        append_to_table(input_dir, table, rows)
    partial_run_options = (
        {"complete": False} if "complete" in signature(plan).parameters else {}
    )
    plan(spark, input_dir, output_dir, **partial_run_options)
    delete_last_commits(output_dir)
    for table, rows in remaining_rows.items():
        append_to_table(input_dir, table, rows)
    plan(spark, input_dir, output_dir)
    return plan(spark, input_dir, output_dir)


@pytest.mark.parametrize("name", STREAM_PLANS)
def test_interrupted_run_equals_uninterrupted(side_by_side, tables, tmp_path, name):
    def check(spark, name):
        result = run_with_interruptions(spark, PLANS[name], tables, tmp_path / name)
        if sql := sql_of(name):
            assert_matches_sql(result, tables, sql)
        else:
            assert_same_rows(
                collect_records(result), collect_records(PLANS[name](spark, tables))
            )

    side_by_side(check)


@pytest.mark.parametrize("name", [*TIMED_PLANS, "stream_pair_legs"])
def test_reading_partitions_sequentially_gives_same_result(
    side_by_side, tables, tmp_path, name
):
    def check(spark, name):
        input_dir = f"{tmp_path}/{name}/tables"
        for table in EDGE_CASE_ROWS.keys() - STREAMED_TABLES:
            append_to_table(input_dir, table, stored(tables, table))
        for bucket in range(2):
            for table, key in zip(STREAMED_TABLES, ("partition_no", "line_id")):
                append_to_table(
                    input_dir,
                    table,
                    [r for r in stored(tables, table) if r[key] % 2 == bucket],
                )
            result = PLANS[name](spark, input_dir, f"{tmp_path}/{name}/out")
        assert_same_rows(
            collect_records(result), collect_records(PLANS[name](spark, tables))
        )

    side_by_side(check)


def test_duplicates_within_horizon_are_dropped_across_restarts(spark, tables, tmp_path):
    dedupe_plan = partial(streams.stream_drop_resent, horizon_seconds=3_600)
    result = run_with_interruptions(spark, dedupe_plan, tables, tmp_path)
    assert_matches_sql(result, tables, sql_of("stream_drop_resent"))


def test_concurrent_report_and_archive_jobs_recover_after_restart(
    spark, tables, tmp_path
):
    sink = FolderSink(spark, f"{tmp_path}/topics")
    archive = TradeArchive(spark, f"{tmp_path}/legs")
    jobs = [MomentReportPublisher(spark, f"{tmp_path}/reports", sink=sink), archive]
    rows = sorted(stored(tables, "messages"), key=lambda row: row["arrival_time"])
    for chunk, is_final in ((rows[:251], False), (rows[251:], True)):
        log_path = append_to_table(tmp_path, "messages", chunk)
        run_concurrently(
            jobs, read_topic_stream(spark, log_path, "trades"), Schedule(final=is_final)
        )
        delete_last_commits(tmp_path)
    batches = message_batches(tables).values()
    assert sink.read("kmstats").count() == len(batches)
    assert archive.trades().count() == sum(map(len, batches))


class TestBatchBorders:
    @pytest.fixture
    def feed(self, spark, tmp_path):
        """Provide a helper that appends messages at the given seconds and runs the job.

        The helper returns sorted (arrival second, batch end second) pairs for all written messages.
        """

        def run_job(seconds, schedule=Schedule(), **options):
            rows = [
                message(second, trade_json([second, 0, 0, 0]), second)
                for second in seconds
            ]
            log_path = (
                append_to_table(tmp_path, "messages", rows)
                if rows
                else f"{tmp_path}/messages.parquet"
            )
            job = VectorFileWriter(spark, f"{tmp_path}/out", **options)
            written = collect_records(
                job.run(read_topic_stream(spark, log_path), schedule).vectors()
            )
            return sorted(
                (r["features"][0], (r["batch_end"] - at(0)).seconds) for r in written
            )

        return run_job

    def test_batch_is_not_written_until_closed(self, feed):
        assert feed([1, 2]) == []
        assert feed([3, 6]) == [(1, 5), (2, 5), (3, 5)]

    def test_late_record_triggers_rewrite_of_its_batch(self, feed):
        assert feed([1, 6]) == [(1, 5)]
        assert feed([2, 11]) == [(1, 5), (2, 5), (6, 10)]

    def test_grace_period_keeps_batch_open_for_late_records(self, feed):
        assert feed([1, 6], grace_batches=1) == []
        assert feed([2, 11], grace_batches=1) == [(1, 5), (2, 5)]

    def test_final_run_flushes_open_batch_without_new_input(self, feed):
        assert feed([1]) == []
        assert feed([], Schedule(final=True)) == [(1, 5)]
        assert feed([2], Schedule(final=True)) == [(1, 5), (2, 5)]

    def test_wall_clock_closes_only_elapsed_batches(self, feed):
        assert feed([1], Schedule(by_clock=True)) == [(1, 5)]
        assert feed([10**10], Schedule(by_clock=True)) == [(1, 5)]


class CrashingTraining(ModelTraining):
    crash_in_run = 0

    def process(self, closed_batches, run):
        super().process(closed_batches, run)
        if run.revision == self.crash_in_run:
            raise RuntimeError("made-up crash after writing")


class LaterCrashingTraining(CrashingTraining):
    crash_in_run = 2


def test_out_of_order_backlog_is_committed_in_bounded_runs(spark, tmp_path):
    for second in (16, 1, 700, 7, 2, 11):
        log_path = append_to_table(
            tmp_path, "messages", [message(second, trade_json(), second)]
        )
    options = {"trainer": OnlineKMeans(dimensions=4, k=1), "bytes_per_run": 1}
    stream = with_features(read_topic_stream(spark, log_path, per_trigger=1))
    with pytest.raises(RuntimeError, match="made-up crash"):
        LaterCrashingTraining(spark, f"{tmp_path}/out", **options).run(
            stream, Schedule(final=True)
        )
    committed_files = set(tmp_path.glob("out/model/revision=[01]/*"))
    job = ModelTraining(spark, f"{tmp_path}/out", **options).run(
        stream, Schedule(final=True)
    )
    assert sorted(row.seen for row in job.history().collect()) == [0, 2, 3, 4, 5, 6]
    assert committed_files == set(tmp_path.glob("out/model/revision=[01]/*"))
    assert len(list(tmp_path.glob("out/model/revision=*"))) == 5
    assert len(list(tmp_path.glob("out/position/*"))) == 2


@pytest.mark.parametrize(
    ("first_seconds", "schedule"),
    [
        ([1, 2, 3, 6], Schedule()),
        ([1, 2], Schedule(final=True)),
        ([2], Schedule(by_clock=True)),
    ],
)
def test_crash_after_write_does_not_apply_batch_twice(
    spark, tmp_path, first_seconds, schedule
):
    def run_job(job_class, seconds, schedule):
        log_path = append_to_table(
            tmp_path, "messages", [message(s, trade_json(), s) for s in seconds]
        )
        job = job_class(
            spark, f"{tmp_path}/out", trainer=OnlineKMeans(dimensions=4, k=1)
        )
        return job.run(with_features(read_topic_stream(spark, log_path)), schedule)

    with pytest.raises(Exception, match="made-up crash"):
        run_job(CrashingTraining, first_seconds, schedule)
    remaining_seconds = sorted({1, 2, 3, 6, 7} - set(first_seconds))
    history = run_job(ModelTraining, remaining_seconds, Schedule(final=True)).history()
    assert_same_rows(
        history.select("version", "seen").collect(), [(0, 0), (1, 3), (2, 5)]
    )


def test_running_job_processes_new_files(spark, tmp_path):
    log_path = append_to_table(tmp_path, "messages", [message(1, trade_json(), 1)])
    job = VectorFileWriter(spark, f"{tmp_path}/out")
    (query,) = job.start(read_topic_stream(spark, log_path), Schedule(every_seconds=1))
    try:
        query.processAllAvailable()
        append_to_table(tmp_path, "messages", [message(2, trade_json(), 7)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert [row["batch_end"] for row in collect_records(job.vectors())] == [at(5)]


def test_running_job_flushes_last_batch_when_source_is_idle(spark, tmp_path):
    log_path = append_to_table(tmp_path, "messages", [message(1, trade_json(), 1)])
    session = spark.newSession()
    job = VectorFileWriter(session, f"{tmp_path}/out")
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            job.run, read_topic_stream(session, log_path), Schedule(every_seconds=1)
        )
        while (
            not any(tmp_path.glob("out/vectors/batch*")) and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        for query in session.streams.active:
            query.stop()
        future.result()
    assert [row["batch_end"] for row in collect_records(job.vectors())] == [at(5)]


def test_streaming_and_batch_publishing_produce_same_output(spark, tables, tmp_path):
    reference = load_reference_data(spark, tables), max_ids(
        *read_banks_and_symbols(spark, tables)
    )

    def publish_and_collect(name, executions_df):
        sink = FolderSink(spark, f"{tmp_path}/{name}/topics")
        job = LegPublisher(spark, f"{tmp_path}/{name}", *reference, sink)
        job.publish(executions_df)
        return collect_records(
            sink.read("trades").select("value", "headers")
        ), collect_records(job.set_aside())

    rows = stored(tables, "executions")
    for overlapping_rows in (rows[:300], rows[200:]):
        path = append_to_table(tmp_path, "executions", overlapping_rows)
        stream_output = publish_and_collect(
            "stream", stream_parquet(spark, path, TABLE_SCHEMAS["executions"])
        )
        delete_last_commits(tmp_path)
    legs, rejects = publish_and_collect(
        "table", read_table(spark, tables, "executions")
    )
    assert_same_rows(stream_output[0], legs)
    assert_same_rows(stream_output[1], rejects)
    assert len(legs) / 2 + len(rejects) == len({row["execution_id"] for row in rows})
