"""Jobs that publish JSON messages: trade legs from executions, and cluster reports from trades."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tradeloom.functions.timestamps import BATCH_SECONDS
from tradeloom.operators.features import drop_null_vectors
from tradeloom.operators.kmeans import CLUSTERS
from tradeloom.operators.legs import (
    ReferenceData,
    blocked_executions,
    look_up_executions,
    build_wire_legs,
)
from tradeloom.operators.messages import with_features
from tradeloom.operators.relational import deduplicate
from tradeloom.operators.reports import (
    cluster_report,
    moments_report,
    report_documents,
    report_labeller,
)
from tradeloom.schemas import REPORT_TOPIC, TABLE_SCHEMAS, TRADES_TOPIC, WIRE_FIELDS
from tradeloom.session import UNCOMPRESSED_CACHE, session_settings
from tradeloom.sources.folders import scratch_copy
from tradeloom.sources.topics import (
    TopicSink,
    open_sink,
    publish_json,
    read_topic_stream,
    parse_topic_names,
)
from tradeloom.sources.versions import VersionedTable
from tradeloom.streaming.archiving import TradeArchive, WholeMessageArchive
from tradeloom.streaming.batches import BatchedJob, BatchRun
from tradeloom.streaming.job import Schedule, StreamJob, run_concurrently
from tradeloom.streaming.monitoring import IngestionMonitor
from tradeloom.workspace import cached

BLOCKED_SCHEMA = f"{TABLE_SCHEMAS['executions']}, reasons array<string>"

_LOOKUP_SETTINGS = {
    # Stateful streaming disables AQE, but the lookup joins need it to split skewed keys.
    "spark.sql.adaptive.enabled": "true",
    **UNCOMPRESSED_CACHE,
}


@contextmanager
def sorted_out(
    executions: DataFrame,
    reference: ReferenceData,
    maxima: DataFrame,
    *,
    has_copies: bool = True,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield trade legs and blocked executions, both derived from one cached reference lookup."""
    joined_df = look_up_executions(executions, reference, has_copies=has_copies)
    # Lookup joins can leave a hot symbol in one task. Repartitioning and sorting by ID balances
    # the work of building legs and makes their order independent of the join strategy.
    sorted_df = joined_df.repartition("execution_id").sortWithinPartitions(
        "execution_id"
    )
    with session_settings(executions.sparkSession, _LOOKUP_SETTINGS), cached(
        sorted_df
    ) as cached_df:
        yield build_wire_legs(cached_df, maxima), blocked_executions(
            cached_df, executions.columns
        )


@dataclass(frozen=True)
class LegPublisher(StreamJob):
    """Publishes both legs of each execution and quarantines executions that produce no legs.

    The payload contains only wire fields; ``execution_id`` and ``leg`` are sent as headers. With
    ``at_trade_time``, historical executions are replayed using trade time as the arrival time.

    Streaming deduplication retains IDs indefinitely by default. Setting ``horizon_seconds`` bounds
    the state by expiring IDs that long after they are read; later duplicates may be republished.
    """

    reference: ReferenceData
    maxima: DataFrame
    sink: TopicSink
    topic: str = TRADES_TOPIC
    at_trade_time: bool = False
    horizon_seconds: int | None = None

    def publish(self, executions: DataFrame, schedule: Schedule = Schedule()) -> None:
        """Publish static or streaming executions. For a stream, block until ``schedule`` ends."""
        if executions.isStreaming:
            self.run(executions, schedule)
        else:
            self._deliver(executions)

    def writers(
        self, stream: DataFrame, schedule: Schedule
    ) -> dict[str, DataStreamWriter]:
        """Deduplicate executions by ID across micro-batches, then publish their legs."""
        unique_df = deduplicate(
            stream, ["execution_id"], horizon_seconds=self.horizon_seconds
        )

        def publish_batch(executions: DataFrame, number: int) -> None:
            # Each task downstream of the stateful operator reports a metric per state partition,
            # so metrics grow quadratically. Reading a materialized copy cuts that lineage.
            with scratch_copy(executions, "executions") as materialized_df:
                self._deliver(materialized_df, number)

        return {"legs": unique_df.writeStream.foreachBatch(publish_batch)}

    def set_aside(self) -> DataFrame:
        """Return the quarantined executions and the reasons they produced no legs."""
        return self._set_aside.read_all()

    @property
    def _set_aside(self) -> VersionedTable:
        return self._table("set_aside", BLOCKED_SCHEMA)

    def _send(self, legs: DataFrame, delivery: int | None) -> None:
        arrival_time = (
            col("trade_time").cast("timestamp") if self.at_trade_time else None
        )
        header_columns = [name for name in legs.columns if name not in WIRE_FIELDS]
        publish_json(
            legs, self.sink, self.topic, delivery, header_columns, arrival_time
        )

    def _deliver(self, executions: DataFrame, number: int | None = None) -> None:
        lookups = self.reference, self.maxima
        with sorted_out(executions, *lookups, has_copies=number is None) as (
            legs,
            blocked_df,
        ):
            self._send(legs, number)
            self._set_aside.write(blocked_df, number)


@dataclass(frozen=True, kw_only=True)
class MomentReportPublisher(BatchedJob):
    """Publishes the timestamp, means and variances of each batch with at least one vector.

    A late row causes its batch to be republished; the latest report for a timestamp supersedes
    earlier ones.
    """

    sink: TopicSink
    topic: str = REPORT_TOPIC

    @cached_property
    def intake(self) -> IngestionMonitor:
        """The monitor that counts this job's input messages."""
        return IngestionMonitor(self.spark, self._path("intake"), self.batch_seconds)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Parse and count messages. Invalid ones get null features instead of failing the query."""
        observed_df = self.intake.observe(with_features(stream))
        return observed_df.select("message_id", "arrival_time", "features")

    def writers(
        self, stream: DataFrame, schedule: Schedule
    ) -> dict[str, DataStreamWriter]:
        """Return the job's single writer with the ingestion monitor attached."""
        writers = super().writers(stream, schedule)
        return {name: self.intake.attach(writer) for name, writer in writers.items()}

    def caught_up(self, schedule: Schedule) -> None:
        """Finalize eligible batches and, if the job is stopping, wait for its final counts."""
        super().caught_up(schedule)
        if not schedule.every_seconds:
            self.intake.wait()

    def process(self, closed_df: DataFrame, run: BatchRun) -> None:
        """Publish reports for the closed batches."""
        reports = self._reports(drop_null_vectors(closed_df))
        publish_json(report_documents(reports), self.sink, self.topic, run.revision)

    def _reports(self, vectors: DataFrame) -> DataFrame:
        return moments_report(vectors)


@dataclass(frozen=True, kw_only=True)
class ClusterReportPublisher(MomentReportPublisher):
    """Adds a newly fitted k-means model and samples labelled from ``dictionary`` to each report."""

    dictionary: DataFrame
    k: int = CLUSTERS

    @cached_property
    def _label(self) -> Callable[[DataFrame], DataFrame]:
        return report_labeller(self.dictionary)

    def _reports(self, vectors: DataFrame) -> DataFrame:
        return self._label(cluster_report(vectors, "message_id", self.k))


def run_trade_stream(
    spark: SparkSession,
    *,
    source: str,
    topics: str,
    reports: str,
    folder: str,
    dictionary: DataFrame,
    archive: str | None = None,
    all_fields: bool = False,
    schedule: Schedule = Schedule(),
    per_trigger: int | None = None,
    max_bytes: int | None = None,
    batch_seconds: int = BATCH_SECONDS,
    grace_batches: int = 0,
) -> None:
    """Run the main pipeline: publish per-batch reports on trades from ``topics`` at ``source``.

    Reports are written to ``reports`` and checkpoints to ``folder``. If ``archive`` is set, trades
    are also archived there by separate queries, so slow clustering never blocks archiving. The
    archive stores the typed wire fields, or every field sent if ``all_fields`` is set.
    """
    required_args = {
        "source": source,
        "topics": parse_topic_names(topics),
        "reports": reports,
        "folder": folder,
    }
    if missing := [name for name, value in required_args.items() if not value]:
        raise ValueError(f"the trade stream needs: {', '.join(missing)}")
    sink = open_sink(spark, reports)
    batch_options = {"batch_seconds": batch_seconds, "grace_batches": grace_batches}
    jobs: list[StreamJob] = [
        ClusterReportPublisher(
            spark, folder, sink=sink, dictionary=dictionary, **batch_options
        )
    ]
    if archive:
        jobs.append(
            (WholeMessageArchive if all_fields else TradeArchive)(spark, archive)
        )
    run_concurrently(
        jobs, read_topic_stream(spark, source, topics, per_trigger, max_bytes), schedule
    )
