"""Ingestion monitoring for streaming jobs, using observed metrics to avoid a second pass."""

import json
import logging
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable
from threading import Event

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from tradeloom.functions.timestamps import BATCH_SECONDS, batch_end_millis
from tradeloom.operators.statistics import intake_outcome, intake_totals
from tradeloom.sources import folders

# Maximum number of (batch, outcome) pairs that Spark's frequent-items sketch can count exactly.
MAX_TALLIES = 1_000_000
LAST_EVENT_SECONDS = 60

logger = logging.getLogger(__name__)


class _MetricsListener(StreamingQueryListener):
    """Forwards metrics from one run of the named query to a callback, then unregisters itself."""

    def __init__(
        self, session: SparkSession, name: str, callback: Callable[[int, Row], None]
    ):
        self.session = session
        self.name = name
        self.record = callback
        self.run_id, self.ended = None, Event()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.name and self.run_id is None:
            self.run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId == self.run_id and self.name in progress.observedMetrics:
            self.record(progress.batchId, progress.observedMetrics[self.name])

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self.run_id:
            self.session.streams.removeListener(self)
            self.ended.set()


class IngestionMonitor:
    """Logs and saves a query's message counts by arrival batch and outcome, without a Spark job.

    Counts are saved just after each micro-batch commits and are overwritten on retry. Use them for
    monitoring only: they are lost if the process is killed between the commit and the save.
    """

    def __init__(
        self, spark: SparkSession, folder: str, batch_seconds: int = BATCH_SECONDS
    ):
        self.spark = spark
        self.folder = folder
        self.batch_seconds = batch_seconds
        self._name = f"intake-{uuid.uuid4().hex}"
        self._listener = None

    def observe(self, parsed_df: DataFrame) -> DataFrame:
        """Add count metrics to a ``with_features`` stream. The query must scan it exactly once."""
        batch_end_ms = batch_end_millis(col("arrival_time"), self.batch_seconds)
        # Observed metrics cannot be grouped, so count by key with a sketch sized to stay exact.
        counts = expr(f"approx_top_k(tally, {MAX_TALLIES}, {MAX_TALLIES})").alias(
            "tallies"
        )
        keyed_df = parsed_df.withColumn(
            "tally", concat_ws(" ", batch_end_ms, intake_outcome())
        )
        return keyed_df.observe(
            self._name, F.count("*").alias("received"), counts
        ).drop("tally")

    def attach(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Register a metrics listener for the query that this writer will start."""
        self._listener = _MetricsListener(self.spark, self._name, self._record)
        self.spark.streams.addListener(self._listener)
        return writer.queryName(self._name)

    def wait(self) -> None:
        """Wait for a terminated query's final counts to be saved, logging a warning on timeout."""
        if self._listener and not self._listener.ended.wait(LAST_EVENT_SECONDS):
            logger.warning("the last intake counts in %s may be missing", self.folder)

    def counts(self) -> DataFrame:
        """Return received, empty, rejected and accepted counts, including batches with no input."""
        schema = "batch bigint, outcome string, count bigint"
        saved_df = folders.read_output(self.spark, self.folder, schema, "json").dropna()
        counts = saved_df.withColumn("arrival_time", timestamp_millis(col("batch") - 1))
        return intake_totals(counts, counts, self.batch_seconds)

    def _record(self, batch_id: int, metrics: Row) -> None:
        counts_by_batch, lines = defaultdict(Counter), []
        for entry in metrics["tallies"]:
            (batch, outcome), count = entry["item"].split(), entry["count"]
            counts_by_batch[int(batch)][outcome] = count
            lines.append(
                json.dumps({"batch": int(batch), "outcome": outcome, "count": count})
            )
        if sum(map(Counter.total, counts_by_batch.values())) != metrics["received"]:
            logger.error(
                "micro-batch %d spans too many batches to count; admit less", batch_id
            )
            return
        folders.write_text(
            self.spark, f"{self.folder}/{batch_id}.json", "\n".join(lines)
        )
        for batch, outcome_counts in sorted(counts_by_batch.items()):
            log_format = "batch ending %d ms: %d messages received, %d vectors accepted"
            logger.info(
                log_format, batch, outcome_counts.total(), outcome_counts["accepted"]
            )
