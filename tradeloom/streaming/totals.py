"""Streaming jobs that maintain aggregate tables without dropping late data."""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from tradeloom.functions.timestamps import BATCH_SECONDS, batch_end
from tradeloom.operators.live_trades import (
    DAILY_KEY,
    daily_totals,
    parse_daily_volume_fields,
    last_trades,
    minute_totals,
)
from tradeloom.operators.messages import drop_empty_messages, message_vectors
from tradeloom.operators.offsets import (
    OFFSET_BITMAP_SCHEMA,
    build_offset_bitmaps,
    summarize_offset_progress,
)
from tradeloom.operators.statistics import STATS_SCHEMA, cumulative_stats, feature_stats
from tradeloom.operators.tokens import (
    PANE_SECONDS,
    WINDOW_SECONDS,
    sliding_counts,
    token_counts,
)
from tradeloom.sources.versions import UpsertTable, VersionedTable
from tradeloom.streaming.job import Schedule, StreamJob
from tradeloom.workspace import cached


class AggregateJob(StreamJob):
    """A streaming aggregation whose changed rows are upserted into a table after each micro-batch.

    Spark aggregates map-side before updating state, so a hot key shuffles only one row per task.
    """

    keys: ClassVar[Sequence[str]]
    schema: ClassVar[str]

    @abstractmethod
    def aggregate(self, messages: DataFrame) -> DataFrame:
        """Aggregate messages into one row per key."""

    def writers(
        self, stream: DataFrame, schedule: Schedule
    ) -> dict[str, DataStreamWriter]:
        """Build an update-mode writer that upserts the changed aggregates."""
        writer = self.aggregate(stream).writeStream.outputMode("update")
        return {"totals": writer.foreachBatch(self._totals.upsert)}

    def totals(self) -> DataFrame:
        """Return the current aggregates."""
        return self._totals.read()

    @property
    def _totals(self) -> UpsertTable:
        return UpsertTable(self._table("totals", self.schema), self.keys)


class TopicCounts(AggregateJob):
    """Counts non-empty messages per topic and overall."""

    keys = ("topic",)
    schema = "topic string, topic_count bigint"

    def aggregate(self, messages: DataFrame) -> DataFrame:
        """Count non-empty messages per topic."""
        return (
            drop_empty_messages(messages)
            .groupBy("topic")
            .agg(count("*").alias("topic_count"))
        )

    def totals(self) -> DataFrame:
        """Return each topic's count and the ``total_count`` across all topics."""
        counts = super().totals()
        return counts.withColumn(
            "total_count", counts.agg(F.sum("topic_count")).scalar()
        )


class LastTrades(AggregateJob):
    """Tracks each instrument's latest trade by trade time, regardless of arrival order."""

    keys = ("exchange", "symbol")
    schema = (
        "exchange string, symbol string, message_id bigint, trade_time timestamp, "
        "price double, legs bigint"
    )

    def aggregate(self, messages: DataFrame) -> DataFrame:
        """Return the latest trade and leg count for each instrument."""
        return last_trades(messages)


class MinuteTotals(AggregateJob):
    """Aggregates legs and volume by exchange and trade minute; late legs update their window."""

    keys = ("window_start", "exchange")
    schema = "window_start timestamp, exchange string, legs bigint, volume bigint, late_legs bigint"

    def aggregate(self, messages: DataFrame) -> DataFrame:
        """Aggregate without a watermark; state grows by one small row per exchange and minute."""
        return minute_totals(messages)


@dataclass(frozen=True)
class FeatureBaseline(AggregateJob):
    """Tracks each feature's moments per arrival batch, used to derive cumulative statistics."""

    keys = ("batch_end", "feature")
    schema = f"batch_end timestamp, {STATS_SCHEMA}"

    batch_seconds: int = BATCH_SECONDS

    def aggregate(self, messages: DataFrame) -> DataFrame:
        """Compute per-batch feature statistics."""
        batch_end_col = batch_end(col("arrival_time"), self.batch_seconds)
        return feature_stats(
            message_vectors(messages).withColumn("batch_end", batch_end_col),
            "batch_end",
        )

    def running(self) -> DataFrame:
        """Return the cumulative ``n``, ``mean`` and ``variance`` per batch and feature."""
        return cumulative_stats(self.totals(), "batch_end")


class AppendOnlyAggregateJob(StreamJob):
    """Appends partial aggregates for each micro-batch, to be merged on read.

    This suits high-cardinality keys that rarely repeat: there is no streaming state to grow,
    and therefore no watermark that could drop late rows.
    """

    columns: ClassVar[Sequence[str]]
    schema: ClassVar[str]

    @abstractmethod
    def summarise(self, messages: DataFrame) -> DataFrame:
        """Compute the partial aggregates for one micro-batch."""

    def writers(
        self, stream: DataFrame, schedule: Schedule
    ) -> dict[str, DataStreamWriter]:
        """Build a writer that adds one revision to the ``ledger`` table per micro-batch."""

        def write_batch(messages: DataFrame, batch_id: int) -> None:
            self._table("ledger", self.schema).write(self.summarise(messages), batch_id)

        # A micro-batch is already planned when foreachBatch receives it, so prune columns here.
        return {
            "ledger": stream.select(*self.columns).writeStream.foreachBatch(write_batch)
        }

    def _entries(self) -> DataFrame:
        return self._table("ledger", self.schema).read_all()


@dataclass(frozen=True)
class TokenCounts(AppendOnlyAggregateJob):
    """Counts tokens per arrival batch and over sliding windows of batches."""

    columns = ("arrival_time", "value")
    schema = "batch_end timestamp, token string, occurrences bigint"

    batch_seconds: int = PANE_SECONDS

    def summarise(self, messages: DataFrame) -> DataFrame:
        """Count tokens for each full or partial arrival batch in this micro-batch."""
        return token_counts(messages, self.batch_seconds)

    def per_batch(self) -> DataFrame:
        """Return total ``occurrences`` per ``batch_end`` and ``token``."""
        grouped = self._entries().groupBy("batch_end", "token")
        return grouped.agg(F.sum("occurrences").alias("occurrences"))

    def sliding(self, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
        """Return token ``occurrences`` over windows of ``window_seconds``, sliding by one batch."""
        return sliding_counts(self._entries(), window_seconds, self.batch_seconds)


class ReadProgress(AppendOnlyAggregateJob):
    """Tracks read progress and missing offsets for each topic partition."""

    columns = ("topic", "partition_no", "offset_no", "arrival_time")
    schema = OFFSET_BITMAP_SCHEMA

    def summarise(self, messages: DataFrame) -> DataFrame:
        """Build bitmaps of the offsets in this micro-batch."""
        return build_offset_bitmaps(messages)

    def partitions(self) -> DataFrame:
        """Return offset progress, with one row per topic and partition."""
        return summarize_offset_progress(self._entries())


class DailyTotals(StreamJob):
    """Backfills daily legs and volume per instrument from the archive, then adds streamed legs."""

    schema = "trade_date date, exchange string, symbol string, legs bigint, volume bigint, origin string"

    def backfill(self, legs: DataFrame) -> Self:
        """Initialize the table from archived legs, unless it already has a revision."""
        if not self._totals.log.revisions():
            self._totals.upsert(
                daily_totals(legs).withColumn("origin", lit("archive")), 0
            )
        return self

    def writers(
        self, stream: DataFrame, schedule: Schedule
    ) -> dict[str, DataStreamWriter]:
        """Build a stateless query that uses the totals table instead of Spark's state store."""
        volumes = parse_daily_volume_fields(stream).select(*DAILY_KEY, "volume")
        return {"totals": volumes.writeStream.foreachBatch(self._merge)}

    def totals(self) -> DataFrame:
        """Return the daily totals, where ``origin`` is ``archive``, ``stream`` or ``both``."""
        return self._totals.read().select(*DAILY_KEY, "legs", "volume", "origin")

    @property
    def _totals(self) -> UpsertTable:
        changelog = VersionedTable(
            self.spark, self._path("totals"), self.schema, ["trade_date"]
        )
        return UpsertTable(changelog, DAILY_KEY)

    def _merge(self, legs: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to the totals preceding its revision, reading only affected dates."""
        revision = batch_id + 1
        trade_date = col("trade_date")
        with cached(daily_totals(legs)) as batch_totals:
            (affected_dates,) = batch_totals.agg(collect_set(trade_date)).first()
            stored_df = self._totals.read(before=revision).filter(
                trade_date.isin(affected_dates)
            )
            old_df = stored_df.select(
                *DAILY_KEY, struct("legs", "volume", "origin").alias("old")
            )
            updated_totals = batch_totals.join(old_df, DAILY_KEY, "left").select(
                *DAILY_KEY,
                (col("legs") + coalesce("old.legs", lit(0))).alias("legs"),
                (col("volume") + coalesce("old.volume", lit(0))).alias("volume"),
                when(col("old.origin") != "stream", "both")
                .otherwise("stream")
                .alias("origin"),
            )
            self._totals.upsert(updated_totals, revision)
