"""Publish token counts for each sliding window once, when the window closes.

The job runs two streaming queries. The first reads messages in any order, routes late ones to a
side output, and emits partial counts and clock ticks. The second aggregates open windows in Spark's
state store, then appends and evicts them on a watermark driven only by those ticks. Watermarking
the messages would silently drop late rows, and a far-future trade would close every window.
"""

import json
import time
from dataclasses import asdict, dataclass, field
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from tradeloom.functions.numbers import floor_div
from tradeloom.functions.timestamps import MICROS_PER_HOUR
from tradeloom.operators.windows import (
    SIDE_OUTPUT_FIELDS,
    RANGE_SCHEMA,
    Windows,
    missed_messages,
    explode_window_ranges,
    assign_windows,
    range_counts,
    on_time_counts,
)
from tradeloom.schemas import to_ddl
from tradeloom.sources import folders
from tradeloom.sources.bookmarks import JsonCheckpoint
from tradeloom.streaming.job import Schedule, StreamJob
from tradeloom.workspace import cached

WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, token string, occurrences bigint, hour bigint"
MIN_WATERMARK_SETTINGS = {
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}


@dataclass(frozen=True)
class _WindowFinalizer(StreamJob):
    """Aggregates partial counts per window until a clock tick in the job's folder closes it."""

    windows: Windows

    settings = MIN_WATERMARK_SETTINGS

    def writers(
        self, stream: DataFrame, schedule: Schedule
    ) -> dict[str, DataStreamWriter]:
        """Build the window writer. Map-side aggregation avoids state skew from frequent tokens."""
        deadline = self.windows.deadline(col("window"))
        ticks = self.spark.readStream.json(self._path("clock"), "window bigint")
        counts = explode_window_ranges(stream).unionByName(
            ticks, allowMissingColumns=True
        )
        # Spark uses the minimum watermark. Both inputs include the ticks, so the clock sets it.
        watermarked_counts, watermarked_ticks = (
            df.select("*", deadline).withWatermark("deadline", "0 seconds")
            for df in (counts, ticks)
        )
        closed_windows = (
            watermarked_counts.unionByName(watermarked_ticks, allowMissingColumns=True)
            .groupBy("deadline", "window", "token")
            .agg(F.sum("occurrences").alias("occurrences"))
            .filter(col("occurrences") > 0)
            .select(*self.windows.bounds(col("window")), "token", "occurrences")
            .withColumn("hour", floor_div(unix_micros("window_end"), MICROS_PER_HOUR))
        )
        return {"windows": self._append(closed_windows, "windows").partitionBy("hour")}


@dataclass(frozen=True, kw_only=True)
class TokenWindows(StreamJob):
    """Counts tokens in the comma-separated feed per sliding window.

    A window closes once a message has arrived at or after its deadline. A one-shot run closes
    windows only after processing all available data, so a backlog may be read in any order. A
    long-running job closes them after each micro-batch, delayed by ``grace_seconds`` while busy.
    A ``by_clock`` schedule also closes windows while the feed is idle; a ``final`` one closes all.
    """

    windows: Windows = Windows()
    grace_seconds: int = 0
    _turn: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    settings = MIN_WATERMARK_SETTINGS

    def writers(
        self, stream: DataFrame, schedule: Schedule
    ) -> dict[str, DataStreamWriter]:
        """Build the partial-count writer, plus the window writer for a long-running job."""
        self._bookmark.fix(windows=asdict(self.windows))
        for name in ("counts", "clock"):
            folders.create(self.spark, self._path(name))

        def process_batch(messages: DataFrame, batch_id: int) -> None:
            with self._turn:
                if not self._table("counts").has(batch_id):
                    self._take(messages, batch_id)
                latest_arrival = self._bookmark.read().get("latest")
                if schedule.every_seconds and latest_arrival is not None:
                    self._tick(latest_arrival - self.grace_seconds)

        input_df = stream.select("message_id", "arrival_time", "value")
        finalizer = (
            self._closing.writers(self._counts(), schedule)
            if schedule.every_seconds
            else {}
        )
        return {"counts": input_df.writeStream.foreachBatch(process_batch)} | finalizer

    def caught_up(self, schedule: Schedule) -> None:
        """Close every window that is due according to message arrival times or the schedule."""
        with self._turn:
            state = self._bookmark.read()
            cutoffs = [
                state.get("latest"),
                state.get("last_deadline") if schedule.final else None,
            ]
            if schedule.by_clock:
                delay_seconds = (schedule.every_seconds or 0) + self.grace_seconds
                cutoffs.append(int(time.time()) - delay_seconds)
            if valid_cutoffs := [cutoff for cutoff in cutoffs if cutoff is not None]:
                self._tick(max(valid_cutoffs))
        if not schedule.every_seconds:
            self._closing.run(self._counts())

    def published(self) -> DataFrame:
        """Return ``occurrences`` per closed window and token, counting only on-time messages."""
        return self._appended("windows", WINDOW_SCHEMA).drop("hour")

    def newest(self) -> DataFrame:
        """Return the latest published window, reading only its hour partition."""
        windows_df = self._appended("windows", WINDOW_SCHEMA)
        window_end = col("window_end")
        paths = folders.glob_paths(self.spark, self._path("windows/hour=*"))
        for hour in sorted(
            (int(path.rpartition("=")[2]) for path in paths), reverse=True
        ):
            partition_df = windows_df.filter(col("hour") == hour).drop("hour")
            (latest_end,) = partition_df.agg(unix_seconds(F.max(window_end))).first()
            if latest_end is not None:
                return partition_df.filter(
                    window_end == timestamp_seconds(lit(latest_end))
                )
        return windows_df.drop("hour")

    def set_aside(self) -> DataFrame:
        """Return messages that are late or have no timestamp; see ``assign_windows``."""
        return self._table("aside", to_ddl(SIDE_OUTPUT_FIELDS)).read(
            *self._table("counts").revisions()
        )

    def with_late(self) -> DataFrame:
        """Return ``published`` counts plus ``late_occurrences`` from each window's late data."""
        late_counts = explode_window_ranges(range_counts(self.set_aside())).select(
            *self.windows.bounds(col("window")),
            "token",
            col("occurrences").alias("late_occurrences"),
        )
        counts = (
            self.published()
            .unionByName(late_counts, allowMissingColumns=True)
            .fillna(0)
        )
        return counts.groupBy("window_start", "window_end", "token").agg(
            *(F.sum(name).alias(name) for name in ("occurrences", "late_occurrences"))
        )

    @property
    def _bookmark(self) -> JsonCheckpoint:
        return JsonCheckpoint(self.spark, self._path("position"))

    @property
    def _closing(self) -> _WindowFinalizer:
        return _WindowFinalizer(self.spark, self.folder, self.windows)

    def _counts(self) -> DataFrame:
        # No micro-batch size limit: a tick must not be processed before the counts that precede it.
        reader = self.spark.readStream.schema(RANGE_SCHEMA)
        return reader.parquet(self._path("counts"), recursiveFileLookup=True)

    def _take(self, messages: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Counts are published last because that commits the batch."""
        state = self._bookmark.read()
        with cached(
            assign_windows(messages, self.windows, state.get("first_open"))
        ) as windowed:
            self._table("aside").write(missed_messages(windowed), batch_id)
            aggs = {
                "latest": F.max("arrival_time"),
                "last_deadline": self.windows.deadline(F.max("last")),
            }
            maxima = (
                greatest(unix_seconds(aggs[key]), lit(state.get(key))) for key in aggs
            )
            self._bookmark.update(
                **dict(zip(aggs, windowed.agg(*maxima).first(), strict=True))
            )
            self._table("counts").publish(on_time_counts(windowed), batch_id)

    def _tick(self, epoch_second: int) -> None:
        """Checkpoint due windows as closed to new counts before emitting the finalizer's tick."""
        first_open = self.windows.first_open(epoch_second)
        first_open = max(
            first_open, self._bookmark.read().get("first_open", first_open)
        )
        self._bookmark.update(first_open=first_open)
        tick = json.dumps({"window": first_open - 1})
        folders.write_text_if_absent(
            self.spark, self._path(f"clock/{first_open}.json"), tick
        )
