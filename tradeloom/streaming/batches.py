"""Jobs that process whole arrival-time batches, regardless of micro-batching or partition order.

A micro-batch may contain part of a batch or, after an outage, thousands of batches, so its rows are
only staged. Closed batches are then processed from storage in time order, in size-limited runs that
are committed separately. A row always belongs to its own batch: if it arrives after that batch was
processed, the batch is reprocessed.

A watermarked window could also close batches, but it would drop late rows, and it could only emit
a batch's rows by collecting them into a single group.
"""

import time
from abc import abstractmethod
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import groupby
from threading import Lock
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tradeloom.functions.timestamps import (
    AFTER_ALL_BATCHES,
    BATCH_SECONDS,
    BEFORE_ALL_BATCHES,
)
from tradeloom.sources import folders
from tradeloom.sources.bookmarks import JsonCheckpoint
from tradeloom.sources.stretches import TimeBucketedTable
from tradeloom.streaming.job import Schedule, StreamJob, drain_micro_batch

MAX_PENDING_BATCHES = 100_000
MAX_BATCHES_PER_RUN = 10_000


@dataclass(frozen=True)
class BatchProgress:
    """A job's checkpointed progress. Batches are identified by end time in epoch milliseconds.

    ``pending`` maps each batch awaiting processing to the first micro-batch containing its rows.
    ``runs`` counts the completed runs, and ``followed`` counts the revisions of an upstream job's
    table that those runs take into account.
    """

    micro_batch: int = -1
    runs: int = 0
    followed: int = 0
    schema: str = ""
    last_closed: int = BEFORE_ALL_BATCHES
    last_processed: int = BEFORE_ALL_BATCHES
    pending: dict[int, int] = field(default_factory=dict)


class BatchRun(NamedTuple):
    """Batches that are processed together. A retry has the same batches and ``revision``."""

    revision: int
    batches: list[int]


@dataclass(frozen=True, kw_only=True)
class BatchedJob(StreamJob):
    """Calls ``process`` for each run of closed batches, limited to roughly ``bytes_per_run``.

    A batch closes when a row arrives more than ``grace_batches`` batches after it, or according to
    the schedule. A grace period reduces reprocessing when some partitions often lag behind others.
    """

    batch_seconds: int = BATCH_SECONDS
    grace_batches: int = 0
    bytes_per_run: int = 8 << 30
    _turn: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    # Whether each batch depends on earlier ones, so a late row also invalidates all later batches.
    sequential: ClassVar[bool] = False

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Return ``arrival_time`` and the columns that ``process`` needs for every input row."""

    @abstractmethod
    def process(self, batches_df: DataFrame, run: BatchRun) -> None:
        """Process complete batches, identified by ``batch``, superseding their earlier results."""

    def writers(
        self, stream: DataFrame, schedule: Schedule
    ) -> dict[str, DataStreamWriter]:
        """Build the staging query. A backlog is fully staged, in any order, before processing."""
        # Retry any interrupted run before new rows can change its input.
        self._work_off(self._saved_position())

        def handle_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
            with self._turn:
                progress = self._saved_position()
                if micro_batch_id > progress.micro_batch:
                    progress = self._store(df, micro_batch_id, progress)
                else:
                    drain_micro_batch(df)
                if (
                    schedule.every_seconds
                    or len(progress.pending) > MAX_PENDING_BATCHES
                ):
                    self._advance(progress, self._left_behind(progress))

        return {
            "batches": self.prepare(stream).writeStream.foreachBatch(handle_micro_batch)
        }

    def caught_up(self, schedule: Schedule) -> None:
        """Close and process batches based on later rows, wall-clock time or the end of input."""
        with self._turn:
            progress, cutoff = self._saved_position(), BEFORE_ALL_BATCHES
            if schedule.final:
                cutoff = AFTER_ALL_BATCHES
            elif schedule.by_clock or schedule.every_seconds:
                delay_seconds = (
                    schedule.every_seconds or 0
                ) + self.grace_batches * self.batch_seconds
                cutoff = int((time.time() - delay_seconds) * 1_000)
            self._advance(progress, max(cutoff, self._left_behind(progress)))

    @cached_property
    def _rows(self) -> TimeBucketedTable:
        return TimeBucketedTable(self.spark, self._path("rows"), self.batch_seconds)

    @property
    def _bookmark(self) -> JsonCheckpoint:
        return JsonCheckpoint(self.spark, self._path("position"))

    def _saved_position(self) -> BatchProgress:
        saved = BatchProgress(**self._bookmark.read())
        return replace(
            saved,
            pending={int(batch): first_id for batch, first_id in saved.pending.items()},
        )

    def _save(self, progress: BatchProgress, **changes: object) -> BatchProgress:
        self._bookmark.update(**changes)
        return replace(progress, **changes)

    def _store(
        self, df: DataFrame, micro_batch_id: int, progress: BatchProgress
    ) -> BatchProgress:
        batches = self._rows.add(df, micro_batch_id)
        to_reprocess = [batch for batch in batches if batch <= progress.last_processed]
        if to_reprocess and self.sequential:
            to_reprocess = self._rows.batches_between(
                to_reprocess[0], progress.last_processed
            )
        pending = (
            dict.fromkeys(batches, micro_batch_id)
            | progress.pending
            | dict.fromkeys(to_reprocess, 0)
        )
        schema = df.schema.toNullable().toDDL()
        return self._save(
            progress, micro_batch=micro_batch_id, schema=schema, pending=pending
        )

    def _left_behind(self, progress: BatchProgress) -> int:
        """Return the latest batch closed by the arrival of later rows."""
        latest_batch = max([progress.last_processed, *progress.pending])
        return latest_batch - (self.grace_batches + 1) * self._rows.batch_millis

    def _advance(self, progress: BatchProgress, cutoff: int) -> None:
        """Close and process the batches that end at or before ``cutoff``."""
        to_close = [
            batch
            for batch in progress.pending
            if progress.last_closed < batch <= cutoff
        ]
        self._work_off(
            self._save(progress, last_closed=max(to_close)) if to_close else progress
        )

    def _next_run(self, progress: BatchProgress) -> tuple[list[int], list[str]]:
        """Return the earliest closed batches that fit in one run, and their input paths."""
        closed = sorted(
            batch for batch in progress.pending if batch <= progress.last_closed
        )
        batches, input_paths, run_bytes = [], [], 0.0
        for bucket, group in groupby(
            closed[:MAX_BATCHES_PER_RUN], self._rows.stretch_of
        ):
            bucket_batches = list(group)
            first_id = min(progress.pending[batch] for batch in bucket_batches)
            paths = self._rows.deliveries(
                bucket, range(first_id, progress.micro_batch + 1)
            )
            avg_bytes = sum(
                folders.total_size(self.spark, path) for path in paths
            ) / len(bucket_batches)
            input_paths += paths
            for batch in bucket_batches:
                batches.append(batch)
                run_bytes += avg_bytes
                if run_bytes >= self.bytes_per_run:
                    return batches, input_paths
        return batches, input_paths

    def _work_off(self, progress: BatchProgress) -> None:
        while (next_run := self._next_run(progress))[0]:
            batches, input_paths = next_run
            batches_df = self._rows.read(input_paths, progress.schema, batches)
            self.process(batches_df, BatchRun(progress.runs, batches))
            remaining = progress.pending.keys() - set(batches)
            progress = self._save(
                progress,
                runs=progress.runs + 1,
                last_processed=max(progress.last_processed, batches[-1]),
                pending={batch: progress.pending[batch] for batch in remaining},
            )
