"""Base class, trigger schedule and runner for checkpointed streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tradeloom.session import session_settings, get_missing_defaults
from tradeloom.sources.folders import read_output
from tradeloom.sources.versions import VersionedTable


@dataclass(frozen=True)
class Schedule:
    """Trigger configuration. By default, a job processes the available data and stops.

    ``every_seconds`` keeps the job running on a processing-time trigger. ``final`` marks the end of
    the input, so the last batch is finalized when the run ends. ``by_clock`` finalizes a batch once
    its end time has passed and no data is left to read; long-running jobs always do this.
    """

    every_seconds: int | None = None
    final: bool = False
    by_clock: bool = False

    def apply(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Set a writer's trigger."""
        if self.every_seconds is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.every_seconds} seconds")


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for jobs that resume from checkpoints when restarted with the same ``folder``."""

    spark: SparkSession
    folder: str

    # The Spark settings that the job's results depend on.
    settings: ClassVar[Mapping[str, str]] = {}

    def __post_init__(self) -> None:
        if not self.folder:
            raise ValueError(
                f"{type(self).__name__} needs a folder for its outputs and progress"
            )

    @abstractmethod
    def writers(
        self, stream: DataFrame, schedule: Schedule
    ) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by checkpoint name."""

    def start(
        self, stream: DataFrame, schedule: Schedule = Schedule()
    ) -> list[StreamingQuery]:
        """Start the job's queries and return them without blocking."""
        with session_settings(
            self.spark, get_missing_defaults(self.spark) | self.settings
        ):
            return [
                schedule.apply(writer).start(
                    checkpointLocation=self._path(f"progress/{name}")
                )
                for name, writer in self.writers(stream, schedule).items()
            ]

    def run(self, stream: DataFrame, schedule: Schedule = Schedule()) -> Self:
        """Start the job and block until its queries terminate."""
        run_concurrently([self], stream, schedule)
        return self

    def caught_up(self, schedule: Schedule) -> None:
        """Hook called when no input is available, to finalize work as the schedule allows."""

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _table(self, name: str, schema: str | None = None) -> VersionedTable:
        return VersionedTable(self.spark, self._path(name), schema)

    def _append(
        self, df: DataFrame, name: str, file_format: str = "parquet"
    ) -> DataStreamWriter:
        """Return a writer for a file sink, whose commit log guarantees exactly-once output."""
        return df.writeStream.format(file_format).option("path", self._path(name))

    def _appended(
        self, name: str, schema: str, file_format: str = "parquet"
    ) -> DataFrame:
        return read_output(self.spark, self._path(name), schema, file_format)


def drain_micro_batch(micro_batch: DataFrame) -> None:
    """Run an already-written micro-batch through the noop sink to update state and metrics."""
    micro_batch.write.format("noop").mode("append").save()


def _is_idle(query: StreamingQuery) -> bool:
    status = query.status
    return status["message"].startswith("Waiting") and not status["isDataAvailable"]


def run_concurrently(
    jobs: Sequence[StreamJob], stream: DataFrame, schedule: Schedule = Schedule()
) -> None:
    """Run jobs concurrently on one stream. If a query fails, stop the rest and raise its error."""
    started_jobs: list[tuple[StreamJob, list[StreamingQuery]]] = []
    with session_settings(
        stream.sparkSession, get_missing_defaults(stream.sparkSession)
    ):
        try:
            for job in jobs:
                started_jobs.append((job, job.start(stream, schedule)))
            running = [query for _, queries in started_jobs for query in queries]
            while running := [
                query for query in running if not query.awaitTermination(1)
            ]:
                for job, queries in started_jobs:
                    if schedule.every_seconds and all(map(_is_idle, queries)):
                        job.caught_up(schedule)
        finally:
            for _, queries in started_jobs:
                for query in queries:
                    query.stop()
        for job in jobs:
            job.caught_up(schedule)
