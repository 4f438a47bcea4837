"""A versioned model store, written by a training job and read by scoring jobs.

Each revision holds the model versions for a set of batches and supersedes earlier revisions of
those batches. A checkpoint saved after the revision marks it as committed, so readers never see a
partially written version and can distinguish an empty batch from one that is not trained yet.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, timestamp_millis

from tradeloom.functions.timestamps import BEFORE_ALL_BATCHES
from tradeloom.functions.vectors import centers_literal
from tradeloom.operators.online_kmeans import VERSION_SCHEMA, ModelVersion
from tradeloom.operators.relational import as_of_join, last_per_key
from tradeloom.sources.bookmarks import JsonCheckpoint
from tradeloom.sources.versions import REVISION_COLUMN, VersionedTable
from tradeloom.workspace import frame_from_rows

DAY_MILLIS = 86_400_000
# Multiplier for the number of revisions to read when a lookback does not go back far enough.
LOOKBACK_GROWTH_FACTOR = 8


class TrainingProgress(NamedTuple):
    """The trainer's committed progress.

    ``revisions`` is the number of committed revisions, which cover every batch up to ``passed``.
    ``start`` holds the initial centres, unless the trainer samples them from its first batch.
    """

    revisions: int = 0
    passed: int = BEFORE_ALL_BATCHES
    start: list[list[float]] | None = None


@dataclass(frozen=True)
class ModelTable:
    """Model versions stored under ``path``. Batches are keyed by end time in epoch milliseconds."""

    spark: SparkSession
    path: str

    @property
    def table(self) -> VersionedTable:
        """The underlying versioned table; see ``VERSION_SCHEMA``."""
        return VersionedTable(self.spark, self.path, VERSION_SCHEMA)

    @property
    def _bookmark(self) -> JsonCheckpoint:
        return JsonCheckpoint(self.spark, f"{self.path}/_trained")

    def progress(self) -> TrainingProgress:
        """Return the last committed progress, or the defaults if training has not started."""
        return TrainingProgress(**self._bookmark.read())

    def announce(self, progress: TrainingProgress) -> None:
        """Commit progress so readers can advance. Committed revisions must never be rewritten."""
        self._bookmark.update(**progress._asdict())

    def versions(self) -> DataFrame:
        """Return the model version in effect after each trained batch, with its ``revision``."""
        df = self.table.read_numbered(self.table.revisions())
        return last_per_key(df, ["in_force_after"], REVISION_COLUMN)

    def first_batch(self, revisions: range) -> int | None:
        """Return the earliest batch covered by the given revisions."""
        return (
            self.table.read_numbered(revisions).agg(F.min("in_force_after")).first()[0]
        )

    def _reaching(self, batch: int, n_revisions: int) -> DataFrame:
        """Read enough recent revisions (usually one) to resolve the model from ``batch`` onward."""
        lookback = 1
        while True:
            df = self.table.read_numbered(range(n_revisions)[-lookback:])
            if (
                lookback >= n_revisions
                or not df.filter(col("in_force_after") <= batch).isEmpty()
            ):
                return df
            lookback *= LOOKBACK_GROWTH_FACTOR

    def version_before(self, batch: int, n_revisions: int) -> ModelVersion | None:
        """Return the latest trained version before ``batch``, if there is one."""
        if not n_revisions:
            return None
        prior_df = self._reaching(batch - 1, n_revisions).filter(
            col("in_force_after") < batch
        )
        latest_row = prior_df.orderBy(
            desc("in_force_after"), desc(REVISION_COLUMN)
        ).first()
        return (
            ModelVersion.from_row(latest_row)
            if latest_row and latest_row.version
            else None
        )

    def in_force(self, batches: list[int], progress: TrainingProgress) -> DataFrame:
        """Return the ``centers`` and ``model_end`` of the latest version as of each ``batch``.

        Batches before the first version get the initial centres and a null ``model_end``.
        """
        batch_end = col("in_force_after")
        df = self._reaching(min(batches), progress.revisions).filter(
            batch_end <= max(batches)
        )
        latest_df = last_per_key(df, ["in_force_after"], REVISION_COLUMN).filter(
            col("version") > 0
        )
        history = latest_df.select(
            batch_end.alias("batch"), col("batch").alias("made"), "centers"
        )
        batches_df = frame_from_rows(
            self.spark, ({"batch": b} for b in batches), "batch bigint"
        )
        initial_centers = (
            centers_literal(progress.start) if progress.start else lit(None)
        )
        return as_of_join(batches_df, history, "batch", DAY_MILLIS).select(
            "batch",
            timestamp_millis("latest.made").alias("model_end"),
            coalesce("latest.centers", initial_centers).alias("centers"),
        )
