"""Versioned Parquet tables with one directory per numbered revision.

A revision is committed only once Spark writes its ``_SUCCESS`` marker, so a failed write is never
read. A streaming retry reuses its revision number, so it overwrites only its own earlier attempt.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by

from tradeloom.sources import folders
from tradeloom.workspace import frame_from_rows

REVISION_COLUMN = "revision"
SNAPSHOT_INTERVAL = 50

# Set both explicitly, since a different session value for either suppresses the _SUCCESS marker.
_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}


@dataclass(frozen=True)
class VersionedTable:
    """A table of numbered revisions under ``path``, readable individually or together.

    If ``schema`` is omitted, it is inferred from the files, which requires at least one revision.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    partition_by: Sequence[str] = ()

    def folder(self, revision: int | str) -> str:
        """Return the directory of a revision."""
        return f"{self.path}/{REVISION_COLUMN}={revision}"

    def _numbers(self, suffix: str) -> list[int]:
        paths = folders.glob_paths(self.spark, self.folder("*") + suffix)
        return sorted(
            int(path.removesuffix(suffix).rpartition("=")[2]) for path in paths
        )

    def revisions(self) -> list[int]:
        """List the committed revisions, oldest first."""
        return self._numbers("/_SUCCESS")

    def has(self, revision: int) -> bool:
        """Return whether a revision is committed."""
        return folders.exists(self.spark, f"{self.folder(revision)}/_SUCCESS")

    def next_revision(self) -> int:
        """Return the next unused revision number, counting uncommitted revisions as used."""
        return max(self._numbers(""), default=-1) + 1

    def publish(self, df: DataFrame, revision: int) -> None:
        """Stage a new revision and rename it into place, so streams do not read a partial write."""
        staging_dir = f"{self.path}/_draft-{uuid.uuid4().hex}"
        df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(staging_dir)
        file_system, staging_path = folders.locate(self.spark, staging_dir)
        _, target_path = folders.locate(self.spark, self.folder(revision))
        if file_system.exists(target_path) or not file_system.rename(
            staging_path, target_path
        ):
            raise FileExistsError(f"could not publish {self.folder(revision)}")

    def write(self, df: DataFrame, revision: int | None = None) -> DataFrame:
        """Overwrite ``revision``, or create a new one if omitted, and read it back from storage."""
        mode = "overwrite"
        if revision is None:
            mode = "errorifexists"
            revision = self.next_revision()
        if self.partition_by:
            # Rebalance to split large partitions across files and avoid many small files.
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.options(**_SUCCESS_MARKER_OPTIONS)
        writer.parquet(self.folder(revision), mode, list(self.partition_by) or None)
        written_df = self.spark.read.schema(df.schema).parquet(self.folder(revision))
        return written_df.select(*df.columns) if self.partition_by else written_df

    def read_numbered(self, revisions: Sequence[int]) -> DataFrame:
        """Read the given revisions, including the ``revision`` column."""
        schema = self.schema and f"{self.schema}, {REVISION_COLUMN} bigint"
        if revisions:
            paths = [self.folder(revision) for revision in revisions]
            return self.spark.read.load(paths, "parquet", schema, basePath=self.path)
        if schema is None:
            raise FileNotFoundError(f"{self.path} has no complete revision")
        return frame_from_rows(self.spark, [], schema)

    def read(self, *revisions: int) -> DataFrame:
        """Read the given revisions without the ``revision`` column."""
        return self.read_numbered(revisions).drop(REVISION_COLUMN)

    def read_all(self) -> DataFrame:
        """Read all committed revisions, treating the table as an append-only log."""
        return self.read(*self.revisions())

    def read_latest(self) -> DataFrame:
        """Read the latest committed revision, treating the table as a series of snapshots."""
        return self.read(*self.revisions()[-1:])


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, maintained by streaming upserts.

    Revisions are consecutive and contain only changed rows, so write cost scales with batch size.
    A full snapshot every ``snapshot_every`` revisions bounds how many a reader must merge.
    """

    log: VersionedTable
    keys: Sequence[str]
    snapshot_every: int = SNAPSHOT_INTERVAL

    def _since_snapshot(self, before: int | None) -> list[int]:
        if before is None:
            before = max(self.log.revisions(), default=0) + 1
        snapshot_revision = (before - 1) // self.snapshot_every * self.snapshot_every
        return list(filter(self.log.has, range(snapshot_revision, before)))

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in df.columns if name not in (*self.keys, REVISION_COLUMN)
        ]
        return df.groupBy(*self.keys).agg(
            *(max_by(c, REVISION_COLUMN).alias(c) for c in value_cols)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, using only revisions earlier than ``before`` if given."""
        revisions = self._since_snapshot(before)
        df = self.log.read_numbered(revisions)
        return self._newest(df) if len(revisions) > 1 else df.drop(REVISION_COLUMN)

    def upsert(self, updates_df: DataFrame, revision: int) -> None:
        """Insert or replace rows by key. Retrying a revision is idempotent."""
        if revision and revision % self.snapshot_every == 0:
            existing_df = self.log.read_numbered(self._since_snapshot(revision))
            versioned_updates_df = updates_df.withColumn(REVISION_COLUMN, lit(revision))
            updates_df = self._newest(existing_df.unionByName(versioned_updates_df))
        self.log.write(updates_df, revision)
