"""Small-file compaction for partitioned, append-only tables with concurrent readers."""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradeloom.sources import folders
from tradeloom.sources.versions import VersionedTable
from tradeloom.workspace import frame_from_rows


@dataclass(frozen=True)
class CompactedTable:
    """A partitioned table stored as numbered appends and compactions.

    Append 0 is the initial load. Compaction ``n`` supersedes appends up to ``n`` in its partitions.
    Both are revisions, visible only once complete. Nothing is overwritten, so neither a failed
    compaction nor a retried append can lose or duplicate rows.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str

    def _part(self, kind: str) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.path}/kind={kind}", None, [self.partition]
        )

    def exists(self) -> bool:
        """Return whether a table with this layout exists at the path."""
        return folders.exists(self.spark, self._part("appended").path)

    def append(self, df: DataFrame, revision: int) -> None:
        """Append rows idempotently, skipping the write if ``revision`` is already committed."""
        if not self._part("appended").has(revision):
            self._part("appended").write(df, revision)

    def _current(self) -> dict[str, list[tuple[str, int, str]]]:
        """Return each partition's active segments as ``(kind, revision, folder)`` tuples."""
        segments_by_partition = defaultdict(list)
        for kind in ("compacted", "appended"):
            for revision in self._part(kind).revisions():
                pattern = f"{self._part(kind).folder(revision)}/{self.partition}=*"
                for folder in folders.glob_paths(self.spark, pattern):
                    segments = segments_by_partition[folder.rpartition("/")[2]]
                    if kind == "compacted":
                        segments.clear()
                    if not segments or revision > segments[-1][1]:
                        segments.append((kind, revision, folder))
        return segments_by_partition

    def _read(self, segments: list[tuple[str, int, str]]) -> DataFrame:
        empty_df = frame_from_rows(self.spark, [], self.schema)
        if not segments:
            return empty_df
        paths = [folder for _, _, folder in segments]
        df = self.spark.read.load(paths, "parquet", self.schema, basePath=self.path)
        return df.select(*empty_df.columns)

    def read(self) -> DataFrame:
        """Read the current snapshot, excluding superseded segments."""
        return self._read(
            [seg for segments in self._current().values() for seg in segments]
        )

    def compact(self) -> None:
        """Rewrite partitions with new appends since the initial load or their last compaction."""
        to_compact = [
            seg
            for segments in self._current().values()
            if any(kind == "appended" and revision for kind, revision, _ in segments)
            for seg in segments
        ]
        if to_compact:
            latest_revision = max(revision for _, revision, _ in to_compact)
            self._part("compacted").write(self._read(to_compact), latest_revision)
