"""Atomic publishing of multiple tables.

Tables are written to a hidden staging folder next to the target and published with one rename, so
a failed attempt is invisible to readers and does not block a retry. Like streaming checkpoints,
this requires a file system with atomic folder renames. On stores that rename by copying, a partial
copy is detected by checking table sizes against the manifest and is never treated as a release.
"""

import json
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tradeloom.sources import folders
from tradeloom.sources.tables import Tables, table_path

MANIFEST = "_release.json"


@contextmanager
def drafted(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path and, on success, rename it to ``folder``, which must not exist."""
    fs, target = folders.locate(spark, folder)
    if fs.exists(target):
        raise FileExistsError(f"will not overwrite {folder}")
    name = f"_draft-{uuid.uuid4().hex}"
    staging_path = (
        f"{fs.makeQualified(target).getParent().toString().rstrip('/')}/{name}"
    )
    # If a concurrent writer publishes first, the rename nests our staging folder inside the target.
    nested_path = f"{folder}/{name}"
    try:
        yield staging_path
        renamed = not fs.exists(target) and folders.rename(spark, staging_path, folder)
        if not renamed or folders.exists(spark, nested_path):
            raise FileExistsError(
                f"could not release {folder}; another attempt may have done so"
            )
    finally:
        for path in (staging_path, nested_path):
            fs.delete(folders.locate(spark, path)[1], True)


@dataclass(frozen=True)
class DraftRelease:
    """A staged release. Any other files written to its ``folder`` are published with it."""

    folder: str
    written: dict[str, dict[str, Any]] = field(default_factory=dict)

    def add(self, name: str, df: DataFrame) -> None:
        """Write one Parquet table and record its schema and size for the manifest."""
        path = table_path(self.folder, name)
        df.write.parquet(path)
        size = folders.total_size(df.sparkSession, path)
        self.written[name] = {"schema": df.schema.toNullable().toDDL(), "bytes": size}

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        """Write Parquet tables concurrently."""
        with ThreadPoolExecutor(len(tables)) as pool:
            list(pool.map(self.add, tables, tables.values()))


@dataclass(frozen=True)
class Release:
    """A write-once folder of ``<name>.parquet`` tables."""

    spark: SparkSession
    folder: str

    def _manifest(self) -> dict[str, dict[str, Any]]:
        path = f"{self.folder}/{MANIFEST}"
        if not folders.exists(self.spark, path):
            return {}
        manifest = json.loads(folders.read_text(self.spark, path))

        def is_complete(name: str) -> bool:
            table = table_path(self.folder, name)
            size = folders.exists(self.spark, table) and folders.total_size(
                self.spark, table
            )
            return size == manifest[name]["bytes"]

        return manifest if all(map(is_complete, manifest)) else {}

    def exists(self) -> bool:
        """Return whether the release is published and complete."""
        return bool(self._manifest())

    @contextmanager
    def draft(self) -> Iterator[DraftRelease]:
        """Yield a draft and publish it on success. Fails immediately if the folder exists."""
        with drafted(self.spark, self.folder) as folder:
            draft = DraftRelease(folder)
            yield draft
            folders.write_text(
                self.spark, f"{folder}/{MANIFEST}", json.dumps(draft.written)
            )

    def read(self) -> dict[str, DataFrame]:
        """Return all tables keyed by name, or an empty dict if the release is incomplete."""
        return {
            name: self.spark.read.schema(entry["schema"]).parquet(
                table_path(self.folder, name)
            )
            for name, entry in self._manifest().items()
        }

    def over(self, tables: str) -> Tables:
        """Overlay this release on the ``tables`` folder, overriding tables with the same name."""
        if not (names := self._manifest()):
            raise FileNotFoundError(f"{self.folder} is not a finished release")
        return Tables(tables, **{name: table_path(self.folder, name) for name in names})


@dataclass(frozen=True)
class ReleaseSeries:
    """Releases under ``folder``, numbered from 1. Version 0 refers to the tables in ``base``.

    Releases are immutable, so a job can keep reading one while the next is published.
    """

    spark: SparkSession
    folder: str
    base: str

    def _release(self, version: int) -> Release:
        return Release(self.spark, f"{self.folder}/release-{version}")

    def _numbers(self) -> list[int]:
        paths = folders.glob_paths(self.spark, f"{self.folder}/release-[0-9]*")
        return sorted((int(path.rpartition("-")[2]) for path in paths), reverse=True)

    def newest(self, last_known: int = 0) -> int:
        """Return the latest complete version, without rechecking those up to ``last_known``."""
        newer = (version for version in self._numbers() if version > last_known)
        return next(
            (version for version in newer if self._release(version).exists()),
            last_known,
        )

    def tables(self, version: int) -> str:
        """Return a release's table locations, falling back to ``base`` for missing tables."""
        return self._release(version).over(self.base) if version else self.base

    def upcoming(self) -> Release:
        """Return the next release to draft. If drafts race, only the first to publish succeeds."""
        return self._release(max(self._numbers(), default=0) + 1)
