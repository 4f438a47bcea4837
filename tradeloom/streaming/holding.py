"""Holds blocked executions for retry until newer reference data makes them tradable.

The publisher runs in numbered passes, each over one micro-batch or all held executions. A pass
atomically commits its legs and held executions before publishing the legs. Every execution is
therefore either held or published, even if a pass fails and the next attempt uses different
reference data.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from threading import RLock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tradeloom.operators.legs import ReferenceData
from tradeloom.sources import folders
from tradeloom.sources.bookmarks import JsonCheckpoint
from tradeloom.sources.releases import Release, ReleaseSeries
from tradeloom.sources.tables import table_path
from tradeloom.streaming.job import Schedule, drain_micro_batch
from tradeloom.streaming.publishing import BLOCKED_SCHEMA, LegPublisher, sorted_out
from tradeloom.workspace import frame_from_rows

Lookups = tuple[ReferenceData, DataFrame]


class _RetryProgress(NamedTuple):
    """Checkpoint state: the pass count, last retry pass, last micro-batch and current release."""

    passes: int = 0
    last_retry: int = 0
    micro_batch: int = -1
    release: int = 0


@dataclass(frozen=True, kw_only=True)
class HoldingPublisher(LegPublisher):
    """A leg publisher that retries blocked executions. Retried legs carry a ``retry`` header.

    Given ``releases`` and a ``load`` function that builds lookups from a tables directory, it picks
    up new releases while running. Each is applied to the held executions, then to all later ones.
    """

    releases: ReleaseSeries | None = None
    load: Callable[[str], Lookups] | None = None
    _loaded: dict[int, Lookups] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _turn: RLock = field(default_factory=RLock, init=False, repr=False, compare=False)

    def held(self) -> DataFrame:
        """Return executions that still produce no legs, with the reasons from the last attempt."""
        progress = _RetryProgress(**self._bookmark.read())
        passes_since_retry = map(
            self._pass, range(progress.last_retry, progress.passes)
        )
        if paths := [
            table_path(pass_output.folder, "held") for pass_output in passes_since_retry
        ]:
            return self.spark.read.schema(BLOCKED_SCHEMA).parquet(*paths)
        return frame_from_rows(self.spark, [], BLOCKED_SCHEMA)

    set_aside = held

    def retry(self) -> None:
        """Publish the held executions that match the current reference data."""
        with self._turn:
            self._retry(self._finish())

    def follow_releases(self) -> None:
        """If a newer release exists, switch to the latest one and retry the held executions."""
        with self._turn:
            progress = self._finish()
            latest_release = (
                self.releases.newest(progress.release) if self.releases else 0
            )
            if latest_release > progress.release:
                self._retry(progress._replace(release=latest_release))

    def caught_up(self, schedule: Schedule) -> None:
        """Apply new releases even when the stream is idle."""
        self.follow_releases()

    @property
    def _bookmark(self) -> JsonCheckpoint:
        return JsonCheckpoint(self.spark, self._path("position"))

    def _pass(self, pass_id: int) -> Release:
        return Release(self.spark, self._path(f"passes/{pass_id}"))

    def _lookups(self, release: int) -> Lookups:
        if not (self.releases and release):
            return self.reference, self.maxima
        if release not in self._loaded:
            self._loaded.clear()
            self._loaded[release] = self.load(self.releases.tables(release))
        return self._loaded[release]

    def _deliver(
        self, executions: DataFrame, micro_batch_id: int | None = None
    ) -> None:
        with self._turn:
            self.follow_releases()
            progress = self._finish()
            if micro_batch_id is None:
                self._make_pass(executions, progress)
            elif micro_batch_id > progress.micro_batch:
                self._make_pass(
                    executions,
                    progress._replace(micro_batch=micro_batch_id),
                    has_copies=False,
                )
            else:
                drain_micro_batch(executions)

    def _retry(self, progress: _RetryProgress) -> None:
        held_df = self.held().drop("reasons")
        pass_id = progress.passes
        self._make_pass(held_df, progress._replace(last_retry=pass_id), retry=pass_id)

    def _make_pass(
        self,
        executions: DataFrame,
        progress: _RetryProgress,
        *,
        has_copies: bool = True,
        **headers: int,
    ) -> None:
        next_progress_json = json.dumps(
            progress._replace(passes=progress.passes + 1)._asdict()
        )
        lookups = self._lookups(progress.release)
        with (
            sorted_out(executions, *lookups, has_copies=has_copies) as (
                legs,
                blocked_df,
            ),
            self._pass(progress.passes).draft() as draft,
        ):
            draft.add(
                "legs",
                legs.withColumns({name: lit(value) for name, value in headers.items()}),
            )
            draft.add("held", blocked_df)
            folders.write_text(
                self.spark, f"{draft.folder}/after.json", next_progress_json
            )
        self._finish()

    def _finish(self) -> _RetryProgress:
        """Publish any committed pass not yet checkpointed as sent, and return the progress."""
        progress = _RetryProgress(**self._bookmark.read())
        pending_pass = self._pass(progress.passes)
        if tables := pending_pass.read():
            self._send(tables["legs"], progress.passes)
            next_progress = json.loads(
                folders.read_text(self.spark, f"{pending_pass.folder}/after.json")
            )
            self._bookmark.update(**next_progress)
            return _RetryProgress(**next_progress)
        return progress
