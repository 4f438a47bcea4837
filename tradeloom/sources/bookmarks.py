"""Crash-safe checkpoints for job progress."""

import json
from contextlib import suppress
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tradeloom.sources import folders


@dataclass(frozen=True)
class JsonCheckpoint:
    """A single-writer, multi-reader checkpoint that alternates between two JSON files."""

    spark: SparkSession
    folder: str

    def _newest(self) -> dict[str, Any]:
        states = [{"step": -1}]
        for path in folders.glob_paths(self.spark, f"{self.folder}/*.json"):
            with suppress(json.JSONDecodeError):
                states.append(json.loads(folders.read_text(self.spark, path)))
        return max(states, key=lambda state: state["step"])

    def read(self) -> dict[str, Any]:
        """Return the last fully written values, or an empty dict if there are none."""
        return {name: value for name, value in self._newest().items() if name != "step"}

    def update(self, **values: Any) -> None:
        """Merge values into the checkpoint, skipping the write if nothing changed."""
        state = self._newest()
        if state | values != state:
            state |= values | {"step": state["step"] + 1}
            path = f"{self.folder}/{state['step'] % 2}.json"
            folders.write_text(self.spark, path, json.dumps(state))

    def fix(self, **settings: Any) -> None:
        """Pin settings that a job's output depends on; raise if they conflict with saved values."""
        saved = self.read()
        if changed := [
            name for name, value in settings.items() if saved.get(name, value) != value
        ]:
            conflicts = ", ".join(f"{name} of {saved[name]}" for name in changed)
            raise ValueError(
                f"{self.folder} holds {conflicts}; other settings need a new folder"
            )
        self.update(**settings)
