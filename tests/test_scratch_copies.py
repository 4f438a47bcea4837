"""Test that the publisher stages each micro-batch in temporary files, using synthetic executions."""

from pathlib import Path
from urllib.parse import urlparse

from tests.test_releases import Desk
from tradeloom.operators.legs import look_up_executions
from tradeloom.streaming import publishing


def test_lookups_read_staged_files_that_are_cleaned_up(spark, tmp_path, monkeypatch):
    staged_files = []

    def lookup_spy(executions, *args, **kwargs):
        staged_files.extend(
            Path(urlparse(file).path) for file in executions.inputFiles()
        )
        return look_up_executions(executions, *args, **kwargs)

    monkeypatch.setattr(publishing, "look_up_executions", lookup_spy)
    desk = Desk(spark, tmp_path)
    desk.knowing(1, 2, horizon_seconds=3_600).publish(desk.executions(1, 2, 2))
    assert desk.sent() == [1, 2]
    assert staged_files and not any(file.parent.exists() for file in staged_files)
