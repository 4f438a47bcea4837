"""Compare scoring from another job's model table with sequential training and scoring."""

import json
import math
import random
from bisect import bisect_right
from collections import defaultdict
from datetime import timedelta
from statistics import fmean

import pytest

from tests import brute_force as slow
from tests.support import (
    assert_same_rows,
    at,
    append_to_table,
    failing_write,
    delete_last_commits,
    message,
    collect_records,
    trade_json,
)
from tradeloom.operators.messages import with_features
from tradeloom.operators.online_kmeans import OnlineKMeans
from tradeloom.operators.relational import as_of_join
from tradeloom.operators.scoring import BASELINE_CENTERS
from tradeloom.plans import online
from tradeloom.sources.bookmarks import JsonCheckpoint
from tradeloom.sources.topics import read_topic_stream
from tradeloom.streaming.following import score_stream
from tradeloom.streaming.job import Schedule
from tradeloom.streaming.models import ModelTraining
from tradeloom.workspace import frame_from_rows


def reference_scores(tables, lag: timedelta = timedelta()) -> list[tuple]:
    training_batches = slow.message_batches(tables)
    steps = slow.train_sequentially(
        map(slow.matrix, training_batches.values()),
        BASELINE_CENTERS,
        lambda _: 0.5 ** (1 / 12),
    )
    batch_ends = list(training_batches)
    models = [BASELINE_CENTERS, *(centers for centers, _, _ in steps)]
    expected = []
    for topic in ("trades", "ttrades"):
        for batch_end, rows in slow.message_batches(tables, topic).items():
            version = bisect_right(batch_ends, batch_end - lag)
            model_end = [None, *batch_ends][version]
            assignments = slow.assign_clusters(slow.matrix(rows), models[version])
            for row, cluster, sq_distance in zip(rows, *assignments):
                label = json.loads(row["value"]).get("category")
                metadata = (
                    row["message_id"],
                    topic,
                    label if isinstance(label, str) else None,
                )
                expected.append(
                    (
                        *metadata,
                        batch_end,
                        model_end,
                        int(cluster),
                        math.sqrt(sq_distance),
                    )
                )
    return expected


def test_scores_match_brute_force(spark, tables):
    assert_same_rows(
        collect_records(online.score_from_model_table(spark, tables)),
        reference_scores(tables),
    )


def test_each_batch_is_evaluated_with_previous_model(spark, tables):
    groups = defaultdict(list)
    for _, topic, _, batch_end, model_end, _, distance in reference_scores(
        tables, timedelta(seconds=5)
    ):
        groups[batch_end, topic, model_end].append(distance)
    expected = [
        (*key, len(d), fmean(d), max(d), math.sumprod(d, d))
        for key, d in groups.items()
    ]
    assert_same_rows(
        collect_records(online.model_fit_on_unseen_batches(spark, tables)), expected
    )


def test_standalone_scorer_matches_inline_scoring(spark, tables, tmp_path):
    columns = "message_id", "batch_end", "label", "cluster"
    inline_df = online.score_test_stream(spark, tables, f"{tmp_path}/trainer").select(
        *columns
    )
    scorer = score_stream(
        spark,
        source=f"{tables}/messages.parquet",
        topics="ttrades",
        model=f"{tmp_path}/trainer/model",
        folder=f"{tmp_path}/scorer",
        schedule=Schedule(final=True),
    )
    assert_same_rows(
        collect_records(scorer.scores().select(*columns)), collect_records(inline_df)
    )


class TrainScoreHarness:
    """Run training and scoring jobs for a single-cluster model with points on one axis.

    A trade at second ``s`` has coordinate ``s``; test messages have coordinate 0.
    """

    def __init__(self, spark, folder, centers=((100, 0, 0, 0),)):
        self.spark = spark
        self.folder = folder
        self.centers = centers

    def train(self, *seconds: int, final: bool = False) -> None:
        rows = [
            message(second, trade_json([second, 0, 0, 0]), second) for second in seconds
        ]
        stream = read_topic_stream(
            self.spark, append_to_table(self.folder / "live", "messages", rows)
        )
        trainer = OnlineKMeans(4, 1, self.centers)
        job = ModelTraining(self.spark, f"{self.folder}/trainer", trainer=trainer)
        job.run(with_features(stream), Schedule(final=final))

    def score(self, *seconds: int, lag: int = 0) -> list[tuple]:
        """Score new messages and return all (message second, model second, distance) rows so far."""
        rows = [
            message(second, trade_json([0] * 4), second, "ttrades")
            for second in seconds
        ]
        job = score_stream(
            self.spark,
            source=append_to_table(self.folder / "test", "messages", rows),
            topics="ttrades",
            model=f"{self.folder}/trainer/model",
            folder=f"{self.folder}/scorer",
            schedule=Schedule(final=True),
            lag_batches=lag,
        )
        scores = collect_records(
            job.scores().select("message_id", "model_end", "distance")
        )
        values = (row.values() for row in scores)
        return sorted(
            (key, end and (end - at(0)).seconds, distance)
            for key, end, distance in values
        )


def test_scoring_waits_for_trainer_and_both_jobs_recover_from_failures(spark, tmp_path):
    harness = TrainScoreHarness(spark, tmp_path)
    assert harness.score(1, 7, 13, 22, 40) == []
    harness.train(6, 21)
    initial_scores = [(1, None, 100), (7, 10, 6), (13, 10, 6)]
    with failing_write("trainer/model/revision=1"):
        harness.train(24, final=True)
    assert harness.score() == initial_scores
    harness.train(final=True)
    delete_last_commits(tmp_path)
    with failing_write("scorer/scores"):
        harness.score()
    assert harness.score() == [*initial_scores, (22, 25, 17), (40, 25, 17)]
    assert spark.read.parquet(f"{tmp_path}/scorer/scores").count() == 5


def test_late_training_data_rescores_only_affected_batches(spark, tmp_path):
    harness = TrainScoreHarness(spark, tmp_path, centers=None)
    harness.train(6, final=True)
    assert harness.score(1, 7, 18) == [(1, None, None), (7, 10, 6), (18, 10, 6)]
    harness.train(12, final=True)
    assert harness.score() == [(1, None, None), (7, 10, 6), (18, 15, 9)]
    assert spark.read.parquet(f"{tmp_path}/scorer/scores").count() == 4


def test_scorer_runs_up_to_lag_batches_ahead_of_trainer(spark, tmp_path):
    harness = TrainScoreHarness(spark, tmp_path)
    harness.train(6, 21)
    assert harness.score(7, 17, 27, 32, lag=2) == [
        (7, None, 100),
        (17, 10, 6),
        (27, 10, 6),
    ]
    harness.train(12, final=True)
    assert harness.score(lag=2) == [
        (7, None, 100),
        (17, 10, 6),
        (27, 15, 9),
        (32, 25, 13),
    ]
    with pytest.raises(ValueError, match="lag_batches of 2"):
        harness.score()


def test_uses_initial_centers_without_training_data(spark, tmp_path):
    harness = TrainScoreHarness(spark, tmp_path)
    harness.train(final=True)
    assert harness.score(3) == [(3, None, 100)]
    with pytest.raises(ValueError, match="topics, model"):
        score_stream(spark, source="log", topics=" ", model="", folder="job")


def test_as_of_join_forward_fills_across_gaps(spark):
    times = sorted(random.Random(0).sample(range(-200, 300), 25))
    history_df = frame_from_rows(
        spark, ({"time": time} for time in times), "time bigint"
    )
    joined_df = as_of_join(spark.range(-250, 400).toDF("time"), history_df, "time", 7)
    expected = [
        (time, [None, *times][bisect_right(times, time)]) for time in range(-250, 400)
    ]
    assert_same_rows(joined_df.select("time", "latest.time").collect(), expected)


def test_partially_written_checkpoint_falls_back_to_previous_version(spark, tmp_path):
    checkpoint = JsonCheckpoint(spark, str(tmp_path))
    checkpoint.update(a=1, b=1)
    checkpoint.update(b=2)
    assert checkpoint.read() == {"a": 1, "b": 2}
    (tmp_path / "1.json").write_text('{"a": 1, "made-up torn wri')
    assert checkpoint.read() == {"a": 1, "b": 1}
