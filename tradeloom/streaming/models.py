"""Streaming jobs that train clustering models and score messages with them.

Input streams need ``arrival_time`` and ``features``; ``features`` is null for rows with no vector.
"""

from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_millis, when
from pyspark.sql.streaming import DataStreamWriter

from tradeloom.operators.features import drop_null_vectors
from tradeloom.operators.kmeans import CLUSTERS, MODEL_SCHEMA, fit_kmeans
from tradeloom.operators.online_kmeans import OnlineKMeans, version_history
from tradeloom.operators.scoring import nearest_centers, score_by_version
from tradeloom.sources.model_table import ModelTable, TrainingProgress
from tradeloom.sources.versions import REVISION_COLUMN
from tradeloom.streaming.batches import BatchedJob, BatchProgress, BatchRun
from tradeloom.streaming.job import Schedule, StreamJob


@dataclass(frozen=True, kw_only=True)
class ModelTraining(BatchedJob):
    """Incrementally trains one model on batches in time order, saving each version.

    Each update starts from the last version saved before it, so retries are idempotent.
    A late row triggers retraining of its batch and all later batches.
    """

    trainer: OnlineKMeans

    sequential: ClassVar[bool] = True

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select the columns needed for training."""
        return stream.select("arrival_time", "features")

    def process(self, closed_df: DataFrame, run: BatchRun) -> None:
        """Train on the closed batches."""
        self._train(closed_df, run)

    @property
    def model(self) -> ModelTable:
        """The model version table that scoring jobs can read."""
        return ModelTable(self.spark, self._path("model"))

    def history(self) -> DataFrame:
        """Return the model history, with one row per version and cluster."""
        return version_history(self.model.versions())

    def _announce(self, revision_count: int, until_ms: int) -> None:
        initial_centers = [
            list(map(float, center)) for center in self.trainer.centers or ()
        ]
        batch_end_ms = until_ms - until_ms % self._rows.batch_millis
        self.model.announce(
            TrainingProgress(revision_count, batch_end_ms, initial_centers or None)
        )

    def _advance(self, progress: BatchProgress, until_ms: int) -> None:
        """Publish progress for empty batches too, so scorers do not wait for the next trade."""
        super()._advance(progress, until_ms)
        saved_progress = self._saved_position()
        self._announce(saved_progress.runs, max(until_ms, saved_progress.last_closed))

    def _train(self, vectors: DataFrame, run: BatchRun) -> DataFrame:
        if self.model.progress().revisions <= run.revision:
            previous_version = self.model.version_before(run.batches[0], run.revision)
            self.model.table.write(
                self.trainer.train(vectors, previous_version), run.revision
            )
            self._announce(run.revision + 1, run.batches[-1])
        return self.model.table.read(run.revision)


@dataclass(frozen=True, kw_only=True)
class TrainAndScoreJob(ModelTraining):
    """For each batch, trains on one topic and then scores the same or another topic.

    The stream also needs ``message_id``, ``topic`` and ``label``.
    """

    training_topic: str
    scored_topic: str

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select the feature vectors and their message metadata."""
        return stream.select("message_id", "topic", "arrival_time", "label", "features")

    def process(self, closed_df: DataFrame, run: BatchRun) -> None:
        """Train and save new model versions, then score each batch with its resulting version."""
        topic = col("topic")
        training_features = when(topic == self.training_topic, col("features"))
        versions = self._train(closed_df.withColumn("features", training_features), run)
        scores = score_by_version(
            drop_null_vectors(closed_df.filter(topic == self.scored_topic)), versions
        )
        batch_end_col = timestamp_millis("batch").alias("batch_end")
        scores = scores.select(
            "message_id", batch_end_col, "label", "cluster", "center"
        )
        self._table("scores").write(scores, run.revision)

    def scores(self) -> DataFrame:
        """Return each scored message's label and nearest center, excluding superseded scores."""
        schema = (
            "message_id bigint, batch_end timestamp, label string, cluster int, "
            "center array<double>"
        )
        table = self._table("scores", schema)
        scores = table.read_numbered(table.revisions())
        batch_end_col = timestamp_millis("in_force_after").alias("batch_end")
        current_versions = self.model.versions().select(batch_end_col, REVISION_COLUMN)
        current_scores = scores.join(
            current_versions, ["batch_end", REVISION_COLUMN], "left_semi"
        )
        return current_scores.select(*scores.columns).drop(REVISION_COLUMN)


class FixedModelScoringJob(StreamJob):
    """Scores messages with a model that is trained once and saved alongside the scores."""

    def train_once(
        self, vectors: DataFrame, dimensions: int, k: int = CLUSTERS
    ) -> Self:
        """Fit and save the model, unless one already exists."""
        table = self._table("model", MODEL_SCHEMA)
        if not table.revisions():
            table.write(fit_kmeans(vectors, dimensions, [k]))
        return self

    def centers(self) -> list[list[float]]:
        """Return the saved cluster centers, or an empty list if there was no training data."""
        model = self._table("model", MODEL_SCHEMA).read_latest().first()
        return model.centers if model else []

    def writers(
        self, stream: DataFrame, schedule: Schedule
    ) -> dict[str, DataStreamWriter]:
        """Score the stream with a projection. Return no writers if there are no centers."""
        centers = self.centers()
        if not centers:
            return {}
        scores = nearest_centers(
            drop_null_vectors(stream).select("message_id", "features"), centers
        )
        return {"scores": self._append(scores.drop("square"), "scores")}

    def scores(self) -> DataFrame:
        """Return all scored messages."""
        schema = (
            "message_id bigint, features array<double>, cluster int, distance double"
        )
        return self._appended("scores", schema)
