"""A standalone scoring job that consumes the model table written by a separate training job."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter

from tradeloom.functions.json_values import json_text
from tradeloom.operators.features import drop_null_vectors
from tradeloom.operators.messages import with_features
from tradeloom.operators.relational import last_per_key
from tradeloom.operators.scoring import score_by_batch
from tradeloom.sources.bookmarks import JsonCheckpoint
from tradeloom.sources.model_table import ModelTable, TrainingProgress
from tradeloom.sources.topics import read_topic_stream, parse_topic_names
from tradeloom.sources.versions import REVISION_COLUMN
from tradeloom.streaming.batches import BatchedJob, BatchProgress, BatchRun
from tradeloom.streaming.job import Schedule

POLL_SECONDS = 0.5
SCORE_SCHEMA = (
    "message_id bigint, topic string, label string, batch_end timestamp, model_end timestamp, "
    "cluster int, distance double"
)


@dataclass(frozen=True, kw_only=True)
class ModelTableScoringJob(BatchedJob):
    """Scores each JSON trade with the latest version of ``model`` as of the trade's batch.

    A batch stays staged until the trainer has passed it, so scores do not depend on which job runs
    ahead. Later model versions do not affect existing scores. A batch and those after it are
    rescored only if late rows make the trainer reprocess it. The cluster is null if the model has
    no centroids yet.

    With ``lag_batches``, a trade is scored by the model from that many batches earlier. The trainer
    can then lag that far without delaying scores, and no model scores its own training data.
    """

    model: ModelTable
    lag_batches: int = 0

    def writers(
        self, stream: DataFrame, schedule: Schedule
    ) -> dict[str, DataStreamWriter]:
        """Build the query. Raise if ``lag_batches`` is negative or differs from the saved value."""
        if self.lag_batches < 0:
            raise ValueError(
                f"a scorer cannot be {-self.lag_batches} batches ahead of its model"
            )
        JsonCheckpoint(self.spark, self._path("settings")).fix(
            lag_batches=self.lag_batches
        )
        return super().writers(stream, schedule)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Extract each message's features, with its category as ``label`` if it is a string."""
        label = json_text(col("trade.category")).alias("label")
        parsed_df = with_features(stream, variants=["category"])
        return parsed_df.select(
            "message_id", "topic", "arrival_time", label, "features"
        )

    def process(self, batches_df: DataFrame, run: BatchRun) -> None:
        """Record the model version for each batch, then score with the recorded versions."""
        training_progress = self.model.progress()._replace(
            revisions=self._saved_position().followed
        )
        active_models = self.model.in_force(
            [batch - self._lag for batch in run.batches], training_progress
        )
        batch_models = active_models.withColumn("batch", col("batch") + self._lag)
        models = self._table("served").write(batch_models, run.revision)
        batch_end = timestamp_millis("batch").alias("batch_end")
        scores = score_by_batch(drop_null_vectors(batches_df), models).select(
            "message_id",
            "topic",
            "label",
            batch_end,
            "model_end",
            "cluster",
            "distance",
        )
        self._table("scores").write(scores, run.revision)

    def scores(self) -> DataFrame:
        """Return the latest score for each scored message."""
        table = self._table("scores", SCORE_SCHEMA)
        revisions = table.revisions()
        batch_models = self._table("served", "batch bigint").read_numbered(revisions)
        batch_revisions = batch_models.select(
            timestamp_millis("batch").alias("batch_end"), REVISION_COLUMN
        )
        latest_revisions = last_per_key(batch_revisions, ["batch_end"], REVISION_COLUMN)
        scores = table.read_numbered(revisions)
        latest_scores = scores.join(
            latest_revisions, ["batch_end", REVISION_COLUMN], "left_semi"
        )
        return latest_scores.select(*scores.columns).drop(REVISION_COLUMN)

    def waiting_batches(self) -> int:
        """Return the number of batches that have been read but not yet scored."""
        return len(self._saved_position().pending)

    def wait_for_trainer(
        self, schedule: Schedule, worth_waiting: Callable[[], bool]
    ) -> None:
        """Poll the trainer and score batches until none remain or ``worth_waiting()`` is false."""
        should_wait = True
        while should_wait and self.waiting_batches():
            if should_wait := worth_waiting():
                time.sleep(POLL_SECONDS)
            self.caught_up(schedule)

    @property
    def _lag(self) -> int:
        return self.lag_batches * self._rows.batch_millis

    def _advance(self, progress: BatchProgress, cutoff: int) -> None:
        training_progress = self.model.progress()
        if training_progress.revisions > progress.followed:
            progress = self._take_in(progress, training_progress)
        super()._advance(progress, min(cutoff, training_progress.passed + self._lag))

    def _take_in(
        self, progress: BatchProgress, training_progress: TrainingProgress
    ) -> BatchProgress:
        """Advance to the trainer's new revisions and queue the affected batches for rescoring."""
        new_revisions = range(progress.followed, training_progress.revisions)
        to_rescore = []
        first_batch = self.model.first_batch(new_revisions) if progress.runs else None
        if (
            first_batch is not None
            and first_batch + self._lag <= progress.last_processed
        ):
            first_batch += -first_batch % self._rows.batch_millis + self._lag
            to_rescore = self._rows.batches_between(
                first_batch, progress.last_processed
            )
        return self._save(
            progress,
            followed=training_progress.revisions,
            last_closed=min(progress.last_closed, training_progress.passed + self._lag),
            pending=progress.pending | dict.fromkeys(to_rescore, 0),
        )


def score_stream(
    spark: SparkSession,
    *,
    source: str,
    topics: str,
    model: str,
    folder: str,
    schedule: Schedule = Schedule(),
    lag_batches: int = 0,
    max_bytes: int | None = None,
    worth_waiting: Callable[[], bool] = lambda: False,
) -> ModelTableScoringJob:
    """Score trades from ``topics`` at ``source`` with the ``model`` table, writing to ``folder``.

    The model table need not exist yet. After the schedule ends, the job waits for the trainer only
    while ``worth_waiting()`` is true. Any remaining batches are scored on the next start.
    """
    required_args = {
        "source": source,
        "topics": parse_topic_names(topics),
        "model": model,
        "folder": folder,
    }
    if missing := [name for name, value in required_args.items() if not value]:
        raise ValueError(f"the scorer needs: {', '.join(missing)}")
    job = ModelTableScoringJob(
        spark, folder, model=ModelTable(spark, model), lag_batches=lag_batches
    )
    job.run(read_topic_stream(spark, source, topics, max_bytes=max_bytes), schedule)
    job.wait_for_trainer(schedule, worth_waiting)
    return job
