"""Plans that train or apply a clustering model on a stream.

Rerunning a plan with the same ``out`` resumes from its saved model. While the input is still
growing, pass ``complete=False`` so that the last batch is not finalised.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tradeloom.functions.vectors import Centers, centers_literal
from tradeloom.operators.features import (
    DELIMITED_FEATURES,
    with_delimited_features,
    with_line_features,
)
from tradeloom.operators.messages import with_features
from tradeloom.operators.online_kmeans import Forgetting, OnlineKMeans
from tradeloom.operators.scoring import BASELINE_CENTERS
from tradeloom.plans.common import count_archive_vectors, read_message_stream
from tradeloom.schemas import DELIMITED_TOPIC, FEATURES, TEST_TOPIC, TRADES_TOPIC
from tradeloom.session import session_settings, get_missing_defaults
from tradeloom.sources.tables import stream_table, table_path
from tradeloom.streaming.following import score_stream
from tradeloom.streaming.job import Schedule
from tradeloom.streaming.models import (
    FixedModelScoringJob,
    ModelTraining,
    TrainAndScoreJob,
)
from tradeloom.workspace import new_scratch_path

# Twelve 5-second batches: data from one minute ago has half the weight.
MINUTE_HALF_LIFE = Forgetting.half_life(12)


def _train_on_trades(
    spark: SparkSession,
    tables: str,
    out: str | None,
    trainer: OnlineKMeans,
    complete: bool,
) -> DataFrame:
    job = ModelTraining(spark, out or new_scratch_path(spark, "model"), trainer=trainer)
    trades = read_message_stream(spark, tables, TRADES_TOPIC)
    return job.run(with_features(trades), Schedule(final=complete)).history()


def streaming_kmeans_half_life(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    centers: Centers = BASELINE_CENTERS,
    forgetting: Forgetting = MINUTE_HALF_LIFE,
    complete: bool = True,
) -> DataFrame:
    """Update the given centres on each batch, decaying the weight of older trades."""
    trainer = OnlineKMeans(len(FEATURES), centers=centers, forgetting=forgetting)
    history = _train_on_trades(spark, tables, out, trainer, complete).filter(
        col("version") > 0
    )
    return history.select("batch_end", "cluster", "received", "center", "weight")


def streaming_kmeans_revive_clusters(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    k: int = 5,
    forgetting: Forgetting = MINUTE_HALF_LIFE,
    seed: int = 1,
    complete: bool = True,
) -> DataFrame:
    """Train from random centres, splitting the highest-weight cluster to replace a dying cluster.

    Returns one row per version and cluster; ``split_from`` marks a reinitialised cluster.
    """
    trainer = OnlineKMeans(
        len(FEATURES), k, forgetting=forgetting, revive=True, seed=seed
    )
    return _train_on_trades(spark, tables, out, trainer.with_random_centers(), complete)


def train_from_vector_folder(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    k: int = 5,
    complete: bool = True,
) -> DataFrame:
    """Incrementally train a model on vector text files and return the history of its centres."""
    trainer = OnlineKMeans(len(FEATURES), k)
    job = ModelTraining(spark, out or new_scratch_path(spark, "model"), trainer=trainer)
    vectors = with_line_features(stream_table(spark, tables, "vector_lines"))
    job.run(vectors, Schedule(final=complete))
    return job.history().select(
        "version", "cluster", "batch_end", "center", "weight", "seen"
    )


def stream_train_and_predict(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    k: int = 34,
    complete: bool = True,
) -> DataFrame:
    """Train on the comma-separated feed in 2-second batches and predict each message's cluster.

    Returns the model history; ``predicted`` counts the batch's messages assigned to each cluster.
    """
    job = TrainAndScoreJob(
        spark,
        out or new_scratch_path(spark, "model"),
        trainer=OnlineKMeans(len(DELIMITED_FEATURES), k),
        batch_seconds=2,
        training_topic=DELIMITED_TOPIC,
        scored_topic=DELIMITED_TOPIC,
    )
    feed = read_message_stream(spark, tables, DELIMITED_TOPIC)
    job.run(with_delimited_features(feed), Schedule(final=complete))
    counts = (
        job.scores().groupBy("batch_end", "cluster").agg(count("*").alias("predicted"))
    )
    history = (
        job.history()
        .join(counts, ["batch_end", "cluster"], "left")
        .fillna({"predicted": 0})
    )
    return history.select(
        "version", "cluster", "batch_end", "center", "weight", "predicted"
    )


def score_test_stream(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    centers: Centers = BASELINE_CENTERS,
    complete: bool = True,
) -> DataFrame:
    """Score labelled test messages against the latest centres trained on the live topic."""
    job = TrainAndScoreJob(
        spark,
        out or new_scratch_path(spark, "model"),
        trainer=OnlineKMeans(len(FEATURES), centers=centers),
        training_topic=TRADES_TOPIC,
        scored_topic=TEST_TOPIC,
    )
    trades = read_message_stream(spark, tables, f"{TRADES_TOPIC},{TEST_TOPIC}")
    labelled = with_features(trades, ["category"]).withColumn(
        "label", col("trade.category")
    )
    return job.run(labelled, Schedule(final=complete)).scores()


def score_from_model_table(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    lag_batches: int = 0,
    complete: bool = True,
) -> DataFrame:
    """Score live and test trades against a model table updated by a separate training job.

    The jobs run concurrently and track progress independently; the scorer waits for the trainer.
    """
    out = out or new_scratch_path(spark, "following")
    schedule = Schedule(final=complete)
    with session_settings(spark, get_missing_defaults(spark)), ThreadPoolExecutor(
        1
    ) as pool:
        training_future = pool.submit(
            streaming_kmeans_half_life,
            spark,
            tables,
            f"{out}/trainer",
            complete=complete,
        )
        scorer = score_stream(
            spark,
            source=table_path(tables, "messages"),
            topics=f"{TRADES_TOPIC},{TEST_TOPIC}",
            model=f"{out}/trainer/model",
            folder=f"{out}/scorer",
            schedule=schedule,
            lag_batches=lag_batches,
            worth_waiting=lambda: not training_future.done(),
        )
        training_future.result()
        # Late data may have made the trainer reprocess batches that the scorer did not wait for.
        scorer.caught_up(schedule)
    return scorer.scores()


def model_fit_on_unseen_batches(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    lag_batches: int = 1,
    complete: bool = True,
) -> DataFrame:
    """Evaluate the live model on each batch before training on it, to detect model drift."""
    scores = score_from_model_table(spark, tables, out, lag_batches, complete)
    return scores.groupBy("batch_end", "topic", "model_end").agg(
        count("*").alias("n"),
        avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
        F.sum(col("distance") * col("distance")).alias("cost"),
    )


def train_archive_score_stream(
    spark: SparkSession, tables: str, out: str | None = None, k: int = 5
) -> DataFrame:
    """Train once on the archive, then score live trades with the saved model."""
    job = FixedModelScoringJob(spark, out or new_scratch_path(spark, "scores"))
    job.train_once(count_archive_vectors(spark, tables), len(FEATURES), k)
    scores = job.run(
        with_features(read_message_stream(spark, tables, TRADES_TOPIC))
    ).scores()
    centers = (
        centers_literal(job.centers()).cast("array<array<double>>").alias("centers")
    )
    return scores.select("message_id", "features", centers, "cluster", "distance")
