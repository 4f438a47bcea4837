"""Plans that fit clustering models to stored trades."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    get,
    lit,
    row_number,
    timestamp_millis,
    unix_date,
)

from tradeloom.functions.timestamps import batch_end_millis
from tradeloom.functions.vectors import Centers
from tradeloom.operators.features import feature_vectors, id_vectors
from tradeloom.operators.kmeans import (
    CLUSTERS,
    TOLERANCE,
    cluster_centers,
    fit_kmeans,
    refine_model,
)
from tradeloom.operators.messages import message_vectors
from tradeloom.operators.ml_kmeans import fit_ml_kmeans
from tradeloom.operators.reports import cluster_report
from tradeloom.operators.scoring import BASELINE_CENTERS, label_distribution
from tradeloom.operators.statistics import feature_scaling, standardise
from tradeloom.plans.common import (
    count_archive_vectors,
    read_dated_vectors,
    save,
    read_stored_messages,
)
from tradeloom.schemas import FEATURE_WEIGHTS, FEATURES, TRADES_TOPIC
from tradeloom.sources.folders import read_output
from tradeloom.sources.tables import read_table
from tradeloom.workspace import cached, frame_from_rows, materialize, new_scratch_path

# Features describing a trade's parties and instrument rather than its location.
RELATIONSHIP_WEIGHTS = (
    "party_weight",
    "counterparty_weight",
    "symbol_weight",
    "currency_weight",
)

# The default tolerance scaled to the magnitude of the smallest IDs: a currency's ID is its weight
# multiplied by 1e8.
ID_TOLERANCE = TOLERANCE * 1e8


def batch_kmeans_models(
    spark: SparkSession, tables: str, out: str | None = None, k: int = CLUSTERS
) -> DataFrame:
    """Fit a new model to each five-second batch and save the centres to the model history."""
    vectors = message_vectors(read_stored_messages(spark, tables, TRADES_TOPIC))
    batched = vectors.withColumn("batch", batch_end_millis(col("arrival_time")))
    clusters = cluster_centers(
        fit_kmeans(batched, len(FEATURES), [k], by="batch")
    ).select(
        timestamp_millis("batch").alias("batch_end"),
        "cluster",
        "n",
        "center",
        "size",
        "cost",
    )
    return save(clusters, out or new_scratch_path(spark, "models"), "models")


def id_clustering_cost(spark: SparkSession, tables: str, k: int = 2) -> DataFrame:
    """Cluster the archive by numeric bank and currency IDs, and report the squared error."""
    vectors = id_vectors(read_table(spark, tables, "trade_legs", spread=True))
    models = fit_kmeans(
        vectors, 3, [k], max_iterations=20, tolerance=ID_TOLERANCE, attempts=10
    )
    return cluster_centers(models).select(
        "cluster", "center", "size", "cost", "total_cost", "n"
    )


def best_of_restarts_score(
    spark: SparkSession,
    tables: str,
    k: int = 34,
    restarts: int = 10,
    prune: bool = False,
) -> DataFrame:
    """Run k-means restarts on the archive, score each by mean distance and flag the lowest cost."""
    legs = read_table(spark, tables, "trade_legs", spread=True)
    vectors = feature_vectors(legs, RELATIONSHIP_WEIGHTS)
    dimensions = len(RELATIONSHIP_WEIGHTS)
    ks = [k] * restarts
    models = fit_kmeans(
        vectors, dimensions, ks, max_iterations=20, attempts=1, prune=prune
    )
    is_best = row_number().over(Window.partitionBy("batch").orderBy("cost", "run")) == 1
    return models.select(
        "run", "centers", "cost", "score", "n", is_best.alias("chosen")
    )


def choose_cluster_count(
    spark: SparkSession,
    tables: str,
    ks: Sequence[int] = (2, 5, 10, 20, 34),
    prune: bool = False,
) -> DataFrame:
    """Compute cost and mean distance for each candidate k, to help choose the cluster count."""
    ks = sorted(ks)
    models = fit_kmeans(
        count_archive_vectors(spark, tables), len(FEATURES), ks, attempts=2, prune=prune
    )
    return models.select(
        get(lit(ks), "run").alias("k"), "centers", "cost", "score", "n"
    )


def cluster_category_mix(
    spark: SparkSession, tables: str, k: int = CLUSTERS
) -> DataFrame:
    """Cluster the archive and return each cluster's product category distribution."""
    vectors = materialize(count_archive_vectors(spark, tables, "category"), "vectors")
    model = fit_kmeans(vectors, len(FEATURES), [k]).first()
    shares = label_distribution(
        vectors, model.centers if model else BASELINE_CENTERS, "category"
    )
    return shares.withColumnRenamed("label_legs", "category_legs")


def kmeans_with_price(
    spark: SparkSession, tables: str, out: str | None = None, k: int = CLUSTERS
) -> DataFrame:
    """Cluster with price as a fifth feature, standardised so it does not dominate the weights.

    The scaling parameters are saved with the centres because scoring needs both.
    """
    feature_cols = (*FEATURE_WEIGHTS, "price")
    legs = read_table(spark, tables, "trade_legs", spread=True)
    with cached(feature_vectors(legs, feature_cols).select("features")) as vectors:
        means, stddevs = feature_scaling(vectors, len(feature_cols))
        scaled = standardise(vectors, means, stddevs)
        models = fit_kmeans(scaled, len(feature_cols), [k])
    scaling = lit(means).alias("means"), lit(stddevs).alias("deviations")
    clusters = cluster_centers(models).select(
        "cluster", "n", *scaling, "center", "size", "cost"
    )
    return save(clusters, out or new_scratch_path(spark, "model"), "model")


def export_ml_model(
    spark: SparkSession, tables: str, out: str | None = None, k: int = CLUSTERS
) -> DataFrame:
    """Fit a ``pyspark.ml`` model to the archive and save it for use by other Spark applications."""
    model = fit_ml_kmeans(count_archive_vectors(spark, tables), k)
    if model:
        model.save(f"{out or new_scratch_path(spark, 'model')}/kmeans")
    centers = enumerate(model.clusterCenters() if model else ())
    rows = (
        {"cluster": cluster, "center": center.tolist()} for cluster, center in centers
    )
    return frame_from_rows(spark, rows, "cluster int, center array<double>")


def refine_centers(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    centers: Centers = BASELINE_CENTERS,
) -> DataFrame:
    """Retrain a model with a warm start from its existing centres, keeping cluster IDs stable."""
    clusters = cluster_centers(
        refine_model(count_archive_vectors(spark, tables), centers)
    ).select("cluster", "center", "size", "cost", col("iterations").alias("rounds"))
    return save(clusters, out or new_scratch_path(spark, "model"), "model")


def replay_daily_reports(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    days: Sequence[str] | None = None,
) -> DataFrame:
    """Write a JSON cluster report for each archived trading day, and return all stored reports.

    If ``days`` (``yyyy-MM-dd``) is given, only those partitions are recomputed and overwritten.
    """
    path = f"{out or new_scratch_path(spark, 'replay')}/reports"
    legs = read_dated_vectors(spark, tables)
    if days is not None:
        legs = legs.filter(
            col("trade_date").isin([date.fromisoformat(day) for day in days])
        )
    batch = unix_date("trade_date").cast("bigint").alias("batch")
    with cached(legs.select(batch, "row_id", "features")) as vectors:
        reports = cluster_report(vectors, "row_id")
        trade_date = date_from_unix_date(col("batch").cast("int")).alias("trade_date")
        reports = reports.select(trade_date, *reports.columns[1:])
        writer = reports.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            "trade_date"
        )
        writer.json(path, "overwrite")
    return read_output(spark, path, reports.schema.toDDL(), "json").select(
        *reports.columns
    )
