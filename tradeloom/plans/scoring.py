"""Plans that score the archive with a given model. Each accepts any number of cluster centers."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.functions.vectors import Centers
from tradeloom.operators.scoring import (
    BASELINE_CENTERS,
    EXAMPLES_PER_CLUSTER,
    MAX_OUTLIERS,
    center_drift,
    cluster_sizes,
    distance_quantiles,
    top_outliers,
    first_examples,
    nearest_centers,
)
from tradeloom.plans.common import (
    read_archive_vectors,
    count_vectors_by_date,
    read_dated_vectors,
)


def assign_clusters(
    spark: SparkSession, tables: str, centers: Centers = BASELINE_CENTERS
) -> DataFrame:
    """Return each archived trade's nearest cluster and its distance to that cluster's center."""
    scored = nearest_centers(read_archive_vectors(spark, tables), centers)
    return scored.select("row_id", "features", "cluster", "distance")


def daily_cluster_sizes(
    spark: SparkSession, tables: str, centers: Centers = BASELINE_CENTERS
) -> DataFrame:
    """Evaluate model fit per trading day: size, squared error and mean distance per cluster."""
    sizes = cluster_sizes(count_vectors_by_date(spark, tables), centers, "trade_date")
    return sizes.withColumnRenamed("total_cost", "day_cost")


def cluster_examples(
    spark: SparkSession,
    tables: str,
    centers: Centers = BASELINE_CENTERS,
    cap: int = EXAMPLES_PER_CLUSTER,
) -> DataFrame:
    """Return the first ``cap`` trades to arrive per day and cluster, as examples of the cluster."""
    vectors = read_dated_vectors(spark, tables)
    examples = first_examples(
        vectors, centers, "trade_date", ["arrival_time", "row_id"], cap
    )
    sizes = cluster_sizes(count_vectors_by_date(spark, tables), centers, "trade_date")
    examples_with_sizes = examples.join(sizes, ["trade_date", "cluster"])
    return examples_with_sizes.select(
        "trade_date", "cluster", "position", "row_id", "features", "size"
    )


def farthest_trades(
    spark: SparkSession,
    tables: str,
    centers: Centers = BASELINE_CENTERS,
    keep: int = MAX_OUTLIERS,
) -> DataFrame:
    """Return each day's top outlier trades, ranked by distance to the nearest center."""
    outliers = top_outliers(
        read_dated_vectors(spark, tables), centers, "trade_date", "row_id", keep
    )
    return outliers.select(
        "trade_date", "position", "row_id", "party", "symbol", "cluster", "distance"
    )


def daily_center_drift(
    spark: SparkSession, tables: str, centers: Centers = BASELINE_CENTERS
) -> DataFrame:
    """Measure the drift of each cluster's daily mean to detect a stale model."""
    drift = center_drift(count_vectors_by_date(spark, tables), centers, "trade_date")
    return drift.withColumnsRenamed({"mean": "day_center", "previous": "previous_date"})


def approx_distance_thresholds(
    spark: SparkSession, tables: str, centers: Centers = BASELINE_CENTERS
) -> DataFrame:
    """Compute approximate distance quantiles per cluster, for use as outlier thresholds."""
    return distance_quantiles(read_archive_vectors(spark, tables), centers)
