"""Score vectors against a given model and measure its fit and drift.

Operators that only compute sums also accept the output of ``count_distinct_vectors``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    lag,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_element_at,
    when,
)

from tradeloom.functions.vectors import (
    Centers,
    centers_literal,
    argmin,
    squared_distance,
    squared_distances,
)
from tradeloom.operators.features import multiplicity
from tradeloom.operators.relational import top_n_per_key
from tradeloom.operators.statistics import quantile_summary

# The default model for jobs: five centres over the four trade features.
BASELINE_CENTERS = (
    (0.75, 0.78, 0.75, 0.0),
    (0.75, 0.7, 0.72, 0.7),
    (0.8, 0.85, 0.72, 0.7),
    (0.75, 0.78, 0.85, 0.85),
    (0.75, 0.78, 0.1, 0.0),
)
EXAMPLES_PER_CLUSTER = 20
MAX_OUTLIERS = 100
OUTLIER_DECIMALS = 9

# Distance computations are unrolled for models with up to this many coordinates.
UNROLLED_COORDINATES = 100


def _with_nearest(vectors: DataFrame, sq_distances: Column) -> DataFrame:
    min_sq_distance = array_min("squares")
    nearest_cols = {
        "cluster": argmin(col("squares")),
        "square": min_sq_distance,
        "distance": sqrt(min_sq_distance),
    }
    return (
        vectors.withColumn("squares", sq_distances)
        .withColumns(nearest_cols)
        .drop("squares")
    )


def nearest_centers(vectors: DataFrame, centers: Centers) -> DataFrame:
    """Add the nearest ``cluster``, its ``distance`` and the squared distance (``square``).

    Ties go to the lowest cluster index. Centres are plan literals, so no join or shuffle is needed.
    """
    if sum(map(len, centers)) > UNROLLED_COORDINATES:
        sq_distances = squared_distances(col("features"), centers_literal(centers))
        return _with_nearest(vectors, sq_distances)

    # Non-nullable columns let Spark generate plain arithmetic without null checks.
    coordinates = {
        f"_x{i}": expr(f"coalesce(features[{i}], 0D)") for i in range(len(centers[0]))
    }

    def build_sq_distance_sql(center: Sequence[float]) -> str:
        deltas = (
            f"({x} - {float(c)!r}D)" for x, c in zip(coordinates, center, strict=True)
        )
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    sq_distances = expr(f"array({', '.join(map(build_sq_distance_sql, centers))})")
    return _with_nearest(vectors.withColumns(coordinates), sq_distances).drop(
        *coordinates
    )


def score_by_batch(vectors: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``cluster``, ``center`` and ``distance`` using the ``centers`` of each row's ``batch``.

    All three are null when ``centers`` is null.
    """
    sq_distances = squared_distances(col("features"), col("centers"))
    scored = _with_nearest(vectors.join(models, "batch"), sq_distances)
    nearest_cols = {
        "cluster": when(col("centers").isNotNull(), col("cluster")),
        "center": get("centers", "cluster"),
    }
    return scored.withColumns(nearest_cols).drop("centers")


def score_by_version(vectors: DataFrame, versions: DataFrame) -> DataFrame:
    """Apply ``score_by_batch`` with the model version active after each row's ``batch``."""
    return score_by_batch(
        vectors, versions.selectExpr("in_force_after AS batch", "centers")
    )


def cluster_sizes(vectors: DataFrame, centers: Centers, by: str) -> DataFrame:
    """Compute size, cost and mean distance per ``by`` group and cluster, including empty clusters.

    Each row also has the group's ``total_cost``.
    """
    weight = multiplicity(vectors)
    metrics = struct(
        F.sum(weight).alias("size"),
        F.sum(weight * col("square")).alias("cost"),
        (F.sum(weight * col("distance")) / F.sum(weight)).alias("mean_distance"),
    )
    non_empty = (
        nearest_centers(vectors, centers)
        .groupBy(by, "cluster")
        .agg(metrics.alias("fit"))
    )
    group_metrics = non_empty.groupBy(by).agg(
        map_from_entries(collect_list(struct("cluster", "fit"))).alias("fits"),
        F.sum("fit.cost").alias("total_cost"),
    )
    cluster_ids = explode(sequence(lit(0), lit(len(centers) - 1)))
    cluster_metrics = try_element_at("fits", "cluster")
    return group_metrics.withColumn("cluster", cluster_ids).select(
        by,
        "cluster",
        coalesce(cluster_metrics["size"], lit(0)).alias("size"),
        coalesce(cluster_metrics["cost"], lit(0.0)).alias("cost"),
        cluster_metrics["mean_distance"].alias("mean_distance"),
        "total_cost",
    )


def first_examples(
    vectors: DataFrame,
    centers: Centers,
    by: str,
    order_by: list[str],
    limit: int = EXAMPLES_PER_CLUSTER,
) -> DataFrame:
    """Return the first ``limit`` rows per ``by`` group and cluster, with their ``position``."""
    return top_n_per_key(
        nearest_centers(vectors, centers), [by, "cluster"], order_by, limit
    )


def top_outliers(
    vectors: DataFrame, centers: Centers, by: str, key: str, limit: int = MAX_OUTLIERS
) -> DataFrame:
    """Return the ``limit`` rows per ``by`` group that are farthest from their nearest centre.

    Distances are rounded for ranking, and ties are broken by ``key``.
    """
    order_by = [F.round("distance", OUTLIER_DECIMALS).desc(), key]
    return top_n_per_key(nearest_centers(vectors, centers), [by], order_by, limit)


def center_drift(vectors: DataFrame, centers: Centers, by: str) -> DataFrame:
    """Compute each cluster's ``mean`` and drift per ``by`` group.

    Drift is measured both from the model centre and from the cluster's previous mean.
    """
    weight = multiplicity(vectors)
    features = col("features")
    mean = array(
        *(F.sum(weight * features[i]) / F.sum(weight) for i in range(len(centers[0])))
    )
    means = (
        nearest_centers(vectors, centers)
        .groupBy(by, "cluster")
        .agg(F.sum(weight).alias("size"), mean.alias("mean"))
    )
    cluster_window = Window.partitionBy("cluster").orderBy(by)

    def distance_to(point: Column) -> Column:
        return sqrt(squared_distance(col("mean"), point))

    return means.withColumn("previous_mean", lag("mean").over(cluster_window)).select(
        *means.columns,
        distance_to(get(centers_literal(centers), "cluster")).alias("from_model"),
        lag(by).over(cluster_window).alias("previous"),
        distance_to(col("previous_mean")).alias("from_previous"),
    )


def distance_quantiles(vectors: DataFrame, centers: Centers) -> DataFrame:
    """Compute exact ``n`` and ``max_distance`` and approximate p50, p95 and p99 per cluster."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    summary = quantile_summary(
        nearest_centers(vectors, centers), "cluster", "distance", quantiles
    )
    return summary.drop("lowest").withColumnRenamed("highest", "max_distance")


def label_distribution(
    vectors: DataFrame, centers: Centers, label_col: str
) -> DataFrame:
    """Count ``legs`` per cluster and label.

    Each row also has its ``share`` of the cluster and the label's overall total (``label_legs``).
    """
    counts = (
        nearest_centers(vectors.fillna({label_col: ""}), centers)
        .groupBy("cluster", label_col)
        .agg(F.sum(multiplicity(vectors)).alias("legs"))
    )
    sizes = counts.groupBy("cluster").agg(F.sum("legs").alias("size"))
    size_by_cluster = sizes.agg(
        map_from_entries(collect_list(struct("cluster", "size")))
    )
    return counts.withColumn("sizes", size_by_cluster.scalar()).select(
        "cluster",
        label_col,
        get(centers_literal(centers), "cluster").alias("center"),
        "legs",
        (col("legs") / col("sizes")[col("cluster")]).alias("share"),
        F.sum("legs").over(Window.partitionBy(label_col)).alias("label_legs"),
    )
