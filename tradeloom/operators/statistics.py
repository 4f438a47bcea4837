"""Per-group counts, moments and quantiles, computed with map-side partial aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    timestamp_millis,
    when,
)

from tradeloom.functions.text import has_text
from tradeloom.functions.timestamps import BATCH_SECONDS, batch_end_millis
from tradeloom.operators.messages import with_features
from tradeloom.operators.relational import task_shard
from tradeloom.schemas import FEATURES

STATS_SCHEMA = (
    "feature string, n bigint, mean double, variance double, nonzeros bigint, "
    "lowest double, highest double"
)
_STAT_EXPRESSIONS = (
    "count(*) AS n",
    "avg(features[{i}]) AS mean",
    "if(min(features[{i}]) < max(features[{i}]), var_samp(features[{i}]), 0D) AS variance",
    "count_if(features[{i}] <> 0) AS nonzeros",
    "min(features[{i}]) AS lowest",
    "max(features[{i}]) AS highest",
)
BATCHES_PER_CHUNK = 100_000

# A KLL sketch of this size has a rank error within 0.05% at 99% confidence.
QUANTILE_SKETCH_SIZE = 6_000


def feature_summary(
    vectors: DataFrame, by: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one row per ``by`` group, with a ``STATS_SCHEMA`` struct per feature in ``stats``.

    The variance is the sample variance, and is exactly 0 when all values are equal.
    """
    stats = array(
        *(
            struct(
                lit(name).alias("feature"),
                *(expr(sql.format(i=i)) for sql in _STAT_EXPRESSIONS),
            )
            for i, name in enumerate(features)
        )
    )
    return vectors.groupBy(by).agg(stats.alias("stats"))


def feature_stats(
    vectors: DataFrame, by: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Explode ``feature_summary`` into one row per ``by`` group and feature."""
    return feature_summary(vectors, by, features).select(by, inline("stats"))


def cumulative_stats(stats: DataFrame, by: str) -> DataFrame:
    """Compute running ``n``, ``mean`` and ``variance`` from ``feature_stats``, in ``by`` order.

    Means are shifted by the first mean to avoid catastrophic cancellation in the sum of squares.
    The window holds one row per batch, regardless of batch size.
    """
    window = (
        Window.partitionBy("feature")
        .orderBy(by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    n = col("n")
    delta = col("mean") - col("origin")
    running_totals = stats.withColumn("origin", first("mean").over(window)).select(
        by,
        "feature",
        "origin",
        F.sum(n).over(window).alias("n"),
        F.sum(n * delta).over(window).alias("gaps"),
        F.sum((n - 1) * col("variance") + n * delta * delta)
        .over(window)
        .alias("squares"),
        (F.min("lowest").over(window) < F.max("highest").over(window)).alias("varies"),
    )
    variance = (col("squares") - col("gaps") * col("gaps") / n) / (n - 1)
    return running_totals.select(
        by,
        "feature",
        "n",
        (col("origin") + col("gaps") / n).alias("mean"),
        when(col("varies"), greatest(variance, lit(0.0)))
        .otherwise(0.0)
        .alias("variance"),
    )


def feature_scaling(
    vectors: DataFrame, dimensions: int
) -> tuple[list[float], list[float]]:
    """Return each feature's mean and sample standard deviation, or zeros for empty input."""
    feature_names = [str(i) for i in range(dimensions)]
    summary = feature_summary(
        vectors.withColumn("all", lit(True)), "all", feature_names
    ).first()
    if summary is None:
        return [0.0] * dimensions, [0.0] * dimensions
    return [s.mean for s in summary.stats], [s.variance**0.5 for s in summary.stats]


def standardise(
    vectors: DataFrame, means: Sequence[float], stddevs: Sequence[float]
) -> DataFrame:
    """Convert ``features`` to z-scores. Zero-variance features become 0."""
    scaled = (
        (col("features")[i] - mean) / stddev if stddev else lit(0.0)
        for i, (mean, stddev) in enumerate(zip(means, stddevs, strict=True))
    )
    return vectors.withColumn("features", array(*scaled))


def quantile_summary(
    df: DataFrame, by: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact ``n``, ``lowest`` and ``highest`` and approximate quantiles per ``by`` group.

    ``value_col`` must be a bigint or double column without nulls. Each estimate is an input value.
    """
    dtype = dict(df.dtypes)[value_col]
    shard_sketches = (
        df.select(by, col(value_col).alias("x"), task_shard())
        .groupBy(by, "shard")
        .agg(
            F.count("*").alias("n"),
            F.min("x").alias("lowest"),
            F.max("x").alias("highest"),
            expr(f"kll_sketch_agg_{dtype}(x, {QUANTILE_SKETCH_SIZE}) AS sketch"),
        )
    )
    merge_sql = f"kll_merge_agg_{dtype}(sketch, {QUANTILE_SKETCH_SIZE})"
    return shard_sketches.groupBy(by).agg(
        F.sum("n").alias("n"),
        F.min("lowest").alias("lowest"),
        *(
            expr(f"kll_sketch_get_quantile_{dtype}({merge_sql}, {rank}D)").alias(name)
            for name, rank in quantiles.items()
        ),
        F.max("highest").alias("highest"),
    )


def _generate_batch_range(messages: DataFrame, batch_seconds: int) -> DataFrame:
    """Generate every ``batch`` from the first message to the last, in chunks of bounded size."""
    batch = batch_end_millis(col("arrival_time"), batch_seconds)
    step_ms = batch_seconds * 1_000
    chunk_ms = step_ms * BATCHES_PER_CHUNK
    bounds = messages.agg(F.min(batch).alias("first"), F.max(batch).alias("last"))
    chunk_starts = explode(sequence("first", "last", lit(chunk_ms))).alias("start")
    chunk_end = least(col("last"), col("start") + chunk_ms - step_ms)
    chunks = bounds.select(chunk_starts, "last").repartition("start")
    return chunks.select(
        explode(sequence("start", chunk_end, lit(step_ms))).alias("batch")
    )


def intake_outcome() -> Column:
    """Classify a message from ``with_features`` as ``accepted``, ``rejected`` or ``empty``."""
    return (
        when(col("features").isNotNull(), "accepted")
        .when(has_text(col("value")), "rejected")
        .otherwise("empty")
    )


def intake_totals(
    counts: DataFrame, messages: DataFrame, batch_seconds: int
) -> DataFrame:
    """Sum ``count`` by ``batch`` and ``outcome`` for every batch in the messages' time range."""
    padded = counts.unionByName(
        _generate_batch_range(messages, batch_seconds), allowMissingColumns=True
    )
    outcome, count = col("outcome"), col("count")
    conditions = {"received": outcome.isNotNull()}
    conditions |= {name: outcome == name for name in ("empty", "rejected", "accepted")}
    return padded.groupBy(timestamp_millis("batch").alias("batch_end")).agg(
        *(
            F.sum(when(cond, count).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        )
    )


def intake_counts(messages: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Count ``received``, ``empty``, ``rejected`` and ``accepted`` messages per arrival batch.

    Batches with no messages between the first message and the last are zero-filled.
    """
    counts = with_features(messages).select(
        batch_end_millis(col("arrival_time"), batch_seconds).alias("batch"),
        intake_outcome().alias("outcome"),
        lit(1).alias("count"),
    )
    return intake_totals(counts, messages, batch_seconds)
