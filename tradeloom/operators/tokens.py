"""Token counts over the comma-separated trade feed."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, inline, lit, window

from tradeloom.functions.text import tokens
from tradeloom.operators.relational import task_shard

PANE_SECONDS = 10
WINDOW_SECONDS = 60


def message_tokens(messages: DataFrame) -> DataFrame:
    """Explode messages into one (``arrival_time``, ``token``) row per token."""
    return messages.select("arrival_time", explode(tokens(col("value"))).alias("token"))


def token_counts(messages: DataFrame, batch_seconds: int = PANE_SECONDS) -> DataFrame:
    """Count the ``occurrences`` of each token per arrival batch."""
    batch_window = window("arrival_time", f"{batch_seconds} seconds")
    grouped = message_tokens(messages).groupBy(batch_window, "token")
    counts = grouped.agg(count("*").alias("occurrences"))
    return counts.select(col("window.end").alias("batch_end"), "token", "occurrences")


def sliding_counts(
    counts: DataFrame, size: int = WINDOW_SECONDS, slide: int = PANE_SECONDS
) -> DataFrame:
    """Roll up ``token_counts`` of ``slide`` seconds into sliding windows of ``size`` seconds.

    Only the pre-aggregated counts are replicated across overlapping windows, not every token.
    """
    if size % slide:
        raise ValueError(
            f"a window of {size} seconds is not a multiple of its slide of {slide}"
        )
    last_instant = col("batch_end") - expr("INTERVAL 1 MICROSECOND")
    windows = counts.groupBy(
        window(last_instant, f"{size} seconds", f"{slide} seconds"), "token"
    )
    return windows.agg(F.sum("occurrences").alias("occurrences")).select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "token",
        "occurrences",
    )


def frequent_tokens(messages: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find all tokens with relative frequency at least ``min_support``, and none below half of it.

    Most tokens, such as times and prices, occur once, so exact counts would shuffle the whole feed.
    Fixed-size frequent-item sketches are merged in two stages instead. A sketch tracking ``m``
    items has an error below ``3.5 / m`` of the total, under a quarter of ``min_support`` here.
    """
    max_items_tracked = math.ceil(16 / min_support)
    k = math.ceil(2 / min_support)
    shard_sketches = (
        messages.select(explode(tokens(col("value"))).alias("token"), task_shard())
        .groupBy("shard")
        .agg(
            expr(f"approx_top_k_accumulate(token, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    merged = shard_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_k = inline(expr(f"approx_top_k_estimate(sketch, {k})"))
    estimates = merged.select(top_k.alias("token", "estimate"), "total")
    return estimates.filter(col("estimate") >= 0.75 * min_support * col("total"))
