"""Reusable relational operators that tolerate key skew."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    current_timestamp,
    inline,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tradeloom.functions.numbers import floor_div

TASK_SHARDS = 256
DEDUP_SHARDS = 256


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier.

    Catalyst pushes a filter below a projection by inlining the projected expression, so a JSON
    parse would be re-evaluated per reference. Filters on a generator's output are not pushed down.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(*other_cols, inline(array(struct(*columns))))


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    agg_fn: Callable[[str, str], Column],
) -> DataFrame:
    # Aggregating the keys like any other column forces a fresh shuffle in a downstream join.
    # AQE only splits skewed partitions when both join inputs come directly from a shuffle.
    grouped = df.groupBy(*(col(key).alias(f"group_{key}") for key in keys))
    deduplicated = grouped.agg(
        *(agg_fn(name, order_by).alias(name) for name in df.columns)
    )
    return deduplicated.select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key, using map-side aggregation.

    ``order_by`` values must be unique.
    """
    return _one_per_key(df, keys, order_by, min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key, using map-side aggregation.

    ``order_by`` values must be unique.
    """
    return _one_per_key(df, keys, order_by, max_by)


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of ``key``, suitable for the lookup side of a skewed join."""
    return first_per_key(df.select(key), [key], key)


def as_of_join(
    probes: DataFrame, history: DataFrame, time_col: str, bucket_size: int
) -> DataFrame:
    """Join each probe row to the ``latest`` row of ``history`` at or before its ``time_col``.

    Times must be integers and unique within ``history``. Both sides are unioned and sorted in time
    buckets of width ``bucket_size``. Only the last history row of each bucket is forward-filled
    into later buckets.
    """
    history_rows = history.select(time_col, struct("*").alias("entry"))
    probe_rows = probes.select(time_col, struct("*").alias("probe"))
    df = history_rows.unionByName(probe_rows, allowMissingColumns=True)
    df = df.withColumn("stretch", floor_div(col(time_col), bucket_size))
    last_entry = max_by("entry", when(col("entry").isNotNull(), col(time_col)))
    prior_window = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    buckets = df.groupBy("stretch").agg(last_entry.alias("last"))
    fallbacks = buckets.withColumn(
        "carried", last("last", ignorenulls=True).over(prior_window)
    )
    latest = last("entry", ignorenulls=True).over(
        Window.partitionBy("stretch").orderBy(time_col)
    )
    joined = df.join(fallbacks, "stretch").withColumn(
        "latest", coalesce(latest, "carried")
    )
    return joined.filter(col("probe").isNotNull()).select("probe.*", "latest")


def task_shard() -> Column:
    """Return a ``shard`` column derived from the partition id, so constant within a task.

    Grouping by it first merges large partial aggregates in two stages instead of one.
    """
    return (spark_partition_id() % TASK_SHARDS).alias("shard")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key, with a 1-based ``position``.

    Rows are ranked within task shards first, so the final ranking sees at most
    ``limit * TASK_SHARDS`` rows per key. Spark also applies limits up to 1000 before the shuffle.
    """

    def take_top_n(rows: DataFrame, *partition_cols: str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return rows.withColumn("position", position).filter(col("position") <= limit)

    sharded = df.withColumn("shard", task_shard())
    return take_top_n(take_top_n(sharded, *keys, "shard").drop("shard"), *keys)


def _deduplicate_arrow_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key within each Arrow batch, without a shuffle or any state."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(np.sort(first_indices["_row_min"].to_numpy()))

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | None = None,
    horizon_seconds: int | None = None,
) -> DataFrame:
    """Keep one row per key in a batch or streaming DataFrame.

    Streaming deduplication has no map-side step, so each task first drops duplicates locally.
    With ``salt_by``, the first stage runs in salted shards instead, so at most ``DEDUP_SHARDS``
    rows per key reach the final stage. The trade-off is that both stages keep each key in state.

    With ``horizon_seconds``, a key's state expires that long after it is read. The watermark uses
    processing time rather than event time, so no row is ever dropped as late.
    """
    keys = list(keys)
    if not df.isStreaming:
        return df.dropDuplicates(keys)
    if horizon_seconds is not None and horizon_seconds < 1:
        raise ValueError(f"a horizon lasts at least a second, not {horizon_seconds}")

    def drop_duplicates(rows: DataFrame, by: list[str]) -> DataFrame:
        return (
            rows.dropDuplicatesWithinWatermark
            if horizon_seconds
            else rows.dropDuplicates
        )(by)

    if salt_by is None:
        stream = _deduplicate_arrow_batches(df, keys)
    else:
        stream = df.withColumn("shard", pmod(xxhash64(salt_by), lit(DEDUP_SHARDS)))
    if horizon_seconds:
        timestamped = stream.withColumn("read_at", current_timestamp())
        stream = timestamped.withWatermark("read_at", f"{horizon_seconds} seconds")
    if salt_by is not None:
        stream = drop_duplicates(stream, [*keys, "shard"])
    return drop_duplicates(stream, keys).select(*df.columns)


def count_where(df: DataFrame, **conditions: Column) -> DataFrame:
    """Count the rows matching each named condition in a single pass, returning one row."""
    return df.agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
