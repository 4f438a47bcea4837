"""Utilities for materializing intermediate tables, skew-resistant joins and bounded sampling."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tradeloom.llm.bloom import possible_matches
from tradeloom.llm.text import text_or_empty
from tradeloom.sources.folders import locate, glob_paths
from tradeloom.workspace import materialize, new_scratch_path

BROADCAST_BYTES = 32 << 20
ROW_BYTES = 48
SLICE_ROWS = 128
# A key is salted only if it accounts for more than 1 / SALTED_PARTS of the rows.
SALTED_PARTS = 10_000

Store = Callable[[DataFrame], DataFrame]

_result_store: ContextVar[Store | None] = ContextVar("result_store", default=None)


def lasting(frame: DataFrame, purpose: str = "table") -> DataFrame:
    """Materialize a table that must outlive its operator because the result still reads it."""
    store = _result_store.get()
    return store(frame) if store else materialize(frame, purpose)


@contextmanager
def results_in(store: Store) -> Iterator[None]:
    """Redirect operator results to ``store`` within the block, so they are cleaned up with it."""
    token = _result_store.set(store)
    try:
        yield
    finally:
        _result_store.reset(token)


@contextmanager
def scratch(frame: DataFrame, purpose: str) -> Iterator[Store]:
    """Yield a ``Store`` that writes to a new shared scratch directory, deleted on exit."""
    spark, table_ids = frame.sparkSession, count()
    folder = new_scratch_path(spark, purpose)

    def store(table: DataFrame) -> DataFrame:
        path = f"{folder}/{next(table_ids)}"
        table.write.parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    try:
        yield store
    finally:
        file_system, location = locate(spark, folder)
        file_system.delete(location, True)


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed result from ``folder``, or run ``compute()`` and save its result there.

    Each attempt writes to a unique path, so partial output is never read and cannot block a retry.
    """
    if success_markers := glob_paths(spark, f"{folder}/attempt-*/_SUCCESS"):
        return spark.read.parquet(min(success_markers).removesuffix("/_SUCCESS"))
    path = f"{folder}/attempt-{uuid.uuid4().hex}"
    compute().write.parquet(path)
    return spark.read.parquet(path)


def _is_broadcastable(df: DataFrame, payload_bytes: Column | None) -> bool:
    row_bytes = (
        lit(ROW_BYTES)
        if payload_bytes is None
        else ROW_BYTES + coalesce(payload_bytes, lit(0))
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def _row_bytes() -> Column:
    return octet_length(to_json(struct("*")))


def broadcast_if_small(df: DataFrame, payload_bytes: Column | None = None) -> DataFrame:
    """Broadcast a materialized table if small, estimating ``ROW_BYTES + payload_bytes`` per row.

    Larger tables fall back to a shuffle join; for skewed keys, see ``broadcast_or_salted_join``.
    """
    return broadcast(df) if _is_broadcastable(df, payload_bytes) else df


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: str = "doc_id",
) -> DataFrame:
    """Run an inner or left join, salting hot keys in ``rows`` with a hash of ``spread_by``.

    Each key's salt count is proportional to its row count. Fewer than ``SALTED_PARTS`` keys can
    have multiple salts, which bounds both the broadcast hot-key list and the replication of
    ``table`` rows. The ``key`` column of ``rows`` is scanned twice.
    """
    with scratch(rows, "key-counts") as store:
        counts = store(rows.groupBy(xxhash64(key).alias("key_hash")).count())
        total = counts.agg(F.sum("count")).first()[0] or 0
        salt_count = ceil(col("count") / max(total / SALTED_PARTS, SLICE_ROWS)).alias(
            "n_salts"
        )
        hot_keys_arrow = (
            counts.select("key_hash", salt_count).filter(col("n_salts") > 1).toArrow()
        )
    hot_keys = broadcast(rows.sparkSession.createDataFrame(hot_keys_arrow))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("key_hash", xxhash64(key)).join(
            hot_keys, "key_hash", "left"
        )
        return joined.select(*df.columns, salt.alias("salt"))

    n_salts = coalesce("n_salts", lit(1))
    salted = add_salt(rows, pmod(xxhash64(spread_by), n_salts))
    replicated = add_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [key, "salt"], how).drop("salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: str = "doc_id",
) -> DataFrame:
    """Join to a materialized ``lookup`` table, broadcasting it if small and salting otherwise."""
    if _is_broadcastable(lookup, _row_bytes()):
        return rows.join(broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, how, spread_by)


def bloom_filter_join(
    rows: DataFrame, lookup: DataFrame, key: str, store: Store
) -> DataFrame:
    """Like ``broadcast_or_salted_join``, for sparse matches: Bloom-filter rows before shuffling."""
    if _is_broadcastable(lookup, _row_bytes()):
        return rows.join(broadcast(lookup), key)
    return salted_join(store(possible_matches(rows, lookup, key)), lookup, key)


def exclude_doc_ids(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is null or not in ``excluded``, preserving all columns."""
    ids = lasting(excluded.select("doc_id").distinct(), "unwanted-ids")
    return documents.join(
        broadcast_if_small(ids), documents.doc_id == ids.doc_id, "left_anti"
    )


def text_digest() -> Column:
    """Hash the text into a ``digest`` column to distinguish rows with duplicate or null ids."""
    return xxhash64(text_or_empty()).alias("digest")


def filter_by_id_and_digest(
    documents: DataFrame, listed: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join ``documents`` with ``listed`` on ``doc_id`` and ``text_digest``."""
    keys = lasting(listed.select("doc_id", "digest").distinct(), "listed-rows")
    join_condition = documents.doc_id.eqNullSafe(keys.doc_id) & (
        text_digest() == keys.digest
    )
    return documents.join(broadcast_if_small(keys), join_condition, how)


def add_global_row_number(
    df: DataFrame, order: Sequence[Column], name: str, store: Store
) -> DataFrame:
    """Add a 1-based global row number, sorted by ``order``, to a materialized table.

    Range partitions are numbered in parallel and offset by the sizes of preceding partitions, so
    only one row per partition is gathered and broadcast. Tied rows may span multiple partitions.
    """
    tagged = df.withColumn("origin", spark_partition_id())
    partitioned = tagged.repartitionByRange(*order, "origin")
    position_cols = {
        "task": spark_partition_id(),
        "counter": monotonically_increasing_id(),
    }
    rows = store(partitioned.sortWithinPartitions(*order).withColumns(position_cols))
    sizes = rows.groupBy("task").agg(
        F.count("*").alias("size"), F.max("counter").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("task")) - col("last")
    joined = rows.join(broadcast(sizes.select("task", offset.alias("shift"))), "task")
    return joined.select(*df.columns, (col("counter") + col("shift")).alias(name))


def bounded_sample(
    frame: DataFrame,
    by: str,
    key: str,
    limit: int,
    seed: int = 0,
    store: Store = lasting,
) -> DataFrame:
    """Sample up to ``limit`` distinct keys per ``by`` group by hash, returning one row per key.

    Adds ``draw`` (1-based rank in the sample) and ``population`` (distinct keys in the group). A
    pre-shuffle filter keeps slightly over ``limit`` rows per group, which are ranked in buckets.
    """
    sizes = frame.groupBy(by).agg(count_distinct(xxhash64(key)).alias("population"))
    group_key_bytes = octet_length(col(by).cast("string"))
    populations = broadcast_if_small(store(sizes), group_key_bytes)
    key_hash = xxhash64(lit(seed), key)
    estimated_rank = (key_hash / 2.0**64 + 0.5) * col("population")
    other_cols = [name for name in frame.columns if name not in (by, key)]
    candidates = (
        frame.join(populations, by)
        .filter(estimated_rank <= 1.2 * limit + 50)
        .groupBy(by, key, floor(estimated_rank / SLICE_ROWS).alias("slice"))
        .agg(F.min(struct("population", *other_cols)).alias("row"))
    )
    candidates = store(candidates)
    offset = F.sum("count").over(Window.partitionBy(by).orderBy("slice")) - col("count")
    buckets = (
        candidates.groupBy(by, "slice")
        .count()
        .select(by, "slice", offset.alias("earlier"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(by, "slice").orderBy(key_hash, key)
    )
    sample_rank = (col("earlier") + rank_in_bucket).alias("draw")
    ranked = candidates.join(buckets, [by, "slice"]).select(
        by, key, "row.*", sample_rank
    )
    return ranked.filter(col("draw") <= limit)
