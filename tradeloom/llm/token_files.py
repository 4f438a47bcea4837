"""Store token IDs in flat binary files that a trainer can memory-map.

Each folder contains ``manifest``, a Parquet table with one row per shard, and three headerless
little-endian files per shard:

- ``<name>.tokens``: the token IDs, as unsigned integers of ``width`` bytes;
- ``<name>.offsets``: each document's start offset, followed by the final end offset, as uint64;
- ``<name>.documents``: each document's ``doc_id``, as int64.

The manifest's ``token_base`` and ``document_base`` are prefix sums over the preceding shards, so
the shards can be read as one array. A retried task writes under a new name, and the manifest lists
only the attempt that Spark commits. The sum of the per-shard ``checksum`` values is a fingerprint
of the input rows, sort order and tokenizer.
"""

from collections.abc import Sequence
from functools import partial
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from tradeloom.llm.batching import map_batches, broadcast_tokenizer
from tradeloom.llm.kernels import shards
from tradeloom.llm.text import text_or_empty
from tradeloom.sources.folders import exists, full_uri
from tradeloom.sources.releases import drafted

DOCUMENTS_PER_BLOCK = 2048
# Maps Spark URI schemes to PyArrow schemes for the file systems that PyArrow can write to.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


def resolve_shard_uri(spark: SparkSession, folder: str) -> str:
    """Return the PyArrow URI that tasks use to open ``folder``. Raise on unsupported schemes."""
    scheme, _, path = full_uri(spark, folder).partition(":")
    if scheme not in ARROW_SCHEMES:
        raise ValueError(
            f"token files can lie on {', '.join(ARROW_SCHEMES)}, but not in {folder}"
        )
    return f"{ARROW_SCHEMES[scheme]}:{path}"


def _checksum(rows: DataFrame) -> int | None:
    return rows.agg(F.sum("checksum")).first()[0]


def write_token_files(
    documents: DataFrame,
    folder: str,
    *,
    order: Sequence[str] = (),
    tokenizer: str | None = None,
    special_as_text: bool = False,
    end_id: int = 0,
    n_shards: int | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and write sorted by ``order`` and ``doc_id``.

    Returns the manifest. If one already exists, the call is a no-op when the checksums match and
    raises ``FileExistsError`` otherwise. ``n_shards`` defaults to the session's shuffle partition
    count. Shards are streamed, so they can be of any size.

    Null or empty text is encoded as just ``end_id``, and long text is not truncated. Every row is
    written, including duplicates. Ties are broken by a hash of the text, and nulls sort first.
    Empty input produces an empty manifest.
    """
    if not 0 <= end_id < 1 << 32:
        raise ValueError(f"the end id must be an unsigned 32-bit integer, not {end_id}")
    spark = documents.sparkSession
    output_uri = resolve_shard_uri(spark, folder)
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer, special_as_text)
    max_id = max(
        end_id,
        *Tokenizer.from_str(tokenizer_bc.value["definition"]).get_vocab().values(),
    )
    width = 2 if max_id < 1 << 16 else 4

    sort_keys = {f"key_{index}": col(name) for index, name in enumerate(order)}
    sort_keys["doc_id"] = col("doc_id").cast("long")
    keyed_df = documents.select(
        *(key.alias(name) for name, key in sort_keys.items()),
        text_or_empty().alias("text"),
        # The source partition ID lets duplicate rows be distributed across multiple shards.
        spark_partition_id().alias("origin"),
    ).withColumn("digest", xxhash64("text"))
    config_hash = lit(crc32(repr((tokenizer_bc.value, end_id)).encode()))
    checksum = F.hash(config_hash, *sort_keys, "digest").alias("checksum")
    if exists(spark, f"{folder}/manifest"):
        if _checksum(keyed_df.select(checksum)) != _checksum(
            read_manifest(spark, folder)
        ):
            raise FileExistsError(f"{folder} holds other token files already")
        return read_manifest(spark, folder)

    sort_cols = [*sort_keys, "digest", "origin"]
    partitioned_df = keyed_df.repartitionByRange(
        *([n_shards] if n_shards else []), *sort_cols
    )
    shard_stats_df = map_batches(
        partitioned_df.sortWithinPartitions(*sort_cols).select(
            "doc_id", "text", checksum
        ),
        partial(shards.write_shard, output_uri, tokenizer_bc, end_id, width),
        "shard long, name string, n_documents long, n_tokens long, checksum long",
    )
    shard_window = Window.orderBy("shard")
    with drafted(spark, f"{folder}/manifest") as staging_path:
        shard_stats_df.select(
            "*",
            lit(width).alias("width"),
            (F.sum("n_documents").over(shard_window) - col("n_documents")).alias(
                "document_base"
            ),
            (F.sum("n_tokens").over(shard_window) - col("n_tokens")).alias(
                "token_base"
            ),
        ).write.parquet(staging_path)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest in ``folder``, which has one row per shard."""
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` contains little-endian unsigned 32-bit
    integers regardless of the stored width, and includes the end-of-document token ID.
    """
    block_starts = sequence(lit(0), col("n_documents") - 1, lit(DOCUMENTS_PER_BLOCK))
    block_size = least(col("n_documents") - col("first"), lit(DOCUMENTS_PER_BLOCK))
    manifest_df = read_manifest(spark, folder)
    blocks_df = manifest_df.withColumn("first", explode(block_starts)).select(
        "name", "width", "token_base", "first", block_size.alias("count")
    )
    n_partitions = max(manifest_df.count(), spark.sparkContext.defaultParallelism)
    return blocks_df.repartition(n_partitions, "token_base", "first").mapInArrow(
        partial(shards.read_blocks, resolve_shard_uri(spark, folder)),
        "doc_id long, start long, n_tokens long, ids binary",
    )
