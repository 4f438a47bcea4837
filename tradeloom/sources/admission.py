"""Rate limits for streaming sources.

A job caches and commits a micro-batch as a whole, so its size should scale with the cluster, not
with the backlog after an outage. Limits are in bytes because file and message sizes vary widely.
"""

from pyspark.sql import SparkSession

BYTES_PER_CORE = 64 << 20
# Estimated size, since Kafka limits are message counts. A JSON trade leg is slightly smaller.
MESSAGE_BYTES = 1 << 10


def _resolve_max_bytes(
    spark: SparkSession, max_items: int | None, max_bytes: int | None
) -> int:
    limits = [limit for limit in (max_items, max_bytes) if limit is not None]
    if len(limits) > 1 or any(limit < 1 for limit in limits):
        raise ValueError(
            f"a micro-batch takes one positive limit, in number or bytes: {limits}"
        )
    return max_bytes or BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def file_rate_limit_options(
    spark: SparkSession, max_files: int | None = None, max_bytes: int | None = None
) -> dict[str, int]:
    """Return reader options that rate-limit a file stream.

    The byte limit applies to on-disk size. A file that exceeds it gets its own micro-batch.
    """
    byte_limit = _resolve_max_bytes(spark, max_files, max_bytes)
    return (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": byte_limit}
    )


def kafka_rate_limit_options(
    spark: SparkSession, max_messages: int | None = None, max_bytes: int | None = None
) -> dict[str, int]:
    """Return reader options that rate-limit Kafka and split hot partitions across tasks."""
    byte_limit = _resolve_max_bytes(spark, max_messages, max_bytes)
    return {
        "maxOffsetsPerTrigger": max_messages or max(byte_limit // MESSAGE_BYTES, 1),
        "maxRecordsPerPartition": BYTES_PER_CORE // MESSAGE_BYTES,
    }
