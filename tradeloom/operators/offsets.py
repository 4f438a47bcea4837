"""Track consumer progress and missing offsets in a message log.

Offsets are packed into 64-bit bitmap words. Words can be merged in any order and are grouped by
word index, so a hot partition is never sorted or processed in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    lit,
    shiftleft,
    shiftright,
)

OFFSET_BITMAP_SCHEMA = (
    "topic string, partition_no int, word bigint, bits bigint, received bigint, "
    "first_offset bigint, last_offset bigint, last_arrival timestamp"
)
_PARTITION = ("topic", "partition_no")


def build_offset_bitmaps(messages: DataFrame) -> DataFrame:
    """Build one bitmap row per partition and 64-offset range, setting a bit per offset seen."""
    offset = col("offset_no")
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), offset.bitwiseAND(63).cast("int")
    )
    return messages.groupBy(*_PARTITION, shiftright(offset, 6).alias("word")).agg(
        bit_or(bit).alias("bits"),
        count("*").alias("received"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        F.max("arrival_time").alias("last_arrival"),
    )


def summarize_offset_progress(bitmaps: DataFrame) -> DataFrame:
    """Return each partition's next offset and its counts of messages, missing offsets and gaps."""
    aggs = (
        F.sum("received").alias("received"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.max("last_arrival").alias("last_arrival"),
    )
    # Carry the highest (sign) bit into the next word so a run spanning both is counted once.
    carries = bitmaps.filter(col("bits") < 0).select(
        *_PARTITION, (col("word") + 1).alias("word"), lit(1).alias("carry")
    )
    merged = (
        bitmaps.withColumn("carry", lit(0))
        .unionByName(carries, allowMissingColumns=True)
        .groupBy(*_PARTITION, "word")
        .agg(bit_or("bits").alias("bits"), F.max("carry").alias("carry"), *aggs)
    )
    predecessor_mask = shiftleft("bits", 1).bitwiseOR(col("carry"))
    run_starts = bit_count(col("bits").bitwiseAND(bitwise_not(predecessor_mask)))
    partition_stats = merged.groupBy(*_PARTITION).agg(
        F.sum(run_starts).alias("runs"),
        F.sum(bit_count("bits")).alias("offsets"),
        *aggs,
    )
    next_offset = col("last_offset") + 1
    return partition_stats.select(
        *_PARTITION,
        "received",
        "first_offset",
        next_offset.alias("next_offset"),
        (next_offset - col("first_offset") - col("offsets")).alias("missing_offsets"),
        (col("runs") - 1).alias("gaps"),
        "last_arrival",
    )
