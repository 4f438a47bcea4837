"""A size-bounded blocked Bloom filter, built and applied with native Spark functions only.

All bits of a key are in one 64-bit word (Putze et al., 2007), so a membership test is one lookup.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    collect_list,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

MAX_FILTER_BYTES = 64 << 20
BYTES_PER_KEY = 2
NUM_HASHES = 5
# Six hash bits index a bit within a word, and ten index a word within a row.
BIT_SHIFT, ROW_SHIFT = 6, 10


def _bit_mask(key_hash: Column, hash_index: int) -> Column:
    bit_index = shiftright(key_hash, hash_index * BIT_SHIFT).bitwiseAND(
        (1 << BIT_SHIFT) - 1
    )
    return call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))


def possible_matches(
    rows: DataFrame, stored: DataFrame, key: str, max_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return all ``rows`` whose ``key`` is in ``stored``, with a false positive rate of about 0.5%.

    The filter is broadcast and never exceeds ``max_bytes``. The false positive rate rises if the
    number of keys exceeds that capacity.
    """
    n_bytes = min(stored.count() * BYTES_PER_KEY, max_bytes - 1)
    n_words = (n_bytes // (8 << ROW_SHIFT) + 1) << ROW_SHIFT
    key_hash = xxhash64(key)
    word_index = shiftrightunsigned(key_hash, NUM_HASHES * BIT_SHIFT) % n_words
    mask = reduce(
        lambda a, b: a.bitwiseOR(b), (_bit_mask(key_hash, i) for i in range(NUM_HASHES))
    )
    zero_words = rows.sparkSession.range(n_words).select("id", lit(0))
    bloom_filter = (
        stored.select(word_index.alias("word"), mask.alias("bits"))
        .union(zero_words)
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(shiftright("word", ROW_SHIFT).alias("sieve_row"))
        .agg(
            sort_array(collect_list(struct("word", "bits")))["bits"].alias(
                "sieve_words"
            )
        )
    )
    word_bits = get(
        bloom_filter.sieve_words, (word_index % (1 << ROW_SHIFT)).cast("int")
    )
    might_contain = (shiftright(word_index, ROW_SHIFT) == bloom_filter.sieve_row) & (
        word_bits.bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")
