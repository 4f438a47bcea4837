"""Detection of short benchmark items inside long documents, using native Spark functions only.

An item's containment is the fraction of its distinct shingles that appear in a document. Jaccard
similarity tends to zero as documents grow, so the search uses containment directly:

1. Items are partitioned by size, in powers of two. An item's MinHash signature is its ``k`` lowest
   shingle hashes, where ``k`` exceeds the number of misses allowed for the partition's largest
   item. Items shorter than a shingle go in partitions whose shingle width equals their length.
2. A document's size determines which partitions it could match. Its sketch consists of its hashes
   up to the maximum used by those partitions' signatures.
3. Sketches are joined to signatures by broadcast, or else after a Bloom pre-filter. A document that
   contains an item must match its whole signature except for the allowed misses, so there are no
   false negatives.
4. Candidates are verified against the exact shingles.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_first,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    flatten,
    floor,
    inline,
    least,
    lit,
    log2,
    lower,
    md5,
    row_number,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tradeloom.llm.staging import (
    Store,
    broadcast_if_small,
    lasting,
    broadcast_or_salted_join,
    scratch,
    bloom_filter_join,
    exclude_doc_ids,
)
from tradeloom.llm.text import (
    SHINGLE_WORDS,
    SIMILARITY_THRESHOLD,
    to_fraction,
    let,
    build_shingles,
    text_or_empty,
    extract_words,
)
from tradeloom.operators.relational import compute_once

# Punctuation is only a delimiter, so items also match inside quotes, markup or JSON.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Candidates must match at least this many signature hashes, so a common phrase is not enough.
MIN_HITS = 4


def _normalized_words() -> Column:
    return extract_words(lower(text_or_empty()), WORD_PATTERN)


def _join_words(run: Column) -> Column:
    return array_join(run, " ")


def _map_shingle_widths(
    widths: Sequence[int], encode: Callable[[Column], Column]
) -> Column:
    """Build the text's ``shingles`` for each ``width``, applying ``encode`` to every shingle."""

    def build_for_width(words: Column, width: int) -> Column:
        shingles = build_shingles(words, width, encode)
        return struct(lit(width).alias("width"), shingles.alias("shingles"))

    return let(
        _normalized_words(),
        lambda words: array(*(build_for_width(words, width) for width in widths)),
    )


def _shingle_benchmark(
    benchmark: DataFrame, width: int, least_words: int, threshold: Fraction
) -> DataFrame:
    """Return each item's shingles, their ``width``, and a ``set_id`` shared by identical sets."""
    words = col("words")
    n_shingles = size("shingles").cast("long")
    tokenized = compute_once(
        benchmark.select("item_id", "text"), words=_normalized_words()
    )
    items = tokenized.filter(size(words) >= max(least_words, 1)).select(
        "item_id",
        least(size(words), lit(width)).alias("width"),
        sort_array(array_distinct(build_shingles(words, width, _join_words))).alias(
            "shingles"
        ),
        sort_array(array_distinct(build_shingles(words, width, xxhash64))).alias(
            "hashes"
        ),
    )
    return items.select(
        "*",
        unhex(md5(array_join("shingles", "\n"))).alias("set_id"),
        n_shingles.alias("n_item_shingles"),
        ceil(n_shingles * threshold.numerator / threshold.denominator).alias("needed"),
    )


def _build_signatures(
    shingle_sets: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Return one row per signature hash, with its item's minimum hit count and document size."""
    hashes = shingle_sets.withColumn("hash", explode("hashes")).drop(
        "shingles", "hashes"
    )
    shared_hashes = store(
        hashes.groupBy("hash").agg(count("*").alias("n_sets")).filter("n_sets > 1")
    )
    set_window = Window.partitionBy("set_id")
    partition = floor(log2("n_item_shingles"))
    target_length = floor(F.pow(2, partition + 1) * float(1 - threshold)) + MIN_HITS
    signature_length = least(target_length, count("*").over(set_window))
    # Rank shared template hashes last, or one phrase would make all those items candidates.
    rank = row_number().over(set_window.orderBy(asc_nulls_first("n_sets"), "hash"))
    ranked = broadcast_or_salted_join(
        hashes, shared_hashes, "hash", "left", "set_id"
    ).select(
        "set_id",
        "hash",
        "needed",
        "width",
        partition.alias("partition"),
        (signature_length - (col("n_item_shingles") - col("needed"))).alias(
            "least_hits"
        ),
        (rank <= signature_length).alias("chosen"),
    )
    return ranked.filter("chosen").drop("chosen")


def _build_sketches(
    documents: DataFrame, partitions: Sequence[Row], widths: Sequence[int]
) -> DataFrame:
    """Return one row per document ``hash``, up to the maximum of the size-compatible partitions."""
    max_hash = lit(None).cast("long")
    for partition in sorted(partitions, key=lambda row: row.highest):
        is_compatible = (col("width") == partition.width) & (
            col("size") >= partition.needed
        )
        max_hash = when(is_compatible, partition.highest).otherwise(max_hash)
    return (
        documents.select("doc_id", inline(_map_shingle_widths(widths, xxhash64)))
        .withColumn("size", size("shingles"))
        .select("doc_id", "width", "size", explode("shingles").alias("hash"))
        .filter(col("hash") <= max_hash)
        .drop("width")
    )


def _find_candidates(
    sketches: DataFrame, signatures: DataFrame, store: Store
) -> DataFrame:
    return (
        bloom_filter_join(
            sketches, signatures.drop("width", "partition"), "hash", store
        )
        .filter(col("size") >= col("needed"))
        .groupBy("doc_id", "set_id", "least_hits")
        .agg(count_distinct("hash").alias("hits"))
        .filter(col("hits") >= col("least_hits"))
        .select("doc_id", "set_id")
    )


def _verify_candidates(
    documents: DataFrame,
    candidates: DataFrame,
    shingle_sets: DataFrame,
    widths: Sequence[int],
) -> DataFrame:
    candidate_docs = documents.select("doc_id", "text").join(
        candidates, "doc_id", "left_semi"
    )
    shingled_docs = compute_once(
        candidate_docs,
        found=flatten(_map_shingle_widths(widths, _join_words)["shingles"]),
    )
    pairs = broadcast_or_salted_join(
        shingled_docs.join(candidates, "doc_id"), shingle_sets.drop("hashes"), "set_id"
    )
    n_shared = size(array_intersect("found", "shingles")).cast("long")
    verified = compute_once(pairs, n_shared=n_shared).filter(
        col("n_shared") >= col("needed")
    )
    containment = (col("n_shared") / col("n_item_shingles")).alias("containment")
    match = struct(containment, "n_shared", "n_item_shingles")
    return verified.select("doc_id", "set_id", match.alias("match"))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    threshold: float = SIMILARITY_THRESHOLD,
    width: int = SHINGLE_WORDS,
    least_words: int = 1,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` whose ``containment`` meets the threshold.

    Also returns ``n_shared`` and ``n_item_shingles``. Words are lower-cased runs of letters and
    digits, and texts are never truncated. An item with fewer than ``width`` words matches wherever
    all of them appear consecutively; raise ``least_words`` to ignore items such as "yes".

    Null texts, texts with no words and rows with a null ``doc_id`` never match; a null ``item_id``
    is passed through. The threshold is inclusive. For duplicate ids, the best match is kept. Empty
    input produces an empty result.
    """
    min_containment = to_fraction(threshold)
    with scratch(documents, "leak-search") as store:
        items = store(
            _shingle_benchmark(benchmark, width, least_words, min_containment)
        )
        shingle_sets = store(items.drop("item_id").distinct())
        signatures = store(_build_signatures(shingle_sets, min_containment, store))
        bounds = F.max("hash").alias("highest"), F.min("needed").alias("needed")
        partitions = signatures.groupBy("width", "partition").agg(*bounds).collect()
        widths = sorted({partition.width for partition in partitions}) or [width]

        candidates = store(
            _find_candidates(
                _build_sketches(documents, partitions, widths), signatures, store
            )
        )
        matches = store(
            _verify_candidates(
                documents, broadcast_if_small(candidates), shingle_sets, widths
            )
        )
        item_matches = broadcast_or_salted_join(
            matches, items.select("item_id", "set_id").distinct(), "set_id"
        )
        best_matches = item_matches.groupBy("doc_id", "item_id").agg(
            F.max("match").alias("match")
        )
        return lasting(best_matches.select("doc_id", "item_id", "match.*"), "leaks")


def drop_leaks(
    documents: DataFrame, benchmark: DataFrame, **search_options: float
) -> DataFrame:
    """Remove the documents flagged by ``find_leaks``, preserving all columns."""
    return exclude_doc_ids(
        documents, find_leaks(documents, benchmark, **search_options)
    )
