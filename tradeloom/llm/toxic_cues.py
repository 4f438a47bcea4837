"""Weak supervision: derive token-level tags from document-level labels.

Cues are words, stems and roots that are far more frequent in toxic documents. A token is tagged
toxic when it matches a cue and occurs in a toxic document. Examples have a numeric ``example`` id,
``tokens``, a ``toxic`` label and a ``weight``.
"""

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    greatest,
    left,
    lit,
    sequence,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from tradeloom.llm.kernels import chain
from tradeloom.llm.staging import Store
from tradeloom.llm.text import build_shingles

SEQUENCE_TOKENS = 16
MIN_ROOT_LENGTH = 3
# Texts that share two of their lowest trigram hashes are near-duplicate candidates.
COPY_WORDS, COPY_HASHES, COPY_HITS = 3, 8, 2


def downweight_near_duplicates(
    examples: DataFrame, store: Store, min_similarity: float = 0.5
) -> DataFrame:
    """Return a ``weight`` per ``example``, such that near-duplicates with the same label sum to 1.

    Otherwise every word of a heavily duplicated toxic text would become a cue. MinHash pairs each
    text with earlier candidates, which match if their trigram Jaccard similarity is at least
    ``min_similarity``.
    """
    shingles = sort_array(
        array_distinct(build_shingles(col("tokens"), COPY_WORDS, xxhash64))
    )
    shingle_sets = store(examples.select("example", "toxic", shingles.alias("grams")))
    min_hashes = explode(F.slice("grams", 1, COPY_HASHES)).alias("hash")
    # Each example has at most a few candidates, so the sample size bounds the number of pairs.
    candidate_pairs = broadcast(
        shingle_sets.select("example", "toxic", min_hashes)
        .withColumn(
            "original", F.min("example").over(Window.partitionBy("toxic", "hash"))
        )
        .filter(col("original") < col("example"))
        .groupBy("example", "original")
        .count()
        .filter(col("count") >= COPY_HITS)
        .drop("count")
    )
    candidate_sets = shingle_sets.selectExpr("example original", "grams others").join(
        candidate_pairs, "original", "semi"
    )
    n_shared = size(array_intersect("grams", "others"))
    canonical_ids = (
        shingle_sets.join(candidate_pairs, "example")
        .join(candidate_sets, "original")
        .filter(
            n_shared >= min_similarity * (size("grams") + size("others") - n_shared)
        )
        .select("example", "original")
        .union(shingle_sets.selectExpr("example", "example original"))
        .groupBy("example")
        .agg(F.min("original").alias("original"))
    )
    weight = 1 / count("*").over(Window.partitionBy("original"))
    return store(canonical_ids.select("example", weight.alias("weight")))


def _candidate_cues(token: Column) -> Column:
    """Return the token with a ``$`` end marker, its stems, and its roots marked with ``~``."""
    terminated = concat(token, lit("$"))
    stems = (substring(terminated, 1, length) for length in chain.STEM_LENGTHS)
    root_lengths = (
        greatest(F.length(token) - n, lit(MIN_ROOT_LENGTH))
        for n in chain.SUFFIX_LENGTHS
    )
    return array(
        terminated, *stems, *(concat(left(token, n), lit("~")) for n in root_lengths)
    )


def _with_cued_words(examples: DataFrame, cues: DataFrame, store: Store) -> DataFrame:
    """Add ``cued``: the distinct tokens that match a cue, or null if there are none."""
    words = examples.select("example", explode(array_distinct("tokens")).alias("word"))
    candidates = words.withColumn("cue", explode(_candidate_cues(col("word"))))
    matches = candidates.join(cues, "cue", "left_semi").groupBy("example")
    return examples.join(
        store(matches.agg(collect_set("word").alias("cued"))), "example", "left"
    )


def _class_weights() -> list[Column]:
    toxic = col("toxic").cast("int")
    indicators = {"bad": toxic, "good": 1 - toxic}
    return [
        F.sum(indicator * col("weight")).alias(name)
        for name, indicator in indicators.items()
    ]


def _cue_counts(examples: DataFrame) -> DataFrame:
    """Sum toxic (``bad``) and non-toxic (``good``) example weights for each mostly toxic cue."""
    example_cues = array_distinct(
        flatten(transform(array_distinct("tokens"), _candidate_cues))
    )
    postings = examples.select("toxic", "weight", explode(example_cues).alias("cue"))
    return (
        postings.groupBy("cue")
        .agg(*_class_weights())
        .filter("bad > 1.5 AND bad > good + 0.5")
    )


def _filter_significant_cues(
    counts: DataFrame, n_bad: float, n_good: float, min_lift: float
) -> DataFrame:
    if not (n_bad and n_good):
        return counts.select("cue").limit(0)
    bad = col("bad")
    good = col("good")
    total = n_bad + n_good
    log_likelihood_ratio = sum(
        when(
            observed > 0,
            observed * F.log(observed / (bad + good) * (total / class_size)),
        ).otherwise(0)
        for observed, class_size in ((bad, n_bad), (good, n_good))
    )
    meets_min_lift = bad / n_bad >= min_lift * good / n_good
    return counts.filter(
        meets_min_lift & (log_likelihood_ratio >= log(total) + 2)
    ).select("cue")


def find_cues(examples: DataFrame, store: Store, min_lift: float = 15.0) -> DataFrame:
    """Return a materialized table of every ``cue``, with no limit on its size.

    A cue must be at least ``min_lift`` times as frequent in toxic documents as in others, with a
    log-likelihood ratio that is significant for a vocabulary of this size. A second pass over the
    toxic documents with no match finds cues for rarer languages and types of abuse.
    """
    n_bad, n_good = examples.agg(*_class_weights()).first()
    counts = store(_cue_counts(examples))
    common_cues = _filter_significant_cues(counts, n_bad, n_good, min_lift)
    unmatched_df = _with_cued_words(
        examples.filter("toxic"), common_cues, store
    ).filter("cued IS NULL")
    unmatched_counts = (
        _cue_counts(unmatched_df).drop("good").join(counts.drop("bad"), "cue")
    )
    n_unmatched, _ = unmatched_df.agg(*_class_weights()).first()
    rare_cues = _filter_significant_cues(
        unmatched_counts.filter("bad > good + 0.5"), n_unmatched, n_good, min_lift
    )
    return store(common_cues.union(rare_cues))


def tag_by_cues(examples: DataFrame, cues: DataFrame, store: Store) -> DataFrame:
    """Split examples into tagged training sequences for ``toxicity.fit_tagger``.

    Sequences that contain a cue are flagged ``telling``. A toxic example with no cue is kept as a
    single sequence and flagged ``somewhere``, meaning the toxic positions are unknown.
    """
    cued_words = coalesce("cued", array())
    is_toxic_without_cue = col("toxic") & col("cued").isNull()
    chunk_size = when(is_toxic_without_cue, size("tokens")).otherwise(SEQUENCE_TOKENS)
    chunk_starts = sequence(lit(1), size("tokens"), chunk_size)
    chunks = transform(chunk_starts, lambda start: F.slice("tokens", start, chunk_size))
    tags = transform(
        "tokens", lambda token: col("toxic") & array_contains(cued_words, token)
    )
    return (
        _with_cued_words(examples, cues, store)
        .filter(size("tokens") > 0)
        .withColumn("tokens", explode(chunks))
        .select(
            "tokens",
            tags.alias("tags"),
            arrays_overlap("tokens", cued_words).alias("telling"),
            is_toxic_without_cue.alias("somewhere"),
            # Identical sequences already count once, so only unsplit near-duplicates need a weight.
            when(is_toxic_without_cue, col("weight")).alias("weight"),
        )
    )
