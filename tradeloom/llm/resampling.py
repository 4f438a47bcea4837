"""Importance resampling towards a target corpus (Xie et al., 2023).

The source and target are represented as hashed word n-gram counts (see ``kernels.word_grams``).
A document's weight is the mean log ratio of the two distributions over its features. Adding Gumbel
noise and taking the top-k scores then samples documents without replacement, with probability
proportional to importance.

Weights and scores are natural logs in fixed point (integer thousandths), so sums are
order-independent. The corpus is scanned twice, and only counts and scores are shuffled.
"""

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, floor, log, when

from tradeloom.llm.batching import map_batches, map_texts
from tradeloom.llm.kernels import word_grams
from tradeloom.llm.staging import (
    lasting,
    filter_by_id_and_digest,
    add_global_row_number,
    scratch,
    text_digest,
)
from tradeloom.llm.text import doc_id_hashes, text_or_empty

SCALE = 1_000
# Capped because the per-bucket log ratios are held on the driver and sent to every task.
MAX_BUCKETS = 1 << 22


class ImportanceModel(NamedTuple):
    """Scaled log ratios (``gains``) per hash bucket, for n-grams of up to ``longest`` words."""

    longest: int
    gains: list[int]


def _bucket_counts(texts: DataFrame, longest: int, n_buckets: int) -> list[int]:
    partial_counts = map_batches(
        texts.select(text_or_empty().alias("text")),
        partial(word_grams.count_buckets, longest, n_buckets),
        "bucket long, n_features long",
    )
    counts = dict(partial_counts.groupBy("bucket").sum("n_features").collect())
    return [counts.get(bucket, 0) for bucket in range(n_buckets)]


def fit_importance(
    documents: DataFrame,
    target: DataFrame,
    *,
    longest: int = 2,
    n_buckets: int = 10_000,
) -> ImportanceModel:
    """Fit target-to-source n-gram log ratios on both tables' ``text``, with add-one smoothing.

    Words are sequences of ASCII alphanumerics and non-ASCII characters; only A-Z is lowercased.
    A table with no words is treated as a uniform distribution.
    """
    if longest < 1 or not 1 <= n_buckets <= MAX_BUCKETS:
        raise ValueError(f"a feature needs a word, and from 1 to {MAX_BUCKETS} buckets")
    source_counts, target_counts = (
        _bucket_counts(df, longest, n_buckets) for df in (documents, target)
    )
    n_source = sum(source_counts) + n_buckets
    n_target = sum(target_counts) + n_buckets
    ratios = (
        (t + 1.0) * n_source / ((s + 1.0) * n_target)
        for s, t in zip(source_counts, target_counts)
    )
    return ImportanceModel(
        longest, [math.floor(SCALE * math.log(ratio)) for ratio in ratios]
    )


def score_importance(
    documents: DataFrame, model: ImportanceModel, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``n_words``, ``n_features``, ``weight`` and ``score``."""
    weighted = map_texts(
        documents.select("doc_id", text_digest(), "text"),
        partial(word_grams.weigh_texts, *model),
        "n_words long, n_features long, weight long",
    )
    (id_hash,) = doc_id_hashes(seed, 1)
    gumbel_noise = floor(-SCALE * log(-log((id_hash + 0.5) / 2.0**32)))
    return weighted.withColumn("score", col("weight") + gumbel_noise)


def sample_by_importance(
    documents: DataFrame,
    model: ImportanceModel,
    *,
    percent: int = 25,
    least_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Run ``score_importance`` and add a 1-based ``rank``, which is null for unsampled rows.

    Samples the top ``percent`` by score (rounded down) of rows with at least ``least_words`` words.
    Ties are broken by ascending id, nulls last, and a null id is hashed as an empty string. Null
    and empty texts have no features and weight 0; long texts are not truncated. Duplicate rows are
    each counted and ranked, other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"the percentage must be from 0 to 100, not {percent}")
    eligible = col("n_words") >= least_words
    with scratch(documents, "importance") as store:
        scores = store(score_importance(documents, model, seed))
        sample_size = percent * scores.filter(eligible).count() // 100
        order = [
            eligible.desc(),
            desc("score"),
            asc_nulls_last("doc_id"),
            col("digest"),
        ]
        ranked = add_global_row_number(scores, order, "rank", store)
        sample_rank = when(col("rank") <= sample_size, col("rank"))
        return lasting(ranked.withColumn("rank", sample_rank), "importance-draws")


def resample(
    documents: DataFrame, target: DataFrame, **sample_kwargs: int
) -> DataFrame:
    """Return the rows that ``sample_by_importance`` selects for ``target``, preserving all columns.

    Rows with the same id and text are kept or dropped together.
    """
    ranked = sample_by_importance(
        documents, fit_importance(documents, target), **sample_kwargs
    )
    return filter_by_id_and_digest(
        documents, ranked.filter(col("rank").isNotNull()), "left_semi"
    )
