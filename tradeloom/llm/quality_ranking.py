"""A Bradley-Terry quality classifier trained on pairwise preferences.

A document's strength is a weighted sum of its features, and the probability that one document is
preferred to another is the sigmoid of their difference in strength. Strengths are only defined up
to an additive constant, so the acceptance threshold is a quantile of the corpus's strengths.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tradeloom.llm.batching import map_texts
from tradeloom.llm.calibration import MAX_SCORE, clamp_score, score_histogram, sigmoid
from tradeloom.llm.fitting import as_matrix, dot, fit_logistic
from tradeloom.llm.kernels.style import measure_style
from tradeloom.llm.staging import (
    bounded_sample,
    lasting,
    filter_by_id_and_digest,
    results_in,
    scratch,
    text_digest,
)

# Strength is piecewise linear in each feature, with breakpoints at these values.
KNOTS = (0.0, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7)
PASS_SCORE = 0.7


def style_features(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``n_words`` and full-text style ``features``."""
    texts = documents.select("doc_id", text_digest(), "text")
    return map_texts(texts, measure_style, "n_words long, features array<float>")


def _piecewise_linear_basis(features_col: str) -> Column:
    """Expand each feature into one linear ramp per knot interval, clipped to [0, 1]."""
    intervals = list(zip(KNOTS, (*KNOTS[1:], 1.0), strict=True))

    def expand_feature(value: Column) -> Column:
        scaled = ((value - low) / (high - low) for low, high in intervals)
        return array(*(least(greatest(x, lit(0.0)), lit(1.0)) for x in scaled))

    return flatten(transform(features_col, expand_feature))


def preferences_from_labels(
    labels: DataFrame, *, max_per_class: int = 5_000, pairs_per_doc: int = 4
) -> DataFrame:
    """Build preference pairs of a ``winner`` (``label`` 1) and a ``loser`` (``label`` 0).

    Samples up to ``max_per_class`` documents per class, then pairs each majority-class document
    round-robin with ``pairs_per_doc`` minority-class ones. Other labels and null ids are ignored.
    """
    valid = (
        labels.select("doc_id", col("label").cast("int"))
        .dropna()
        .filter("label IN (0, 1)")
    )
    sampled = lasting(
        bounded_sample(valid, "label", "doc_id", max_per_class), "contestants"
    )
    counts = {0: 0, 1: 0} | dict(sampled.groupBy("label").count().collect())
    minority = min(counts, key=counts.get)
    pair_offset = explode(sequence(lit(1), lit(pairs_per_doc))).alias("turn")
    join_key = (
        pmod(col("draw") * pairs_per_doc + col("turn"), lit(max(counts[minority], 1)))
        + 1
    )
    roles = {0: "loser", 1: "winner"}
    minority_docs = sampled.filter(col("label") == minority)
    majority_docs = sampled.filter(col("label") != minority).select(
        "doc_id", "draw", pair_offset
    )
    return (
        majority_docs.select(
            col("doc_id").alias(roles[1 - minority]), join_key.alias("draw")
        )
        .join(
            minority_docs.select(col("doc_id").alias(roles[minority]), "draw"), "draw"
        )
        .select("winner", "loser")
    )


def fit_ranker(
    features: DataFrame,
    preferences: DataFrame,
    *,
    max_pairs: int = 20_000,
    ridge: float = 1.0,
) -> list[float]:
    """Fit weights that minimize the logistic loss on pairwise feature differences.

    Samples up to ``max_pairs`` distinct pairs by hash. Returns an empty list if there are none.
    """
    pairs = preferences.select("winner", "loser").dropna().distinct()
    pairs = pairs.orderBy(xxhash64("winner", "loser")).limit(max_pairs)
    pairs = lasting(pairs, "preference-pairs")
    paired_ids = pairs.select(explode(array("winner", "loser")).alias("doc_id"))
    sampled = features.join(broadcast(paired_ids), "doc_id", "left_semi")
    sampled = sampled.groupBy("doc_id").agg(F.min("features").alias("features"))
    for role in ("winner", "loser"):
        side = sampled.select(
            col("doc_id").alias(role),
            _piecewise_linear_basis("features").alias(f"of_{role}"),
        )
        pairs = pairs.join(side, role)
    difference = zip_with("of_winner", "of_loser", lambda a, b: (a - b).cast("float"))
    table = pairs.select("winner", "loser", difference.alias("difference")).toArrow()
    if not len(table):
        return []
    table = table.sort_by([("winner", "ascending"), ("loser", "ascending")])
    return fit_logistic(as_matrix(table["difference"]), ridge).tolist()


def score_documents(features: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Replace the feature columns with ``strength``; rows with no words get ``-MAX_SCORE``."""
    strength = when(
        col("n_words") > 0,
        clamp_score(dot(_piecewise_linear_basis("features"), weights)),
    )
    ranked = features.withColumn("strength", strength.otherwise(-MAX_SCORE))
    return ranked.drop("n_words", "features")


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    preferences: DataFrame | None = None,
    reject_quantile: float | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``strength``, ``score`` (0 to 1) and ``accepted``.

    ``labels`` has ``doc_id`` and ``label`` (1 for good, 0 for bad) and is used to derive
    ``preferences`` if none are given. Among texts with words, the bottom ``reject_quantile`` by
    strength are rejected; the default is the quantile that best matches the labels. Scores are
    calibrated to equal ``PASS_SCORE`` at that threshold.

    Null and empty texts score 0, and long texts are not truncated. Tied and duplicate rows get the
    same prediction. If either class is missing, every text with words is accepted. Empty input
    returns no rows.
    """
    with scratch(documents, "style-features") as store:
        features = store(style_features(documents))
        with results_in(store):
            if preferences is None:
                preferences = preferences_from_labels(
                    labels.join(features, "doc_id", "left_semi")
                )
            weights = fit_ranker(features, preferences)
        ranked = lasting(score_documents(features, weights), "strengths")

    strength = col("strength")
    deduped_labels = labels.groupBy("doc_id").agg(
        F.min(col("label").cast("int")).alias("label")
    )
    labeled = ranked.filter(strength > -MAX_SCORE).join(
        deduped_labels, "doc_id", "left"
    )
    histogram = score_histogram(labeled, strength, col("label") == 1)
    quantile = histogram.best_quantile() if reject_quantile is None else reject_quantile
    threshold = histogram.cut_at(quantile)
    score = sigmoid(strength - threshold + math.log(PASS_SCORE / (1 - PASS_SCORE)))
    scored = ranked.withColumn(
        "score", when(strength > -MAX_SCORE, score).otherwise(0.0)
    )
    return scored.withColumn("accepted", col("score") >= PASS_SCORE)


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows accepted by ``classify_quality``, preserving all columns.

    Each row is filtered on its own text, even if its id is null or duplicated.
    """
    rejected = classify_quality(documents, labels).filter(~col("accepted"))
    return filter_by_id_and_digest(documents, rejected, "left_anti")
