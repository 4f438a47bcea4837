"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF (see ``kernels.chain``) is trained on sequences of tagged tokens. When only document-level
labels are available, the tags are derived first (see ``toxic_cues``).

Tokens are lower-cased runs of letters, and offsets are in code points.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_join,
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log1p,
    lower,
    size,
    struct,
    when,
)

from tradeloom.llm.batching import map_texts
from tradeloom.llm.calibration import sigmoid
from tradeloom.llm.field_fitting import fit_crf
from tradeloom.llm.fitting import as_matrix, dot, fit_logistic
from tradeloom.llm.kernels import chain
from tradeloom.llm.staging import Store, bounded_sample, scratch
from tradeloom.llm.text import text_or_empty, extract_words
from tradeloom.llm.toxic_cues import downweight_near_duplicates, find_cues, tag_by_cues

TOKEN = r"[\p{L}\p{M}]+"


class ToxicityModel(NamedTuple):
    """A CRF tagger and the weights that map its token marginals to a document score.

    Without weights, the score is the highest marginal.
    """

    tagger: chain.Tagger
    document_weights: tuple[float, ...] = ()


def fit_tagger(
    sequences: DataFrame,
    *,
    max_sequences: int = 15_000,
    ridge: float = 0.3,
    iterations: int = 60,
) -> chain.Tagger:
    """Fit the CRF on arrays of lower-case ``tokens`` and boolean ``tags``.

    Optional columns are ``weight``, ``telling`` (contains a cue) and ``somewhere`` (toxic at an
    unknown position, so the tags are ignored). Up to ``max_sequences`` distinct sequences are
    sampled from each of three strata: ``somewhere``, ``telling`` or with a toxic tag, and the rest.
    Each is weighted by its inverse sampling rate. Sequences with nulls or mismatched lengths are
    dropped. With no valid sequences, the tagger never tags anything.
    """

    def col_or_default(name: str, default: bool | float) -> Column:
        return (
            coalesce(name, lit(default)) if name in sequences.columns else lit(default)
        )

    is_informative = col_or_default("telling", False) | array_contains("tags", True)
    stratum = when(col_or_default("somewhere", False), "somewhere").when(
        is_informative, "telling"
    )
    sizes = [
        size(array)
        for name in ("tokens", "tags")
        for array in (name, array_compact(name))
    ]
    valid_df = sequences.filter(
        (least(*sizes) > 0) & (least(*sizes) == greatest(*sizes))
    )
    stratified_df = valid_df.dropna(subset=["tokens", "tags"]).select(
        stratum.otherwise("plain").alias("kind"),
        struct("tokens", "tags").alias("sequence"),
        col_or_default("weight", 1.0).alias("weight"),
    )
    sampling_weight = greatest(col("population") / max_sequences, lit(1.0))
    training_cols = {
        "weight": col("weight") * sampling_weight,
        "somewhere": col("kind") == "somewhere",
    }
    with scratch(sequences, "tagged-sequences") as store:
        sampled_df = bounded_sample(
            stratified_df, "kind", "sequence", max_sequences, store=store
        )
        training_df = sampled_df.withColumns(training_cols).select(
            "kind", "draw", "sequence.*", *training_cols
        )
        table = training_df.toArrow().sort_by(
            [("kind", "ascending"), ("draw", "ascending")]
        )
    return fit_crf(table, ridge, iterations)


def _tag(texts: DataFrame, tagger: chain.Tagger) -> DataFrame:
    spans_field = "spans array<struct<start: long, end: long, probability: double>>"
    schema = f"n_tokens long, peak double, mass double, {spans_field}"
    return map_texts(texts, partial(chain.tag_texts, tagger), schema, chain.CHUNK_BYTES)


def _score_features() -> Column:
    """Build the feature vector for the document score.

    ``mass`` sums squared marginals, so that many low probabilities do not inflate the score.
    """
    mass = col("mass")
    density = 100 * mass / greatest(col("n_tokens"), lit(1))
    residual_mass = least(mass - F.pow("peak", 2), lit(1.0))
    return F.array(
        lit(1.0), "peak", residual_mass, log1p(mass), least(density, lit(1.0))
    )


def sample_examples(
    documents: DataFrame, labels: DataFrame, max_per_class: int, store: Store
) -> DataFrame:
    """Sample examples for ``toxic_cues``, deduplicated by id and label using ``max(text)``."""
    valid_labels = labels.select(
        "doc_id", (col("label").cast("int") == 1).alias("toxic")
    ).dropna()
    valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = store(
        bounded_sample(valid_labels, "toxic", "doc_id", max_per_class, store=store)
    )
    example_id = 2 * col("draw") + col("toxic").cast("int")
    tokenized_df = store(
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(example_id.alias("example"), "toxic")
        .agg(F.max("text").alias("text"))
        .repartition(documents.sparkSession.sparkContext.defaultParallelism, "example")
        .select(
            "example",
            "toxic",
            extract_words(lower(text_or_empty()), TOKEN).alias("tokens"),
        )
    )
    return tokenized_df.join(
        broadcast(downweight_near_duplicates(tokenized_df, store)), "example"
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_per_class: int = 6_000,
    max_sequences: int = 15_000,
) -> ToxicityModel:
    """Fit the model on up to ``max_per_class`` full texts per ``label`` (1 is toxic, 0 is not).

    Every sampled text is used to find cues and fit the document score, and provides sequences for
    ``fit_tagger`` to sample from. Null labels are ignored.
    """
    with scratch(documents, "toxicity-examples") as store:
        examples = sample_examples(documents, labels, max_per_class, store)
        sequences = store(tag_by_cues(examples, find_cues(examples, store), store))
        tagger = fit_tagger(sequences, max_sequences=max_sequences)
        texts = examples.withColumn("text", array_join("tokens", " ")).drop("tokens")
        tagged_df = _tag(texts, tagger).withColumn("evidence", _score_features())
        table = (
            tagged_df.select("example", "toxic", "weight", "evidence")
            .toArrow()
            .sort_by("example")
        )
    signs = np.where(table["toxic"].to_numpy(), 1, -1)
    if len(set(signs)) < 2:
        return ToxicityModel(tagger)
    signed_features = as_matrix(table["evidence"]) * signs[:, None]
    weights = fit_logistic(
        signed_features, ridge=0.1, counts=table["weight"].to_numpy()
    )
    return ToxicityModel(tagger, tuple(weights.tolist()))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and the toxic ``spans`` of each row's full text.

    A span is a run of tokens with marginals of at least 0.5, reported as half-open ``start`` and
    ``end`` offsets and its maximum ``probability``. Text that is null or has no letters scores 0.
    Duplicate rows are preserved, and empty input returns no rows.
    """
    weights = model.document_weights
    score = sigmoid(dot(_score_features(), weights)) if weights else col("peak")
    return _tag(documents.select("doc_id", "text"), model.tagger).select(
        "doc_id",
        when(col("n_tokens") > 0, score).otherwise(0.0).alias("score"),
        "spans",
    )
