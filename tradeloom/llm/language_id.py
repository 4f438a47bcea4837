"""Language identification by kernel ridge regression on a string kernel.

Texts are compared by their shared letter n-grams (see ``kernels.spectrum``). The Nystrom
approximation evaluates the kernel against only a few landmark texts, reducing one-vs-rest training
for all languages to one small linear system. Spark aggregates that system over the examples.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, when

from tradeloom.llm.batching import map_batches, map_texts
from tradeloom.llm.kernels import spectrum
from tradeloom.llm.staging import bounded_sample, broadcast_if_small, scratch
from tradeloom.llm.text import text_or_empty

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
NGRAMS_PER_MATMUL = 8192


class LanguageModel(NamedTuple):
    """A fitted classifier: language labels, max n-gram length and per-language n-gram weights."""

    languages: list[str]
    longest: int
    weights: spectrum.NgramTable | None


def _build_landmarks(
    examples: DataFrame, n_landmarks: int, longest: int
) -> tuple[spectrum.NgramTable, np.ndarray]:
    """Select landmarks and return their n-gram presence bitmaps and L2 normalization factors."""
    landmarks = (
        examples.orderBy("draw", "lang")
        .limit(n_landmarks)
        .select("draw", "lang", "text")
    )
    kernel = partial(spectrum.list_grams, longest)
    table = map_texts(
        landmarks, kernel, "grams array<long>", spectrum.CHUNK_BYTES
    ).toArrow()
    table = table.sort_by([("draw", "ascending"), ("lang", "ascending")])
    gram_sets = [row.values.to_numpy() for row in table["grams"]]
    grams = np.flatnonzero(np.bincount(np.concatenate(gram_sets)))
    bits = np.zeros((len(grams) + 1, len(gram_sets) // 8 + 1), np.uint8)
    for i, hashes in enumerate(gram_sets):
        bits[np.searchsorted(grams, hashes), i // 8] |= 0x80 >> i % 8
    return spectrum.NgramTable(grams, bits), np.array(
        [len(hashes) ** -0.5 for hashes in gram_sets]
    )


def _solve_kernel_ridge(
    landmarks: spectrum.NgramTable,
    scales: np.ndarray,
    moments: np.ndarray,
    ridge: float,
) -> spectrum.NgramTable:
    """Solve ``(K'K + ridge * L) a = K'Y``, where ``L`` is the kernel matrix of the landmarks.

    The kernel is an inner product, so the dual coefficients ``a`` are converted to primal weights
    per n-gram and language. Scoring then takes one matrix product regardless of the landmark count.
    """
    n_landmarks = len(scales)
    blocks = np.array_split(
        landmarks.values, len(landmarks.values) // NGRAMS_PER_MATMUL + 1
    )

    def to_vectors(block: np.ndarray) -> np.ndarray:
        return np.unpackbits(block, 1, n_landmarks) * scales

    landmark_kernel = sum(vectors.T @ vectors for vectors in map(to_vectors, blocks))
    # Add diagonal jitter so that duplicate landmarks do not make the system singular.
    system = (
        moments[:, :n_landmarks] + ridge * landmark_kernel + 1e-6 * np.eye(n_landmarks)
    )
    dual_coef = np.linalg.solve(system, moments[:, n_landmarks:])
    return landmarks._replace(
        values=np.vstack([to_vectors(block) @ dual_coef for block in blocks])
    )


def fit_language_model(
    documents: DataFrame,
    *,
    max_per_language: int = 2_000,
    n_landmarks: int = 256,
    longest: int = 4,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``.

    Trains on up to ``max_per_language`` full texts per language, sampled by ``doc_id``. Landmarks
    are selected round-robin across languages, so allow a few dozen per language. Rows with a null
    ID, a null language or no letters are ignored, and duplicate rows count once.
    """
    rows = documents.select(
        "doc_id", col("lang").cast("string"), text_or_empty().alias("text")
    )
    labelled = rows.dropna().filter(col("text").rlike(LETTER_PATTERN))
    with scratch(documents, "language-examples") as store:
        ids = store(labelled.select("doc_id", "lang"))
        sampled_ids = store(
            bounded_sample(ids, "lang", "doc_id", max_per_language, store=store)
        )
        languages = sorted(row.lang for row in sampled_ids.filter("draw = 1").collect())
        if not languages:
            return LanguageModel([], longest, None)
        examples = labelled.join(broadcast_if_small(sampled_ids), ["doc_id", "lang"])
        examples = store(
            examples.groupBy("lang", "draw").agg(F.max("text").alias("text"))
        )
        landmarks, scales = _build_landmarks(examples, n_landmarks, longest)

        label = array_position(lit(languages), col("lang")) - 1
        n_partitions = documents.sparkSession.sparkContext.defaultParallelism
        partial_sums = map_batches(
            examples.repartition(n_partitions, "draw").select(
                label.alias("label"), "text"
            ),
            partial(
                spectrum.kernel_moments, longest, landmarks, scales, len(languages)
            ),
            "cell long, value double",
        )
        sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    moments = np.zeros((len(scales), len(scales) + len(languages)))
    moments.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return LanguageModel(
        languages, longest, _solve_kernel_ridge(landmarks, scales, moments, ridge)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language using only its full text.

    Returns ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1. Texts that are null or have no
    letters get ``und`` with score 0, as do all texts if the model has no languages. Ties go to the
    language that sorts first. Duplicate rows are preserved, and empty input returns no rows.
    """
    if not model.languages:
        default_columns = [
            lit(UNDETERMINED).alias("lang_pred"),
            lit(0.0).alias("score"),
        ]
        return documents.select("doc_id", *default_columns)
    scored = map_texts(
        documents.select(
            "doc_id", text_or_empty().rlike(LETTER_PATTERN).alias("readable"), "text"
        ),
        partial(spectrum.classify, model.longest, model.weights),
        "label long, score double",
        spectrum.CHUNK_BYTES,
    )
    language = get(lit(model.languages), col("label").cast("int"))
    return scored.select(
        "doc_id",
        when(col("readable"), language).otherwise(UNDETERMINED).alias("lang_pred"),
        when(col("readable"), F.round("score", 6)).otherwise(0.0).alias("score"),
    )
