"""Test the string kernel and kernel ridge regression against reference implementations."""

import random
import re

import numpy as np
import pyarrow as pa

from tests.llm.support import EDGE_CASE_TEXTS, corpus, generate_text
from tests.support import collect_records
from tradeloom.llm.kernels import spectrum
from tradeloom.llm.language_id import fit_language_model, identify_languages

SYLLABLES = {"aa": "ta ri mo ne", "bb": "at ir om en", "cc": "да не ко"}


def reference_kernel(left: list[str], right: list[str]) -> np.ndarray:
    def extract_ngrams(text: str) -> set:
        letters = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        return {
            letters[i : i + n] for n in range(1, 5) for i in range(len(letters) - n + 1)
        }

    left_ngrams = list(map(extract_ngrams, left))
    right_ngrams = list(map(extract_ngrams, right))
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in right_ngrams]
            for a in left_ngrams
        ]
    )


def examples(seed: int, n_per_language: int, n_words: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = list(SYLLABLES) * n_per_language
    return [
        (i, generate_text(rng, n_words, SYLLABLES[lang]), lang)
        for i, lang in enumerate(languages)
    ]


def test_kernel_counts_shared_ngrams_once():
    texts = ["Abc, abc!", "bcd  abc", "", "12", "Été b", "c"]
    _, matrix = spectrum.ngram_presence(pa.array(texts), 4)
    np.testing.assert_allclose(
        matrix @ matrix.T, reference_kernel(texts, texts), atol=1e-6
    )


def test_matches_exact_ridge_regression_when_all_examples_are_landmarks(spark):
    rows = examples(1, 6, 5)
    test_texts = [text for _, text, _ in examples(2, 3, 4)]
    texts = [row[1] for row in rows]
    targets = np.tile(np.eye(3), (6, 1))
    dual_coefs = np.linalg.solve(
        reference_kernel(texts, texts) + 0.1 * np.eye(len(rows)), targets
    )
    model = fit_language_model(corpus(spark, rows * 2))
    ngrams, matrix = spectrum.ngram_presence(pa.array(test_texts), 4)
    outputs = matrix @ model.weights.rows(ngrams)
    np.testing.assert_allclose(
        outputs, reference_kernel(test_texts, texts) @ dual_coefs, atol=0.01
    )


def test_classifies_unseen_texts_with_few_landmarks_and_class_imbalance(spark):
    majority_rows = [(1_000 + i, "tari mone", "aa") for i in range(500)]
    invalid_rows = [(None, "atir", "dd"), (-1, "123", "ee"), (-2, "atir", None)]
    train_df = corpus(spark, examples(3, 40, 30) + majority_rows + invalid_rows)
    model = fit_language_model(train_df, max_per_language=30, n_landmarks=12)
    assert model.languages == list(SYLLABLES)

    unseen = [row[1:] for row in examples(4, 20, 12) + examples(5, 1, 60_000)]
    unseen += [(text, "und") for text in (*EDGE_CASE_TEXTS[:3], "12 34 $$")] * 2
    unseen.append(("0 " * 100_000 + "ATIROM ENAT OMIR", "bb"))
    rows = collect_records(
        identify_languages(corpus(spark, [text for text, _ in unseen]), model)
    )
    assert [row["lang_pred"] for row in rows] == [lang for _, lang in unseen]
    assert all((0 < row["score"] <= 1) == (row["lang_pred"] != "und") for row in rows)


def test_breaks_ties_by_language_sort_order(spark):
    model = fit_language_model(corpus(spark, examples(6, 2, 5)[::-1]))
    uniform_weights = model.weights._replace(values=np.ones_like(model.weights.values))
    (row,) = collect_records(
        identify_languages(
            corpus(spark, ["дако"]), model._replace(weights=uniform_weights)
        )
    )
    assert (row["lang_pred"], row["score"]) == ("aa", 0.333333)
