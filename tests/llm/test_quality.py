"""Test adaptive quality rules and the ranker trained on pairwise preferences."""

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    create_labels_df,
    generate_text,
    table,
)
from tests.support import assert_same_rows, collect_records
from tradeloom.llm import quality_ranking, quality_rules

LONG_SYLLABLES = "schaft keiten lichst ungens strung"


def test_bounds_fit_large_groups_and_shrink_toward_parents_for_small_groups(spark):
    rng = random.Random(5)
    rows = [(i, generate_text(rng, 80), "short", "a") for i in range(200)]
    rows += [
        (200 + i, generate_text(rng, 80, LONG_SYLLABLES), None, None) for i in range(55)
    ]
    long_words = generate_text(rng, 80, LONG_SYLLABLES)
    rows += [
        (-1, long_words, "short", "a"),
        (-2, long_words, None, "rare"),
        (-3, long_words, "rare", "a"),
        (-4, generate_text(rng, 80).replace(" ", "# "), "short", "a"),
        (-5, None, "short", "a"),
    ]
    result_df = quality_rules.apply_quality_rules(corpus(spark, rows + rows[:3]))
    assert result_df.filter("doc_id >= 0 AND kept AND scope = 'source'").count() == 258
    assert_same_rows(
        collect_records(
            result_df.filter("doc_id < 0").select("doc_id", "kept", "outliers", "scope")
        ),
        [
            (-1, False, "word_length", "source"),
            (-2, True, "", "source"),
            (-3, False, "word_length", "source"),
            (-4, False, "symbols", "source"),
            (-5, False, "word_length", "source"),
        ],
    )


def reference_outlier_bounds(
    row: dict, rows: list[dict], signal: quality_rules.QualitySignal
) -> list[float]:
    group, quartiles = [other for other in rows if not other["base_failed"]], None
    for key in (None, "lang", "source"):
        if group := [other for other in group if other.get(key) == row.get(key)]:
            values = [
                other[signal.count] / max(other[signal.per], 1) for other in group
            ]
            group_quartiles = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
            quartiles = (
                (len(group) * group_quartiles + 20 * quartiles) / (len(group) + 20)
                if key
                else group_quartiles
            )
    q1, q3 = quartiles
    margin = 4 * max(q3 - q1, signal.least_spread)
    return [q1 - margin if signal.two_sided else 0, q3 + margin]


def test_bounds_and_filter_results_match_exact_quartiles_for_all_group_sizes(
    spark, larger_tables
):
    documents_df = spark.read.parquet(f"{larger_tables}/documents.parquet")
    source = when(col("doc_id") % 3 > 0, col("source"))
    rows = collect_records(
        quality_rules.apply_quality_rules(documents_df.withColumn("source", source))
    )
    for row in rows:
        should_keep = not row["base_failed"]
        for name, signal in quality_rules.SIGNALS.items():
            low, high = reference_outlier_bounds(row, rows, signal)
            assert list(row["fences"][name].values()) == pytest.approx([low, high])
            should_keep &= low <= row[signal.count] / max(row[signal.per], 1) <= high
        assert row["kept"] == should_keep
    assert any(not (row["kept"] or row["base_failed"]) for row in rows)


def test_saved_bounds_are_inclusive_and_new_groups_inherit_parent_bounds(
    spark, tmp_path
):
    def make_text(word_length: int) -> str:
        return " ".join(str(n).zfill(word_length) for n in range(30))

    quality_rules.apply_quality_rules(
        corpus(spark, [(0, make_text(5), "en", "a")]), str(tmp_path)
    )
    groups = {"source": ("en", "a"), "language": ("en", "b"), "corpus": ("de", "a")}
    new_df = corpus(
        spark,
        [(n, make_text(n), *group) for n in (2, 3, 7, 8) for group in groups.values()],
    )
    result_df = quality_rules.apply_quality_rules(new_df, str(tmp_path)).select(
        "doc_id", "scope", "kept"
    )
    expected = [(n, scope, n in (3, 7)) for n in (2, 3, 7, 8) for scope in groups]
    assert_same_rows(collect_records(result_df), expected)


def test_merged_batch_sketches_match_full_dataset_bounds(spark):
    texts = [generate_text(random.Random(seed), 20) for seed in range(90)]
    metrics_df = quality_rules.compute_quality_metrics(corpus(spark, texts))
    odd_df, even_df = (
        quality_rules.sketch_signals(metrics_df.filter(f"doc_id % 2 = {n}"))
        for n in (1, 0)
    )
    expected_df = quality_rules.fit_outlier_bounds(
        quality_rules.sketch_signals(metrics_df)
    )
    assert_same_rows(
        collect_records(quality_rules.fit_outlier_bounds(odd_df.union(even_df))),
        collect_records(expected_df),
    )


def test_repeated_words_match_brute_force(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choices("ab", k=n)) for n in range(60)] + ["a " * 8, "a " * 9]
    texts.append(f"{texts[20]} {generate_text(rng, 100_000)} {texts[20]}")

    def count_repeated_words(words: list[str]) -> int:
        starts = {}
        for start in range(len(words) - 7):
            starts.setdefault(tuple(words[start : start + 8]), []).append(start)
        repeated = [
            start
            for offsets in starts.values()
            if len(offsets) > 1
            for start in offsets
        ]
        return len({start + i for start in repeated for i in range(8)})

    metrics_df = quality_rules.compute_quality_metrics(corpus(spark, texts))
    expected = [(i, count_repeated_words(text.split())) for i, text in enumerate(texts)]
    assert_same_rows(
        collect_records(metrics_df.select("doc_id", "n_repeat_words")), expected
    )


def test_recovers_latent_ranking_from_noisy_preferences(spark):
    rng = np.random.default_rng(8)
    values = rng.random((300, 2))
    true_scores = 8 * values[:, 0] - 4 * values[:, 1]
    pairs = rng.integers(0, 200, (3_000, 2))
    swap_mask = rng.random(3_000) > 1 / (
        1 + np.exp(true_scores[pairs[:, 1]] - true_scores[pairs[:, 0]])
    )
    pairs[swap_mask] = pairs[swap_mask, ::-1]
    rows = [(i, 1, vector) for i, vector in enumerate(values.tolist())]
    features_df = table(spark, rows, "doc_id long, n_words long, features array<float>")
    preferences_df = table(
        spark, [*pairs.tolist(), (None, 1), (1, 999)], "winner long, loser long"
    )
    weights = quality_ranking.fit_ranker(features_df, preferences_df)
    held_out = (
        quality_ranking.score_documents(features_df, weights)
        .orderBy("doc_id")
        .collect()[200:]
    )
    assert (
        np.corrcoef([row.strength for row in held_out], true_scores[200:])[0, 1] > 0.98
    )


def reference_ramp_features(features: list[float]) -> np.ndarray:
    knots = [*quality_ranking.KNOTS, 1]
    return np.array(
        [np.interp(x, bounds, [0, 1]) for x in features for bounds in pairwise(knots)]
    )


def test_strengths_and_scores_match_pairwise_gradient_descent(spark):
    rng = random.Random(6)
    texts = [generate_text(rng, 50).replace(" ", "$ ", n) for n in range(39)]
    documents_df = corpus(spark, [generate_text(rng, 20_000), *texts])
    pairs = sorted({tuple(sorted(rng.sample(range(40), 2))) for _ in range(60)})
    features = collect_records(
        quality_ranking.style_features(documents_df).orderBy("doc_id")
    )
    assert features[0]["n_words"] == 20_000
    ramps = np.array([reference_ramp_features(row["features"]) for row in features])
    differences = np.array([ramps[winner] - ramps[loser] for winner, loser in pairs])
    weights = np.zeros(ramps.shape[1])
    for _ in range(5_000):
        weights += 0.01 * (
            differences.T @ (1 / (1 + np.exp(differences @ weights))) - weights
        )
    strengths = ramps @ weights

    options = {
        "preferences": table(spark, pairs, "winner long, loser long"),
        "reject_quantile": 0.25,
    }
    scored_df = quality_ranking.classify_quality(
        documents_df, create_labels_df(spark, []), **options
    )
    actual = scored_df.orderBy("doc_id").toArrow().to_pydict()
    threshold = np.sort(strengths)[9:11].mean()
    assert actual["strength"] == pytest.approx(strengths, abs=1e-5)
    assert actual["score"] == pytest.approx(
        1 / (1 + 3 / 7 * np.exp(threshold - strengths)), abs=2e-3
    )
    assert actual["accepted"] == list(strengths > threshold)


def test_rejects_documents_below_configured_quantile(spark):
    rng = random.Random(9)
    texts = [generate_text(rng, 100).replace(" ", "$$ ", n) for n in range(100)]
    preferences_df = table(
        spark, [(n, n + 9) for n in range(91)], "winner long, loser long"
    )
    scored_df = quality_ranking.classify_quality(
        corpus(spark, texts),
        create_labels_df(spark, []),
        preferences=preferences_df,
        reject_quantile=0.3,
    )
    n_rejected, min_rejected_id = (
        scored_df.filter("NOT accepted").agg(count("*"), F.min("doc_id")).first()
    )
    assert n_rejected == pytest.approx(30, abs=1) and min_rejected_id > 55


def test_rejects_only_blank_texts_with_single_class_labels(spark):
    documents_df = corpus(spark, [*enumerate(EDGE_CASE_TEXTS)] * 2)
    scored_df = quality_ranking.classify_quality(
        documents_df, create_labels_df(spark, [(3, 1), (4, None)])
    )
    expected = [
        (i, bool(text and text.strip())) for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    assert_same_rows(collect_records(scored_df.select("doc_id", "accepted")), expected)
