"""Test importance resampling against a reference that uses explicit n-grams and a full sort."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from tests.llm.support import EDGE_CASE_TEXTS, corpus, generate_text
from tests.support import assert_same_rows, collect_records, stored
from tradeloom.llm import plans, resampling, staging
from tradeloom.llm.kernels import word_grams


def reference_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_buckets(text: str | None, max_n: int = 2) -> list[int]:
    words = reference_words(text)
    ngrams = (
        words[i : i + n] for n in range(1, max_n + 1) for i in range(len(words) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def reference_samples(rows: list[tuple], target: list[str]) -> list[list]:
    source_counts = Counter(
        bucket for _, text in rows for bucket in reference_buckets(text)
    )
    target_counts = Counter(
        bucket for text in target for bucket in reference_buckets(text)
    )
    totals = source_counts.total() + 10_000, target_counts.total() + 10_000
    ratios = {
        b: (target_counts[b] + 1) * totals[0] / ((source_counts[b] + 1) * totals[1])
        for b in source_counts
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    results, eligible = [], []
    for doc_id, text in rows:
        doc_log_ratios = [log_ratios[bucket] for bucket in reference_buckets(text)]
        weight = (
            math.floor(sum(doc_log_ratios) / len(doc_log_ratios))
            if doc_log_ratios
            else 0
        )
        digest = hashlib.sha256(
            f"7:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        results.append(
            [doc_id, len(doc_log_ratios), weight, weight + gumbel_noise, None]
        )
        if len(reference_words(text)) >= 20:
            eligible.append(results[-1])
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: len(eligible) // 4], start=1):
        row[4] = rank
    return results


@settings(max_examples=200, deadline=None, database=None)
@given(
    text=st.text("aZ09 _`{\x00\x1f\x7fÉ\x85\xa0") | st.text(), longest=st.integers(1, 4)
)
def test_incremental_checksums_match_joined_ngram_checksums(text, longest):
    words = text.encode().translate(word_grams.NORMALIZATION_TABLE).split()
    assert list(word_grams.ngram_buckets(words, longest, 10_000)) == reference_buckets(
        text, longest
    )


def test_plan_matches_brute_force(spark, corpus_tables):
    rows = [(row["doc_id"], row["text"]) for row in stored(corpus_tables, "documents")]
    target = [row["text"] for row in stored(corpus_tables, "benchmark")]
    result_df = plans.importance_sample(spark, corpus_tables)
    assert_same_rows(collect_records(result_df), reference_samples(rows, target))


@pytest.mark.parametrize("target", [[], [None, "", "ta ri mo", "ta ri mo"]])
def test_ties_duplicates_and_edge_cases_match_brute_force(spark, target):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 19),
        generate_text(rng, 200_000),
        *[generate_text(rng, 20)] * 900,
    ]
    rows = [*enumerate(texts), *list(enumerate(texts))[-40:], (None, texts[-1])]
    documents_df = corpus(spark, rows)
    model = resampling.fit_importance(documents_df, corpus(spark, target))
    result_df = resampling.sample_by_importance(documents_df, model, seed=7).drop(
        "digest", "n_words"
    )
    expected = reference_samples(rows, target)
    assert_same_rows(collect_records(result_df), expected)
    sampled_scores = {row[0]: row[3] for row in expected if row[4]}
    assert len(set(sampled_scores.values())) < len(sampled_scores)


def test_sample_is_biased_toward_target_distribution(spark):
    rng = random.Random(3)
    target_syllables = "zo ku bi"
    rows = [(i, generate_text(rng, 60, target_syllables), "wanted") for i in range(100)]
    documents_df = corpus(
        spark, rows + [(100 + i, generate_text(rng, 60), "other") for i in range(400)]
    )
    target_df = corpus(spark, [generate_text(rng, 50_000, target_syllables)])
    sampled_df = resampling.resample(documents_df, target_df, percent=10)
    assert sampled_df.columns == documents_df.columns
    counts = Counter(row.lang for row in sampled_df.collect())
    assert counts.total() == 50 and counts["wanted"] > 25


def test_global_row_numbering_is_distributed_when_most_rows_tie(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    scores_df = session.range(0, 9_000, 1, 8).selectExpr(
        "if(id % 3 = 0, id, -1) AS score"
    )
    rows_per_task = Counter()

    def materialize_and_count(df):
        materialized_df = staging.lasting(df)
        rows_per_task.update(row.task for row in materialized_df.collect())
        return materialized_df

    ranked = (
        staging.add_global_row_number(
            scores_df, [desc("score")], "place", materialize_and_count
        )
        .orderBy("place")
        .collect()
    )
    assert [row.place for row in ranked] == list(range(1, 9_001))
    assert [row.score for row in ranked] == [*range(8_997, -1, -3), *[-1] * 6_000]
    assert max(rows_per_task.values()) < 3_000
