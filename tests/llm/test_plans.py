"""Test corpus plans on the sample tables for SQL parity, held-out accuracy and empty input."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import assert_matches_sql
from tests.support import collect_records, stored
from tradeloom.llm import plans, plans_sql

PLANS = (
    "export_token_ids",
    "benchmark_leaks",
    "section_token_counts",
    "adaptive_quality_rules",
    "quality_scores",
    "document_languages",
    "source_mixture",
    "url_verdicts",
    "toxicity_scores",
    "near_duplicates",
    "infilled_documents",
    "page_texts",
    "importance_sample",
)

# Plan name -> (reference SQL, result columns covered by that SQL).
SQL_CASES = {
    "benchmark_leaks": (plans_sql.BENCHMARK_CONTAMINATION, ["*"]),
    "near_duplicates": (plans_sql.NEAR_DUPLICATES, ["*"]),
    "infilled_documents": (plans_sql.INFILLED_DOCUMENTS, ["*"]),
    "adaptive_quality_rules": (
        plans_sql.BASE_QUALITY_COUNTS,
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split(),
    ),
    "url_verdicts": (
        plans_sql.URL_RULE_VERDICTS,
        [
            "page_id",
            "host",
            "path",
            "rule",
            "if(rule IS NULL, NULL, verdict) AS ruling",
        ],
    ),
}

# Classifier name -> (label table, label column, prediction column, minimum accuracy).
ACCURACY_CASES = {
    "quality_scores": ("labels", "quality", "predicted", 0.97),
    "document_languages": ("documents", "lang", "lang_pred", 0.98),
    "toxicity_scores": ("labels", "toxic", "predicted", 0.95),
}


@pytest.mark.parametrize("name", SQL_CASES)
def test_plan_matches_sql(side_by_side, corpus_tables, name):
    def check(spark, name):
        sql, columns = SQL_CASES[name]
        result_df = getattr(plans, name)(spark, corpus_tables)
        assert_matches_sql(result_df.selectExpr(*columns), corpus_tables, sql)

    side_by_side(check)


@pytest.mark.parametrize("name", ACCURACY_CASES)
def test_held_out_accuracy(side_by_side, larger_tables, name):
    def check(spark, name):
        label_table, label_col, prediction_col, min_accuracy = ACCURACY_CASES[name]
        labels = {
            row["doc_id"]: row[label_col] for row in stored(larger_tables, label_table)
        }
        rows = collect_records(getattr(plans, name)(spark, larger_tables))
        assert len(rows) == len(stored(larger_tables, "documents"))
        assert all(0 <= row["score"] <= 1 for row in rows)
        held_out = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
        assert sum(
            row[prediction_col] == labels[row["doc_id"]] for row in held_out
        ) >= min_accuracy * len(held_out)

    side_by_side(check)


def test_default_mixture_matches_target_weights(spark, larger_tables):
    sampled_df = plans.source_mixture(spark, larger_tables)
    tokens = dict(sampled_df.groupBy("domain").agg(F.sum("n_tokens")).collect())
    shares = {domain: count / sum(tokens.values()) for domain, count in tokens.items()}
    assert shares == pytest.approx(plans.MIXTURE[0].weights, abs=0.02)


@pytest.mark.parametrize("name", PLANS)
def test_plan_accepts_empty_tables(side_by_side, empty_corpus_tables, name):
    def check(spark, name):
        assert getattr(plans, name)(spark, empty_corpus_tables).collect() == []

    side_by_side(check)
