"""Test bounded sampling, broadcast size checks, salted joins and intermediate tables."""

import random
import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import corpus, largest_task_share, generate_text
from tests.support import assert_same_rows, collect_records
from tradeloom.llm import bloom, mixing, quality_rules, staging
from tradeloom.llm.components import connected_components


def test_sample_is_bounded_and_independent_of_duplicates_and_partitioning(spark):
    df = spark.range(5_000).selectExpr("id", "id < 7 AS rare")
    sampled_df = staging.bounded_sample(df, "rare", "id", 100)
    counts_df = sampled_df.groupBy("rare", "population").count()
    assert_same_rows(collect_records(counts_df), [(True, 7, 7), (False, 4_993, 100)])
    resampled_df = staging.bounded_sample(
        df.union(df).repartition(3), "rare", "id", 100
    )
    assert_same_rows(collect_records(resampled_df), collect_records(sampled_df))


def test_id_exclusion_skips_broadcast_above_size_limit(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(staging, "BROADCAST_BYTES", 100)
    filtered_df = staging.exclude_doc_ids(
        corpus(session, list("abcd")), session.range(3).toDF("doc_id")
    )
    assert [row.text for row in filtered_df.collect()] == ["d"]
    assert (
        "Broadcast" not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    df = spark.range(1).coalesce(1)
    with staging.scratch(df, "probe") as materialize:
        file = Path(urlparse(materialize(df).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(shuffling, how):
    site_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 5 > 0 THEN id % 99 END AS site"
    skewed_df = shuffling.range(20_000).selectExpr("nullif(id, 4) AS doc_id", site_expr)
    sites_df = shuffling.range(50).selectExpr("id AS site", "-id AS value")
    joined_df = staging.salted_join(skewed_df, sites_df, "site", how)
    assert Counter(joined_df.collect()) == Counter(
        skewed_df.join(sites_df, "site", how).collect()
    )
    assert largest_task_share(joined_df) < 1 / 4
    assert staging.salted_join(skewed_df.limit(0), sites_df, "site", how).isEmpty()


def mixed(session):
    levels = [mixing.Level("source")]
    source_expr = "string(nullif(least(id % 9, 3), 0)) AS source"
    sizes_df = session.range(3_000).selectExpr(
        "id AS doc_id", source_expr, "id % 70 AS n_tokens"
    )
    sizes_df = sizes_df.withColumns({"salt": lit("x"), "key_hash": lit("x")})
    return mixing.sample_by_mixture(
        sizes_df, mixing.plan_mixture(sizes_df, levels), levels
    )


def judged(session):
    rng = random.Random(0)
    groups = [("en", "hot")] * 400 + [("en", "small"), (None, None), ("de", None)] * 20
    rows = [(i, generate_text(rng, 30), *group) for i, group in enumerate(groups)]
    return quality_rules.apply_quality_rules(corpus(session, rows))


@pytest.mark.parametrize("operator", [mixed, judged])
def test_salted_join_fallback_matches_broadcast_join(
    spark, shuffling, monkeypatch, operator
):
    expected = Counter(operator(spark).collect())
    monkeypatch.setattr(staging, "BROADCAST_BYTES", 0)
    result_df = operator(shuffling)
    assert Counter(result_df.collect()) == expected
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin .*salt", plan)


def test_distributes_high_degree_node_edges_across_tasks(shuffling, salted_shares):
    neighbors_df = shuffling.range(20_000).filter("id != 10000")
    edges_df = neighbors_df.selectExpr(
        "least(id, 10000) AS left_id", "greatest(id, 10000) AS right_id"
    )
    with staging.scratch(edges_df, "probe") as materialize:
        component_rows = connected_components(
            materialize(edges_df), materialize
        ).collect()
    assert sorted(component_rows) == [(0, node) for node in range(1, 20_000)]
    assert salted_shares["node"] < 1 / 4


@pytest.mark.parametrize(
    ("max_bytes", "most_strangers"), [(1 << 20, 0.01), (8 << 10, 0.4)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_bytes, most_strangers
):
    members_df = spark.range(20_000)
    candidates_df = bloom.possible_matches(
        spark.range(120_000), members_df, "id", max_bytes
    )
    counts = dict(candidates_df.groupBy(col("id") < 20_000).count().collect())
    assert counts[True] == 20_000 and counts[False] < most_strangers * 100_000


def test_reuses_only_completed_attempts(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/attempt-broken")
    (tmp_path / "attempt-broken" / "_SUCCESS").unlink()
    assert (
        staging.load_or_compute(spark, str(tmp_path), lambda: spark.range(5)).count()
        == 5
    )
    assert (
        staging.load_or_compute(spark, str(tmp_path), lambda: spark.range(7)).count()
        == 5
    )
