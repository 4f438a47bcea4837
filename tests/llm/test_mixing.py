"""Test token budgets against hand-computed values and prefix sampling against a full sort."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import array, coalesce, lit, xxhash64

from tests.llm.support import (
    corpus,
    largest_task_share,
    table,
    with_conflicting_columns,
)
from tradeloom.llm import mixing
from tradeloom.llm.mixing import (
    Level,
    allocate_budgets,
    sample_by_mixture,
    plan_mixture,
)

SIZES_SCHEMA = "doc_id long, lang string, source string, n_tokens long"
LEVELS = [Level("lang"), Level("source", {"banned": 0, None: 2})]


@pytest.mark.parametrize(
    ("supplies", "total", "budgets"),
    [
        ([900, 900, 900, 900], 400, [50, 50, 100, 200]),
        ([10, 900, 900, 900], 400, [10, 90, 100, 200]),
        ([10, 20, 900, 900], 400, [10, 20, 170, 200]),
        ([10, 20, 30, 900], 400, [10, 20, 30, 340]),
        ([10, 20, 30, 40], 400, [10, 20, 30, 40]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(
    spark, supplies, total, budgets
):
    paths = [
        ["d1", "l1", "s1"],
        ["d1", "l1", "s2"],
        ["d1", "l2", "s1"],
        ["d2", None, "s1"],
    ]
    leaves_df = table(spark, zip(paths, supplies), "path array<string>, supply long")
    levels = [Level("domain"), Level("lang"), Level("source")]
    allocations = (
        allocate_budgets(leaves_df, levels, total, max_epochs=1)
        .orderBy("path")
        .collect()
    )
    assert [row.budget for row in allocations] == budgets


def test_allocates_remainder_token_to_first_equal_sibling(spark):
    leaves_df = table(
        spark, [(["b"], 50), (["a"], 50)], "path array<string>, supply long"
    )
    budgets_df = allocate_budgets(
        leaves_df, [Level("source")], 7, max_epochs=1
    ).orderBy("path")
    assert [row.budget for row in budgets_df.collect()] == [4, 3]


def test_samples_full_epochs_then_closest_prefix_per_leaf(spark):
    rng = random.Random(10)
    leaves = [("en", "hot")] * 9_000 + [("en", None), ("de", "a"), (None, "a")] * 900
    leaves += [("en", "small")] * 5 + [("en", "banned")] * 5
    rows = [
        (i, *leaf, rng.choice([None, 0, 3, 50, 700])) for i, leaf in enumerate(leaves)
    ]
    sizes_df = with_conflicting_columns(table(spark, rows, SIZES_SCHEMA))
    plan_df = plan_mixture(
        sizes_df, LEVELS, total_tokens=800_001, max_epochs=2.5, seed=3
    )
    sampled_df = sample_by_mixture(sizes_df.repartition(5), plan_df, LEVELS)
    assert sampled_df.columns == sizes_df.columns

    expected, plan_rows = Counter(), plan_df.collect()
    assert sum(leaf.budget for leaf in plan_rows) == 800_001
    for leaf in plan_rows:
        epochs, remaining = divmod(leaf.budget, leaf.supply)
        assert leaf.budget <= 2.5 * leaf.supply and leaf.path[1] != "banned"
        sort_key = xxhash64(lit(3).cast("long"), lit(epochs).cast("long"), "doc_id")
        leaf_df = sizes_df.filter(array("lang", "source") == lit(leaf.path)).orderBy(
            sort_key
        )
        for doc_id, n_tokens in leaf_df.select(
            "doc_id", coalesce("n_tokens", lit(0))
        ).collect():
            in_prefix = remaining > 0 and 2 * remaining >= n_tokens
            expected.update((doc_id, epoch) for epoch in range(epochs + in_prefix))
            remaining -= n_tokens
    assert (
        Counter(map(tuple, sampled_df.select("doc_id", "epoch").collect())) == expected
    )


def test_samples_duplicate_rows_together(spark):
    sizes_df = table(
        spark, [(i, "en", "a", 10) for i in (None, *range(9))] * 2, SIZES_SCHEMA
    )
    sampled_df = sample_by_mixture(
        sizes_df, plan_mixture(sizes_df, LEVELS, total_tokens=100), LEVELS
    )
    assert list(Counter(row.doc_id for row in sampled_df.collect()).values()) == [2] * 5


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="lang"):
        Level("lang", {"en": -1})


def test_epochs_are_complete_with_distinct_seeded_orders(spark):
    rows = [(i, "x") for i in range(30)] * 2 + [
        (0, "x"),
        (0, "y"),
        (None, None),
        (None, ""),
    ]

    def get_training_order(seed: int, n_partitions: int) -> list[tuple]:
        shuffled_df = mixing.shuffle_epochs(
            corpus(spark, rows).repartition(n_partitions), seed
        )
        return [
            row[:2]
            for row in shuffled_df.orderBy(*mixing.TRAINING_ORDER, "text").collect()
        ]

    actual = get_training_order(1, 1)
    first = actual[:32]
    second = actual[32:63]
    third = actual[63:]
    assert set(first) == {*rows} - {(None, None)} == {*second, (0, "y")} and third == [
        (0, "x")
    ]
    assert second != [row for row in first if row in second]
    assert get_training_order(1, 5) == actual != get_training_order(2, 1)


def test_distributes_hot_document_copies_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "COPIES_PER_BLOCK", 10)
    shuffled_df = mixing.shuffle_epochs(corpus(spark, [(1, "hot")] * 995))
    assert sorted(row.epoch for row in shuffled_df.collect()) == list(range(995))
    assert largest_task_share(shuffled_df) < 2 / spark.sparkContext.defaultParallelism
