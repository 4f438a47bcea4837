"""Test the signature-tree join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, inline

from tests.llm.support import EDGE_CASE_TEXTS, corpus, generate_text, table
from tests.support import assert_same_rows, collect_records
from tradeloom.llm import jaccard_join
from tradeloom.llm.components import connected_components
from tradeloom.llm.crowds import LEAF_COLUMNS, PostingRebalancer
from tradeloom.llm.jaccard_join import JoinSettings
from tradeloom.llm.kernels import signature_trees
from tradeloom.llm.staging import scratch

SETTINGS = {
    "default": JoinSettings(),
    "tiny trees and hot shingles": JoinSettings(
        bucket_postings=900, hot_from=9, tree_load=900
    ),
    "few hot shingles": JoinSettings(
        threshold=0.5, hot_from=2, max_hot=30, tree_load=5_000
    ),
}


def shingle_set(text: str, width: int = 5) -> set:
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def generate_templated_pages(n_pages: int, n_slots: int, n_choices: int) -> list[str]:
    """Generate pages by filling each template slot with one of ``n_choices`` passages."""
    rng = random.Random(n_choices)
    passages_by_slot = [
        [generate_text(rng, 15) for _ in range(n_choices)] for _ in range(n_slots)
    ]
    return [" ".join(map(rng.choice, passages_by_slot)) for _ in range(n_pages)]


def build_shingle_sets(texts: dict) -> dict:
    return {
        key: shingle_set((text or "").encode().lower().decode())
        for key, text in texts.items()
    }


def reference_similar_pairs(sets: dict, threshold: float = 0.75) -> list[tuple]:
    pairs = []
    for a, b in combinations(sorted(sets), 2):
        overlap = len(sets[a] & sets[b])
        union = len(sets[a]) + len(sets[b]) - overlap
        if overlap and overlap >= threshold * union:
            pairs.append((a, b, overlap, union, overlap / union))
    return pairs


def label_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b, *_ in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_components(texts: dict, threshold: float = 0.75) -> dict:
    return label_components(
        texts, reference_similar_pairs(build_shingle_sets(texts), threshold)
    )


@pytest.fixture(scope="module")
def texts() -> dict:
    """Borderline near duplicates, a sliding-window chain, a shared passage and exact duplicates."""
    rng = random.Random(3)
    documents = EDGE_CASE_TEXTS * 2
    for n_words, n_copies in ((9, 8), (40, 30), (100, 90), (30_000, 2)):
        words = generate_text(rng, n_words).split()
        for _ in range(n_copies):
            edited = words[: n_words - rng.randint(0, n_words // 5)]
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(len(edited))] = rng.choice("xyz")
            documents.append(" ".join(edited))
    chain_words = generate_text(rng, 300).split()
    passage = generate_text(rng, 50)
    documents += [
        " ".join(chain_words[start : start + 60]) for start in range(0, 240, 6)
    ]
    documents += [
        f"{passage} {generate_text(rng, rng.randint(2, 40))}" for _ in range(40)
    ]
    documents += [documents[30]] * 25 + ["a b c d e f g", "a b c d e f g h", "É", "é"]
    return dict(zip(rng.sample(range(-(2**62), 2**61), len(documents)), documents))


@pytest.mark.parametrize("name", SETTINGS)
def test_groups_match_brute_force(side_by_side, texts, name):
    def check(spark, name):
        settings = SETTINGS[name]
        sets = build_shingle_sets(texts)
        groups_df = jaccard_join.near_duplicate_groups(
            corpus(spark, texts.items()), settings
        )
        labels = reference_components(texts, settings.threshold)
        expected = [(key, len(sets[key]), label) for key, label in labels.items()]
        assert_same_rows(collect_records(groups_df.drop("representative_id")), expected)

    side_by_side(check)


@pytest.mark.parametrize("name", SETTINGS)
def test_finds_each_similar_pair_of_distinct_sets_once(side_by_side, texts, name):
    def check(spark, name):
        sets = build_shingle_sets(texts)
        min_ids = {
            frozenset(sets[key]): key for key in sorted(sets, reverse=True) if sets[key]
        }
        pairs_df, members_df = jaccard_join.similar_pairs(
            corpus(spark, texts.items()), SETTINGS[name]
        )
        distinct_sets = {key: shingles for shingles, key in min_ids.items()}
        assert_same_rows(
            collect_records(pairs_df),
            reference_similar_pairs(distinct_sets, SETTINGS[name].threshold),
        )
        expected = [
            (key, len(shingles), min_ids.get(frozenset(shingles), key))
            for key, shingles in sets.items()
        ]
        assert_same_rows(collect_records(members_df), expected)

    side_by_side(check)


def test_salted_join_groups_match_brute_force(shuffling, salted_shares):
    pages = dict(enumerate(generate_templated_pages(600, 10, 4)))
    settings = JoinSettings(tree_load=8_000, crowd_from=2, split_from=2)
    groups_df = jaccard_join.near_duplicate_groups(
        corpus(shuffling, pages.items()), settings
    )
    assert dict(
        groups_df.select("doc_id", "component_id").collect()
    ) == reference_components(pages)
    assert (
        salted_shares["token"] < 1 / 3
        and not groups_df.filter("doc_id != component_id").isEmpty()
    )


def test_groups_templated_pages_with_bounded_leaf_replication(spark, monkeypatch):
    traverse = jaccard_join._SignatureForest.traverse
    replica_counts = []

    def traverse_spy(forest, tree_pairs_df, **kwargs):
        replica_counts.append(
            tree_pairs_df.select("low", "high", explode("members")).distinct().count()
        )
        return traverse(forest, tree_pairs_df, **kwargs)

    monkeypatch.setattr(jaccard_join._SignatureForest, "traverse", traverse_spy)
    pages = generate_templated_pages(8_000, 10, 12)
    pages += [
        f"{page[:-60]} {other[-60:]}" for page, other in zip(pages[:50], pages[50:])
    ]
    groups_df = jaccard_join.near_duplicate_groups(corpus(spark, pages))

    # Similar pages differ in at most one slot, so they share a half that works as a blocking key.
    sets = build_shingle_sets(dict(enumerate(pages)))
    buckets = defaultdict(dict)
    for key, words in enumerate(map(str.split, pages)):
        for half in (words[:75], words[75:]):
            buckets[tuple(half)][key] = sets[key]
    pairs = [
        pair for bucket in buckets.values() for pair in reference_similar_pairs(bucket)
    ]
    assert dict(
        groups_df.select("doc_id", "component_id").collect()
    ) == label_components(sets, pairs)
    assert len(pairs) >= 50 and sum(replica_counts) < 15 * len(pages)


def test_rebalanced_posting_lists_are_small_and_cover_all_similar_pairs(spark):
    rng = np.random.default_rng(5)
    weights = np.array([1, 1, 2, 2, 3, 3, 4, 4])
    token_ids = rng.integers(12, size=(2_000, 8)) + 12 * np.arange(8)
    token_ids[:600] = np.where(
        rng.random((600, 8)) < 0.15, token_ids[:600], token_ids[600:1_200]
    )
    token_weights = weights * (rng.random(token_ids.shape) < 0.95)
    rows = []
    for key, (tokens, doc_weights) in enumerate(
        zip(token_ids.tolist(), token_weights.tolist())
    ):
        entries = [
            (tokens[i], doc_weights[i], sum(doc_weights[i:]))
            for i in range(8)
            if doc_weights[i]
        ]
        rows.append((key, sum(doc_weights), key, 1, 1, entries))
    schema = ", ".join(f"{name} long" for name in LEAF_COLUMNS)
    entry_type = "struct<token: long, weight: long, rest: long>"
    with scratch(spark.range(0), "crowds") as checkpoint:
        leaves_df = checkpoint(
            table(spark, rows, f"{schema}, tokens array<{entry_type}>")
        )
        prefix_df = leaves_df.select(*LEAF_COLUMNS, inline("tokens")).filter(
            "4 * rest >= 3 * size"
        )
        rebalancer = PostingRebalancer(leaves_df, Fraction(3, 4), 8, 2, 8, checkpoint)
        postings = collect_records(
            rebalancer.gather(prefix_df.withColumn("reach", col("rest")))
        )

    bounds_by_doc = defaultdict(dict)
    for posting in postings:
        bounds_by_doc[posting["doc_id"]][posting["token"]] = posting["rest"]
    assert max(Counter(posting["token"] for posting in postings).values()) < 60
    overlap = (
        np.minimum(token_weights[:, None], token_weights)
        * (token_ids[:, None] == token_ids)
    ).sum(axis=2)
    union = np.add.outer(*[token_weights.sum(axis=1)] * 2) - overlap
    pairs = np.argwhere(np.triu(4 * overlap >= 3 * union, 1))
    assert len(pairs) > 100
    for a, b in pairs:
        bounds = (
            min(bound, bounds_by_doc[b].get(token, 0))
            for token, bound in bounds_by_doc[a].items()
        )
        assert max(bounds) >= overlap[a, b]


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "b"),
        (1, "b"),
        (2, "a"),
        (2, "b"),
        (3, "a"),
        (4, None),
        (5, ""),
        (None, "b"),
    ]
    deduped_df = jaccard_join.drop_near_duplicates(corpus(spark, rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(
        collect_records(deduped_df),
        [(1, "b"), (3, "a"), (4, None), (5, ""), (None, "b")],
    )


def test_traversal_prunes_unrelated_subtrees(monkeypatch):
    overlap_bounds = signature_trees._overlap_bounds
    visits = []
    monkeypatch.setattr(
        signature_trees,
        "_overlap_bounds",
        lambda *nodes: visits.append(1) or overlap_bounds(*nodes),
    )
    duplicate_signatures = np.packbits(
        np.repeat(np.eye(512, dtype=bool), 2, axis=0), axis=1
    )
    leaves = signature_trees.Level(
        duplicate_signatures, np.ones(1024, int), np.ones(1024, int)
    )
    pairs = np.vstack(
        [*signature_trees.traverse(leaves, leaves, np.ones((64, 8)), Fraction(3, 4))]
    )
    assert sorted(pairs.tolist()) == [[leaf, leaf + 1, 1] for leaf in range(0, 1024, 2)]
    assert len(visits) == 1 + 4 + 64


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(100), 100)
    edges = [sorted(pair) for pair in zip(path, path[1:])] + [
        (n, 999) for n in range(200, 300)
    ]
    edges_df = table(spark, edges, "left_id long, right_id long")
    labels = label_components({node for edge in edges for node in edge}, edges)
    with scratch(edges_df, "components") as checkpoint:
        components = collect_records(connected_components(edges_df, checkpoint))
    assert_same_rows(
        components, [(label, node) for node, label in labels.items() if label != node]
    )
