"""Exact Jaccard similarity self-join on word shingles, using signature trees.

Each node of a signature tree stores the OR of its descendants' token bitmaps and the range of their
set sizes. Two trees are traversed together, and a node pair is pruned when the upper bound on its
overlap is too small for those sizes. A single tree over the whole corpus would saturate its upper
bitmaps and prune nothing, so the corpus is partitioned into a forest:

1. Identical sets are deduplicated. A shuffle then finds shingles that occur at least twice; the
   others only count towards set size. Shingles found in the same documents are merged into one
   weighted token.
2. Sets with enough shared shingles to reach the threshold become leaves. A MinHash of their tokens
   groups similar leaves into trees, which are split to bound their load.
3. Spark joins the roots into candidate pairs. Root bitmaps are stored sparsely, as rows of their
   leaves' rarest tokens: matching sets must share one of these (prefix filtering). If such a token
   occurs in many trees, its leaves get dedicated trees or must share more tokens (see ``crowds``).
4. Tasks traverse the candidate tree pairs (see ``kernels.signature_trees``). Each bit represents
   one token, so the bound for two leaves is their exact overlap.

Texts are split on ASCII whitespace, with A-Z lower-cased, and are never truncated. A text shorter
than the shingle width yields one shingle; null and empty texts yield none and never match. The
threshold is inclusive. Rows are deduplicated by id, keeping the lexicographically greatest text.
Rows with a null id are ignored, and empty input returns no rows. Shingles are compared by 64-bit
hashes and sets by 128-bit hashes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from tradeloom.llm.batching import map_batches, map_texts
from tradeloom.llm.components import connected_components
from tradeloom.llm.crowds import LEAF_COLUMNS, PostingRebalancer
from tradeloom.llm.kernels import shingles, signature_trees
from tradeloom.llm.staging import (
    Store,
    lasting,
    broadcast_or_salted_join,
    salted_join,
    scratch,
    exclude_doc_ids,
)
from tradeloom.llm.text import (
    SHINGLE_WORDS,
    SIMILARITY_THRESHOLD,
    to_fraction,
    meets_threshold,
    text_or_empty,
)

LEAF_LOAD = 256
MAX_SHUFFLE_PARTITIONS = 100_000


@dataclass(frozen=True)
class JoinSettings:
    """Matching and partitioning settings. Only ``threshold`` and ``width`` affect the result.

    A task holds about ``bucket_postings`` (shingle, document) pairs at a time. Shingles seen at
    least ``hot_from`` times are salted across all buckets; ``max_hot`` caps the list of hot keys
    sent to tasks. A tree holds about ``tree_load`` tokens, including ``LEAF_LOAD`` of overhead per
    leaf. A token in ``crowd_from`` trees may get dedicated trees, and is split if it fills
    ``split_from`` of them.
    """

    threshold: float = SIMILARITY_THRESHOLD
    width: int = SHINGLE_WORDS
    bucket_postings: int = 1_500_000
    hot_from: int = 10_000
    max_hot: int = 1_000_000
    tree_load: int = 200_000
    crowd_from: int = 6
    split_from: int = 16


class _SignatureForest:
    """The signature trees of a corpus, materialised as tables."""

    def __init__(self, documents: DataFrame, settings: JoinSettings, store: Store):
        self.settings, self.store = settings, store
        self.share = to_fraction(settings.threshold)
        texts = documents.select(
            col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        texts = texts.dropna()
        if not texts.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
            texts = store(texts.groupBy("doc_id").agg(F.max("text").alias("text")))
        self.sets = store(
            map_texts(
                texts,
                partial(shingles.describe_sets, settings.width),
                "n_shingles long, fingerprint binary, "
                "repeated array<struct<shingle: long, seen: long>>",
            )
        )
        self.representatives = store(
            self.sets.filter(col("n_shingles") > 0)
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"))
        )
        self.leaves = store(
            self._plant(store(self._leaves(self._shared_tokens(texts))))
        )
        limits = settings.tree_load, settings.crowd_from, settings.split_from
        self.postings = PostingRebalancer(
            self.leaves, self.share, *limits, store
        ).gather(self._rare_tokens())

    def _shared_tokens(self, texts: DataFrame) -> DataFrame:
        settings = self.settings
        repeated_shingles = self.sets.select(inline("repeated"))
        shingle_counts = repeated_shingles.groupBy("shingle").agg(
            F.sum("seen").alias("n")
        )
        hot_counts = shingle_counts.filter(col("n") >= settings.hot_from).orderBy(
            desc("n"), "shingle"
        )
        hot_shingles = np.sort(
            hot_counts.limit(settings.max_hot).toArrow()["shingle"].to_numpy()
        )
        n_postings = self.sets.agg(F.sum("n_shingles")).first()[0] or 0
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        n_buckets = max(n_postings // settings.bucket_postings + 1, parallelism)
        postings = map_batches(
            texts,
            partial(shingles.deal_postings, settings.width, n_buckets, hot_shingles),
            "bucket int, shingles binary, doc_ids binary",
        )
        find_shared_tokens = partial(shingles.shared_tokens, hot_shingles)
        return (
            postings.repartitionById(min(n_buckets, MAX_SHUFFLE_PARTITIONS), "bucket")
            .groupBy("bucket")
            .applyInArrow(
                lambda bucket: find_shared_tokens(bucket),
                "doc_id long, token long, frequency int, weight int",
            )
        )

    def _enough(self, overlap: Column, size: Column) -> Column:
        return meets_threshold(overlap, size, self.share)

    def _leaves(self, shared_tokens: DataFrame) -> DataFrame:
        """Return the sets with enough shared tokens to reach the threshold.

        A token's ``rest`` is the cumulative weight of it and all more frequent tokens in the set.
        """
        weight, size = col("weight"), col("size")
        frequency_window = Window.partitionBy("doc_id").orderBy(
            desc("frequency"), desc("token")
        )
        # The weighted MinHash excludes the rarest tokens, which is where near-duplicates differ.
        weighted_hash = -log(xxhash64("token") / 2.0**64 + 0.5) / weight
        is_core_token = ~self._enough(col("rest") - weight, size)
        return (
            shared_tokens.join(self.representatives.select("doc_id", "size"), "doc_id")
            .repartition("doc_id")
            .groupBy("doc_id", "size", "frequency", "token")
            .agg(F.sum(weight).alias("weight"))
            .withColumn("rest", F.sum(weight).over(frequency_window))
            .groupBy("doc_id", "size")
            .agg(
                collect_list(struct("token", "weight", "rest")).alias("tokens"),
                coalesce(
                    min_by("token", when(is_core_token, weighted_hash)), lit(0)
                ).alias("anchor"),
                F.max("rest").alias("n_shared"),
                (count("*") + LEAF_LOAD).alias("load"),
                count_if(self._enough(col("rest"), size)).alias("n_rare"),
            )
            .filter(self._enough(col("n_shared"), size))
        )

    def _plant(self, leaves: DataFrame) -> DataFrame:
        n_trees = ceil(F.sum("load") / self.settings.tree_load)
        oversized_groups = (
            leaves.groupBy("anchor").agg(n_trees.alias("n_trees")).filter("n_trees > 1")
        )
        tree_id = xxhash64("anchor", pmod(xxhash64("doc_id"), col("n_trees")))
        with_tree_counts = broadcast_or_salted_join(
            leaves, self.store(oversized_groups), "anchor", "left"
        )
        return with_tree_counts.withColumn("tree", tree_id).select(
            *LEAF_COLUMNS, "tokens"
        )

    def _rare_tokens(self) -> DataFrame:
        """Return each leaf's prefix tokens: those that could be the rarest shared with a match."""
        tokens = self.leaves.select(*LEAF_COLUMNS, inline("tokens"))
        remaining_weight = col("rest")
        return tokens.filter(self._enough(remaining_weight, col("size"))).withColumn(
            "reach", remaining_weight
        )

    def meetings(
        self, left_roots: DataFrame, right_roots: DataFrame, condition: Column
    ) -> DataFrame:
        """Join materialised roots on token and filter by the overlap bound; one row per side."""
        max_overlap = least("ours.rest", "theirs.rest")
        min_size_sum = greatest("ours.smallest", max_overlap) + greatest(
            "theirs.smallest", max_overlap
        )
        left_roots, right_roots = (
            roots.select("token", struct("*").alias(name))
            for roots, name in ((left_roots, "ours"), (right_roots, "theirs"))
        )
        sides = (
            struct(f"{name}.tree", f"{name}.members") for name in ("ours", "theirs")
        )
        pairs = broadcast_or_salted_join(
            right_roots, left_roots, "token", spread_by="theirs.tree"
        )
        return pairs.filter(
            condition & self._enough(max_overlap, min_size_sum - max_overlap)
        ).select(
            least("ours.tree", "theirs.tree").alias("low"),
            greatest("ours.tree", "theirs.tree").alias("high"),
            inline(array(*sides)),
        )

    def traverse(self, candidate_pairs: DataFrame, *, spanning: bool) -> DataFrame:
        """Traverse candidate tree pairs and return the edges between matching sets.

        If ``spanning`` is true, return only enough edges to preserve the connected components.
        """
        candidate_docs = candidate_pairs.select(
            "low", "high", "tree", explode("members").alias("doc_id")
        )
        leaves_by_pair = (
            candidate_docs.distinct()
            .join(self.leaves.drop("tree"), "doc_id")
            .groupBy("low", "high")
            .agg(
                collect_list(struct("doc_id", "size", "tree", "tokens")).alias("leaves")
            )
        )
        return map_batches(
            leaves_by_pair.select("leaves"),
            partial(signature_trees.link_meetings, self.share, spanning),
            "left_id long, right_id long"
            + ("" if spanning else ", n_shared long, n_union long"),
        )

    def membership(self, representatives: DataFrame) -> DataFrame:
        """Left-join each document to the representative of its shingle set.

        A document with no shingles represents itself, and its other joined columns are null.
        """
        sets = self.sets.select("doc_id", "n_shingles", "fingerprint")
        representative_lookup = representatives.withColumnRenamed(
            "doc_id", "representative_id"
        )
        return salted_join(
            sets, representative_lookup, "fingerprint", "left"
        ).withColumn("representative_id", coalesce("representative_id", "doc_id"))


def _root_postings(
    postings: DataFrame, *group_cols: str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate postings to one row per set bit of a root, with the bounds of that bit's leaves."""
    return postings.groupBy("token", "tree", *group_cols).agg(
        collect_list("doc_id").alias("members"),
        F.min("size").alias("smallest"),
        F.max("rest").alias("rest"),
        *(column.alias(name) for name, column in extra_aggs.items()),
    )


def _self_pairs(roots: DataFrame) -> DataFrame:
    multi_member_roots = roots.filter(F.size("members") > 1)
    return multi_member_roots.selectExpr("tree low", "tree high", "tree", "members")


def _find_components(forest: _SignatureForest) -> DataFrame:
    """Return connected components as star graphs, without comparing all tree pairs in a group.

    The first pass compares each tree with itself and one hub tree per token, which connects a group
    of near-duplicates in linear time. The second pass compares the remaining tree pairs only where
    they contain different components.
    """
    store = forest.store
    left_tree = col("ours.tree")
    right_tree = col("theirs.tree")
    roots = store(_root_postings(forest.postings))
    hub_candidate = struct(
        col("rest") / col("smallest"), "tree", "members", "smallest", "rest"
    )
    hubs = roots.groupBy("token").agg(
        F.max(hub_candidate).alias("hub"), count("*").alias("n_trees")
    )
    hubs = store(hubs.filter("n_trees > 1").select("token", "n_trees", "hub.*"))
    first_pass_pairs = forest.meetings(
        hubs, roots, left_tree != right_tree
    ).unionByName(_self_pairs(roots))
    star_edges = connected_components(
        store(forest.traverse(first_pass_pairs, spanning=True)), store
    )

    component = col("component")
    pending_tokens = hubs.filter("n_trees > 2").selectExpr("token", "tree hub")
    if pending_tokens.isEmpty():
        return star_edges
    non_hub_postings = store(
        broadcast_or_salted_join(forest.postings, pending_tokens, "token")
        .filter(col("tree") != col("hub"))
        .join(star_edges, col("doc_id") == col("right_id"), "left")
        .withColumn("component", coalesce("left_id", "doc_id"))
    )
    largest = F.max(struct("count", "component"))["component"].alias("largest")
    largest_by_token = store(
        non_hub_postings.groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(largest)
    )
    is_outside_largest = component != col("largest")
    flagged_postings = broadcast_or_salted_join(
        non_hub_postings, largest_by_token, "token"
    ).withColumn("outside", is_outside_largest)
    single_component = when(F.min(component) == F.max(component), F.min(component))
    split_roots = store(
        _root_postings(flagged_postings, "outside", sole=single_component)
    )
    spans_components = coalesce(col("ours.sole") != col("theirs.sole"), lit(True))
    is_canonical_pair = (left_tree < right_tree) | (
        (left_tree > right_tree) & ~col("theirs.outside")
    )
    second_pass_pairs = forest.meetings(
        split_roots.filter("outside"), split_roots, spans_components & is_canonical_pair
    )
    new_edges = store(forest.traverse(second_pass_pairs, spanning=True))
    return (
        star_edges
        if new_edges.isEmpty()
        else connected_components(star_edges.union(new_edges), store)
    )


def similar_pairs(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the document-to-set mapping.

    A set is identified by its smallest ``doc_id``. Pairs have ``left_id < right_id``, ``n_shared``,
    ``n_union`` and ``similarity``; the mapping has ``doc_id``, ``n_shingles`` and
    ``representative_id``. A group of near-duplicates produces a quadratic number of pairs, which
    ``near_duplicate_groups`` avoids.
    """
    with scratch(documents, "signature-trees") as store:
        forest = _SignatureForest(documents, settings, store)
        roots = store(_root_postings(forest.postings))
        cross_tree_pairs = forest.meetings(
            roots, roots, col("ours.tree") < col("theirs.tree")
        )
        matches = forest.traverse(
            cross_tree_pairs.unionByName(_self_pairs(roots)), spanning=False
        )
        matches = matches.distinct().withColumn(
            "similarity", col("n_shared") / col("n_union")
        )
        members = forest.membership(forest.representatives).drop("fingerprint", "size")
        return lasting(matches, "similar-pairs"), lasting(members, "set-members")


def near_duplicate_groups(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Assign each document to a group of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``representative_id`` (the smallest id with an identical shingle set).
    """
    with scratch(documents, "signature-trees") as store:
        forest = _SignatureForest(documents, settings, store)
        join_condition = col("doc_id") == col("right_id")
        with_components = store(
            forest.representatives.join(
                _find_components(forest), join_condition, "left"
            )
        )
        component_id = coalesce("left_id", "representative_id").alias("component_id")
        groups = forest.membership(with_components).select(
            "doc_id", "n_shingles", component_id, "representative_id"
        )
        return lasting(groups, "near-duplicate-groups")


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows sharing an id are deduplicated, keeping the lexicographically greatest text. All rows with
    a null id are kept.
    """
    groups = near_duplicate_groups(documents, settings)
    retained_docs = exclude_doc_ids(
        documents, groups.filter(col("doc_id") != col("component_id"))
    )
    has_id = col("doc_id").isNotNull()
    if (
        retained_docs.filter(has_id)
        .groupBy("doc_id")
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    ):
        return retained_docs
    rows = retained_docs.select(
        "doc_id", struct("*").alias("row"), text_or_empty().alias("text")
    )
    deduplicated = (
        rows.filter(has_id).groupBy("doc_id").agg(max_by("row", "text").alias("row"))
    )
    return deduplicated.select("row.*").union(retained_docs.filter(~has_id))
