"""Skew handling for hot tokens: those that are among the rarest tokens of many unrelated sets.

Pages assembled from boilerplate passages have no truly rare tokens. The leaves that share a hot
token are scattered across all trees, so each would be replicated to every one of those trees. This
module repartitions them into as few dedicated trees as possible, so a leaf is shuffled once per
token.

A group that fills many trees is first split recursively by additional tokens. Token frequencies are
counted within the group: two matching sets must also share one of the rarest tokens by that count,
and tokens that always co-occur with the first are the most frequent, so they are never selected.

A posting is a leaf indexed by a ``token``. It holds the leaf's ``doc_id``, ``size``, ``tree``,
``load`` and rare token count ``n_rare``; ``rest``, its maximum possible overlap under this token;
and ``reach``, the ``rest`` of the first token, beyond which its tokens are handled elsewhere.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)

from tradeloom.llm.staging import Store, broadcast_or_salted_join
from tradeloom.llm.text import meets_threshold

LEAF_COLUMNS = ("doc_id", "size", "tree", "load", "n_rare")
POSTING_COLUMNS = (*LEAF_COLUMNS, "token", "rest", "reach")


@dataclass(frozen=True)
class PostingRebalancer:
    """Rebalances the postings of ``leaves`` without losing any pair that could match."""

    leaves: DataFrame
    share: Fraction
    tree_load: int
    crowd_from: int
    split_from: int
    store: Store

    def _census(self, postings: DataFrame, *group_cols: str) -> DataFrame:
        """Compute whether each token is hot, how many trees it needs, and its shuffle volume.

        Existing trees are compared once for all the tokens they share, so dedicated trees must
        reduce replication by that factor to be worthwhile.
        """
        n_required_trees = ceil(F.sum("load") / self.tree_load)
        n_trees = count_distinct("tree")
        is_hot = (n_trees >= self.crowd_from) & (
            n_trees > n_required_trees * avg("n_rare")
        )
        replication_factor = (
            when(is_hot, n_required_trees).when(count("*") > 1, n_trees).otherwise(0)
        )
        return postings.groupBy("token", *group_cols).agg(
            is_hot.alias("crowded"),
            n_required_trees.alias("n_own"),
            F.min("size").alias("smallest"),
            (F.sum("load") * replication_factor.cast("double")).alias("moved"),
        )

    def _hopeful(
        self, postings: DataFrame, hot_tokens: DataFrame, how: str
    ) -> DataFrame:
        """Join postings to hot tokens and prune those that cannot match even the smallest leaf."""
        max_overlap = col("rest")
        min_union = col("size") + greatest("smallest", max_overlap) - max_overlap
        return broadcast_or_salted_join(postings, hot_tokens, "token", how).filter(
            meets_threshold(max_overlap, min_union, self.share)
        )

    def _replant(self, postings: DataFrame, hot_tokens: DataFrame) -> DataFrame:
        dedicated_tree = xxhash64(
            lit("crowd"), "token", pmod(xxhash64("doc_id"), col("n_own"))
        )
        tree = when(col("crowded"), dedicated_tree).otherwise(col("tree"))
        return self._hopeful(postings, hot_tokens, "left").withColumn("tree", tree)

    def _split(self, postings: DataFrame, hot_tokens: DataFrame) -> DataFrame:
        """Re-key each hot token's postings by that ``parent`` token plus an additional token."""
        hot_postings = self._hopeful(postings, hot_tokens, "inner")
        child_postings = (
            self.store(
                hot_postings.select("doc_id", "reach", col("token").alias("parent"))
            )
            .join(self.leaves, "doc_id")
            .select(*LEAF_COLUMNS, "reach", "parent", inline("tokens"))
            .filter(col("rest") <= col("reach"))
            .withColumn("token", xxhash64("parent", "token"))
        )
        token_counts = self.store(
            child_postings.groupBy("token").count().filter(col("count") > 1)
        )
        frequency_window = Window.partitionBy("parent", "doc_id").orderBy(
            desc("count"), "token"
        )
        return (
            broadcast_or_salted_join(child_postings, token_counts, "token")
            .withColumn("rest", F.sum("weight").over(frequency_window))
            .filter(meets_threshold(col("rest"), col("size"), self.share))
            .select(*POSTING_COLUMNS, "parent")
        )

    def gather(self, postings: DataFrame) -> DataFrame:
        """Return the postings with every hot token either split or assigned to dedicated trees.

        A split is accepted only if it halves the shuffle volume, which guarantees termination.
        """
        rebalanced = []
        while not (
            hot_tokens := self.store(self._census(postings).filter("crowded"))
        ).isEmpty():
            is_large = col("n_own") >= self.split_from
            if hot_tokens.filter(is_large).isEmpty():
                postings = self._replant(postings, hot_tokens)
                break
            child_postings = self.store(
                self._split(postings, hot_tokens.filter(is_large))
            )
            stats_by_parent = self._census(child_postings, "parent").groupBy(
                col("parent").alias("token")
            )
            shuffle_costs = hot_tokens.join(
                stats_by_parent.agg(F.sum("moved").alias("after")), "token", "left"
            )
            should_split = is_large & (2 * coalesce("after", lit(0)) < col("moved"))
            hot_tokens = self.store(shuffle_costs.withColumn("split", should_split))
            rebalanced.append(
                self._replant(postings, hot_tokens).filter(
                    ~col("split").eqNullSafe(True)
                )
            )
            postings = broadcast_or_salted_join(
                child_postings,
                hot_tokens.filter("split").selectExpr("token parent"),
                "parent",
            )
        output_dfs = (df.select(*POSTING_COLUMNS) for df in (*rebalanced, postings))
        return reduce(DataFrame.union, output_dfs)
