"""Mix data sources to target weights using hierarchical token budgets.

A token budget is allocated top-down over a hierarchy such as domain, language, source. Each node
splits its budget among its children by weight. Budget beyond a child's capacity is redistributed
to its siblings first, and to the parent's siblings only once those are also at capacity.

Each leaf then takes its documents epoch by epoch, in a seeded per-epoch order, until its budget is
exhausted. The selection is defined by two values per leaf, the number of full epochs and a cutoff
on the sampling key (``ticket``), so documents are selected with a filter and are never sorted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from tradeloom.llm.staging import lasting, broadcast_or_salted_join, scratch
from tradeloom.llm.text import text_or_empty

# The cutoff is found by radix selection on the sampling key's leading bytes, 256 buckets per pass.
# This leaves only a few hundred documents to rank, even for a leaf with ten billion.
TICKET_SHIFTS = (56, 48, 40, 0)
COPIES_PER_BLOCK = 10_000
TRAINING_ORDER = ("epoch", "ticket")


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: its grouping column and the relative weights of sibling nodes.

    Each weight is multiplied by the node's token count raised to ``size_exponent``. At 0, only the
    weights matter; at 1, they scale the natural proportions. A weight of 0 excludes a node.
    """

    column: str
    weights: Mapping[str | None, float] = field(default_factory=dict)
    default: float = 1.0
    size_exponent: float = 0.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def weight(self, name: Column) -> Column:
        cases = (
            when(name.eqNullSafe(key), float(w)) for key, w in self.weights.items()
        )
        return coalesce(*cases, lit(float(self.default)))


def _path(levels: Sequence[Level]) -> Column:
    return array(*(col(level.column).cast("string") for level in levels)).alias("path")


def _sampling_key(doc_id: Column) -> Column:
    """Return the hash that orders a document within its leaf's final, partial epoch."""
    return xxhash64("seed", "full_epochs", doc_id)


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's budget by water-filling: a child gets ``min(capacity, level * weight)``.

    With children sorted by capacity per unit weight, each gives a candidate level that assumes all
    preceding children are at capacity, and the highest is used. Rounding the cumulative sums keeps
    the total of the integer budgets exact.
    """
    siblings = Window.partitionBy("parent")
    window = siblings.orderBy(col("capacity") / col("weight"), "path")
    remaining_budget = (
        col("parent_budget") - F.sum("capacity").over(window) + col("capacity")
    )
    remaining_weight = F.sum("weight").over(
        siblings.orderBy((col("capacity") / col("weight")).desc(), desc("path"))
    )
    share = least("capacity", F.max("level").over(siblings) * col("weight"))
    budget = least("capacity", col("so_far") - lag("so_far", 1, 0).over(window))
    return (
        children.withColumn("level", remaining_budget / remaining_weight)
        .withColumn("share", share)
        .withColumn("so_far", F.round(F.sum("share").over(window)).cast("long"))
        .select("path", "supply", budget.alias("budget"))
    )


def allocate_budgets(
    leaves: DataFrame, levels: Sequence[Level], total_tokens: int, max_epochs: float
) -> DataFrame:
    """Add a ``budget`` to each eligible leaf, given its ``path`` and token count (``supply``)."""
    path = col("path")
    included = reduce(
        and_, (level.weight(path[depth]) > 0 for depth, level in enumerate(levels))
    )
    eligible_leaves = leaves.filter(included & (col("supply") > 0))
    budgets = None
    for depth, level in enumerate(levels):
        nodes = eligible_leaves.groupBy(F.slice(path, 1, depth + 1).alias("path")).agg(
            F.sum("supply").alias("supply"),
            F.sum(floor(col("supply") * max_epochs)).alias("capacity"),
        )
        weight = level.weight(path[depth]) * F.pow("supply", level.size_exponent)
        nodes = nodes.withColumns({"parent": F.slice(path, 1, depth), "weight": weight})
        if budgets is None:
            nodes = nodes.withColumn("parent_budget", lit(total_tokens))
        else:
            nodes = nodes.join(
                budgets.selectExpr("path parent", "budget parent_budget"), "parent"
            )
        budgets = _allocate_child_budgets(nodes)
    return budgets


def _narrow_cutoff_range(
    doc_keys: DataFrame, ranges: DataFrame, shift: int
) -> DataFrame:
    """Narrow each leaf's key range to the bucket where cumulative tokens reach ``remaining``."""
    docs = broadcast_or_salted_join(doc_keys, ranges, "path").filter(
        "ticket BETWEEN low AND high"
    )
    low = shiftleft(shiftright("ticket", shift), shift).alias("low")
    bucket_totals = docs.groupBy("path", "remaining", low).agg(
        F.sum("n_tokens").alias("held")
    )
    preceding_tokens = F.sum("held").over(
        Window.partitionBy("path").orderBy("low")
    ) - col("held")
    return (
        bucket_totals.withColumn("remaining", col("remaining") - preceding_tokens)
        .filter(col("remaining").between(1, col("held")))
        .withColumn("high", col("low") + ((1 << shift) - 1))
    )


def plan_mixture(
    sizes: DataFrame,
    levels: Sequence[Level],
    *,
    total_tokens: int | None = None,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan with one row per eligible leaf.

    Returns ``path``, ``supply``, ``budget``, ``full_epochs``, ``seed`` and ``last_ticket``.

    ``sizes`` must have ``doc_id``, ``n_tokens`` and the level columns, and is scanned repeatedly.
    ``total_tokens`` defaults to the corpus size. Each leaf is capped at ``max_epochs`` epochs, so
    the plan can fall short of the requested total. Documents are never split: the one that crosses
    a budget limit is included if at least half of it fits.

    A null level value is a regular node, and null or negative sizes count as 0. Rows with the same
    ID and leaf are included or excluded together. Tied siblings are allocated in name order with
    cumulative totals rounded half up, so the first of two gets any leftover token. Empty input
    returns an empty plan.
    """
    n_tokens = greatest(col("n_tokens").cast("long"), lit(0)).alias("n_tokens")
    rows = sizes.select("doc_id", _path(levels), n_tokens)
    with scratch(sizes, "mixture") as store:
        leaves = store(rows.groupBy("path").agg(F.sum("n_tokens").alias("supply")))
        if total_tokens is None:
            total_tokens = leaves.agg(F.sum("supply")).first()[0] or 0
        epochs = {
            "full_epochs": expr("budget div supply"),
            "seed": lit(seed).cast("long"),
        }
        plan = store(
            allocate_budgets(leaves, levels, total_tokens, max_epochs).withColumns(
                epochs
            )
        )

        doc_keys = broadcast_or_salted_join(rows, plan, "path").select(
            "doc_id", "path", "n_tokens", _sampling_key(col("doc_id")).alias("ticket")
        )
        ranges = plan.select(
            "path",
            (col("budget") % col("supply")).alias("remaining"),
            lit(-(1 << 63)).alias("low"),
            lit((1 << 63) - 1).alias("high"),
        )
        doc_keys = store(doc_keys)
        for shift in TICKET_SHIFTS:
            ranges = store(_narrow_cutoff_range(doc_keys, ranges, shift))
        exclude_last = (2 * col("remaining") < col("held")).cast("long")
        cutoffs = ranges.select(
            "path", try_subtract("low", exclude_last).alias("last_ticket")
        )
        return lasting(plan.join(cutoffs, "path", "left"), "mixture-plan")


def sample_by_mixture(
    documents: DataFrame, plan: DataFrame, levels: Sequence[Level]
) -> DataFrame:
    """Return each row once per epoch it is sampled in, adding a zero-based ``epoch`` column.

    An existing ``epoch`` column is overwritten. Rows whose leaf is not in the plan are dropped.
    """
    rows = documents.select("doc_id", struct("*").alias("row"), _path(levels))
    rows = broadcast_or_salted_join(rows, plan, "path")
    extra_copy = when(_sampling_key(col("doc_id")) <= col("last_ticket"), 1).otherwise(
        0
    )
    copies = rows.select(
        "row", (col("full_epochs") + extra_copy).cast("int").alias("copies")
    )
    epoch = explode(sequence(lit(0), col("copies") - 1)).alias("epoch")
    exploded = copies.filter(col("copies") > 0).select("row", epoch)
    row_with_epoch = col("row").withField("epoch", col("epoch"))
    return exploded.select(row_with_epoch.alias("row")).select("row.*")


def shuffle_epochs(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``TRAINING_ORDER`` sort keys for each row.

    ``epoch`` numbers a document's copies from 0, and ``ticket`` shuffles each epoch independently.
    When sorted by these keys, no document repeats until all others have appeared once. Null IDs
    are treated as one ID and null texts as empty strings. Empty input returns no rows.
    """
    count, start = col("count"), col("first")
    copy_counts = documents.groupBy("doc_id", text_or_empty().alias("text")).count()
    block_starts = sequence(lit(0), count - 1, lit(COPIES_PER_BLOCK))
    blocks = copy_counts.withColumn("first", explode(block_starts))
    if (
        not documents.groupBy("doc_id")
        .count()
        .filter(count > COPIES_PER_BLOCK)
        .isEmpty()
    ):
        n_partitions = documents.sparkSession.sparkContext.defaultParallelism
        overflow_blocks = blocks.filter(start > 0).repartition(
            n_partitions, "doc_id", "first"
        )
        blocks = blocks.filter(start == 0).union(overflow_blocks)
    epoch = explode(sequence(start, least(start + COPIES_PER_BLOCK, count) - 1))
    copies = blocks.select("doc_id", "text", epoch.alias("epoch"))
    return copies.withColumn(
        "ticket", xxhash64(lit(f"order {seed}"), "epoch", "doc_id")
    )
