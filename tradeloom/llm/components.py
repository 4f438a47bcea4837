"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, struct, when

from tradeloom.llm.staging import Store, broadcast_or_salted_join


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Reduce staged edges ``left_id < right_id`` to stars rooted at each component's smallest id.

    The result has one edge per non-root node, with that node as ``right_id``. The iteration count
    is logarithmic in component size. Each iteration uses a min aggregation with map-side combine
    and a size-checked broadcast join or a salted join, so no task holds all neighbours of a node.
    """
    left, right = col("left_id"), col("right_id")
    bidirectional_edges = inline(
        array(
            struct(left.alias("node"), right.alias("neighbour")),
            struct(right.alias("node"), left.alias("neighbour")),
        )
    )
    node = col("node")
    min_neighbour = col("lowest")
    for is_large_star in cycle([False, True]):
        # Only nodes with a smaller neighbour and at least one other neighbour need rewiring.
        active_nodes = store(
            edges.select(bidirectional_edges)
            .groupBy("node")
            .agg(
                F.min("neighbour").alias("lowest"), F.max("neighbour").alias("highest")
            )
            .filter((min_neighbour < node) & (min_neighbour < col("highest")))
            .drop("highest")
        )
        if active_nodes.isEmpty():
            return store(edges.distinct())
        join_key, salt_key = (
            ("left_id", "right_id") if is_large_star else ("right_id", "left_id")
        )
        joined = broadcast_or_salted_join(
            edges.withColumn("node", col(join_key)),
            active_nodes,
            "node",
            "left",
            salt_key,
        )
        new_right = (
            right
            if is_large_star
            else when(min_neighbour < left, left).otherwise(right)
        )
        new_edges = joined.select(
            coalesce(min_neighbour, left).alias("left_id"), new_right.alias("right_id")
        )
        edges = store(new_edges.distinct())
