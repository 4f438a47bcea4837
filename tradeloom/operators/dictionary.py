"""Build the category weight dictionary and use it to map coordinates to labels.

The dictionary grows with the reference data, so lookups use a join unless its measured size is
small enough to broadcast.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from tradeloom.functions.encoding import currency_bucket, institution, weight_text
from tradeloom.operators.reference import tradable_symbols, valid_banks
from tradeloom.operators.relational import first_per_key
from tradeloom.schemas import FEATURES
from tradeloom.workspace import cached

DICTIONARY_FEATURES = (*FEATURES, "symbol")

# The nearest-weight search bins [0, 1] into cells, roughly one per two-character label prefix.
CELLS = 100_000

MAX_BROADCAST_BYTES = 64 << 20
BYTES_PER_ENTRY = 80


def category_weights(
    banks: DataFrame, symbols: DataFrame, features: Sequence[str] = DICTIONARY_FEATURES
) -> DataFrame:
    """Return the ``weight_text`` and ``weight`` of each distinct ``feature`` and ``label`` pair."""

    def unpivot_labels(df: DataFrame, **exprs: Column) -> DataFrame:
        wide_df = df.select(
            *(coalesce(expr, lit("")).alias(n) for n, expr in exprs.items())
        )
        return wide_df.unpivot([], list(exprs), "feature", "label")

    bank_labels = unpivot_labels(
        valid_banks(banks), party=institution(col("swift")), country=col("country")
    )
    symbol_labels = unpivot_labels(
        tradable_symbols(symbols),
        exchange=col("exchange"),
        symbol=col("symbol"),
        currency=currency_bucket(col("currency")),
    )
    labels = (
        bank_labels.union(symbol_labels)
        .filter(col("feature").isin(*features))
        .distinct()
    )
    encoded = labels.withColumn("weight_text", weight_text(col("label")))
    return encoded.withColumn("weight", col("weight_text").cast("double"))


def colliding_labels(dictionary: DataFrame) -> DataFrame:
    """Find labels that encode to the same weight within a feature.

    A collision requires a common prefix of about five characters.
    """
    groups = dictionary.groupBy("feature", "weight").agg(
        F.min("label").alias("first_label"),
        count("*").alias("label_count"),
        sort_array(collect_list("label")).alias("labels"),
    )
    collisions = groups.filter(col("label_count") > 1)
    return collisions.select(
        "feature", "first_label", "weight", "label_count", "labels"
    )


def attach_exact_labels(vectors: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``<feature>_label`` per coordinate: the smallest label with an equal weight, or null."""
    entries = dictionary.select("feature", "weight", "label")
    for position, feature in enumerate(FEATURES):
        deduped = first_per_key(
            entries.filter(col("feature") == feature), ["weight"], "label"
        )
        lookup = deduped.select("weight", col("label").alias(f"{feature}_label"))
        vectors = vectors.withColumn("weight", col("features")[position])
        vectors = vectors.join(lookup, "weight", "left").drop("weight")
    return vectors


def _running_window(keys: Sequence[str], order: Column, end: int) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, end)
    )


def attach_nearest_labels(queries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the ``label`` and ``weight`` nearest to each ``feature`` and ``coordinate``.

    Ties go to the smallest label; both columns are null if the feature has no labels. Weights and
    query coordinates are sorted together within cells. A summary of at most ``CELLS`` rows per
    feature supplies the neighbours across cell boundaries, so each query is compared with at most
    two entries.
    """
    join_keys = ["feature", "coordinate"]
    cell_keys = ["feature", "cell"]
    x = col("coordinate")
    entries = dictionary.select(
        "feature",
        col("weight").alias("coordinate"),
        struct("weight", "label").alias("entry"),
    )
    points = (
        entries.unionByName(queries.select(*join_keys, lit(True).alias("asked")), True)
        .groupBy(*join_keys)
        .agg(F.min("entry").alias("entry"), bool_or("asked").alias("asked"))
        .withColumn("cell", floor(least(greatest(x, lit(0.0)), lit(1.0)) * CELLS))
    )
    bounds = points.groupBy(*cell_keys).agg(
        F.min("entry").alias("first"), F.max("entry").alias("last")
    )
    cross_cell_neighbours = bounds.select(
        *cell_keys,
        F.max("last")
        .over(_running_window(["feature"], asc("cell"), -1))
        .alias("before_cell"),
        F.min("first")
        .over(_running_window(["feature"], desc("cell"), -1))
        .alias("after_cell"),
    )
    neighbours = points.withColumns(
        {
            "below": F.max("entry").over(_running_window(cell_keys, x.asc(), 0)),
            "above": F.min("entry").over(_running_window(cell_keys, x.desc(), 0)),
        }
    )

    def build_candidate(*columns: str) -> Column:
        entry = coalesce(*columns)
        distance = F.abs(entry["weight"] - x).alias("gap")
        scored = struct(
            distance, entry["label"].alias("label"), entry["weight"].alias("weight")
        )
        return when(entry.isNotNull(), scored)

    best = least(
        build_candidate("below", "before_cell"), build_candidate("above", "after_cell")
    )
    matches = (
        neighbours.filter("asked")
        .join(cross_cell_neighbours, cell_keys)
        .select(*join_keys, best.alias("best"))
    )
    return queries.join(
        matches.select(*join_keys, "best.label", "best.weight"), join_keys, "left"
    )


def build_broadcast_label_lookup(
    dictionary: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> Callable[[Column], Column] | None:
    """Build a broadcast lookup UDF as a shuffle-free alternative to ``attach_nearest_labels``.

    The UDF takes a flattened array of complete vectors and returns an array of labels. Returns None
    if the dictionary has no entries for ``FEATURES`` or exceeds ``max_bytes``.
    """
    groups = dictionary.filter(col("feature").isin(*FEATURES)).groupBy(
        "feature", "weight"
    )
    with cached(groups.agg(F.min("label").alias("label"))) as entries:
        (size_bytes,) = entries.agg(
            F.sum(octet_length("label") + BYTES_PER_ENTRY)
        ).first()
        if size_bytes is None or size_bytes > max_bytes:
            return None
        table = entries.toArrow().sort_by("weight")
    feature_tables = (
        table.filter(pc.field("feature") == feature) for feature in FEATURES
    )
    broadcast = dictionary.sparkSession.sparkContext.broadcast(
        [(t["weight"].to_numpy(), t["label"].to_numpy()) for t in feature_tables]
    )

    @arrow_udf("array<string>")
    def find_nearest_labels(vectors: pa.Array) -> pa.Array:
        coordinates = vectors.flatten().to_numpy().reshape(-1, len(broadcast.value))
        result = np.full(coordinates.shape, None)
        for x, out, (weights, labels) in zip(
            coordinates.T, result.T, broadcast.value, strict=True
        ):
            if len(weights):
                indices = np.searchsorted(weights, x)
                below = (indices - 1).clip(min=0)
                above = indices.clip(max=len(weights) - 1)
                dist_diff = np.abs(weights[below] - x) - np.abs(weights[above] - x)
                use_above = (dist_diff > 0) | (
                    (dist_diff == 0) & (labels[above] < labels[below])
                )
                out[:] = labels[np.where(use_above, above, below)]
        offsets = vectors.offsets.to_numpy()
        return pa.ListArray.from_arrays(
            offsets - offsets[0], pa.array(result.ravel(), pa.string())
        )

    return find_nearest_labels
