"""Cached k-means input and the distributed aggregation pass shared by all trainers."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tradeloom.operators import kernels
from tradeloom.operators.features import multiplicity
from tradeloom.schemas import to_ddl
from tradeloom.workspace import cached, materialize

POINTS_PER_TASK = 2_000_000

# Aggregate partial totals in Spark before collecting if they could exceed this many rows.
MAX_PARTIAL_ROWS = 200_000


@dataclass(frozen=True)
class Points:
    """The distinct vectors of each batch, as ``batch``, one column per coordinate and ``count``.

    With ``prune``, nearby points are stored together so that each pass can skip unnecessary
    distance computations.
    """

    frame: DataFrame
    prune: bool = False

    @property
    def coordinates(self) -> list[str]:
        """The names of the coordinate columns."""
        return self.frame.columns[1:-1]

    def pages(self, length: int) -> Iterator[list[Row]]:
        """Yield one summary row per batch, in batch order, in pages of at most ``length`` rows.

        Each row has the distinct point count (``size``), vector count (``n``), mean vector
        (``mean``) and sum of squared norms (``squares``).
        """
        means_sql = ", ".join(
            f"sum({x} * count) / sum(count)" for x in self.coordinates
        )
        squared_norm_sql = " + ".join(f"{x} * {x}" for x in self.coordinates)
        batch_stats = self.frame.groupBy("batch").agg(
            count(self.coordinates[0]).alias("size"),
            F.sum("count").alias("n"),
            expr(f"array({means_sql}) AS mean"),
            expr(f"sum(({squared_norm_sql}) * count) AS squares"),
        )
        remaining = batch_stats
        while page := remaining.orderBy("batch").limit(length).collect():
            yield page
            if len(page) < length:
                return
            if remaining is batch_stats:
                batch_stats = materialize(batch_stats, "batches")
            remaining = batch_stats.filter(col("batch") > page[-1].batch)

    def totals(
        self, models: Sequence[tuple[int, np.ndarray]], size: int
    ) -> list[np.ndarray]:
        """Compute ``kernels.summarise`` for every model on its batch in a single pass.

        ``models`` holds (batch, centres) pairs; ``size`` estimates how many points they cover.
        """
        row_offsets = np.cumsum([0, *(len(centers) for _, centers in models)])
        models_by_batch = defaultdict(list)
        for (batch, centers), offset in zip(models, row_offsets):
            models_by_batch[batch].append((offset, centers))
        metric_cols = ["size", "cost", "distance", "compared", *self.coordinates]
        n_clusters = int(row_offsets[-1])

        # The range predicate lets Spark skip cached blocks using their min/max statistics.
        filtered = self.frame.filter(
            f"batch BETWEEN {min(models_by_batch)} AND {max(models_by_batch)} "
            f"AND batch IN ({', '.join(map(str, models_by_batch))})"
        )
        tasks = max(
            filtered.sparkSession.sparkContext.defaultParallelism,
            size // POINTS_PER_TASK,
        )
        partial_totals = filtered.coalesce(tasks).mapInArrow(
            partial(
                kernels.partition_totals,
                dict(models_by_batch),
                metric_cols,
                n_clusters,
                self.prune,
            ),
            to_ddl({"row": "bigint"} | dict.fromkeys(metric_cols, "double")),
        )
        if tasks * n_clusters > MAX_PARTIAL_ROWS:
            partial_totals = partial_totals.groupBy("row").sum(*metric_cols)
        row_ids, *metrics = (
            column.to_numpy() for column in partial_totals.toArrow().columns
        )
        totals = np.stack(
            [np.bincount(row_ids, metric, n_clusters) for metric in metrics], axis=1
        )
        return np.split(totals.astype(float), row_offsets[1:-1])


@contextmanager
def distinct_points(
    vectors: DataFrame, dimensions: int, by: str | None = None, prune: bool = False
) -> Iterator[Points]:
    """Cache the distinct ``features`` vectors with counts. ``by`` names a bigint batch id column.

    Features are encoded categories, so duplicates are common. Pre-aggregating shrinks every later
    pass and avoids partition skew from large batches or heavily duplicated vectors.
    """
    batch = (col(by) if by else lit(0)).cast("bigint").alias("batch")
    coordinates = (col("features")[i].alias(f"x{i}") for i in range(dimensions))
    counts = vectors.groupBy(batch, *coordinates).agg(
        F.sum(multiplicity(vectors)).alias("count")
    )
    sorted_df = counts.sortWithinPartitions("batch")
    if prune:
        sorted_df = sorted_df.mapInArrow(kernels.neighbours_together, sorted_df.schema)
    with cached(sorted_df) as cached_df:
        yield Points(cached_df, prune)
