"""Distributed k-means that fits many models at once: per batch, per k and per restart.

``pyspark.ml`` fits one model at a time and does not accept initial centres. Here all active models
share one distributed pass per Lloyd iteration, and only centres and cluster totals are collected
to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
)

from tradeloom.functions.numbers import seeded_fraction
from tradeloom.functions.vectors import Centers
from tradeloom.operators import kernels
from tradeloom.operators.points import Points, distinct_points
from tradeloom.workspace import frame_from_rows

CLUSTERS = 5
MAX_ITERATIONS = 100

# A fit has converged once every centre is within this distance of its full cluster's mean.
TOLERANCE = 0.0001

# Batches are fitted in pages of this many clusters to bound the collect and broadcast sizes.
CLUSTERS_PER_PAGE = 50_000

MIN_SAMPLE = 1_500
SAMPLE_PER_CLUSTER = 100

MODEL_SCHEMA = (
    "batch bigint, run int, centers array<array<double>>, sizes array<bigint>, "
    "costs array<double>, n bigint, cost double, score double, iterations int, distances bigint"
)


@dataclass
class FitState:
    """Training state of one model, with the ``totals`` last computed for its ``centers``."""

    batch: int
    run: int
    centers: np.ndarray
    totals: np.ndarray | None = None
    iterations: int = 0
    distances: int = 0

    @property
    def cost(self) -> float:
        """The sum of squared distances to the nearest centre."""
        return float(self.totals[:, kernels.COST].sum())

    def next_move(self) -> float:
        """Return the maximum distance any centre would move in the next iteration."""
        means = kernels.cluster_means(self.totals, self.centers)
        return max(map(math.dist, means, self.centers))

    def advance(self) -> None:
        """Move each centre to the mean of its cluster."""
        self.centers = kernels.cluster_means(self.totals, self.centers)
        self.iterations += 1

    def as_row(self) -> dict[str, Any]:
        """Convert the fit to a ``MODEL_SCHEMA`` row; ``score`` is the mean unsquared distance."""
        sizes = self.totals[:, kernels.SIZE].astype(np.int64)
        n = int(sizes.sum())
        return {
            "batch": self.batch,
            "run": self.run,
            "centers": self.centers.tolist(),
            "sizes": sizes.tolist(),
            "costs": self.totals[:, kernels.COST].tolist(),
            "n": n,
            "cost": self.cost,
            "score": self.totals[:, kernels.DISTANCE].sum() / n if n else None,
            "iterations": self.iterations,
            "distances": self.distances,
        }


def _update_totals(points: Points, fits: Sequence[FitState], size: int) -> None:
    totals_per_fit = points.totals([(fit.batch, fit.centers) for fit in fits], size)
    for fit, totals in zip(fits, totals_per_fit, strict=True):
        fit.totals = totals
        fit.distances += int(totals[:, kernels.COMPARED].sum())


def _run_lloyd(
    points: Points,
    fits: Sequence[FitState],
    size: int,
    max_iterations: int,
    tolerance: float,
) -> None:
    """Iterate each fit to convergence, skipping converged fits and their batches in later passes.

    Initial centres are always replaced by their cluster means, unless they already equal them.
    """

    def needs_iteration(fit: FitState) -> bool:
        threshold = tolerance if fit.iterations else tolerance * 1e-9
        return fit.iterations < max_iterations and fit.next_move() > threshold

    while fits:
        _update_totals(points, fits, size)
        fits = list(filter(needs_iteration, fits))
        for fit in fits:
            fit.advance()


def _sample_coreset(points: Points, batches: Sequence[Row], size: int) -> DataFrame:
    """Draw a weighted sample of up to roughly ``3 * size`` points from each batch.

    As in a lightweight coreset (Bachem, Lucic and Krause, 2018), frequent points and outliers are
    more likely to be sampled. A batch of at most ``size`` distinct points is kept in full.
    """

    def add_spread(batch: Row) -> dict[str, Any]:
        spread = batch.squares - batch.n * sum(x * x for x in batch.mean)
        return batch.asDict() | {"spread": max(spread, batch.squares * 1e-12)}

    schema = "batch bigint, size bigint, n bigint, mean array<double>, spread double"
    batch_stats = frame_from_rows(
        points.frame.sparkSession, map(add_spread, batches), schema
    )
    sq_dist_sql = " + ".join(
        f"pow({x} - mean[{i}], 2)" for i, x in enumerate(points.coordinates)
    )
    cost_share_sql = f"nanvl(try_divide(count * ({sq_dist_sql}), spread), 0D)"
    probability = expr(
        f"least({size} * greatest(count / n, 1 / size, {cost_share_sql}), 1D)"
    )
    page_points = points.frame.filter(
        col("batch").between(batches[0].batch, batches[-1].batch)
    )
    candidates = page_points.join(broadcast(batch_stats), "batch").withColumn(
        "odds", probability
    )
    sample = candidates.filter(
        seeded_fraction(0, "batch", *points.coordinates) < col("odds")
    )
    return sample.selectExpr("batch", *points.coordinates, "count / odds AS count")


def _starts(
    points: Points, batches: Sequence[Row], ks: Sequence[int], attempts: int, seed: int
) -> list[FitState]:
    """Initialise the centres of each batch and run in parallel, using bounded samples."""
    init_centers = kernels.starting_centers
    columns = [*points.coordinates, "count"]

    def init_run(key: tuple[pa.Scalar, ...], sample: pa.Table) -> pa.Table:
        batch, run = (part.as_py() for part in key)
        centers = init_centers(
            sample.select(columns), ks[run], attempts, (seed, batch, run)
        )
        return pa.table({"batch": [batch], "run": [run], "centers": [centers.tolist()]})

    sample = _sample_coreset(
        points, batches, max(MIN_SAMPLE, SAMPLE_PER_CLUSTER * max(ks))
    )
    num_tasks = min(
        len(batches) * len(ks), sample.sparkSession.sparkContext.defaultParallelism
    )
    runs = sample.withColumn("run", explode(sequence(lit(0), lit(len(ks) - 1))))
    groups = runs.repartition(num_tasks, "batch", "run").groupBy("batch", "run")
    inits = groups.applyInArrow(
        init_run, "batch bigint, run bigint, centers array<array<double>>"
    )
    return [
        FitState(row.batch, row.run, np.array(row.centers))
        for row in sorted(inits.collect())
    ]


def _restart_regressed_fits(fits: Sequence[FitState]) -> list[FitState]:
    """Restart each fit whose cost exceeds the previous, smaller-k fit, using that fit's centres."""
    restarted = []
    for prev, fit in pairwise(fits):
        extra_k = len(fit.centers) - len(prev.centers)
        if (
            prev.batch == fit.batch
            and extra_k > 0
            and fit.cost > prev.cost * (1 + 1e-12)
        ):
            sq_dists = kernels.squared_distances(fit.centers.T, prev.centers).min(
                axis=0
            )
            fit.centers = np.vstack(
                [prev.centers, fit.centers[np.argsort(-sq_dists)[:extra_k]]]
            )
            fit.iterations = 0
            restarted.append(fit)
    return restarted


def fit_kmeans(
    vectors: DataFrame,
    dimensions: int,
    ks: Sequence[int] = (CLUSTERS,),
    *,
    by: str | None = None,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    attempts: int = 5,
    seed: int = 1,
    prune: bool = False,
) -> DataFrame:
    """Fit one model per entry of ``ks`` to the ``features`` of each batch; see ``MODEL_SCHEMA``.

    ``run`` is the index into ``ks``. Repeated entries are independent restarts, and cost is
    non-increasing across increasing entries. The best of ``attempts`` trials on a sample is used
    only for initialisation; iterations, sizes and costs use all vectors. A batch with fewer than k
    distinct vectors gets one centre per distinct vector.

    ``prune`` produces the same models while computing fewer ``distances``. Unpruned distances are
    one fast matrix product, so pruning only saves time with dense points and about 100+ centres.
    """

    def generate_model_rows(points: Points) -> Iterator[dict[str, Any]]:
        for batches in points.pages(math.ceil(CLUSTERS_PER_PAGE / sum(ks))):
            size = sum(batch.size for batch in batches)
            active_fits = fits = _starts(points, batches, ks, attempts, seed)
            while active_fits:
                _run_lloyd(points, active_fits, size, max_iterations, tolerance)
                active_fits = _restart_regressed_fits(fits)
            yield from (fit.as_row() for fit in fits)

    with distinct_points(vectors, dimensions, by, prune) as points:
        return frame_from_rows(
            vectors.sparkSession, generate_model_rows(points), MODEL_SCHEMA
        )


def refine_model(
    vectors: DataFrame,
    centers: Centers,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Run Lloyd iterations from ``centers``, stopping after the first one within ``tolerance``."""
    fit = FitState(batch=0, run=0, centers=np.array(centers, dtype=float))
    with distinct_points(vectors, fit.centers.shape[1]) as points:
        size = points.frame.count()
        _update_totals(points, [fit], size)
        max_shift = math.inf
        while max_shift > tolerance and fit.iterations < max_iterations:
            max_shift = fit.next_move()
            fit.advance()
            if max_shift > 0:
                _update_totals(points, [fit], size)
    return frame_from_rows(vectors.sparkSession, [fit.as_row()], MODEL_SCHEMA)


def cluster_centers(models: DataFrame) -> DataFrame:
    """Explode models into one row per ``cluster``, with its ``center``, ``size`` and ``cost``."""
    clusters = posexplode(arrays_zip("centers", "sizes", "costs")).alias(
        "cluster", "of"
    )
    exploded = models.withColumnRenamed("cost", "total_cost").select("*", clusters)
    columns = {
        "center": col("of.centers"),
        "size": col("of.sizes"),
        "cost": col("of.costs"),
    }
    return exploded.withColumns(columns).drop("of", "centers", "sizes", "costs")
