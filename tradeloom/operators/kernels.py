"""Numerical k-means kernels that run on Arrow batches inside Spark tasks.

Points have shape (dimensions, n) and centers have shape (k, dimensions). This module is pickled by
value with the tasks, so executors need NumPy and PyArrow but not this package.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Column indices of a model's totals array, which has one row per cluster. COMPARED counts the
# distance computations used to assign points.
SIZE = 0
COST = 1
DISTANCE = 2
COMPARED = 3
SUMS = slice(4, None)

INIT_ITERATIONS = 50
MAX_SQUARED_DISTANCE = 1e280

POINTS_PER_PIVOT = 16
CANDIDATE_CENTERS = 3
POINTS_PER_SORT = 1 << 18
# Relative safety margin for pruning bounds, well above floating-point rounding error.
BOUND_MARGIN = 1e-9


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the (k, n) matrix of squared Euclidean distances.

    Differences are squared directly so that near ties resolve the same way as in SQL.
    """
    with np.errstate(over="ignore"):
        return sum(
            (x - c[:, None]) ** 2 for x, c in zip(points, centers.T, strict=True)
        )


def _nearest_clusters(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest center, breaking ties by lowest index.

    One matrix product scores all centers several times faster than ``squared_distances``, which is
    only used as a fallback when a point's best scores are too close for the product's precision.
    """
    sq_norms = (centers * centers).sum(axis=1)
    scores = (-2 * centers) @ points
    scores += sq_norms[:, None]
    tolerance = 1e-12 * ((points * points).sum(axis=0) + sq_norms.max())
    is_candidate = scores <= scores.min(axis=0) + tolerance
    ids_and_ones = np.array(
        [np.arange(len(centers)), np.ones(len(centers))], np.float32
    )
    labels, n_candidates = (ids_and_ones @ is_candidate.astype(np.float32)).astype(
        np.intp
    )
    if (is_ambiguous := n_candidates != 1).any():
        labels[is_ambiguous] = squared_distances(
            points[:, is_ambiguous], centers
        ).argmin(axis=0)
    return labels


class Pivots(NamedTuple):
    """One pivot per block of consecutive points, with each point's pivot index and distance."""

    points: np.ndarray
    of_point: np.ndarray
    gaps: np.ndarray

    @classmethod
    def among(cls, points: np.ndarray) -> "Pivots":
        n_points = points.shape[1]
        mid_indices = np.arange(0, n_points, POINTS_PER_PIVOT) + POINTS_PER_PIVOT // 2
        pivots = points.take(mid_indices, axis=1, mode="clip")
        pivot_ids = np.arange(n_points) // POINTS_PER_PIVOT
        return cls(
            pivots,
            pivot_ids,
            np.sqrt(_squared_distances_to_assigned(points, pivots.T, pivot_ids)),
        )


def _squared_distances_to_assigned(
    points: np.ndarray, centers: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    with np.errstate(over="ignore"):
        return sum((x - c[labels]) ** 2 for x, c in zip(points, centers.T, strict=True))


def _pruned_search(
    points: np.ndarray, centers: np.ndarray, pivots: Pivots
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return nearest-center indices, squared distances and the number of distances computed.

    Each point is first compared with the few centers nearest its pivot. The triangle inequality
    gives two lower bounds on its distance to any other center: the distance from the pivot to its
    next nearest center minus the point-to-pivot distance, and the distance from the best center to
    its nearest neighbour minus the point-to-center distance (Elkan, 2003). A point falls back to
    ``_nearest_clusters`` only if neither bound rules out the other centers. Bounds are recomputed
    on every pass, so they cannot go stale.
    """
    pivot_dists = np.sqrt(squared_distances(pivots.points, centers))
    labels = np.zeros(points.shape[1], np.intp)
    sq_dists = np.full(points.shape[1], np.inf)
    for _ in range(CANDIDATE_CENTERS):
        pivot_labels = pivot_dists.argmin(axis=0)
        pivot_dists[pivot_labels, np.arange(len(pivot_labels))] = np.inf
        candidates = pivot_labels[pivots.of_point]
        new_sq_dists = _squared_distances_to_assigned(points, centers, candidates)
        is_better = (new_sq_dists < sq_dists) | (
            (new_sq_dists == sq_dists) & (candidates < labels)
        )
        labels = np.where(is_better, candidates, labels)
        sq_dists = np.minimum(new_sq_dists, sq_dists)
    center_dists = np.sqrt(squared_distances(centers.T, centers))
    np.fill_diagonal(center_dists, np.inf)
    # Cap the bounds, since a squared distance that overflows is only known to be very large.
    pivot_bounds, center_bounds = (
        distances.min(axis=0, initial=MAX_SQUARED_DISTANCE**0.5) * (1 - BOUND_MARGIN)
        for distances in (pivot_dists, center_dists)
    )
    upper_bounds = np.sqrt(sq_dists) + MAX_SQUARED_DISTANCE**-0.5
    lower_bounds = np.maximum(
        pivot_bounds[pivots.of_point] - pivots.gaps,
        center_bounds[labels] - upper_bounds,
    )
    unresolved = np.flatnonzero(upper_bounds >= lower_bounds)
    labels[unresolved] = _nearest_clusters(points[:, unresolved], centers)
    sq_dists[unresolved] = _squared_distances_to_assigned(
        points[:, unresolved], centers, labels[unresolved]
    )
    n_bound_dists = (
        pivot_dists.size
        + center_dists.size
        + (CANDIDATE_CENTERS + 1) * len(upper_bounds)
    )
    return labels, sq_dists, n_bound_dists + len(unresolved) * len(centers)


def summarise(
    points: np.ndarray,
    counts: np.ndarray,
    centers: np.ndarray,
    pivots: Pivots | None = None,
) -> np.ndarray:
    """Assign points to their nearest centers and return per-cluster totals.

    Passing ``pivots`` prunes distance computations without changing the assignments.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        if pivots:
            labels, sq_dists, n_dists = _pruned_search(points, centers, pivots)
        else:
            labels, n_dists = _nearest_clusters(points, centers), len(counts) * len(
                centers
            )
            sq_dists = _squared_distances_to_assigned(points, centers, labels)
    columns = (1.0, sq_dists, np.sqrt(sq_dists), *points)
    totals = np.stack(
        [np.bincount(labels, counts * c, len(centers)) for c in columns], axis=1
    )
    return np.insert(
        totals, COMPARED, n_dists * (np.arange(len(centers)) == labels[0]), axis=1
    )


def _z_order(points: np.ndarray) -> np.ndarray:
    """Compute locality-preserving Z-order (Morton) keys within the points' bounding box."""
    points = points[:62]
    n_bits = min(62 // len(points), 16)
    offsets = points / 2 - points.min(axis=1, keepdims=True) / 2
    cells = (offsets / (offsets.max() or 1) * ((1 << n_bits) - 1)).astype(np.int64)
    keys = np.zeros(points.shape[1], np.int64)
    for bit in reversed(range(n_bits)):
        for row in cells:
            keys = keys << 1 | row >> bit & 1
    return keys


def neighbours_together(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort bounded chunks of a partition by batch id and Z-order to keep points near pivots."""

    def sort_buffer(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer)
        batch_ids, *coordinates, _ = (column.to_numpy() for column in table.columns)
        return table.take(
            np.lexsort((_z_order(np.stack(coordinates)), batch_ids))
        ).to_batches()

    buffer = []
    for record_batch in filter(len, pieces):
        buffer.append(record_batch)
        if sum(map(len, buffer)) >= POINTS_PER_SORT:
            yield from sort_buffer(buffer)
            buffer = []
    if buffer:
        yield from sort_buffer(buffer)


def cluster_means(totals: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return each cluster's mean, keeping the current center where the mean is not finite."""
    with np.errstate(invalid="ignore"):
        means = totals[:, SUMS] / totals[:, [SIZE]]
    return np.where(np.isfinite(means), means, centers)


def partition_totals(
    models: Mapping[int, Sequence[tuple[int, np.ndarray]]],
    names: Sequence[str],
    clusters: int,
    prune: bool,
    pieces: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute every model's partial cluster totals for one partition.

    ``models`` maps each batch id to one (row offset, centers) pair per model. The offsets index
    into a combined totals array with ``clusters`` rows.
    """
    totals = np.zeros((clusters, len(names)))
    for record_batch in pieces:
        batch_ids, *coordinates, counts = (
            column.to_numpy() for column in record_batch.columns
        )
        points = np.stack(coordinates)
        boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(batch_ids)]
        for start, stop in pairwise(boundaries):
            batch_points = points[:, start:stop]
            pivots = Pivots.among(batch_points) if prune else None
            for offset, centers in models[batch_ids[start]]:
                partial_totals = summarise(
                    batch_points, counts[start:stop], centers, pivots
                )
                totals[offset : offset + len(centers)] += partial_totals
    nonempty_rows = np.flatnonzero(totals[:, SIZE])
    yield pa.record_batch(
        [nonempty_rows, *totals[nonempty_rows].T], names=["row", *names]
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, counts: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select ``k`` distinct points using greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    selected = [rng.choice(len(counts), p=counts / counts.sum())]
    min_sq_dists = np.full(len(counts), MAX_SQUARED_DISTANCE)
    while len(selected) < k:
        min_sq_dists = np.minimum(
            min_sq_dists, squared_distances(points, points.T[selected[-1:]])[0]
        )
        weights = counts * min_sq_dists + sys.float_info.min
        weights[selected] = 0.0
        candidates = rng.choice(
            len(counts), 2 + int(np.log(k)), p=weights / weights.sum()
        )
        costs = (
            np.minimum(min_sq_dists, squared_distances(points, points.T[candidates]))
            @ counts
        )
        selected.append(candidates[costs.argmin()])
    return points.T[selected]


def _run_local_lloyd(
    points: np.ndarray, counts: np.ndarray, centers: np.ndarray
) -> tuple[float, np.ndarray]:
    for _ in range(INIT_ITERATIONS):
        totals = summarise(points, counts, centers)
        centers, previous_centers = cluster_means(totals, centers), centers
        if np.array_equal(centers, previous_centers):
            break
    return totals[:, COST].sum(), centers


def starting_centers(
    sample: pa.Table, k: int, attempts: int, seed: Sequence[int]
) -> np.ndarray:
    """Return the lowest-cost centers from ``attempts`` local k-means runs on ``sample``.

    ``sample`` contains distinct points, with their weights in the last column.
    """
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    *coordinates, counts = (column.to_numpy() for column in sample.columns)
    points = np.stack(coordinates)
    rng = np.random.default_rng([s % 2**64 for s in seed])
    if len(counts) <= k:
        return points.T
    inits = (_init_kmeans_plus_plus(points, counts, k, rng) for _ in range(attempts))
    return min(
        (_run_local_lloyd(points, counts, init) for init in inits),
        key=lambda fit: fit[0],
    )[1]


cloudpickle.register_pickle_by_value(sys.modules[__name__])
