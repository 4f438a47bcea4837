"""Online k-means: a single model updated batch by batch, with optional decay.

Each batch is assigned to the centres produced by the previous one, so a backlog would normally
need one Spark job per batch. Instead, one pass aggregates many small batches against speculative
centres. Replaying the totals commits every batch whose centres were predicted correctly (always at
least the first) and refines the remaining predictions. The result matches sequential training.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields, replace
from itertools import accumulate
from typing import Any, Literal, Self

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import arrays_zip, col, posexplode, timestamp_millis, when

from tradeloom.functions.numbers import seeded_hash
from tradeloom.functions.vectors import Centers
from tradeloom.operators import kernels
from tradeloom.operators.kmeans import CLUSTERS
from tradeloom.operators.points import Points, distinct_points
from tradeloom.workspace import frame_from_rows

BATCHES_PER_PAGE = 1_000

# Below this many points per core a pass is mostly overhead, so lookahead is nearly free.
LOOKAHEAD_PER_CORE = 50_000

# A cluster is considered dying when its weight is below this fraction of the largest weight.
DYING_SHARE = 1e-8
SPLIT_OFFSET = 1e-6

VERSION_SCHEMA = (
    "version int, batch bigint, centers array<array<double>>, weights array<double>, "
    "received array<bigint>, seen bigint, revived int, split int, in_force_after bigint"
)


@dataclass(frozen=True)
class Forgetting:
    """Exponential decay: the fraction of its weight a cluster retains per batch or per point."""

    factor: float = 1.0
    unit: Literal["batches", "points"] = "batches"

    def __post_init__(self) -> None:
        if not 0 <= self.factor <= 1 or self.unit not in ("batches", "points"):
            raise ValueError(
                f"{self} needs a factor from 0 to 1, per 'batches' or 'points'"
            )

    @classmethod
    def half_life(
        cls, length: float, unit: Literal["batches", "points"] = "batches"
    ) -> Self:
        """Create a decay that halves cluster weights every ``length`` batches or points."""
        return cls(0.5 ** (1 / length), unit)

    def kept_after(self, num_points: int) -> float:
        """Return the fraction of weight retained after one batch of ``num_points`` points."""
        return self.factor**num_points if self.unit == "points" else self.factor


@dataclass(frozen=True)
class ModelVersion:
    """A snapshot of the model after training on ``batch``; version 0 is the initial model."""

    version: int
    batch: int | None
    centers: np.ndarray
    weights: np.ndarray
    received: np.ndarray
    seen: int = 0
    revived: int | None = None
    split: int | None = None

    @classmethod
    def start(cls, centers: Centers) -> Self:
        """Create version 0 with the given centres and zero weights."""
        k = len(centers)
        return cls(
            0, None, np.array(centers, dtype=float), np.zeros(k), np.zeros(k, np.int64)
        )

    @classmethod
    def from_row(cls, row: Row) -> Self:
        """Load a version from a stored row."""
        values = (row[field.name] for field in fields(cls))
        return cls(
            *(np.array(value) if isinstance(value, list) else value for value in values)
        )

    def as_row(self, in_force_after: int | None) -> dict[str, Any]:
        """Convert the version to a ``VERSION_SCHEMA`` row."""
        row = {name: np.asarray(value).tolist() for name, value in vars(self).items()}
        return row | {"in_force_after": in_force_after}


@dataclass(frozen=True)
class OnlineKMeans:
    """Online k-means trainer, with its initialisation and update settings.

    The model is initialised from ``centers`` if given, or from ``k`` distinct vectors of the first
    batch. With ``revive``, a dying cluster is replaced by splitting the highest-weight cluster.
    """

    dimensions: int
    k: int = CLUSTERS
    centers: Centers | None = None
    forgetting: Forgetting = Forgetting()
    revive: bool = False
    seed: int = 1

    def with_random_centers(self) -> Self:
        """Return a copy with random initial centres in the unit cube, where feature weights lie."""
        centers = np.random.default_rng(self.seed).random((self.k, self.dimensions))
        return replace(self, centers=centers.tolist())

    def train(self, vectors: DataFrame, model: ModelVersion | None = None) -> DataFrame:
        """Train on each ``batch`` in order, from ``model`` or from scratch; see ``VERSION_SCHEMA``.

        Each batch yields a row with the version ``in_force_after`` it, and training from scratch
        also emits version 0. A batch whose ``features`` are all null keeps the previous version.
        """
        with distinct_points(vectors, self.dimensions, "batch") as points:
            versions = self._versions(points, model)
            return frame_from_rows(vectors.sparkSession, versions, VERSION_SCHEMA)

    def update(
        self, model: ModelVersion, batch: int, totals: np.ndarray
    ) -> ModelVersion:
        """Return the next version, given a batch's cluster totals computed against ``model``."""
        counts = totals[:, kernels.SIZE].astype(np.int64)
        num_points = int(counts.sum())
        if not num_points:
            return model
        merged = totals.copy()
        decayed_weights = model.weights * self.forgetting.kept_after(num_points)
        merged[:, kernels.SIZE] += decayed_weights
        merged[:, kernels.SUMS] += decayed_weights[:, None] * model.centers
        means = kernels.cluster_means(merged, model.centers)
        centers = np.where(counts[:, None] > 0, means, model.centers)
        weights = merged[:, kernels.SIZE]
        num_seen = model.seen + num_points
        updated = ModelVersion(
            model.version + 1, batch, centers, weights, counts, num_seen
        )
        return self._revived(updated) if self.revive else updated

    def _revived(self, model: ModelVersion) -> ModelVersion:
        smallest = int(model.weights.argmin())
        largest = int(model.weights.argmax())
        if model.weights[smallest] >= DYING_SHARE * model.weights[largest]:
            return model
        centers = model.centers.copy()
        weights = model.weights.copy()
        direction = np.random.default_rng([self.seed, model.version]).normal(
            size=self.dimensions
        )
        offset = SPLIT_OFFSET * direction * np.maximum(np.abs(centers[largest]), 1.0)
        centers[[smallest, largest]] = (
            centers[largest] - offset,
            centers[largest] + offset,
        )
        weights[[smallest, largest]] = (weights[smallest] + weights[largest]) / 2
        return replace(
            model, centers=centers, weights=weights, revived=smallest, split=largest
        )

    def _first_centers(self, points: Points) -> Centers:
        sort_keys = [
            "batch",
            seeded_hash(self.seed, *points.coordinates),
            *points.coordinates,
        ]
        candidates = points.frame.orderBy(*sort_keys).limit(self.k).collect()
        return [row[1:-1] for row in candidates if row.batch == candidates[0].batch]

    def _versions(
        self, points: Points, model: ModelVersion | None
    ) -> Iterator[dict[str, Any]]:
        non_null_points = Points(points.frame.dropna())
        if model is None:
            centers = self.centers or self._first_centers(non_null_points)
            if not centers:
                return
            model = ModelVersion.start(centers)
            yield model.as_row(None)
        for batches in points.pages(BATCHES_PER_PAGE):
            for batch, model in self._in_order(non_null_points, batches, model):
                yield model.as_row(batch)

    def _in_order(
        self, points: Points, pending: Sequence[Row], model: ModelVersion
    ) -> Iterator[tuple[int, ModelVersion]]:
        budget = (
            LOOKAHEAD_PER_CORE
            * points.frame.sparkSession.sparkContext.defaultParallelism
        )
        predictions: dict[int, np.ndarray] = {}
        candidate = model
        while pending:
            num_batches = bisect_right(
                list(accumulate(row.size for row in pending)), budget
            )
            lookahead = pending[: max(1, num_batches)]
            inputs = [
                (row.batch, predictions.get(row.batch, candidate.centers))
                for row in lookahead
            ]
            batch_totals = points.totals(inputs, sum(row.size for row in lookahead))
            candidate, is_valid = model, True
            for (batch, centers), totals in zip(inputs, batch_totals, strict=True):
                # The tolerance only covers floating-point differences due to summation order.
                is_valid = is_valid and np.allclose(
                    centers, candidate.centers, rtol=1e-14, atol=0
                )
                predictions[batch] = candidate.centers
                candidate = self.update(candidate, batch, totals)
                if is_valid:
                    model, pending = candidate, pending[1:]
                    yield batch, model


def version_history(versions: DataFrame) -> DataFrame:
    """Explode the output of ``OnlineKMeans.train`` into one row per version and ``cluster``."""
    distinct_versions = versions.filter(col("batch").eqNullSafe(col("in_force_after")))
    clusters = posexplode(arrays_zip("centers", "weights", "received")).alias(
        "cluster", "of"
    )
    return distinct_versions.select("*", clusters).select(
        "version",
        "cluster",
        timestamp_millis("batch").alias("batch_end"),
        col("of.centers").alias("center"),
        col("of.weights").alias("weight"),
        "of.received",
        "seen",
        when(col("cluster") == col("revived"), col("split")).alias("split_from"),
    )
