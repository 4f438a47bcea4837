"""Brute-force reference implementations of parsing, encoding and k-means for testing Spark jobs."""

import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from tests.support import stored

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
WEIGHT_FIELDS = ("exchange_weight", "party_weight", "country_weight", "currency_weight")


def number(value) -> float | None:
    if not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", str(value), re.ASCII
    ):
        return None
    return float(value) if math.isfinite(float(value)) else None


def vector(values) -> list[float] | None:
    numbers = [number(value) for value in values]
    return None if None in numbers else numbers


def code(text: str | None) -> str:
    if not text or text.upper() == "OTHER":
        return ""
    code_units = np.frombuffer(text.encode("utf-16-be"), ">u2")
    return "".join(f"{unit:03}" for unit in code_units).lstrip("0")


def json_vector(value: str | None) -> list[float] | None:
    try:
        trade = json.loads(value)
    except (TypeError, ValueError):
        return None
    if isinstance(trade, dict) and trade.get("price") is not None:
        return vector(trade.get(name) for name in WEIGHT_FIELDS)
    return None


def delimited_vector(value: str | None) -> list[float] | None:
    fields = (value or "").split(",")
    return vector(fields[i] for i in (3, 5, 10)) if len(fields) > 10 else None


def parse_line_vector(line: str) -> list[float] | None:
    return (
        vector(line[1:-1].split(","))
        if re.fullmatch(r"\[([^,]*,){3}[^,]*\]", line)
        else None
    )


def batches(rows: list[dict], seconds: int = 5) -> dict[datetime, list[dict]]:
    """Group rows that have a ``vector`` by batch end time, in chronological order."""
    interval = timedelta(seconds=seconds)
    grouped = defaultdict(list)
    for row in rows:
        if row["vector"]:
            grouped[
                EPOCH + ((row["arrival_time"] - EPOCH) // interval + 1) * interval
            ].append(row)
    return dict(sorted(grouped.items()))


def message_batches(
    tables_dir, topic: str = "trades", parse=json_vector, seconds: int = 5
):
    rows = [row for row in stored(tables_dir, "messages") if row["topic"] == topic]
    return batches([row | {"vector": parse(row["value"])} for row in rows], seconds)


def archived(tables_dir, fields=WEIGHT_FIELDS) -> list[dict]:
    legs = stored(tables_dir, "trade_legs")
    rows = (leg | {"vector": vector(leg[name] for name in fields)} for leg in legs)
    return [row for row in rows if row["vector"]]


def matrix(rows: list[dict]) -> np.ndarray:
    return np.array([row["vector"] for row in rows])


def assign_clusters(points, centers) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest center and the squared distance to it."""
    sq_distances = ((np.array(points)[:, None] - np.array(centers)[None]) ** 2).sum(
        axis=2
    )
    return sq_distances.argmin(axis=1), sq_distances.min(axis=1)


def lloyd_step(points: np.ndarray, centers) -> np.ndarray:
    clusters, _ = assign_clusters(points, centers)
    return np.array(
        [
            points[clusters == i].mean(axis=0) if i in clusters else c
            for i, c in enumerate(centers)
        ]
    )


def best_kmeans_cost(points: np.ndarray, k: int, fits: int = 10) -> float:
    """Return the lowest cost over ``fits`` converged runs with k-means++ initialization."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(fits):
        centers = [rng.choice(points)]
        while (
            len(centers) < k
            and (sq_distances := assign_clusters(points, centers)[1]).sum() > 0
        ):
            centers.append(rng.choice(points, p=sq_distances / sq_distances.sum()))
        while not np.allclose(
            updated := lloyd_step(points, centers), centers, rtol=1e-9, atol=0
        ):
            centers = updated
        costs.append(assign_clusters(points, centers)[1].sum())
    return min(costs)


def assert_centers_converged(
    points: np.ndarray, centers, k: int, within: float = 0.01
) -> None:
    """Assert there are min(k, distinct points) unique centers, each near its cluster's mean."""
    assert (
        len(centers)
        == len(np.unique(centers, axis=0))
        == min(k, len(np.unique(points, axis=0)))
    )
    assert np.linalg.norm(lloyd_step(points, centers) - centers, axis=1).max() <= within


def assert_cluster_rows(points: np.ndarray, rows: list[dict]) -> list[list[float]]:
    """Check each row's ``size`` and ``cost``, and return the centers in cluster order."""
    rows = sorted(rows, key=lambda row: row["cluster"])
    centers = [row["center"] for row in rows]
    clusters, sq_distances = assign_clusters(points, centers)
    for i, row in enumerate(rows):
        assert (row["cluster"], row["size"]) == (i, (clusters == i).sum())
        assert row["cost"] == pytest.approx(sq_distances[clusters == i].sum())
    return centers


def train_sequentially(point_batches, centers, decay_fn=lambda n_points: 1.0):
    """Yield the centers, weights and per-cluster point counts after each batch."""
    centers, weights = np.array(centers, dtype=float), np.zeros(len(centers))
    for points in point_batches:
        clusters, _ = assign_clusters(points, centers)
        batch_counts = np.bincount(clusters, minlength=len(centers))
        centers = centers.copy()
        weights = weights * decay_fn(len(points))
        for i in np.flatnonzero(batch_counts):
            weighted_sum = weights[i] * centers[i] + points[clusters == i].sum(axis=0)
            centers[i] = weighted_sum / (weights[i] + batch_counts[i])
        weights = weights + batch_counts
        yield centers, weights, batch_counts
