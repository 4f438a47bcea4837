"""Convex optimisation helpers for fitting models on bounded-size samples."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, coalesce, from_json, lit, zip_with

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

NEWTON_STEPS = 50
LBFGS_HISTORY_SIZE = 8


def as_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return (
        list_column.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(list_column), -1)
        .astype(float)
    )


def dot(values: Column, weights: Sequence[float]) -> Column:
    """Return the dot product of an array column and weights; unmatched elements contribute zero."""
    weights_col = from_json(lit(str(list(map(float, weights)))), "array<double>")
    terms = zip_with(
        values, weights_col, lambda value, weight: coalesce(value * weight, lit(0))
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def fit_logistic(
    features: np.ndarray, ridge: float, counts: np.ndarray | float = 1.0
) -> np.ndarray:
    """Fit L2-regularised logistic regression weights ``w`` with Newton's method.

    Minimises ``sum(counts * log(1 + exp(-features @ w))) + ridge * w @ w / 2``.
    """
    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, features @ weights))
        hessian = (
            features.T * (counts * error_prob * (1 - error_prob))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (counts * error_prob) - ridge * weights
        )
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += step * (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        )
    return direction


def minimise(
    objective: Objective, initial_params: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run L-BFGS with backtracking line search, for models too large for Newton's method."""
    params = initial_params
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(max_iterations):
        step = _lbfgs_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        improvement, params, (loss, gradient) = loss - trial[0], params + step, trial
        if improvement <= 1e-5 * loss:
            break
    return params
