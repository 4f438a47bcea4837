"""Threshold calibration using a score histogram over all rows."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, exp, floor, greatest, least, lit

# Scores are log odds. These limits cap the histogram at 25,601 bins regardless of row count.
BINS_PER_UNIT = 128
MAX_SCORE = 100.0


class ScoreHistogram(NamedTuple):
    """Thresholds between non-empty bins, with the row, positive and negative counts below each."""

    cuts: np.ndarray
    rows: np.ndarray
    positives: np.ndarray
    negatives: np.ndarray

    def has_both_classes(self) -> bool:
        return bool(self.positives[-1] and self.negatives[-1])

    def cut_at(self, quantile: float) -> float:
        """Return the threshold whose cumulative fraction of rows is closest to ``quantile``."""
        return float(self.cuts[np.abs(self.rows - quantile * self.rows[-1]).argmin()])

    def best_quantile(self, *, balanced: bool = False) -> float:
        """Return the quantile that minimises classification error on labelled rows.

        With ``balanced``, minimises the balanced error rate instead. Ties go to the most central
        threshold. Returns 0 if either class is missing.
        """
        if not self.has_both_classes():
            return 0.0
        class_weights = (self.negatives[-1], self.positives[-1]) if balanced else (1, 1)
        errors = class_weights[0] * self.positives + class_weights[1] * (
            self.negatives[-1] - self.negatives
        )
        best_indices = np.flatnonzero(errors == errors.min())
        midpoint = (self.cuts[best_indices[0]] + self.cuts[best_indices[-1]]) / 2
        return float(
            self.rows[best_indices[np.abs(self.cuts[best_indices] - midpoint).argmin()]]
            / self.rows[-1]
        )


def clamp_score(score: Column) -> Column:
    """Clamp a score to the histogram's range."""
    return least(greatest(score, lit(-MAX_SCORE)), lit(MAX_SCORE))


def score_histogram(
    df: DataFrame, score: Column, is_positive: Column
) -> ScoreHistogram:
    """Build a cumulative score histogram. ``is_positive`` is the label, or null if unlabelled."""
    bins = df.groupBy(floor(clamp_score(score) * BINS_PER_UNIT))
    counts = bins.agg(
        count("*"), count_if(is_positive), count_if(~is_positive)
    ).collect()
    histogram = np.array(sorted(counts) or [(0, 0, 0, 0)], float)
    bin_ids = histogram[:, 0]
    thresholds = np.concatenate(
        [bin_ids[:1] - 1, (bin_ids[:-1] + 1 + bin_ids[1:]) / 2, bin_ids[-1:] + 1]
    )
    cumulative_counts = np.vstack([np.zeros(3), histogram[:, 1:].cumsum(axis=0)])
    return ScoreHistogram(thresholds / BINS_PER_UNIT, *cumulative_counts.T)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))
