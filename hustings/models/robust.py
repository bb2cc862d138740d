"""A robust poll average that limits the influence of outlier waves and data entry errors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.weights import weighted_sums
from hustings.keys import SERIES_KEY
from hustings.models.batches import GroupBatch, solve_groups
from hustings.operators.prepare import filter_not_null

# Scores are reduced to a weighted mean per bin. Bins span about 0.0001 points and widen far outside
# 0-100. This bounds the row count per series and changes the result by less than 1e-8.
_GRID_SCALE = 100.0
_GRID_STEPS = 1e6
_BISECTION_STEPS = 56


def _solve_pseudo_huber_means(
    series: GroupBatch, scores: np.ndarray, delta: float
) -> np.ndarray:
    """Find the root of each series' pseudo-Huber gradient by bisection on an arcsinh scale."""
    weights = series.numbers("total_weight")
    low = np.arcsinh(np.minimum.reduceat(scores, series.starts))
    high = np.arcsinh(np.maximum.reduceat(scores, series.starts))
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        residuals = (scores - np.sinh(middle)[series.group]).clip(-1e100, 1e100)
        influence = weights * residuals / np.sqrt(delta * delta + residuals * residuals)
        root_is_above = np.add.reduceat(influence, series.starts) > 0
        low = np.where(root_is_above, middle, low)
        high = np.where(root_is_above, high, middle)
    return np.sinh((low + high) / 2)


def robust_average(readings: DataFrame, delta: float = 2.0) -> DataFrame:
    """Compute each series' pseudo-Huber mean alongside its ordinary weighted mean.

    The pseudo-Huber mean is the m that minimizes ``sum(weight * sqrt(delta^2 + (score - m)^2))``.
    It acts like a mean for readings within ``delta`` points and like a median for those far beyond.
    """

    def solve(series: GroupBatch) -> Iterator[pa.Table]:
        def aggregate(reduction: np.ufunc, col_name: str) -> np.ndarray:
            return reduction.reduceat(series.cells[col_name].to_numpy(), series.starts)

        scores = series.numbers("weighted_sum") / series.numbers("total_weight")
        lowest = aggregate(np.minimum, "lowest")
        highest = aggregate(np.maximum, "highest")
        yield series.result(
            SERIES_KEY,
            series.starts,
            robust_score=_solve_pseudo_huber_means(series, scores, delta).clip(
                lowest, highest
            ),
            mean_score=aggregate(np.add, "weighted_sum")
            / aggregate(np.add, "total_weight"),
            n_rows=aggregate(np.add, "n_rows"),
        )

    grid_point = F.rint(F.asinh(F.col("score") / _GRID_SCALE) * _GRID_STEPS)
    score_bins = (
        filter_not_null(readings, "score")
        .groupBy(*SERIES_KEY, grid_point.alias("grid_point"))
        .agg(
            *weighted_sums(),
            F.min("score").alias("lowest"),
            F.max("score").alias("highest"),
        )
        .drop("n_unscored")
    )
    added_schema = "robust_score double, mean_score double, n_rows bigint"
    return solve_groups(
        score_bins, SERIES_KEY, ["grid_point"], solve, SERIES_KEY, added_schema
    )
