"""Estimate each candidate's underlying support over time from noisy, irregularly spaced polls."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.weights import weighted_mean
from hustings.keys import SERIES_KEY
from hustings.models.batches import GroupBatch, solve_groups
from hustings.operators.prepare import filter_not_null


def _daily_scores(readings: DataFrame) -> DataFrame:
    """Compute the weighted mean ``score`` and total ``weight`` per series and polled day."""
    return (
        filter_not_null(readings, "field_end", "score")
        .groupBy(*SERIES_KEY, "field_end")
        .agg(weighted_mean().alias("score"), F.sum("weight").alias("weight"))
    )


def _kalman_smooth(series: GroupBatch, penalty: float) -> np.ndarray:
    """Minimize the smoothing objective exactly with a Rauch-Tung-Striebel (1965) smoother.

    Each step of the forward filter and backward pass handles the n-th day of every series in the
    batch.
    """
    days = series.cells["field_end"].cast(pa.int32()).to_numpy()
    level = series.numbers("score")
    precision = series.numbers("weight")
    gain = np.zeros_like(level)
    steps = [series.starts[series.sizes > n] + n for n in range(1, series.sizes.max())]
    for rows in steps:
        process_precision = penalty / (days[rows] - days[rows - 1])
        gain[rows] = process_precision / (process_precision + precision[rows - 1])
        prior_precision = precision[rows - 1] * gain[rows]
        precision[rows] += prior_precision
        level[rows] += (
            (level[rows - 1] - level[rows]) * prior_precision / precision[rows]
        )
    for rows in reversed(steps):
        level[rows - 1] += (level[rows] - level[rows - 1]) * gain[rows]
    return level


def smoothed_trend(readings: DataFrame, penalty: float = 1000.0) -> DataFrame:
    """Fit a smoothed trend to each series by penalized least squares.

    The trend x minimizes
    ``sum(weight * (x - score)^2) + penalty * sum((x - previous_x)^2 / days_apart)``.

    Readings are pre-aggregated, so each series has at most one row per calendar day.
    """
    passthrough_cols = [*SERIES_KEY, "field_end", "score"]

    def solve(series: GroupBatch) -> Iterator[pa.Table]:
        smoothed = _kalman_smooth(series, penalty)
        yield series.result(
            passthrough_cols, np.arange(len(smoothed)), smoothed=smoothed
        )

    daily = _daily_scores(readings)
    return solve_groups(
        daily, SERIES_KEY, ["field_end"], solve, passthrough_cols, "smoothed double"
    )
