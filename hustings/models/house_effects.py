"""Estimate each institute's house effect per candidate, controlling for changes over time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.weights import weighted_sums
from hustings.keys import CANDIDATE_KEY
from hustings.models.batches import (
    GroupBatch,
    conjugate_gradients,
    factorize_pairs,
    solve_groups,
)
from hustings.operators.prepare import filter_not_null

_RESULT_KEY = (*CANDIDATE_KEY, "source")


def _fit_effects(batch: GroupBatch, penalty: float) -> pa.Table:
    """Solve for the effects only, since the optimal levels for given effects are weighted means."""
    scenario_ids, _ = factorize_pairs(batch.group, batch.codes("scenario"))
    level_ids, _ = factorize_pairs(scenario_ids, batch.codes("month"))
    source_ids, first_row_idx = factorize_pairs(batch.group, batch.codes("source"))
    candidate_ids = batch.group[first_row_idx]
    weight = batch.numbers("total_weight")
    level_weight = np.bincount(level_ids, weight)

    def sum_weighted_residuals(values: np.ndarray) -> np.ndarray:
        level_means = np.bincount(level_ids, weight * values) / level_weight
        return np.bincount(source_ids, weight * (values - level_means[level_ids]))

    effects = conjugate_gradients(
        lambda x: sum_weighted_residuals(x[source_ids]) + penalty * x,
        sum_weighted_residuals(batch.numbers("weighted_sum") / weight),
        np.bincount(source_ids, weight * (1 - weight / level_weight[level_ids]))
        + penalty,
        candidate_ids,
    )
    # Each candidate's effects sum to 0 at the optimum; re-centre them to remove rounding drift.
    effects -= (np.bincount(candidate_ids, effects) / np.bincount(candidate_ids))[
        candidate_ids
    ]
    n_rows = np.bincount(source_ids, batch.numbers("n_rows")).astype(np.int64)
    return batch.result(_RESULT_KEY, first_row_idx, effect=effects, n_rows=n_rows)


def fit_house_effects(readings: DataFrame, penalty: float = 30.0) -> DataFrame:
    """Fit, per candidate, a level for each scenario and month and an ``effect`` per institute.

    The fit minimises Σ weight·(score − level − effect)² + penalty·Σ effect². Sums per
    scenario, month and institute are sufficient statistics, regardless of the number of readings.
    """
    cell_key = ["scenario", "month", "source"]
    cells_df = (
        filter_not_null(readings, "field_end", "score")
        .withColumn("month", F.trunc("field_end", "month"))
        .groupBy(*CANDIDATE_KEY, *cell_key)
        .agg(*weighted_sums())
        .drop("n_unscored")
    )

    def solve(batch: GroupBatch) -> Iterator[pa.Table]:
        yield _fit_effects(batch, penalty)

    return solve_groups(
        cells_df,
        CANDIDATE_KEY,
        cell_key,
        solve,
        _RESULT_KEY,
        "effect double, n_rows bigint",
    )
