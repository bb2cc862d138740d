"""Backtest poll weighting rules by how well their averages predict later polls.

A rule weights a reading by a power of its sample size, with optional exponential time decay. Each
reading is compared with the rule's average of all readings completed and published before its own
fieldwork ended. Decay scales all those weights by the same factor, so the average changes only when
a reading becomes available. One cumulative mean per series is therefore enough, with no self-join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.weights import round_for_comparison
from hustings.keys import CONTEST_KEY, SERIES_KEY
from hustings.models.batches import GroupBatch, solve_groups
from hustings.operators.prepare import filter_not_null, sample_size_or_default

SIZE_POWERS = (0.0, 0.5, 1.0)

# Weight half-lives in days; 0 disables decay.
HALF_LIVES = (0, 7, 30, 90)

# Prevents overflow when summing extreme sample sizes. A power of two leaves the means unchanged.
_WEIGHT_SCALE = 2.0**-100


def _aggregate_readings(readings: DataFrame, size_powers: Sequence[float]) -> DataFrame:
    """Aggregate readings by series, fieldwork end (``day``) and availability date (``known``)."""
    score = F.col("score")
    dated_df = filter_not_null(readings, "field_end", "published_on")
    agg_exprs = {
        "n_rows": F.count("*"),
        "mean": F.avg(score),
        "variance": F.var_pop(score),
    }
    for index, power in enumerate(size_powers):
        weight = F.pow(sample_size_or_default(), power) * _WEIGHT_SCALE
        agg_exprs[f"log_weight_{index}"] = F.ln(F.sum(weight))
        agg_exprs[f"mean_{index}"] = F.sum(weight * score) / F.sum(weight)
    day = F.unix_date("field_end")
    known_day = F.unix_date(F.greatest("field_end", "published_on"))
    return (
        dated_df.filter(score.between(0, 100))
        .groupBy(*SERIES_KEY, day.alias("day"), known_day.alias("known"))
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )


def _cumulative_weighted_means(
    batch: GroupBatch, means: np.ndarray, log_weights: np.ndarray
) -> np.ndarray:
    """Compute the cumulative weighted mean within each series using an in-place prefix scan.

    Weights stay in log space to avoid overflow and underflow when readings are decades apart.
    """
    position = np.arange(len(means)) - batch.starts[batch.group]
    stride = 1
    while len(right := np.flatnonzero(position >= stride)):
        left = right - stride
        log_total = np.logaddexp(log_weights[left], log_weights[right])
        means[right] += np.exp(log_weights[left] - log_total) * (
            means[left] - means[right]
        )
        log_weights[right], stride = log_total, 2 * stride
    return means


def _find_history_indices(batch: GroupBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of cells with prior history, and of the last cell in each history."""
    day = batch.numbers("day")
    known_day = batch.numbers("known")
    group_offset = batch.group * (known_day.max() - day.min() + 1)
    history_idx = (known_day + group_offset).searchsorted(day + group_offset) - 1
    test_idx = np.flatnonzero(history_idx >= batch.starts[batch.group])
    return test_idx, history_idx[test_idx]


def rank_weighting_rules(
    readings: DataFrame,
    size_powers: Sequence[float] = SIZE_POWERS,
    half_lives: Sequence[int] = HALF_LIVES,
) -> DataFrame:
    """Rank each contest's rules by ``rmse`` over the ``n_tested`` readings with prior history.

    Only readings with both dates and a score from 0 to 100 are included. Ties are broken by the
    lower ``size_power``, then the lower ``half_life_days``. Each series is aggregated to at most
    one cell per day and publication lag, regardless of the number of readings.
    """

    def evaluate_rules(batch: GroupBatch) -> Iterator[pa.Table]:
        (test_idx, history_idx), day = _find_history_indices(batch), batch.numbers(
            "day"
        )
        elapsed_days = day - day[batch.starts][batch.group]
        n_rows, mean, variance = (
            batch.numbers(c)[test_idx] for c in ("n_rows", "mean", "variance")
        )

        def sum_by_series(values: np.ndarray) -> np.ndarray:
            return np.bincount(batch.group[test_idx], values, len(batch.starts)).astype(
                float
            )

        for (index, power), half_life in product(enumerate(size_powers), half_lives):
            log_recency_weights = elapsed_days * math.log(2) / (half_life or math.inf)
            log_weights = batch.numbers(f"log_weight_{index}") + log_recency_weights
            predicted = _cumulative_weighted_means(
                batch, batch.numbers(f"mean_{index}"), log_weights
            )[history_idx]
            yield batch.result(
                CONTEST_KEY,
                batch.starts,
                size_power=np.full(len(batch.starts), float(power)),
                half_life_days=np.full(len(batch.starts), half_life),
                n_tested=sum_by_series(n_rows).astype(np.int64),
                squared_error=sum_by_series(
                    n_rows * (variance + (mean - predicted) ** 2)
                ),
            )

    added_schema = (
        "size_power double, half_life_days long, n_tested long, squared_error double"
    )
    cells_df = _aggregate_readings(readings, size_powers)
    rule_cols = ["size_power", "half_life_days"]
    rmse = round_for_comparison(F.sqrt(F.sum("squared_error") / F.sum("n_tested")))
    rank = F.row_number().over(
        Window.partitionBy(*CONTEST_KEY).orderBy("rmse", *rule_cols)
    )
    return (
        solve_groups(
            cells_df,
            SERIES_KEY,
            ["known", "day"],
            evaluate_rules,
            CONTEST_KEY,
            added_schema,
        )
        .filter("n_tested > 0")
        .groupBy(*CONTEST_KEY, *rule_cols)
        .agg(F.sum("n_tested").alias("n_tested"), rmse.alias("rmse"))
        .withColumn("position", rank.cast("long"))
    )
