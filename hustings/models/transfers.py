"""Estimate how an absent candidate's first-round support transfers to other candidates.

All line-ups in a wave have the same respondents, so a candidate's gain between two line-ups is the
support received from candidates who were removed, minus the support lost to those who were added:

    gain[j] = sum(level[x] * share[x, j] for removed x) - sum(level[y] * share[y, j] for added y)

The shares are fitted per contest by least squares. They are non-negative and sum to 1 for each
absent candidate. Where the polled line-ups leave them underdetermined, they stay near the
``proportional_share`` prior, which is based on the recipients' own support.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.keys import CONTEST_KEY, WAVE_KEY
from hustings.models.batches import (
    GroupBatch,
    conjugate_gradients,
    factorize_pairs,
    solve_groups,
)
from hustings.operators.lineups import wave_levels
from hustings.sources.folders import materialize

_RESULT_KEY = (*CONTEST_KEY, "absent_entity", "entity")

# Regularization toward proportional shares, relative to one squared point of error in one wave.
_PRIOR_WEIGHT = 20.0

# Added to every recipient's level, so that one polled at 0 can still receive support.
_MIN_LEVEL = 0.5


def _compare_lineups(readings: DataFrame) -> DataFrame:
    """Compute each candidate's mean level ``before`` and ``after`` each polled line-up change.

    Each complete line-up is compared only with the largest one in its wave. Incomplete line-ups
    are excluded because a missing row would be mistaken for a withdrawal.
    """
    levels = materialize(wave_levels(readings))
    lineups = levels.groupBy(*WAVE_KEY, "scenario").agg(
        F.count("*").alias("n_entities"),
        F.sum("level").alias("total"),
        F.min("level").alias("lowest"),
        F.bit_xor(F.xxhash64("entity")).alias("field"),
    )
    complete = lineups.filter(
        (F.abs(F.col("total") - 100) < 0.51) & (F.col("lowest") >= 0)
    )
    largest_first = Window.partitionBy(*WAVE_KEY).orderBy(
        F.desc("n_entities"), "scenario"
    )
    sides = (
        complete.withColumn(
            "base", F.first(F.struct("scenario", "field")).over(largest_first)
        )
        .filter(F.col("field") != F.col("base.field"))
        .select(
            *WAVE_KEY,
            F.xxhash64("base.field", "field").alias("comparison"),
            F.posexplode(F.array("base.scenario", "scenario")).alias(
                "side", "scenario"
            ),
        )
    )

    def get_level(side: int) -> Column:
        return F.when(F.col("side") == side, F.col("level"))

    return (
        levels.join(sides, [*WAVE_KEY, "scenario"])
        .groupBy(*CONTEST_KEY, "comparison", "entity")
        .agg(
            F.avg(get_level(0)).alias("before"),
            F.avg(get_level(1)).alias("after"),
            F.greatest(F.count(get_level(0)), F.count(get_level(1))).alias("n_waves"),
        )
    )


def _build_transfer_flows(comparisons: DataFrame) -> DataFrame:
    """Build one row per comparison, removed or added candidate, and possible recipient."""
    before = F.col("before")
    after = F.col("after")
    n_waves = F.col("n_waves")
    join_keys = [*CONTEST_KEY, "comparison"]
    lineup_changes = comparisons.filter(before.isNull() | after.isNull()).select(
        *join_keys,
        F.col("entity").alias("absent_entity"),
        after.isNull().alias("leaves"),
        F.coalesce(before, -after).alias("freed"),
    )
    recipient_level = F.when(F.col("leaves"), after).otherwise(before)
    # A recipient present in only one line-up has no observed gain, so it absorbs the remainder.
    gain = after - before
    return (
        comparisons.join(lineup_changes, join_keys)
        .filter(recipient_level.isNotNull())
        .select(
            *_RESULT_KEY,
            "comparison",
            "n_waves",
            F.when(gain.isNotNull(), F.col("freed")).otherwise(0).alias("freed"),
            F.zeroifnull(gain).alias("gain"),
            (n_waves * (recipient_level + _MIN_LEVEL)).alias("size"),
        )
    )


class _TransferLeastSquares:
    """Least-squares problems for a batch of contests, with one unknown per (source, recipient).

    The normal equations are applied matrix-free, using two sums over the input rows: from shares
    to predicted gains, and from those gains back to shares.
    """

    def __init__(self, contests: GroupBatch):
        source_ids, _ = factorize_pairs(contests.group, contests.codes("absent_entity"))
        comparison_ids, _ = factorize_pairs(
            contests.group, contests.codes("comparison")
        )
        self.unknown, self.rows = factorize_pairs(source_ids, contests.codes("entity"))
        self.equation, _ = factorize_pairs(comparison_ids, contests.codes("entity"))
        self.giver, self.contest = source_ids[self.rows], contests.group[self.rows]
        self.freed = contests.numbers("freed")
        self.exposure = contests.numbers("n_waves") * self.freed
        self.prior = self.normalised(self.total(contests.numbers("size")))
        self.target = (
            self.total(self.exposure * contests.numbers("gain")) + _PRIOR_WEIGHT
        )
        self.diagonal = (
            self.total(self.exposure * self.freed) + _PRIOR_WEIGHT / self.prior
        )

    def total(self, row_values: np.ndarray) -> np.ndarray:
        """Sum the row values for each unknown."""
        return np.bincount(self.unknown, row_values)

    def normalised(self, values: np.ndarray) -> np.ndarray:
        """Scale each source candidate's values to sum to 1."""
        return values / np.bincount(self.giver, values)[self.giver]

    def _multiply(self, shares: np.ndarray) -> np.ndarray:
        gains = np.bincount(self.equation, self.freed * shares[self.unknown])
        data_term = self.total(self.exposure * gains[self.equation])
        return data_term + _PRIOR_WEIGHT * shares / self.prior

    def refit(self, shares: np.ndarray) -> np.ndarray:
        """Refit the shares, preserving each source's total and holding zero shares fixed."""
        is_free = shares > 0
        weights = self.normalised(is_free / self.diagonal)

        def project(gradient: np.ndarray) -> np.ndarray:
            return is_free * (
                gradient - np.bincount(self.giver, weights * gradient)[self.giver]
            )

        return shares + conjugate_gradients(
            lambda vector: project(self._multiply(vector)),
            project(self.target - self._multiply(shares)),
            self.diagonal,
            self.contest,
            tolerance=1e-9,
        )


def _fit_shares(contests: GroupBatch) -> pa.Table:
    problem = _TransferLeastSquares(contests)
    shares = problem.refit(problem.prior)
    while (shares < 0).any():
        shares = problem.refit(problem.normalised(shares.clip(0)))
    return contests.result(
        _RESULT_KEY,
        problem.rows,
        share=shares.round(6),
        proportional_share=problem.prior.round(6),
        n_comparisons=problem.total(contests.numbers("n_waves")).astype(np.int64),
    )


def estimate_transfer_shares(readings: DataFrame) -> DataFrame:
    """Estimate the ``share`` of each ``absent_entity``'s support that each ``entity`` receives."""

    def solve(contests: GroupBatch) -> Iterator[pa.Table]:
        yield _fit_shares(contests)

    flows = _build_transfer_flows(materialize(_compare_lineups(readings)))
    sort_cols = ["absent_entity", "entity", "comparison"]
    added_schema = "share double, proportional_share double, n_comparisons bigint"
    return solve_groups(flows, CONTEST_KEY, sort_cols, solve, _RESULT_KEY, added_schema)
