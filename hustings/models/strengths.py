"""Bradley-Terry (1952) run-off strengths on a common scale for all candidates in a contest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.keys import CONTEST_KEY, PAIRING_KEY
from hustings.models.batches import (
    GroupBatch,
    ConvergenceError,
    conjugate_gradients,
    factorize_pairs,
    solve_groups,
)

_MAX_NEWTON_STEPS = 200
_CONVERGENCE_TOLERANCE = 1e-9


class _PairingGraph:
    """Graph for a batch of contests, with candidates as nodes and polled pairings as edges."""

    def __init__(self, contests: GroupBatch):
        sides = ("entity_a", "entity_b")
        node_ids, name_indices = factorize_pairs(
            np.tile(contests.group, 2), contests.codes(*sides)
        )
        self.a, self.b = np.split(node_ids, 2)
        self.names = contests.labels(*sides).take(name_indices)
        self.rows = name_indices % len(self.a)
        self.contest = contests.group[self.rows]
        self.asked = contests.numbers("n_questions")
        self.won_by_a = contests.numbers("won_by_a")

    def totals(self, values_a: np.ndarray, values_b: np.ndarray) -> np.ndarray:
        """Sum the values from both sides of each pairing by candidate."""
        n_nodes = len(self.rows)
        return np.bincount(self.a, values_a, n_nodes) + np.bincount(
            self.b, values_b, n_nodes
        )

    def leads(self, values: np.ndarray) -> np.ndarray:
        """Return side a's value minus side b's for each pairing."""
        return values[self.a] - values[self.b]

    def newton_step(self, log_strengths: np.ndarray, penalty: float) -> np.ndarray:
        """Compute the Newton step for the penalized log-likelihood at ``log_strengths``."""
        p_win = 0.5 + 0.5 * np.tanh(self.leads(log_strengths) / 2)
        residual = self.won_by_a - self.asked * p_win
        curvature = self.asked * p_win * (1 - p_win)

        def apply_hessian(vector: np.ndarray) -> np.ndarray:
            weighted_diff = curvature * self.leads(vector)
            return self.totals(weighted_diff, -weighted_diff) + 2 * penalty * vector

        gradient = self.totals(residual, -residual) - 2 * penalty * log_strengths
        diagonal = self.totals(curvature, curvature) + 2 * penalty
        return conjugate_gradients(apply_hessian, gradient, diagonal, self.contest)


def _fit_bradley_terry(contests: GroupBatch, penalty: float) -> pa.Table:
    pairings = _PairingGraph(contests)
    log_strengths = np.zeros(len(pairings.rows))
    for _ in range(_MAX_NEWTON_STEPS):
        step = pairings.newton_step(log_strengths, penalty)
        # Damping a step of length x to ln(1 + x) ensures that it improves a logistic fit.
        step_length = (
            np.maximum.reduceat(np.abs(pairings.leads(step)), contests.starts) + 1e-300
        )
        log_strengths += step * (np.log1p(step_length) / step_length)[pairings.contest]
        if step_length.max() < _CONVERGENCE_TOLERANCE:
            break
    else:
        raise ConvergenceError(
            f"strengths still move after {_MAX_NEWTON_STEPS} Newton steps"
        )
    means = np.bincount(pairings.contest, log_strengths) / np.bincount(pairings.contest)
    return contests.result(
        CONTEST_KEY,
        pairings.rows,
        entity=pairings.names,
        strength=np.exp(log_strengths - means[pairings.contest]),
        n_questions=pairings.totals(pairings.asked, pairings.asked).astype(np.int64),
    )


def fit_duel_strengths(questions: DataFrame, penalty: float = 0.05) -> DataFrame:
    """Fit a ``strength`` s per candidate, such that a's expected share against b is sa / (sa + sb).

    The strengths maximize the log-likelihood of the shares in all ``questions`` with two positive
    scores, minus ``penalty * sum(ln(s)^2)``. This L2 penalty keeps candidates who were never polled
    against each other comparable, and makes the product of a contest's strengths equal 1.

    Questions are pre-aggregated, so the solver receives one row per polled pairing regardless of
    how often a contest is polled.
    """
    share = F.col("score_a") / (F.col("score_a") + F.col("score_b"))
    pairings = (
        questions.filter((F.col("score_a") > 0) & (F.col("score_b") > 0))
        .groupBy(*PAIRING_KEY)
        .agg(F.sum(share).alias("won_by_a"), F.count("*").alias("n_questions"))
    )

    def solve(contests: GroupBatch) -> Iterator[pa.Table]:
        yield _fit_bradley_terry(contests, penalty)

    added_schema = "entity string, strength double, n_questions bigint"
    return solve_groups(
        pairings,
        CONTEST_KEY,
        ["entity_a", "entity_b"],
        solve,
        CONTEST_KEY,
        added_schema,
    )
