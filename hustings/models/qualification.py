"""Top-k qualification probabilities for candidates and finalist pairs.

The model adds independent normal noise to every average and floors the result at 0. The highest
results qualify, and ties, which only occur at 0, are broken by name. Probabilities are computed by
numerical integration rather than Monte Carlo sampling. This takes 48 evaluations per candidate
instead of tens of thousands of draws, is far more precise, and is deterministic.

All scores below are in units of the noise's standard deviation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.keys import CANDIDATE_KEY, PAIRING_KEY, RACE_KEY, SERIES_KEY
from hustings.models.batches import GroupBatch, solve_groups
from hustings.operators.prepare import filter_not_null

# Assumed standard deviation of an average, in points: the default and the range allowed in a view.
DEFAULT_SIGMA = 2.0
MIN_SIGMA = 0.5
MAX_SIGMA = 4.0
SIGMA_STEPS = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0)

# The k-th highest result lies within this distance of the k-th highest mean.
_INTEGRATION_RADIUS = 6.0
_NODES, _NODE_WEIGHTS = np.polynomial.legendre.leggauss(48)
_CANDIDATES_PER_STEP = 1024

# Normal tail approximation from Abramowitz and Stegun, formula 26.2.17, accurate to 7.5e-8.
_TAIL_SCALE = 0.2316419
_TAIL_POLYNOMIAL = (
    1.330274429,
    -1.821255978,
    1.781477937,
    -0.356563782,
    0.319381530,
    0.0,
)


def _normal_pdf_and_cdf(z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the standard normal PDF and CDF at ``z``, a mean's margin over a threshold."""
    abs_z = np.minimum(np.abs(z), 12.0)
    density = np.exp(-0.5 * abs_z * abs_z) / np.sqrt(2 * np.pi)
    tail = density * np.polyval(_TAIL_POLYNOMIAL, 1 / (1 + _TAIL_SCALE * abs_z))
    return density, np.where(z > 0, 1 - tail, tail)


def _marks(means: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a quadrature grid around the top-``k`` cutoff.

    Return each mean's margins over the nodes, its margin over the upper bound, and the weights.
    """
    centre = np.maximum(np.partition(means, -k, axis=0)[-k], 0)
    half_span = (_INTEGRATION_RADIUS + np.minimum(centre, _INTEGRATION_RADIUS))[
        :, None
    ] / 2
    z_upper = means - centre - _INTEGRATION_RADIUS
    return (
        z_upper[..., None] + half_span * (1 - _NODES),
        z_upper,
        half_span * _NODE_WEIGHTS,
    )


def _prefix_count_pmf(p_above: np.ndarray, k: int) -> np.ndarray:
    """Return P(exactly ``r < k`` candidates before ``i`` exceed a threshold) at ``[i, r]``."""
    pmf = np.zeros((len(p_above), k, *p_above.shape[1:]))
    pmf[0, 0] = 1
    for index, prob in enumerate(p_above[:-1]):
        pmf[index + 1] = pmf[index] * (1 - prob)
        pmf[index + 1, 1:] += pmf[index, :-1] * prob
    return pmf


def _suffix_count_cdf(p_above: np.ndarray, k: int) -> np.ndarray:
    """Return P(at most ``k - 1 - r`` candidates after ``i`` exceed a threshold) at ``[i, r]``."""
    return _prefix_count_pmf(p_above[::-1], k).cumsum(axis=1)[::-1, ::-1]


def _integrate_topk_probabilities(means: np.ndarray, k: int) -> np.ndarray:
    """Compute top-``k`` probabilities for ``means[candidate, race]``, sorted by candidate name."""
    if len(means) <= k:
        return np.ones_like(means)
    z_nodes, z_upper, weights = _marks(means, k)
    density, p_above = _normal_pdf_and_cdf(z_nodes)
    p_in_topk = (_prefix_count_pmf(p_above, k) * _suffix_count_cdf(p_above, k)).sum(
        axis=1
    )
    probs = (density * p_in_topk * weights).sum(axis=-1) + _normal_pdf_and_cdf(z_upper)[
        1
    ]

    # A candidate floored at 0 ranks below all earlier names, and below later ones that exceed 0.
    p_positive = _normal_pdf_and_cdf(means)[1]
    first_k = np.arange(k)
    probs[:k] += (1 - p_positive[:k]) * _suffix_count_cdf(p_positive, k)[
        first_k, first_k
    ]

    # Distribute the small quadrature error in proportion to variance, so probabilities sum to k.
    probs = probs.clip(0, 1)
    variance = probs * (1 - probs) + 1e-12
    return (probs + (k - probs.sum(axis=0)) * variance / variance.sum(axis=0)).clip(
        0, 1
    )


def _pair_factors(means: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return factors where ``left[a]`` dot ``right[b]`` is the probability that a and b qualify."""

    def compute_odds_and_p_none(p_above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p_below = np.maximum(1 - p_above, 1e-12)
        return (1 - p_below) / p_below, p_below.prod(axis=0)

    z_nodes, _, weights = _marks(means, 2)
    density, p_above = _normal_pdf_and_cdf(z_nodes)
    odds, p_none_above = compute_odds_and_p_none(p_above)
    node_mass = density * (1 + odds) * p_none_above * weights

    # If at most one result exceeds 0, the remaining places are filled in name order.
    positive_odds, p_none_positive = compute_odds_and_p_none(
        _normal_pdf_and_cdf(means)[1]
    )
    p_with_first = positive_odds[1:] * p_none_positive
    p_with_first[0] += (1 + positive_odds[0]) * p_none_positive
    p_tiebreak = np.vstack([np.zeros_like(p_none_positive), p_with_first])
    is_first = np.zeros_like(p_tiebreak)
    is_first[0] = 1

    # A pair qualifies when either one is at the threshold, the other above it, and the rest below.
    left = np.dstack([node_mass, odds, is_first, p_tiebreak])
    right = np.dstack([odds, node_mass, p_tiebreak, is_first])

    # Normalize so that the pair probabilities sum to 1 despite the small quadrature error.
    return (
        left / _sum_preceding_pair_probabilities(left, right).sum(axis=0)[:, None],
        right,
    )


def _sum_preceding_pair_probabilities(
    left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each candidate's probability of qualifying with any preceding candidate."""
    probs = np.zeros(left.shape[:2])
    probs[1:] = np.einsum("crm,crm->cr", left[1:], right.cumsum(axis=0)[:-1])
    return probs


def _iter_pair_probabilities(
    means: np.ndarray, candidates: range
) -> Iterator[np.ndarray]:
    """For each of ``candidates``, yield its probability of qualifying with each later candidate."""
    left, right = _pair_factors(means)
    for index in candidates:
        yield np.einsum("rm,crm->cr", left[index], right[index + 1 :])


def _batch_races_by_size(races: GroupBatch) -> Iterator[np.ndarray]:
    """Yield ``[candidate, race]`` row indices for small races of equal size, or one large race."""
    for size in np.unique(races.sizes):
        starts = races.starts[races.sizes == size]
        races_per_step = max(1, _CANDIDATES_PER_STEP // size)
        for offset in range(0, len(starts), races_per_step):
            yield np.arange(size)[:, None] + starts[offset : offset + races_per_step]


def _to_percent(probs: np.ndarray) -> np.ndarray:
    return np.round(100 * probs.ravel(), 9)


def _standardize_scores(
    estimates: DataFrame, sigma: Column | float, by: Sequence[str]
) -> DataFrame:
    if not isinstance(sigma, Column) and sigma < 0:
        raise ValueError("sigma must not be negative")
    mean = F.col("score") / F.greatest(F.lit(sigma), F.lit(1e-9))
    return filter_not_null(estimates, "score").select(
        *by, "entity", "score", mean.alias("mean")
    )


def topk_probability(
    estimates: DataFrame,
    k: int = 2,
    sigma: Column | float = DEFAULT_SIGMA,
    by: Sequence[str] = RACE_KEY,
) -> DataFrame:
    """Compute each candidate's ``probability``, in percent, of ranking in its group's top ``k``.

    ``estimates`` has one ``score`` per group and ``entity``; null scores are excluded. ``sigma``
    is a number of points, or a column that is constant within each group.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    passthrough_cols = [*by, "entity", "score"]

    def solve(races: GroupBatch) -> Iterator[pa.Table]:
        means = races.numbers("mean")
        probs = np.empty_like(means)
        for rows in _batch_races_by_size(races):
            probs[rows] = _integrate_topk_probabilities(means[rows], k)
        yield races.result(
            passthrough_cols, np.arange(len(means)), probability=_to_percent(probs)
        )

    standardized = _standardize_scores(estimates, sigma, by)
    return solve_groups(
        standardized, by, ["entity"], solve, passthrough_cols, "probability double"
    )


def compute_sigma_sensitivity(
    estimates: DataFrame, sigmas: Sequence[float] = SIGMA_STEPS
) -> DataFrame:
    """Compute top-two probabilities for every race at each value in ``sigmas``."""
    by_sigma = estimates.withColumn(
        "sigma", F.explode(F.lit([float(sigma) for sigma in sigmas]))
    )
    probs = topk_probability(by_sigma, sigma=F.col("sigma"), by=[*RACE_KEY, "sigma"])
    return probs.select(*RACE_KEY, "entity", "sigma", "score", "probability")


def valid_sigma_or_default(sigma: Column) -> Column:
    """Return a saved ``sigma`` if it is within the allowed range, otherwise the default."""
    return F.when(sigma.between(MIN_SIGMA, MAX_SIGMA), sigma).otherwise(DEFAULT_SIGMA)


def finalist_pair_probabilities(
    estimates: DataFrame,
    sigma: Column | float = DEFAULT_SIGMA,
    by: Sequence[str] = RACE_KEY,
) -> DataFrame:
    """Compute the ``probability``, in percent, that ``entity_a`` and ``entity_b`` are the top two.

    Pairs exist only in the output. They are streamed one candidate at a time and are never joined
    or shuffled. A very large race is split across tasks, each computing a block of its pairs.
    """

    def solve(races: GroupBatch) -> Iterator[pa.Table]:
        means = races.numbers("mean")
        names = races.cells["entity"]
        for rows in _batch_races_by_size(races):
            block_start = races.cells["block_start"][rows[0, 0]].as_py()
            block = range(
                block_start, min(block_start + _CANDIDATES_PER_STEP, len(rows) - 1)
            )
            for index, probs in zip(
                block, _iter_pair_probabilities(means[rows], block)
            ):
                yield races.result(
                    [*by, "entity"],
                    np.tile(rows[index], len(probs)),
                    entity_b=names.take(rows[index + 1 :].ravel()),
                    probability=_to_percent(probs),
                )

    block_starts = F.sequence(
        F.lit(0), F.col("n_entities") - 1, F.lit(_CANDIDATES_PER_STEP)
    )
    blocks = (
        _standardize_scores(estimates, sigma, by)
        .withColumn("n_entities", F.count("*").over(Window.partitionBy(*by)))
        .select(*by, "entity", "mean", F.explode(block_starts).alias("block_start"))
    )
    added_schema = "entity_b string, probability double"
    pairs = solve_groups(
        blocks, [*by, "block_start"], ["entity"], solve, [*by, "entity"], added_schema
    )
    return pairs.withColumnRenamed("entity", "entity_a")


def _compute_runoff_outcomes(races: GroupBatch) -> Iterator[pa.Table]:
    """Split each top-two probability into win, loss and unpolled using the polled ``rivals``."""
    means = races.numbers("mean")
    rival_lists = races.cells["rivals"].combine_chunks()
    parents = pc.list_parent_indices(rival_lists).to_numpy()
    names, probs = rival_lists.flatten().flatten()
    polled = pa.table(
        {"race": races.group[parents], "name": names, "seat": parents, "wins": probs}
    )
    candidates = pa.table(
        {
            "race": races.group,
            "name": races.cells["entity"],
            "rival": np.arange(len(means)),
        }
    )
    matchups = polled.join(
        candidates, ["race", "name"], join_type="inner", use_threads=False
    )
    entity_row, rival_row, p_win = (
        matchups[name].to_numpy() for name in ("seat", "rival", "wins")
    )

    for rows in filter(lambda rows: len(rows) > 1, _batch_races_by_size(races)):
        left, right = _pair_factors(means[rows])
        p_qualify = (
            _sum_preceding_pair_probabilities(left, right)
            + _sum_preceding_pair_probabilities(left[::-1], right[::-1])[::-1]
        )
        batch_index = np.full(len(means), -1)
        batch_index[rows.ravel()] = np.arange(rows.size)
        in_batch = batch_index[entity_row] >= 0
        a = batch_index[entity_row[in_batch]]
        b = batch_index[rival_row[in_batch]]
        p_pair = (left.reshape(rows.size, -1)[a] * right.reshape(rows.size, -1)[b]).sum(
            axis=1
        )
        win_probs = np.bincount(a, p_pair * p_win[in_batch], rows.size).astype(float)
        loss_probs = np.bincount(a, p_pair * (1 - p_win[in_batch]), rows.size).astype(
            float
        )
        yield races.result(
            SERIES_KEY,
            rows.ravel(),
            win_probability=_to_percent(win_probs),
            loss_probability=_to_percent(loss_probs),
            unpolled_probability=_to_percent(
                (p_qualify.ravel() - win_probs - loss_probs).clip(0)
            ),
        )


def outcome_probabilities(
    estimates: DataFrame, pairings: DataFrame, sigma: float = DEFAULT_SIGMA
) -> DataFrame:
    """Compute each candidate's probability, in percent, of a won, lost or unpolled run-off.

    ``pairings`` has the mean scores of the polled run-offs. Only those pairs are evaluated; the
    remaining top-two probability is reported as unpolled. Single-candidate races have no run-off
    and produce no rows.
    """
    sides = [
        F.struct(*[F.col(f"{name}_{side}").alias(name) for name in ("entity", "score")])
        for side in "ab"
    ]
    scores = pairings.select(*PAIRING_KEY, F.inline(F.array(*sides)))
    runoffs = topk_probability(scores, 1, sigma, PAIRING_KEY)
    rival = F.expr("if(entity = entity_a, entity_b, entity_a)")
    rivals = runoffs.groupBy(*CANDIDATE_KEY).agg(
        F.sort_array(F.collect_list(F.struct(rival, F.col("probability") / 100))).alias(
            "rivals"
        )
    )
    candidates = _standardize_scores(estimates, sigma, RACE_KEY).join(
        rivals, list(CANDIDATE_KEY), "left"
    )
    added_schema = (
        "win_probability double, loss_probability double, unpolled_probability double"
    )
    return solve_groups(
        candidates,
        RACE_KEY,
        ["entity"],
        _compute_runoff_outcomes,
        SERIES_KEY,
        added_schema,
    )
