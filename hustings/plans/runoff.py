"""Run-off plans: the winner and margin of each polled duel (head-to-head matchup)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hustings.keys import DUEL_KEY
from hustings.models import qualification, strengths
from hustings.operators import averages, duels, matrices, ordering
from hustings.plans import inputs
from hustings.publishing import exports, reports
from hustings.sources.folders import resolve_output_folder
from hustings.sources.tables import estimate_row_count


def runoff_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the run-off report and return each duel's winner, margin, undecided share and base.

    Writes ``summaries``, ``ranked_rows``, ``duel_matrix`` and ``winners``.
    """
    folder = resolve_output_folder(spark, output_dir, "runoff_report")
    return reports.write_runoff(inputs.load_duel_rows(spark, data_dir), folder)[
        "summaries"
    ]


def export_duels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all run-off rows as CSV, in input order.

    Writes ``duels_csv``, and returns the same rows with their ``position`` in the contest.
    """
    folder = resolve_output_folder(spark, output_dir, "export_duels")
    n_rows = estimate_row_count(spark, data_dir, "duels")
    return exports.DUELS.write_and_list(
        inputs.load_duel_rows(spark, data_dir), folder, n_rows
    )


def duel_summary(
    spark: SparkSession, data_dir: str, duel: str | None = None
) -> DataFrame:
    """Return each duel's top-scoring row and margin across all waves, without writing a report."""
    return duels.duel_summary(inputs.load_duel_rows(spark, data_dir), duel)


def duel_wave_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winner and margin per duel and wave, flagging the latest waves."""
    return duels.duel_wave_summary(inputs.load_duel_rows(spark, data_dir))


def duel_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring candidate in each duel."""
    return duels.duel_winners(inputs.load_duel_rows(spark, data_dir))


def duel_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contest's duel-by-candidate matrix of unweighted means.

    The result is in long format and omits empty cells.
    """
    return matrices.duel_cells(inputs.load_duel_rows(spark, data_dir))


def duel_matrix_wide(
    spark: SparkSession, data_dir: str, entities: Sequence[str] | None = None
) -> DataFrame:
    """Return each contest's duel matrix in wide format: one row per duel, one value per candidate.

    The ``entities`` column is the contest's header and lists its scored candidates, optionally
    filtered by the ``entities`` argument. ``scores`` holds their unweighted means in the same
    order, with null for candidates not polled in that duel.
    """
    return matrices.duel_rows(inputs.load_duel_rows(spark, data_dir), entities)


def sort_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort run-off rows across all contests by score descending."""
    duels_df = inputs.load_duel_rows(spark, data_dir).select(
        "row_id", *DUEL_KEY, "entity", "score"
    )
    return ordering.sort_by_value(duels_df, "score", descending=True)


def duel_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pairing's weighted average across all waves, regardless of duel label."""
    return duels.weighted_pairing_averages(inputs.load_duel_questions(spark, data_dir))


def duel_round_robin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each candidate's wins and losses against polled opponents and flag who beats them all."""
    return duels.round_robin_standings(inputs.load_duel_questions(spark, data_dir))


def duel_strength_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank a contest's candidates by run-off strength, even if some pairs were never polled.

    Returns one row per contest and candidate. A candidate with twice an opponent's ``strength`` is
    expected to win their duel by a ratio of 2:1.
    """
    return strengths.fit_duel_strengths(inputs.load_duel_questions(spark, data_dir))


def likely_runoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polled run-off result between each race's top two candidates, where available."""
    return duels.likely_runoff(
        inputs.load_readings(spark, data_dir),
        inputs.load_duel_questions(spark, data_dir),
    )


def overall_win_probability(
    spark: SparkSession, data_dir: str, sigma: float = qualification.DEFAULT_SIGMA
) -> DataFrame:
    """Compute each candidate's overall win probability, reporting unpolled run-offs separately.

    Returns one row per non-null average in races that have at least two. The top-two probability,
    in percent, is split into ``win_probability``, ``loss_probability`` and
    ``unpolled_probability``. Run-off outcomes are based only on polled duels, which are assumed to
    have the same uncertainty as the averages (``sigma`` points).
    """
    estimates = averages.mean_scores(inputs.load_readings(spark, data_dir))
    pairings = duels.unweighted_pairing_averages(
        inputs.load_duel_questions(spark, data_dir)
    )
    return qualification.outcome_probabilities(estimates, pairings, sigma)


def runoff_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run-off score with the same pollster's latest first-round score."""
    duels_df = inputs.load_normalized_duel_rows(spark, data_dir)
    return duels.runoff_gain(duels_df, inputs.load_readings(spark, data_dir))
