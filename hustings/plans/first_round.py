"""First-round plans: candidate standings per race and run-off qualification probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hustings.keys import RACE_KEY, SERIES_KEY
from hustings.models import bootstrap, qualification, robust, transfers
from hustings.operators import (
    averages,
    duels,
    lineups,
    matrices,
    ordering,
    selection,
    standings,
)
from hustings.operators.formatting import format_values
from hustings.plans import inputs
from hustings.publishing import exports, reports
from hustings.sources.folders import materialize, resolve_output_folder
from hustings.sources.tables import estimate_row_count

# The scenarios (candidate line-ups) polled in most contests, and the default pollsters.
STANDARD_SCENARIOS = (
    "united centre",
    "split centre",
    "joint left",
    "joint right",
    "no incumbent",
    "open field",
)
DEFAULT_SOURCES = ("Orvanix", "Kelmétra", "Édravox")


def weighted_average(
    spark: SparkSession,
    data_dir: str,
    scenario: str | None = None,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Compute each candidate's sample-weighted poll average and rank per race."""
    readings = inputs.filter_scenario_and_sources(
        inputs.load_readings(spark, data_dir), scenario, sources
    )
    return averages.weighted_average(readings)


def first_round_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: Sequence[str] | None = None,
    sigma: float = qualification.DEFAULT_SIGMA,
    scenario: str | None = None,
) -> DataFrame:
    """Write the first-round report for all or selected pollsters and return headlines per race.

    Writes ``headlines``, ``averages``, ``top_two_chances``, ``trends`` and ``scenario_matrix``.
    Headlines use the raw labels; the other tables use normalized names. ``scenario`` filters every
    table except the matrix, whose purpose is to compare scenarios.
    """
    filtered_df = selection.filter_facets(
        inputs.load_prepared_observations(spark, data_dir), {"source": sources}
    )
    folder = resolve_output_folder(spark, output_dir, "first_round_report")
    return reports.write_first_round(filtered_df, folder, sigma, scenario)["headlines"]


def report_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scenario: str | None = None,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Write the reports' display labels alongside their unrounded values.

    Writes and returns ``labels``. The "first round" ``page`` contains every average and top-two
    probability, with the scenario as ``subject``. The "run-off" page contains each duel's margin
    and undecided share.
    """
    readings = inputs.filter_scenario_and_sources(
        inputs.load_readings(spark, data_dir), scenario, sources
    )
    estimates = materialize(averages.mean_scores(readings))
    summaries = duels.duel_summary(inputs.load_duel_rows(spark, data_dir))
    folder = resolve_output_folder(spark, output_dir, "report_labels")
    probabilities = qualification.topk_probability(estimates)
    return reports.write_labels(estimates, probabilities, summaries, folder)


def export_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all first-round rows, with weights and normalized names, as sorted CSV.

    Writes ``observations_csv``, ordered within each contest by fieldwork date descending, scenario
    and score descending. Returns the same rows with their ``position``.
    """
    folder = resolve_output_folder(spark, output_dir, "export_observations")
    n_rows = estimate_row_count(spark, data_dir, "observations")
    return exports.OBSERVATIONS.write_and_list(
        inputs.load_prepared_observations(spark, data_dir), folder, n_rows
    )


def sort_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort first-round rows across contests by date descending, scenario and score descending."""
    observations = inputs.load_numeric_observations(spark, data_dir)
    projected_df = observations.select(
        "row_id", "contest_id", "field_end", "scenario", "entity", "score"
    )
    return ordering.sort_by_keys(projected_df, exports.OBSERVATIONS.order)


def filter_scenario(
    spark: SparkSession,
    data_dir: str,
    scenario: str = STANDARD_SCENARIOS[0],
    sources: Sequence[str] | None = DEFAULT_SOURCES,
) -> DataFrame:
    """Filter the observations of every contest to one scenario and the given pollsters."""
    observations = inputs.load_numeric_observations(spark, data_dir)
    poll_columns = ["field_end", "source", "wave_id", "scenario_id", "scenario"]
    filtered_df = selection.filter_scenario(observations, scenario, sources)
    return filtered_df.select("row_id", "contest_id", *poll_columns, "entity", "score")


def filter_members(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """The readings of each race's strongest candidates, by their highest single score."""
    readings = inputs.load_readings(spark, data_dir)
    filtered_df = selection.filter_members(
        readings, "entity", standings.top_by_peak(readings, k), RACE_KEY
    )
    return filtered_df.select("row_id", *SERIES_KEY, "field_end", "source", "score")


def top_by_peak(
    spark: SparkSession,
    data_dir: str,
    k: int = 8,
    scenario: str | None = None,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """The candidates with the highest single score in every race."""
    readings = inputs.filter_scenario_and_sources(
        inputs.load_readings(spark, data_dir), scenario, sources
    )
    return standings.top_by_peak(readings, k)


def coverage_counts(
    spark: SparkSession,
    data_dir: str,
    scenario: str | None = None,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Count the distinct pollsters and waves per race."""
    race_df = inputs.filter_scenario_and_sources(
        inputs.load_race_rows(spark, data_dir), scenario, sources
    )
    return standings.coverage_counts(race_df)


def latest_date(
    spark: SparkSession,
    data_dir: str,
    scenario: str | None = None,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest fieldwork date per race."""
    race_df = inputs.filter_scenario_and_sources(
        inputs.load_race_rows(spark, data_dir), scenario, sources
    )
    return standings.latest_date(race_df)


def latest_snapshot(
    spark: SparkSession,
    data_dir: str,
    scenario: str | None = None,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Return all rows from each race's latest fieldwork date, ranked by score descending."""
    poll_columns = ["field_end", "source", "wave_id", "entity", "score"]
    race_df = inputs.filter_scenario_and_sources(
        inputs.load_race_rows(spark, data_dir), scenario, sources
    )
    snapshot = standings.latest_snapshot(
        race_df.select("row_id", *RACE_KEY, *poll_columns)
    )
    return format_values(
        snapshot.select("row_id", *RACE_KEY, "position", *poll_columns),
        "score",
        unit="%",
    )


def latest_leaders(
    spark: SparkSession,
    data_dir: str,
    k: int = 2,
    scenario: str | None = None,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Return the top ``k`` rows from each race's latest fieldwork date, with raw labels."""
    race_df = inputs.filter_scenario_and_sources(
        inputs.load_race_rows(spark, data_dir), scenario, sources
    )
    leaders = standings.latest_leaders(race_df, k)
    return leaders.select(
        *RACE_KEY, "position", "row_id", "field_end", "entity", "score"
    )


def scenario_matrix(
    spark: SparkSession,
    data_dir: str,
    scenario: str | None = None,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Compute each contest's candidate-by-scenario matrix of unweighted means.

    The result is in long format and omits empty cells.
    """
    readings = inputs.filter_scenario_and_sources(
        inputs.load_readings(spark, data_dir), scenario, sources
    )
    return matrices.scenario_cells(readings)


def scenario_matrix_wide(
    spark: SparkSession, data_dir: str, scenarios: Sequence[str] = STANDARD_SCENARIOS
) -> DataFrame:
    """Pivot each candidate's unweighted means into one column per scenario in ``scenarios``."""
    matrix = matrices.scenario_matrix(
        inputs.load_readings(spark, data_dir), scenarios=scenarios
    )
    return matrix.toDF(*(name.replace(" ", "_") for name in matrix.columns))


def scenario_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's score difference between two scenarios in waves that polled both."""
    return lineups.scenario_swing(inputs.load_readings(spark, data_dir))


def scenario_transfer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of an absent candidate's support that transfers to each other candidate.

    Fitted on waves that polled multiple scenarios. Returns one row per contest, ``absent_entity``
    and receiving ``entity``, with the fitted ``share``, a ``proportional_share`` baseline based
    only on the recipient's own support, and the number of comparisons used (``n_comparisons``).
    """
    return transfers.estimate_transfer_shares(inputs.load_readings(spark, data_dir))


def topk_probability(
    spark: SparkSession,
    data_dir: str,
    k: int = 2,
    sigma: float = qualification.DEFAULT_SIGMA,
    scenario: str | None = None,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Compute each candidate's probability of qualifying for the run-off, per race.

    Returns one row per candidate with a non-null average ``score``. ``probability`` is the percent
    chance of finishing in the top ``k``, assuming each average has independent normal error with a
    standard deviation of ``sigma`` points. It measures first-round uncertainty only and does not
    predict the run-off winner.
    """
    readings = inputs.filter_scenario_and_sources(
        inputs.load_readings(spark, data_dir), scenario, sources
    )
    return qualification.topk_probability(averages.mean_scores(readings), k, sigma)


def qualification_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensitivity of qualification probabilities to the assumed uncertainty.

    Evaluates ``topk_probability`` for ``sigma`` from 0.5 to 4 points in steps of 0.5, to show which
    conclusions depend on that assumption.
    """
    return qualification.compute_sigma_sensitivity(
        averages.mean_scores(inputs.load_readings(spark, data_dir))
    )


def finalist_pair_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of each run-off pairing, to identify duels worth polling.

    Returns one row per race and pair of candidates with non-null averages, using the same model as
    ``topk_probability``. Probabilities sum to 100 within each race.
    """
    return qualification.finalist_pair_probabilities(
        averages.mean_scores(inputs.load_readings(spark, data_dir))
    )


def recency_weighted_average(
    spark: SparkSession, data_dir: str, half_life_days: float = 30
) -> DataFrame:
    """Compute a time-decayed poll average alongside the average without decay."""
    return averages.recency_weighted_average(
        inputs.load_readings(spark, data_dir), half_life_days
    )


def robust_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a poll average that is robust to outlier waves and data entry errors.

    Returns one row per series with a score. A large gap between ``robust_score`` and ``mean_score``
    indicates a reading worth checking.
    """
    return robust.robust_average(inputs.load_readings(spark, data_dir))


def average_bootstrap_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each average's bootstrap standard error from the variation between its waves.

    Returns one row per series polled in two or more waves. ``std_error`` is in points and serves as
    a check on the uncertainty that ``topk_probability`` assumes.
    """
    return bootstrap.estimate_bootstrap_error(inputs.load_readings(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and approximate quantiles of each candidate's published scores.

    Returns one row per series with a score. Counts, minimums and maximums are exact; ``p10``,
    ``p50`` and ``p90`` have a relative rank error of at most 0.001.
    """
    return averages.score_quantiles(inputs.load_readings(spark, data_dir))
