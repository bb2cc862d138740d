"""Time series plans: trends, lead changes, smoothing and forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hustings.models import backtest, forecast, smoothing
from hustings.operators import trends
from hustings.plans import inputs
from hustings.publishing.evaluation import publish_predictions
from hustings.sources.folders import resolve_output_folder


def weighted_trend(
    spark: SparkSession,
    data_dir: str,
    k: int = trends.TREND_LINES,
    scenario: str | None = None,
    sources: Sequence[str] | None = None,
    entities: Sequence[str] | None = None,
) -> DataFrame:
    """Compute weighted scores per fieldwork date for each race's top ``k`` or given candidates."""
    readings = inputs.filter_scenario_and_sources(
        inputs.load_readings(spark, data_dir), scenario, sources
    )
    if entities is None:
        return trends.leading_trend(readings, k)
    return trends.weighted_trend(readings, entities)


def rolling_trend(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Compute each candidate's weighted average over a trailing window."""
    return trends.rolling_trend(inputs.load_readings(spark, data_dir), days)


def weekly_trend_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekly series per candidate, forward-filling weeks without polls."""
    return trends.weekly_trend_filled(inputs.load_readings(spark, data_dir))


def average_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time poll average as of each publication date."""
    return trends.average_as_published(inputs.load_readings(spark, data_dir))


def wave_over_wave_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's score change since the previous wave, per pollster and scenario."""
    return trends.wave_over_wave_change(inputs.load_readings(spark, data_dir))


def leader_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's leaders with the start and end dates of each period in the lead."""
    return trends.leader_spells(inputs.load_readings(spark, data_dir))


def smoothed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's underlying support by smoothing out the noise of individual polls.

    Returns one row per series and fieldwork date, with the daily ``score`` and ``smoothed`` value.
    Polls closer in time have more influence on each other.
    """
    return smoothing.smoothed_trend(inputs.load_readings(spark, data_dir))


def trend_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each contest's latest fieldwork date from earlier dates and report the error.

    Returns one row per series polled both on and before that date, with ``actual``, ``last_score``
    and ``predicted`` scores. Writes ``forecasts``, and ``forecasts_evaluation`` with the mean
    errors of the model and of a naive last-value baseline.
    """
    forecasts = forecast.forecast_latest_day(inputs.load_readings(spark, data_dir))
    folder = resolve_output_folder(spark, output_dir, "trend_forecast")
    return publish_predictions(forecasts, forecast.forecast_errors, folder, "forecasts")


def weighting_backtest(
    spark: SparkSession,
    data_dir: str,
    size_powers: Sequence[float] = backtest.SIZE_POWERS,
    half_lives: Sequence[int] = backtest.HALF_LIVES,
) -> DataFrame:
    """Backtest sample weighting and time decay rules, ranked by how well they predict later polls.

    Returns one row per contest, ``size_power`` and ``half_life_days``, where a half-life of 0
    disables decay. The published average uses a power of 0.5 with no decay.
    """
    return backtest.rank_weighting_rules(
        inputs.load_readings(spark, data_dir), size_powers, half_lives
    )
