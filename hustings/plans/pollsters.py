"""Pollster plans: coverage, data quality and house effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hustings.models import house_effects, leanings
from hustings.operators import institutes
from hustings.plans import inputs
from hustings.sources.folders import materialize
from hustings.sources.tables import read_table


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contests, waves and readings by pollster and month, with subtotals and grand total."""
    return institutes.coverage_rollup(read_table(spark, data_dir, "observations"))


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pollster's cumulative distinct counts of waves, candidates and sponsors.

    Returns one row per pollster and month in which it polled. Row counts are exact, and the
    distinct counts are typically within 1%.
    """
    return institutes.cumulative_coverage(read_table(spark, data_dir, "observations"))


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each pollster's volume, valid values, sample size and publication lag."""
    return institutes.source_scorecard(
        inputs.load_numeric_observations(spark, data_dir)
    )


def leave_one_source_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each average when one pollster at a time is excluded."""
    return institutes.leave_one_source_out(inputs.load_readings(spark, data_dir))


def source_deviation(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """Compute each pollster's deviation per candidate from other pollsters in the same period."""
    return institutes.source_deviation(inputs.load_readings(spark, data_dir), days)


def house_effect_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each pollster's house effect per candidate jointly with the underlying time trend.

    Returns one row per contest, candidate and pollster. ``effect`` is in points. A candidate's
    effects sum to 0, so the effect is 0 when only one pollster covers that candidate.
    """
    return house_effects.fit_house_effects(inputs.load_readings(spark, data_dir))


def source_party_leans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pollster's bias toward each party's candidates, in points, across contests.

    Returns one row per pollster and party, with its ``lean`` and the number of candidates used
    (``n_candidates``). Candidates without a programme have no known party and are excluded.
    """
    readings = inputs.load_readings(spark, data_dir)
    return leanings.compute_party_leans(
        readings, inputs.load_normalized_measures(spark, data_dir)
    )


def source_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pollsters with similar party biases.

    Agreement within a cluster is weaker evidence than agreement across clusters. Returns one row
    per pollster in ``source_party_leans``, with its ``cluster``, its ``distance`` from the
    centroid, and the parties it favours and disfavours most.
    """
    return leanings.cluster_sources(materialize(source_party_leans(spark, data_dir)))
