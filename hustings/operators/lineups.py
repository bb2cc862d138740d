"""Compare candidate line-ups (scenarios) within the same wave, holding other factors constant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.weights import round_for_comparison
from hustings.keys import CANDIDATE_KEY, WAVE_KEY
from hustings.operators.prepare import filter_not_null


def wave_levels(readings: DataFrame) -> DataFrame:
    """Compute each candidate's unweighted mean score (``level``) per wave and scenario."""
    grouped = filter_not_null(readings, "wave_id").groupBy(
        *WAVE_KEY, "entity", "scenario"
    )
    return filter_not_null(grouped.agg(F.avg("score").alias("level")), "level")


def scenario_swing(readings: DataFrame) -> DataFrame:
    """Compute each candidate's swing between pairs of scenarios, over waves that tested both.

    Readings are pre-aggregated with ``wave_levels``, so the self-join fan-out is limited to the few
    scenarios tested per wave and candidate.
    """
    join_keys = [*WAVE_KEY, "entity"]
    levels = wave_levels(readings)
    levels_a, levels_b = (
        levels.withColumnsRenamed(
            {"scenario": f"scenario_{side}", "level": f"level_{side}"}
        )
        for side in "ab"
    )
    return (
        levels_a.join(levels_b, join_keys)
        .filter(F.col("scenario_a") < F.col("scenario_b"))
        .groupBy(*CANDIDATE_KEY, "scenario_a", "scenario_b")
        .agg(
            F.count("*").alias("n_waves"),
            F.avg("level_a").alias("score_a"),
            F.avg("level_b").alias("score_b"),
        )
        .withColumn("swing", round_for_comparison(F.col("score_b") - F.col("score_a")))
    )
