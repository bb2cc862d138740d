"""Poll trends over time. Readings are pre-aggregated by day or week to bound window sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.weights import (
    mean_from_partial_sums,
    merge_partial_sums,
    round_for_comparison,
    weighted_mean,
    weighted_sums,
)
from hustings.keys import RACE_KEY, SERIES_KEY
from hustings.operators.ordering import average_score_order, first_rows
from hustings.operators.prepare import filter_not_null
from hustings.operators.selection import filter_facets
from hustings.operators.skew import ShardPlan

# Default number of candidates to show trends for.
TREND_LINES = 4


def weighted_trend(
    readings_df: DataFrame,
    entities: DataFrame | Sequence[str] | None = None,
    by: Sequence[str] = RACE_KEY,
    shard_plan: ShardPlan | None = None,
) -> DataFrame:
    """Compute the weighted mean per fieldwork end date, for all or selected candidates.

    ``entities`` is a list of names, or a DataFrame of the selected candidates per ``by`` group.
    With a ``shard_plan`` keyed on ``by`` and salted by day, the join and aggregation share a shuffle.
    """
    entity_key = [*by, "entity"]
    dated_df = filter_not_null(readings_df, "entity", "field_end")
    if shard_plan is not None and isinstance(entities, DataFrame):
        return _sharded_trend(dated_df, entities.select(*entity_key), shard_plan)
    daily_df = dated_df.groupBy(*entity_key, "field_end").agg(
        weighted_mean().alias("score")
    )
    if isinstance(entities, DataFrame):
        return daily_df.join(entities.select(*entity_key).distinct(), entity_key)
    return filter_facets(daily_df, {"entity": entities})


def _sharded_trend(
    dated_df: DataFrame, entities_df: DataFrame, shard_plan: ShardPlan
) -> DataFrame:
    # Including the entity in the join key would make Spark shuffle the readings again.
    entity_sets_df = (
        shard_plan.copy(entities_df)
        .groupBy(*shard_plan.by)
        .agg(F.collect_set("entity").alias("_names"))
    )
    return (
        shard_plan.deal(dated_df)
        .join(entity_sets_df.hint("shuffle_hash"), shard_plan.by)
        .filter(F.array_contains("_names", F.col("entity")))
        .groupBy(*shard_plan.by, "entity", "field_end")
        .agg(weighted_mean().alias("score"))
        .drop("_shard")
    )


def leading_trend(
    readings_df: DataFrame, k: int = TREND_LINES, by: Sequence[str] = RACE_KEY
) -> DataFrame:
    """Compute ``weighted_trend`` for the top ``k`` candidates by peak score, in a single pass.

    Undated readings count toward the peak, so they are dropped only after ranking.
    """
    entity_key = [*by, "entity"]
    rank_window = Window.partitionBy(*by).orderBy(F.desc_nulls_last("peak"), "entity")
    daily_df = (
        filter_not_null(readings_df, "entity")
        .groupBy(*entity_key, "field_end")
        .agg(weighted_mean().alias("score"), F.max("score").alias("peak"))
        .repartition(*(by or entity_key))
        .withColumn("peak", F.max("peak").over(Window.partitionBy(*entity_key)))
        .withColumn("position", F.dense_rank().over(rank_window))
    )
    return filter_not_null(daily_df.filter(F.col("position") <= k), "field_end").drop(
        "peak", "position"
    )


def rolling_trend(readings_df: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute the rolling weighted mean, reading count and distinct pollster count per polled day.

    Pollsters are counted by sessionizing their polls instead of collecting sets. A session starts
    when a pollster polls after a gap, and ends when its last polled day leaves the window.
    """
    source_daily_df = (
        filter_not_null(readings_df, "field_end")
        .groupBy(*SERIES_KEY, "source", F.unix_date("field_end").alias("day"))
        .agg(*weighted_sums())
        .repartition(*SERIES_KEY)
    )
    source_window = Window.partitionBy(*SERIES_KEY, "source").orderBy("day")
    session_flags = {
        name: F.coalesce(
            F.abs(offset_fn("day").over(source_window) - F.col("day")) >= window_days,
            F.lit(True),
        )
        for name, offset_fn in (("starts", F.lag), ("ends", F.lead))
    }
    daily_df = (
        source_daily_df.withColumns(session_flags)
        .groupBy(*SERIES_KEY, "day")
        .agg(
            *merge_partial_sums(),
            *(F.count_if(name).alias(name) for name in session_flags),
        )
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day")
    n_sessions_started = F.sum("starts").over(series_window)
    n_sessions_ended = F.sum("ends").over(
        series_window.rangeBetween(Window.unboundedPreceding, -window_days)
    )
    rolling_df = daily_df.select(
        *SERIES_KEY,
        F.date_from_unix_date("day").alias("field_end"),
        *merge_partial_sums(series_window.rangeBetween(1 - window_days, 0)),
        (n_sessions_started - F.zeroifnull(n_sessions_ended)).alias("n_sources"),
    )
    score = mean_from_partial_sums().alias("score")
    return rolling_df.select(*SERIES_KEY, "field_end", score, "n_rows", "n_sources")


def average_as_published(readings_df: DataFrame) -> DataFrame:
    """Compute the cumulative poll average as of each publication date."""
    published_df = filter_not_null(readings_df, "published_on")
    # Get a running distinct count by summing first occurrences, unioned in as null-weight rows.
    first_seen_df = (
        filter_not_null(published_df, "scenario_id")
        .groupBy(*SERIES_KEY, "scenario_id")
        .agg(F.min("published_on").alias("published_on"))
    )
    daily_df = (
        published_df.select(*SERIES_KEY, "published_on", "score", "weight")
        .unionByName(first_seen_df, allowMissingColumns=True)
        .groupBy(*SERIES_KEY, "published_on")
        .agg(*weighted_sums(), F.count("scenario_id").alias("n_new"))
    )
    cumulative_window = Window.partitionBy(*SERIES_KEY).orderBy("published_on")
    cumulative_df = daily_df.select(
        *SERIES_KEY,
        "published_on",
        *merge_partial_sums(cumulative_window),
        F.sum("n_new").over(cumulative_window).alias("n_readings"),
    )
    return cumulative_df.select(
        *SERIES_KEY,
        "published_on",
        mean_from_partial_sums().alias("score"),
        "n_readings",
    )


def wave_over_wave_change(readings_df: DataFrame) -> DataFrame:
    """Compare each daily score with the same pollster's previous one for that candidate and scenario."""
    source_key = [*SERIES_KEY, "source"]
    daily_groups = filter_not_null(readings_df, "field_end").groupBy(
        *source_key, "field_end"
    )
    source_window = Window.partitionBy(*source_key).orderBy("field_end")
    lag_cols = {
        "previous_date": F.lag("field_end").over(source_window),
        "previous_score": F.lag("score").over(source_window),
    }
    lagged_df = daily_groups.agg(weighted_mean().alias("score")).withColumns(lag_cols)
    return lagged_df.withColumn(
        "delta", round_for_comparison(F.col("score") - F.col("previous_score"))
    )


def weekly_trend(readings_df: DataFrame, with_sums: bool = False) -> DataFrame:
    """Compute the weighted mean per Monday-to-Sunday fieldwork week. Supports streaming DataFrames.

    ``with_sums`` includes each mean's partial sums, so it can be merged with later readings.
    """
    extra_aggs = weighted_sums() if with_sums else [F.count("*").alias("n_rows")]
    return (
        filter_not_null(readings_df, "field_end")
        .groupBy(*SERIES_KEY, F.trunc("field_end", "week").alias("week_start"))
        .agg(weighted_mean().alias("score"), *extra_aggs)
    )


def weekly_trend_filled(readings_df: DataFrame) -> DataFrame:
    """Compute the weekly trend, forward-filling weeks without polls with the last known score."""
    weekly_df = weekly_trend(filter_not_null(readings_df, "score"))
    next_week = F.lead("week_start").over(
        Window.partitionBy(*SERIES_KEY).orderBy("week_start")
    )
    weeks_until_next = F.coalesce(
        (F.datediff(next_week, "week_start") / 7).cast("int"), F.lit(1)
    )
    weeks_stale = F.col("weeks_stale")
    return (
        weekly_df.withColumn("weeks_held", weeks_until_next)
        .withColumn(
            "weeks_stale", F.explode(F.sequence(F.lit(0), F.col("weeks_held") - 1))
        )
        .select(
            *SERIES_KEY,
            F.date_add("week_start", weeks_stale * 7).alias("week_start"),
            "score",
            F.when(weeks_stale == 0, F.col("n_rows")).otherwise(0).alias("n_rows"),
            weeks_stale.cast("long"),
        )
    )


def leader_spells(readings_df: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive polled days on which the same candidate led a race."""
    daily_df = weighted_trend(filter_not_null(readings_df, "score"))
    leaders_df = first_rows(daily_df, [*RACE_KEY, "field_end"], average_score_order())
    race_window = Window.partitionBy(*RACE_KEY).orderBy("field_end")
    is_new_leader = ~F.col("entity").eqNullSafe(F.lag("entity").over(race_window))
    return (
        leaders_df.withColumn("takes_over", is_new_leader)
        .withColumn("spell_no", F.count_if("takes_over").over(race_window))
        .groupBy(*RACE_KEY, "spell_no", "entity")
        .agg(
            F.min("field_end").alias("first_date"),
            F.max("field_end").alias("last_date"),
            F.count("*").alias("n_days"),
        )
    )
