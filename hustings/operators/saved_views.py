"""Evaluate the filter settings of all saved views in a single job.

A null filter list matches everything and an empty list matches nothing. Duplicate and null list
elements have no effect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.weights import (
    mean_from_partial_sums,
    merge_partial_sums,
    weighted_sums,
)
from hustings.keys import CONTEST_KEY, RACE_KEY, SERIES_KEY
from hustings.operators.averages import scenario_shard_key
from hustings.operators.matrices import scenario_cells
from hustings.operators.ordering import average_score_order, row_number_in_group
from hustings.operators.prepare import filter_not_null
from hustings.operators.selection import HISTORY_COLUMNS
from hustings.operators.skew import ShardPlan, find_shards, lookup_join, salted_join
from hustings.operators.standings import latest_leaders, leading_pair, top_by_peak
from hustings.operators.trends import TREND_LINES
from hustings.sources.folders import materialize

_SETTING_KEY = ("setting_id",)
_VIEW_KEY = ("setting_id", *RACE_KEY, "sources")


def _matches_saved_filter(filter_col: str, value_col: str) -> Column:
    return F.col(filter_col).isNull() | F.array_contains(filter_col, F.col(value_col))


def _join_source_summaries(
    settings: DataFrame, summaries: DataFrame, on: Sequence[str] = RACE_KEY
) -> DataFrame:
    """Join settings to pre-aggregated summaries of their sources, to avoid scanning readings per view.

    A summary matches if its ``source``, or any source in its ``polled_by`` array, is selected.
    """
    polled_by = (
        F.col("polled_by") if "polled_by" in summaries.columns else F.array("source")
    )
    joined = salted_join(settings, summaries, on, spread_by=_SETTING_KEY)
    return joined.filter(
        F.col("sources").isNull() | F.arrays_overlap("sources", polled_by)
    )


def _additive_distinct_counts(
    df: DataFrame, by: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Compute distinct counts that can be summed over any selection of sources.

    An id may appear under several sources, so ids are counted per source set to avoid double counting.
    """
    return (
        filter_not_null(df, id_col)
        .groupBy(*by, id_col)
        .agg(F.sort_array(F.collect_set("source")).alias("polled_by"))
        .groupBy(*by, "polled_by")
        .agg(F.count("*").alias(output_col))
    )


def _union_counts(per_source: DataFrame, counts: DataFrame) -> DataFrame:
    per_source_set = per_source.withColumn("polled_by", F.array("source"))
    return per_source_set.unionByName(counts, allowMissingColumns=True)


def selected_measures(settings: DataFrame, measures: DataFrame) -> DataFrame:
    """Return the measures that match each setting's candidate and category filters."""
    filters = settings.select("setting_id", *CONTEST_KEY, "entities", "categories")
    return (
        salted_join(filter_not_null(measures, "category"), filters, CONTEST_KEY)
        .filter(
            _matches_saved_filter("entities", "entity")
            & _matches_saved_filter("categories", "category")
        )
        .select("setting_id", *measures.columns)
    )


def view_scores(
    settings: DataFrame, readings: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Compute each setting's weighted mean ``score`` per candidate, keeping its ``passthrough_cols``."""
    sums = readings.groupBy(*SERIES_KEY, "source").agg(*weighted_sums())
    group_key = ["setting_id", *passthrough_cols, "entity"]
    totals = (
        _join_source_summaries(settings, sums)
        .groupBy(*group_key)
        .agg(*merge_partial_sums())
    )
    return totals.select(*group_key, mean_from_partial_sums().alias("score"))


def _aggregate_source_totals(
    settings: DataFrame, readings: DataFrame, shard_plan: ShardPlan
) -> DataFrame:
    """Compute per-source partial sums and ``n_readings`` for the races used by saved views.

    Scenario ids shared by several sources are excluded from the count and kept as separate rows.
    """
    races = shard_plan.copy(settings.select(*RACE_KEY).distinct()).hint("shuffle_hash")
    id_window = Window.partitionBy(*shard_plan.by, "entity", "scenario_id").orderBy(
        "source"
    )
    unbounded_window = id_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_shared = F.min("source").over(unbounded_window) != F.max("source").over(
        unbounded_window
    )
    is_first = F.col("scenario_id").isNotNull() & (F.row_number().over(id_window) == 1)
    # Use an inner join: Spark would push a semi join below the sharding and shuffle the readings twice.
    return (
        shard_plan.deal(readings)
        .join(races, shard_plan.by)
        .withColumns({"is_shared": is_shared, "is_first": is_first})
        .groupBy(
            *SERIES_KEY,
            "source",
            F.expr("if(is_shared, scenario_id, NULL) AS scenario_id"),
        )
        .agg(
            *weighted_sums(),
            F.expr("count_if(is_first AND NOT is_shared) AS n_readings"),
        )
    )


def view_averages(settings: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute each setting's weighted averages, exact counts of polled scenarios and ranks.

    Collecting the sources of every id would make each task sort its entire input. When races can be
    sharded, ids are instead counted per shard and sources are collected only for shared ids.
    """
    shard_plan = find_shards(readings, RACE_KEY, scenario_shard_key())
    if shard_plan is None:
        sums = readings.groupBy(*SERIES_KEY, "source").agg(*weighted_sums())
        uncounted = readings
    else:
        sums = uncounted = materialize(
            _aggregate_source_totals(settings, readings, shard_plan)
        )
    counts = _additive_distinct_counts(
        uncounted, SERIES_KEY, "scenario_id", "n_readings"
    )
    totals = (
        _join_source_summaries(settings, _union_counts(sums, counts))
        .groupBy("setting_id", "entity", *RACE_KEY)
        .agg(
            *merge_partial_sums(), F.zeroifnull(F.sum("n_readings")).alias("n_readings")
        )
    )
    averages = totals.select(
        "setting_id",
        "entity",
        *RACE_KEY,
        mean_from_partial_sums().alias("score"),
        "n_readings",
    )
    return averages.withColumn(
        "position", row_number_in_group(_SETTING_KEY, average_score_order())
    )


def view_headlines(settings: DataFrame, df: DataFrame) -> DataFrame:
    """Return each setting's coverage, latest date and top two candidates.

    A view's top two rows are always among the per-source top two, so only those are joined.
    """
    waves = df.select(*RACE_KEY, "source", "wave_id").distinct()
    sources = waves.drop("wave_id").distinct()
    coverage = (
        _join_source_summaries(
            settings,
            _union_counts(
                sources, _additive_distinct_counts(waves, RACE_KEY, "wave_id", "n")
            ),
        )
        .groupBy("setting_id", *RACE_KEY)
        .agg(
            F.count("source").alias("n_sources"),
            F.zeroifnull(F.sum("n")).alias("n_waves"),
        )
    )
    source_leaders = _join_source_summaries(
        settings, latest_leaders(df, 2, [*RACE_KEY, "source"])
    )
    return coverage.join(
        leading_pair(source_leaders, _SETTING_KEY), "setting_id", "left"
    )


def view_trends(
    settings: DataFrame, readings: DataFrame, k: int = TREND_LINES
) -> DataFrame:
    """Compute each setting's daily weighted means for the top ``k`` candidates by peak score in its sources."""
    peaks = readings.groupBy(*SERIES_KEY, "source").agg(F.max("score").alias("score"))
    top_series = materialize(
        top_by_peak(_join_source_summaries(settings, peaks), k, _VIEW_KEY).select(
            *_VIEW_KEY, "entity"
        )
    )
    dated = filter_not_null(readings, "field_end")
    daily_sums = dated.groupBy(*SERIES_KEY, "source", "field_end").agg(*weighted_sums())
    group_key = ["setting_id", "entity", "field_end"]
    totals = (
        _join_source_summaries(top_series, daily_sums, SERIES_KEY)
        .groupBy(*group_key)
        .agg(*merge_partial_sums())
    )
    return totals.select(*group_key, mean_from_partial_sums().alias("score"))


def view_scenario_cells(settings: DataFrame, readings: DataFrame) -> DataFrame:
    """Build each setting's candidate-by-scenario matrix, filtering by source but not by scenario."""
    sums = readings.groupBy(*SERIES_KEY, "source").agg(
        F.sum("score").alias("total"), F.count("score").alias("n_scored")
    )
    means = (
        _join_source_summaries(settings.drop("scenario"), sums, CONTEST_KEY)
        .groupBy("setting_id", "entity", "scenario")
        .agg(F.try_divide(F.sum("total"), F.sum("n_scored")).alias("score"))
    )
    return scenario_cells(means, _SETTING_KEY)


def focus_histories(settings: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the filtered readings of each setting's focus candidate, defaulting to the first by name."""
    first_entities = (
        readings.select(*SERIES_KEY, "source").distinct().groupBy(*RACE_KEY, "source")
    )
    first_entities = first_entities.agg(F.min("entity").alias("entity"))
    default_focus = (
        _join_source_summaries(
            settings.filter(F.col("focus_entity").isNull()), first_entities
        )
        .groupBy(*_VIEW_KEY)
        .agg(F.min("entity").alias("entity"))
    )
    explicit_focus = filter_not_null(settings, "focus_entity").withColumnRenamed(
        "focus_entity", "entity"
    )
    return (
        lookup_join(
            readings,
            explicit_focus.select(*_VIEW_KEY, "entity").unionByName(default_focus),
            SERIES_KEY,
        )
        .filter(_matches_saved_filter("sources", "source"))
        .select("setting_id", "row_id", *HISTORY_COLUMNS)
    )
