"""Headline metrics for a race: poll coverage, latest polls and leading candidates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.labels import format_date_label
from hustings.keys import RACE_KEY
from hustings.operators.ordering import published_score_order, sort_order, top_rows
from hustings.operators.prepare import filter_not_null
from hustings.operators.skew import salted_join, with_position
from hustings.sources.folders import materialize


def coverage_counts(df: DataFrame, by: Sequence[str] = RACE_KEY) -> DataFrame:
    """Return exact distinct counts of pollsters and waves per group."""
    waves_df = df.select(*by, "source", "wave_id").distinct()
    return waves_df.groupBy(*by).agg(
        F.count_distinct("source").alias("n_sources"),
        F.count_distinct("wave_id").alias("n_waves"),
    )


def latest_date(df: DataFrame, by: Sequence[str] = RACE_KEY) -> DataFrame:
    """Return the latest fieldwork end date per group."""
    return df.groupBy(*by).agg(F.max("field_end").alias("latest_date"))


def latest_snapshot(df: DataFrame, by: Sequence[str] = RACE_KEY) -> DataFrame:
    """Return all rows on each group's latest fieldwork end date, with their ``position`` by score.

    Each input partition is first reduced to its own latest rows per group. Spark applies this
    filter before the shuffle, and large groups stay split by input partition.
    """
    partition_window = Window.partitionBy(*by, "_task").orderBy(F.desc("field_end"))
    partition_latest_df = materialize(
        filter_not_null(df, "field_end")
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_age", F.rank().over(partition_window))
        .filter("_age = 1")
        .drop("_task", "_age")
    )
    latest_dates_df = latest_date(partition_latest_df, by).withColumnRenamed(
        "latest_date", "field_end"
    )
    snapshot_df = materialize(
        salted_join(
            partition_latest_df, latest_dates_df, [*by, "field_end"], "left_semi"
        )
    )
    return with_position(snapshot_df, by, published_score_order())


def _date_score_order() -> list[Column]:
    return sort_order({"field_end": "desc", "score": "desc"})


def latest_leaders(
    df: DataFrame, k: int = 2, by: Sequence[str] = RACE_KEY
) -> DataFrame:
    """Return the top ``k`` rows of the latest snapshot in a single pass.

    Candidates are not deduplicated: if two polls end on the same day, a candidate can appear twice.
    """
    order = _date_score_order()
    top_df = top_rows(filter_not_null(df, "field_end"), k, by, order)
    latest_field_end = F.first("field_end").over(
        Window.partitionBy(*by).orderBy(*order)
    )
    with_latest_date_df = top_df.withColumn("_last_day", latest_field_end)
    return with_latest_date_df.filter(F.col("field_end") == F.col("_last_day")).drop(
        "_last_day"
    )


def top_by_peak(
    readings_df: DataFrame, k: int = 8, by: Sequence[str] = RACE_KEY
) -> DataFrame:
    """The ``k`` candidates with the highest single score, their ``peak``."""
    non_null_df = filter_not_null(readings_df, "entity")
    peaks_df = non_null_df.groupBy(*by, "entity").agg(F.max("score").alias("peak"))
    top_df = top_rows(peaks_df, k, by, sort_order({"peak": "desc"}, ties=["entity"]))
    return top_df.select(*by, "position", "entity", "peak")


def leading_pair(df: DataFrame, by: Sequence[str] = RACE_KEY) -> DataFrame:
    """Return one row per dated group: its latest date and that date's top two rows, pivoted to columns."""
    leaders_df = latest_leaders(
        df.select(*by, "row_id", "field_end", "entity", "score"), 2, by
    )
    return leaders_df.groupBy(*by).agg(
        F.max("field_end").alias("latest_date"),
        format_date_label(F.max("field_end")).alias("latest_label"),
        *(
            F.max(F.when(F.col("position") == position, F.col(name))).alias(
                f"{prefix}_{name}"
            )
            for position, prefix in enumerate(("first", "second"), start=1)
            for name in ("entity", "score")
        ),
    )


def headlines(df: DataFrame) -> DataFrame:
    """Return one row per race with its coverage counts and leading pair.

    Both derive from each wave's top two rows by date and score, so the input is scanned only once.
    """
    wave_key = [*RACE_KEY, "source", "wave_id"]
    projected_df = df.select(*wave_key, "row_id", "field_end", "entity", "score")
    wave_leaders_df = materialize(
        top_rows(projected_df, 2, wave_key, _date_score_order()).drop("position")
    )
    return coverage_counts(wave_leaders_df).join(
        leading_pair(wave_leaders_df), list(RACE_KEY), "left"
    )
