"""Compare polling institutes by coverage, data quality and house effects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.weights import (
    PARTIAL_SUMS,
    mean_from_partial_sums,
    round_for_comparison,
    weighted_sums,
)
from hustings.keys import CANDIDATE_KEY, SERIES_KEY
from hustings.operators.prepare import filter_not_null
from hustings.operators.skew import salted_join, with_preceding_sum
from hustings.sources.folders import materialize

# 2^13 HyperLogLog registers give distinct counts a standard error of about 1%.
_SKETCH_BITS = 13

# Daily sums above this are far larger than a normal poll's, e.g. due to a mistyped sample size.
_OUTLIER_THRESHOLD = 1e7


def _month() -> Column:
    return F.trunc("field_end", "month").alias("month")


def coverage_rollup(observations: DataFrame) -> DataFrame:
    """Compute exact counts per institute and month, with subtotals for each and a grand total."""
    waves = (
        filter_not_null(observations, "source", "field_end")
        .groupBy("source", _month(), "contest_id", "wave_id")
        .agg(F.count("*").alias("n_rows"))
    )
    count_exprs = [
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.count_distinct("source").alias("n_sources"),
        F.count_distinct("contest_id").alias("n_contests"),
        F.count_distinct("contest_id", "wave_id").alias("n_waves"),
    ]
    grouping_sets = [["source", "month"], ["source"], ["month"]]
    subtotals = waves.groupingSets(grouping_sets, "source", "month").agg(*count_exprs)
    level = (
        F.when(F.col("source").isNotNull() & F.col("month").isNotNull(), "source_month")
        .when(F.col("source").isNotNull(), "source")
        .when(F.col("month").isNotNull(), "month")
        .otherwise("all")
    )
    # Aggregate the grand total separately so that it is present even when the input is empty.
    totals = subtotals.unionByName(waves.agg(*count_exprs), allowMissingColumns=True)
    return totals.select(level.alias("level"), "*")


def cumulative_coverage(observations: DataFrame) -> DataFrame:
    """Estimate cumulative distinct waves, candidates and sponsors per institute and month.

    Each month is aggregated once into HyperLogLog sketches, which are merged over a running window.
    """
    metric_cols = {
        "approx_waves": ("contest_id", "wave_id"),
        "approx_candidates": ("contest_id", "entity"),
        "approx_sponsors": ("sponsor",),
    }

    def build_sketch(columns: Sequence[str]) -> Column:
        key_hash = F.when(F.col(columns[-1]).isNotNull(), F.xxhash64(*columns))
        return F.hll_sketch_agg(key_hash, _SKETCH_BITS)

    monthly_sketches = (
        filter_not_null(observations, "source", "field_end")
        .groupBy("source", _month())
        .agg(
            F.count("*").alias("n_rows"),
            *(
                build_sketch(columns).alias(name)
                for name, columns in metric_cols.items()
            ),
        )
    )
    running_window = Window.partitionBy("source").orderBy("month")
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union_agg(name).over(running_window))
        for name in metric_cols
    }
    return monthly_sketches.withColumns(
        {"n_rows": F.sum("n_rows").over(running_window), **estimates}
    )


def exact_medians(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's exact ``median`` from a histogram of ``n_rows`` per ``value``."""
    totals = histogram.groupBy(*by).agg(F.sum("n_rows").alias("n_total"))
    running_counts = with_preceding_sum(histogram, "n_below", "n_rows", by, ["value"])
    n_below = F.col("n_below")
    n_total = F.col("n_total")
    is_median_bin = (2 * n_below <= n_total) & (
        2 * (n_below + F.col("n_rows")) >= n_total
    )
    median_bins = salted_join(running_counts, totals, by, spread_by=["value"]).filter(
        is_median_bin
    )
    return median_bins.groupBy(*by).agg(F.avg("value").alias("median"))


def source_scorecard(df: DataFrame) -> DataFrame:
    """Compute each institute's volume, null rates, and median sample size and publication lag."""
    lag_days = F.datediff("published_on", "field_end").cast("double").alias("lag_days")
    wave_counts = materialize(
        filter_not_null(df, "source")
        .groupBy(
            "source",
            "contest_id",
            "wave_id",
            F.col("sample_size").alias("size"),
            lag_days,
        )
        .agg(F.count("*").alias("n_rows"), F.count("score").alias("n_scored"))
    )
    n_rows = F.sum("n_rows")
    n_missing_size = F.sum(F.when(F.col("size").isNull(), F.col("n_rows")).otherwise(0))
    source_stats = wave_counts.groupBy("source").agg(
        n_rows.alias("n_rows"),
        F.count_distinct("contest_id").alias("n_contests"),
        F.count_distinct("contest_id", "wave_id").alias("n_waves"),
        (100 * (n_rows - F.sum("n_scored")) / n_rows).alias("bad_score_pct"),
        (100 * n_missing_size / n_rows).alias("missing_size_pct"),
    )
    metrics = ["size", "lag_days"]
    histogram = materialize(
        wave_counts.unpivot(["source", "n_rows"], metrics, "figure", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("source", "figure", "value")
        .agg(n_rows.alias("n_rows"))
    )
    medians = (
        exact_medians(histogram, ["source", "figure"])
        .groupBy("source")
        .agg(
            *(
                F.max(F.when(F.col("figure") == metric, F.col("median"))).alias(
                    f"median_{metric}"
                )
                for metric in metrics
            )
        )
    )
    return source_stats.join(medians, "source", "left")


def leave_one_source_out(readings: DataFrame) -> DataFrame:
    """Compute how much each average shifts when each institute is excluded in turn.

    The other institutes' totals are built by adding the preceding and following sums in name order.
    Subtracting from the overall total would lose precision when one institute dominates it.
    """
    source_sums = readings.groupBy(*SERIES_KEY, "source").agg(*weighted_sums())
    preceding_window, following_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc("source"), F.desc("source"))
    )
    other_sums = {
        name: F.zeroifnull(F.sum(name).over(preceding_window))
        + F.zeroifnull(F.sum(name).over(following_window))
        for name in PARTIAL_SUMS
    }
    without_source = (
        source_sums.withColumn("own", F.struct(*PARTIAL_SUMS))
        .withColumns(other_sums)
        .withColumns(
            {
                "score_without": mean_from_partial_sums(),
                "n_rows_without": F.col("n_rows"),
            }
        )
    )
    combined = without_source.withColumns(
        {name: F.col(name) + F.col("own")[name] for name in PARTIAL_SUMS}
    )
    return combined.select(
        *SERIES_KEY,
        "source",
        round_for_comparison(mean_from_partial_sums()).alias("score_all"),
        round_for_comparison("score_without").alias("score_without"),
        round_for_comparison(F.col("score_without") - mean_from_partial_sums()).alias(
            "shift"
        ),
        "n_rows_without",
    )


def peer_gaps(readings: DataFrame, days: int = 14) -> DataFrame:
    """Compute each institute's score ``gap`` to its peers, per series and day.

    Peers are the other institutes polling within ``days`` days. Their sums are a sliding window
    total minus the institute's own contribution, which avoids a self-join. Days without peers
    are dropped.
    """
    daily_sums = (
        filter_not_null(readings, "field_end", "score")
        .groupBy(*SERIES_KEY, "source", F.unix_date("field_end").alias("day"))
        .agg(*weighted_sums())
        .repartition(*SERIES_KEY)
    )
    series_window, source_window = (
        Window.partitionBy(*key).orderBy("day").rangeBetween(-days, days)
        for key in (SERIES_KEY, (*SERIES_KEY, "source"))
    )

    def sum_peers(value: Column | str) -> Column:
        return F.sum(value).over(series_window) - F.sum(value).over(source_window)

    def sum_peers_stable(name: str) -> Column:
        """Sum peer values, handling outlier days separately to avoid catastrophic cancellation."""
        is_outlier = (
            F.greatest("total_weight", F.abs("weighted_sum")) > _OUTLIER_THRESHOLD
        )
        outlier_value = F.when(is_outlier, F.col(name)).otherwise(0)
        return sum_peers(outlier_value) + sum_peers(F.col(name) - outlier_value)

    peer_score = F.try_divide(
        sum_peers_stable("weighted_sum"), sum_peers_stable("total_weight")
    )
    gap = F.when(sum_peers("n_rows") > 0, mean_from_partial_sums() - peer_score)
    gaps = daily_sums.select(
        *SERIES_KEY, "source", "total_weight", "n_rows", gap.alias("gap")
    )
    return filter_not_null(gaps, "gap")


def source_deviation(readings: DataFrame, days: int = 14) -> DataFrame:
    """Compute each institute's weighted mean gap to its peers per candidate, across scenarios."""
    deviation = F.sum(F.col("gap") * F.col("total_weight")) / F.sum("total_weight")
    return (
        peer_gaps(readings, days)
        .groupBy(*CANDIDATE_KEY, "source")
        .agg(
            round_for_comparison(deviation).alias("deviation"),
            F.sum("n_rows").alias("n_compared"),
        )
    )
