"""Per-candidate poll averages computed from all the readings of a race."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.weights import (
    mean_from_partial_sums,
    merge_partial_sums,
    weighted_mean,
    weighted_sums,
)
from hustings.keys import RACE_KEY, SERIES_KEY
from hustings.operators.ordering import (
    average_score_order,
    row_number_in_group,
    top_rows,
)
from hustings.operators.prepare import filter_not_null
from hustings.operators.skew import ShardPlan

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_HALF_LIVES_PER_PERIOD = 64


def mean_scores(readings: DataFrame, by: Sequence[str] = RACE_KEY) -> DataFrame:
    """Compute each candidate's sample-weighted mean ``score``, regardless of date or institute."""
    return readings.groupBy(*by, "entity").agg(weighted_mean().alias("score"))


def scenario_shard_key() -> Column:
    """Return a shard key that co-locates rows by ``scenario_id``. Null ids may go to any shard."""
    return F.coalesce("scenario_id", F.col("row_id").cast("string"))


def weighted_average(
    readings: DataFrame,
    by: Sequence[str] = RACE_KEY,
    extra_aggs: Sequence[Column] = (),
    shards: ShardPlan | None = None,
) -> DataFrame:
    """Compute each candidate's weighted mean, distinct scenario count and rank.

    ``extra_aggs`` are computed in the same pass. A distinct count shuffles all the aggregates twice
    for nearly every reading. If ``shards`` splits the ``by`` groups on ``scenario_shard_key``, the
    readings are shuffled only once and distinct ids are counted within each shard.
    """
    valid = filter_not_null(readings, "entity")
    n_readings = F.count_distinct("scenario_id")
    if shards is not None:
        shard_window = Window.partitionBy(*shards.by, "entity").orderBy("scenario_id")
        valid = shards.deal(valid).withColumn(
            "_previous", F.lag("scenario_id").over(shard_window)
        )
        n_readings = F.count(F.nullif("scenario_id", "_previous"))
    base_aggs = [weighted_mean().alias("score"), n_readings.alias("n_readings")]
    averages = valid.groupBy(*by, "entity").agg(*base_aggs, *extra_aggs)
    return averages.withColumn(
        "position", row_number_in_group(by, average_score_order())
    )


def top_k_averages(
    readings: DataFrame, k: int = 2, by: Sequence[str] = RACE_KEY
) -> DataFrame:
    """Return the ``k`` candidates with the highest non-null average in each group."""
    return top_rows(
        filter_not_null(mean_scores(readings, by), "score"),
        k,
        by,
        average_score_order(),
    )


def recency_weighted_average(
    readings: DataFrame, half_life_days: float = 30
) -> DataFrame:
    """Compute an average with exponential time decay, alongside the undecayed ``flat_score``.

    The mean does not depend on the decay's reference date. Readings are therefore pre-aggregated
    into long periods, weighted relative to each period's start, and only those few partial sums
    need rescaling to the latest period of their series.
    """
    half_lives = F.unix_date("field_end") / half_life_days
    period_start = F.floor(half_lives / _HALF_LIVES_PER_PERIOD) * _HALF_LIVES_PER_PERIOD
    decayed_weight = F.col("weight") * F.pow(2.0, half_lives - period_start)
    period_sums = (
        filter_not_null(readings, "field_end")
        .groupBy(*SERIES_KEY, period_start.alias("period_start"))
        .agg(
            *weighted_sums(),
            F.sum(decayed_weight * F.col("score")).alias("faded_sum"),
            F.sum(decayed_weight).alias("faded_weight"),
            F.max("field_end").alias("latest_date"),
        )
    )
    latest_start = F.max("period_start").over(Window.partitionBy(*SERIES_KEY))
    decay = F.col("fading")
    decayed_mean = F.sum(decay * F.col("faded_sum")) / F.sum(
        decay * F.col("faded_weight")
    )
    totals = (
        period_sums.withColumn(
            "fading", F.pow(2.0, F.col("period_start") - latest_start)
        )
        .groupBy(*SERIES_KEY)
        .agg(
            *merge_partial_sums(),
            decayed_mean.alias("faded"),
            F.max("latest_date").alias("latest_date"),
        )
    )
    return totals.select(
        *SERIES_KEY,
        "latest_date",
        F.when(F.col("n_unscored") == 0, F.col("faded")).alias("score"),
        mean_from_partial_sums().alias("flat_score"),
        "n_rows",
    )


def score_quantiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute each series' min, max and approximate p10, p50 and p90 using mergeable sketches.

    Each quantile is an observed score, with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = F.percentile_approx("score", list(_QUANTILES.values()), accuracy)
    stats = readings.groupBy(*SERIES_KEY).agg(
        F.count("score").alias("n_rows"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )
    return stats.filter(F.col("n_rows") > 0)
