"""Detect outlier waves that differ from their peers by more than sampling error explains."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.weights import round_for_comparison
from hustings.keys import CONTEST_KEY, SERIES_KEY, WAVE_KEY
from hustings.operators.prepare import filter_not_null, sample_size_or_default
from hustings.operators.skew import (
    lookup_join,
    estimate_partition_count,
    split_hot_keys,
    with_position,
)
from hustings.sources.folders import materialize

# Larger sample sizes are summed separately to avoid catastrophic cancellation when one is subtracted.
_LARGE_SAMPLE_THRESHOLD = 1e7
_SIZE_CLASSES = ("ordinary", "outsize")


def _respondent_counts() -> dict[str, Column]:
    """Return respondent counts for and against a candidate (scaled by 100), and contributing row counts."""
    counts = {}
    for side, percent in (("for", F.col("score")), ("against", 100 - F.col("score"))):
        for size_class, in_class in zip(
            _SIZE_CLASSES,
            (
                F.col("n") <= _LARGE_SAMPLE_THRESHOLD,
                F.col("n") > _LARGE_SAMPLE_THRESHOLD,
            ),
        ):
            n_rows = F.when(in_class & (percent > 0), F.col("n_rows")).otherwise(0)
            counts[f"{size_class}_{side}"] = n_rows * F.col("n") * percent
            counts[f"{size_class}_{side}_rows"] = n_rows
    return counts


def _peer_total(side: str) -> Column:
    """Return the total over all waves minus the current one; exactly 0 if no other wave contributes."""

    def leave_one_out(name: str) -> Column:
        return F.col("everyone")[name] - F.col("own")[name]

    fields = [f"{size_class}_{side}" for size_class in _SIZE_CLASSES]
    return sum(
        F.when(leave_one_out(f"{name}_rows") > 0, leave_one_out(name)).otherwise(0)
        for name in fields
    )


def _sum_over_window(
    values: Mapping[str, Column | str], partition_key: Sequence[str], days: int
) -> Column:
    window = Window.partitionBy(*partition_key).orderBy("day").rangeBetween(-days, days)
    return F.struct(
        *(F.sum(value).over(window).alias(name) for name, value in values.items())
    )


def _add_window_totals_by_contest(
    df: DataFrame, days: int, n_partitions: int
) -> DataFrame:
    """Add series (``everyone``) and wave (``own``) window totals with one shuffle of the narrow input rows."""
    return (
        df.repartition(n_partitions, *CONTEST_KEY)
        .withColumn("n_rows", F.lit(1))
        .withColumn(
            "everyone", _sum_over_window(_respondent_counts(), SERIES_KEY, days)
        )
        .withColumn(
            "own",
            _sum_over_window(_respondent_counts(), [*SERIES_KEY, "wave_id"], days),
        )
    )


def _add_window_totals_by_day(df: DataFrame, days: int) -> DataFrame:
    """Add window totals for contests of any size by pre-aggregating duplicate rows and daily series sums."""
    deduplicated = materialize(
        df.groupBy(*df.columns).agg(F.count("*").alias("n_rows"))
    )
    counts = _respondent_counts()
    series_sums = _sum_over_window({name: name for name in counts}, SERIES_KEY, days)
    series_totals = (
        deduplicated.groupBy(*SERIES_KEY, "day")
        .agg(*(F.sum(value).alias(name) for name, value in counts.items()))
        .select(*SERIES_KEY, "day", series_sums.alias("everyone"))
    )
    with_wave_totals = deduplicated.withColumn(
        "own", _sum_over_window(counts, [*SERIES_KEY, "wave_id"], days)
    )
    return lookup_join(
        with_wave_totals, series_totals, [*SERIES_KEY, "day"], spread_by=["wave_id"]
    )


def _aggregate_misfits(window_totals: DataFrame) -> DataFrame:
    peer_totals = {"pro": _peer_total("for"), "contra": _peer_total("against")}
    comparable = window_totals.withColumns(peer_totals).filter("pro > 0 AND contra > 0")
    peer_sample_size = F.expr("(pro + contra) / 100")
    expected = F.col("pro") / peer_sample_size
    variance = (
        expected
        * (F.col("contra") / peer_sample_size)
        * (1 / F.col("n") + 1 / peer_sample_size)
    )
    z_squared = F.try_divide((F.col("score") - expected) ** 2, variance)
    return comparable.groupBy(*WAVE_KEY).agg(
        F.sum("n_rows").alias("n_compared"),
        round_for_comparison(
            F.sqrt(F.sum(F.col("n_rows") * z_squared) / F.sum("n_rows"))
        ).alias("misfit"),
    )


def compute_wave_misfits(readings: DataFrame, days: int = 14) -> DataFrame:
    """Compute each wave's ``misfit`` (the root mean square of its readings' z-scores) and ``position``.

    Each reading is compared with the pooled sample of the other waves in its series within
    ``days``. Peer totals are a sliding window sum minus the wave's own contribution, which avoids a
    self-join of waves. Only hot (skewed) contests are split across multiple tasks.
    """
    day = F.unix_date("field_end").alias("day")
    sample_size = sample_size_or_default().alias("n")
    dated = filter_not_null(readings, "wave_id", "field_end")

    def select_valid_scores(df: DataFrame) -> DataFrame:
        valid = df.filter(F.col("score").between(0, 100))
        return valid.select(*WAVE_KEY, day, "scenario", sample_size, "entity", "score")

    cold_rows, hot_rows = split_hot_keys(dated, CONTEST_KEY)
    misfits = _aggregate_misfits(
        _add_window_totals_by_contest(
            select_valid_scores(cold_rows),
            days,
            estimate_partition_count(dated, dated.count()),
        )
    )
    if hot_rows is not None:
        misfits = misfits.unionByName(
            _aggregate_misfits(
                _add_window_totals_by_day(select_valid_scores(hot_rows), days)
            )
        )
    return with_position(
        materialize(misfits), CONTEST_KEY, [F.desc("misfit"), "wave_id"]
    )
