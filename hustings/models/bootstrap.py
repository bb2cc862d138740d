"""Compute the bootstrap standard error of a poll average without resampling.

Resampling n waves gives an error R = Σd / Σw, where w is a wave's weight and d its weighted
deviation from the average. As 1/B = ∫ exp(-tB) dt and the draws are independent, the moments of R
are one-dimensional integrals of the unweighted means m_k(t) = mean(d^k exp(-tw)):

    E[R]  = ∫ n m_1 m_0^(n-1) dt
    E[R²] = ∫ t (n m_2 m_0^(n-1) + n (n-1) m_1² m_0^(n-2)) dt

(Cressie, Davis, Folks and Policello, 1981). About ten values of t replace hundreds of resamples,
every step is a standard aggregation, and the result is valid for any sample of two or more waves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.weights import weighted_sums
from hustings.keys import SERIES_KEY
from hustings.operators.prepare import filter_not_null

# Group waves into weight bins about 2% wide to bound the number of rows per series.
_WEIGHT_BIN_WIDTH = 0.02

# Integrals are summed over integer values of ln(t Σw), from the start step to just past the step
# corresponding to the smallest wave weight.
_QUADRATURE_START_STEP = -3
_QUADRATURE_TAIL_STEPS = 2


def _aggregate_weight_bins(readings: DataFrame) -> DataFrame:
    scored_df = filter_not_null(readings, "wave_id", "score")
    waves_df = scored_df.groupBy(*SERIES_KEY, "wave_id").agg(*weighted_sums())
    weight = F.col("total_weight")
    weighted_sum = F.col("weighted_sum")
    return waves_df.groupBy(
        *SERIES_KEY, F.floor(F.log(weight) / _WEIGHT_BIN_WIDTH).alias("band")
    ).agg(
        F.count("*").alias("n"),
        F.sum(weight).alias("w"),
        F.sum(weighted_sum).alias("a"),
        F.sum(weight * weight).alias("ww"),
        F.sum(weight * weighted_sum).alias("wa"),
        F.sum(weighted_sum * weighted_sum).alias("aa"),
        F.min(weighted_sum / weight).alias("lowest"),
        F.max(weighted_sum / weight).alias("highest"),
    )


def _normalize_weight_bins(bins_df: DataFrame) -> DataFrame:
    """Compute each bin's mean weight, Σd and Σd², with weights scaled to sum to 1 per series."""
    series_window = Window.partitionBy(*SERIES_KEY)
    totals_df = bins_df.withColumns(
        {
            "n_waves": F.sum("n").over(series_window),
            "total": F.sum("w").over(series_window),
            "score": F.sum("a").over(series_window) / F.sum("w").over(series_window),
            "spread": F.max("highest").over(series_window)
            - F.min("lowest").over(series_window),
            "lightest": F.min(F.col("w") / F.col("n")).over(series_window),
        }
    )
    score, total = F.col("score"), F.col("total")
    sum_of_squares = F.col("aa") - 2 * score * F.col("wa") + score * score * F.col("ww")
    min_weight_step = F.ceil(
        F.log(total / (F.col("n_waves") * F.col("lightest"))) - 0.5
    ).cast("int")
    return totals_df.select(
        *SERIES_KEY,
        "n_waves",
        "score",
        "spread",
        "n",
        (F.col("w") / F.col("n") / total).alias("share"),
        ((F.col("a") - score * F.col("w")) / total).alias("d"),
        (sum_of_squares / total / total).alias("dd"),
        (min_weight_step + _QUADRATURE_TAIL_STEPS).alias("last_step"),
    )


def estimate_bootstrap_error(readings: DataFrame) -> DataFrame:
    """Estimate each average's ``std_error`` under resampling of whole waves with replacement."""
    bins_df = _normalize_weight_bins(_aggregate_weight_bins(readings)).filter(
        F.col("n_waves") > 1
    )
    group_cols = [*SERIES_KEY, "n_waves", "score", "spread"]
    t, n = F.exp("step"), F.col("n_waves")
    decay = F.expm1(-t * F.col("share"))
    quadrature_df = (
        bins_df.withColumn(
            "step", F.explode(F.sequence(F.lit(_QUADRATURE_START_STEP), "last_step"))
        )
        .groupBy(*group_cols, "step")
        .agg(
            F.log1p(F.sum(F.col("n") * decay) / n).alias("log_m0"),
            F.sum(F.col("d") * (1 + decay)).alias("n_m1"),
            F.sum(F.col("dd") * (1 + decay)).alias("n_m2"),
        )
    )
    m0_pow_n1, m0_pow_n2 = (F.exp((n - offset) * F.col("log_m0")) for offset in (1, 2))
    mean = F.sum(t * F.col("n_m1") * m0_pow_n1)
    mean_square = F.sum(
        t
        * t
        * (F.col("n_m2") * m0_pow_n1 + (1 - 1 / n) * F.col("n_m1") ** 2 * m0_pow_n2)
    )
    stddev = F.round(F.sqrt(F.greatest(mean_square - mean * mean, F.lit(0.0))), 7)
    errors_df = quadrature_df.groupBy(*group_cols).agg(
        F.least(stddev, F.col("spread")).alias("std_error")
    )
    return errors_df.drop("spread")
