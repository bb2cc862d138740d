"""Forecast a candidate's next poll score from their previous scores."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions import clamp
from hustings.functions.weights import weighted_mean
from hustings.keys import CANDIDATE_KEY, CONTEST_KEY, SERIES_KEY
from hustings.operators.prepare import filter_not_null
from hustings.operators.standings import latest_date
from hustings.sources.folders import materialize

_RECENT_DAYS = 8
_FEATURES = ("to_last_score", "to_recent", "to_overall", "drift", "house")

# Clamp moves to this many points, as larger ones are more likely data entry errors than real shifts.
_MAX_MOVE = 8.0

# Pseudo-count of zero-move days added to each mean of past moves, so that one day cannot dominate.
_QUIET_DAYS = 3


def _aggregate_by_day(readings: DataFrame) -> DataFrame:
    """Compute the weighted mean score, total weight and institute weights per series and day."""
    return (
        readings.groupBy(*SERIES_KEY, "field_end", "source")
        .agg(weighted_mean().alias("score"), F.sum("weight").alias("weight"))
        .repartition(*CANDIDATE_KEY)
        .groupBy(*SERIES_KEY, "field_end")
        .agg(
            weighted_mean().alias("actual"),
            F.sum("weight").alias("weight"),
            F.collect_list(F.struct("source", F.col("weight").alias("part"))).alias(
                "institutes"
            ),
        )
    )


def _add_baseline(daily_df: DataFrame) -> DataFrame:
    """Add a baseline (``anchor``) and the clamped offset of each lag feature from it.

    The baseline is the median of three lag features: the last score, the mean of recent days
    and the mean of all previous days. The first day of each series is dropped.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("field_end")

    def trailing_mean(frame_start: int) -> Column:
        preceding_window = series_window.rowsBetween(frame_start, -1)
        weighted_score = clamp("actual", 0, 100) * F.col("weight")
        return F.sum(weighted_score).over(preceding_window) / F.sum("weight").over(
            preceding_window
        )

    lag_features = {
        "last_score": F.lag("actual").over(series_window),
        "recent": trailing_mean(-_RECENT_DAYS),
        "overall": trailing_mean(Window.unboundedPreceding),
    }
    last, recent, overall = lag_features
    baseline = clamp(overall, F.least(last, recent), F.greatest(last, recent))
    offsets = {
        f"to_{name}": clamp(F.col(name) - baseline, -_MAX_MOVE, _MAX_MOVE)
        for name in lag_features
    }
    return filter_not_null(daily_df.withColumns(lag_features), last).withColumns(
        {"anchor": baseline, **offsets}
    )


def _build_features(readings: DataFrame) -> DataFrame:
    """Compute each day's ``move`` from its baseline, and features based on earlier scores only.

    ``drift`` is the candidate's smoothed mean move across all scenarios. ``house`` is the same
    mean per institute, averaged over the day's institutes by their share of the day's weight.
    """

    def smoothed_mean_move(*partition_cols: str) -> Column:
        date_window = Window.partitionBy(*partition_cols).orderBy(
            F.unix_date("field_end")
        )
        preceding_window = date_window.rangeBetween(Window.unboundedPreceding, -1)
        total = F.sum(clamp("move", -_MAX_MOVE / 2, _MAX_MOVE / 2)).over(
            preceding_window
        )
        return F.zeroifnull(total) / (F.count("*").over(preceding_window) + _QUIET_DAYS)

    moves_df = _add_baseline(_aggregate_by_day(readings)).withColumn(
        "move", F.expr("actual - anchor")
    )
    passthrough_cols = ["actual", "last_score", "anchor", "move", *_FEATURES[:-1]]
    return (
        moves_df.withColumn("drift", smoothed_mean_move(*CANDIDATE_KEY))
        .select("*", F.inline("institutes"))
        .withColumn(
            "house",
            smoothed_mean_move(*CANDIDATE_KEY, "source") * F.expr("part / weight"),
        )
        .groupBy(*SERIES_KEY, "field_end")
        .agg(
            *(F.first(c).alias(c) for c in passthrough_cols),
            F.sum("house").alias("house"),
        )
    )


def _fit_move_predictor(history_df: DataFrame) -> Column:
    """Fit one ridge regression over all contests and return the predicted move from baseline."""
    train_df = history_df.withColumn("move", clamp("move", -_MAX_MOVE, _MAX_MOVE))
    if train_df.isEmpty():
        return F.lit(0.0)
    assembled_df = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(train_df)
    model = LinearRegression(labelCol="move", solver="normal", regParam=0.01).fit(
        assembled_df
    )
    # Round off floating-point noise from partition summation order to keep reruns reproducible.
    terms = (
        round(float(coef), 6) * F.col(c)
        for coef, c in zip(model.coefficients, _FEATURES)
    )
    return sum(terms, F.lit(round(model.intercept, 6)))


def forecast_latest_day(readings: DataFrame) -> DataFrame:
    """Predict the scores for each contest's latest polling day, which is held out from training."""
    scored_df = filter_not_null(readings, "field_end", "score")
    target_dates_df = latest_date(scored_df, CONTEST_KEY).selectExpr(
        *CONTEST_KEY, "latest_date AS field_end", "latest_date AS target_date"
    )
    features_df = materialize(
        _build_features(scored_df).join(
            target_dates_df, [*CONTEST_KEY, "field_end"], "left"
        )
    )
    predicted_move = _fit_move_predictor(features_df.filter("target_date IS NULL"))
    predicted_score = F.round(clamp(F.col("anchor") + predicted_move, 0, 100), 6)
    return filter_not_null(features_df, "target_date").select(
        *SERIES_KEY,
        "target_date",
        "actual",
        "last_score",
        predicted_score.alias("predicted"),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of a naive last-score forecast."""
    return forecasts.agg(
        F.count("*").alias("n_test"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("model_error"),
        F.avg(F.abs(F.col("last_score") - F.col("actual"))).alias("baseline_error"),
    )
