"""Data quality checks that show editors the errors lenient loading would otherwise hide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.parsing import parse_decimal
from hustings.functions.text import extract_id_tokens
from hustings.keys import CONTEST_KEY, QUESTION_KEY, READING_KEY, WAVE_KEY
from hustings.operators.prepare import filter_not_null
from hustings.operators.skew import salted_join, with_preceding_max
from hustings.sources.folders import materialize

# Published scores are rounded, so a complete question's total may differ from 100 by half a point.
_MIN_TOTAL = 99.5
_MAX_TOTAL = 100.5

_WAVE_CONTENT_COLUMNS = ("source", "field_end", "scenario", "entity", "score")


def _build_validation_rules(score: Column, sample_size: Column) -> dict[str, Column]:
    key_cols = ("source", "wave_id", "scenario_id", "scenario", "entity")
    field_end = F.col("field_end")
    return {
        "missing_key": F.greatest(*(F.col(name).isNull() for name in key_cols)),
        "bad_score": score.isNull(),
        "score_range": (score < 0) | (score > 100),
        "default_size": sample_size.isNull(),
        "small_size": sample_size < 1,
        "missing_date": field_end.isNull(),
        "date_order": (F.col("field_start") > field_end)
        | (F.col("published_on") < field_end),
        "missing_url": F.col("source_url").isNull(),
    }


def find_invalid_observations(observations: DataFrame) -> DataFrame:
    """Return one row per observation and failed validation ``rule``, with the raw values."""
    parsed_cols = {
        "_score": parse_decimal("score"),
        "_size": parse_decimal("sample_size"),
    }
    rules = _build_validation_rules(*map(F.col, parsed_cols))
    failed_rule = F.explode(
        F.array(*(F.when(condition, rule) for rule, condition in rules.items()))
    )
    checked = observations.withColumns(parsed_cols).select(
        failed_rule.alias("rule"), *observations.columns
    )
    return filter_not_null(checked, "rule")


def _question_totals() -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        F.count_distinct("entity").alias("n_entities"),
        (F.count("*") - F.count("score")).alias("n_missing"),
        F.round(F.sum("score"), 6).alias("total"),
    ]


def _has_multiple_values(col: str) -> Column:
    """Return an aggregate that is true if ``col`` has multiple distinct values, including null."""
    n_non_null = F.count(col)
    return (n_non_null > 0) & ((n_non_null < F.count("*")) | (F.min(col) != F.max(col)))


def check_scenario_totals(df: DataFrame) -> DataFrame:
    """Check that each published scenario is complete and its scores sum to 100."""
    totals = (
        filter_not_null(df, "scenario_id")
        .groupBy(*CONTEST_KEY, "scenario_id")
        .agg(
            *_question_totals(),
            F.bool_or(F.col("coverage") == "partial").alias("is_partial"),
        )
    )
    status = (
        F.when(F.col("n_missing") > 0, "missing_score")
        .when(F.col("n_entities") != F.col("n_rows"), "bad_entities")
        .when(F.col("total").between(_MIN_TOTAL, _MAX_TOTAL), "ok")
        .when(F.col("total") > _MAX_TOTAL, "over")
        .when(F.col("is_partial"), "partial")
        .otherwise("under")
    )
    return totals.withColumn("status", status).drop("is_partial")


def check_duel_pairs(duels: DataFrame) -> DataFrame:
    """Check that each run-off question has two candidates whose scores sum to 100 on the same sample base."""
    base_differs = _has_multiple_values("sample_size") | _has_multiple_values(
        "undecided_pct"
    )
    totals = (
        filter_not_null(duels, "duel_id")
        .groupBy(*QUESTION_KEY)
        .agg(*_question_totals(), base_differs.alias("base_differs"))
    )
    status = (
        F.when(F.col("n_entities") < 2, "missing_side")
        .when(F.col("n_rows") > 2, "extra_rows")
        .when(F.col("n_missing") > 0, "missing_score")
        .when(~F.col("total").between(_MIN_TOTAL, _MAX_TOTAL), "bad_total")
        .when(F.col("base_differs"), "base_differs")
        .otherwise("ok")
    )
    return totals.select(
        *QUESTION_KEY, "n_rows", "n_entities", "total", status.alias("status")
    )


def find_duplicate_readings(df: DataFrame) -> DataFrame:
    """Find candidates entered more than once in the same scenario of a wave."""
    key_stats = (
        filter_not_null(df, *READING_KEY)
        .groupBy(*READING_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            _has_multiple_values("score").alias("conflicting"),
        )
    )
    return key_stats.filter(F.col("n_rows") > 1)


def _fingerprint_waves(df: DataFrame) -> DataFrame:
    """Compute an order-independent 128-bit fingerprint of each wave's distinct content rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [
        expr for name in _WAVE_CONTENT_COLUMNS for expr in (F.isnull(name), F.col(name))
    ]
    hash_cols = ("left_half", "right_half")
    row_hashes = (
        filter_not_null(df, "wave_id")
        .groupBy(
            *WAVE_KEY,
            *(F.xxhash64(F.lit(name), *hash_inputs).alias(name) for name in hash_cols),
        )
        .agg(F.min("row_id").alias("row_id"))
    )
    return row_hashes.groupBy(*WAVE_KEY).agg(
        F.min("row_id").alias("row_id"),
        F.count("*").alias("n_values"),
        F.struct(*map(F.bit_xor, hash_cols)).alias("fingerprint"),
    )


def republished_waves(df: DataFrame) -> DataFrame:
    """Find waves with the same content as an earlier one, along with the original's id.

    Waves are joined on a content fingerprint and each duplicate is matched only to the original,
    which avoids collecting a large wave's rows or comparing many duplicates pairwise.
    """
    waves = materialize(_fingerprint_waves(df))
    content_key = [*CONTEST_KEY, "n_values", "fingerprint"]
    originals = (
        waves.groupBy(*content_key)
        .agg(
            F.min_by("wave_id", "row_id").alias("original_wave_id"),
            F.count("*").alias("n_waves"),
        )
        .filter(F.col("n_waves") > 1)
    )
    return (
        salted_join(waves, originals, content_key)
        .filter(F.col("wave_id") != F.col("original_wave_id"))
        .select(*WAVE_KEY, "original_wave_id", "n_values")
    )


def find_unlogged_waves(observations: DataFrame, changes: DataFrame) -> DataFrame:
    """Find waves whose id does not appear as a whole token in their contest's change log.

    Uses a union and a single aggregation, because Spark would push an anti-join below the
    aggregation and shuffle every observation.
    """
    wave_rows = filter_not_null(observations, "wave_id").select(
        *WAVE_KEY, "row_id", "published_on"
    )
    log_tokens = changes.select(
        *CONTEST_KEY, F.explode(extract_id_tokens("description")).alias("wave_id")
    )
    return (
        wave_rows.unionByName(log_tokens, allowMissingColumns=True)
        .groupBy(*WAVE_KEY)
        .agg(
            F.count("row_id").alias("n_rows"),
            F.min("row_id").alias("first_row_id"),
            F.min("published_on").alias("published_on"),
            F.count_if(F.isnull("row_id")).alias("n_mentions"),
        )
        .filter(F.col("n_mentions") == 0)
        .drop("n_mentions")
    )


def late_waves(observations: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Find waves whose fieldwork ended over ``max_lag_days`` before that of a previously entered wave."""
    waves = (
        filter_not_null(observations, "wave_id")
        .groupBy(*WAVE_KEY)
        .agg(
            F.min("row_id").alias("first_row_id"), F.max("field_end").alias("field_end")
        )
    )
    dated_waves = materialize(filter_not_null(waves, "field_end"))
    return (
        with_preceding_max(
            dated_waves, "newest_before", "field_end", CONTEST_KEY, ["first_row_id"]
        )
        .withColumn(
            "days_behind", F.datediff("newest_before", "field_end").cast("long")
        )
        .filter(F.col("days_behind") > max_lag_days)
    )
