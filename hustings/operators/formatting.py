"""Add display label columns to DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from hustings.functions.labels import (
    DATE_PATTERN,
    format_date_label,
    format_value_label,
)


def format_dates(
    df: DataFrame, col: str, pattern: str = DATE_PATTERN, name: str | None = None
) -> DataFrame:
    """Add a formatted date column (default ``<col>_label``), keeping the original for sorting."""
    return df.withColumn(name or f"{col}_label", format_date_label(col, pattern))


def format_values(
    df: DataFrame,
    col: str,
    decimals: int | None = 1,
    unit: Column | str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Add a column (default ``<col>_label``) with the formatted number and its unit."""
    return df.withColumn(
        name or f"{col}_label", format_value_label(col, decimals, unit)
    )
