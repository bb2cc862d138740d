"""Sorting and ranking. Nulls sort last in both directions, and ties are always broken."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.weights import round_for_comparison

_DIRECTIONS = {"asc": F.asc_nulls_last, "desc": F.desc_nulls_last}


def sort_order(
    keys: Mapping[str, str], ties: Sequence[str] = ("row_id",)
) -> list[Column]:
    """Build sort expressions for ``keys`` (each "asc" or "desc"), followed by the tie-breakers."""
    order = [_DIRECTIONS[direction](name) for name, direction in keys.items()]
    return order + [F.asc_nulls_last(name) for name in ties]


def sort_by_keys(
    df: DataFrame, keys: Mapping[str, str], ties: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Sort by multiple columns in mixed directions. Range partitioning splits any hot key."""
    return df.orderBy(*sort_order(keys, ties))


def sort_by_value(
    df: DataFrame, col: str, descending: bool = False, ties: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Sort by a single column."""
    return sort_by_keys(df, {col: "desc" if descending else "asc"}, ties)


def published_score_order() -> list[Column]:
    """Return the sort order for published rows: score descending, then ``row_id``."""
    return sort_order({"score": "desc"})


def average_score_order() -> list[Column]:
    """Return the sort order for computed scores: rounded score descending, then candidate name."""
    return [round_for_comparison("score").desc_nulls_last(), F.asc("entity")]


def row_number_in_group(by: Sequence[str], order: Sequence[Column | str]) -> Column:
    """Return the row number within each group.

    Intended for data already aggregated to one row per label or day.
    """
    return F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long")


def top_rows(
    df: DataFrame, k: int, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``position``.

    For ``k`` up to 1000, Spark keeps only ``k`` rows per group in each task before the shuffle, so
    this is safe for groups of any size.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_k = df.withColumn("position", position).filter(F.col("position") <= k)
    return top_k.withColumn("position", F.col("position").cast("long"))


def first_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str] = ("row_id",)
) -> DataFrame:
    """Return the first row of each group with all its columns, ordered by ``row_id`` by default."""
    return top_rows(df, 1, by, order).drop("position")
