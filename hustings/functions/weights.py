"""Weighted means, computed directly or from mergeable partial sums.

A poll average is null if any of its scores is null, because skipping that score would silently
change which polls the average covers. Jobs that want to skip such readings must filter them first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from hustings.functions import quote_identifier

# Mergeable partial aggregates of a weighted mean. Rows with a null weight are ignored.
PARTIAL_SUMS = {
    "weighted_sum": "sum(score * weight)",
    "total_weight": "sum(weight)",
    "n_unscored": "count(weight) - count(score)",
    "n_rows": "count(weight)",
}

_COMPARISON_DECIMALS = 9


def weighted_mean(value_col: str = "score", weight_col: str = "weight") -> Column:
    """Aggregate rows with a non-null weight to their weighted mean; null if any has no value."""
    value_col = quote_identifier(value_col)
    weight_col = quote_identifier(weight_col)
    mean_sql = f"sum({value_col} * {weight_col}) / sum({weight_col})"
    return F.expr(
        f"CASE WHEN count({value_col}) = count({weight_col}) THEN {mean_sql} END"
    )


def weighted_sums() -> list[Column]:
    """Return aggregate expressions that compute a group's ``PARTIAL_SUMS``."""
    return [F.expr(f"{agg_sql} AS {name}") for name, agg_sql in PARTIAL_SUMS.items()]


def merge_partial_sums(window: WindowSpec | None = None) -> list[Column]:
    """Return aggregate or window expressions that merge existing ``PARTIAL_SUMS`` columns."""
    if window is None:
        return [F.expr(f"sum({name}) AS {name}") for name in PARTIAL_SUMS]
    return [F.sum(name).over(window).alias(name) for name in PARTIAL_SUMS]


def mean_from_partial_sums() -> Column:
    """Compute the weighted mean from a row's ``PARTIAL_SUMS`` columns."""
    return F.expr(
        "CASE WHEN n_unscored = 0 THEN try_divide(weighted_sum, total_weight) END"
    )


def drop_partial_sums(df: DataFrame) -> DataFrame:
    """Drop the ``PARTIAL_SUMS`` columns used only for merging (all except ``n_rows``)."""
    return df.drop(*(name for name in PARTIAL_SUMS if name != "n_rows"))


def round_for_comparison(value: Column | str) -> Column:
    """Round before comparing to remove floating-point noise caused by summation order."""
    return F.round(value, _COMPARISON_DECIMALS)
