"""Filter rows and list the available filter values.

A filter of ``None`` matches every non-null value, and an empty list matches nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.keys import CONTEST_KEY
from hustings.operators.ordering import row_number_in_group
from hustings.operators.prepare import filter_not_null
from hustings.operators.skew import lookup_join

HISTORY_COLUMNS = (
    "entity",
    "field_end",
    "score",
    "source",
    "weight",
    "sponsor",
    "coverage",
)


def _is_in(col: str, values: Sequence[str] | None) -> Column:
    if values is None:
        return F.col(col).isNotNull()
    return F.col(col).isin([values] if isinstance(values, str) else list(values))


def filter_scenario(
    df: DataFrame, scenario: str, sources: Sequence[str] | None = None
) -> DataFrame:
    """Keep rows for the given scenario and sources."""
    return df.filter((F.col("scenario") == scenario) & _is_in("source", sources))


def filter_members(
    df: DataFrame, col: str, members: DataFrame | Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Keep rows whose ``col`` is in ``members``: a list, or a table of allowed values per ``by`` group."""
    if not isinstance(members, DataFrame):
        return df.filter(_is_in(col, members))
    join_key = [*by, col]
    spread_by = ["row_id"] if "row_id" in df.columns else df.columns
    return lookup_join(
        df, members.select(*join_key), join_key, "left_semi", spread_by
    ).select(*df.columns)


def filter_facets(
    df: DataFrame, selections: Mapping[str, Sequence[str] | None]
) -> DataFrame:
    """Keep rows that match the filter on every column in ``selections``; other columns are not filtered."""
    for col, values in selections.items():
        df = df.filter(_is_in(col, values))
    return df


def entity_history(
    readings: DataFrame, entity: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one candidate's individual readings for comparison across sources."""
    return readings.filter(F.col("entity") == entity).select(*by, *HISTORY_COLUMNS)


def distinct_sorted(
    df: DataFrame, col: str, by: Sequence[str] = CONTEST_KEY
) -> DataFrame:
    """Return each group's distinct non-null values, with their ``position`` in code-point order."""
    values = filter_not_null(df, col).select(*by, col).distinct()
    return values.withColumn("position", row_number_in_group(by, [col]))


def distinct_first_seen(
    df: DataFrame, col: str, by: Sequence[str] = CONTEST_KEY
) -> DataFrame:
    """Return each group's distinct values, including null, with their ``position`` by first appearance."""
    values = df.groupBy(*by, col).agg(F.min("row_id").alias("first_row_id"))
    return values.select(
        *by,
        row_number_in_group(by, ["first_row_id"]).alias("position"),
        col,
        "first_row_id",
    )
