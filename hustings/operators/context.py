"""Formatting for report context: macroeconomic indicators and the editorial change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.keys import CONTEST_KEY
from hustings.operators.formatting import format_dates, format_values
from hustings.operators.ordering import sort_order
from hustings.operators.skew import with_position


def format_macro_indicators(indicators: DataFrame) -> DataFrame:
    """Number each contest's indicators by ``row_id`` and add unrounded value labels with units."""
    numbered = with_position(indicators, CONTEST_KEY, ["row_id"])
    labelled = format_values(
        numbered, "value", decimals=None, unit=F.col("unit"), name="label"
    )
    indicator_cols = ["indicator", "value", "unit", "label", "source", "source_url"]
    return labelled.select("row_id", *CONTEST_KEY, "position", *indicator_cols)


def format_change_log(changes: DataFrame) -> DataFrame:
    """Number each contest's log entries, newest first, and add day/month/year date labels."""
    numbered = with_position(changes, CONTEST_KEY, sort_order({"changed_on": "desc"}))
    labelled = format_dates(numbered, "changed_on", name="date_label")
    return labelled.select(
        "row_id", *CONTEST_KEY, "position", "date_label", "kind", "description"
    )
