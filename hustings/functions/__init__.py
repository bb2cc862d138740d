"""Column expressions: lenient parsing, weighted means, amount ranges, text and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def clamp(value: Column | str, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to ``[low, high]``. Not null-safe: nulls become ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
