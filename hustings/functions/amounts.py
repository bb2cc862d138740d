"""Column expressions for cost ranges where either bound may be null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hustings.functions import quote_identifier


def midpoint(low_col: str = "amount_low", high_col: str = "amount_high") -> Column:
    """Return the midpoint of a range, its only non-null bound, or null if both are null."""
    low_col = quote_identifier(low_col)
    high_col = quote_identifier(high_col)
    return F.expr(f"coalesce({low_col} / 2 + {high_col} / 2, {low_col}, {high_col})")
