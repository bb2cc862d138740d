"""Display labels for dates and numbers."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = "dd/MM/yyyy"

# Doubles at or above this limit are integers, and Spark prints their trailing digits as zeros.
_EXACT_INTEGER_LIMIT = 2.0**53

# The largest double has 309 digits.
_DIGITS_PER_GROUP = 18
_N_DIGIT_GROUPS = 18


def format_date_label(date_col: Column | str, pattern: str = DATE_PATTERN) -> Column:
    """Format a date as a string, day first by default."""
    return F.date_format(date_col, pattern)


def _format_large_double(magnitude: Column) -> Column:
    """Format a large positive double exactly by doubling its leading bits across digit groups."""
    base = 10**_DIGITS_PER_GROUP
    exponent = F.greatest(F.floor(F.log2(magnitude)) - 55, F.lit(0))
    leading_bits = (magnitude / F.pow(2.0, exponent)).cast("long")

    def multiply_by_two(groups: Column, _: Column) -> Column:
        def double_with_carry(group: Column, index: Column) -> Column:
            return 2 * group % base + F.when(
                2 * F.get(groups, index + 1) >= base, 1
            ).otherwise(0)

        return F.transform(groups, double_with_carry)

    initial_groups = F.array_append(
        F.array_repeat(F.lit(0).cast("long"), _N_DIGIT_GROUPS - 1), leading_bits
    )
    groups = F.aggregate(
        F.array_repeat(F.lit(0), exponent.cast("int")), initial_groups, multiply_by_two
    )
    padded = F.transform(
        groups, lambda group: F.lpad(group.cast("string"), _DIGITS_PER_GROUP, "0")
    )
    return F.ltrim(F.array_join(padded, ""), F.lit("0"))


def format_value_label(
    name: str, decimals: int | None = 1, unit: Column | str | None = None
) -> Column:
    """Format a numeric column as a string with an optional unit suffix. Nulls stay null.

    The exact binary value is rounded half to even and printed without thousands separators.
    ``decimals=None`` disables rounding. ``unit`` is a string literal or a column.
    """
    value = F.col(name)
    if decimals is None:
        formatted = value.cast("string")
    else:
        pattern = "0." + "0" * decimals if decimals else "0"
        rounded = F.call_function("format_number", value, F.lit(pattern))
        sign = F.when(value < 0, "-")
        magnitude = F.abs(value.cast("double"))
        full_precision = F.concat_ws(
            "", sign, _format_large_double(magnitude), F.lit(pattern[1:])
        )
        is_large = (F.typeof(value) == "double") & magnitude.between(
            _EXACT_INTEGER_LIMIT, sys.float_info.max
        )
        formatted = F.when(is_large, full_precision).otherwise(rounded)
    if unit is None:
        return formatted
    return F.when(value.isNotNull(), F.concat_ws(" ", formatted, F.lit(unit)))
