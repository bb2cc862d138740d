"""Lenient parsers for manually entered text. Invalid values become null instead of raising.

Each parser takes a column name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from hustings.functions import quote_identifier

# Spark's casts also accept "NaN", "12d", "0x1p3" and "2024-1", so validate the format first.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"

# Fast path: nearly all numbers have this format, which is cheaper to check and cannot overflow.
_PLAIN_DECIMAL_PATTERN = r"\A[0-9.]{1,99}+\z"


def finite_or_null(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    cast_sql = f"double({quote_identifier(name)})"
    return F.expr(f"CASE WHEN abs({cast_sql}) < double('inf') THEN {cast_sql} END")


def _cast_if_matches(name: str, pattern: str, type_name: str) -> Column:
    col_sql = quote_identifier(name)
    return F.expr(
        f"CASE WHEN {col_sql} RLIKE r'{pattern}' THEN try_cast({col_sql} AS {type_name}) END"
    )


def parse_decimal(name: str) -> Column:
    """Parse a decimal string as a finite double, allowing a sign, exponent and space padding."""
    col_sql = quote_identifier(name)
    cast_sql = f"try_cast({col_sql} AS DOUBLE)"
    return F.expr(
        f"""CASE WHEN {col_sql} RLIKE r'{_PLAIN_DECIMAL_PATTERN}' THEN {cast_sql}
                 WHEN {col_sql} RLIKE r'{_DECIMAL_PATTERN}' AND abs({cast_sql}) < double('inf') THEN {cast_sql}
            END"""
    )


def parse_integer(name: str) -> Column:
    """Parse a 64-bit integer, allowing a sign and space padding."""
    return _cast_if_matches(name, _INTEGER_PATTERN, "BIGINT")


def parse_truncated(name: str) -> Column:
    """Parse a decimal and truncate toward zero ("740.0" gives 740); null on 64-bit overflow."""
    parsed = parse_decimal(name)
    exact_long = F.expr(
        f"try_cast(try_cast({quote_identifier(name)} AS DECIMAL(38, 18)) AS BIGINT)"
    )
    fits_double = F.abs(parsed) < 2.0**53
    fits_long = F.abs(parsed) <= 2.0**63
    return F.when(fits_double, parsed.try_cast("long")).when(fits_long, exact_long)


def parse_day(name: str) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _cast_if_matches(name, _ISO_DATE_PATTERN, "DATE")


def parse_boolean(name: str) -> Column:
    """Parse "true" or "false", ignoring case."""
    return _cast_if_matches(name, _BOOLEAN_PATTERN, "BOOLEAN")


_PARSERS = {
    DoubleType(): parse_decimal,
    LongType(): parse_truncated,
    DateType(): parse_day,
    BooleanType(): parse_boolean,
}


def parse_fields(schema: StructType) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that parses strings into the non-string ``schema`` fields.

    Types without a dedicated parser fall back to ``try_cast``.
    """
    return {
        field.name: (
            _PARSERS[field.dataType](field.name)
            if field.dataType in _PARSERS
            else F.col(quote_identifier(field.name)).try_cast(field.dataType)
        )
        for field in schema
        if field.dataType != StringType()
    }
