"""Type inference for string columns, based on all of their values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hustings.functions import quote_identifier
from hustings.functions.parsing import parse_boolean, parse_decimal, parse_integer

# Parsers by type, in order of precedence. Dates are left as strings.
INFERABLE_TYPES = {
    "bigint": parse_integer,
    "double": parse_decimal,
    "boolean": parse_boolean,
}


def nan_string_to_null(name: str) -> Column:
    """Replace the string "NaN", which data tools write for missing values, with null."""
    return F.nullif(quote_identifier(name), F.lit("NaN"))


def infer_type(name: str) -> Column:
    """Aggregate to the name of the first type that parses every non-null value, or "string"."""
    n_values = F.count(quote_identifier(name))
    inferred_type = F.when(n_values == 0, "string")
    for type_name, parse in INFERABLE_TYPES.items():
        inferred_type = inferred_type.when(F.count(parse(name)) == n_values, type_name)
    return inferred_type.otherwise("string")
