"""Prepare raw rows for analysis: parse numbers, add weights and normalize candidate labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hustings.functions import quote_identifier
from hustings.functions.parsing import finite_or_null, parse_decimal

Aliases = DataFrame | Mapping[str, str]

# Missing or invalid sample sizes default to 1000 respondents; all sizes are clamped to at least 1.
DEFAULT_SAMPLE_SIZE = 1000
MIN_SAMPLE_SIZE = 1

AMOUNTS = ("amount_announced", "amount_low", "amount_high")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in columns)
        or "true"
    )


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Convert ``cols`` to doubles. Invalid or non-finite values become null; no rows are dropped."""
    is_string = {field.name: field.dataType == StringType() for field in df.schema}
    return df.withColumns(
        {
            name: parse_decimal(name) if is_string[name] else finite_or_null(name)
            for name in cols
        }
    )


def sample_size_or_default(
    default: float = DEFAULT_SAMPLE_SIZE, floor: float = MIN_SAMPLE_SIZE
) -> Column:
    """Return ``sample_size``, or ``default`` if it is null, clamped to at least ``floor``."""
    return F.greatest(F.coalesce("sample_size", F.lit(default)), F.lit(floor))


def sample_weight(
    df: DataFrame, default: float = DEFAULT_SAMPLE_SIZE, floor: float = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Add ``weight`` as the square root of ``sample_size``, so large polls do not dominate."""
    return df.withColumn("weight", F.sqrt(sample_size_or_default(default, floor)))


def normalize_labels(df: DataFrame, aliases: Aliases) -> DataFrame:
    """Add ``entity_norm`` by exact-match, non-recursive alias lookup, falling back to ``entity``.

    ``aliases`` is a mapping, or a table of unique ``label`` values and their ``entity_norm``.
    """
    if not isinstance(aliases, DataFrame):
        alias_map = F.create_map(
            *(F.lit(text) for pair in aliases.items() for text in pair)
        )
        alias = F.try_element_at(alias_map.cast("map<string, string>"), "entity")
        return df.withColumn("entity_norm", F.coalesce(alias, "entity"))
    lookup = aliases.selectExpr("label AS _label", "entity_norm AS _alias")
    return (
        df.join(lookup, F.expr("entity = _label"), "left")
        .withColumn("entity_norm", F.coalesce("_alias", "entity"))
        .drop("_label", "_alias")
    )


def _use_normalized_entity(df: DataFrame) -> DataFrame:
    return df.withColumn("entity", F.col("entity_norm")).drop("entity_norm")


def resolve_aliases(df: DataFrame, aliases: Aliases) -> DataFrame:
    """Replace ``entity`` with its normalized name, dropping rows where it is null."""
    return _use_normalized_entity(
        normalize_labels(filter_not_null(df, "entity"), aliases)
    )


def prepare_observations(observations: DataFrame, aliases: Aliases) -> DataFrame:
    """Parse first-round scores and sample sizes and add ``weight`` and ``entity_norm``, keeping all rows."""
    parsed = coerce_numeric(observations, ["score", "sample_size"])
    return normalize_labels(sample_weight(parsed), aliases)


def to_readings(prepared: DataFrame) -> DataFrame:
    """Return prepared rows with a non-null scenario, source and entity, using normalized entity names."""
    return _use_normalized_entity(
        filter_not_null(prepared, "scenario", "source", "entity")
    )


def prepare_duels(duels: DataFrame) -> DataFrame:
    """Convert run-off scores and undecided shares to finite doubles or null."""
    return coerce_numeric(duels, ["score", "undecided_pct"])


def prepare_measures(measures: DataFrame) -> DataFrame:
    """Convert policy measure amounts to finite doubles or null."""
    return coerce_numeric(measures, AMOUNTS)
