"""Referential integrity checks between tables, scoped to each contest."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hustings.keys import CONTEST_KEY
from hustings.operators.prepare import Aliases, normalize_labels

# Maps each saved view link to its referencing column and the domain of valid values.
_VIEW_FOREIGN_KEYS = {
    "view_focus": ("focus_entity", "polled"),
    "view_scenario": ("scenario", "scenarios"),
    "view_source": ("sources", "sources"),
    "view_entity": ("entities", "proposing"),
    "view_category": ("categories", "categories"),
}


def _explode_values(
    df: DataFrame, columns: Mapping[str, str], label_col: str
) -> DataFrame:
    """Unpivot scalar or array columns to one row per input row, column and distinct non-null ``value``."""

    def to_distinct_array(name: str) -> Column:
        is_array = isinstance(df.schema[name].dataType, ArrayType)
        return (F.array_distinct(name) if is_array else F.array(name)).alias("listed")

    structs = [
        F.struct(F.lit(label).alias(label_col), to_distinct_array(name))
        for label, name in columns.items()
    ]
    exploded = df.select("*", F.inline(F.array(*structs))).withColumn(
        "value", F.explode("listed")
    )
    return exploded.filter(F.col("value").isNotNull())


def _add_match_name(
    df: DataFrame, aliases: Aliases, should_normalize: Column
) -> DataFrame:
    """Add the join key ``name`` from ``value``, resolving aliases where ``should_normalize`` is true."""
    normalized = normalize_labels(df.withColumn("entity", F.col("value")), aliases)
    match_name = F.when(should_normalize, F.col("entity_norm")).otherwise(
        F.col("value")
    )
    return normalized.withColumn("name", match_name)


def _collect_references(
    df: DataFrame, id_col: str, links: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return the row count, first id and referenced ``domain`` for each ``link`` and ``value``."""
    domain_map = F.create_map(
        *(F.lit(text) for link, (_, domain) in links.items() for text in (link, domain))
    )
    return (
        _explode_values(
            df, {link: column for link, (column, _) in links.items()}, "link"
        )
        .groupBy(*CONTEST_KEY, "link", "value")
        .agg(F.count("*").alias("n_rows"), F.min(id_col).alias("first_id"))
        .withColumn("domain", domain_map[F.col("link")])
    )


def unmatched_references(
    observations: DataFrame,
    duels: DataFrame,
    measures: DataFrame,
    views: DataFrame,
    aliases: Aliases,
) -> DataFrame:
    """Return each unmatched ``link`` and raw ``value``, with its ``n_rows`` and ``first_id``.

    Candidates in duels and measures must appear in the observations, with aliases resolved on both
    sides. A view's focus entity is already normalized; its other filters are compared as published.
    Every table is reduced to distinct names before joining, so large contests need no skew handling.
    """

    def get_domain_values(df: DataFrame, **columns: str) -> DataFrame:
        return (
            _explode_values(df, columns, "domain")
            .select(*CONTEST_KEY, "domain", "value")
            .distinct()
        )

    observed_values = get_domain_values(
        observations, polled="entity", scenarios="scenario", sources="source"
    )
    domain_values = observed_values.union(
        get_domain_values(measures, proposing="entity", categories="category")
    )
    references = (
        _collect_references(duels, "row_id", {"duel_entity": ("entity", "polled")})
        .union(
            _collect_references(
                measures, "row_id", {"measure_entity": ("entity", "polled")}
            )
        )
        .union(_collect_references(views, "setting_id", _VIEW_FOREIGN_KEYS))
    )
    valid_names = _add_match_name(domain_values, aliases, F.col("domain") == "polled")
    return (
        _add_match_name(references, aliases, ~F.col("link").isin(*_VIEW_FOREIGN_KEYS))
        .join(valid_names, [*CONTEST_KEY, "domain", "name"], "left_anti")
        .select(*CONTEST_KEY, "link", "value", "n_rows", "first_id")
    )
