"""Load the tables in a data directory and prepare them for the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hustings.operators import duels, prepare, selection
from hustings.sources.tables import read_aliases, read_table


def load_numeric_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw first-round rows and parse score and sample size as numbers."""
    observations = read_table(spark, data_dir, "observations")
    return prepare.coerce_numeric(observations, ["score", "sample_size"])


def load_race_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load first-round rows with a non-null scenario and source, keeping raw labels."""
    return prepare.filter_not_null(
        load_numeric_observations(spark, data_dir), "scenario", "source"
    )


def load_prepared_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all first-round rows with sample weights and normalized names."""
    observations = read_table(spark, data_dir, "observations")
    return prepare.prepare_observations(observations, read_aliases(spark, data_dir))


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load weighted rows that have a scenario, source and candidate, using normalized names."""
    return prepare.to_readings(load_prepared_observations(spark, data_dir))


def filter_scenario_and_sources(
    df: DataFrame, scenario: str | None, sources: Sequence[str] | None
) -> DataFrame:
    """Filter first-round rows by scenario and sources; None disables the corresponding filter."""
    return selection.filter_facets(df, {"scenario": scenario, "source": sources})


def load_duel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all run-off rows, keeping raw labels."""
    return prepare.prepare_duels(read_table(spark, data_dir, "duels"))


def load_normalized_duel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load run-off rows that have a candidate, using normalized names."""
    return prepare.resolve_aliases(
        load_duel_rows(spark, data_dir), read_aliases(spark, data_dir)
    )


def load_duel_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load run-off questions with exactly two scored candidates, using normalized names."""
    return duels.build_duel_questions(load_normalized_duel_rows(spark, data_dir))


def load_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all policy measures, keeping raw labels."""
    return prepare.prepare_measures(read_table(spark, data_dir, "policy_measures"))


def load_normalized_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load policy measures that have a candidate, using normalized names."""
    return prepare.resolve_aliases(
        load_measures(spark, data_dir), read_aliases(spark, data_dir)
    )


def load_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all macroeconomic indicators, coercing each value to a finite number or null."""
    return prepare.coerce_numeric(
        read_table(spark, data_dir, "macro_indicators"), ["value"]
    )
