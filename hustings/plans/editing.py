"""Jobs for editors: data quality checks, alias suggestions and change log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hustings.models import spellings
from hustings.operators import (
    citations,
    context,
    formatting,
    prepare,
    quality,
    references,
    screening,
)
from hustings.plans import inputs
from hustings.sources import csv_io
from hustings.sources.folders import resolve_output_folder, staging
from hustings.sources.tables import read_aliases, read_table, write_table


def validate_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate first-round observations and save the violations with their raw values for review.

    Writes the ``review`` table and returns one row per observation and violated ``rule``.
    """
    violations_df = quality.find_invalid_observations(
        read_table(spark, data_dir, "observations")
    )
    output_path = resolve_output_folder(spark, output_dir, "validate_observations")
    return write_table(violations_df, output_path, "review").select(
        "row_id", "rule", "contest_id"
    )


def scenario_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each published scenario is complete and sums to 100."""
    return quality.check_scenario_totals(
        inputs.load_numeric_observations(spark, data_dir)
    )


def duel_pair_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run-off question has two sides that sum to 100 and share the same base."""
    return quality.check_duel_pairs(inputs.load_duel_rows(spark, data_dir))


def repeated_reading_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate candidates within a wave's scenario, which would be double-counted."""
    observations_df = inputs.load_numeric_observations(spark, data_dir)
    return quality.find_duplicate_readings(
        prepare.resolve_aliases(observations_df, read_aliases(spark, data_dir))
    )


def republished_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find waves duplicated under another ID, e.g. when two sponsors publish the same fieldwork."""
    return quality.republished_waves(inputs.load_numeric_observations(spark, data_dir))


def unlogged_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find waves that are not referenced by any change log entry."""
    change_log_df = read_table(spark, data_dir, "change_log")
    return quality.find_unlogged_waves(
        read_table(spark, data_dir, "observations"), change_log_df
    )


def late_waves(
    spark: SparkSession, data_dir: str, tolerated_days: int = 30
) -> DataFrame:
    """Find waves entered long after newer fieldwork, which change already published trend points."""
    return quality.late_waves(
        read_table(spark, data_dir, "observations"), tolerated_days
    )


def rogue_waves(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """Rank each contest's waves by their deviation from other waves in the same period.

    A ``misfit`` near 1 is consistent with sampling error alone. That error is defined only for scores
    from 0 to 100, so only those are compared, and only with peers that are neither all 0 nor all 100.
    """
    return screening.compute_wave_misfits(inputs.load_readings(spark, data_dir), days)


def citation_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index of each contest's cited documents, the records citing them and uncited records."""
    tables = {
        "observations": "observations",
        "duels": "duels",
        "measures": "policy_measures",
        "indicators": "macro_indicators",
    }
    return citations.citation_register(
        {name: read_table(spark, data_dir, table) for name, table in tables.items()}
    )


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names in duels, programmes and saved views that have no match in their contest.

    These names are silently dropped by every report that joins the tables. Returns one row per
    contest, ``link`` and ``value``, with the count and minimum ID of the referencing rows.
    """
    table_names = ("observations", "duels", "policy_measures", "view_settings")
    tables = [read_table(spark, data_dir, name) for name in table_names]
    return references.unmatched_references(*tables, read_aliases(spark, data_dir))


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster candidate name variants across polls, duels and programmes to suggest aliases.

    A misspelt name splits a candidate's average in two. Returns one row per contest and label, with
    its cluster's ``canonical`` label and ``cluster_size``.
    """
    table_names = ("observations", "duels", "policy_measures")
    tables = [read_table(spark, data_dir, name) for name in table_names]
    return spellings.label_clusters(tables, read_aliases(spark, data_dir))


def change_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contest's change log, newest first, with dates formatted as day/month/year."""
    return context.format_change_log(read_table(spark, data_dir, "change_log"))


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change log entry's date with its day/month/year label."""
    change_log_df = read_table(spark, data_dir, "change_log").select(
        "row_id", "contest_id", "changed_on"
    )
    return formatting.format_dates(change_log_df, "changed_on")


def export_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "change_log",
) -> DataFrame:
    """Export a stored table as CSV for spreadsheets and return the rows read back from the files."""
    df = read_table(spark, data_dir, table)
    output_path = resolve_output_folder(spark, output_dir, "export_csv")
    export_name = f"{table}_csv"
    with staging(spark, output_path, [export_name]) as staging_dir:
        csv_io.export_csv(df, f"{staging_dir}/{export_name}")
    return csv_io.read_csv_typed(spark, f"{output_path}/{export_name}", df.schema)
