"""Ingestion plans: load inbox files, prepare readings and apply the correction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators import inbox, prepare, revisions
from hustings.plans import inputs
from hustings.publishing import corrections, loading, refresh
from hustings.sources.folders import resolve_output_folder
from hustings.sources.tables import (
    read_aliases,
    read_inbox,
    read_table,
    write_table,
    write_tables,
)


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all reports and exports from each contest's latest files and return poll averages.

    This is the entry point for scheduled runs. It writes the folders ``tables``, ``first_round``,
    ``runoff``, ``labels``, ``programmes``, ``context`` and ``exports``, and can be restarted at any
    point.
    """
    folder = resolve_output_folder(spark, output_dir, "full_refresh")
    files = read_inbox(spark, data_dir)
    return refresh.refresh_all_outputs(files, read_aliases(spark, data_dir), folder)


def load_all_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each inbox file once into the typed table for its kind and return the audit table.

    Keeps all versions. Appends to ``observations``, ``duels``, ``measures``, ``indicators``,
    ``changes``, ``quarantine`` (over-long records) and ``audit``.
    """
    folder = resolve_output_folder(spark, output_dir, "load_all_files")
    loading.archive_files(read_inbox(spark, data_dir), folder)
    return loading.read_audit(spark, folder)


def replace_current_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest file per contest and kind, and return the current and prior versions.

    Maintains one versioned table per kind, plus ``quarantine`` and ``audit``. A header-only file
    counts as a version and clears its contest's rows.
    """
    folder = resolve_output_folder(spark, output_dir, "replace_current_files")
    loading.publish_files(read_inbox(spark, data_dir), folder)
    return inbox.summarize_versions(loading.read_audit(spark, folder))


def _write_with_quarantine(
    accepted_df: DataFrame, files: DataFrame, kind: str, folder: str
) -> DataFrame:
    rejected_df = inbox.get_rejected_records(
        inbox.inspect_files(files.filter(F.col("kind") == kind))
    )
    return write_tables({kind: accepted_df, f"{kind}_quarantine": rejected_df}, folder)[
        kind
    ]


def ingest_observation_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all first-round inbox files into typed, weighted readings with normalized names.

    Writes ``observations`` and ``observations_quarantine``.
    """
    folder = resolve_output_folder(spark, output_dir, "ingest_observation_files")
    files = read_inbox(spark, data_dir)
    weighted_df = prepare.sample_weight(
        inbox.parse_accepted_records(files, "observations")
    )
    normalized_df = prepare.normalize_labels(weighted_df, read_aliases(spark, data_dir))
    return _write_with_quarantine(normalized_df, files, "observations", folder)


def ingest_duel_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all run-off inbox files into typed duel rows.

    Writes ``duels`` and ``duels_quarantine``.
    """
    folder = resolve_output_folder(spark, output_dir, "ingest_duel_files")
    files = read_inbox(spark, data_dir)
    return _write_with_quarantine(
        inbox.parse_accepted_records(files, "duels"), files, "duels", folder
    )


def ingest_measure_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all programme inbox files, including multi-line text fields, into typed measures.

    Writes ``measures`` and ``measures_quarantine``.
    """
    folder = resolve_output_folder(spark, output_dir, "ingest_measure_files")
    files = read_inbox(spark, data_dir)
    return _write_with_quarantine(
        inbox.parse_accepted_records(files, "measures"), files, "measures", folder
    )


def read_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each programme and indicator file."""
    files = read_inbox(spark, data_dir)
    return inbox.infer_column_types(
        files.filter(F.col("kind").isin("measures", "indicators"))
    )


def file_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive versions of each poll file to find added, removed and rescored readings."""
    return inbox.diff_versions(read_inbox(spark, data_dir))


def prepare_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all first-round rows with parsed numbers, sample weights and normalized names.

    Writes ``prepared_observations``, so that operators can run without parsing the text again.
    """
    folder = resolve_output_folder(spark, output_dir, "prepare_observations")
    return write_table(
        inputs.load_prepared_observations(spark, data_dir),
        folder,
        "prepared_observations",
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text and parsed numeric value of each score and sample size."""
    raw_text_columns = {
        f"{name}_text": F.col(name) for name in ("score", "sample_size")
    }
    observations = read_table(spark, data_dir, "observations").withColumns(
        raw_text_columns
    )
    numeric_df = prepare.coerce_numeric(observations, ["score", "sample_size"])
    return numeric_df.select(
        "row_id", "score_text", "score", "sample_size_text", "sample_size"
    )


def sample_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each first-round row's weight from its sample size."""
    weighted_df = prepare.sample_weight(
        inputs.load_numeric_observations(spark, data_dir)
    )
    return weighted_df.select("row_id", "contest_id", "sample_size", "weight")


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized candidate name for each first-round row."""
    observations = read_table(spark, data_dir, "observations")
    normalized_df = prepare.normalize_labels(
        observations, read_aliases(spark, data_dir)
    )
    return normalized_df.select("row_id", "contest_id", "entity", "entity_norm")


def upsert_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes of readings into a stored first-round table.

    Maintains and returns the versioned table ``merged_observations``. Updates that do not identify
    a reading go to ``quarantined_updates``. A rerun also picks up changes to ``observations``.
    """
    return corrections.merge_updates(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "observation_updates"),
        resolve_output_folder(spark, output_dir, "upsert_observations"),
    )


def refresh_averages_after_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh stored averages from the correction feed and return the values before and after.

    Maintains the versioned tables ``entered_averages`` and ``corrected_averages`` incrementally,
    recomputing only the contests affected by new updates or new observations.
    """
    return corrections.refresh_averages(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "observation_updates"),
        read_aliases(spark, data_dir),
        resolve_output_folder(spark, output_dir, "refresh_averages_after_updates"),
    )


def reading_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each corrected reading with its validity interval.

    Writes ``revision_history``, the audit trail of what was published when.
    """
    history = revisions.revision_history(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "observation_updates"),
    )
    folder = resolve_output_folder(spark, output_dir, "reading_revision_history")
    return write_table(history, folder, "revision_history")
