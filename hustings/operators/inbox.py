"""Audit incoming CSV files, parse them into typed rows and diff consecutive versions.

Each file is a full snapshot of one kind of data for one contest. A higher ``file_id`` is newer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.functions.inference import infer_type, nan_string_to_null
from hustings.keys import CONTEST_KEY
from hustings.operators.ordering import top_rows
from hustings.operators.prepare import filter_not_null
from hustings.operators.skew import with_preceding_max
from hustings.sources import csv_text
from hustings.sources.folders import materialize
from hustings.sources.schemas import FILE_SCHEMAS

AUDIT_COLUMNS = ("file_id", "contest_id", "kind", "status", "n_loaded", "n_rejected")

_DATASET_KEY = ("contest_id", "kind")


def _is_valid_version() -> Column:
    """Return whether an audited file is of a known kind and has a header."""
    return F.col("status").isin("ok", "incomplete")


def inspect_files(files: DataFrame) -> DataFrame:
    """Validate each file and return its ``AUDIT_COLUMNS`` and ``rejected`` records."""
    kind = F.col("kind")
    is_known_kind = kind.isin(*FILE_SCHEMAS)
    content = F.when(is_known_kind, F.col("content")).alias("content")
    inspected = csv_text.inspect(files.select("file_id", *_DATASET_KEY, content))
    expected_cols = F.coalesce(
        *(
            F.when(kind == name, F.lit(schema.names))
            for name, schema in FILE_SCHEMAS.items()
        )
    )
    status = (
        F.when(~is_known_kind, "unknown_kind")
        .when(F.col("header").isNull(), "empty")
        .when(F.array_size(F.array_except(expected_cols, "header")) > 0, "incomplete")
        .otherwise("ok")
    )
    n_rejected = F.array_size("rejected").cast("long")
    return inspected.withColumns(
        {
            "status": status,
            "n_loaded": F.col("n_records") - n_rejected,
            "n_rejected": n_rejected,
        }
    ).select(*AUDIT_COLUMNS, "rejected")


def get_rejected_records(inspected: DataFrame) -> DataFrame:
    """Return one row per rejected record, with its file, record number and raw text."""
    return filter_not_null(
        inspected.select("file_id", *_DATASET_KEY, F.inline_outer("rejected")),
        "record_no",
    )


def parse_accepted_records(files: DataFrame, kind: str) -> DataFrame:
    """Parse the accepted records from files of the given kind using its declared schema."""
    schema = FILE_SCHEMAS[kind]
    matching_files = files.filter(F.col("kind") == kind).select(
        "file_id", *CONTEST_KEY, "content"
    )
    records = csv_text.typed_records(matching_files, schema)
    return records.select("file_id", "record_no", *CONTEST_KEY, *schema.names)


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the data type of each column in each file, ignoring any declared schema."""
    return (
        csv_text.cells(files.select("file_id", "content"))
        .withColumn("value", nan_string_to_null("value"))
        .groupBy("file_id", "column_no", "column_name")
        .agg(infer_type("value").alias("data_type"), F.count("value").alias("n_values"))
    )


def get_latest_files(audit: DataFrame) -> DataFrame:
    """Return the ``file_id`` of the latest valid version for each contest and kind."""
    return (
        audit.filter(_is_valid_version())
        .groupBy(*_DATASET_KEY)
        .agg(F.max("file_id").alias("file_id"))
    )


def summarize_versions(audit: DataFrame) -> DataFrame:
    """Return the version count and the latest two versions' row counts per contest and kind."""
    versions = audit.filter(_is_valid_version())
    counts = versions.groupBy(*_DATASET_KEY).agg(
        F.max("file_id").alias("file_id"),
        F.count("*").alias("n_versions"),
        F.max_by("n_loaded", "file_id").alias("n_rows"),
    )
    previous = (
        top_rows(versions, 2, _DATASET_KEY, [F.desc("file_id")])
        .filter(F.col("position") == 2)
        .select(*_DATASET_KEY, "file_id", "n_loaded")
        .withColumnsRenamed(
            {"file_id": "previous_file_id", "n_loaded": "previous_rows"}
        )
    )
    return counts.join(previous, list(_DATASET_KEY), "left")


def diff_versions(files: DataFrame) -> DataFrame:
    """Return the readings added, removed or rescored between consecutive first-round files.

    Each file is parsed once and its records are reused in the comparisons with both the previous
    and the next version. Files that are not part of any comparison are not parsed.
    """
    poll_files = files.filter(F.col("kind") == "observations")
    versions = materialize(
        poll_files.filter(csv_text.has_header()).select(*CONTEST_KEY, "file_id")
    )
    version_pairs = with_preceding_max(
        versions, "previous_file_id", "file_id", CONTEST_KEY, ["file_id"]
    )
    file_id_cols = ["file_id", "previous_file_id"]
    # Each file appears in at most two comparisons, so collect_list is bounded.
    file_comparisons = (
        filter_not_null(version_pairs, "previous_file_id")
        .select(
            F.explode(F.array(*file_id_cols)).alias("read_from"),
            F.struct(*file_id_cols).alias("comparison"),
        )
        .groupBy("read_from")
        .agg(F.collect_list("comparison").alias("comparisons"))
    )
    file_contents = poll_files.select(
        F.col("file_id").alias("read_from"), *CONTEST_KEY, "content"
    )
    reading_key = ["scenario_id", "entity"]
    schema = StructType(
        [FILE_SCHEMAS["observations"][name] for name in (*reading_key, "score")]
    )
    records = csv_text.typed_records(
        file_contents.join(file_comparisons, "read_from"), schema
    )

    new_record_no, old_record_no = (
        F.when(F.col("read_from") == F.col(name), F.col("record_no"))
        for name in file_id_cols
    )
    old_score = F.min_by("score", old_record_no)
    new_score = F.min_by("score", new_record_no)
    change_type = (
        F.when(F.count(old_record_no) == 0, "added")
        .when(F.count(new_record_no) == 0, "removed")
        .when(~old_score.eqNullSafe(new_score), "rescored")
    )
    changes = (
        filter_not_null(records, *reading_key)
        .select("*", F.inline("comparisons"))
        .groupBy("file_id", *reading_key, *CONTEST_KEY, "previous_file_id")
        .agg(
            change_type.alias("change_type"),
            old_score.alias("old_score"),
            new_score.alias("new_score"),
        )
    )
    return filter_not_null(changes, "change_type")
