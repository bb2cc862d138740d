"""Import CSV files from storage into the input tables of a data folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.operators.skew import with_position
from hustings.sources import folders
from hustings.sources.csv_io import read_csv_typed
from hustings.sources.schemas import FRENCH_HEADERS, TABLE_SCHEMAS
from hustings.sources.tables import read_table

CONTEST_TABLES = (
    "observations",
    "duels",
    "policy_measures",
    "macro_indicators",
    "change_log",
)


def import_contest(
    spark: SparkSession,
    path: str,
    data_dir: str,
    table: str,
    contest_id: int,
    headers: Mapping[str, str] = FRENCH_HEADERS,
) -> None:
    """Append one contest's CSV to an input table, continuing from the highest ``row_id``.

    Raises ValueError if the contest is already in the table, to avoid duplicates. Records with
    more fields than their header go to ``<data_dir>/quarantine/<table>/contest_id=<contest_id>``.
    """
    if table not in CONTEST_TABLES:
        raise ValueError(
            f"unknown table {table!r}; choose from {', '.join(CONTEST_TABLES)}"
        )
    target_path = f"{data_dir}/{table}.parquet"
    max_row_id = None
    if folders.exists(spark, target_path):
        existing = read_table(spark, data_dir, table)
        has_contest = F.bool_or(F.col("contest_id") == contest_id)
        max_row_id, already_imported = existing.agg(
            F.max("row_id"), has_contest
        ).first()
        if already_imported:
            raise ValueError(f"{target_path} already holds contest {contest_id}")

    generated_cols = ("row_id", "contest_id")
    csv_fields = [
        field for field in TABLE_SCHEMAS[table] if field.name not in generated_cols
    ]
    quarantine_path = f"{data_dir}/quarantine/{table}/contest_id={contest_id}"
    with folders.scratch(spark) as landing_dir:
        df = read_csv_typed(
            spark, path, StructType(csv_fields), headers, quarantine_path, landing_dir
        )
        with_position(df, (), ["row_id"]).select(
            (F.col("position") + (max_row_id or 0)).alias("row_id"),
            F.lit(contest_id).cast("long").alias("contest_id"),
            *(field.name for field in csv_fields),
        ).write.parquet(target_path, mode="append")


def import_aliases(spark: SparkSession, path: str, data_dir: str) -> None:
    """Create the alias lookup table from a CSV with the columns ``label`` and ``entity_norm``."""
    df = read_csv_typed(spark, path, TABLE_SCHEMAS["entity_aliases"])
    aliases = df.drop("row_id").dropna().distinct()
    ambiguous = aliases.groupBy("label").count().filter("count > 1").first()
    if ambiguous:
        raise ValueError(f"the label {ambiguous.label!r} has several replacements")
    aliases.write.parquet(f"{data_dir}/entity_aliases.parquet")
