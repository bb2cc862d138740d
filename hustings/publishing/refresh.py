"""End-to-end pipeline from each contest's latest delivered files to all reports and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.keys import SERIES_KEY
from hustings.operators.inbox import get_latest_files
from hustings.operators.measures import select_measures
from hustings.operators.prepare import Aliases, prepare_observations
from hustings.publishing import exports, loading, reports
from hustings.sources.tables import run_concurrently


def refresh_all_outputs(files: DataFrame, aliases: Aliases, folder: str) -> DataFrame:
    """Publish the latest files, rebuild all outputs from them, and return the poll averages.

    Files from committed loads are not parsed again. Every report is fully overwritten, so
    rerunning after an interruption produces the same outputs as an uninterrupted run.
    """
    spark = files.sparkSession
    tables_dir = f"{folder}/tables"
    loading.publish_files(files, tables_dir)

    def read_current(kind: str) -> DataFrame:
        # Each contest has one current file per kind, so record_no gives the entry order.
        df = loading.current_table(spark, tables_dir, kind).read()
        return df.withColumn("row_id", F.col("record_no"))

    prepared = prepare_observations(read_current("observations"), aliases)
    duel_rows = read_current("duels")
    selected_measures = select_measures(read_current("measures"))
    indicators = read_current("indicators")
    changes = read_current("changes")
    first_round, runoff, *_ = run_concurrently(
        spark,
        [
            lambda: reports.write_first_round(prepared, f"{folder}/first_round"),
            lambda: reports.write_runoff(duel_rows, f"{folder}/runoff"),
            lambda: reports.write_programmes(selected_measures, f"{folder}/programmes"),
            lambda: reports.write_context(indicators, changes, f"{folder}/context"),
            lambda: exports.OBSERVATIONS.write(prepared, f"{folder}/exports"),
            lambda: exports.DUELS.write(duel_rows, f"{folder}/exports"),
            lambda: exports.MEASURES.write(selected_measures, f"{folder}/exports"),
        ],
    )
    label_inputs = (
        first_round["averages"],
        first_round["top_two_chances"],
        runoff["summaries"],
    )
    reports.write_labels(*label_inputs, folder)
    source_files = get_latest_files(loading.read_audit(spark, tables_dir)).filter(
        F.col("kind") == "observations"
    )
    averages = first_round["averages"].join(source_files, "contest_id")
    return averages.select(*SERIES_KEY, "score", "n_readings", "file_id")
