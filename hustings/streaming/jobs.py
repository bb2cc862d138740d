"""Streaming jobs that maintain live tables from a data folder.

Each job reads its input table as a file stream, processes all available data and returns the live
table. A rerun with the same ``output_dir`` processes only new part files. If ``every`` is set to a
trigger interval, such as "1 minute", the job keeps running instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hustings.functions.weights import drop_partial_sums
from hustings.keys import QUESTION_KEY, RACE_KEY, READING_KEY, SERIES_KEY
from hustings.operators import prepare
from hustings.publishing.loading import current_table
from hustings.publishing.versioned import VersionedTable
from hustings.sources.folders import resolve_output_folder
from hustings.sources.tables import read_aliases, stream_table
from hustings.streaming import live
from hustings.streaming.sinks import start, await_queries


def _stream_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    observations = stream_table(spark, data_dir, "observations")
    prepared = prepare.prepare_observations(observations, read_aliases(spark, data_dir))
    return prepare.to_readings(prepared)


def _run_stream_to_table(
    stream: DataFrame,
    build_writer: Callable[[DataFrame, VersionedTable], DataStreamWriter],
    key: Sequence[str],
    folder: str,
    every: str | None,
) -> DataFrame:
    """Stream into a table named after ``build_writer`` and return it when the query terminates."""
    table = VersionedTable(
        stream.sparkSession, f"{folder}/{build_writer.__name__}", key
    )
    await_queries(
        start(
            build_writer(stream, table),
            f"{folder}/progress/{build_writer.__name__}",
            every,
        )
    )
    return table.read()


def stream_ingest_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest poll files as they arrive, publishing the latest version for each contest."""
    folder = resolve_output_folder(spark, output_dir, "stream_ingest_files")
    writer = live.build_current_files_writer(
        stream_table(spark, data_dir, "csv_files"), folder
    )
    await_queries(start(writer, f"{folder}/progress/current_files", every))
    record_columns = [
        "contest_id",
        "record_no",
        "file_id",
        "field_end",
        "source",
        "wave_id",
    ]
    reading_columns = ["scenario_id", "scenario", "entity", "score", "sample_size"]
    return (
        current_table(spark, folder, "observations")
        .read()
        .select(*record_columns, *reading_columns)
    )


def stream_weighted_average(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the weighted poll averages as readings arrive."""
    folder = resolve_output_folder(spark, output_dir, "stream_weighted_average")
    return drop_partial_sums(
        _run_stream_to_table(
            _stream_readings(spark, data_dir), live.averages, SERIES_KEY, folder, every
        )
    )


def stream_weekly_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the weekly trend points, revising past weeks when waves arrive late."""
    folder = resolve_output_folder(spark, output_dir, "stream_weekly_trend")
    key = [*SERIES_KEY, "week_start"]
    return drop_partial_sums(
        _run_stream_to_table(
            _stream_readings(spark, data_dir), live.weekly_points, key, folder, every
        )
    )


def stream_latest_leaders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each race's latest first and second place as new waves arrive."""
    folder = resolve_output_folder(spark, output_dir, "stream_latest_leaders")
    observations = prepare.coerce_numeric(
        stream_table(spark, data_dir, "observations"), ["score"]
    )
    valid_rows = prepare.filter_not_null(observations, "scenario", "source")
    return _run_stream_to_table(valid_rows, live.leaders, RACE_KEY, folder, every)


def stream_duel_margins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Pair the sides of each run-off question as they arrive, keeping incomplete pairs."""
    folder = resolve_output_folder(spark, output_dir, "stream_duel_margins")
    duel_rows = prepare.prepare_duels(stream_table(spark, data_dir, "duels"))
    paired = _run_stream_to_table(
        duel_rows, live.duel_margins, QUESTION_KEY, folder, every
    )
    return paired.drop("row_id_a", "row_id_b")


def stream_apply_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Consume the correction feed and maintain the latest state of each updated reading."""
    folder = resolve_output_folder(spark, output_dir, "stream_apply_updates")
    updates = stream_table(spark, data_dir, "observation_updates")
    table = VersionedTable(spark, f"{folder}/reading_states", READING_KEY)
    quarantine_writer = live.build_quarantine_writer(updates, f"{folder}/quarantine")
    await_queries(
        start(
            live.build_reading_state_writer(updates, table),
            f"{folder}/progress/reading_states",
            every,
        ),
        start(quarantine_writer, f"{folder}/progress/quarantine", every),
    )
    return table.read()
