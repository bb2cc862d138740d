"""Read Parquet input tables from a data folder and write job outputs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.sources import folders
from hustings.sources.schemas import TABLE_SCHEMAS

Result = TypeVar("Result")

_LOG = logging.getLogger(__name__)

_BROADCAST_LIMIT_BYTES = 4 * 1024 * 1024
_MIN_INBOX_BYTES_PER_TASK = 128 * 1024
_MAX_INBOX_BYTES_PER_TASK = 32 * 1024 * 1024
_CONCURRENT_JOBS = 8
_STORED_BYTES_PER_ROW = 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def estimate_row_count(spark: SparkSession, data_dir: str, name: str) -> int:
    """Estimate an input table's row count from its size on disk, assuming typical row sizes."""
    return (
        folders.size_in_bytes(spark, f"{data_dir}/{name}.parquet")
        // _STORED_BYTES_PER_ROW
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a file stream that picks up new part files.

    A large backlog is split into micro-batches, so an interruption loses at most one batch of work.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_aliases(spark: SparkSession, data_dir: str) -> DataFrame | Mapping[str, str]:
    """Read the alias table, with a broadcast hint if it is small. Return ``{}`` if it is missing."""
    path = f"{data_dir}/entity_aliases.parquet"
    if not folders.exists(spark, path):
        _LOG.warning("%s does not exist, so all labels count as published", path)
        return {}
    aliases = read_table(spark, data_dir, "entity_aliases")
    is_small = folders.size_in_bytes(spark, path) <= _BROADCAST_LIMIT_BYTES
    return F.broadcast(aliases) if is_small else aliases


def read_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of delivered CSV files.

    The text compresses so well that Spark scans a medium-sized inbox in one or two tasks. Such an
    inbox is repartitioned to parallelize parsing; a large one keeps its partitioning.
    """
    files = read_table(spark, data_dir, "csv_files")
    size_bytes = folders.size_in_bytes(spark, f"{data_dir}/csv_files.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_INBOX_BYTES_PER_TASK)
    if (
        size_bytes < num_cores * _MAX_INBOX_BYTES_PER_TASK
        and len(files.inputFiles()) < num_partitions
    ):
        return files.repartition(num_partitions, "file_id")
    return files


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` to ``<folder>/<name>`` and return a DataFrame that reads it back.

    An existing table of that name is replaced only after the write completes. The rest of the
    folder is left unchanged.
    """
    with folders.staging(df.sparkSession, folder, [name]) as staging_dir:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{staging_dir}/{name}")
    return _read_back(df, folder, name)


def _read_back(df: DataFrame, folder: str, name: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def is_write_complete(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether ``write_table`` completed for the table, based on its ``_SUCCESS`` marker."""
    return folders.exists(spark, f"{folder}/{name}/_SUCCESS")


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write tables concurrently and read them back. If any write fails, no table is replaced."""
    spark = next(iter(tables.values())).sparkSession
    with folders.staging(spark, folder, tables) as staging_dir:
        run_concurrently(
            spark,
            [
                partial(write_table, df, staging_dir, name)
                for name, df in tables.items()
            ],
        )
    return {name: _read_back(df, folder, name) for name, df in tables.items()}
