"""Helpers for building small test inputs. All candidates and institutes are fictional."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hustings.operators import prepare
from hustings.sources.schemas import TABLE_SCHEMAS

_DEFAULT_TIMESTAMP = dt.datetime(2025, 1, 6, 12)


def day(number: int) -> dt.date:
    """Return the date ``number`` days after Monday, 2025-01-06."""
    return dt.date(2025, 1, 6) + dt.timedelta(days=number)


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow input table with sequential ids, a few defaults and nulls for other columns."""
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    defaults = {
        "contest_id": 1,
        "scenario": "X",
        "source": "S",
        "field_end": day(0),
        "issued_at": _DEFAULT_TIMESTAMP,
        "received_at": _DEFAULT_TIMESTAMP,
    }
    records = [
        {schema.names[0]: index, **defaults, **row} for index, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    """Build an input table as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def make_poll_row(
    entity: str | None, score: object, size: object = None, **overrides
) -> dict:
    """Build a first-round poll row, with the score and sample size as strings."""
    score, size = (None if value is None else str(value) for value in (score, size))
    return {"entity": entity, "score": score, "sample_size": size, **overrides}


def make_readings_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Build a readings DataFrame from first-round rows, without applying aliases."""
    return prepare.to_readings(
        prepare.prepare_observations(table(spark, "observations", rows), {})
    )


def add_part_file(data_dir: Path | str, name: str, rows: Sequence[dict]) -> None:
    """Add a part file to an input table."""
    folder = Path(data_dir, f"{name}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    part_number = len(list(folder.iterdir()))
    pq.write_table(
        make_arrow_table(name, rows), folder / f"part-{part_number:03d}.parquet"
    )


def write_data_folder(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        add_part_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last."""
    return sorted(
        collect_tuples(df, *columns),
        key=lambda row: [(value is None, value) for value in row],
    )
