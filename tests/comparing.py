"""Helpers for comparing Spark results against their reference SQL."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row

from hustings.catalog import with_shared_ctes


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB over the input tables of a data folder."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-list columns, floats last, so rounding errors cannot change the order."""
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    fields = sorted(sortable_fields, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def _field_signature(field: pa.Field) -> tuple:
    """Return a column's name and type, ignoring column and list element nullability."""
    return field.name, (
        [field.type.value_type] if pa.types.is_list(field.type) else field.type
    )


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 2e-9
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    schemas = [
        [_field_signature(field) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        row_indices = np.arange(len(left))
        if pa.types.is_list(field.type):
            assert pc.list_value_length(left).equals(
                pc.list_value_length(right)
            ), field.name
            row_indices = pc.list_parent_indices(left).to_numpy()
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        matches = pc.equal(left.is_null(), right.is_null()).to_numpy()
        if pa.types.is_floating(left.type):
            matches = matches & np.isclose(
                left, right, rtol=1e-11, atol=tolerance, equal_nan=True
            )
        else:
            matches = matches & pc.equal(left, right).fill_null(True).to_numpy()
        mismatches = row_indices[~matches][:2]
        assert not len(mismatches), (
            f"{field.name} differs in {(~matches).sum()} rows: "
            f"{actual.take(mismatches).to_pylist()} is not {expected.take(mismatches).to_pylist()}"
        )


def group_sql_rows(
    cte_name: str, data_dir: str, *key: str, filled: Sequence[str] = ()
) -> dict[tuple, list]:
    """Group a shared CTE's rows by ``key``, dropping rows with a null in any ``filled`` column."""
    groups = defaultdict(list)
    for row in run_sql(
        with_shared_ctes(f"SELECT * FROM {cte_name}"), data_dir
    ).to_pylist():
        if all(row[name] is not None for name in filled):
            groups[tuple(row[name] for name in key)].append(row)
    return dict(groups)


def collect_by_key(df: DataFrame, *key: str) -> dict[tuple, Row]:
    """Collect rows into a dict by ``key``, asserting that the key is unique."""
    rows = df.collect()
    by_key = {tuple(row[name] for name in key): row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def column(rows: Sequence[dict], name: str) -> np.ndarray:
    """Extract a column from the rows as a NumPy array."""
    return np.array([row[name] for row in rows])
