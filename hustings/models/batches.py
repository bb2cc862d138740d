"""Solve millions of small, independent numerical problems across the cluster.

Spark first aggregates the readings into rows of sufficient statistics, called cells: one per
candidate, day, or institute and month. The cell count depends on these keys, not on the number of
readings. Spark then repartitions the cells by group, and NumPy solves a whole Arrow batch of groups
at once on the executors, avoiding a Python call per group.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle solvers by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


class ConvergenceError(ArithmeticError):
    """Raised when a solver reaches its iteration limit without converging."""


def _encode_labels(labels: pa.ChunkedArray) -> np.ndarray:
    """Dictionary-encode labels as integers, giving all nulls the same code."""
    encoded = pc.dictionary_encode(labels.combine_chunks(), null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.int64)


def factorize_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign IDs to distinct code pairs; return each row's ID and each ID's first row index."""
    _, first_row_idx, pair_ids = np.unique(
        first * (second.max() + 1) + second, return_index=True, return_inverse=True
    )
    return pair_ids, first_row_idx


def _find_group_starts(table: pa.Table, by: Sequence[str]) -> np.ndarray:
    is_group_start = np.arange(table.num_rows) == 0
    for name in by:
        is_group_start[1:] |= np.diff(_encode_labels(table[name])) != 0
    return np.flatnonzero(is_group_start)


class GroupBatch:
    """A batch of complete groups, with each group's cells stored contiguously."""

    def __init__(self, batches: Sequence[pa.RecordBatch], by: Sequence[str]):
        self.cells = pa.Table.from_batches(batches).combine_chunks()
        self.starts = _find_group_starts(self.cells, by)
        self.sizes = np.diff(self.starts, append=self.cells.num_rows)
        self.group = np.repeat(np.arange(len(self.starts)), self.sizes)

    def numbers(self, name: str) -> np.ndarray:
        """Return a numeric column as a float64 array, with nulls as NaN."""
        return self.cells[name].to_numpy().astype(np.float64)

    def labels(self, *names: str) -> pa.ChunkedArray:
        """Concatenate one or more label columns into a single array."""
        return pa.chunked_array(
            [chunk for name in names for chunk in self.cells[name].chunks]
        )

    def codes(self, *names: str) -> np.ndarray:
        """Return the ``labels`` encoded as integers."""
        return _encode_labels(self.labels(*names))

    def result(
        self, names: Sequence[str], indices: np.ndarray, **added_cols
    ) -> pa.Table:
        """Select the columns ``names`` at the given row indices and append ``added_cols``."""
        return pa.table(
            {**{name: self.cells[name].take(indices) for name in names}, **added_cols}
        )


def _iter_group_batches(
    batches: Iterable[pa.RecordBatch], by: Sequence[str]
) -> Iterator[GroupBatch]:
    """Regroup sorted batches, buffering each one's last group as it may continue in the next."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_start = _find_group_starts(pa.table(batch), by)[-1]
        if last_start:
            yield GroupBatch([*buffer, batch.slice(0, last_start)], by)
            buffer = []
        buffer.append(batch.slice(last_start))
    if buffer:
        yield GroupBatch(buffer, by)


def solve_groups(
    cells_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    solver: Callable[[GroupBatch], Iterable[pa.Table]],
    passthrough_cols: Sequence[str],
    added_schema: str,
) -> DataFrame:
    """Run ``solver`` on batches of complete ``by`` groups, each sorted by ``order_by``.

    The solver must yield tables with ``passthrough_cols`` from the input, followed by the columns
    declared in the DDL string ``added_schema``.
    """

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_batch in _iter_group_batches(batches, by):
            for table in solver(group_batch):
                yield from table.to_batches()

    schema = f"{cells_df.select(*passthrough_cols).schema.toNullable().toDDL()}, {added_schema}"
    sorted_df = cells_df.repartition(*(by or [F.lit(0)])).sortWithinPartitions(
        *by, *order_by
    )
    return sorted_df.mapInArrow(solve_partition, schema)


def conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    group: np.ndarray,
    tolerance: float = 1e-13,
) -> np.ndarray:
    """Solve one positive definite system per ``group`` of unknowns, vectorised across groups.

    The matrix is accessed only through the matrix-vector product ``matvec``, so memory is linear
    in the number of cells. Its ``diagonal`` is the preconditioner (Hestenes and Stiefel, 1952).
    A group has converged once no preconditioned residual exceeds ``tolerance`` in magnitude.
    """

    def safe_group_ratio(num: np.ndarray, denom: np.ndarray) -> np.ndarray:
        return np.divide(num, denom, out=np.zeros_like(num), where=denom > 0)[group]

    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / diagonal
    rho = np.bincount(group, residual * direction)
    for _ in range(100 + 20 * np.bincount(group).max()):
        unconverged = np.bincount(group, np.abs(residual) > tolerance * diagonal) > 0
        if not unconverged.any():
            return solution
        product = matvec(direction)
        step_size = safe_group_ratio(
            rho * unconverged, np.bincount(group, direction * product)
        )
        solution += step_size * direction
        residual -= step_size * product
        prev_rho = rho
        rho = np.bincount(group, residual * residual / diagonal)
        direction = (
            residual / diagonal
            + safe_group_ratio(rho * unconverged, prev_rho) * direction
        )
    raise ConvergenceError(
        f"conjugate gradients left {unconverged.sum()} systems unsolved"
    )
