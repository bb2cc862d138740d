"""Small vector datasets for tests, with exact reference scoring using Python integers."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm.vector_search import (
    HIGHEST,
    LOWEST,
    VectorBlock,
    TopKTracker,
    SearchLimits,
)

# (vec_id, embedding, label)
Vector = tuple[int | None, list | None, int | None]

# Small enough that a few hundred rows span many shards, several blocks and two waves.
SMALL_LIMITS = SearchLimits(shard_cells=120, block_cells=1_200, wave_rows=1)

_CONFLICTING_COLUMNS = (
    "vector",
    "search",
    "window",
    "floors",
    "ceilings",
    "score",
    "rank",
    "part",
    "shard",
)


def make_edge_case_vectors() -> list[Vector]:
    """Build rows with ties, many identical vectors, invalid values, mixed lengths and duplicates."""
    rng = random.Random(0)
    coarse = [[rng.randint(-4, 4) / 4 for _ in range(5)] for _ in range(200)]
    rows = [(n, vector, n % 3) for n, vector in enumerate(coarse)]
    rows += [(200 + n, coarse[20], n % 3) for n in range(100)]
    invalid = [None, [1.0, None], [math.nan, 1.0], [math.inf], [0.5, -math.inf]]
    ragged = [
        [],
        [0.0] * 5,
        [0.3],
        [-1e-9] * 5,
        [0.2] * 40,
        [0.1] * 9,
        [3e5, -2e5, 1e5 + 0.01],
    ]
    rows += [(300 + 20 * n, vector, n % 3) for n, vector in enumerate(invalid + ragged)]
    rows += [(None, coarse[0], 0), (600, coarse[1], None), (620, coarse[2], 77)]
    rows += [(-20, coarse[3], 1), (601, [4e5, 1.0, -3e5], 2)]
    return [*rows, rows[40], rows[41], (60, coarse[7], 0)]


def make_vectors_df(spark: SparkSession, rows: Sequence[Vector]) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that collide with search column names."""
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    extra_columns = {name: F.lit("extra") for name in _CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def quantize_valid_vectors(rows: Sequence[Vector], scale: int) -> list[Vector]:
    """Drop invalid rows and quantize the remaining vectors to integers."""
    return [
        (vec_id, [math.floor(scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]


def rank_by_score(query: list[int], rows: Sequence[Vector]) -> list[tuple[int, int]]:
    """Return each row's ID and dot-product score, sorted by descending score, then ID."""
    scored = [
        (vec_id, sum(map(int.__mul__, query, vector))) for vec_id, vector, _ in rows
    ]
    return sorted(scored, key=lambda row: (-row[1], row[0]))


def make_block(
    vectors: np.ndarray, first_id: int = 0, labels: np.ndarray | None = None
) -> VectorBlock:
    """Build a VectorBlock with consecutive IDs, as a Spark task would receive it."""
    ids = first_id + np.arange(len(vectors))
    return VectorBlock(
        vectors, pa.table({"vec_id": ids, "label": ids if labels is None else labels})
    )


def make_unbounded_leaders(n_searches: int, k: int, floor: int = LOWEST) -> TopKTracker:
    """Build a TopKTracker with one score window per search and no upper bound."""
    return TopKTracker(
        np.full((n_searches, 1), floor), np.full((n_searches, 1), HIGHEST), k
    )
