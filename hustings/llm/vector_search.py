"""Exact inner product search over integer vectors, shared by the vector indexes.

An index is a table of *shards*, which each task builds from its own partition, so the corpus is
never shuffled and duplicate vectors stay distributed as they were read. Queries are sent to the
shards in blocks of bounded size. Each task keeps a local top-k per query, and Spark merges them.

A large index is searched in waves of increasing size. The kth score after one wave is a lower bound
for the next, whose tasks terminate earlier and return only the few rows that meet it.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.sources.folders import materialize

LOWEST, HIGHEST = -(2**63), 2**63 - 1

# Floating-point bounds are widened by this fraction of their terms to absorb rounding error.
ROUNDING_TOLERANCE = 1e-9

_MATCH_SCHEMA = "search long, window int, vec_id long, score long"
_WAVE_GROWTH = 16


@dataclass(frozen=True)
class SearchLimits:
    """Limits on memory use and shuffle size. They do not affect results.

    A shard holds at most ``shard_cells`` elements and a query block at most ``block_cells``, unless
    a single vector is longer. The first wave is sized to return at most about ``wave_rows`` rows.
    """

    shard_cells: int = 2**21
    block_cells: int = 2**22
    wave_rows: int = 200_000_000


def quantize_vectors(df: DataFrame, scale: int, *passthrough_cols: str) -> DataFrame:
    """Return ``vec_id`` and ``vector``, the element-wise floor of ``embedding`` times ``scale``.

    Rows with a null ID or embedding, or with a null or non-finite component, are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.select(
        F.col("vec_id").cast("long"), vector.alias("vector"), *passthrough_cols
    )


def _max_list_length(lists: pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(lists)).as_py() or 1


def to_padded_matrix(lists: pa.ChunkedArray, fill_value: int = 0) -> np.ndarray:
    """Convert integer lists to matrix rows, right-padding shorter ones with ``fill_value``."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lengths), _max_list_length(lists)), fill_value, np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast the values to the smallest signed integer dtype that can represent them."""
    return values.astype(np.min_scalar_type(min(values.min(), ~values.max(), -1)))


def pad_or_truncate(vectors: np.ndarray, dim: int) -> np.ndarray:
    """Truncate or zero-pad the vectors to ``dim`` components."""
    return np.pad(vectors[:, :dim], [(0, 0), (0, max(0, dim - vectors.shape[1]))])


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, saturating on 64-bit overflow.

    No partial sum exceeds the product of the two norms. When that bound fits in a float's mantissa,
    the much faster floating-point matrix multiplication is exact.
    """
    float_matrices = [matrix.astype(np.float32) for matrix in (left, right)]
    max_sq_norms = [
        np.einsum("ij,ij->i", matrix, matrix, dtype=float).max(initial=0)
        for matrix in float_matrices
    ]
    score_bound = math.sqrt(math.prod(max_sq_norms))
    if score_bound < 2**23:
        return float_matrices[0] @ float_matrices[1].T
    float_scores = left.astype(float) @ right.astype(float).T
    if score_bound < 2**52:
        return float_scores
    int_scores = left.astype(np.int64) @ right.astype(np.int64).T
    return np.where(
        abs(float_scores) < 2.0**63,
        int_scores,
        np.where(float_scores > 0, HIGHEST, -HIGHEST),
    )


class TopKTracker:
    """The running top ``k`` rows for each query and score window, with ties broken by smaller ID.

    A window is the inclusive score range from its floor to its ceiling. Its cutoff is the minimum
    score it still accepts: initially the floor, then the kth score once it holds ``k`` rows.
    """

    def __init__(self, floors: np.ndarray, ceilings: np.ndarray, k: int):
        self.ceilings = ceilings
        self._cutoffs = np.where(floors <= ceilings, floors, HIGHEST)
        self._scores = np.full((floors.size, k), LOWEST)
        self._ids = np.full((floors.size, k), HIGHEST)

    def needed(self, query_indices: np.ndarray) -> np.ndarray:
        """Return, for each query, the minimum score a row needs to enter any of its windows."""
        min_cutoffs = self._cutoffs[query_indices].min(axis=1)
        return np.where(min_cutoffs > -HIGHEST, min_cutoffs, -np.inf)

    def offer(
        self,
        query_indices: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        """Update the top-k from ``scores``, a query-by-ID matrix, wherever ``mask`` is true."""
        cutoffs = self._cutoffs[query_indices]
        is_candidate = mask & (
            scores >= cutoffs.min(axis=1, keepdims=True).astype(scores.dtype)
        )
        query_idx, row_idx = np.divmod(np.flatnonzero(is_candidate), len(ids))
        score = scores[query_idx, row_idx].astype(np.int64)[:, None]
        in_window = (score >= cutoffs[query_idx]) & (
            score <= self.ceilings[query_indices[query_idx]]
        )
        pair_idx, window_idx = np.nonzero(in_window)
        slots = query_indices[query_idx[pair_idx]] * cutoffs.shape[1] + window_idx
        score = score[pair_idx, 0]
        ids = ids[row_idx[pair_idx]]
        outranks_kth = (score > self._scores[slots, -1]) | (ids < self._ids[slots, -1])
        if outranks_kth.any():
            self._merge(slots[outranks_kth], ids[outranks_kth], score[outranks_kth])

    def _merge(self, slots: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_slots = np.unique(slots)
        k = self._ids.shape[1]
        slots = np.concatenate([np.repeat(updated_slots, k), slots])
        ids = np.concatenate([self._ids[updated_slots].ravel(), ids])
        scores = np.concatenate([self._scores[updated_slots].ravel(), scores])
        order = np.lexsort((ids, ~scores, slots))
        top_k = order[slots[order].searchsorted(updated_slots)[:, None] + np.arange(k)]
        self._ids[updated_slots], self._scores[updated_slots] = (
            ids[top_k],
            scores[top_k],
        )
        self._cutoffs.flat[updated_slots] = np.maximum(
            self._cutoffs.flat[updated_slots], scores[top_k[:, -1]]
        )

    def found(self, keys: np.ndarray) -> pa.RecordBatch:
        """Return the current matches, each labeled with its query's key."""
        slot, rank_idx = np.nonzero(self._scores > LOWEST)
        query_idx, window_idx = np.divmod(slot, self._cutoffs.shape[1])
        return pa.record_batch(
            {
                "search": keys[query_idx],
                "window": window_idx.astype(np.int32),
                "vec_id": self._ids[slot, rank_idx],
                "score": self._scores[slot, rank_idx],
            }
        )


class VectorBlock(NamedTuple):
    """A block of rows, split into a ``vectors`` matrix and the remaining ``columns``."""

    vectors: np.ndarray
    columns: pa.Table

    @classmethod
    def of(cls, table: pa.Table) -> VectorBlock:
        return cls(
            _downcast_integers(to_padded_matrix(table["vector"])),
            table.drop_columns("vector"),
        )

    def column(self, name: str) -> np.ndarray:
        return self.columns[name].to_numpy()

    def tiles(self, size: int) -> list[np.ndarray]:
        """Split the row indices into contiguous chunks of at most ``size``."""
        n_rows = len(self.vectors)
        return np.array_split(np.arange(n_rows), math.ceil(n_rows / size))


Shard = Sequence[np.ndarray]
ShardSearch = Callable[[Shard, VectorBlock, TopKTracker], object]


def _blocks(table: pa.Table, most_rows: int) -> Iterator[VectorBlock]:
    """Split the table into blocks of roughly equal size."""
    if table.num_rows:
        step = math.ceil(table.num_rows / math.ceil(table.num_rows / max(1, most_rows)))
        yield from (
            VectorBlock.of(table.slice(offset, step))
            for offset in range(0, table.num_rows, step)
        )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_cells: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches while their vectors total at most ``max_cells`` elements."""
    buffer, buffered_cells = [], 0
    for batch in batches:
        batch_cells = max(len(batch["vector"].flatten()), batch.num_rows)
        if buffer and buffered_cells + batch_cells > max_cells:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_cells = [], 0
        buffer.append(batch)
        buffered_cells += batch_cells
    if buffer:
        yield pa.Table.from_batches(buffer)


def build_index(
    df: DataFrame, build_shard: Callable[[VectorBlock], Shard], limits: SearchLimits
) -> DataFrame:
    """Materialize one row per ``shard`` from ``build_shard``, with its partition ID in ``part``."""

    def serialize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches, limits.shard_cells):
            for block in _blocks(
                table, limits.shard_cells // _max_list_length(table["vector"])
            ):
                buffer = io.BytesIO()
                np.savez(buffer, *build_shard(block))
                yield pa.record_batch({"shard": [buffer.getvalue()]})

    shards = df.mapInArrow(serialize_shards, "shard binary")
    return materialize(shards.withColumn("part", F.spark_partition_id()))


def as_searches(df: DataFrame) -> DataFrame:
    """Materialize the rows as queries with a unique ``search`` ID and one unbounded window."""
    window_bounds = {"floors": F.lit([LOWEST]), "ceilings": F.lit([HIGHEST])}
    return materialize(
        df.withColumns({"search": F.monotonically_increasing_id(), **window_bounds})
    )


def _iter_search_blocks(
    queries: DataFrame, k: int, limits: SearchLimits
) -> Iterator[VectorBlock]:
    """Collect the queries one block at a time. A query's top-k state counts toward its size."""
    max_sizes = [F.zeroifnull(F.max(F.size(name))) for name in ("vector", "floors")]
    n_queries, dim, n_windows = queries.agg(F.count("*"), *max_sizes).first()
    max_rows = max(1, limits.block_cells // max(1, dim + k * n_windows))
    # Hash bucketing is slightly uneven, so leave 10% headroom in each block.
    n_blocks = min(n_queries, math.ceil(n_queries / (0.9 * max_rows)))
    for bucket in range(n_blocks):
        bucket_df = queries.filter(
            F.pmod(F.xxhash64("search"), F.lit(n_blocks)) == bucket
        )
        yield from _blocks(bucket_df.toArrow().sort_by("search"), max_rows)


def _split_into_waves(
    index: DataFrame, n_partitions: int, first_wave_partitions: float
) -> list[DataFrame]:
    """Split the index into disjoint partition sets, each much larger than all earlier ones."""
    stride, waves, partition_id = 1, [], F.col("part")
    while n_partitions > stride * max(1, first_wave_partitions):
        waves.append(
            index.filter(
                (partition_id % stride == 0)
                & (partition_id % (stride * _WAVE_GROWTH) != 0)
            )
        )
        stride *= _WAVE_GROWTH
    return [index.filter(partition_id % stride == 0), *reversed(waves)]


def _keep_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("search", "window").orderBy(
        F.desc("score"), "vec_id"
    )
    return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _search_wave(
    wave: DataFrame, block: VectorBlock, floors: np.ndarray, search: ShardSearch, k: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tracker = None
        for serialized_shard in (
            shard for batch in batches for shard in batch["shard"]
        ):
            tracker = tracker or TopKTracker(
                floors, to_padded_matrix(block.columns["ceilings"], LOWEST), k
            )
            search(
                [*np.load(io.BytesIO(serialized_shard.as_py())).values()],
                block,
                tracker,
            )
        if tracker:
            yield tracker.found(block.column("search"))

    return wave.select("shard").mapInArrow(search_partition, _MATCH_SCHEMA)


def _search_all_waves(
    block: VectorBlock, waves: list[DataFrame], search: ShardSearch, k: int
) -> DataFrame:
    floors = to_padded_matrix(block.columns["floors"], HIGHEST)
    top_k = materialize(
        _keep_top_k(_search_wave(waves[0], block, floors, search, k), k)
    )
    for wave in waves[1:]:
        kth_matches = top_k.filter(F.col("rank") == k).toArrow()
        query_indices = block.column("search").searchsorted(
            kth_matches["search"].to_numpy()
        )
        floors[query_indices, kth_matches["window"].to_numpy()] = kth_matches[
            "score"
        ].to_numpy()
        matches = _search_wave(wave, block, floors, search, k)
        top_k = materialize(_keep_top_k(matches.union(top_k.drop("rank")), k))
    return top_k


def find_best_matches(
    index: DataFrame,
    queries: DataFrame,
    search: ShardSearch,
    k: int,
    limits: SearchLimits,
) -> DataFrame:
    """Return the top ``k`` matches for each ``search`` and ``window``.

    Each match has a ``vec_id``, a ``score`` and a 1-based ``rank``. ``queries`` is a materialized
    DataFrame with a unique ``search`` ID, a ``vector``, and the ``floors`` and ``ceilings`` of its
    score windows. The ``search`` callback submits a shard's rows to a query block's top-k tracker.
    """
    if k < 1:
        raise ValueError("at least one match must be asked for")
    n_partitions = index.agg(F.zeroifnull(F.max("part")) + 1).first()[0]
    results = [
        _keep_top_k(index.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0), k)
    ]
    for block in _iter_search_blocks(queries, k, limits):
        rows_per_partition = k * len(pc.list_flatten(block.columns["floors"]))
        waves = _split_into_waves(
            index, n_partitions, limits.wave_rows / rows_per_partition
        )
        results.append(_search_all_waves(block, waves, search, k))
    return reduce(DataFrame.union, results)
