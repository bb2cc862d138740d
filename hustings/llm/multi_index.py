"""An inverted multi-index (Babenko and Lempitsky, 2012) with exact search.

Vectors are split into two subvectors, each with its own codebook. A row is assigned to the *cell*
of its two nearest codewords, and a codeword's *radius* is the distance to its farthest assigned row
in the shard. For each query subvector, a row's score differs from its codeword's by at most the
subvector's norm times that radius. Summing the two subvector bounds gives a bound for the cell.

A query probes cells in descending order of upper bound. It stops once the next bound is below the
cutoff of every score window, which guarantees that no result is missed. The codebooks only affect
how early it stops: quickly on clustered vectors, and after a near-full scan on uniform ones.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm import vector_search
from hustings.llm.vector_search import (
    VectorBlock,
    TopKTracker,
    SearchLimits,
    Shard,
    pad_or_truncate,
)

_LLOYD_STEPS = 12
_SEARCH_BATCH_SIZE = 2_048
_SCORE_BATCH_SIZE = 2**21

# Growth factor for the number of cells a query probes between cutoff refreshes.
_STRIDE_GROWTH = 4

# Returns a (query, row) mask of the shard rows that are eligible for each query in a block.
RowFilter = Callable[[VectorBlock, np.ndarray, "Cells", slice], np.ndarray]


def _find_nearest_codewords(points: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    return ((codewords**2).sum(axis=1) - 2 * points @ codewords.T).argmin(axis=1)


def _k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ initialization (Arthur and Vassilvitskii, 2007)."""
    rng, seeds = np.random.default_rng(0), [points[0]]
    sq_distances = ((points - points[0]) ** 2).sum(axis=1)
    while len(seeds) < n_clusters and sq_distances.any():
        seeds.append(
            points[rng.choice(len(points), p=sq_distances / sq_distances.sum())]
        )
        sq_distances = np.minimum(sq_distances, ((points - seeds[-1]) ** 2).sum(axis=1))
    codewords = np.array(seeds)
    for _ in range(_LLOYD_STEPS):
        membership = np.eye(len(codewords))[
            _find_nearest_codewords(points, codewords)
        ].T
        sizes = membership.sum(axis=1, keepdims=True)
        codewords = np.where(
            sizes > 0, membership @ points / np.maximum(sizes, 1), codewords
        )
    return codewords


def train_codebooks(
    vectors_df: DataFrame, n_codewords: int, max_sample_values: int
) -> list[np.ndarray]:
    """Train up to ``n_codewords`` codewords per subspace on at most ``max_sample_values`` scalars.

    Vectors are sampled by hash and deduplicated, so duplicates count once.
    """
    n_rows, dim = vectors_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_samples = max(1, max_sample_values // (dim or 1))
    vector_hash = F.xxhash64("vector")
    oversampled = vectors_df.select("vector").filter(
        vector_hash / 2.0**64 + 0.5 <= 2 * n_samples / max(n_rows, 1)
    )
    sample = oversampled.distinct().orderBy(vector_hash).limit(n_samples).toArrow()
    points = (
        vector_search.to_padded_matrix(sample["vector"])
        if sample.num_rows
        else np.zeros((1, 1))
    )
    return [
        _k_means(subvectors, n_codewords)
        for subvectors in np.array_split(points.astype(float), 2, axis=1)
    ]


def multi_sequence(first: Sequence[float], second: Sequence[float]) -> Iterator[tuple]:
    """Yield every ``(first[i] + second[j], i, j)`` by descending sum, given two descending lists.

    The heap holds only the search frontier, so stopping early avoids computing the remaining pairs.
    """
    heap = [(-first[0] - second[0], 0, 0)]
    while heap:
        neg_sum, i, j = heapq.heappop(heap)
        yield -neg_sum, i, j
        if j + 1 < len(second):
            heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))


class Cells(NamedTuple):
    """A shard's rows sorted by cell, with the cell offsets (``starts``) and codewords in use."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    first_codewords: np.ndarray
    second_codewords: np.ndarray
    first_radii: np.ndarray
    second_radii: np.ndarray

    @classmethod
    def of(cls, block: VectorBlock, codebooks: Sequence[np.ndarray]) -> Cells:
        split = codebooks[0].shape[1]
        vectors = pad_or_truncate(block.vectors, max(block.vectors.shape[1], split))
        cell_ids, codewords, radii = 0, [], []
        for subvectors, codebook in zip(
            np.hsplit(vectors.astype(float), [split]), codebooks
        ):
            codebook = pad_or_truncate(codebook, subvectors.shape[1])
            used_codes, codes = np.unique(
                _find_nearest_codewords(subvectors, codebook), return_inverse=True
            )
            codewords.append(codebook[used_codes])
            radii.append(np.zeros(len(used_codes)))
            np.maximum.at(
                radii[-1],
                codes,
                np.linalg.norm(subvectors - codewords[-1][codes], axis=1),
            )
            cell_ids = cell_ids * len(used_codes) + codes
        order = np.argsort(cell_ids, kind="stable")
        starts = cell_ids[order].searchsorted(
            np.arange(len(radii[0]) * len(radii[1]) + 1)
        )
        ids, labels = (block.column(name)[order] for name in ("vec_id", "label"))
        return cls(ids, labels, vectors[order], starts, *codewords, *radii)

    def half_bounds(
        self, vectors: np.ndarray
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return the lower and upper score bounds for each query subvector and codeword."""
        codebooks = self.first_codewords, self.second_codewords
        halves = np.hsplit(vectors.astype(float), [codebooks[0].shape[1]])
        lower, upper = [], []
        for subvectors, codewords, radii in zip(
            halves, codebooks, (self.first_radii, self.second_radii)
        ):
            tolerance = vector_search.ROUNDING_TOLERANCE * (
                radii + np.linalg.norm(codewords, axis=1)
            )
            codeword_scores = subvectors @ codewords.T
            margin = np.outer(np.linalg.norm(subvectors, axis=1), radii + tolerance)
            lower.append(codeword_scores - margin)
            upper.append(codeword_scores + margin)
        return lower, upper


def _iter_cells_by_bound(
    first: np.ndarray, second: np.ndarray
) -> Iterator[tuple[float, int]]:
    """Yield ``(bound, cell_id)`` by descending bound, given each subspace's per-codeword bounds."""
    orders = np.argsort(-first), np.argsort(-second)
    row_offsets = (orders[0] * len(second)).tolist()
    columns = orders[1].tolist()
    for bound, i, j in multi_sequence(
        first[orders[0]].tolist(), second[orders[1]].tolist()
    ):
        yield bound, row_offsets[i] + columns[j]


def _schedule_cell_probes(
    upper_bounds: Sequence[np.ndarray], get_cutoffs: Callable[[], np.ndarray]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield cells with the queries that probe them, until all queries stop early or run out.

    Queries advance in lockstep, so those probing the same cell share one matrix multiplication.
    """
    active_queries, stride = (
        dict(enumerate(map(_iter_cells_by_bound, *upper_bounds))),
        1,
    )
    while active_queries:
        queries_by_cell, cutoffs = defaultdict(list), get_cutoffs().tolist()
        for query, cell_iter in list(active_queries.items()):
            cells = [
                cell
                for bound, cell in islice(cell_iter, stride)
                if bound >= cutoffs[query]
            ]
            for cell in cells:
                queries_by_cell[cell].append(query)
            if len(cells) < stride:
                del active_queries[query]
        yield from (
            (cell, np.array(queries)) for cell, queries in queries_by_cell.items()
        )
        stride *= _STRIDE_GROWTH


def search_cells(
    shard: Shard, searches: VectorBlock, leaders: TopKTracker, allows: RowFilter
) -> int:
    """Update each query's top-k windows from a shard and return the number of scores computed."""
    cells, n_scores = Cells(*shard), 0
    for tile in searches.tiles(_SEARCH_BATCH_SIZE):
        vectors = pad_or_truncate(searches.vectors[tile], cells.vectors.shape[1])
        lower, upper = cells.half_bounds(vectors)
        ceilings = leaders.ceilings[tile].max(axis=1)
        for cell, queries in _schedule_cell_probes(upper, lambda: leaders.needed(tile)):
            i, j = divmod(cell, len(cells.second_radii))
            min_scores = np.minimum(
                lower[0][queries, i] + lower[1][queries, j], vector_search.HIGHEST
            )
            # Skip a cell that scores entirely above a query's windows, e.g. one of near-duplicates.
            queries = queries[min_scores <= ceilings[queries]]
            start, end = cells.starts[cell : cell + 2]
            batch_size = _SCORE_BATCH_SIZE // max(1, len(queries))
            for rows in (
                slice(offset, min(offset + batch_size, end))
                for offset in range(start, end, batch_size)
            ):
                scores = vector_search.inner_products(
                    vectors[queries], cells.vectors[rows]
                )
                allowed = allows(searches, tile[queries], cells, rows)
                leaders.offer(tile[queries], cells.ids[rows], scores, allowed)
                n_scores += scores.size
    return n_scores


def build_index(
    vectors_df: DataFrame,
    n_codewords: int,
    max_sample_values: int,
    limits: SearchLimits,
) -> DataFrame:
    """Index every row (``vec_id``, ``vector``, ``label``) using codebooks trained on a sample."""
    codebooks = train_codebooks(vectors_df, n_codewords, max_sample_values)
    return vector_search.build_index(
        vectors_df, lambda block: Cells.of(block, codebooks), limits
    )
