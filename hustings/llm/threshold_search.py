"""Exact top-k search by inner product with the threshold algorithm (Fagin et al., 2003).

Each shard stores one list of its rows per dimension, sorted by that component. A query scans all
lists in lockstep, descending where its own component is positive and ascending where it is
negative, and scores each row it encounters. The *threshold*, the inner product of the query with
the components last read, is an upper bound on the score of any unseen row. The scan stops once the
threshold falls below the query's kth best score.

Queries in a batch share their reads, so each row is fetched once and scored for all of them. Early
termination helps most when a few dimensions or a few high-norm vectors dominate. For vectors of
equal norm spread evenly over many dimensions, nearly every row is scanned.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm import vector_search
from hustings.llm.vector_search import VectorBlock, TopKTracker, SearchLimits, Shard

_QUERY_BATCH_SIZE = 256


class SortedLists(NamedTuple):
    """An indexed shard. ``order[depth, dimension]`` is the row at that depth, sorted descending."""

    ids: np.ndarray
    vectors: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, block: VectorBlock) -> SortedLists:
        order = np.argsort(block.vectors, axis=0, kind="stable")[::-1]
        index_dtype = np.min_scalar_type(len(order))
        return cls(block.column("vec_id"), block.vectors, order.astype(index_dtype))

    def read(self, queries: np.ndarray, depths: slice) -> np.ndarray:
        """Return the rows at ``depths`` by sorted access, in each direction that a query scans."""
        from_top = (queries > 0).any(axis=0)
        from_bottom = (queries < 0).any(axis=0)
        # All rows tie for an all-zero query, but it must still scan one list to find them.
        from_top[0] |= not queries.any(axis=1).all()
        row_indices = (
            self.order[depths, from_top],
            self.order[::-1][depths, from_bottom],
        )
        return np.concatenate(row_indices, axis=None)

    def thresholds(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return each query's upper bound on the score of rows unseen after ``depth`` reads."""
        dimensions = np.arange(self.vectors.shape[1])
        high, low = (
            self.vectors[self.order[pos], dimensions] for pos in (depth - 1, -depth)
        )
        terms = queries * np.where(queries > 0, high, low).astype(float)
        return terms.sum(axis=1) + vector_search.ROUNDING_TOLERANCE * abs(terms).sum(
            axis=1
        )


def search_lists(shard: Shard, queries: VectorBlock, leaders: TopKTracker) -> int:
    """Update each query's top-k results from one shard and return the number of scores computed."""
    lists = SortedLists(*shard)
    query_ids = queries.column("vec_id")
    n_scores = 0
    n_rows, n_dims = lists.vectors.shape
    for active in queries.tiles(_QUERY_BATCH_SIZE):
        query_vectors = vector_search.pad_or_truncate(queries.vectors[active], n_dims)
        unseen, depth = np.ones(n_rows, bool), 0
        while len(active) and unseen.any():
            depths = slice(depth, depth := min(n_rows, depth + 1 + depth // 2))
            candidates = lists.read(query_vectors, depths)
            new_rows = np.unique(candidates[unseen[candidates]])
            unseen[new_rows] = False
            scores = vector_search.inner_products(
                query_vectors, lists.vectors[new_rows]
            )
            ids = lists.ids[new_rows]
            leaders.offer(active, ids, scores, query_ids[active, None] != ids)
            n_scores += scores.size
            still_active = lists.thresholds(query_vectors, depth) >= leaders.needed(
                active
            )
            active = active[still_active]
            query_vectors = query_vectors[still_active]
    return n_scores


def find_top_matches(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. Components are
    multiplied by ``scale`` and rounded down, so scores are exact. Ties go to the smaller id, and a
    query never matches a row with its own id. If fewer than ``k`` rows qualify, all are returned.

    Rows with a null id or embedding, or a null or non-finite component, are dropped from both
    inputs. Shorter or empty vectors are zero-padded, and longer ones are not truncated. Duplicate
    rows count as separate matches, and duplicate queries produce duplicate results. If either input
    is empty, so is the result.
    """
    quantized = vector_search.quantize_vectors(vectors, scale)
    index = vector_search.build_index(quantized, SortedLists.of, limits)
    searches = vector_search.as_searches(vector_search.quantize_vectors(queries, scale))
    return (
        vector_search.find_best_matches(index, searches, search_lists, k, limits)
        .join(searches.select("search", F.col("vec_id").alias("query_id")), "search")
        .select("query_id", "rank", "vec_id", "score")
    )
