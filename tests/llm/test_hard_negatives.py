"""Test mined triplets against brute force, and multi-index ordering, bounds and early stopping."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from hustings.llm import jobs, multi_index, vector_search
from hustings.llm.hard_negatives import MiningConfig, is_negative, mine_hard_negatives
from hustings.llm.multi_index import Cells, multi_sequence, search_cells
from hustings.llm.vector_search import TopKTracker, SearchLimits
from tests.building import collect_sorted_tuples
from tests.llm.vectors import (
    SMALL_LIMITS,
    make_block,
    make_vectors_df,
    make_edge_case_vectors,
    rank_by_score,
    quantize_valid_vectors,
)


def brute_force_hard_negatives(rows, anchors):
    rows, anchors = (
        [r for r in quantize_valid_vectors(dataset, 256) if r[2] is not None]
        for dataset in (rows, anchors)
    )
    triplets = []
    for anchor_id, anchor, label in anchors:
        positives = rank_by_score(
            anchor, [r for r in rows if r[2] == label and r[0] != anchor_id]
        )
        negatives = rank_by_score(anchor, [r for r in rows if r[2] != label])
        for positive_id, positive_score in positives[:5]:
            in_window = [
                row
                for row in negatives
                if 30 * positive_score <= 100 * row[1] <= 90 * positive_score
            ]
            triplets += [
                (
                    anchor_id,
                    positive_id,
                    rank,
                    negative_id,
                    positive_score,
                    negative_score,
                )
                for rank, (negative_id, negative_score) in enumerate(in_window[:10], 1)
            ]
    return sorted(triplets)


@pytest.fixture(scope="module")
def clustered(spark):
    """Return vectors whose halves each lie near one of 16 centroids, and their index shard."""
    rng = np.random.default_rng(0)
    subvectors = [
        rng.normal(0, 60, (16, 8))[rng.integers(16, size=20_000)] for _ in range(2)
    ]
    vectors = (np.hstack(subvectors) + rng.normal(0, 2, (20_000, 16))).astype(np.int64)
    vectors_df = make_vectors_df(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    codebooks = multi_index.train_codebooks(
        vector_search.quantize_vectors(vectors_df, 1), 16, 16 * 2_000
    )
    return vectors, Cells.of(make_block(vectors), codebooks)


@pytest.mark.parametrize(
    ("settings", "limits"),
    [
        (MiningConfig(), SearchLimits()),
        (MiningConfig(n_codewords=3, sample_cells=200), SMALL_LIMITS),
    ],
    ids=["roomy", "tight"],
)
def test_edge_cases_match_brute_force(hot_spark, settings, limits):
    rows = make_edge_case_vectors()
    anchors = [row for row in rows if (row[0] or 0) % 20 == 0]
    triplets_df = mine_hard_negatives(
        make_vectors_df(hot_spark, rows),
        make_vectors_df(hot_spark, anchors),
        settings,
        limits,
    )
    assert (
        collect_sorted_tuples(triplets_df)
        == brute_force_hard_negatives(rows, anchors)
        != []
    )


def test_score_window_is_inclusive_and_empty_for_scores_below_zero(spark):
    values = {
        0: 1,
        1: 100,
        2: -100,
        3: 0,
        10: 91,
        11: 90,
        12: 30,
        13: 29,
        14: -50,
        15: 0,
    }
    rows = [(n, [value / 256], n // 10) for n, value in values.items()]
    triplets_df = mine_hard_negatives(
        make_vectors_df(spark, rows), make_vectors_df(spark, rows[:1])
    )
    expected = [(0, 1, 1, 11, 100, 90), (0, 1, 2, 12, 100, 30), (0, 3, 1, 15, 0, 0)]
    assert collect_sorted_tuples(triplets_df) == expected


def test_handles_high_dimensional_vectors_and_empty_input(spark):
    rows = [
        (n, [0.0] * 50_000 + [value], n // 2) for n, value in enumerate([1.0, 1.0, 0.5])
    ]
    vectors_df = make_vectors_df(spark, rows)
    empty_df = make_vectors_df(spark, [])
    assert (
        collect_sorted_tuples(mine_hard_negatives(vectors_df, vectors_df))
        == brute_force_hard_negatives(rows, rows)
        != []
    )
    assert (
        mine_hard_negatives(vectors_df, empty_df).isEmpty()
        and mine_hard_negatives(empty_df, vectors_df).isEmpty()
    )


def test_multi_sequence_yields_each_cell_once_in_descending_sum_order():
    first_scores = [9, 7, 7, 1, -4]
    second_scores = [5, 5, 2, -8]
    visited = list(multi_sequence(first_scores, second_scores))
    assert [total for total, _, _ in visited] == sorted(
        map(sum, product(first_scores, second_scores))
    )[::-1]
    assert sorted(cell[1:] for cell in visited) == list(product(range(5), range(4)))


def test_scores_are_within_cell_bounds(clustered):
    vectors, cells = clustered
    lower, upper = cells.half_bounds(vectors[:50])
    cell_ids = np.repeat(np.arange(len(cells.starts) - 1), np.diff(cells.starts))
    i, j = np.divmod(cell_ids, len(cells.second_radii))
    scores = vectors[:50] @ cells.vectors.T
    assert sorted(cells.ids) == list(range(len(vectors)))
    assert (lower[0][:, i] + lower[1][:, j] <= scores).all()
    assert (upper[0][:, i] + upper[1][:, j] >= scores).all()


def test_search_stops_early_with_exact_results_on_clustered_vectors(clustered):
    vectors, cells = clustered
    scores = vectors[:40] @ vectors.T
    positive_scores = np.outer(scores.max(axis=1), [1, 0.8])
    lower = (0.3 * positive_scores).astype(np.int64)
    upper = (0.9 * positive_scores).astype(np.int64)
    top_k = TopKTracker(lower, upper, 10)
    n_scores = search_cells(cells, make_block(vectors[:40]), top_k, is_negative)
    expected = []
    for anchor, window in np.ndindex(positive_scores.shape):
        order = np.argsort(-scores[anchor], kind="stable")
        sorted_scores = scores[anchor, order]
        in_window = (lower[anchor, window] <= sorted_scores) & (
            sorted_scores <= upper[anchor, window]
        )
        expected += order[in_window & (order != anchor)][:10].tolist()
    assert top_k.found(np.arange(40))["vec_id"].to_pylist() == expected
    assert n_scores < 0.15 * scores.size
