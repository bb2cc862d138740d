"""Test top-k search against brute force and check threshold-based early termination."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from hustings.llm import jobs
from hustings.llm.threshold_search import SortedLists, search_lists, find_top_matches
from hustings.llm.vector_search import HIGHEST, SearchLimits, inner_products
from tests.building import collect_sorted_tuples
from tests.events import recorded
from tests.llm.corpus import assert_matches_reference_sql, read_stored_rows
from tests.llm.vectors import (
    SMALL_LIMITS,
    make_block,
    make_vectors_df,
    make_edge_case_vectors,
    make_unbounded_leaders,
    rank_by_score,
    quantize_valid_vectors,
)

SHAPES = st.tuples(st.integers(4, 40), st.integers(1, 4))


def brute_force_top_k(rows, queries, k=10):
    rows = quantize_valid_vectors(rows, 1024)
    return sorted(
        (query_id, rank, *match)
        for query_id, query, _ in quantize_valid_vectors(queries, 1024)
        for rank, match in enumerate(
            rank_by_score(query, [r for r in rows if r[0] != query_id])[:k], 1
        )
    )


def run_shard_search(rows, queries, top_k):
    """Search one shard and return the matched IDs for all queries and the fraction of pairs scored."""
    n_scores = search_lists(
        SortedLists.of(make_block(rows)), make_block(queries, 10**6), top_k
    )
    ids = top_k.found(np.arange(len(queries)))["vec_id"].to_numpy()
    return ids.tolist(), n_scores / len(rows) / len(queries)


def exact_top_k_ids(rows, queries, k):
    return np.argsort(-(queries @ rows.T), kind="stable")[:, :k].ravel().tolist()


@pytest.mark.parametrize(
    "limits", [SearchLimits(), SMALL_LIMITS], ids=["roomy", "tight"]
)
def test_search_matches_brute_force_on_edge_case_rows(hot_spark, limits):
    rows = make_edge_case_vectors()
    queries = [row for row in rows if (row[0] or 0) % 20 == 0]
    matches_df = find_top_matches(
        make_vectors_df(hot_spark, rows),
        make_vectors_df(hot_spark, queries),
        limits=limits,
    )
    assert collect_sorted_tuples(matches_df) == brute_force_top_k(rows, queries)


def test_small_and_empty_inputs(spark):
    rows = [(0, [1.0], 0), (1, [-1.0] * 50_000, 0), (2, [0.5], 0)]
    vectors_df = make_vectors_df(spark, rows)
    empty_df = make_vectors_df(spark, [])
    assert collect_sorted_tuples(
        find_top_matches(vectors_df, vectors_df)
    ) == brute_force_top_k(rows, rows)
    for matches_df in (
        find_top_matches(vectors_df, empty_df),
        find_top_matches(empty_df, vectors_df),
    ):
        assert matches_df.isEmpty() and matches_df.columns == [
            "query_id",
            "rank",
            "vec_id",
            "score",
        ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(arrays(np.int64, SHAPES, elements=st.integers(-3, 3)))
def test_early_termination_preserves_exact_top_k_and_tie_breaking(vectors):
    rows, queries = vectors[1:], vectors[:1]
    assert run_shard_search(rows, queries, make_unbounded_leaders(1, 3))[
        0
    ] == exact_top_k_ids(rows, queries, 3)


def test_low_dimensional_search_prunes_most_rows():
    vectors = np.random.default_rng(0).normal(0, 300, (20_050, 4)).astype(np.int64)
    ids, scored_fraction = run_shard_search(
        vectors[50:], vectors[:50], make_unbounded_leaders(50, 10)
    )
    assert (
        ids == exact_top_k_ids(vectors[50:], vectors[:50], 10) and scored_fraction < 0.3
    )


def test_lower_bound_from_other_shards_terminates_query_immediately():
    vectors = np.random.default_rng(0).integers(-100, 100, (5_001, 8))
    ids, scored_fraction = run_shard_search(
        vectors[1:], vectors[:1], make_unbounded_leaders(1, 10, floor=10**6)
    )
    assert ids == [] and scored_fraction <= 8 / 5_000


@pytest.mark.parametrize("size", [10**3, 10**7, 10**9])
def test_inner_products_are_exact_across_magnitudes(size):
    left, right = np.random.default_rng(0).integers(-size, size, (2, 20, 8))
    expected = left.astype(object) @ right.astype(object).T
    assert inner_products(left, right).astype(np.int64).tolist() == expected.tolist()


def test_inner_products_saturate_on_int64_overflow():
    vectors = np.array([[2**40], [-(2**40)], [3]])
    assert inner_products(vectors[:1], vectors).tolist() == [
        [HIGHEST, -HIGHEST, 3 * 2**40]
    ]


def test_later_waves_emit_few_candidates_and_corpus_is_not_shuffled(spark, tmp_path):
    rng = np.random.default_rng(0)
    rows = [
        (n, vector, 0) for n, vector in enumerate(rng.normal(size=(30_000, 3)).tolist())
    ]
    make_vectors_df(spark, rows).repartition(128).write.parquet(f"{tmp_path}/in")
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 128)
    vectors_df = session.read.parquet(f"{tmp_path}/in")

    def run_search(name, limits):
        with recorded(session, tmp_path / name) as metrics:
            matches = collect_sorted_tuples(
                find_top_matches(
                    vectors_df, vectors_df.filter("vec_id < 5"), limits=limits
                )
            )
        return matches, max(metrics.shuffles())

    single_wave = run_search("at_once", SearchLimits())
    multi_wave = run_search("in_waves", SearchLimits(wave_rows=400))
    assert single_wave == (brute_force_top_k(rows, rows[:5]), 128 * 5 * 10)
    assert multi_wave[0] == single_wave[0] and multi_wave[1] < single_wave[1] / 4


def test_job_matches_reference_on_full_table(spark, medium_dir):
    rows = read_stored_rows(medium_dir, "embeddings", ["vec_id", "embedding", "label"])
    matches_df = jobs.nearest_vectors(spark, medium_dir)
    assert collect_sorted_tuples(matches_df) == brute_force_top_k(
        rows, [row for row in rows if row[0] % 100 == 0]
    )
    assert_matches_reference_sql(matches_df, jobs.nearest_vectors, medium_dir)
