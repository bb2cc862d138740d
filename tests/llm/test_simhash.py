"""Test SimHash fingerprints and multi-index search against bitwise and all-pairs references."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from hustings.llm import jobs, simhash
from tests.building import collect_tuples
from tests.events import recorded
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(1, len(words) - 3) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance=4):
    pairs = itertools.combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_simhash_clusters(docs):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    fingerprints = [fp for _, fp in doc_fingerprints]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    for doc_id, fp in doc_fingerprints:
        ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in components[fp] and other_id is not None
        ]
        yield doc_id, f"{fp:016x}", min(ids, default=None)


@pytest.mark.parametrize(
    ("n_segments", "distance", "max_bucket"),
    [
        (None, 4, None),
        (2, 4, None),
        (4, 6, None),
        (3, 0, None),
        (3, 4, 5),
        (3, 4, 0),
        (3, 3, 0),
    ],
)
def test_search_components_match_brute_force(
    hot_spark, n_segments, distance, max_bucket
):
    rng, fingerprints = random.Random(distance), set()
    for n in range(250):
        centre = rng.getrandbits(64)
        bit_flips = [
            rng.sample(range(64), distance + n % 2) for _ in range(1 if n else 60)
        ]
        fingerprints |= {
            centre,
            *[centre ^ sum(1 << bit for bit in bits) for bits in bit_flips],
        }
    fingerprints = [fp - 2**63 for fp in fingerprints | set(range(64))]
    fingerprints_df = hot_spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = collect_tuples(
        simhash.find_connecting_links(fingerprints_df, distance, n_segments, max_bucket)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_dense_cluster_is_connected_with_few_edges(spark):
    edges = collect_tuples(
        simhash.find_connecting_links(spark.range(2**11).toDF("fingerprint"))
    )
    assert len(edges) < 8 * 2**11 < len(find_near_duplicate_pairs(range(2**11))) / 30
    assert len(set(find_connected_components(range(2**11), edges).values())) == 1


def test_oversized_bucket_connects_to_smaller_and_larger_singletons(spark):
    centre = 1 << 1 | 1 << 30 | 1 << 50
    dense_cluster = [centre | n << 8 for n in range(16)]
    smaller_fp = 0
    larger_fp = centre | 1 << 2 | 1 << 31 | 1 << 51
    distant_fp = -1
    fingerprints = [*dense_cluster, smaller_fp, larger_fp, distant_fp]
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = collect_tuples(
        simhash.find_connecting_links(fingerprints_df, n_segments=3, max_bucket=10)
    )
    assert find_connected_components(fingerprints, edges)[centre] == {
        *dense_cluster,
        smaller_fp,
        larger_fp,
    }


def test_oversized_bucket_joins_and_shuffles_scale_linearly(spark, tmp_path):
    def count_joined_and_shuffled_rows(size):
        with recorded(spark, tmp_path / str(size)) as metrics:
            fingerprints_df = spark.range(size).toDF("fingerprint")
            edges = collect_tuples(
                simhash.find_connecting_links(
                    fingerprints_df, max_distance=2, max_bucket=100
                )
            )
        assert len(set(find_connected_components(range(size), edges).values())) == 1
        return sum(metrics.joins()), sum(metrics.shuffles())

    for size in (2**9, 2**11):
        n_joined, n_shuffled = count_joined_and_shuffled_rows(size)
        assert n_joined <= 3 * size and n_shuffled <= 80 * size


def test_clusters_match_reference_for_edge_cases_and_near_duplicates(hot_spark):
    original = generate_text("original", 900)
    docs = [
        *make_edge_case_documents(),
        (None, original),
        (3, "Short ONE"),
        (2, " short\tone\n"),
    ]
    docs += [(50 - n, f"{original} {n}") for n in range(12)] + [
        (60 + n, "same") for n in range(20)
    ]
    rows = simhash.find_near_duplicate_groups(
        make_documents_df(hot_spark, docs)
    ).collect()
    actual = [
        (row.doc_id, f"{row.fingerprint % 2**64:016x}", row.component_id)
        for row in rows
    ]
    assert Counter(actual) == Counter(reference_simhash_clusters(docs))
    assert Counter(row.component_id for row in rows)[39] == 13


def test_deduplication_keeps_one_row_per_cluster(spark):
    retained_rows = simhash.drop_near_duplicates(
        make_documents_df(spark, make_edge_case_documents())
    ).collect()
    expected = [9000, 9003, 9004, 9004, 9005, None, -7]
    assert Counter(row.doc_id for row in retained_rows) == Counter(expected)
    assert_extra_columns_preserved(retained_rows)


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_job_matches_reference_on_full_table(spark, small_dir):
    actual = collect_tuples(jobs.simhash_groups(spark, small_dir))
    assert Counter(actual) == Counter(
        reference_simhash_clusters(read_stored_rows(small_dir))
    )
    assert any(doc_id != component_id for doc_id, _, component_id in actual)


def test_skewed_duplicates_are_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = make_documents_df(
        session,
        [(n, generate_text(n if n % 2 else "copied", 12)) for n in range(4_000)],
    )
    duplicates_df = simhash.find_near_duplicate_groups(docs_df).filter(
        "component_id = 0"
    )
    partition_sizes = [
        row["count"]
        for row in duplicates_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2_000 and max(partition_sizes) <= 1_000
