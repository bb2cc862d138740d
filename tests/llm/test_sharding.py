"""Test rendezvous sharding: weighted distribution, minimal reassignment and contiguous slots."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from hustings.llm import jobs
from hustings.llm.sharding import assign_shards, rendezvous_shard
from tests.building import collect_tuples
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    read_stored_rows,
)


def reference_rendezvous_shard(key, weights):
    key_hash = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)

    def score_shard(shard):
        seed = xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), 42)
        bits = xxhash.xxh64_intdigest(key_hash.to_bytes(8, "little"), seed) >> 12
        return -weights[shard] / math.log((bits + 0.5) / 2**52)

    return max(range(len(weights)), key=score_shard)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_follow_weights_with_minimal_reassignment(spark):
    layouts = [[1, 2, 1, 4], [1, 2, 1, 4, 2], [1, 0, 1, 4]]
    rows = collect_tuples(
        spark.range(40_000).select(*[rendezvous_shard("id", w) for w in layouts])
    )
    for shards, weights in zip(zip(*rows), layouts):
        fractions = [shards.count(shard) / len(rows) for shard in range(len(weights))]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.01
        )
    assert {after_add for shard, after_add, _ in rows if after_add != shard} == {4}
    assert {shard for shard, _, after_remove in rows if after_remove != shard} == {1}


def test_edge_case_rows_and_hot_key_get_unique_slots(spark):
    docs_df = make_documents_df(
        spark, [*make_edge_case_documents(), *[(5, "same")] * 300]
    )
    rows = assign_shards(
        docs_df.withColumn("tags", F.create_map()), [1, 3, 2]
    ).collect()
    assert len(rows) == 311
    assert all(
        row.shard == reference_rendezvous_shard(row.doc_id, [1, 3, 2]) for row in rows
    )
    assert_contiguous_slots(rows)
    assert_extra_columns_preserved(rows, ["shard", "slot"])


def test_single_shard_slot_assignment_is_distributed_across_tasks(spark):
    sharded_df = assign_shards(spark.range(5_000), [1], key="id")
    rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < 1_500
    assert [row.slot for row in rows] == list(range(5_000))


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert assign_shards(make_documents_df(spark, []), [1, 1]).isEmpty()
    for weights in ([], [0, 0], [1, -1], [math.nan]):
        with pytest.raises(ValueError, match="weights"):
            rendezvous_shard("doc_id", weights)


def test_job_reports_sizes_checksums_and_resharded_assignments(
    spark, small_dir, tmp_path
):
    docs = read_stored_rows(small_dir) + make_edge_case_documents()
    make_documents_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.shard_assignments(spark, str(tmp_path)).collect()
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = Counter(
        (doc_id, len(data) + 1, zlib.crc32(data), "key")
        for doc_id, data in encoded_docs
    )
    assert Counter(row[:4] for row in rows) == expected
    for row in rows:
        assert [row.shard, row.grown_shard] == [
            reference_rendezvous_shard(row.doc_id, [1] * n) for n in (8, 9)
        ]
    assert_contiguous_slots(rows)
