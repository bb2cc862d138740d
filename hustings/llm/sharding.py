"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each key is assigned to the shard with the highest score. A score depends only on the key, the shard
index and the shard weight. Adding a shard therefore moves records only to that shard, and setting a
shard's weight to zero moves only that shard's records.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.operators.skew import with_position_in_large_groups

_FRACTION_BITS = 52


def rendezvous_shard(key: Column | str, weights: Sequence[float]) -> Column:
    """Return the shard index for ``key``. Keys are distributed in proportion to the weights.

    Keys are hashed as strings, so widening the column type does not change their shard.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    key_hash = F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))

    def score_shard(weight: Column, shard: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(shard, key_hash), 64 - _FRACTION_BITS)
        uniform = (bits + 0.5) / float(2**_FRACTION_BITS)
        return F.struct((-weight / F.ln(uniform)).alias("bid"), shard.alias("shard"))

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    records: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, a contiguous zero-based position in that shard.

    Slots are ordered by a hash of the key, so each shard is in pseudorandom order, and records that
    stay in a shard keep their relative order when shards are added. Each shard is numbered by many
    tasks in parallel. The result is sorted by shard and slot, ready for
    ``write.partitionBy("shard")``.

    Null is a valid key. Records with equal keys, including duplicate rows, share a shard and get
    consecutive slots, ordered by the tie-breaker columns in ``ties``. Other columns of any type are
    passed through; existing ``shard`` and ``slot`` columns are overwritten. Empty input returns no
    rows.
    """
    sort_key = F.struct(
        F.xxhash64(F.col(key).cast("string"), F.lit("slot")), key, *ties
    )
    sharded = records.select(
        F.struct("*").alias("record"),
        rendezvous_shard(key, weights).alias("shard"),
        sort_key.alias("order"),
        # Lets the sort split a hot key across partitions.
        F.spark_partition_id().alias("origin"),
    )
    numbered = with_position_in_large_groups(sharded, ["shard"], ["order", "origin"])
    record = F.col("record").withField("shard", F.col("shard"))
    return numbered.select(
        record.withField("slot", F.col("position") - 1).alias("r")
    ).select("r.*")
