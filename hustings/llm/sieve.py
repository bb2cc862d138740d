"""Prefilter joins with a fixed-size, single-hash Bloom filter to avoid shuffling unmatched rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.documents import document_key, unique_column_name
from hustings.sources.folders import materialize

# The bitmap has at most this many 64-bit words for any number of keys, so it is safe to broadcast.
_CELLS = 2**22


def split(
    df: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``lookup`` and definite non-matches.

    Each output rereads ``df`` and ``lookup``, and neither shuffles ``df``. The first still needs an
    exact join: the false positive rate is about 4% at ten million lookup keys, and nearly 100% at a
    billion.
    """
    key_hash = F.xxhash64(*key)
    word_index = F.shiftright(key_hash, 6).bitwiseAND(_CELLS - 1)
    bit = key_hash.bitwiseAND(63).cast("int")
    index_col = unique_column_name(df, "_cell")
    mask_col = unique_column_name(df, "_marks")
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    bitmap = F.broadcast(
        lookup.groupBy(word_index.alias(index_col)).agg(mask.alias(mask_col))
    )
    is_bit_set = (word_index == F.col(index_col)) & (F.getbit(mask_col, bit) == 1)
    return df.join(bitmap, is_bit_set, "left_semi"), df.join(
        bitmap, is_bit_set, "left_anti"
    )


def drop_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose document key is in ``excluded.doc``, shuffling only candidate matches."""
    key = unique_column_name(docs, "_doc")
    excluded_keys = materialize(excluded.select(F.col("doc").alias(key)))
    candidates, unmatched = split(
        docs.withColumn(key, document_key()), excluded_keys, [key]
    )
    return unmatched.unionByName(candidates.join(excluded_keys, key, "left_anti")).drop(
        key
    )
