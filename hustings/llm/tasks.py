"""Shared helpers for NumPy code in Spark tasks: batch slicing, tokenization and vector sums."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.sources.folders import materialize

# A vector of doubles serialised as bytes, keyed by a small unique integer.
PARTIAL_SUM_SCHEMA = "number long, vector binary"

_FAN_IN = 16


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches by row so that ``column`` holds at most ``size`` bytes plus one row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        _, starts = np.unique((np.cumsum(lengths) - lengths) // size, return_index=True)
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks and would otherwise hold their peak memory indefinitely.
        pa.default_memory_pool().release_unused()


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: each text's word count and each word's index in ``distinct``."""

    lengths: np.ndarray
    indexes: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace. Texts must not be null."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        indexes = encoded.indices.to_numpy()
        empty_positions = np.flatnonzero(
            indexes == pc.index(encoded.dictionary, "").as_py()
        )
        bounds = word_lists.offsets.to_numpy()
        lengths = np.diff(bounds - empty_positions.searchsorted(bounds))
        return cls(lengths, np.delete(indexes, empty_positions), encoded.dictionary)

    def rows(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def counts(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        return np.bincount(self.indexes, minlength=len(self.distinct))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each lowercased word."""
    lowercased = pc.utf8_lower(words).cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, lowercased), np.uint64).view(
        np.int64
    )


def make_partial_sum(number: int, vector: np.ndarray) -> pa.Table:
    """Build one input row for ``tree_sum``."""
    return pa.table({"number": [number], "vector": [vector.astype(float).tobytes()]})


def tree_sum(partial_sums: DataFrame) -> np.ndarray | None:
    """Sum vectors by tree aggregation, returning None for empty input.

    The ``number`` column determines the tree, so each task holds only a few vectors, only one is
    collected to the driver, and floating-point rounding is deterministic.
    """

    def sum_group(group: pa.Table) -> pa.Table:
        vectors = (
            np.frombuffer(data.as_buffer())
            for data in group.sort_by("number")["vector"]
        )
        return make_partial_sum(group["parent"][0].as_py(), sum(vectors))

    partial_sums = materialize(partial_sums)
    max_number = partial_sums.agg(F.max("number")).first()[0]
    if max_number is None:
        return None
    while max_number:
        grouped = partial_sums.withColumn(
            "parent", F.expr(f"number div {_FAN_IN}")
        ).groupBy("parent")
        partial_sums = grouped.applyInArrow(sum_group, PARTIAL_SUM_SCHEMA)
        max_number = max_number // _FAN_IN
    return np.frombuffer(partial_sums.collect()[0].vector)


def update(block: int, parameters: np.ndarray, weight: float) -> pa.Table:
    """Build a partial sum from one block's trained parameters, weighted by its example count."""
    return make_partial_sum(block, weight * np.append(parameters.astype(float), 1))


def average_parameters(updates: DataFrame, previous: np.ndarray) -> np.ndarray:
    """Return the weighted mean of the block parameters, or ``previous`` if there are no updates."""
    total = tree_sum(updates)
    return (
        previous if total is None else (total[:-1] / total[-1]).astype(previous.dtype)
    )
