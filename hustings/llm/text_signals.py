"""Language-agnostic text quality features, computed in batches.

Most are surface statistics, such as character class and repetition ratios. The other two measure
character trigram surprisal and word surprisal against corpus-wide frequencies, which distinguishes
natural language from gibberish with similar surface statistics.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm import documents, tasks
from hustings.llm.tasks import TokenizedTexts

CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "brackets": "()[]{}\"'",
    "separators": "|/\\_=~-",
    "symbols": "#$%&*+<>@^`",
    "line_breaks": "\n",
}
SIGNALS = (
    *CHARACTER_CLASSES,
    "doubled_words",
    "repeated_words",
    "commonest_word",
    "repeated_triples",
    "repeated_lines",
    "word_length",
    "length",
    "odd_spelling",
    "odd_words",
)

# Ratios are smoothed with this many extra plain words to avoid extreme values for short texts.
# Character trigram surprisal is smoothed with just one, since every letter is an observation.
_PADDING_WORDS = 5
_PLAIN_WORD_BYTES = 6

# Words are hashed to buckets and bytes mapped to a small alphabet, so both tables are fixed-size.
_WORD_BUCKETS = 2**18
_N_SYMBOLS = 64

_SLICE_BYTES = 4_000_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BYTE_TO_CLASS = np.zeros(256, np.uint8)
for _number, _members in enumerate(CHARACTER_CLASSES.values(), 1):
    _BYTE_TO_CLASS[[*_members.encode()]] = _number

# A-Z in either case map to 1-26, non-ASCII bytes share the higher symbols, and the rest map to 0.
_BYTE_TO_SYMBOL = np.zeros(256, np.int32)
_BYTE_TO_SYMBOL[[*string.ascii_letters.encode()]] = 1 + np.arange(52) % 26
_BYTE_TO_SYMBOL[128:] = 27 + np.arange(128, 256) % (_N_SYMBOLS - 27)


def _flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and the byte length of each text."""
    sizes = pc.binary_length(texts).to_numpy()
    return (
        np.frombuffer(pa.concat_arrays([texts]).buffers()[2], np.uint8, sizes.sum()),
        sizes,
    )


def _extract_trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbol trigrams that end at or just after a letter, and their word indices."""
    data, sizes = _flatten_bytes(
        pc.binary_join_element_wise("  ", words.cast(pa.string()), " ", "")
    )
    symbols = _BYTE_TO_SYMBOL[data]
    pos = np.flatnonzero(symbols[2:] | symbols[1:-1])
    trigrams = (symbols[pos] * _N_SYMBOLS + symbols[pos + 1]) * _N_SYMBOLS + symbols[
        pos + 2
    ]
    return trigrams, np.repeat(np.arange(len(words)), sizes)[pos + 2]


def _hash_to_buckets(words: pa.Array) -> np.ndarray:
    return tasks.hash_words(pc.ascii_trim(words, string.punctuation)) % _WORD_BUCKETS


class SurprisalModel(NamedTuple):
    """Mean-centred surprisal, in nats, of each trigram's last symbol and of each word."""

    trigrams: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> SurprisalModel:
        """Build a model from ``count_trigrams_and_words`` output, with add-one smoothing."""

        def compute_surprisal(table: np.ndarray) -> np.ndarray:
            nats = np.log((table + 1).sum(axis=1, keepdims=True) / (table + 1))
            return (
                (nats - (table * nats).sum() / max(table.sum(), 1))
                .ravel()
                .astype(np.float32)
            )

        trigrams, words = np.split(counts, [_N_SYMBOLS**3])
        return cls(
            compute_surprisal(trigrams.reshape(-1, _N_SYMBOLS)),
            compute_surprisal(words[None]),
        )


def count_trigrams_and_words(texts: pa.Array) -> np.ndarray:
    """Return one array of symbol trigram counts followed by word bucket counts."""
    words = TokenizedTexts.of(texts)
    counts, (trigrams, word_indices) = words.counts(), _extract_trigrams(words.distinct)
    bucket_counts = np.bincount(_hash_to_buckets(words.distinct), counts, _WORD_BUCKETS)
    return np.append(
        np.bincount(trigrams, counts[word_indices], _N_SYMBOLS**3), bucket_counts
    )


def fit_surprisal_model(docs: DataFrame) -> SurprisalModel:
    """Fit a surprisal model on the full text of all documents. Each task emits one count table."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = tasks.slice_batches(batches, "text", _SLICE_BYTES)
        total = sum(count_trigrams_and_words(batch["text"]) for batch in slices)
        if np.any(total):
            yield from tasks.make_partial_sum(
                TaskContext.get().partitionId(), total
            ).to_batches()

    texts = docs.select(documents.text_or_empty().alias("text"))
    counts = tasks.tree_sum(texts.mapInArrow(count_partition, tasks.PARTIAL_SUM_SCHEMA))
    return SurprisalModel.of(
        np.zeros(_N_SYMBOLS**3 + _WORD_BUCKETS) if counts is None else counts
    )


def _count_character_classes(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return character counts with one row per class and one column per text."""
    classes = _BYTE_TO_CLASS[data]
    n_classes = len(CHARACTER_CLASSES)
    pos = np.flatnonzero(classes > 0)
    rows = np.repeat(
        np.arange(len(sizes)), np.diff(pos.searchsorted(tasks.offsets(sizes)))
    )
    counts = np.bincount(
        rows * n_classes + classes[pos] - 1, minlength=len(sizes) * n_classes
    )
    return counts.reshape(-1, n_classes).T


def _count_repetitions(words: TokenizedTexts) -> list[np.ndarray]:
    """Count repeats per text of: the previous word, any word, the top word and word trigrams."""
    rows = words.rows()
    codes = words.indexes.astype(np.uint64)
    n_texts = len(words.lengths)
    code_bits = np.uint64(64 - n_texts.bit_length())
    row_prefixes = rows.astype(np.uint64) << code_bits

    def count_repeats(keys: np.ndarray) -> np.ndarray:
        repeats = keys[1:][keys[1:] == keys[:-1]]
        return np.bincount((repeats >> code_bits).astype(int), minlength=n_texts)

    sorted_keys = np.sort(row_prefixes | codes)
    distinct, counts = np.unique(sorted_keys, return_counts=True)
    max_repeats = np.zeros(n_texts, int)
    np.maximum.at(max_repeats, (distinct >> code_bits).astype(int), counts - 1)

    hashes = (
        (codes[:-2] * _HASH_MULTIPLIER + codes[1:-1]) * _HASH_MULTIPLIER + codes[2:]
    ) * _HASH_MULTIPLIER
    trigrams = (row_prefixes[2:] | hashes >> np.uint64(64) - code_bits)[
        rows[2:] == rows[:-2]
    ]
    return [
        count_repeats(row_prefixes | codes),
        count_repeats(sorted_keys),
        max_repeats,
        count_repeats(np.sort(trigrams)),
    ]


def _count_repeated_line_bytes(texts: pa.Array) -> np.ndarray:
    """Count the bytes in non-blank lines that duplicate an earlier line of the same text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten().dictionary_encode()
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )
    sizes = is_non_blank * pc.binary_length(lines.dictionary).to_numpy()
    keys = np.sort(
        pc.list_parent_indices(line_lists).to_numpy() * len(sizes)
        + lines.indices.to_numpy()
    )
    rows, codes = np.divmod(keys[1:][keys[1:] == keys[:-1]], len(sizes))
    return np.bincount(rows, sizes[codes], len(texts))


def compute_signals(texts: pa.Array, model: SurprisalModel) -> np.ndarray:
    """Compute one row of ``SIGNALS`` per text, without truncation. Null is treated as empty."""
    texts = texts.fill_null("")
    words, (data, sizes) = TokenizedTexts.of(texts), _flatten_bytes(texts)
    n_words = words.lengths + _PADDING_WORDS
    rows = words.rows()
    n_bytes = sizes + _PADDING_WORDS * _PLAIN_WORD_BYTES

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, word_values[words.indexes], len(texts))

    trigrams, word_indices = _extract_trigrams(words.distinct)
    n_symbols = (
        sum_per_text(np.bincount(word_indices, minlength=len(words.distinct)))
        + _PLAIN_WORD_BYTES
    )
    return np.column_stack(
        [
            *_count_character_classes(data, sizes) / n_bytes,
            *[count / n_words for count in _count_repetitions(words)],
            _count_repeated_line_bytes(texts) / n_bytes,
            np.log(n_bytes / n_words),
            np.log(n_words),
            sum_per_text(
                np.bincount(word_indices, model.trigrams[trigrams], len(words.distinct))
            )
            / n_symbols,
            sum_per_text(model.words[_hash_to_buckets(words.distinct)]) / n_words,
        ]
    )


def text_signals(model: SurprisalModel) -> Column:
    """Return the ``SIGNALS`` of the ``text`` column as an array."""

    @F.arrow_udf("array<double>")
    def extract_signals(texts: pa.Array) -> pa.Array:
        slices = tasks.slice_batches(
            [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
        )
        values = np.concatenate(
            [compute_signals(batch["text"], model) for batch in slices], axis=None
        )
        return pa.ListArray.from_arrays(
            len(SIGNALS) * np.arange(len(texts) + 1), values
        )

    return extract_signals("text")
