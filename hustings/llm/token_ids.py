"""Encode batches of text into token IDs using a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from hustings.llm import tasks

# Takes non-null texts; returns their concatenated token IDs and the offset of each text.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# On longer words, tiktoken may take quadratic time or overflow its stack.
_LONG_WORD_THRESHOLD = 2_000


def _extract_merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Map token bytes to IDs for a plain byte-level BPE with IDs in merge order, else None."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        != ("BPE", "ByteLevel", True)
        or any(
            [
                spec["normalizer"],
                pre_tokenizer["add_prefix_space"],
                *map(model.get, options),
            ]
        )
        or any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in spec["added_tokens"]
        )
    ):
        return None
    vocab = model["vocab"]
    vocab_size = 256 + len(model["merges"])
    if [vocab.get("".join(pair)) for pair in model["merges"]] != list(
        range(256, vocab_size)
    ):
        return None
    # Printable bytes map to themselves; the rest map to code points starting at 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable)), start=256)
    )
    token_ranks = {token: rank for token, rank in vocab.items() if rank < vocab_size}
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in token_ranks.items()
    }


def _concat_token_ids(sequences: list) -> tuple[np.ndarray, np.ndarray]:
    arrays = [np.asarray(ids, np.uint32) for ids in sequences]
    return np.concatenate([np.zeros(0, np.uint32), *arrays]), tasks.offsets(
        [*map(len, arrays)]
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that follows visible ASCII, a safe byte-level token boundary.

    Return the words and the index of each text's first word.
    """
    texts = pa.concat_arrays([texts.cast(pa.string())])
    text_offsets = tasks.offsets(pc.binary_length(texts).to_numpy())
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8, text_offsets[-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), buffer
    )
    return words, word_offsets.searchsorted(text_offsets)


class Vocabulary:
    """A tokenizer file, loaded once on the driver and serialized to the executors.

    A plain byte-level BPE encodes a word the same way regardless of context, so each distinct word
    in a batch is encoded once with ``tiktoken``, which is several times faster and produces the
    same IDs. All other tokenizer files fall back to the ``tokenizers`` library.
    """

    def __init__(self, path: str):
        self._json = Path(path).read_text("utf-8")
        spec = json.loads(self._json)
        self._ranks = _extract_merge_ranks(spec)
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}

    def _tokenizer(self) -> Callable[[str], list[int]]:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids

    def encoder(self) -> Encoder:
        """Return a function that encodes texts without truncating or adding special tokens."""
        if self._ranks is None:
            tokenize = self._tokenizer()
            return lambda texts: _concat_token_ids(
                [np.array(tokenize(text.as_py())) for text in texts]
            )

        encoding = tiktoken.Encoding(
            "words",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._added,
        )
        token_lengths = np.zeros(encoding.n_vocab, np.int32)
        token_lengths[list(self._ranks.values())] = [*map(len, self._ranks)]
        token_lengths[list(self._added.values())] = [
            len(token.encode()) for token in self._added
        ]

        get_tokenizer = cache(self._tokenizer)

        def encode_word(word: str) -> list[int]:
            if len(word) > _LONG_WORD_THRESHOLD:
                return get_tokenizer()(word)
            return encoding.encode(word, allowed_special="all")

        def encode_word_batch(words: pa.Array) -> pa.Array:
            joined = "".join(words.to_numpy(zero_copy_only=False))
            ids = (
                encoding.encode_to_numpy(joined, allowed_special="all")
                if joined
                else token_lengths[:0]
            )
            byte_offsets = tasks.offsets(pc.binary_length(words).to_numpy())
            token_offsets = tasks.offsets(token_lengths[ids]).searchsorted(byte_offsets)
            return pa.ListArray.from_arrays(token_offsets, ids.astype(np.uint32))

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            words, first_word_indices = _pretokenize(texts)
            dict_encoded = words.dictionary_encode()
            # Words with a safe boundary at both ends can be concatenated in any order.
            is_batchable = pc.match_substring_regex(
                dict_encoded.dictionary, r"(?s)^ .{0,200}[!-~]$"
            )
            batched_ids = encode_word_batch(
                dict_encoded.dictionary.filter(is_batchable)
            )
            remaining_words = dict_encoded.dictionary.filter(
                pc.invert(is_batchable)
            ).to_pylist()
            remaining_ids = pa.array(
                [*map(encode_word, remaining_words)], batched_ids.type
            )
            positions = (
                pc.rank(is_batchable, "descending").to_numpy().astype(np.int32) - 1
            )
            ids = pa.concat_arrays([batched_ids, remaining_ids]).take(
                positions[dict_encoded.indices.to_numpy()]
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy()[
                first_word_indices
            ].astype(np.int64)

        return encode
