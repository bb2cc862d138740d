"""Test batched text signals against a per-document reference implementation in pure Python."""

from __future__ import annotations

import math
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pytest import approx

from hustings.llm.text_signals import (
    CHARACTER_CLASSES,
    SIGNALS,
    SurprisalModel,
    fit_surprisal_model,
    compute_signals,
    text_signals,
    count_trigrams_and_words,
)
from tests.building import collect_sorted_tuples
from tests.llm.corpus import make_documents_df, make_edge_case_documents, generate_text


def symbol(byte):
    return (
        27 + byte % 37
        if byte > 127
        else string.ascii_lowercase.find(chr(byte).lower()) + 1
    )


def trigrams(words):
    padded_words = [[0, 0, *map(symbol, word), 0] for word in words]
    return [
        trigram
        for s in padded_words
        for trigram in zip(s, s[1:], s[2:])
        if trigram[1:] != (0, 0)
    ]


def buckets(words):
    normalized = (
        word.decode().strip(string.punctuation).replace("İ", "i").lower()
        for word in words
    )
    return [(xxhash.xxh3_64_intdigest(word.encode()) % 2**18,) for word in normalized]


def compute_centered_surprisals(ngrams, n_outcomes):
    """Map each n-gram to the mean-centered surprisal of its last element given its prefix."""
    counts = Counter(ngrams)
    context_counts = Counter(ngram[:-1] for ngram in ngrams)
    surprisals = {
        ngram: math.log((context_counts[ngram[:-1]] + n_outcomes) / (n + 1))
        for ngram, n in counts.items()
    }
    mean = sum(map(surprisals.get, ngrams)) / len(ngrams)
    return {ngram: value - mean for ngram, value in surprisals.items()}


def reference_text_signals(texts):
    texts = [(text or "").encode() for text in texts]
    corpus = b" ".join(texts).split()
    trigram_surprisals = compute_centered_surprisals(trigrams(corpus), 64)
    bucket_surprisals = compute_centered_surprisals(buckets(corpus), 2**18)
    for text in texts:
        words, lines = text.split(), [
            line for line in text.split(b"\n") if line.strip()
        ]
        n_words, n_bytes = len(words) + 5, len(text) + 30
        word_trigrams = [*zip(words, words[1:], words[2:])]
        yield [
            *[
                sum(map(text.count, chars.encode())) / n_bytes
                for chars in CHARACTER_CLASSES.values()
            ],
            sum(a == b for a, b in zip(words, words[1:])) / n_words,
            (len(words) - len(set(words))) / n_words,
            (max(Counter(words).values(), default=1) - 1) / n_words,
            (len(word_trigrams) - len(set(word_trigrams))) / n_words,
            (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_bytes,
            math.log(n_bytes / n_words),
            math.log(n_words),
            sum(map(trigram_surprisals.get, trigrams(words)))
            / (len(trigrams(words)) + 6),
            sum(map(bucket_surprisals.get, buckets(words))) / n_words,
        ]


def test_signals_match_reference_for_edge_cases_and_random_text(hot_spark):
    rng, fragments = random.Random(0), [
        *" \n\n\t\ra.É7|(!#",
        "a ",
        "a b\n",
        "The ",
        "中",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(120)]
    texts += [text for _, text in make_edge_case_documents()]
    docs_df = make_documents_df(hot_spark, [*enumerate(texts)])
    actual = collect_sorted_tuples(
        docs_df.select("doc_id", text_signals(fit_surprisal_model(docs_df)))
    )
    assert np.array([row[1] for row in actual]) == approx(
        np.array([*reference_text_signals(texts)]), abs=1e-6
    )


def test_substitution_cipher_changes_only_surprisal_signals():
    texts = [generate_text(n, 300) for n in range(200)]
    ciphertext = texts[0].translate(
        str.maketrans(string.ascii_lowercase, string.ascii_lowercase[::-1])
    )
    plain_signals, cipher_signals = compute_signals(
        pa.array([texts[0], ciphertext]),
        SurprisalModel.of(count_trigrams_and_words(pa.array(texts))),
    )
    assert {
        name for name, delta in zip(SIGNALS, cipher_signals - plain_signals) if delta
    } == {"odd_spelling", "odd_words"}
    assert min(cipher_signals[-2:] - plain_signals[-2:]) > 1


def test_batch_of_null_and_empty_texts():
    model = SurprisalModel.of(count_trigrams_and_words(pa.array([""])))
    assert (
        compute_signals(pa.array([None, ""]), model)[:, :-4].tolist()
        == [[0] * (len(SIGNALS) - 4)] * 2
    )
