"""Test tokenizer parity, lossless sequence packing and the quality of genetic bin packing."""

from __future__ import annotations

import os
import random
import sys
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hustings.llm import jobs, packing
from hustings.llm.genetic_bins import Island
from hustings.llm.token_ids import Vocabulary
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(texts, name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    batch = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in batch]


def pieces(docs, capacity):
    for (doc_id, _), ids in zip(docs, encode_texts([text for _, text in docs])):
        ends = range(len(ids) + 1, 0, -capacity)[::-1]
        for piece_idx, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_idx, start, end - start, np.array(
                [*ids, 0][start:end], "<u4"
            ).tobytes()


def get_packed_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for sequence_rows in sequences.values():
        *offsets, total = accumulate((row.length for row in sequence_rows), initial=0)
        assert [row.offset for row in sequence_rows] == offsets and total <= capacity
    return sequences


def make_triplet_lengths(n_bins):
    """Return lengths whose triplets exactly fill bins of 1,000 (hard for best-fit decreasing)."""
    rng, lengths = random.Random(0), []
    for _ in range(n_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    return sorted(lengths, reverse=True)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    fragments = [
        *"   \n\r\t\x0b\x1c\x85\xa0 'sta1.é中",
        "'ll",
        "<|endoftext|>",
        " the",
        "\0",
        "😀",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=n % 30)) for n in range(5_000)]
    texts += [text or "" for _, text in make_edge_case_documents()] + ["ab" * 20_000]
    encode = Vocabulary(tokenizer_path(name)).encoder()
    for batch in (texts, ["", ""], [f"a{' ' * 5_000}b c"]):
        ids, offsets = encode(pa.array(["cut off", *batch])[1:])
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == encode_texts(batch, name)


def test_unicode_splitting_matches_reference_tokenizer():
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0x34000, sys.maxunicode, 997),
    ]
    texts = [
        "".join(f"{chr(n)}'s " for n in batch)
        for batch in np.array_split(code_points, 200)
    ]
    ids, _ = Vocabulary(tokenizer_path()).encoder()(pa.array(texts))
    assert np.array_equal(ids, [*chain(*encode_texts(texts))])


def test_crossover_injects_full_bins_and_displaces_items_from_conflicting_bins():
    island = Island([6, 5, 5, 4, 3], 10, "seed")
    parent_a = [(3, (4,)), (5, (2,)), (6, (0,)), (9, (1, 3))]
    parent_b = [(5, (1,)), (5, (2,)), (3, (4,)), (10, (0, 3))]
    bins, displaced = island.crossover(parent_a, parent_b)
    assert (bins, displaced) == ([(3, (4,)), (5, (2,)), (10, (0, 3))], [1])
    assert island.best_fit(bins, displaced) == [(3, (4,)), (10, (0, 3)), (10, (1, 2))]


def test_genetic_search_uses_fewer_sequences_than_best_fit_decreasing(spark):
    lengths = make_triplet_lengths(60)
    n_greedy_bins = len(Island(lengths, 1000, "").best_fit([], range(len(lengths))))
    items_df = make_documents_df(
        spark, [(length, None) for length in lengths], "length"
    )
    rows = packing.pack(
        items_df, 1000, packing.GeneticSearchConfig(islands=3, epochs=3, children=60)
    ).collect()
    assert sorted((row.length for row in rows), reverse=True) == lengths
    assert len(get_packed_sequences(rows, 1000)) <= 63 < 68 <= n_greedy_bins
    assert_extra_columns_preserved(rows)


@cache
def fewest_bins(lengths, loads=()):
    """Return the minimum number of bins of capacity 100, found by exhaustive search."""
    if not lengths:
        return len(loads)
    bins = enumerate((*loads, 0))
    candidates = [(*loads[:i], load + lengths[0], *loads[i + 1 :]) for i, load in bins]
    return min(
        fewest_bins(lengths[1:], (*sorted(new_loads),))
        for new_loads in candidates
        if max(new_loads) <= 100
    )


def test_finds_optimum_on_small_inputs_even_when_best_fit_decreasing_does_not():
    rng, n_hard_cases = random.Random(0), 0
    for case in range(150):
        lengths = tuple(sorted((rng.randint(18, 52) for _ in range(10)), reverse=True))
        island = Island(lengths, 100, str(case))
        n_hard_cases += len(island.best_fit([], range(10))) > fewest_bins(lengths)
        island.found(3)
        island.evolve(3, 100)
        assert len(island.population[0]) == fewest_bins(lengths), lengths
    assert n_hard_cases >= 10


def test_crossover_uses_fewer_bins_than_mutation_alone():
    class MutationOnlyIsland(Island):
        def crossover(self, parent_a, parent_b):
            return parent_a, []

    def evolve_and_count_bins(island_cls):
        island = island_cls(make_triplet_lengths(1_666), 1000, "seed")
        island.found(3)
        island.evolve(3, 24)
        return len(island.population[0])

    assert (
        evolve_and_count_bins(Island) < evolve_and_count_bins(MutationOnlyIsland) - 20
    )


def test_best_packing_migrates_to_next_island(spark, monkeypatch):
    run_epoch = packing._epoch
    inputs = []
    outputs = []

    def spy_epoch(islands, population_df, *args):
        packings_df = run_epoch(islands, population_df, *args)
        inputs.append(sorted((row.island, row.bins) for row in population_df.collect()))
        outputs.append(packings_df.collect())
        return packings_df

    monkeypatch.setattr(packing, "_epoch", spy_epoch)
    items_df = make_documents_df(
        spark, [(length, None) for length in make_triplet_lengths(200)], "length"
    )
    packing.pack(items_df, 1000, packing.GeneticSearchConfig(islands=3, children=5))
    migrants = [((row.island + 1) % 3, row.bins) for row in outputs[0] if row.rank == 0]
    assert inputs == [
        [],
        sorted([(row.island, row.bins) for row in outputs[0]] + migrants),
    ]
    best_sizes = {row.island: len(row.bins) for row in outputs[1] if row.rank == 0}
    assert len(migrants) == 3 and all(
        best_sizes[island] <= len(bins) for island, bins in migrants
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    docs = make_edge_case_documents() + [(n, generate_text(n, n)) for n in range(80)]
    docs += [(100 + n, " a" * (126 + n)) for n in range(3)]
    pieces_df = packing.tokenize_into_pieces(
        make_documents_df(spark, docs), capacity=128
    )
    config = packing.GeneticSearchConfig(region_pieces=30)
    rows = packing.pack(pieces_df, 128, config).collect()
    assert Counter(row[:5] for row in rows) == Counter(pieces(docs, 128))
    sequences = packing.build_sequences(pieces_df, 128, config).collect()
    assert {row.sequence_id: (row.ids, row.doc_ids) for row in sequences} == {
        sequence_id: (
            b"".join(row.ids for row in sequence_rows),
            [row.doc_id for row in sequence_rows],
        )
        for sequence_id, sequence_rows in get_packed_sequences(rows, 128).items()
    }


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert jobs.build_packing_manifest(make_documents_df(spark, [])).isEmpty()
    for length in (None, 0, 11):
        with pytest.raises(ValueError, match="from 1 to 10"):
            packing.pack(make_documents_df(spark, [(length, None)], "length"), 10)


def test_job_packs_within_one_sequence_of_lower_bound(spark, medium_dir):
    rows = jobs.packed_pieces(spark, medium_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in pieces(read_stored_rows(medium_dir), 2048)
    ]
    assert Counter(row[:5] for row in rows) == Counter(expected)
    assert (
        len(get_packed_sequences(rows, 2048))
        < sum(row.length for row in rows) / 2048 + 2
    )
