"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) with a corpus-trained model.

Tokens are lower-cased words split on ASCII whitespace. A network predicts each token's *unit* (word
class) from its left and right context. Each frequent word has a dedicated unit. All other words are
hashed into shared units, and split a unit's probability in proportion to their exact corpus counts.
Every word therefore has its own probability, the network has a fixed size, and the counts, which
grow with the corpus, stay in a Spark DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm import documents, tasks
from hustings.llm.tasks import TokenizedTexts
from hustings.llm.window_network import NetworkShape, WindowNetwork
from hustings.operators.skew import salted_join
from hustings.sources.folders import materialize, scratch

_SLICE_BYTES = 4_000_000
_PASSAGE_TOKENS = 4_096
_RUN_TOKENS = 32
_RUNS_PER_STEP = 64
_BANDS_PER_DOUBLING = 16


class Lexicon(NamedTuple):
    """The most frequent ``words``, their ``counts``, and add-one smoothed token counts per unit.

    The first ``n_own`` words have dedicated units. The smoothing accounts for unseen words.
    """

    words: np.ndarray
    counts: np.ndarray
    unit_counts: np.ndarray
    n_own: int

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and count. The count is 0 for words outside the lexicon."""
        rank = pc.index_in(words, pa.array(self.words)).fill_null(-1).to_numpy()
        shared_units = self.n_own + words % (len(self.unit_counts) - self.n_own)
        units = np.where((rank >= 0) & (rank < self.n_own), rank, shared_units)
        return units, np.append(self.counts, 0)[rank]


def _build_runs(
    units: np.ndarray, lengths: np.ndarray, shape: NetworkShape
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, padded so they share no context, and split them into overlapping runs.

    Also returns each token's index among the positions that the runs predict.
    """
    positions = np.arange(len(units)) + np.repeat(
        shape.radius * np.arange(len(lengths)), lengths
    )
    n_runs = (len(units) + shape.radius * len(lengths)) // _RUN_TOKENS + 1
    padded = np.full(n_runs * _RUN_TOKENS + 2 * shape.radius, shape.n_units)
    padded[positions + shape.radius] = units
    return (
        sliding_window_view(padded, _RUN_TOKENS + 2 * shape.radius)[::_RUN_TOKENS],
        positions,
    )


def _batch_runs(runs: np.ndarray) -> list[np.ndarray]:
    return np.split(runs, range(_RUNS_PER_STEP, len(runs), _RUNS_PER_STEP))


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained network, its lexicon, and the ``count`` of every hashed ``word`` in the corpus."""

    shape: NetworkShape
    parameters: np.ndarray
    lexicon: Lexicon
    word_counts: DataFrame


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tasks.slice_batches(batches, "text", _SLICE_BYTES):
            tokenized = TokenizedTexts.of(batch["text"])
            hashes = tasks.hash_words(tokenized.distinct)
            counts = tokenized.counts()
            yield pa.record_batch({"word": hashes, "count": counts}).filter(counts > 0)

    partial_counts = texts.mapInArrow(count_partition, "word long, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _get_most_frequent_words(word_counts: DataFrame, max_words: int) -> pa.Table:
    """Return the words of the top frequency bands that fit in ``max_words``, most frequent first.

    A plain top-k would send ``max_words`` words from every partition to a single task.
    """
    band = F.floor(_BANDS_PER_DOUBLING * F.log2("count"))
    bands = sorted(word_counts.groupBy(band).count().collect(), reverse=True)
    totals = accumulate(n_words for _, n_words in bands)
    cutoff = next(
        (level for (level, _), total in zip(bands, totals) if total > max_words), -1
    )
    top_words = word_counts.filter(band > cutoff).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def _build_lexicon(
    word_counts: DataFrame, shape: NetworkShape, shortlist: int
) -> Lexicon:
    n_dedicated = shape.n_units * 3 // 4
    n_shared = shape.n_units - n_dedicated
    top_words = _get_most_frequent_words(word_counts, max(shortlist, n_dedicated))
    words = top_words["word"].to_numpy()
    counts = top_words["count"].to_numpy()
    bucket_counts = (
        word_counts.groupBy(F.pmod("word", F.lit(n_shared))).sum("count").toArrow()
    )

    unit_counts = np.ones(shape.n_units)
    unit_counts[n_dedicated + bucket_counts[0].to_numpy()] += bucket_counts[
        1
    ].to_numpy()
    np.subtract.at(
        unit_counts, n_dedicated + words[:n_dedicated] % n_shared, counts[:n_dedicated]
    )
    unit_counts[: len(counts[:n_dedicated])] += counts[:n_dedicated]
    return Lexicon(words, counts, unit_counts, n_dedicated)


def _encode_passages(
    texts: DataFrame, lexicon: Lexicon, shape: NetworkShape
) -> DataFrame:
    """Encode each text's ``units`` as bytes, splitting long texts into several passages."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tasks.slice_batches(batches, "text", _SLICE_BYTES):
            tokenized = TokenizedTexts.of(batch["text"])
            units, _ = lexicon.look_up(tasks.hash_words(tokenized.distinct))
            units = units.astype(shape.unit_type)[tokenized.indexes]
            positions = (
                np.arange(len(units))
                - tasks.offsets(tokenized.lengths)[tokenized.rows()]
            )
            offsets = np.append(
                np.flatnonzero(positions % _PASSAGE_TOKENS == 0), len(units)
            )
            buffers = [
                None,
                *map(
                    pa.py_buffer, [(units.itemsize * offsets).astype(np.int32), units]
                ),
            ]
            passages = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
            yield pa.record_batch({"units": passages})

    return texts.mapInArrow(encode_partition, "units binary")


def _assign_blocks(passages: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each passage a ``block`` and its number of ``repeats`` there, based only on content.

    Duplicates are distributed round-robin, so even a very large group of them causes no skew.
    """
    block_offsets = F.sequence(F.lit(0), F.least("count", F.lit(n_blocks)) - 1)
    return (
        passages.groupBy("units")
        .count()
        .withColumn("share", F.explode(block_offsets))
        .selectExpr(
            f"(pmod(xxhash64(units), {n_blocks}) + share) % {n_blocks} AS block",
            f"(count - share - 1) div {n_blocks} + 1 AS repeats",
            "units",
        )
    )


def _train_and_average(
    blocks: DataFrame, model: MaskedLanguageModel, learning_rate: float, seed: list[int]
) -> MaskedLanguageModel:
    """Train a copy of ``model`` on each block independently and average the parameters."""
    shape = model.shape
    parameters = model.parameters
    unit_counts = model.lexicon.unit_counts

    def train_block(block: pa.Table) -> pa.Table:
        block_id = block["block"][0].as_py()
        block = block.sort_by("units")
        distinct_passages = block["units"].to_numpy(zero_copy_only=False)
        passages = np.repeat(distinct_passages, block["repeats"].to_numpy())
        units = np.frombuffer(b"".join(passages), shape.unit_type)
        runs, _ = _build_runs(
            units, np.fromiter(map(len, passages), int) // units.itemsize, shape
        )
        network = WindowNetwork(shape, parameters, unit_counts)
        for run_indexes in _batch_runs(
            np.random.default_rng([*seed, block_id]).permutation(len(runs))
        ):
            network.learn(runs[run_indexes], learning_rate)
        return tasks.update(block_id, network.parameters, len(units))

    updates = blocks.groupBy("block").applyInArrow(
        train_block, tasks.PARTIAL_SUM_SCHEMA
    )
    return replace(model, parameters=tasks.average_parameters(updates, parameters))


def train(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    epochs: int = 1,
    merges: int = 3,
    block_tokens: int = 2**20,
    learning_rate: float = 0.1,
    shortlist: int = 65_536,
    seed: int = 0,
) -> MaskedLanguageModel:
    """Count all words, then train the network on every token of the corpus in each epoch.

    Texts are tokenized once and written to blocks of up to roughly ``block_tokens`` tokens. Each
    epoch processes the blocks in ``merges`` rounds. A round trains a copy of the network on each of
    its blocks and averages the parameters (McDonald et al., 2010). Block assignment and ordering
    depend only on content, so the model is independent of input order and partitioning.

    Counts for the ``shortlist`` most frequent words are sent to tasks with the network, and the
    rest are joined. This setting affects performance only.
    """
    spark = docs.sparkSession
    texts = docs.select(documents.text_or_empty().alias("text"))
    word_counts = materialize(_count_words(texts))
    lexicon = _build_lexicon(word_counts, shape, shortlist)
    model = MaskedLanguageModel(
        shape, shape.initial_parameters(seed), lexicon, word_counts
    )

    blocks_per_round = math.ceil(lexicon.unit_counts.sum() / (merges * block_tokens))
    assigned_passages = _assign_blocks(
        _encode_passages(texts, lexicon, shape), merges * blocks_per_round
    ).withColumns(
        {"turn": F.col("block") % merges, "block": F.expr(f"block div {merges}")}
    )
    with scratch(spark) as scratch_dir:
        assigned_passages.write.partitionBy("turn").parquet(f"{scratch_dir}/blocks")
        staged_blocks = spark.read.schema(assigned_passages.schema).parquet(
            f"{scratch_dir}/blocks"
        )
        for round_index in range(epochs * merges):
            blocks = staged_blocks.filter(F.col("turn") == round_index % merges)
            model = _train_and_average(
                blocks,
                model,
                learning_rate / (1 + round_index) ** 0.5,
                [seed, round_index],
            )
    return model


def _compute_network_scores(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Score each row as if each of its ``rare_words`` occurred once in the corpus."""
    shape = model.shape
    parameters = model.parameters
    lexicon = model.lexicon

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(shape, parameters, lexicon.unit_counts)
        for batch in tasks.slice_batches(batches, "text", _SLICE_BYTES):
            lengths, indexes, distinct_words = TokenizedTexts.of(batch["text"])
            hashes = tasks.hash_words(distinct_words)
            units, counts = lexicon.look_up(hashes)
            runs, positions = _build_runs(units[indexes], lengths, shape)
            unit_log_probs = np.concatenate(
                [
                    network.log_probabilities(minibatch)
                    for minibatch in _batch_runs(runs)
                ]
            )
            within_unit_log_probs = np.log(
                np.maximum(counts, 1) / lexicon.unit_counts[units]
            )
            row_indexes = np.repeat(np.arange(len(lengths)), lengths)
            partial_scores = np.bincount(
                row_indexes,
                unit_log_probs[positions] + within_unit_log_probs[indexes],
                len(lengths),
            )
            rare_positions = np.flatnonzero((counts == 0)[indexes])
            rare_offsets = rare_positions.searchsorted(tasks.offsets(lengths))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": lengths.astype(np.int64),
                    "partial": partial_scores.astype(float),
                    "rare_words": pa.ListArray.from_arrays(
                        rare_offsets, hashes[indexes[rare_positions]]
                    ),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), documents.text_or_empty().alias("text")
    )
    schema = "doc_id long, n_tokens long, partial double, rare_words array<long>"
    return texts.mapInArrow(score_partition, schema)


def score(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` per row.

    The log-likelihood is the sum of ln P(token | left and right context) over the whole text,
    without truncation. Words not seen in training are treated as seen once.

    A null or empty text has a log-likelihood of 0 and a null perplexity. Identical texts get the
    same score. Ids are passed through, so null and duplicate ids are safe. Other columns are
    ignored. Empty input returns no rows, and a model trained on an empty corpus gives all units
    equal probability.
    """
    scores_with_ids = _compute_network_scores(docs, model).withColumn(
        "row", F.monotonically_increasing_id()
    )
    scored = materialize(scores_with_ids)
    rare_tokens = scored.select("row", F.explode("rare_words").alias("word"))
    repeated_words = model.word_counts.filter(F.col("count") > 1)
    corrections = (
        salted_join(rare_tokens, repeated_words, ["word"], spread_by=["row"]).groupBy(
            "row"
        )
        # Sum as decimals so the result does not depend on row order.
        .agg(F.sum(F.ln("count").cast("decimal(8, 6)")).cast("double").alias("credit"))
    )
    log_likelihood = F.col("partial") + F.zeroifnull("credit")
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("pseudo_log_likelihood"),
        F.exp(F.try_divide(-log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
    )
