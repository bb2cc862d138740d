"""Bin-pack tokenized documents into fixed-length sequences, splitting only oversized documents.

Pieces are hash-partitioned into regions of bounded size, each reflecting the corpus's length
distribution. Each region is packed by an island-model genetic algorithm, with one Spark group per
island. Between epochs, a shuffle migrates each island's best packing to the next one in its ring.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hustings.llm import documents, tasks
from hustings.llm.genetic_bins import Island
from hustings.llm.token_ids import Vocabulary
from hustings.operators.skew import get_shuffle_partitions
from hustings.sources.folders import materialize

_DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_SLICE_BYTES = 4_000_000
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PACKING_SCHEMA = "region long, island long, rank long, bins array<array<long>>"


@dataclass(frozen=True)
class GeneticSearchConfig:
    """Genetic search settings. ``islands`` is per region; ``children`` is per island per epoch."""

    region_pieces: int = 5_000
    islands: int = 2
    population: int = 3
    epochs: int = 2
    children: int = 12
    seed: int = 0


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(bounds)
    n_pieces = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_index = np.arange(len(doc_index)) - tasks.offsets(n_pieces)[doc_index]
    end = doc_lengths[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
    start = np.maximum(end - capacity, 0)
    byte_offsets = (ids.itemsize * tasks.offsets(end - start)).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_index), buffers),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit
    integers). When a document exceeds the capacity, its first piece holds the remainder and all
    later pieces are full. The tokenizer defaults to the byte-level BPE file in the
    ``TOKENIZER_DIR`` directory.

    Null or empty text yields only ``eos_id``. Document ids are passed through: nulls stay null and
    duplicate rows yield duplicate pieces. Other columns are ignored. Empty input returns no rows.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER
    )
    vocabulary = Vocabulary(path)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in tasks.slice_batches(batches, "text", _SLICE_BYTES):
            encode = encode or vocabulary.encoder()
            ids, bounds = encode(batch["text"])
            ids_with_eos = np.insert(ids.astype("<u4", copy=False), bounds[1:], eos_id)
            yield _split_into_pieces(
                batch["doc_id"], ids_with_eos, bounds + np.arange(len(bounds)), capacity
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), documents.text_or_empty().alias("text")
    )
    return texts.mapInArrow(tokenize, _PIECE_SCHEMA)


def _epoch(
    islands: DataFrame,
    packings: DataFrame,
    capacity: int,
    settings: GeneticSearchConfig,
    epoch: int,
) -> DataFrame:
    """Evolve each island for one epoch and return its population, ranked from 0."""

    def evolve(island_table: pa.Table, packings_table: pa.Table) -> pa.Table:
        region, island_id, lengths = island_table.to_pylist()[0].values()
        island = Island(
            lengths, capacity, f"{settings.seed}/{region}/{island_id}/{epoch}"
        )
        for bins in sorted(packings_table["bins"].to_pylist()):
            island.admit(bins)
        if not island.population:
            island.found(settings.population)
        island.evolve(settings.population, settings.children)
        return pa.Table.from_pylist(
            [
                {
                    "region": region,
                    "island": island_id,
                    "rank": rank,
                    "bins": [b[1] for b in packing],
                }
                for rank, packing in enumerate(island.population)
            ]
        )

    def group_by_island(df: DataFrame) -> GroupedData:
        # These rows are small but expensive to process, so stop AQE coalescing their partitions.
        repartitioned = df.repartition(get_shuffle_partitions(df), "region", "island")
        return repartitioned.groupBy("region", "island")

    return (
        group_by_island(islands)
        .cogroup(group_by_island(packings))
        .applyInArrow(evolve, _PACKING_SCHEMA)
    )


def _find_best_packings(
    regions: DataFrame, capacity: int, settings: GeneticSearchConfig
) -> DataFrame:
    island_ids = F.explode(
        F.sequence(F.lit(0), F.lit(settings.islands - 1).cast("long"))
    )
    islands = regions.select(
        "region", island_ids.alias("island"), F.col("items.length").alias("lengths")
    )
    input_packings = regions.sparkSession.createDataFrame([], _PACKING_SCHEMA).limit(0)
    next_island = (F.col("island") + 1) % settings.islands
    for epoch in range(settings.epochs):
        packings = materialize(
            _epoch(islands, input_packings, capacity, settings, epoch)
        )
        elites = packings.filter(F.col("rank") == 0)
        input_packings = packings.union(elites.withColumn("island", next_island))
    fewest_bins = F.min_by("bins", F.struct(F.size("bins"), "island"))
    return elites.groupBy("region").agg(fewest_bins.alias("bins"))


def _assign_region(items: DataFrame, settings: GeneticSearchConfig) -> Column:
    n_regions = max(1, math.ceil(items.count() / settings.region_pieces))
    return F.pmod(F.xxhash64("item"), F.lit(n_regions)).alias("region")


def _compute_placements(
    items: DataFrame, region: Column, capacity: int, settings: GeneticSearchConfig
) -> DataFrame:
    """Assign each ``item`` a ``sequence_id`` (its sequence's first item id) and an ``offset``."""
    longest_first = F.sort_array(F.collect_list(F.struct("length", "item")), asc=False)
    regions = materialize(items.groupBy(region).agg(longest_first.alias("items")))

    def build_placements(bin_items: Column) -> Column:
        def build_placement(item: Column, index: Column) -> Column:
            preceding_lengths = F.slice(bin_items["length"], 1, index)
            return F.struct(
                item["item"].alias("item"),
                bin_items[0]["item"].alias("sequence_id"),
                F.aggregate(
                    preceding_lengths, F.lit(0).cast("long"), lambda acc, x: acc + x
                ).alias("offset"),
            )

        return F.transform(bin_items, build_placement)

    def lookup_items(indexes: Column) -> Column:
        return F.transform(indexes, lambda index: F.col("items")[index])

    sequences = F.transform(
        "bins", lambda indexes: documents.let(lookup_items(indexes), build_placements)
    )
    best_packings = _find_best_packings(regions, capacity, settings)
    return regions.join(best_packings, "region").select(
        "region", F.inline(F.flatten(sequences))
    )


def _assign_item_ids(
    pieces: DataFrame, item_col: str, capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Return the pieces materialized with a unique ``item_col``, and the partial pieces' lengths."""
    with_ids = materialize(pieces.withColumn(item_col, F.monotonically_increasing_id()))
    lengths = with_ids.select(
        F.col(item_col).alias("item"), F.col("length").cast("long")
    )
    partial_items = materialize(lengths.filter(f"length IS DISTINCT FROM {capacity}"))
    if not partial_items.filter(
        f"length IS NULL OR length NOT BETWEEN 1 AND {capacity}"
    ).isEmpty():
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    return with_ids, partial_items


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    settings: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and a contiguous, 0-based ``offset``.

    No region uses more sequences than best-fit decreasing would. The search only uses lengths, so
    drop any payload columns that aren't needed downstream. Each row is a separate piece, so
    duplicates are all placed. Existing columns with the output names are overwritten, and empty
    input returns no rows. Raises ``ValueError`` if a length is null, below 1 or above ``capacity``.

    Item ids are assigned in read order and determine regions, tie-breaking between equal lengths
    and sequence ids. The result is only reproducible for the same row order and partitioning.
    """
    item_col = documents.unique_column_name(pieces, "_item")
    with_ids, partial_items = _assign_item_ids(
        pieces.drop("sequence_id", "offset"), item_col, capacity
    )
    placements = _compute_placements(
        partial_items, _assign_region(partial_items, settings), capacity, settings
    )
    placements = placements.drop("region").withColumnRenamed("item", item_col)
    placement_defaults = {
        "sequence_id": F.coalesce("sequence_id", item_col),
        "offset": F.zeroifnull("offset"),
    }
    return (
        with_ids.join(placements, item_col, "left")
        .withColumns(placement_defaults)
        .drop(item_col)
    )


def _concat_pieces(sequences: DataFrame) -> DataFrame:
    """Concatenate the token ids of each sequence's ordered ``pieces``, keeping their provenance."""
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    provenance_cols = [
        F.col("pieces")[name].alias(f"{name}s")
        for name in ("doc_id", "offset", "piece")
    ]
    return sequences.select("sequence_id", ids.alias("ids"), *provenance_cols)


def build_sequences(
    pieces: DataFrame,
    capacity: int = 2048,
    settings: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Pack the output of ``tokenize_into_pieces`` as in ``pack`` and assemble training sequences.

    Returns each ``sequence_id`` with its concatenated ``ids``, encoded as in the input, and its
    pieces' ``doc_ids``, ``offsets`` and indexes within their documents (``pieces``). Token ids of
    full pieces are never shuffled; those of partial pieces are shuffled once, by region.
    """
    with_ids, partial_items = _assign_item_ids(
        pieces.select("doc_id", "piece", "length", "ids"), "item", capacity
    )
    piece_struct = F.struct("offset", "doc_id", "piece", "ids")
    placement_defaults = {"sequence_id": F.col("item"), "offset": F.lit(0).cast("long")}
    full_pieces = with_ids.filter(F.col("length") == capacity).withColumns(
        placement_defaults
    )

    region = _assign_region(partial_items, settings)
    combined = _compute_placements(
        partial_items, region, capacity, settings
    ).unionByName(
        with_ids.filter(F.col("length") < capacity).select("*", region),
        allowMissingColumns=True,
    )
    # Grouping within regions needs no further shuffle, whereas joining on item would need two.
    merged_cols = [
        F.any_value(name, True).alias(name)
        for name in combined.drop("region", "item").columns
    ]
    packed = (
        combined.repartition("region")
        .groupBy("region", "item")
        .agg(*merged_cols)
        .groupBy("region", "sequence_id")
        .agg(F.sort_array(F.collect_list(piece_struct)).alias("pieces"))
    )
    return _concat_pieces(packed).union(
        _concat_pieces(full_pieces.withColumn("pieces", F.array(piece_struct)))
    )
