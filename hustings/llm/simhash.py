"""Near-duplicate detection by SimHash (Charikar, 2002) and multi-index hashing (Norouzi, 2012).

Each fingerprint is split into segments, and each segment keys one hash table. Two fingerprints at a
small Hamming distance must be very close in at least one segment, so probing a small Hamming ball
around each segment finds every matching pair. Fingerprints are deduplicated before the search.

A very large group of near duplicates creates a few hot buckets with a quadratic number of matches.
Fingerprints in hot buckets still probe the tables of the remaining fingerprints, but are linked to
each other through midpoints where their Hamming balls intersect.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm import documents, sieve, tasks
from hustings.operators.components import find_connected_components
from hustings.operators.skew import lookup_join, get_shuffle_partitions, salted_join
from hustings.sources.folders import materialize

_FINGERPRINT_BITS = 64
_SEED = 42
_SLICE_BYTES = 2_000_000
_LINK_BATCH_SIZE = 500_000
_BUCKET_KEY = ("segment", "key")

# Bit counts are summed in packed 16-bit fields, which a batch of this size cannot overflow.
_SHINGLE_BATCH_SIZE = 20_000
_EVERY_16TH_BIT_MASK = 0x0001_0001_0001_0001

# Buckets with more fingerprints than this are salted across several tasks.
_BUCKET_ROWS = 5_000

# A fingerprint shared by at most this many documents is never worth salting.
_SMALL_GROUP_LIMIT = 200

# Shuffling one lookup costs about as much as this many fingerprint comparisons.
_LOOKUP_COST = 30


class Segment(NamedTuple):
    """A contiguous range of fingerprint bits and its Hamming search radius."""

    shift: int
    width: int
    radius: int

    def value(self, fingerprint: Column) -> Column:
        return F.shiftrightunsigned(fingerprint, self.shift).bitwiseAND(
            2**self.width - 1
        )

    def ball(self) -> Column:
        """Return an array of all bitmasks with at most ``radius`` bits set."""
        masks = [
            sum(1 << bit for bit in bits)
            for n_flips in range(self.radius + 1)
            for bits in itertools.combinations(range(self.width), n_flips)
        ]
        signed = np.array(masks, np.uint64).view(np.int64)
        return F.from_json(F.lit(json.dumps(signed.tolist())), "array<long>")

    def ball_size(self) -> int:
        return sum(math.comb(self.width, n_flips) for n_flips in range(self.radius + 1))

    def cost(self, n_fingerprints: int) -> float:
        return self.ball_size() * (_LOOKUP_COST + n_fingerprints / 2**self.width)


def _hash_shingles(shingles: pa.Array) -> np.ndarray:
    values = shingles.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = map(xxhash.xxh64_intdigest, values, itertools.repeat(_SEED))
    return np.fromiter(hashes, np.uint64, len(values))


def _count_set_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Count set bits by position for each group of hashes, packing four counters into each sum."""
    sums = [
        np.add.reduceat(hashes >> bit & _EVERY_16TH_BIT_MASK, starts)
        for bit in range(16)
    ]
    return np.hstack(
        [
            np.transpose(sums) >> shift & 0xFFFF
            for shift in range(0, _FINGERPRINT_BITS, 16)
        ]
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    trimmed = pc.ascii_trim_whitespace(
        pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    )
    word_lists = pc.ascii_split_whitespace(trimmed)
    words = word_lists.flatten()
    rows = pc.list_parent_indices(word_lists).to_numpy()
    bit_counts = np.zeros((len(texts), _FINGERPRINT_BITS), np.uint64)
    n_starts = len(words) - shingle_words + 1
    for start in range(0, n_starts, _SHINGLE_BATCH_SIZE):
        end = min(start + _SHINGLE_BATCH_SIZE, n_starts)
        slices = [
            slice(start + offset, end + offset) for offset in range(shingle_words)
        ]
        shingles = pc.binary_join_element_wise(*[words[s] for s in slices], " ")
        in_same_text = rows[slices[0]] == rows[slices[-1]]
        text_indices, group_starts = np.unique(
            rows[slices[0]][in_same_text], return_index=True
        )
        bit_counts[text_indices] += _count_set_bits(
            _hash_shingles(shingles)[in_same_text], group_starts
        )

    n_shingles = pc.list_value_length(word_lists).to_numpy() - shingle_words + 1
    fingerprints = np.packbits(
        2 * bit_counts > n_shingles[:, None], bitorder="little"
    ).view("<u8")
    fingerprints[n_shingles < 1] = _hash_shingles(
        pc.binary_join(word_lists.filter(n_shingles < 1), " ")
    )
    return fingerprints.view("<i8") * (pc.binary_length(trimmed).to_numpy() > 0)


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half the XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle is treated
    as a single shingle, and a text with no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        slices = tasks.slice_batches(
            [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
        )
        return pa.array(
            np.concatenate(
                [_compute_fingerprints(s["text"], shingle_words) for s in slices]
            )
        )

    return simhash(text)


def plan_segments(n_segments: int, max_distance: int) -> list[Segment]:
    """Return segments for which the sum of ``radius + 1`` just exceeds ``max_distance``.

    By the pigeonhole principle, any pair within ``max_distance`` is within some segment's radius.
    """
    if not 2 <= n_segments <= _FINGERPRINT_BITS or max_distance < 0:
        raise ValueError(
            "there must be 2 to 64 segments, and a distance that is not negative"
        )
    widths = [
        len(range(index, _FINGERPRINT_BITS, n_segments)) for index in range(n_segments)
    ]
    return [
        Segment(sum(widths[:index]), width, (max_distance - index) // n_segments)
        for index, width in enumerate(widths[: max_distance + 1])
    ]


def _midpoint_segment(max_distance: int) -> Segment:
    """Return a full-width segment whose radius is half of ``max_distance``, rounded up."""
    return Segment(0, _FINGERPRINT_BITS, (max_distance + 1) // 2)


def _contract_to_stars(links: np.ndarray) -> pa.RecordBatch:
    """Reduce each connected component to a star that links its nodes to the smallest one."""
    nodes, endpoints = np.unique(links, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    node_indices = np.arange(len(nodes))
    root = node_indices.copy()
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"a": nodes, "b": nodes[root]}).filter(root != node_indices)


def _compact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        n_buffered += batch.num_rows
        if n_buffered >= _LINK_BATCH_SIZE:
            yield _contract_to_stars(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _contract_to_stars(np.hstack(buffer))


def _build_segment_tables(
    fingerprints: DataFrame, segments: list[Segment]
) -> DataFrame:
    """Explode each fingerprint into one row per ``segment``, with its bucket ``key``."""
    keys = F.array(*[segment.value(F.col("fingerprint")) for segment in segments])
    return fingerprints.select("fingerprint", F.posexplode(keys).alias(*_BUCKET_KEY))


def _find_hot_bucket_fingerprints(tables: DataFrame, max_bucket: int) -> DataFrame:
    """Return the fingerprints in any bucket with more than ``max_bucket`` entries."""
    hot_buckets = (
        tables.groupBy(*_BUCKET_KEY).count().filter(F.col("count") > max_bucket)
    )
    hot_entries = lookup_join(
        tables, hot_buckets, _BUCKET_KEY, "left_semi", ["fingerprint"]
    )
    return materialize(hot_entries.select("fingerprint").distinct())


def _find_table_links(
    sparse: DataFrame, hot: DataFrame | None, segments: list[Segment], max_distance: int
) -> DataFrame:
    """Find close pairs involving a ``sparse`` fingerprint, verifying candidates on all 64 bits."""
    balls = F.array(*[segment.ball() for segment in segments])
    probe_key = F.col("key").bitwiseXOR(F.col("flips"))

    def build_probes(fingerprints: DataFrame, condition: Column) -> DataFrame:
        return (
            _build_segment_tables(fingerprints, segments)
            .withColumn("flips", F.explode(balls[F.col("segment")]))
            .filter(condition)
            .select(F.col("fingerprint").alias("b"), "segment", probe_key.alias("key"))
        )

    entries = _build_segment_tables(sparse, segments).withColumnRenamed(
        "fingerprint", "a"
    )
    # Matches are symmetric, so each entry only probes keys less than or equal to its own.
    sparse_probes = build_probes(sparse, probe_key <= F.col("key"))
    candidates = salted_join(
        entries, sparse_probes, _BUCKET_KEY, "inner", ["a"], _BUCKET_ROWS
    )
    if hot is not None:
        hot_probes = build_probes(hot, F.lit(True))
        hot_candidates = salted_join(
            hot_probes, entries, _BUCKET_KEY, "inner", ["b"], _BUCKET_ROWS
        )
        candidates = candidates.unionByName(hot_candidates)
    return candidates.filter(
        F.expr("bit_count(a ^ b)").between(1, max_distance)
    ).select("a", "b")


def _find_midpoint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find links connecting all close pairs, at a fixed cost per fingerprint regardless of density.

    Two fingerprints are within ``max_distance`` if and only if they share a midpoint within half
    that distance of each. All fingerprints that share a midpoint are linked to one hub. The number
    of rows per midpoint is bounded by the size of the Hamming ball.
    """
    hub_radius = max_distance // 2
    ball = _midpoint_segment(max_distance).ball()
    exploded = fingerprints.select(
        F.col("fingerprint").alias("a"), F.explode(ball).alias("flips")
    )
    hub = F.min(F.when(F.expr("bit_count(a ^ midpoint)") <= hub_radius, F.col("a")))
    return (
        exploded.select("a", F.expr("a ^ flips").alias("midpoint"))
        .select("a", hub.over(Window.partitionBy("midpoint")).alias("b"))
        .filter(F.col("a") != F.col("b"))
    )


def find_connecting_links(
    fingerprints: DataFrame,
    max_distance: int = 4,
    n_segments: int | None = None,
    max_bucket: int | None = None,
) -> DataFrame:
    """Link distinct fingerprints (``a``, ``b``) into the same components as all close pairs would.

    Each task contracts its links to stars, so the pairs of a dense group are never materialized or
    shuffled. The last two arguments affect only performance. ``n_segments`` defaults to three, or
    to two once random collisions would cost more than the larger Hamming balls. No lookup fetches
    more than ``max_bucket`` entries, which defaults to the break-even point with midpoint linking.
    """
    if n_segments is None:
        n_rows = fingerprints.count()
        costs = {
            n: sum(seg.cost(n_rows) for seg in plan_segments(n, max_distance))
            for n in (2, 3)
        }
        n_segments = min(costs, key=costs.get)
    segments = plan_segments(n_segments, max_distance)
    if max_bucket is None:
        max_bucket = _LOOKUP_COST * _midpoint_segment(max_distance).ball_size()
    hot = _find_hot_bucket_fingerprints(
        _build_segment_tables(fingerprints, segments), max_bucket
    )
    if hot.isEmpty():
        links = _find_table_links(fingerprints, None, segments, max_distance)
    else:
        sparse = materialize(fingerprints.join(hot, "fingerprint", "left_anti"))
        links = _find_table_links(sparse, hot, segments, max_distance)
        links = links.union(_find_midpoint_links(hot, max_distance))
    return links.mapInArrow(_compact_links, "a long, b long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_segments: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``doc``, ``fingerprint``, ``component_id`` and ``is_first``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id``
    is the smallest id in the connected component, and ``is_first`` marks that document.

    Null and empty texts have fingerprint 0 and are linked like any other; long texts are not
    truncated. Null ids sort last, so a group's id is null only if all its ids are. Texts that share
    an id are distinguished by their digest, and duplicate rows are all returned. Other columns are
    ignored, and empty input returns no rows.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    members = materialize(
        docs.select("doc_id", documents.document_key(), fingerprint_col)
    )
    distinct = materialize(
        members.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    )

    roots = find_connected_components(
        find_connecting_links(distinct, max_distance, n_segments)
    )
    components = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    min_doc = F.min("first").alias("lowest")
    representatives = (
        components.join(distinct, "fingerprint").groupBy("root").agg(min_doc)
    )
    merged = lookup_join(
        components, representatives, ["root"], spread_by=["fingerprint"]
    )
    groups = distinct.join(merged, "fingerprint", "left").select(
        "fingerprint", F.coalesce("lowest", "first").alias("first")
    )
    # Salt a fingerprint once it has more documents than an average shuffle partition.
    salt_threshold = max(
        members.count() // get_shuffle_partitions(members), _SMALL_GROUP_LIMIT
    )
    return salted_join(
        members, groups, ["fingerprint"], "inner", ["doc"], salt_threshold
    ).select(
        "doc_id",
        "doc",
        "fingerprint",
        F.nullif(F.col("first.id"), F.lit(documents.MAX_DOC_ID)).alias("component_id"),
        (F.col("doc") == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving all columns.

    Text is shuffled only for rows that are candidates for removal.
    """
    key = documents.unique_column_name(docs, "_doc")
    duplicates = materialize(
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy(F.col("doc").alias(key), "is_first")
        .count()
        .filter(~F.col("is_first") | (F.col("count") > 1))
    )
    candidates, unmatched = sieve.split(
        docs.withColumn(key, documents.document_key()), duplicates, [key]
    )
    keys_to_drop = duplicates.filter(~F.col("is_first")).select(key)
    deduplicated = candidates.dropDuplicates([key]).join(keys_to_drop, key, "left_anti")
    return unmatched.unionByName(deduplicated).drop(key)
