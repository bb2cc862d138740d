"""A positional inverted index with phrase and proximity search.

The index has one posting per word occurrence: ``term``, the document's ``id`` and ``digest``, and
``position``. Each task sorts and writes the postings for its own documents, so building them needs
no shuffle and the posting list of a very frequent term is spread across all files.

A search packs the positions it needs into bitmaps, so offsetting a posting list is a bit shift and
intersecting two is a bitwise AND. Highly repetitive text only sets more bits and causes no join
fan-out: each probe row matches at most one row.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm import documents, sieve
from hustings.operators.skew import lookup_join, salted_join
from hustings.sources.folders import materialize, staging
from hustings.sources.tables import is_write_complete, write_table

# Split words on non-alphanumeric ASCII characters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Sentinel indexed after a document's last word, so its position equals the document's length.
_END_MARKER = ""

# A frame is a bitmap of 64 positions, and one starts at every multiple of this step. Any range of
# positions no longer than the step therefore fits within a single frame.
_FRAME_STEP = 32
MAX_SLOP = _FRAME_STEP // 2 - 1

_DOC_KEY = ["id", "digest"]

# Candidates are stored as one bitmap per block of document positions.
_BLOCK_KEY = [*_DOC_KEY, "block"]

# A phrase's lead pair: its rarest term, its second rarest, and the signed word offset between them.
_LEAD_KEY = ["anchor", "second", "second_gap"]


class PositionalIndex(NamedTuple):
    """The ``postings``, the ``frequency`` of each ``term``, and the ``n_words`` of each ``doc``."""

    postings: DataFrame
    frequencies: DataFrame
    lengths: DataFrame


def words(text: Column) -> Column:
    """Split text into words, preserving case. Null text yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SEPARATOR_PATTERN), "")


def term(word: Column) -> Column:
    """Hash a word to its 64-bit index term, case-folding ASCII letters only."""
    is_ascii = F.octet_length(word) == F.length(word)
    ascii_lowercased = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.xxhash64(F.when(is_ascii, F.lower(word)).otherwise(ascii_lowercased))


def open_index(spark: SparkSession, folder: str) -> PositionalIndex:
    """Load the index that ``build_index`` wrote to ``folder``."""
    return PositionalIndex(
        *(
            spark.read.parquet(f"{folder}/index/{name}")
            for name in PositionalIndex._fields
        )
    )


def build_index(docs: DataFrame, folder: str) -> PositionalIndex:
    """Index all words of all documents in ``folder/index``, overwriting any existing index."""
    tokens = F.array_append(words(F.col("text")), _END_MARKER)
    postings = (
        docs.select(documents.document_key(), "text")
        .select("doc.*", "text")
        .select(*_DOC_KEY, F.posexplode(tokens).alias("position", "word"))
        .select(term(F.col("word")).alias("term"), *_DOC_KEY, "position")
    )
    with staging(docs.sparkSession, folder, ["index"]) as staging_dir:
        postings = write_table(
            postings.sortWithinPartitions("term"), staging_dir, "index/postings"
        )
        frequencies = postings.groupBy("term").agg(F.count("*").alias("frequency"))
        write_table(frequencies, staging_dir, "index/frequencies")
        end_markers = postings.filter(F.col("term") == term(F.lit(_END_MARKER)))
        lengths = end_markers.selectExpr(
            "struct(id, digest) AS doc", "bigint(position) AS n_words"
        )
        write_table(lengths.distinct(), staging_dir, "index/lengths")
    return open_index(docs.sparkSession, folder)


def get_or_build_index(docs: DataFrame, folder: str) -> PositionalIndex:
    """Reuse the stored index if it is complete and covers exactly ``docs``; otherwise build one."""
    if is_write_complete(docs.sparkSession, folder, "index/lengths"):
        index = open_index(docs.sparkSession, folder)
        doc_keys = docs.select(
            documents.document_key(), F.lit(True).alias("is_given")
        ).distinct()
        joined = doc_keys.join(index.lengths, "doc", "full")
        if joined.filter("is_given IS NULL OR n_words IS NULL").isEmpty():
            return index
    return build_index(docs, folder)


def _order_terms_by_rarity(index: PositionalIndex, phrases: DataFrame) -> DataFrame:
    """Return each phrase's lead pair, anchor ``offset``, ``third`` rarest term and the ``rest``.

    Repeats of a term sort last, as one occurrence may satisfy both uses. Short phrases are padded
    with their last-ranked term so that every field is populated. Phrases with a term missing from
    the corpus can't match and are dropped.
    """
    phrase_terms = phrases.select(
        "phrase", "terms", F.posexplode("terms").alias("offset", "term")
    )
    is_repeat = F.array_position("terms", F.col("term")) <= F.col("offset")
    phrase_terms = phrase_terms.withColumns(
        {"length": F.size("terms"), "is_repeat": is_repeat}
    ).drop("terms")
    sorted_terms = F.sort_array(
        F.collect_list(F.struct("is_repeat", "frequency", "offset", "term"))
    )
    slots, length = F.col("slots"), F.col("length")

    def with_anchor_gap(slot: Column) -> Column:
        gap = slot["offset"] - slots[0]["offset"]
        return F.struct(slot["term"].alias("term"), gap.alias("gap"))

    second, third = (
        with_anchor_gap(slots[F.least(length - 1, F.lit(rank))]) for rank in (1, 2)
    )
    rest = F.transform(
        F.slice(slots, F.least(length, F.lit(4)), length), with_anchor_gap
    )
    return materialize(
        salted_join(phrase_terms, index.frequencies, ["term"], spread_by=["phrase"])
        .groupBy("phrase", "length")
        .agg(sorted_terms.alias("slots"))
        .filter(F.size(slots) == length)
        .withColumns(
            dict(zip(_LEAD_KEY, [slots[0]["term"], second["term"], second["gap"]]))
        )
        .withColumns({"offset": slots[0]["offset"], "third": third, "rest": rest})
        .drop("slots")
    )


def _aggregate_bitmap(bit: Column) -> Column:
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int"))
    )


def _build_anchor_candidates(postings: DataFrame, block_size: int) -> DataFrame:
    """Initialize the ``exact`` and ``near`` bitmaps to each term's positions in each ``block``."""
    bit = F.col("position") % block_size
    return (
        postings.groupBy(
            F.col("term").alias("anchor"), *_DOC_KEY, F.col("position") - bit
        )
        .agg(_aggregate_bitmap(bit), _aggregate_bitmap(bit))
        .toDF("anchor", *_DOC_KEY, "block", "exact", "near")
    )


def _build_frame_bitmaps(postings: DataFrame) -> DataFrame:
    """Build each term's position bitmap (``places``) per ``frame``, keyed by its start position."""
    position = F.col("position")
    frame_start = position - position % _FRAME_STEP
    return (
        postings.withColumn(
            "frame", F.explode(F.array(frame_start - _FRAME_STEP, frame_start))
        )
        .groupBy("term", *_DOC_KEY, "frame")
        .agg(_aggregate_bitmap(position - F.col("frame")).alias("places"))
    )


def _intersect_postings(
    candidates: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Keep the anchors where ``term`` occurs at offset ``gap``, within ``slop`` words."""
    min_position = F.col("block") + F.col("gap") - slop
    shifted = [
        f"(places >>> (block + gap + {delta} - frame))"
        for delta in range(-slop, slop + 1)
    ]
    return (
        candidates.withColumn(
            "frame", min_position - F.pmod(min_position, F.lit(_FRAME_STEP))
        )
        .join(_build_frame_bitmaps(postings), ["term", *_DOC_KEY, "frame"])
        .withColumn("exact", F.expr(f"exact & {shifted[slop]}"))
        .withColumn("near", F.expr(f"near & ({' | '.join(shifted)})"))
        .filter(F.col("near") != 0)
    )


def _prefilter_postings(
    postings: DataFrame, phrases: DataFrame, terms: Column
) -> DataFrame:
    """Prefilter postings to the phrases' ``terms``. Later joins drop the few false positives."""
    prefiltered, _ = sieve.split(
        postings, phrases.select(F.explode(terms).alias("term")), ["term"]
    )
    return prefiltered


def _find_lead_matches(
    index: PositionalIndex, phrases: DataFrame, block_size: int, slop: int
) -> DataFrame:
    """Match the two rarest terms of each phrase, evaluating each distinct lead pair only once."""
    lead_pairs = materialize(phrases.select(*_LEAD_KEY).distinct())
    postings = materialize(
        _prefilter_postings(index.postings, lead_pairs, F.array("anchor", "second"))
    )
    anchors = _build_anchor_candidates(
        _prefilter_postings(postings, lead_pairs, F.array("anchor")), block_size
    )
    candidates = lookup_join(anchors, lead_pairs, ["anchor"], spread_by=_BLOCK_KEY)
    probes = candidates.withColumns(
        {"term": F.col("second"), "gap": F.col("second_gap")}
    )
    lead_matches = _intersect_postings(probes, postings, slop)
    return materialize(lead_matches.select(*_LEAD_KEY, *_BLOCK_KEY, "exact", "near"))


def _find_full_matches(
    index: PositionalIndex, phrases: DataFrame, lead_matches: DataFrame, slop: int
) -> DataFrame:
    """Keep the lead matches where all remaining terms of the phrase also match.

    A lead pair of frequent terms matches throughout the corpus, so candidates are pruned by the
    third term before being joined to all the remaining terms.
    """
    candidate_postings, _ = sieve.split(index.postings, lead_matches, _DOC_KEY)
    remaining_terms = F.array_append("rest.term", F.col("third.term"))
    postings = materialize(
        _prefilter_postings(candidate_postings, phrases, remaining_terms)
    )

    third_terms = phrases.select("phrase", *_LEAD_KEY, "third.*")
    probes = lookup_join(lead_matches, third_terms, _LEAD_KEY, spread_by=_BLOCK_KEY)
    pruned = _intersect_postings(
        probes, _prefilter_postings(postings, third_terms, F.array("term")), slop
    )
    pruned = materialize(pruned.select("phrase", *_BLOCK_KEY, "exact", "near"))

    phrase_cols = ["phrase", "length", "offset"]
    slots = phrases.select(
        *phrase_cols, F.size("rest").alias("n_needed"), F.inline("rest")
    )
    return materialize(
        _intersect_postings(
            lookup_join(pruned, slots, ["phrase"], spread_by=_BLOCK_KEY), postings, slop
        )
        .groupBy(*phrase_cols, "n_needed", *_BLOCK_KEY)
        .agg(
            *[F.bit_and(name).alias(name) for name in ("exact", "near")],
            F.count("*").alias("n"),
        )
        .filter("n = n_needed AND near != 0")
    )


def find_phrases(
    index: PositionalIndex, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Return all phrase matches as ``phrase``, ``doc``, ``start``, ``length`` and ``exact``.

    ``phrases`` has a unique ``phrase`` key and its ``terms``. Each phrase is anchored on its rarest
    term, with ties going to the earliest. It matches if every other term occurs within ``slop``
    words of its expected position, and is ``exact`` if all terms are at their expected positions.

    The postings are scanned twice. Intersecting the two rarest terms removes nearly all false
    candidates, so the other terms' longer posting lists are only used for the remaining documents.
    """
    if not 0 <= slop <= MAX_SLOP:
        raise ValueError(f"slop must be from 0 to {MAX_SLOP}")
    phrases = _order_terms_by_rarity(index, phrases)
    block_size = _FRAME_STEP - 2 * slop
    lead_matches = _find_lead_matches(index, phrases, block_size, slop)
    return (
        _find_full_matches(index, phrases, lead_matches, slop)
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(block_size - 1))))
        .filter("getbit(near, bit) = 1")
        .selectExpr(
            "phrase",
            "struct(id, digest) AS doc",
            "block + bit - offset AS start",
            "length",
            "getbit(exact, bit) = 1 AS exact",
        )
    )
