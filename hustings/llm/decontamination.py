"""Detect benchmark contamination using phrase search over a positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm import documents, positional_index, sieve
from hustings.llm.positional_index import PositionalIndex
from hustings.operators.skew import lookup_join
from hustings.sources.folders import materialize, scratch


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each item's distinct n-grams as ``terms``, with their hash as ``phrase``."""

    def build_ngrams(terms: Column) -> Column:
        starts = documents.window_starts(terms, ngram_size)
        ngrams = F.transform(
            starts, lambda start: F.slice(terms, start + 1, ngram_size)
        )
        return F.when(F.size(terms).between(1, ngram_size), F.array(terms)).otherwise(
            ngrams
        )

    terms = F.transform(positional_index.words(F.col("text")), positional_index.term)
    return (
        benchmark.select(
            "item_id", F.explode(documents.let(terms, build_ngrams)).alias("terms")
        )
        .distinct()
        .withColumn("phrase", F.unhex(F.md5(F.col("terms").cast("string"))))
    )


def _is_contaminated(n_hit: Column, n_words: Column, min_hit_percent: int) -> Column:
    return (n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words)


def compute_overlap_by_document(
    index: PositionalIndex, benchmark: DataFrame, ngram_size: int = 13, slop: int = 2
) -> DataFrame:
    """Compute ``n_words``, ``n_hit``, ``n_near`` and ``item_ids`` per ``doc`` in a stored index."""
    ngrams = materialize(_build_benchmark_ngrams(benchmark, ngram_size))
    phrases = ngrams.select("phrase", "terms").distinct()
    matches = positional_index.find_phrases(index, phrases, slop)

    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    exact_matches = matches.filter("exact")
    hit_counts = exact_matches.groupBy("doc").agg(
        documents.covered_length(F.collect_set(span)).alias("n_hit")
    )
    near_match_counts = (
        matches.filter("NOT exact").groupBy("doc").agg(F.count("*").alias("n_near"))
    )
    matched_phrases = exact_matches.select("doc", "phrase").distinct()
    matched_items = (
        lookup_join(
            matched_phrases,
            ngrams.select("phrase", "item_id"),
            ["phrase"],
            spread_by=["doc"],
        )
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return (
        index.lengths.join(hit_counts, "doc", "left")
        .join(near_match_counts, "doc", "left")
        .join(matched_items, "doc", "left")
        .fillna(0, ["n_hit", "n_near"])
        .withColumn("item_ids", F.coalesce("item_ids", F.array()))
    )


def _compute_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int,
    slop: int,
    index_dir: str | None,
) -> DataFrame:
    with scratch(docs.sparkSession) as temp_dir:
        index = positional_index.get_or_build_index(docs, index_dir or temp_dir)
        return materialize(
            compute_overlap_by_document(index, benchmark, ngram_size, slop)
        )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    slop: int = 2,
    min_hit_percent: int = 5,
    index_dir: str | None = None,
) -> DataFrame:
    """Add metrics for each document's overlap with the ``benchmark`` (``item_id``, ``text``).

    An n-gram is ``ngram_size`` consecutive words of an item, or the whole item if it is shorter.
    ``n_words`` is the document's word count, ``n_hit`` counts the words covered by exact n-gram
    matches, and ``item_ids`` lists the matched items. ``contaminated`` is true when the overlap is
    at least ``min_hit_percent``. ``n_near`` counts inexact matches, with words displaced by up to
    ``slop`` positions, which suggest edited quotes. If ``index_dir`` is set, the index is persisted
    there and reused while the documents are unchanged.

    Null and empty texts in either input have no words; long or repetitive texts are searched in
    full. Each row is evaluated on its own text, even with null or duplicate ids. Items with a null
    id match but are not listed, and duplicate items count once. An empty benchmark matches nothing,
    and empty ``docs`` produce empty output. Existing columns with any of the five output names are
    overwritten; all others are preserved.
    """

    def build_columns(overlap: Column) -> dict[str, Column]:
        is_contaminated = _is_contaminated(
            overlap["n_hit"], overlap["n_words"], min_hit_percent
        )
        metrics = {
            name: overlap[name] for name in ("n_words", "n_hit", "n_near", "item_ids")
        }
        return {**metrics, "contaminated": is_contaminated}

    return documents.join_document_results(
        docs,
        _compute_overlap(docs, benchmark, ngram_size, slop, index_dir),
        build_columns,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_hit_percent: int = 5,
    index_dir: str | None = None,
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag, leaving all columns unchanged.

    Text is shuffled only for rows that are candidates for removal.
    """
    overlap = _compute_overlap(docs, benchmark, ngram_size, 0, index_dir)
    is_contaminated = _is_contaminated(
        F.col("n_hit"), F.col("n_words"), min_hit_percent
    )
    return sieve.drop_documents(docs, overlap.filter(is_contaminated))
