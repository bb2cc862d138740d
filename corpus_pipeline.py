"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory that also holds
the labels and the benchmark. All stages except the last preserve the input columns, regardless of
their names. No stage truncates long texts, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm import (
    decontamination,
    jobs,
    line_dedup,
    packing,
    quality_classifier,
    simhash,
)
from hustings.sources.folders import resolve_output_folder
from hustings.sources.tables import write_table

# A text that retains less than this fraction after line deduplication counts as a near-duplicate.
MIN_UNIQUE_RATIO = 0.5


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the positive-unlabelled classifier; keep all if no label is positive.

    Rows are scored on text alone, so duplicate rows get the same result and null ids have no
    effect. Null text is scored as an empty string, and a score of exactly 0.5 passes.
    """
    return quality_classifier.drop_low_quality(
        docs, jobs.read_trusted_ids(spark, sf_dir)
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans and drop documents with too little text remaining.

    What remains of a near-duplicate no longer resembles its original, so the next stage would miss
    it. It is dropped here if it is shorter than ``MIN_UNIQUE_RATIO`` of the length of the text's
    distinct lines. A text that only repeats itself, or is exactly at the threshold, is kept.

    Null and blank texts are unchanged. Null ids sort last, and duplicate rows get the same result.
    ``n_chars``, if present, is recomputed for shortened texts.
    """
    distinct_lines = F.array_join(F.array_distinct(F.split("text", "\n")), "\n")
    metadata = F.struct("*").withField("text", F.lit("")).alias("row")
    input_df = docs.select(
        "doc_id", "text", F.length(distinct_lines).alias("n_before"), metadata
    )
    has_removed_lines = F.col("n_lines_removed") > 0
    has_enough_text = F.col("text").rlike(r"\S") & (
        F.length("text") >= MIN_UNIQUE_RATIO * F.col("n_before")
    )
    deduped_df = line_dedup.remove_repeated_lines(input_df).filter(
        ~has_removed_lines | has_enough_text
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        new_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(has_removed_lines, new_length).otherwise(F.col("row.n_chars"))
        updated_row = updated_row.withField("n_chars", n_chars)
    return deduped_df.select(updated_row.alias("row")).select("row.*")


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster linked by SimHash Hamming distance <= 4.

    Null and blank texts form one cluster. Null ids sort last, ties on id are broken by text hash,
    and duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Each row is evaluated on its own text, regardless of id. Null and empty texts have no overlap
    and are kept. If the benchmark is empty, all rows are kept.
    """
    benchmark = jobs.read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences of at most 2,048 tokens.

    A null or empty text yields only the end token. Null ids are listed as null, and duplicate rows
    are each packed. The placement of equal-length pieces depends on the row order.
    """
    return packing.build_sequences(packing.tokenize_into_pieces(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages in order. Each result is written as Parquet and read by the next stage."""
    output_path = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    docs = jobs.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_path, name)
    return docs
