"""Jobs that run each operator on a full table in a data directory, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm import (
    decontamination,
    documents,
    filter_audit,
    hard_negatives,
    host_rules,
    line_dedup,
    masked_lm,
    packing,
    personal_data,
    quality_classifier,
    sharding,
    simhash,
    threshold_search,
    warc_derivatives,
    warc_files,
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the one-third split held out for evaluation."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    return fold.eqNullSafe(1)


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents outside the held-out split that are only ever labelled good."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("worst"))
        .filter("worst = 1")
    )


def sample_query_vectors(vectors: DataFrame) -> DataFrame:
    """Select the vectors whose id is divisible by 100 as queries for the search jobs."""
    return vectors.filter(F.col("vec_id") % 100 == 0)


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's packed position, with a checksum in place of its token ids."""
    pieces = (
        packing.tokenize_into_pieces(docs)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return packing.pack(pieces)


def derived_records(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build a metadata and a plain-text record for each response in a directory of WARC files."""
    return warc_derivatives.build_derivatives(
        warc_files.read_records(spark, archive_dir)
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = read_corpus_table(spark, data_dir)
    return masked_lm.score(docs, masked_lm.train(docs))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line windows that occur earlier in the corpus."""
    cleaned = line_dedup.remove_repeated_lines(read_corpus_table(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_lines_removed")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all PII spans in each document, with counts and a digest of the seed spans."""

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def serialize_spans(spans: Column) -> Column:
        by_kind = F.concat(
            *[filter_by_kind(spans, kind) for kind in personal_data.PII_KINDS]
        )
        entries = F.transform(
            by_kind, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    spans = F.col("spans")
    seeds = F.filter("spans", lambda span: span["seed"])
    return personal_data.find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(seeds, k)).cast("long").alias(f"n_{k}")
            for k in personal_data.PII_KINDS
        ],
        F.sha2(serialize_spans(seeds), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
        (F.size(spans) - F.size(seeds)).cast("long").alias("n_discovered"),
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact each document by replacing every PII span with its kind."""
    docs_with_spans = personal_data.find_personal_data(
        read_corpus_table(spark, data_dir)
    )
    text = personal_data.redact_text().alias("text")
    return docs_with_spans.select("doc_id", text, F.size("spans").alias("n_redacted"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most 2,048 token ids."""
    return packing.build_sequences(
        packing.tokenize_into_pieces(read_corpus_table(spark, data_dir))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document, or piece of a long one, in 2,048-token sequences."""
    return build_packing_manifest(read_corpus_table(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier trained on positive and unlabelled examples."""
    docs = read_corpus_table(spark, data_dir)
    return quality_classifier.score_quality(
        docs, read_trusted_ids(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "class_prior",
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, n_shards: int = 8
) -> DataFrame:
    """Return each document's shard and slot among equal shards, and its shard if one is added."""
    content = documents.text_or_empty().cast("binary")
    manifest = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return sharding.assign_shards(
        manifest, [1] * n_shards, ties=["size", "text_crc32"]
    ).select(
        *manifest.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.rendezvous_shard("doc_id", [1] * (n_shards + 1)).alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the document-level and host-level quality rules."""
    return host_rules.evaluate_documents(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "failed", "host", "host_failure_rate", "host_blocked"),
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    marked = decontamination.mark_contamination(*tables, index_dir=index_dir)
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, by inner product, of every hundredth embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return threshold_search.find_top_matches(vectors, sample_query_vectors(vectors))


def training_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine five positives for every hundredth embedding, and ten hard negatives per positive."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return hard_negatives.mine_hard_negatives(vectors, sample_query_vectors(vectors))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five standard filters remove per source, at each step of every filter order."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return filter_audit.audit_standard_filters(docs, labels)
