"""Test that each pipeline stage removes its injected bad documents and preserves clean ones."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from hustings.llm.line_dedup import remove_repeated_lines
from tests.events import recorded
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)


def run(spark, data_dir, docs, positive_ids, benchmark_items):
    """Write the input tables, run the pipeline and return the output rows of each stage."""
    docs_df = make_documents_df(spark, docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_documents_df(spark, benchmark_items, "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    labels = {"doc_id": positive_ids, "quality": [1] * len(positive_ids)}
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    pq.write_table(pa.table(labels, schema), data_dir / "labels.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs[:-1])
    return [stage_df.collect() for stage_df in stage_dfs]


def decode_documents(sequences):
    """Reassemble and decode packed sequences into a mapping of document ID to text."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    pieces, tokens_by_doc = [], defaultdict(list)
    for row in sequences:
        assert len(row.ids) <= 4 * 2048
        chunks = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        pieces += zip(row.doc_ids, row.pieces, map(np.ndarray.tolist, chunks))
    for doc_id, _, chunk in sorted(pieces):
        tokens_by_doc[doc_id] += chunk
    assert all(tokens.pop() == 0 for tokens in tokens_by_doc.values())
    return {
        doc_id: tokenizer.decode(tokens) for doc_id, tokens in tokens_by_doc.items()
    }


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean = {
        n: generate_text(n, 600 + 3 * n, 200 if n % 2 else 2_000) for n in range(100)
    }
    clean |= {n: generate_text(n, 800, 40) for n in range(100, 120)}
    benchmark_text = generate_text("quote", 60)
    lines = clean[100].split("\n")
    injected = {
        # Synthetic low-quality documents.
        **{
            200 + n: generate_text(n, 300).upper().replace(" ", "!! ")
            for n in range(25)
        },
        300: clean[1],
        301: f"{generate_text(301, 700)}\n{clean[3]}",
        302: "\n".join([*lines[:9], f"{lines[9]} edited", *lines[10:]]),
        303: "\n".join(
            line if i % 4 else f"{line} changed" for i, line in enumerate(lines)
        ),
        400: clean[2],
        401: f"{clean[4]} more",
        500: f"{generate_text(500, 600)} {benchmark_text}",
    }
    docs = [*clean.items(), *injected.items()]
    stage_rows = run(spark, tmp_path, docs, [*clean, 301], [(1, benchmark_text)])
    remaining_ids = [{row.doc_id for row in rows} for rows in stage_rows[:-1]]
    assert [
        before - after
        for before, after in zip([{*clean, *injected}, *remaining_ids], remaining_ids)
    ] == [*(set(range(200, 225)), {300, 302, 303}, {400, 401}, {500})]
    retained_texts = {row.doc_id: row.text for row in stage_rows[3]}
    assert (
        retained_texts
        == decode_documents(stage_rows[4])
        == {**clean, 301: generate_text(301, 700)}
    )
    assert all(row.n_chars == len(row.text) for row in stage_rows[3])


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    docs = make_edge_case_documents()
    filtered, line_deduped, doc_deduped, decontaminated, packed = run(
        spark, tmp_path, docs, [], [(None, None)]
    )
    for rows in (filtered, line_deduped):
        assert Counter((row.doc_id, row.text) for row in rows) == Counter(docs)
    expected_ids = Counter([9000, 9003, 9004, 9004, 9005, None, -7])
    for rows in (doc_deduped, decontaminated):
        assert Counter(row.doc_id for row in rows) == expected_ids
    first_piece_ids = (
        n for row in packed for n, piece in zip(row.doc_ids, row.pieces) if piece == 0
    )
    assert Counter(first_piece_ids) == expected_ids
    assert_extra_columns_preserved(decontaminated)


def test_trained_quality_filter_handles_edge_case_rows(spark, tmp_path):
    clean = [(n, generate_text(n, 10 + 40 * (n % 20), 6 + n % 7)) for n in range(200)]
    # Synthetic low-quality documents; some have a null ID or share an ID with a clean document.
    low_quality = [
        (n, generate_text(n).replace(" ", "$$$ "))
        for n in [*range(200, 250), 9004, None, None]
    ]
    labels = pa.table({"doc_id": range(150), "quality": [1] * 150})
    pq.write_table(labels, tmp_path / "labels.parquet")
    docs_df = make_documents_df(spark, clean + low_quality + make_edge_case_documents())
    rows = corpus_pipeline.filter_quality(spark, docs_df, str(tmp_path)).collect()
    retained = Counter((row.doc_id, row.text) for row in rows)
    assert retained >= Counter(
        clean + make_edge_case_documents()[4:9]
    ) and retained.keys().isdisjoint(low_quality)
    assert retained[9000, None] == retained[9001, ""] == retained[None, None]
    assert_extra_columns_preserved(rows)


def test_line_dedup_retains_self_repeating_document_and_shuffles_text_once(
    spark, tmp_path
):
    paragraph = generate_text("verse", 30, 10)
    docs = [(n, generate_text(n, 2_000, 500)) for n in range(50)] + [
        (50, "\n".join([paragraph] * 9))
    ]
    make_documents_df(spark, docs).select("doc_id", "text").write.parquet(
        f"{tmp_path}/in"
    )
    docs_df = spark.read.parquet(f"{tmp_path}/in").hint("merge")
    with recorded(spark, tmp_path / "stage") as stage_metrics:
        rows = sorted(corpus_pipeline.dedup_lines(spark, docs_df, "").collect())
    with recorded(spark, tmp_path / "operator") as operator_metrics:
        remove_repeated_lines(docs_df).collect()
    assert rows == [*docs[:50], (50, paragraph)]
    assert stage_metrics.shuffled_bytes() < 1.02 * operator_metrics.shuffled_bytes()


def test_empty_tables(spark, tmp_path):
    assert run(spark, tmp_path, [], [], []) == [[]] * 5
