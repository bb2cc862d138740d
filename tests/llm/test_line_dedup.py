"""Test sliding-window line deduplication against a sequential, single-pass reference."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import xxhash

from hustings.llm import jobs
from hustings.llm.line_dedup import remove_repeated_lines
from tests.building import collect_tuples
from tests.llm.corpus import (
    assert_matches_reference_sql,
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    read_stored_rows,
)


def reference_line_dedup(rows, window_size=3):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = (text or "").split("\n")
        non_blank = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.encode().strip())
        ]
        removed = set()
        for start in range(len(non_blank) - window_size + 1):
            line_indices, window = zip(*non_blank[start : start + window_size])
            if window in seen:
                removed.update(line_indices)
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (doc_id, text and deduped_text, len(removed))
    return Counter(results[row] for row in rows)


def test_removes_later_duplicate_windows_and_merges_overlaps(spark):
    rows = [
        (None, "p\nq\nr"),
        (2, "top\na\nb\nc\nd\nend"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nother\nc\nd"),
        (4, " b\r\n\nc\t\nd"),
        (5, "p\nq\nr\np\nq\nr"),
    ]
    deduped_df = remove_repeated_lines(make_documents_df(spark, rows))
    assert set(collect_tuples(deduped_df, "doc_id", "text", "n_lines_removed")) == {
        (1, "a\nb\nc\nd", 0),
        (2, "top\nend", 4),
        (3, "a\nb\nother\nc\nd", 0),
        (4, "", 3),
        (5, "p\nq\nr", 3),
        (None, "", 3),
    }


@pytest.mark.parametrize("width", [2, 3])
def test_edge_cases_and_skewed_windows_match_reference(hot_spark, width):
    rng = random.Random(width)
    rows = [
        (n, "\n".join(rng.choices(["A", "B ", "C", "D", ""], k=n % 14)))
        for n in range(90)
    ]
    rows += [*make_edge_case_documents(), (9999, "AGAIN\n" * 50_000)]
    actual = remove_repeated_lines(make_documents_df(hot_spark, rows), width).collect()
    assert Counter(
        (r.doc_id, r.text, r.n_lines_removed) for r in actual
    ) == reference_line_dedup(rows, width)
    assert_extra_columns_preserved(actual, ["n_lines_removed"])


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).isEmpty()


def test_job_matches_reference_on_full_table(spark, medium_dir):
    deduped_df = jobs.deduplicated_lines(spark, medium_dir)
    assert_matches_reference_sql(deduped_df, jobs.deduplicated_lines, medium_dir)
    actual = collect_tuples(deduped_df)
    assert Counter(actual) == reference_line_dedup(read_stored_rows(medium_dir))
    assert any(n_removed for _, _, n_removed in actual)


def test_text_with_lower_hash_keeps_shared_lines_when_doc_ids_tie(spark):
    texts = ["one\na\nb\nc", "two\na\nb\nc"]
    first, second = sorted(
        texts, key=lambda t: xxhash.xxh64_intdigest(t.encode(), 42) ^ 2**63
    )
    for ordered_texts in (texts, texts[::-1]):
        deduped_df = remove_repeated_lines(
            make_documents_df(spark, [(1, text) for text in ordered_texts])
        )
        assert set(collect_tuples(deduped_df, "text")) == {(first,), (second[:3],)}
