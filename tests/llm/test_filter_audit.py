"""Test the filter audit against a reference that applies filters sequentially in every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from hustings.llm import jobs
from hustings.llm.filter_audit import (
    audit_filter_orders,
    audit_standard_filters,
    evaluate_standard_filters,
)
from tests.building import collect_sorted_tuples, collect_tuples
from tests.events import recorded
from tests.llm.corpus import (
    assert_matches_reference_sql,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)

SOURCES = ("web", "it's {odd} 100%", "", None)


def find_failed_filters(doc_id, text, min_id_by_text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failure_flags = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": min_id_by_text[text] < doc_id,
    }
    return {filter_id for filter_id in failure_flags if failure_flags[filter_id]}


def reference_filter_audit(docs, labels):
    good_ids, toxic_ids = ({row[0] for row in labels if row[i] == 1} for i in (1, 2))
    docs = [
        (float("inf") if n is None else n, text or "", source or "")
        for n, text, source in docs
    ]
    min_id_by_text = {text: doc_id for doc_id, text, _ in sorted(docs, reverse=True)}
    rows, shapley = [], Counter()
    for group in {source for _, _, source in docs}:
        group_docs = [
            (n, find_failed_filters(n, text, min_id_by_text))
            for n, text, source in docs
            if source == group
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = group_docs
            for step, filter_id in enumerate(order, 1):
                removed = [n for n, failures in remaining if filter_id in failures]
                remaining = [
                    (n, failures)
                    for n, failures in remaining
                    if filter_id not in failures
                ]
                failing = [
                    failures for _, failures in group_docs if filter_id in failures
                ]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    failing.count({filter_id}),
                )
                removed_per_label = (
                    sum(n in ids for n in removed) for ids in (good_ids, toxic_ids)
                )
                rows.append((group, order, step, *counts, *removed_per_label))
                shapley[group, filter_id] += len(removed)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows)


def make_input_dfs(spark, docs, labels):
    source = F.array(*map(F.lit, SOURCES))[F.pmod(F.zeroifnull("doc_id"), F.lit(4))]
    conflicting_cols = {
        name: F.lit("extra")
        for name in ("part", "mask", "digest", "words", "A", "good")
    }
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    docs_df = make_documents_df(spark, docs).withColumn("source", source)
    return docs_df.withColumns(conflicting_cols), labels_df.withColumns(
        conflicting_cols
    )


def test_edge_cases_match_reference_for_every_filter_order(hot_spark):
    texts = [generate_text(n, 150 + 10 * n) for n in range(12)]
    texts += [
        f"{texts[n]} {suffix}"
        for n, suffix in enumerate(["#", "LOUD " * 30, "so " * 400] * 4)
    ]
    texts += ["SO * " * 300, texts[11], texts[12], *[texts[9]] * 40]
    docs = [*enumerate(texts), *make_edge_case_documents(), (None, texts[10])]
    labels = [(n, n % 2, n // 2 % 2) for n in range(40)]
    labels += [(0, 1, None), (1, 1, 0), (None, 1, 1), (9005, None, 1), (777, 1, 1)]
    docs_with_sources = [(n, text, SOURCES[(n or 0) % 4]) for n, text in docs]
    audit_df = audit_standard_filters(*make_input_dfs(hot_spark, docs, labels))
    assert collect_sorted_tuples(audit_df) == reference_filter_audit(
        docs_with_sources, labels
    )


def test_standard_filters_at_boundary_values(spark):
    def make_text(n_words, n_distinct):
        return "\x0b".join(f"w{n % n_distinct}" for n in range(n_words))

    boundary_texts = [
        make_text(200, 100),
        make_text(199, 100),
        make_text(200, 99),
        "A" + "😀" * 49,
        "A" + "É" * 48,
    ]
    flags_df = evaluate_standard_filters(
        *make_input_dfs(spark, [*enumerate([*boundary_texts, "|", None, ""])], [])
    )
    failed_filters = [
        "".join(filter_id for filter_id in "ABCDE" if row[filter_id])
        for row in sorted(flags_df.collect())
    ]
    assert failed_filters == ["", "A", "B", "A", "AC", "AD", "A", "AE"]


def test_audits_custom_filters(spark):
    id_col = F.col("id")
    filters = {"x": id_col % 2 == 0, "y": F.when(id_col < 3, True)}
    assert collect_sorted_tuples(
        audit_filter_orders(spark.range(10), filters, F.lit(7))
    ) == [
        ("7", "xy", 1, 5, 5, 0, 3, 8),
        ("7", "xy", 2, 4, 1, 2, 1, 4),
        ("7", "yx", 1, 7, 3, 0, 1, 4),
        ("7", "yx", 2, 4, 3, 2, 3, 8),
    ]
    with pytest.raises(ValueError, match="one letter"):
        audit_filter_orders(spark.range(10), {"short": id_col < 3}, F.lit(7))


def test_many_groups_do_not_hit_recursive_cte_row_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.cteRecursionRowLimit", 100)
    filters = {
        filter_id: F.col("id") % divisor == 0
        for filter_id, divisor in zip("abc", (2, 3, 5))
    }
    audit_df = audit_filter_orders(
        session.range(3_000), filters, F.floor(F.col("id") / 30)
    )
    assert Counter(collect_tuples(audit_df.filter("step = 3"), "kept")) == {
        (8,): 100 * 6
    }


def test_handles_empty_input(spark):
    assert audit_standard_filters(*make_input_dfs(spark, [], [(1, 1, 1)])).isEmpty()


def test_job_matches_reference_with_single_table_scan(spark, medium_dir, tmp_path):
    with recorded(spark, tmp_path / "events") as event_log:
        result_df = jobs.filter_interactions(spark, medium_dir)
        rows = collect_sorted_tuples(result_df)
    docs = read_stored_rows(medium_dir, columns=["doc_id", "text", "source"])
    labels = read_stored_rows(medium_dir, "labels", ["doc_id", "quality", "toxic"])
    assert rows == reference_filter_audit(docs, labels)
    assert event_log.scans("documents.parquet") == [len(docs)]
    assert any(node["nodeName"] == "UnionLoop" for node in event_log.nodes())
    assert_matches_reference_sql(result_df, jobs.filter_interactions, medium_dir)
