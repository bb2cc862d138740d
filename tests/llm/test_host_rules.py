"""Test rule metrics against a Python reference, and Bayesian shrinkage on small and large hosts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from statistics import mean, variance

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pytest import approx

from hustings.llm import jobs
from hustings.llm.host_rules import fit_beta_prior, evaluate_documents
from tests.building import collect_tuples
from tests.llm.corpus import (
    assert_matches_reference_sql,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_base_metrics(doc_id, text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    return (
        *(doc_id, len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>"))),
        *(len(lines) - len(set(lines)), len(repeated_positions)),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_base_metrics_for_edge_cases_and_boundary_values(spark):
    repeat_template = "V W X Y Z {} V W X Y Z"
    rows = [
        *make_edge_case_documents(),
        *[(1, generate_text(1, 9)), (2, generate_text(2, 10))],
        *[
            (3, repeat_template.format(generate_text(3, 40))),
            (4, repeat_template.format(generate_text(3, 39))),
        ],
        *[(5, "a a a a a"), (6, "a " * 30_000), (7, "x|y\n \nx|y\n \nx|y\r\n<#*$%&>")],
    ]
    actual = collect_tuples(
        evaluate_documents(make_documents_df(spark, rows), host="host"), *BASE_COLUMNS
    )
    assert Counter(actual) == Counter(reference_base_metrics(*row) for row in rows)
    assert [
        row[-1] for row in sorted(row for row in actual if row[0] in (1, 2, 3, 4))
    ] == [*(True, False, False, True)]


def test_high_failure_rate_blocks_large_host_but_not_small_host(hot_spark):
    host_counts = {"spam": (45, 60), "unlucky": (2, 3), None: (30, 31)}
    host_counts |= {f"site{n}": (n % 3, 20) for n in range(40)}
    rows = [
        {
            "url": host and f"https://{host}.example/{n}",
            "text": "junk" if n < n_failed else generate_text(n),
        }
        for host, (n_failed, n_docs) in host_counts.items()
        for n in range(n_docs)
    ]
    docs_df = hot_spark.createDataFrame(pa.Table.from_pylist(rows)).withColumn(
        "doc_id", F.lit(1)
    )
    results = evaluate_documents(
        docs_df, F.try_parse_url("url", F.lit("HOST"))
    ).collect()
    assert len(results) == len(rows) and not any(
        row.kept for row in results if row.failed
    )
    assert {row.host for row in results if not row.failed and not row.kept} == {
        "spam.example"
    }
    rates = {row.host: row.host_failure_rate for row in results}
    assert 0.1 < rates["unlucky.example"] < 0.4 and 0.65 < rates["spam.example"] < 0.75
    assert rates[None] is None


def reference_host_decisions(docs):
    """Yield each document's ID, smoothed host failure rate and keep flag, computed in Python."""
    failed, failures_by_host = {}, defaultdict(list)
    for doc_id, text, host in docs:
        _, n_words, _, n_symbols, n_dup_lines, _, base_failed = reference_base_metrics(
            doc_id, text
        )
        n_lines = sum(bool(line.split()) for line in text.split("\n"))
        failed[doc_id] = (
            base_failed or 10 * n_symbols > 3 * n_words or 2 * n_dup_lines > n_lines
        )
        failures_by_host[host].append(failed[doc_id])
    rates = [sum(flags) / len(flags) for flags in failures_by_host.values()]
    prior_mean = mean(rates)
    mean_inv_size = mean(1 / len(flags) for flags in failures_by_host.values())
    prior_strength = (1 - mean_inv_size) / (
        variance(rates) / (prior_mean * (1 - prior_mean)) - mean_inv_size
    ) - 1
    for doc_id, _, host in docs:
        rate = (sum(failures_by_host[host]) + prior_mean * prior_strength) / (
            len(failures_by_host[host]) + prior_strength
        )
        yield doc_id, approx(rate), not failed[doc_id] and rate <= 0.5


def test_failure_rates_and_keep_decisions_match_reference(spark):
    rng, docs = random.Random(0), []
    for n in range(900):
        host = int(30 * rng.random() ** 2)
        failing_text = rng.choice(
            [
                "short",
                generate_text(n).replace(" ", "# "),
                generate_text(n) + "\nagain" * 4,
            ]
        )
        docs.append(
            (
                n,
                (
                    failing_text
                    if rng.random() < (0.2 if host % 6 else 0.7)
                    else generate_text(n)
                ),
                host,
            )
        )
    result_df = evaluate_documents(
        spark.createDataFrame(docs, ["doc_id", "text", "source"])
    )
    assert sorted(
        collect_tuples(result_df, "doc_id", "host_failure_rate", "kept")
    ) == list(reference_host_decisions(docs))
    assert not result_df.filter("host_blocked AND NOT failed").isEmpty()


def test_recovers_beta_prior_from_hosts_of_varying_size(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 20_000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    hosts = pa.table({"n_documents": sizes, "n_failed": failures})
    assert fit_beta_prior(spark.createDataFrame(hosts)) == approx((2, 8), rel=0.1)


def test_handles_empty_input(spark):
    assert evaluate_documents(make_documents_df(spark, []), host="host").isEmpty()


def test_job_matches_reference_on_full_table(spark, medium_dir):
    result_df = jobs.host_rule_verdicts(spark, medium_dir)
    assert_matches_reference_sql(result_df, jobs.host_rule_verdicts, medium_dir)
    rows = result_df.collect()
    assert Counter(row[:7] for row in rows) == Counter(
        reference_base_metrics(*doc) for doc in read_stored_rows(medium_dir)
    )
    assert not any(row.kept for row in rows if row.base_failed)
    quality_by_id = dict(read_stored_rows(medium_dir, "labels", ["doc_id", "quality"]))
    assert (
        np.mean(
            [
                row.kept == quality_by_id[row.doc_id]
                for row in rows
                if row.doc_id in quality_by_id
            ]
        )
        > 0.9
    )
