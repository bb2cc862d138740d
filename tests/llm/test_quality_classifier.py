"""Test the non-negative risk, class prior estimation, held-out accuracy and label leakage."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from hustings.llm import jobs, quality_classifier
from hustings.llm.quality_classifier import non_negative_risk, score_quality
from tests.building import collect_sorted_tuples, collect_tuples
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)


def test_risk_is_unbiased_and_bounded_below_by_positive_risk():
    rng = np.random.default_rng(0)
    positives = rng.normal(1, 1, (70, 2))
    negatives = rng.normal(-1, 1, (30, 2))
    weights = np.array([1, 0.5])
    unlabeled = np.vstack([positives, negatives])
    positive_loss = np.mean(np.log(1 + np.exp(-positives @ weights)))
    negative_loss = np.mean(1 / (1 + np.exp(-negatives @ weights)))
    risk, gradient = non_negative_risk(weights, positives, unlabeled, 0.7)
    assert risk == approx(0.7 * positive_loss + 0.3 * negative_loss)
    perturbed_risks = [
        non_negative_risk(weights + step, positives, unlabeled, 0.7)[0]
        for step in 1e-6 * np.eye(2)
    ]
    assert (np.array(perturbed_risks) - risk) / 1e-6 == approx(gradient, abs=1e-4)
    assert non_negative_risk(weights, positives, unlabeled, 0.99)[0] == approx(
        0.99 * positive_loss
    )


@pytest.mark.parametrize("prior", [0.2, 0.85])
def test_fit_recovers_class_prior_and_decision_boundary(spark, prior):
    rng = np.random.default_rng(1)

    def make_examples_df(is_good):
        features = rng.normal(size=(len(is_good), 3)) + np.outer(is_good, [4, -3, 0])
        return spark.createDataFrame(
            pa.table({"features": list(features), "is_good": is_good})
        )

    corpus_df = make_examples_df(rng.random(20_000) < prior)
    model = quality_classifier.fit(
        corpus_df, make_examples_df(np.ones(5_000, bool)), max_positives=1_500
    )
    is_correct = (model.score("features") >= 0.5) == F.col("is_good")
    assert model.prior == approx(prior, abs=0.03)
    assert corpus_df.filter(is_correct).count() > 0.98 * 20_000


def test_scores_all_edge_case_rows(spark):
    clean = [(n, generate_text(n, 30 + n, 25)) for n in range(120)]
    # Synthetic low-quality documents.
    low_quality = [
        (200 + n, generate_text(n, 30 + n).replace(" ", "$$$ ")) for n in range(40)
    ]
    duplicates = [(1_000 + n, clean[-1][1]) for n in range(200)]
    docs = clean + low_quality + duplicates + make_edge_case_documents()
    trusted_df = make_documents_df(
        spark, [*clean[::2], *clean[:10:2], (None, None), (777, "unknown")]
    )
    rows = score_quality(make_documents_df(spark, docs), trusted_df).collect()
    assert Counter(row.doc_id for row in rows) == Counter(doc_id for doc_id, _ in docs)
    assert all(0 <= row.score <= 1 for row in rows)
    scores = {row.doc_id: row.score for row in rows}
    assert (
        scores[9000] == scores[9001]
        and len({r.score for r in rows if r.doc_id == 9005}) == 1
    )
    assert (
        max(scores[n] for n, _ in low_quality)
        < 0.5
        <= min(scores[n] for n, _ in clean + duplicates)
    )


def test_scores_are_neutral_without_training_data(spark):
    docs_df = make_documents_df(spark, [(1, "a"), (2, None)])
    empty_df = make_documents_df(spark, [])
    assert collect_sorted_tuples(score_quality(docs_df, empty_df)) == [
        (1, 0.5, None),
        (2, 0.5, None),
    ]
    assert score_quality(empty_df, docs_df).isEmpty()


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, medium_dir, tmp_path
):
    rows = sorted(jobs.quality_scores(spark, medium_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    labels = dict(read_stored_rows(medium_dir, "labels", ["doc_id", "quality"]))
    for label in (0, 1):
        predictions = [
            r.predicted for r in rows if r.held_out and labels.get(r.doc_id) == label
        ]
        assert np.mean(np.array(predictions) == label) > 0.95

    flipped_label = F.when(jobs.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    flipped_df = jobs.read_corpus_table(spark, medium_dir, "labels").withColumn(
        "quality", flipped_label
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    rerun_scores = dict(
        collect_tuples(jobs.quality_scores(spark, str(tmp_path)), "doc_id", "score")
    )
    assert rerun_scores == approx({row.doc_id: row.score for row in rows}, abs=1e-9)


def test_rejects_gibberish_formatted_like_good_documents(spark, medium_dir):
    docs = dict(read_stored_rows(medium_dir))
    rng = random.Random(0)
    labels = dict(read_stored_rows(medium_dir, "labels", ["doc_id", "quality"]))

    def replace_with_consonants(match):
        return "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=len(match[0])))

    # Build synthetic gibberish by corrupting good documents.
    positive_ids = [doc_id for doc_id, label in labels.items() if label == 1]
    corrupted = {
        -1 - doc_id: re.sub("[a-z]+", replace_with_consonants, docs[doc_id])
        for doc_id in positive_ids[:100]
    }
    corpus_df = make_documents_df(spark, [*docs.items(), *corrupted.items()])
    scored_df = score_quality(corpus_df, jobs.read_trusted_ids(spark, medium_dir))
    scores = dict(collect_tuples(scored_df, "doc_id", "score"))
    assert max(map(scores.get, corrupted)) < 0.5
    assert (
        np.mean([(scores[doc_id] >= 0.5) == label for doc_id, label in labels.items()])
        > 0.98
    )


def test_fit_error_rate_is_close_to_grid_search_minimum(spark):
    rng = np.random.default_rng(2)
    positives = rng.normal(2, 1, 3_000)
    unlabeled = rng.normal(np.repeat([2, -1], [1_800, 1_200]), 1)
    tables = [
        pa.table({"features": values[:, None].tolist()})
        for values in (unlabeled, positives)
    ]
    model = quality_classifier.fit(*map(spark.createDataFrame, tables))

    def error_rate(boundary):
        return np.mean((unlabeled >= boundary) != (np.arange(3_000) < 1_800))

    min_error = min(map(error_rate, np.linspace(-3, 4, 700)))
    assert error_rate(-model.bias / model.weights[0]) < min_error + 0.03
