"""Tests for trained models: holdout accuracy, recovery of synthetic ground truth, and leakage."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from hustings import catalog
from hustings.keys import SERIES_KEY
from hustings.models import forecast, leanings, suggestions, transfers
from hustings.models.batches import ConvergenceError, conjugate_gradients
from hustings.operators.prepare import prepare_measures
from hustings.plans import first_round, over_time, pollsters, programmes
from hustings.sources.schemas import TABLE_SCHEMAS
from hustings.sources.tables import run_concurrently
from tests.building import (
    add_part_file,
    day,
    make_poll_row,
    make_readings_df,
    collect_sorted_tuples,
    table,
)
from tests.comparing import assert_same_rows, column, group_sql_rows, collect_by_key

ESTIMATING_JOBS = [
    job for job in catalog.get_jobs().values() if not catalog.read_job_sql(job)
]


def read_evaluation(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}_evaluation").first()


def test_forecast_beats_last_score_baseline(spark, medium_dir, tmp_path):
    rows = over_time.trend_forecast(spark, medium_dir, str(tmp_path)).collect()
    model_error = np.abs(column(rows, "predicted") - column(rows, "actual")).mean()
    baseline_error = np.abs(column(rows, "last_score") - column(rows, "actual")).mean()
    assert len(rows) >= 500 and model_error < 0.92 * baseline_error
    assert read_evaluation(spark, tmp_path, "forecasts") == approx(
        (len(rows), model_error, baseline_error)
    )


def test_forecast_covers_series_with_latest_day_poll_and_history(spark, awkward_dir):
    forecasts = collect_by_key(
        over_time.trend_forecast(spark, awkward_dir), *SERIES_KEY
    )
    series = group_sql_rows(
        "readings", awkward_dir, *SERIES_KEY, filled=["score", "field_end"]
    )
    contests = group_sql_rows(
        "readings", awkward_dir, "contest_id", filled=["score", "field_end"]
    )
    assert forecasts
    for key, rows in series.items():
        days = sorted({row["field_end"] for row in rows})
        if len(days) > 1 and days[-1] == column(contests[key[:1]], "field_end").max():
            forecast_row = forecasts.pop(key)
            for date, score in zip(
                days[-2:], (forecast_row.last_score, forecast_row.actual)
            ):
                day_rows = [row for row in rows if row["field_end"] == date]
                mean = np.average(
                    column(day_rows, "score"), weights=column(day_rows, "weight")
                )
                assert score == approx(mean)
            assert (
                forecast_row.target_date == days[-1]
                and 0 <= forecast_row.predicted <= 100
            )
    assert not forecasts


@pytest.mark.parametrize("n_days", [2, 12])
def test_forecast_has_no_target_leakage(spark, n_days):
    noise = np.random.default_rng(0).normal(size=(n_days, 5))

    def predict_with_shift(last_day_shift):
        noise[-1] += last_day_shift
        rows = [
            make_poll_row(
                f"c{index}", 10 * index + 5 + noise[n, index], field_end=day(n)
            )
            for n, index in np.ndindex(noise.shape)
        ]
        forecast_df = forecast.forecast_latest_day(make_readings_df(spark, rows))
        return collect_sorted_tuples(forecast_df, "entity", "predicted")

    assert predict_with_shift(0) == predict_with_shift(3) != []


def test_category_classifier_is_accurate_on_holdout_contests(
    spark, medium_dir, tmp_path
):
    rows = programmes.classify_measure_category(
        spark, medium_dir, str(tmp_path)
    ).collect()
    correct = [row.predicted == row.category for row in rows if row.split == "test"]
    assert len(correct) >= 200 and np.mean(correct) > 0.8
    assert read_evaluation(spark, tmp_path, "categories") == approx(
        (len(correct), np.mean(correct))
    )


def test_categories_are_learned_from_training_titles_only(spark):
    rows = [
        {"measure": "Build clinics", "category": "health"},
        {"measure": "Cut the levy", "category": "tax"},
        {"measure": " BUILD   clinics", "category": None},
        {"measure": "12 %", "category": None},
        {"measure": None, "category": "tax"},
        *[{"measure": "Build clinics", "category": "leaked", "contest_id": -5}] * 5,
    ]
    predictions_df = suggestions.suggest_categories(
        table(spark, "policy_measures", rows)
    )
    result = collect_sorted_tuples(predictions_df, "row_id", "split", "predicted")
    assert result[:3] == [
        (1, "train", "health"),
        (2, "train", "tax"),
        (3, "unlabelled", "health"),
    ]
    assert result[3][2] in ("health", "tax")
    assert result[4:] == [(row_id, "test", "health") for row_id in range(6, 11)]


def test_category_classifier_trains_on_single_class(spark):
    rows = [{"measure": "", "category": "tax"}, {"measure": "Build clinics"}]
    predictions_df = suggestions.suggest_categories(
        table(spark, "policy_measures", rows)
    )
    assert collect_sorted_tuples(predictions_df, "predicted") == [("tax",), ("tax",)]


def test_amount_model_beats_median_baseline_on_holdout_contests(
    spark, medium_dir, tmp_path
):
    rows = programmes.estimate_missing_amounts(
        spark, medium_dir, str(tmp_path)
    ).collect()
    train, test = (
        [row for row in rows if row.split == split] for split in ("train", "test")
    )
    log_actual = np.log1p(column(test, "midpoint"))
    model_error = np.abs(np.log1p(column(test, "predicted")) - log_actual).mean()
    baseline_error = np.abs(
        np.log1p(np.median(column(train, "midpoint"))) - log_actual
    ).mean()
    assert len(test) >= 200 and model_error < 0.7 * baseline_error
    metrics = read_evaluation(spark, tmp_path, "amounts")
    assert metrics == approx((len(test), model_error, baseline_error), rel=0.01)


def test_amounts_are_learned_from_training_rows_only(spark):
    rows = [
        {"measure": "Build clinics", "amount_low": 2.0, "amount_high": 4.0},
        {"measure": "Build clinics", "amount_low": 900.0, "contest_id": 10},
        {"measure": None, "amount_low": -1.0, "amount_announced": 50.0},
        {"measure": "Cut the levy", "amount_high": math.nan},
    ]
    predictions_df = suggestions.suggest_amounts(
        prepare_measures(table(spark, "policy_measures", rows))
    )
    assert collect_sorted_tuples(
        predictions_df, "row_id", "split", "midpoint", "predicted"
    ) == [
        (1, "train", 3.0, approx(3, rel=1e-3)),
        (2, "test", 900.0, approx(3, rel=1e-3)),
        (3, "unlabelled", -1.0, approx(3, rel=1e-3)),
        (4, "unlabelled", None, approx(3, rel=1e-3)),
    ]


def make_synthetic_word(number: int) -> str:
    return "".join("abcdefghij"[int(digit)] for digit in str(number))


def test_classifier_predicts_rarest_of_1200_categories(spark):
    rows = [
        {"measure": f"Fund {make_synthetic_word(n)}", "category": f"c{n}"}
        for n in range(1_200)
    ]
    predictions_df = suggestions.suggest_categories(
        table(spark, "policy_measures", rows + rows[:1_100])
    )
    assert predictions_df.filter("predicted = category").count() == 2_300


def test_amount_model_uses_rarest_of_3000_terms(spark):
    amounts = [0.0, math.expm1(8)] * 1_500
    rows = [
        {"measure": make_synthetic_word(n), "amount_low": low}
        for n, low in enumerate(amounts)
    ]
    measures_df = prepare_measures(table(spark, "policy_measures", rows + rows[:2_000]))
    predictions = suggestions.suggest_amounts(measures_df).collect()
    errors = np.log1p(column(predictions, "predicted")) - np.log1p(
        column(predictions, "midpoint")
    )
    # Dropping a row's term would give a log error of 4. A few terms per 1,000 have hash collisions.
    assert np.mean(np.abs(errors[2_000:3_000]) < 1.5) > 0.99


def test_clustering_uses_lean_toward_rarest_of_300_parties(spark):
    rows = [(source, f"p{n}", 0.5, 9) for source in "ABCD" for n in range(299)]
    rows += [(source, "rarest", 3.0, 9) for source in "BD"]
    leans_df = spark.createDataFrame(rows, ["source", "party", "lean", "n_candidates"])
    clusters = collect_sorted_tuples(
        leanings.cluster_sources(leans_df, [2]), "source", "cluster"
    )
    assert clusters == [("A", "A"), ("B", "B"), ("C", "A"), ("D", "B")]


def test_forecast_uses_large_score_changes_and_all_same_day_pollsters(spark):
    def predict(rows):
        return (
            forecast.forecast_latest_day(make_readings_df(spark, rows))
            .first()
            .predicted
        )

    assert predict(
        [make_poll_row("a", 20 * n, field_end=day(n)) for n in range(4)]
    ) == approx(28)
    daily_scores = enumerate([("L", 27), ("M", 30), ("H", 33)] * 20)
    history = [
        make_poll_row("a", score, field_end=day(n), source=source)
        for n, (source, score) in daily_scores
    ]
    low, combined, high = (
        predict(
            history
            + [
                make_poll_row("a", 30, field_end=day(60), source=source)
                for source in sources
            ]
        )
        for sources in ("L", "LH", "H")
    )
    assert low < high and combined == approx((low + high) / 2, abs=1e-5)


def test_solver_raises_when_it_does_not_converge():
    rotation = np.array([[1.0, 3.0], [-3.0, 1.0]])
    group_ids = np.zeros(2, int)
    with pytest.raises(ConvergenceError):
        conjugate_gradients(rotation.dot, np.ones(2), np.ones(2), group_ids)


def test_suggestions_cover_every_corrupted_measure(spark, awkward_dir):
    measures = group_sql_rows("measures", awkward_dir)[()]
    amounts = programmes.estimate_missing_amounts(spark, awkward_dir).collect()
    assert len(amounts) == len(measures)
    assert all(0 <= row.predicted < math.inf for row in amounts)
    categories = programmes.classify_measure_category(spark, awkward_dir).collect()
    assert len(categories) == sum(row["measure"] is not None for row in measures)
    train_labels = {row.category for row in categories if row.split == "train"}
    assert {row.predicted for row in categories} <= train_labels


def test_clustering_groups_pollsters_by_simulated_lean(spark):
    parties = ["Red", "Green", "Blue"]
    party_by_source = {f"{party}-{n}": party for party in parties for n in range(4)}
    rng = np.random.default_rng(5)
    polls = [make_poll_row("loner", 50, contest_id=99, source="unknown")]
    measures = []
    for contest in range(12):
        for party in parties:
            entity = f"{party} {contest}"
            measures.append({"contest_id": contest, "entity": entity, "party": party})
            for source, favoured_party in party_by_source.items():
                score = 30 + 2 * (party == favoured_party) + rng.normal(scale=0.7)
                polls.append(
                    make_poll_row(entity, score, contest_id=contest, source=source)
                )
    leans_df = leanings.compute_party_leans(
        make_readings_df(spark, polls), table(spark, "policy_measures", measures)
    )
    result = collect_by_key(leanings.cluster_sources(leans_df), "source")
    for source, favoured_party in party_by_source.items():
        row = result[source,]
        assert (row.cluster, row.cluster_size) == (f"{favoured_party}-0", 4)
        assert row.favoured_party == favoured_party and row.distance < 0.35


def test_clustering_handles_corrupted_data(spark, awkward_dir):
    result = collect_by_key(pollsters.source_clusters(spark, awkward_dir), "source")
    assert result
    for row in result.values():
        assert row.cluster_size == sum(
            other.cluster == row.cluster for other in result.values()
        )


def test_transfer_model_recovers_true_shares(hot_spark):
    support = {"a": 35.0, "b": 25.0, "c": 10.0, "x": 18.0, "y": 12.0}
    true_shares = {
        "x": {"a": 0.1, "b": 0.1, "c": 0.6, "y": 0.2},
        "y": {"a": 0.0, "b": 0.7, "c": 0.0, "x": 0.3},
    }
    rng, rows = np.random.default_rng(2), []
    for wave in range(30):
        for absent in (None, "x", "y"):
            true_scores = {
                name: score
                + (support[absent] * true_shares[absent][name] if absent else 0)
                for name, score in support.items()
                if name != absent
            }
            noise = rng.normal(scale=0.5, size=len(true_scores))
            for (name, score), error in zip(true_scores.items(), noise - noise.mean()):
                rows.append(
                    make_poll_row(
                        name, score + error, wave_id=f"w{wave}", scenario=f"no {absent}"
                    )
                )
        # This scenario reports only the leader and must not be treated as four withdrawals.
        rows.append(make_poll_row("a", 35, wave_id=f"w{wave}", scenario="partial"))
    result = collect_by_key(
        transfers.estimate_transfer_shares(make_readings_df(hot_spark, rows)),
        "absent_entity",
        "entity",
    )
    expected = {
        (x, name): share
        for x, shares in true_shares.items()
        for name, share in shares.items()
    }
    assert {key: row.share for key, row in result.items()} == approx(expected, abs=0.03)


def test_transfer_shares_sum_to_one(spark, small_dir):
    shares_df = first_round.scenario_transfer_model(spark, small_dir)
    totals_df = shares_df.groupBy("contest_id", "absent_entity").agg(
        F.sum("share"), F.min("share")
    )
    rows = totals_df.collect()
    assert rows and all(row[2] == approx(1, abs=1e-4) and row[3] >= 0 for row in rows)


@pytest.fixture(scope="module")
def rearranged_dir(small_dir, tmp_path_factory) -> str:
    """Copy the small dataset with each table's rows reversed and split across three files."""
    folder = tmp_path_factory.mktemp("rearranged")
    for name in TABLE_SCHEMAS:
        rows = group_sql_rows(name, small_dir)[()][::-1]
        for part in range(3):
            add_part_file(folder, name, rows[part::3])
    return str(folder)


@pytest.mark.parametrize("job", ESTIMATING_JOBS)
def test_estimates_ignore_row_order_and_file_layout(
    spark, small_dir, rearranged_dir, job
):
    def run_job(data_dir):
        return job(spark, data_dir).toArrow()

    runs = [partial(run_job, data_dir) for data_dir in (small_dir, rearranged_dir)]
    assert_same_rows(*run_concurrently(spark, runs))
