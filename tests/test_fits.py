"""Check model fits and sketch estimates against brute-force solutions on corrupted data."""

from __future__ import annotations

import unicodedata
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pytest import approx

from hustings.keys import CANDIDATE_KEY, CONTEST_KEY, SERIES_KEY
from hustings.models import bootstrap, spellings, strengths
from hustings.operators.components import find_connected_components
from hustings.plans import editing, first_round, over_time, pollsters, runoff
from tests.building import collect_sorted_tuples
from tests.comparing import column, group_sql_rows, collect_by_key


@pytest.fixture(
    params=[("hot_spark", "awkward_dir"), ("spark", "small_dir")], ids="-".join
)
def setup(request) -> tuple:
    return tuple(map(request.getfixturevalue, request.param))


def one_hot_encode(labels) -> tuple[list, np.ndarray]:
    names = sorted(set(labels))
    return names, np.array(
        [[label == name for name in names] for label in labels], dtype=float
    )


def test_house_effects_solve_normal_equations(setup):
    result = collect_by_key(
        pollsters.house_effect_fit(*setup), *CANDIDATE_KEY, "source"
    )
    groups = group_sql_rows(
        "readings", setup[1], *CANDIDATE_KEY, filled=["score", "field_end"]
    )
    for candidate, rows in groups.items():
        sources, source_matrix = one_hot_encode([row["source"] for row in rows])
        levels = [(row["scenario"], row["field_end"].replace(day=1)) for row in rows]
        _, level_matrix = one_hot_encode(levels)
        design = np.hstack([source_matrix, level_matrix])
        weighted = design.T * column(rows, "weight")
        penalty = np.diag([30.0] * len(sources) + [0.0] * level_matrix.shape[1])
        coefs = np.linalg.solve(
            weighted @ design + penalty, weighted @ column(rows, "score")
        )
        for source, effect, n_rows in zip(sources, coefs, source_matrix.sum(axis=0)):
            row = result.pop((*candidate, source))
            assert (row.effect, row.n_rows) == (approx(effect, abs=1e-8), n_rows)
    assert not result


def test_smoothed_trend_solves_normal_equations(setup):
    result = collect_by_key(over_time.smoothed_trend(*setup), *SERIES_KEY, "field_end")
    for key, rows in group_sql_rows(
        "readings", setup[1], *SERIES_KEY, filled=["score", "field_end"]
    ).items():
        days, day_matrix = one_hot_encode([row["field_end"] for row in rows])
        weights = column(rows, "weight") @ day_matrix
        sums = (column(rows, "weight") * column(rows, "score")) @ day_matrix
        diff_matrix = np.diff(np.eye(len(days)), axis=0)
        penalty = np.diag(
            [1000 / (later - earlier).days for earlier, later in zip(days, days[1:])]
        )
        expected = np.linalg.solve(
            np.diag(weights) + diff_matrix.T @ penalty @ diff_matrix, sums
        )
        actual = [result.pop((*key, day)) for day in days]
        assert column(actual, "score") == approx(sums / weights)
        assert column(actual, "smoothed") == approx(expected, abs=1e-9)
    assert not result


def test_robust_average_minimizes_pseudo_huber_loss(setup):
    result = collect_by_key(first_round.robust_average(*setup), *SERIES_KEY)
    for key, rows in group_sql_rows(
        "readings", setup[1], *SERIES_KEY, filled=["score"]
    ).items():
        scores, weights, row = (
            column(rows, "score"),
            column(rows, "weight"),
            result.pop(key),
        )
        influence_below, influence_above = (
            weights @ ((scores - m) / np.hypot(2, scores - m))
            for m in (row.robust_score - 1e-7, row.robust_score + 1e-7)
        )
        assert influence_below > 0 > influence_above
        assert scores.min() <= row.robust_score <= scores.max()
        assert row.mean_score == approx(np.average(scores, weights=weights))
        assert row.n_rows == len(rows)
    assert not result


def test_bootstrap_error_matches_resampling(setup):
    result = collect_by_key(first_round.average_bootstrap_error(*setup), *SERIES_KEY)
    for key, rows in group_sql_rows(
        "readings", setup[1], *SERIES_KEY, filled=["score", "wave_id"]
    ).items():
        waves, wave_matrix = one_hot_encode([row["wave_id"] for row in rows])
        if (n := len(waves)) < 2:
            continue
        weights = column(rows, "weight") @ wave_matrix
        sums = (column(rows, "weight") * column(rows, "score")) @ wave_matrix
        if n <= 6:
            resamples = np.array(list(product(range(n), repeat=n)))
        else:
            resamples = np.random.default_rng(1).integers(n, size=(40_000, n))
        expected = (sums[resamples].sum(axis=1) / weights[resamples].sum(axis=1)).std()
        row = result.pop(key)
        assert (row.n_waves, row.score) == (n, approx(sums.sum() / weights.sum()))
        assert row.std_error == approx(expected, rel=0.04, abs=1e-6)
    assert not result


def test_bootstrap_error_matches_analytic_standard_error_for_many_waves(spark):
    readings_df = spark.range(100_000).selectExpr(
        "1L AS contest_id",
        "'X' AS scenario",
        "'a' AS entity",
        "string(id) AS wave_id",
        "if(id % 2 = 0, 18d, 22d) AS score",
        "30d AS weight",
    )
    assert bootstrap.estimate_bootstrap_error(readings_df).first().std_error == approx(
        2 / 100_000**0.5, rel=0.01
    )


def test_gradient_is_zero_at_fitted_duel_strengths(setup):
    result = collect_by_key(runoff.duel_strength_ranking(*setup), *CANDIDATE_KEY)
    matchups = group_sql_rows(
        "matchups WHERE score > 0 AND rival_score > 0", setup[1], *CANDIDATE_KEY
    )
    assert result.keys() == matchups.keys()
    for (contest, entity), rows in matchups.items():
        actual = result[contest, entity]
        rival_strengths = np.array(
            [result[contest, row["rival"]].strength for row in rows]
        )
        shares = column(rows, "score") / (
            column(rows, "score") + column(rows, "rival_score")
        )
        residual = (
            shares - actual.strength / (actual.strength + rival_strengths)
        ).sum()
        assert residual == approx(0.1 * np.log(actual.strength), abs=1e-9)
        assert actual.n_questions == len(rows)


def test_duel_strengths_converge_on_chain_of_lopsided_matchups(spark):
    matchups_df = spark.range(60_000).selectExpr(
        "1L AS contest_id",
        "format_string('c%02d', id % 30) AS entity_a",
        "format_string('c%02d', id % 30 + 1) AS entity_b",
        "99.9d AS score_a",
        "0.1d AS score_b",
    )
    fitted = collect_sorted_tuples(
        strengths.fit_duel_strengths(matchups_df), "entity", "strength"
    )
    log_strengths = np.log([strength for _, strength in fitted])
    residuals = 2000 * (0.999 - 1 / (1 + np.exp(np.diff(log_strengths))))
    assert np.diff(residuals, prepend=0, append=0) == approx(
        0.1 * log_strengths, abs=1e-7
    )


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(setup):
    result = collect_by_key(first_round.approx_score_quantiles(*setup), *SERIES_KEY)
    for key, rows in group_sql_rows(
        "readings", setup[1], *SERIES_KEY, filled=["score"]
    ).items():
        scores = column(rows, "score")
        row = result.pop(key)
        assert (row.n_rows, row.min_score, row.max_score) == (
            len(rows),
            min(scores),
            max(scores),
        )
        for quantile, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert value in scores
            assert (
                (scores < value).mean() - 0.01
                <= quantile
                <= (scores <= value).mean() + 0.01
            )
    assert not result


def test_approx_coverage_is_close_to_exact_counts(setup):
    result = collect_by_key(pollsters.approx_coverage_counts(*setup), "source", "month")
    rows_by_source = group_sql_rows(
        "observations", setup[1], "source", filled=["source", "field_end"]
    )
    distinct_keys = {
        "approx_waves": ("contest_id", "wave_id"),
        "approx_candidates": ("contest_id", "entity"),
        "approx_sponsors": ("sponsor",),
    }
    for (source,), rows in rows_by_source.items():
        for month in {row["field_end"].replace(day=1) for row in rows}:
            cumulative_rows = [
                row for row in rows if row["field_end"].replace(day=1) <= month
            ]
            actual = result.pop((source, month))
            assert actual.n_rows == len(cumulative_rows)
            for name, key in distinct_keys.items():
                values = {tuple(row[field] for field in key) for row in cumulative_rows}
                assert actual[name] == approx(
                    sum(None not in value for value in values), rel=0.05
                )
    assert not result


def normalize_label(label: str) -> str:
    base_chars = (
        c for c in unicodedata.normalize("NFKD", label) if not unicodedata.combining(c)
    )
    return " ".join("".join(base_chars).lower().split())


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, costs = costs, [i]
        for j, y in enumerate(b, 1):
            costs.append(
                min(previous[j] + 1, costs[-1] + 1, previous[j - 1] + (x != y))
            )
    return costs[-1]


def clusters_by_brute_force(counts: Counter, aliases: dict) -> dict[str, tuple]:
    clusters = {label: {label} for label in counts}
    for a, b in combinations(counts, 2):
        if edit_distance(normalize_label(a), normalize_label(b)) <= 1 or aliases.get(
            a, a
        ) == aliases.get(b, b):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return {
        label: (
            counts[label],
            min(members, key=lambda m: (-counts[m], m)),
            len(members),
        )
        for label, members in clusters.items()
    }


def test_label_clusters_match_brute_force(setup):
    result = collect_by_key(editing.label_clusters(*setup), *CANDIDATE_KEY)
    alias_rows = group_sql_rows("entity_aliases", setup[1])[()]
    aliases = {row["label"]: row["entity_norm"] for row in alias_rows}
    tables = ("observations", "duels", "policy_measures")
    mentions_sql = " UNION ALL ".join(
        f"SELECT contest_id, entity FROM {name}" for name in tables
    )
    for (contest,), rows in group_sql_rows(
        f"({mentions_sql})", setup[1], *CONTEST_KEY, filled=["entity"]
    ).items():
        expected = clusters_by_brute_force(
            Counter(row["entity"] for row in rows), aliases
        )
        for label, expected_values in expected.items():
            assert result.pop((contest, label))[2:] == expected_values
    assert not result


def test_transposition_counts_as_two_edits_and_clustering_is_transitive(spark):
    # Synthetic names and misspellings.
    labels = [
        "martin",
        "matrin",
        "xy",
        "yx",
        "Léa\N{NO-BREAK SPACE} Roy ",
        "LEA ROY",
        "ﬁn",
        "fin",
    ]
    labels += ["q" * length for length in range(4, 30)]
    mentions_df = spark.createDataFrame(
        [(1, label) for label in labels], list(CANDIDATE_KEY)
    )
    result = collect_by_key(spellings.label_clusters([mentions_df], {}), "entity")
    expected = clusters_by_brute_force(Counter(labels), {})
    assert {label: row[2:] for (label,), row in result.items()} == expected
    assert (expected["martin"][2], expected["qqqq"][2]) == (1, 26)


def test_finds_connected_components_of_permuted_chains(spark):
    chains = np.split(np.random.default_rng(3).permutation(300), [2, 40])
    edges = [(int(a), int(b)) for chain in chains for a, b in zip(chain, chain[1:])]
    roots_df = find_connected_components(
        spark.createDataFrame([*edges, (999, 999)], ["a", "b"])
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert collect_sorted_tuples(roots_df, "node", "root") == sorted(expected)
