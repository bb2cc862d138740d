"""Edge-case tests that compare job output on small inputs with hand-calculated results."""

from __future__ import annotations

import datetime as dt

import pytest

from hustings import catalog
from tests.building import day, make_poll_row, collect_sorted_tuples, write_data_folder


@pytest.fixture
def result(spark, tmp_path):
    """Return a job runner that collects selected columns as sorted tuples, rounding floats to six decimals."""

    def run_job(
        name: str, columns: str, options: dict | None = None, **tables
    ) -> list[tuple]:
        data_dir = write_data_folder(
            tmp_path / str(len(list(tmp_path.iterdir()))), **tables
        )
        result_df = catalog.get_jobs()[name](spark, data_dir, **(options or {}))
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in collect_sorted_tuples(result_df, *columns.split())
        ]

    return run_job


def make_poll_on_day(
    day_offset: int | None,
    entity: str,
    score: object,
    sample_size: object = None,
    **overrides,
) -> dict:
    return make_poll_row(
        entity,
        score,
        sample_size,
        field_end=None if day_offset is None else day(day_offset),
        **overrides,
    )


def make_duel_rows(duel_id: str, duel: str | None = None, **scores) -> list[dict]:
    common_fields = {"duel_id": duel_id, "duel": duel}
    return [
        {**common_fields, "entity": name, "score": str(score)}
        for name, score in scores.items()
    ]


def test_rolling_window_looks_back_27_days_but_not_28(result):
    rows = [
        make_poll_on_day(0, "a", 10, 100),
        make_poll_on_day(27, "a", 40, 400, source="T"),
        make_poll_on_day(28, "a", 70, 100, source="T"),
    ]
    assert result(
        "rolling_trend", "field_end score n_rows n_sources", observations=rows
    ) == [
        (day(0), 10, 1, 1),
        (day(27), 30, 2, 2),
        (day(28), 50, 2, 1),
    ]


def test_weekly_trend_ends_weeks_on_sunday_and_forward_fills_gaps(result):
    rows = [
        make_poll_on_day(0, "a", 10),
        make_poll_on_day(6, "a", 20),
        make_poll_on_day(7, "a", 30),
        make_poll_on_day(15, "a", None),
        make_poll_on_day(28, "a", 40),
    ]
    columns = "week_start score n_rows weeks_stale"
    assert result("weekly_trend_filled", columns, observations=rows) == [
        (day(0), 15, 2, 0),
        (day(7), 30, 1, 0),
        (day(14), 30, 0, 1),
        (day(21), 30, 0, 2),
        (day(28), 40, 1, 0),
    ]


def test_leader_spells_span_date_gaps_and_break_ties_by_name(result):
    scores_by_day = {0: (30, 20), 90: (25, 25), 91: (20, 30), 92: (21, None)}
    rows = [
        make_poll_on_day(n, name, score)
        for n, scores in scores_by_day.items()
        for name, score in zip("ab", scores)
    ]
    columns = "spell_no entity first_date last_date n_days"
    assert result("leader_spells", columns, observations=rows) == [
        (1, "a", day(0), day(90), 2),
        (2, "b", day(91), day(91), 1),
        (3, "a", day(92), day(92), 1),
    ]


def test_published_average_stays_null_after_missing_score(result):
    readings = [(3, "s2", "n/a"), (1, "s1", 10), (2, "s1", 20), (4, None, 30)]
    rows = [
        make_poll_row("a", score, published_on=day(n), scenario_id=scenario_id)
        for n, scenario_id, score in readings
    ]
    columns = "published_on score n_readings"
    assert result(
        "average_as_published", columns, observations=[*rows, make_poll_row("a", 99)]
    ) == [*[(day(1), 10, 1), (day(2), 15, 1), (day(3), None, 2), (day(4), None, 2)]]


def test_recency_weight_has_30_day_half_life(result):
    rows = [
        make_poll_on_day(0, "a", 70),
        make_poll_on_day(30, "a", 35),
        make_poll_on_day(60, "a", 0),
        make_poll_on_day(None, "a", 99),
    ]
    rows += [make_poll_on_day(-9_000, "b", None), make_poll_on_day(0, "b", 5)]
    columns = "entity latest_date score flat_score n_rows"
    assert result("recency_weighted_average", columns, observations=rows) == [
        ("a", day(60), 20, 35, 3),
        ("b", day(0), None, None, 2),
    ]


def test_runoff_joins_latest_first_round_from_same_source_as_of_its_date(result):
    rows = [
        make_poll_on_day(0, "a", 10),
        make_poll_on_day(5, "a", 20),
        make_poll_on_day(5, "a", 30),
        make_poll_on_day(5, "a", 40, scenario="Y"),
    ]
    rows += [make_poll_on_day(6, "a", 99), make_poll_on_day(4, "a", 77, source="T")]
    duels = [{"entity": "a", "score": "55", "field_end": day(n)} for n in (5, 4, -1)]
    columns = "row_id scenario first_round_date first_round_score gain"
    assert result("runoff_gain", columns, observations=rows, duels=duels) == [
        *[(1, "X", day(5), 25, 30), (1, "Y", day(5), 40, 15), (2, "X", day(0), 10, 45)]
    ]


def test_unpolled_pairing_has_null_runoff_scores(result):
    rows = [
        make_poll_row("b", 30),
        make_poll_row("a", 20),
        make_poll_row("c", 20),
        make_poll_row("a", 90, scenario="Z"),
    ]
    rows += [make_poll_row("a", 30, scenario="Y"), make_poll_row("c", 40, scenario="Y")]
    duels = (
        make_duel_rows("1", a=60, b=40)
        + make_duel_rows("2", b=50, a=50)
        + make_duel_rows("3", a=1, c=2, d=3)
    )
    columns = "scenario first_entity second_entity n_questions"
    columns += " first_runoff_score second_runoff_score"
    assert result("likely_runoff", columns, observations=rows, duels=duels) == [
        ("X", "b", "a", 2, 45, 55),
        ("Y", "c", "a", 0, None, None),
    ]


def test_unpolled_pairing_does_not_count_as_win(result):
    duels = (
        make_duel_rows("1", a=60, b=40)
        + make_duel_rows("2", b=55, c=45)
        + make_duel_rows("3", b=45, c=55)
    )
    columns = "entity n_opponents wins ties losses beats_all"
    assert result("duel_round_robin", columns, duels=duels) == [
        *[("a", 1, 1, 0, 0, False), ("b", 2, 0, 1, 1, False), ("c", 1, 0, 1, 0, False)]
    ]
    full_standings = result(
        "duel_round_robin", columns, duels=duels + make_duel_rows("4", a=51, c=49)
    )
    assert full_standings[0] == ("a", 2, 2, 0, 0, True)


def test_cube_keeps_first_row_per_measure_and_counts_distinct_candidates(result):
    measures = [
        {
            "entity": "a",
            "measure": "m",
            "party": "P",
            "legal_vehicle": "law",
            "amount_low": 1.0,
        },
        {"entity": "a", "measure": "m", "party": "Q"},
        {"entity": "a", "measure": "n", "party": "P"},
        {
            "entity": "a",
            "measure": "n",
            "party": "P",
            "legal_vehicle": "unknown",
            "contest_id": 2,
        },
    ]
    columns = "rolled_up party legal_vehicle n_measures n_estimated n_candidates"
    cube = result("feasibility_cube", columns, policy_measures=measures)
    assert len(cube) == 24
    assert [row for row in cube if row[0] in (7, 11, 15)] == [
        (7, "P", None, 3, 1, 2),
        (11, None, "law", 1, 1, 1),
        (11, None, "unknown", 2, 0, 2),
        (15, None, None, 3, 1, 2),
    ]


def test_rollup_computes_distinct_counts_at_each_level(result):
    rows = [
        make_poll_on_day(25, "a", 1, wave_id="w"),
        make_poll_on_day(26, "a", 1, wave_id="w"),
        make_poll_on_day(None, "a", 1),
    ]
    rows += [make_poll_on_day(26, "a", 1, wave_id="w", source="T", contest_id=2)]
    january = dt.date(2025, 1, 1)
    february = dt.date(2025, 2, 1)
    assert result("coverage_rollup", "*", observations=rows) == [
        ("all", None, None, 3, 2, 2, 2),
        ("month", None, january, 1, 1, 1, 1),
        ("month", None, february, 2, 2, 2, 2),
        ("source", "S", None, 2, 1, 1, 1),
        ("source", "T", None, 1, 1, 1, 1),
        ("source_month", "S", january, 1, 1, 1, 1),
        ("source_month", "S", february, 1, 1, 1, 1),
        ("source_month", "T", february, 1, 1, 1, 1),
    ]


def test_median_of_even_count_averages_middle_values(result):
    readings = [(1, 100, -1), (1, 100, 2), ("12,5", 400, 3), (1, 900, 8), (1, None, 9)]
    rows = [
        make_poll_row("a", score, size, published_on=day(lag))
        for score, size, lag in readings
    ]
    columns = "source n_rows bad_score_pct missing_size_pct median_size median_lag_days"
    assert result(
        "source_scorecard",
        columns,
        observations=[*rows, make_poll_row("a", 1, source="T")],
    ) == [
        ("S", 5, 20, 20, 250, 3),
        ("T", 1, 0, 100, None, None),
    ]


def test_file_diff_uses_latest_previous_version_with_header(result):
    header = "scenario_id,entity,score\n"
    older = "s,a,10\ns,b,20\ns,c,\ns,d,5"
    newer = "s,a,1e1\ns,a,7\ns,c,3\ns,d,5\ns,e,"
    contents = [header + older, "", header + newer]
    files = [{"kind": "observations", "content": content} for content in contents]
    columns = "file_id previous_file_id entity change_type old_score new_score"
    assert result("file_version_diff", columns, csv_files=files) == [
        (3, 1, "b", "removed", 20, None),
        (3, 1, "c", "rescored", None, 3),
        (3, 1, "e", "added", None, None),
    ]


def test_revision_history_breaks_timestamp_ties_by_update_id(result):
    early = dt.datetime(2025, 1, 1)
    late = dt.datetime(2025, 1, 2)
    rows = [
        make_poll_row(name, score, scenario_id="s")
        for name, score in (("a", 1), ("a", 2), ("b", 3))
    ]
    updates = [
        make_poll_row("a", 30, scenario_id="s", issued_at=late),
        make_poll_row("a", 10, scenario_id="s", issued_at=early),
        *[
            make_poll_row(
                "a", 20, scenario_id="s", issued_at=early, withdrawn=True, update_id=7
            )
        ]
        * 2,
    ]
    columns = "version update_id valid_from valid_to score withdrawn is_current"
    tables = {"observations": rows, "observation_updates": updates}
    assert result("reading_revision_history", columns, **tables) == [
        (0, None, None, early, 1, False, False),
        (1, 2, early, early, 10, False, False),
        (2, 7, early, late, 20, True, False),
        (3, 1, late, None, 30, False, True),
    ]


def test_duplicate_waves_match_on_distinct_values(result):
    waves = {"z": [1, None], "y": ["n/a", "1.0", 1], "x": [1], "w": [1, 2]}
    rows = [
        make_poll_row("a", s, wave_id=w, sponsor=w)
        for w, scores in waves.items()
        for s in scores
    ]
    assert result("republished_waves", "*", observations=rows) == [(1, "y", "z", 2)]


def test_wave_is_late_at_31_days_behind_but_not_30(result):
    waves = [("first", 0), ("newest", 100), ("thirty", 70), ("late", 69), ("first", 0)]
    rows = [make_poll_on_day(n, "a", 1, wave_id=wave) for wave, n in waves]
    assert result("late_waves", "*", observations=rows) == [
        (1, "late", 4, day(69), day(100), 31)
    ]


VIEW_INPUT_TABLES = {
    "observations": [
        make_poll_on_day(0, "a", 10, 100, scenario_id="s", wave_id="w"),
        make_poll_on_day(0, "b", 20, 100, scenario_id="s", wave_id="w"),
        make_poll_on_day(1, "a", 40, 400, scenario_id="s", wave_id="w", source="T"),
        make_poll_on_day(2, "a", 70, scenario="Y", source="T"),
    ],
    "view_settings": [
        {"sources": None},
        {"sources": ["S", "S", None]},
        {"sources": []},
    ],
}


def test_saved_view_averages_only_selected_sources(result):
    columns = "setting_id position entity score n_readings"
    assert result("saved_view_averages", columns, **VIEW_INPUT_TABLES) == [
        *[
            (1, 1, "a", 30, 1),
            (1, 2, "b", 20, 1),
            (2, 1, "b", 20, 1),
            (2, 2, "a", 10, 1),
        ]
    ]


def test_latest_date_is_computed_per_saved_view(result):
    columns = "setting_id n_sources n_waves latest_label first_entity second_score"
    assert result("saved_view_headlines", columns, **VIEW_INPUT_TABLES) == [
        (1, 2, 1, "07/01/2025", "a", None),
        (2, 1, 1, "06/01/2025", "b", 10),
    ]


def test_trend_is_computed_per_saved_view(result):
    assert result("saved_view_trend", "*", **VIEW_INPUT_TABLES) == [
        *[(1, "a", day(0), 10), (1, "a", day(1), 40), (1, "b", day(0), 20)],
        *[(2, "a", day(0), 10), (2, "b", day(0), 20)],
    ]


def test_saved_view_matrix_is_unweighted_and_includes_all_scenarios(result):
    assert result("saved_view_scenario_matrix", "*", **VIEW_INPUT_TABLES) == [
        *[(1, "a", "X", 25, 1, 1), (1, "a", "Y", 70, 1, 2), (1, "b", "X", 20, 2, 1)],
        *[(2, "a", "X", 10, 1, 1), (2, "b", "X", 20, 2, 1)],
    ]


@pytest.mark.parametrize(
    "name",
    "weighted_average topk_probability weighted_trend latest_snapshot scenario_matrix".split(),
)
def test_score_jobs_filter_by_scenario_and_sources(result, name):
    options = {"scenario": "X", "sources": ["T"]}
    assert result(name, "scenario entity score", options, **VIEW_INPUT_TABLES) == [
        ("X", "a", 40)
    ]


def test_trend_selects_requested_candidates_or_top_peaks_including_undated_rows(result):
    rows = [
        make_poll_on_day(0, "a", 30),
        make_poll_on_day(0, "b", 20),
        make_poll_on_day(None, "b", 31),
        make_poll_on_day(0, "c", 1),
    ]
    assert result("weighted_trend", "entity score", {"k": 1}, observations=rows) == [
        ("b", 20)
    ]
    assert result(
        "weighted_trend", "score", {"entities": ["c"]}, observations=rows
    ) == [(1,)]


def test_wide_duel_matrix_has_one_header_per_contest(result):
    duels = make_duel_rows("1", "a vs É", a=60, É=40) + make_duel_rows(
        "2", "a vs É", a=50, z="n/a"
    )
    duels += make_duel_rows("3", "a vs b", b=45) + make_duel_rows(
        "4", "unscored", a="-"
    )
    assert result("duel_matrix_wide", "duel entities scores", duels=duels) == [
        ("a vs b", ["a", "b", "É"], [None, 45, None]),
        ("a vs É", ["a", "b", "É"], [55, None, 40]),
    ]
    filtered_rows = result(
        "duel_matrix_wide", "entities scores", {"entities": ["É", "a"]}, duels=duels
    )
    assert filtered_rows == [(["a", "É"], [55, 40])]


def test_labels_round_half_to_even_and_are_null_on_other_pages(result):
    rows = [
        make_poll_row("a", 13.25, 1),
        make_poll_row("b", 0.35, 1),
        make_poll_row("c", None),
        make_poll_row("a", 5, scenario="Y"),
    ]
    duels = [
        {**row, "undecided_pct": 12.75}
        for row in make_duel_rows("1", "D", a=54.25, b=45.75)
    ]
    columns = "page subject entity average_label probability_label margin_label undecided_label"
    assert result(
        "report_labels", columns, {"scenario": "X"}, observations=rows, duels=duels
    ) == [
        ("first round", "X", "a", "13.2 %", "100.0 %", None, None),
        ("first round", "X", "b", "0.3 %", "100.0 %", None, None),
        ("first round", "X", "c", None, None, None, None),
        ("run-off", "D", "a", None, None, "8 pts", "12.8 %"),
    ]


def test_citation_urls_match_exactly_after_trimming(result):
    tables = {
        "observations": [
            {"source_url": " u ", "published_on": day(3)},
            {"source_url": " "},
        ],
        "duels": [{"source_url": "u", "published_on": day(1)}, {"source_url": "U"}],
        "policy_measures": [{"source_url": "u", "contest_id": 2}],
        "macro_indicators": [{"source_url": None}],
    }
    assert result("citation_register", "*", **tables) == [
        (1, "U", 0, 1, 0, 0, None, None, 1),
        (1, "u", 1, 1, 0, 0, day(1), day(3), 2),
        (1, None, 1, 0, 0, 1, None, None, None),
        (2, "u", 0, 0, 1, 0, None, None, 2),
    ]


@pytest.mark.parametrize(
    ("size", "misfits"), [(200, (2.041241, 2)), (1e30, (2.886751, 2.828427))]
)
def test_waves_are_peers_at_14_days_apart_but_not_at_15(result, size, misfits):
    rows = [
        make_poll_on_day(0, "a", 50, 200, wave_id="v"),
        make_poll_on_day(14, "a", 60, size, wave_id="w"),
    ]
    rows += [
        make_poll_on_day(29, "a", 5, wave_id="alone"),
        make_poll_on_day(0, "a", 101, wave_id="impossible"),
    ]
    rows += [make_poll_on_day(0, "b", 0, wave_id=wave) for wave in "vw"]
    assert result(
        "rogue_waves", "position wave_id n_compared misfit", observations=rows
    ) == [
        (1, "v", 1, misfits[0]),
        (2, "w", 1, misfits[1]),
    ]


def test_backtest_uses_only_polls_published_before_target_field_end(result):
    def make_published_poll(field_end_day, publication_day, score, sample_size=None):
        return make_poll_on_day(
            field_end_day, "a", score, sample_size, published_on=day(publication_day)
        )

    rows = [
        make_published_poll(0, 9, 10, 400),
        make_published_poll(7, 9, 40, 100),
        make_published_poll(8, 10, 99),
    ]
    rows += [
        make_published_poll(10, 10, 26),
        make_published_poll(5, 5, 101),
        make_poll_on_day(3, "a", 50),
    ]
    param_grid = {"size_powers": [0, 1], "half_lives": [0, 7]}
    columns = "position size_power half_life_days n_tested rmse"
    assert result("weighting_backtest", columns, param_grid, observations=rows) == [
        *[(1, 0, 0, 1, 1), (2, 0, 7, 1, 4), (3, 1, 7, 1, 6), (4, 1, 0, 1, 10)]
    ]


def test_backtest_handles_extreme_dates_and_sample_sizes(result):
    readings = [(-600_000, 10, "1e308"), (0, 13, None), (2_000_000, 17, None)]
    rows = [
        make_poll_on_day(n, "a", score, size, published_on=day(n))
        for n, score, size in readings
    ]
    param_grid = {"size_powers": [1], "half_lives": [7]}
    assert result("weighting_backtest", "rmse", param_grid, observations=rows) == [
        (3.535534,)
    ]


def test_unmatched_references_resolves_aliases_only_for_published_candidates(result):
    duels = [{"entity": name} for name in ("A / B", "a", "a", None)]
    view = {
        "focus_entity": "A / B",
        "sources": ["S", "T", "T", None],
        "entities": ["A", "C"],
    }
    tables = {
        "observations": [make_poll_row("A / B", 1)],
        "entity_aliases": [{"label": "A / B", "entity_norm": "A"}],
        "duels": [*duels, {"entity": "A", "contest_id": 2}],
        "policy_measures": [{"entity": "C"}],
        "view_settings": [
            view,
            {"focus_entity": "A", "scenario": "", "categories": ["tax"]},
        ],
    }
    assert result("unmatched_references", "*", **tables) == [
        *[(1, "duel_entity", "a", 2, 2), (1, "measure_entity", "C", 1, 1)],
        *[(1, "view_category", "tax", 1, 2), (1, "view_entity", "A", 1, 1)],
        *[(1, "view_focus", "A / B", 1, 1), (1, "view_scenario", "", 1, 2)],
        *[(1, "view_source", "T", 1, 1), (2, "duel_entity", "A", 1, 5)],
    ]


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        ("top_by_peak", "position entity peak", [(1, "b", 20), (2, "a", 10)]),
        ("coverage_counts", "scenario n_sources", [("X", 1)]),
        ("latest_date", "scenario latest_date", [("X", day(0))]),
        ("latest_leaders", "position entity score", [(1, "b", 20), (2, "a", 10)]),
        ("first_round_report", "scenario first_entity", [("X", "b")]),
    ],
)
def test_summary_jobs_filter_by_scenario_and_sources(result, name, columns, expected):
    rows = [
        *VIEW_INPUT_TABLES["observations"],
        make_poll_on_day(3, "c", 80, scenario="Y"),
    ]
    assert (
        result(name, columns, {"scenario": "X", "sources": ["S"]}, observations=rows)
        == expected
    )
