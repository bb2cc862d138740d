"""Tests for jobs that write tables: output contents, idempotency and crash recovery."""

from __future__ import annotations

import random
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hustings import catalog
from hustings.plans import editing, first_round, ingest, programmes, runoff, views
from hustings.publishing import loading, versioned
from hustings.sources import folders
from hustings.sources import tables as parquet_tables
from hustings.sources.schemas import FILE_SCHEMAS
from tests import awkward
from tests.building import (
    add_part_file,
    day,
    make_poll_row,
    collect_sorted_tuples,
    write_data_folder,
)
from tests.comparing import assert_same_rows, group_sql_rows, run_sql


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopped_before(module, table: str):
    """Simulate a crash just before ``module`` writes ``table``."""
    write_table = module.write_table

    def write_or_crash(df, folder, name):
        if name.startswith(table):
            raise SimulatedCrash
        return write_table(df, folder, name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(module, "write_table", write_or_crash)
        yield


@contextmanager
def stopped_before_version(table: str):
    """Simulate a crash between writing the data and the manifest of a new ``table`` version."""
    write_text = folders.write_text

    def write_or_crash(spark, path, text):
        if f"/{table}/" in path:
            raise SimulatedCrash
        write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(folders, "write_text", write_or_crash)
        yield


def run_reference_sql(job, data_dir):
    return run_sql(catalog.build_reference_sql(job), data_dir)


def list_part_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


def make_inbox_file(file_id: int, contest_id: int, *entities: str) -> dict:
    text = "\n".join(["entity", *entities])
    return {
        "file_id": file_id,
        "contest_id": contest_id,
        "kind": "observations",
        "content": text,
    }


def test_files_are_loaded_exactly_once_across_crashes_and_reruns(
    spark, awkward_dir, tmp_path
):
    files = group_sql_rows("csv_files", awkward_dir)[()]
    data_dir = write_data_folder(tmp_path / "in", csv_files=files[:40])
    output_dir = tmp_path / "out"
    ingest.load_all_files(spark, data_dir, str(output_dir))
    add_part_file(data_dir, "csv_files", files[40:])
    with stopped_before(loading, "audit"):
        ingest.load_all_files(spark, data_dir, str(output_dir))
    assert loading.read_audit(spark, str(output_dir)).count() == 40
    ingest.load_all_files(spark, data_dir, str(output_dir))

    files_before = list_part_files(output_dir)
    audit = ingest.load_all_files(spark, data_dir, str(output_dir)).toArrow()
    assert list_part_files(output_dir) == files_before
    assert_same_rows(audit, run_reference_sql(ingest.load_all_files, awkward_dir))
    loaded_ids = {
        name: pq.read_table(output_dir / name)["file_id"].to_pylist()
        for name in FILE_SCHEMAS
    }
    quarantined_ids = pq.read_table(output_dir / "quarantine")["file_id"].to_pylist()
    for file in audit.to_pylist():
        assert (
            loaded_ids.get(file["kind"], []).count(file["file_id"]) == file["n_loaded"]
        )
        assert quarantined_ids.count(file["file_id"]) == file["n_rejected"]


def test_latest_file_replaces_only_its_own_contest(spark, tmp_path):
    output_dir = tmp_path / "out"

    def read_published_rows():
        df = loading.current_table(spark, str(output_dir), "observations").read()
        return collect_sorted_tuples(df, "contest_id", "entity")

    initial_files = [
        make_inbox_file(9 + n, n, *names)
        for n, names in enumerate(["ab", "c", "d", "e"], start=1)
    ]
    initial_dir = write_data_folder(tmp_path / "a", csv_files=initial_files)
    ingest.replace_current_files(spark, initial_dir, str(output_dir))
    initial_rows = read_published_rows()

    newer = make_inbox_file(20, 1, "f", "too,long")
    stale = make_inbox_file(5, 2, "g")
    header_only = make_inbox_file(21, 3)
    blank = {**make_inbox_file(22, 4), "content": ""}
    update_dir = write_data_folder(
        tmp_path / "b", csv_files=[newer, stale, header_only, blank]
    )
    with stopped_before_version("observations"):
        ingest.replace_current_files(spark, update_dir, str(output_dir))
    assert read_published_rows() == initial_rows

    summary = collect_sorted_tuples(
        ingest.replace_current_files(spark, update_dir, str(output_dir)).drop("kind")
    )
    assert read_published_rows() == [(1, "f"), (2, "c"), (4, "e")]
    assert summary == [
        (1, 20, 2, 1, 10, 2),
        (2, 11, 2, 1, 5, 1),
        (3, 21, 2, 0, 12, 1),
        (4, 13, 1, 1, None, None),
    ]
    files_before = list_part_files(output_dir)
    ingest.replace_current_files(spark, update_dir, str(output_dir))
    assert list_part_files(output_dir) == files_before


def test_rejected_records_keep_file_id_record_number_and_raw_text(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "in", csv_files=[make_inbox_file(7, 1, "a", 'b,"c\nd"', "e")]
    )
    loaded_df = ingest.ingest_observation_files(spark, data_dir, str(tmp_path))
    assert collect_sorted_tuples(loaded_df, "record_no", "entity") == [
        (1, "a"),
        (3, "e"),
    ]
    (rejected,) = pq.read_table(tmp_path / "observations_quarantine").to_pylist()
    assert (rejected["file_id"], rejected["record_no"], rejected["record"]) == (
        7,
        2,
        'b,"c\nd"',
    )


def test_full_refresh_recovers_after_crash(spark, awkward_dir, tmp_path):
    with stopped_before(parquet_tables, "top_two_chances"):
        ingest.full_refresh(spark, awkward_dir, str(tmp_path))
    result_df = ingest.full_refresh(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        result_df.toArrow(), run_reference_sql(ingest.full_refresh, awkward_dir)
    )
    expected_outputs = {
        "first_round": {
            "headlines",
            "averages",
            "top_two_chances",
            "trends",
            "scenario_matrix",
        },
        "runoff": {"summaries", "ranked_rows", "duel_matrix", "winners"},
        "programmes": {
            "comparison",
            "budget",
            "feasibility",
            "detail_cards",
            "midpoints",
        },
        "context": {"macro_figures", "change_log"},
        "exports": {"observations_csv", "duels_csv", "measures_csv"},
    }
    for report, names in expected_outputs.items():
        assert {
            path.parent.name for path in (tmp_path / report).glob("*/_SUCCESS")
        } == names
    current_files = group_sql_rows("csv_versions WHERE age = 1", awkward_dir, "kind")
    for kind, name in (("indicators", "macro_figures"), ("changes", "change_log")):
        n_rows = sum(file["n_loaded"] for file in current_files[kind,])
        assert pq.read_table(tmp_path / "context" / name).num_rows == n_rows


@pytest.mark.parametrize(
    ("job", "stored"),
    [
        (ingest.upsert_observations, "merged_observations"),
        (ingest.refresh_averages_after_updates, "corrected_averages"),
    ],
)
def test_updates_are_incremental_and_idempotent(
    spark, awkward_dir, tmp_path, job, stored
):
    tables = awkward.generate_tables()
    output_dir = tmp_path / "out"
    updates = tables.pop("observation_updates")
    first_dir, second_dir = (
        write_data_folder(
            tmp_path / str(part), observation_updates=updates[part::2], **tables
        )
        for part in range(2)
    )
    with stopped_before_version(stored):
        job(spark, first_dir, str(output_dir))
    job(spark, first_dir, str(output_dir))
    assert_same_rows(
        job(spark, second_dir, str(output_dir)).toArrow(),
        run_reference_sql(job, awkward_dir),
    )

    files_before = list_part_files(output_dir / stored)
    assert_same_rows(
        job(spark, awkward_dir, str(output_dir)).toArrow(),
        run_reference_sql(job, awkward_dir),
    )
    assert list_part_files(output_dir / stored) == files_before != set()


@pytest.mark.parametrize(
    "job", [ingest.upsert_observations, ingest.refresh_averages_after_updates]
)
def test_rerun_reflects_changed_observations(spark, tmp_path, job):
    tables = awkward.generate_tables()
    output_dir = tmp_path / "out"
    full_dir = write_data_folder(tmp_path / "whole", **tables)
    rows, updates = (
        group_sql_rows(name, full_dir)[()]
        for name in ("observations", "observation_updates")
    )

    def assert_matches_reference(data_dir):
        assert_same_rows(
            job(spark, data_dir, str(output_dir)).toArrow(),
            run_reference_sql(job, data_dir),
        )

    initial_tables = {
        **tables,
        "observations": rows[0::3],
        "observation_updates": updates[0::2],
    }
    incremental_dir = write_data_folder(tmp_path / "growing", **initial_tables)
    assert_matches_reference(incremental_dir)
    add_part_file(incremental_dir, "observations", rows[1::3])
    assert_matches_reference(incremental_dir)
    add_part_file(incremental_dir, "observations", rows[2::3])
    add_part_file(incremental_dir, "observation_updates", updates[1::2])
    assert_matches_reference(incremental_dir)

    files_before = list_part_files(output_dir)
    assert_matches_reference(incremental_dir)
    assert list_part_files(output_dir) == files_before
    reduced_tables = {"observations": rows[:20], "observation_updates": updates}
    assert_matches_reference(
        write_data_folder(tmp_path / "shrunk, without aliases", **reduced_tables)
    )


def test_updates_with_null_keys_are_quarantined_once(spark, awkward_dir, tmp_path):
    for _ in range(2):
        ingest.upsert_observations(spark, awkward_dir, str(tmp_path))
    quarantine = versioned.VersionedTable(
        spark, f"{tmp_path}/quarantined_updates", ["update_id"]
    )
    null_key_sql = "SELECT DISTINCT * FROM observation_updates WHERE (scenario_id || entity) IS NULL"
    assert_same_rows(quarantine.read().toArrow(), run_sql(null_key_sql, awkward_dir))


def test_review_table_preserves_raw_values(spark, awkward_dir, tmp_path):
    editing.validate_observations(spark, awkward_dir, str(tmp_path))
    review = pq.read_table(tmp_path / "review").to_pylist()
    assert {"12,5", "NaN", None} <= {
        row["score"] for row in review if row["rule"] == "bad_score"
    }


@pytest.mark.parametrize(
    ("report", "tables"),
    [
        (
            first_round.first_round_report,
            {
                "averages": first_round.weighted_average,
                "trends": catalog.get_jobs()["weighted_trend"],
                "scenario_matrix": first_round.scenario_matrix,
            },
        ),
        (
            runoff.runoff_report,
            {"duel_matrix": runoff.duel_matrix, "winners": runoff.duel_winners},
        ),
        (programmes.programme_report, {"detail_cards": programmes.measure_detail}),
    ],
)
def test_rerun_overwrites_report_tables(
    spark, small_dir, awkward_dir, tmp_path, report, tables
):
    report(spark, small_dir, str(tmp_path))
    report(spark, awkward_dir, str(tmp_path))
    for name, job in tables.items():
        assert_same_rows(
            pq.read_table(tmp_path / name), run_reference_sql(job, awkward_dir)
        )


@pytest.fixture(params=[0, 2_000], ids=["split", "unsplittable"])
def hot_dir(request, tmp_path) -> str:
    """Write a dataset with skewed race keys and null, duplicate and shared scenario IDs.

    In the unsplittable case, half of the rows are duplicates of a single reading.
    """
    random_choice = random.Random(0).choice
    values_by_column = {
        "contest_id": [1, 1, 1, 2],
        "scenario": awkward.SCENARIOS,
        "source": awkward.SOURCES,
        "scenario_id": [*map(str, range(60)), "", *[None] * 30],
        "field_end": [*map(day, range(30)), None],
    }
    rows = [
        make_poll_row(
            random_choice(awkward.NAMES),
            random_choice(awkward.NUMBERS),
            random_choice(awkward.SAMPLE_SIZES),
        )
        | {name: random_choice(values) for name, values in values_by_column.items()}
        for _ in range(2_000)
    ]
    rows += [make_poll_row("Ana", 10, scenario_id="0")] * request.param
    return write_data_folder(
        tmp_path / "in", **{**awkward.generate_tables(), "observations": rows}
    )


def test_view_averages_match_reference_on_skewed_dirty_data(hot_spark, hot_dir):
    expected = run_reference_sql(views.saved_view_averages, hot_dir)
    assert_same_rows(views.saved_view_averages(hot_spark, hot_dir).toArrow(), expected)
    assert expected.num_rows


def test_report_matches_reference_on_skewed_dirty_data(hot_spark, hot_dir, tmp_path):
    first_round.first_round_report(hot_spark, hot_dir, str(tmp_path))
    job_by_table = {
        "headlines": first_round.first_round_report,
        "averages": first_round.weighted_average,
        "trends": catalog.get_jobs()["weighted_trend"],
        "scenario_matrix": first_round.scenario_matrix,
    }
    for name, job in job_by_table.items():
        assert_same_rows(
            pq.read_table(tmp_path / name), run_reference_sql(job, hot_dir)
        )


@pytest.mark.parametrize(
    "choice", [{"sources": []}, {"sources": ["T"]}, {"scenario": "Y"}]
)
def test_report_is_empty_when_filter_matches_no_rows(spark, tmp_path, choice):
    data_dir = write_data_folder(tmp_path / "in", observations=[make_poll_row("a", 30)])
    assert first_round.first_round_report(
        spark, data_dir, str(tmp_path), **choice
    ).isEmpty()
    assert [
        pq.read_table(tmp_path / name).num_rows for name in ("averages", "trends")
    ] == [0, 0]


def test_reports_apply_source_and_measure_filters(spark, tmp_path):
    polls = [
        make_poll_row("a", 30),
        make_poll_row("b", 20),
        make_poll_row("c", 19),
        make_poll_row("c", 90, source="T"),
    ]
    measures = [
        {"entity": entity, "category": category, "amount_low": 1.0}
        for entity, category in [
            ("a", "tax"),
            ("a", "health"),
            ("b", "tax"),
            (None, "tax"),
        ]
    ]
    data_dir = write_data_folder(
        tmp_path / "in", observations=polls, policy_measures=measures
    )
    first_round.first_round_report(
        spark, data_dir, str(tmp_path), sources=["S"], sigma=0.01
    )
    chances_df = spark.read.parquet(str(tmp_path / "top_two_chances"))
    assert collect_sorted_tuples(chances_df, "entity", "probability") == [
        ("a", 100),
        ("b", 100),
        ("c", 0),
    ]
    tax_report_df = programmes.programme_report(spark, data_dir, categories=["tax"])
    assert collect_sorted_tuples(tax_report_df, "entity") == [("a",), ("b",), (None,)]
    exported_df = programmes.export_measures(spark, data_dir, entities=["a"])
    assert collect_sorted_tuples(exported_df, "position", "category") == [
        (1, "tax"),
        (2, "health"),
    ]


def test_scenario_filter_applies_to_all_tables_except_matrix(spark, tmp_path):
    polls = [
        make_poll_row(name, 30, scenario=scenario) for name in "ab" for scenario in "XY"
    ]
    data_dir = write_data_folder(tmp_path / "in", observations=polls)
    output_dir = tmp_path / "out"
    first_round.first_round_report(spark, data_dir, str(output_dir), scenario="Y")
    scenarios = {
        path.name: {*pq.read_table(path)["scenario"].to_pylist()}
        for path in output_dir.iterdir()
    }
    assert (
        scenarios.pop("scenario_matrix") == {"X", "Y"}
        and [*scenarios.values()] == [{"Y"}] * 4
    )
