"""Tests that streaming output is independent of batch boundaries, arrival order and restarts."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from hustings import catalog
from hustings.keys import RACE_KEY
from hustings.operators.prepare import coerce_numeric
from hustings.publishing.versioned import VersionedTable
from hustings.sources.tables import stream_table
from hustings.streaming import jobs, live
from hustings.streaming.sinks import start
from tests import awkward
from tests.building import (
    add_part_file,
    day,
    make_poll_row,
    collect_sorted_tuples,
    write_data_folder,
)
from tests.comparing import run_sql

SOURCE_TABLE_BY_JOB = {
    jobs.stream_ingest_files: "csv_files",
    jobs.stream_weighted_average: "observations",
    jobs.stream_weekly_trend: "observations",
    jobs.stream_latest_leaders: "observations",
    jobs.stream_apply_updates: "observation_updates",
    jobs.stream_duel_margins: "duels",
}


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory):
    """Run each job on three randomised batches, crashing right after the second is written.

    Spark has not yet committed that batch to its checkpoint, so the restart replays it.
    """
    tables = awkward.generate_tables()
    crash_dirs = set()
    original_replace = VersionedTable.replace

    def replace_then_crash(table, *args, **kwargs):
        original_replace(table, *args, **kwargs)
        if table.path.rpartition("/")[0] in crash_dirs:
            raise RuntimeError("killed")

    def run_with_restart(job, folder):
        rows = random.Random(1).sample(
            tables[SOURCE_TABLE_BY_JOB[job]], len(tables[SOURCE_TABLE_BY_JOB[job]])
        )
        data_dir = str(folder / "in")
        output_dir = str(folder / "out")
        add_part_file(data_dir, "entity_aliases", tables["entity_aliases"])
        add_part_file(data_dir, SOURCE_TABLE_BY_JOB[job], rows[0::3])
        job(spark, data_dir, output_dir)
        add_part_file(data_dir, SOURCE_TABLE_BY_JOB[job], rows[1::3])
        crash_dirs.add(output_dir)
        with pytest.raises(StreamingQueryException, match="killed"):
            job(spark, data_dir, output_dir)
        crash_dirs.remove(output_dir)
        add_part_file(data_dir, SOURCE_TABLE_BY_JOB[job], rows[2::3])
        return job(spark, data_dir, output_dir).toArrow(), output_dir

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(SOURCE_TABLE_BY_JOB)
    ) as pool:
        patch.setattr(VersionedTable, "replace", replace_then_crash)
        return {
            job: pool.submit(run_with_restart, job, tmp_path_factory.mktemp("live"))
            for job in SOURCE_TABLE_BY_JOB
        }


def test_rejected_rows_are_quarantined_exactly_once(
    spark, interrupted_runs, awkward_dir
):
    count_sql_by_job = {
        jobs.stream_apply_updates: "SELECT count(DISTINCT update_id) FROM observation_updates "
        "WHERE scenario_id IS NULL OR entity IS NULL",
        jobs.stream_ingest_files: "SELECT sum(n_rejected) FROM csv_versions "
        "WHERE kind = 'observations'",
    }
    for job, sql in count_sql_by_job.items():
        _, output_dir = interrupted_runs[job].result()
        expected_count = run_sql(catalog.with_shared_ctes(sql), awkward_dir)[0][
            0
        ].as_py()
        assert (
            spark.read.parquet(f"{output_dir}/quarantine").count() == expected_count > 0
        )


def test_running_stream_keeps_table_up_to_date(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "in", observations=[make_poll_row("a", 30), make_poll_row("b", 20)]
    )
    stream_df = coerce_numeric(
        stream_table(spark, data_dir, "observations", 1), ["score"]
    )
    table = VersionedTable(spark, str(tmp_path / "leaders"), RACE_KEY)
    query = start(
        live.leaders(stream_df, table),
        str(tmp_path / "progress"),
        every="100 milliseconds",
    )

    def append_and_get_leaders(*new_rows):
        add_part_file(data_dir, "observations", new_rows)
        query.processAllAvailable()
        return [
            entity
            for _, entity in collect_sorted_tuples(table.read(), "position", "entity")
        ]

    try:
        assert append_and_get_leaders(make_poll_row("c", 25)) == ["a", "c"]
        assert append_and_get_leaders(make_poll_row("d", 1, field_end=day(1))) == ["d"]
        assert append_and_get_leaders(
            make_poll_row("late", 99, field_end=day(-300))
        ) == ["d"]
    finally:
        query.stop()


def test_weekly_trend_handles_late_data_without_state_store(spark, tmp_path):
    initial_rows = [
        make_poll_row("a", 10, 100),
        make_poll_row("a", 40, field_end=day(7)),
        make_poll_row("b", 5),
    ]
    data_dir = write_data_folder(tmp_path / "in", observations=initial_rows)
    output_dir = tmp_path / "out"
    jobs.stream_weekly_trend(spark, data_dir, str(output_dir))
    add_part_file(
        data_dir,
        "observations",
        [make_poll_row("a", 30, 900, field_end=day(6)), make_poll_row("b", None)],
    )
    assert collect_sorted_tuples(
        jobs.stream_weekly_trend(spark, data_dir, str(output_dir))
    ) == [
        (1, "X", "a", day(0), 25, 2),
        (1, "X", "a", day(7), pytest.approx(40), 1),
        (1, "X", "b", day(0), None, 2),
    ]
    assert not [*output_dir.glob("progress/*/state/*")]


def test_duplicates_across_batches_are_counted_once_without_state_store(
    spark, tmp_path
):
    def make_polls(*numbers):
        return [
            make_poll_row("a", 10 * n, 100, scenario_id=f"s{n}", field_end=day(n))
            for n in numbers
        ]

    def make_updates(*ids):
        return [make_poll_row("a", n, scenario_id="s", update_id=n) for n in ids]

    def run_streaming_jobs():
        averages_df = jobs.stream_weighted_average(spark, data_dir, str(output_dir))
        states_df = jobs.stream_apply_updates(spark, data_dir, str(output_dir))
        return collect_sorted_tuples(averages_df), collect_sorted_tuples(
            states_df, "update_id", "score", "n_updates"
        )

    initial_tables = {
        "observations": make_polls(2, 3),
        "observation_updates": make_updates(2, 3),
    }
    data_dir = write_data_folder(tmp_path / "in", **initial_tables)
    output_dir = tmp_path / "out"
    assert run_streaming_jobs() == ([(1, "X", "a", 25, 2, 2, day(3))], [(3, 3, 2)])
    add_part_file(data_dir, "observations", make_polls(1, 2))
    add_part_file(data_dir, "observation_updates", make_updates(1, 2))
    assert run_streaming_jobs() == ([(1, "X", "a", 20, 4, 3, day(3))], [(3, 3, 3)])
    assert {path.parts[-3] for path in output_dir.glob("progress/*/state/*")} == {
        "quarantine"
    }
