"""Tests for input scan counts and shuffle volume, measured from actual job runs."""

from __future__ import annotations

import json
import random
import re
from functools import partial

import pyarrow.parquet as pq
import pytest

from hustings import catalog
from hustings.operators.skew import HOT_KEY_ROWS_SETTING
from hustings.publishing.versioned import BUCKET_ROWS_SETTING
from hustings.sources.tables import run_concurrently
from tests.building import (
    add_part_file,
    day,
    make_poll_row,
    collect_sorted_tuples,
    write_data_folder,
)
from tests.comparing import assert_same_rows, run_sql
from tests.events import recorded
from tests.test_plans import READ_ONLY_JOBS

JOBS = catalog.get_jobs()


@pytest.fixture(params=[100_000, 20], ids=["even", "hot"])
def session(request, spark):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, request.param)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def session_with_shard_rows(spark, n_rows):
    """Simulate large tables in a new session: set the hot-key threshold and disable auto-broadcast."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, n_rows)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def measure_job(name, session, data_dir, tmp_path):
    with recorded(session, tmp_path / "events") as metrics:
        JOBS[name](session, data_dir).collect()
    return metrics


@pytest.mark.parametrize(
    ("name", "table", "most"),
    [
        ("weighted_trend", "observations", 1),
        ("first_round_report", "observations", 3),
        ("runoff_report", "duels", 3),
    ],
)
def test_input_scan_count_is_bounded(session, small_dir, tmp_path, name, table, most):
    assert (
        1
        <= len(
            measure_job(name, session, small_dir, tmp_path).scans(f"{table}.parquet")
        )
        <= most
    )


@pytest.mark.parametrize("n_contests", [20, 1], ids=["even", "hot"])
def test_report_shuffles_readings_once_each_for_averages_and_trends(
    spark, tmp_path, n_contests
):
    rows = [
        make_poll_row(
            name, n, contest_id=n % n_contests, scenario_id=f"s{n}", field_end=day(n)
        )
        for n in range(1_000)
        for name in "abcdef"
    ]
    data_dir = write_data_folder(tmp_path / "in", observations=rows)
    metrics = measure_job(
        "first_round_report", session_with_shard_rows(spark, 1_000), data_dir, tmp_path
    )
    assert [n_rows for n_rows in metrics.shuffles() if n_rows > 500] == [len(rows)] * 2


@pytest.mark.parametrize("n_contests", [20, 1], ids=["even", "hot"])
def test_view_averages_shuffle_once_without_sort_based_aggregation(
    spark, tmp_path, n_contests
):
    rows = [
        make_poll_row(name, n, contest_id=n % n_contests, scenario_id=f"s{n}")
        for n in range(1_000)
        for name in "abcdef"
    ]
    views = [{"contest_id": contest} for contest in range(n_contests)]
    data_dir = write_data_folder(
        tmp_path / "in", observations=rows, view_settings=views
    )
    metrics = measure_job(
        "saved_view_averages", session_with_shard_rows(spark, 100), data_dir, tmp_path
    )
    assert metrics.sorting_aggregates() == 0
    assert [n_rows for n_rows in metrics.shuffles() if n_rows > 1_000] == [len(rows)]


def test_export_shuffles_rows_once(session, small_dir, tmp_path):
    metrics = measure_job("export_observations", session, small_dir, tmp_path)
    n_rows = pq.read_table(f"{small_dir}/observations.parquet").num_rows
    assert [count for count in metrics.shuffles() if count > 100] == [n_rows]
    assert metrics.scans("observations.parquet") == [n_rows] * 2


def test_snapshot_drops_stale_rows_before_shuffle(session, tmp_path):
    rows = [
        make_poll_row(name, 20, field_end=day(n)) for n in range(200) for name in "abc"
    ]
    data_dir = write_data_folder(tmp_path / "in", observations=rows)
    metrics = measure_job("latest_snapshot", session, data_dir, tmp_path)
    # Spark emits one extra row past the limit: the one it reads to detect the end of the latest day.
    assert (metrics.scans("observations.parquet"), max(metrics.shuffles())) == (
        [600],
        3 + 1,
    )


def test_small_batch_reads_only_affected_bucket(spark, tmp_path):
    def make_duel_rows(duel_id):
        return [
            {"duel_id": duel_id, "entity": entity, "score": "50"} for entity in "ab"
        ]

    rows = [row for n in range(2_000) for row in make_duel_rows(f"q{n}")]
    data_dir = write_data_folder(tmp_path / "in", duels=rows)
    out_dir = tmp_path / "out"
    JOBS["stream_duel_margins"](spark, data_dir, str(out_dir))
    add_part_file(data_dir, "duels", make_duel_rows("new"))
    with recorded(spark, tmp_path / "events") as metrics:
        margins_df = JOBS["stream_duel_margins"](spark, data_dir, str(out_dir))
    (bucket,) = out_dir.glob("duel_margins/*1/rows/_bucket=*")
    n_rows = sum(pq.read_metadata(part).num_rows for part in bucket.glob("*.parquet"))
    assert set(metrics.scans("/duel_margins/")) == {n_rows - 1} and n_rows < 400
    assert margins_df.count() == 2_001


@pytest.mark.parametrize(
    "name",
    [
        "upsert_observations",
        "replace_current_files",
        "stream_duel_margins",
        "stream_apply_updates",
        "stream_ingest_files",
    ],
)
def test_sparse_updates_rewrite_small_fraction_of_keyed_table(spark, tmp_path, name):
    def make_tables(contests, version):
        keys = [{"contest_id": n, "scenario_id": "s", "duel_id": "q"} for n in contests]
        ids = [
            dict.fromkeys(["row_id", "update_id", "file_id"], 2 * n + version)
            for n in contests
        ]
        rows = [
            make_poll_row("a", version, **key, **id_fields)
            for key, id_fields in zip(keys, ids)
        ]
        return {
            "observation_updates": rows,
            "duels": [{**row, "entity": f"side {version}"} for row in rows],
            "csv_files": [
                {**row, "kind": "observations", "content": "score\n1"} for row in rows
            ],
        }

    def count_stored_rows():
        return sum(
            pq.read_metadata(part).num_rows
            for part in out_dir.glob("*/*/rows/*/*.parquet")
        )

    session = spark.newSession()
    out_dir = tmp_path / "out"
    session.conf.set(BUCKET_ROWS_SETTING, 50)
    data_dir = write_data_folder(tmp_path / "in", **make_tables(range(2_000), 0))
    JOBS[name](session, data_dir, str(out_dir))
    initial_count = count_stored_rows()
    for table, rows in make_tables(range(0, 2_000, 400), 1).items():
        add_part_file(data_dir, table, rows)
    assert JOBS[name](session, data_dir, str(out_dir)).count() == 2_000
    assert 0 < count_stored_rows() - initial_count < 0.15 * initial_count


def test_reading_merged_table_does_not_shuffle(session, tmp_path):
    rows = [make_poll_row("a", n, scenario_id=f"s{n}") for n in range(50)]
    data_dir = write_data_folder(tmp_path / "in", observations=rows)
    out_dir = str(tmp_path / "out")
    JOBS["upsert_observations"](session, data_dir, out_dir)
    add_part_file(
        data_dir, "observation_updates", [make_poll_row("a", 99, scenario_id="s7")]
    )
    merged_df = JOBS["upsert_observations"](session, data_dir, out_dir)
    with recorded(session, tmp_path / "events") as metrics:
        assert collect_sorted_tuples(merged_df, "origin", "score")[-1] == (
            "update",
            "99",
        )
    assert (metrics.scans("merged_observations"), metrics.shuffles()) == ([50], [])
    assert len(list(tmp_path.glob("out/merged_observations/*1/rows/_bucket=*"))) == 1


def test_updates_too_large_to_broadcast_add_no_observation_shuffle(spark, tmp_path):
    rows = [
        make_poll_row(name, 10, scenario_id=f"s{n}")
        for n in range(500)
        for name in "abcdefghij"
    ]
    updates = [make_poll_row("a", 11, scenario_id=f"s{n}") for n in range(200)]
    data_dir = write_data_folder(
        tmp_path / "in", observations=rows, observation_updates=updates
    )
    metrics = measure_job(
        "upsert_observations", session_with_shard_rows(spark, 20), data_dir, tmp_path
    )
    assert sum(n_rows for n_rows in metrics.shuffles() if n_rows > 1_000) == 5_000


@pytest.mark.parametrize(
    ("shard_rows", "n_scans"), [(100_000, 2), (3, 3)], ids=["small", "sifted"]
)
def test_upsert_needs_no_extra_scan_to_estimate_size(
    spark, awkward_dir, tmp_path, shard_rows, n_scans
):
    job = JOBS["upsert_observations"]
    session = session_with_shard_rows(spark, shard_rows)
    with recorded(session, tmp_path / "events") as metrics:
        merged = job(session, awkward_dir).toArrow()
    assert_same_rows(merged, run_sql(catalog.build_reference_sql(job), awkward_dir))
    assert len(metrics.scans("/observations.parquet")) == n_scans


def test_initial_upsert_allocates_buckets_for_all_rows(spark, tmp_path):
    rows = [make_poll_row("a", 10, scenario_id="s")] * 400 + [
        make_poll_row(None, 10)
    ] * 400
    updates = [make_poll_row("b", 11, scenario_id="s", update_id=1)] * 2 + [
        make_poll_row(None, 12)
    ]
    data_dir = write_data_folder(
        tmp_path / "in", observations=rows, observation_updates=updates
    )
    session = spark.newSession()
    session.conf.set(BUCKET_ROWS_SETTING, 50)
    assert JOBS["upsert_observations"](session, data_dir, str(tmp_path)).count() == 801
    (path,) = tmp_path.glob("merged_observations/*/manifest.json")
    manifest = json.loads(path.read_text())
    assert (manifest["most_rows"], manifest["n_buckets"]) == (801, 32)


def test_transfer_model_shuffle_grows_at_most_quadratically_with_candidates(
    spark, tmp_path
):
    def measure_max_shuffle_rows(size):
        rows = [
            make_poll_row(
                f"c{offset + n}", 100 / size, wave_id="w", scenario=f"from {offset}"
            )
            for offset in (0, size // 2)
            for n in range(size)
        ]
        data_dir = write_data_folder(tmp_path / str(size), observations=rows)
        metrics = measure_job(
            "scenario_transfer_model", spark, data_dir, tmp_path / str(size)
        )
        return max(metrics.shuffles())

    assert (measure_max_shuffle_rows(20), measure_max_shuffle_rows(40)) == (400, 1_600)


def test_write_and_iterative_jobs_avoid_cross_joins(spark, small_dir, tmp_path):
    def run_job(name):
        JOBS[name](spark, small_dir).count()

    with recorded(spark, tmp_path / "events") as metrics:
        run_concurrently(
            spark,
            [partial(run_job, name) for name in JOBS if name not in READ_ONLY_JOBS],
        )
    node_names = " ".join({node["nodeName"] for node in metrics.nodes()})
    assert "WriteFiles" in node_names
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", node_names
    )


def test_large_export_uses_more_range_partitions_with_same_result(
    spark, small_dir, tmp_path
):
    def export(session, out_dir):
        rows = collect_sorted_tuples(
            JOBS["export_observations"](session, small_dir, str(out_dir))
        )
        parts = [
            part.read_bytes()
            for part in sorted(out_dir.glob("observations_csv/part-*"))
        ]
        return len(parts), rows, b"".join(part.partition(b"\n")[2] for part in parts)

    n_parts_small, *expected = export(spark, tmp_path / "small")
    n_parts_large, *actual = export(
        session_with_shard_rows(spark, 50), tmp_path / "large"
    )
    assert n_parts_small == 1 and n_parts_large >= 20 and actual == expected


def test_export_does_not_shuffle_entity_names_twice(spark, tmp_path):
    # Synthetic names, too long and random to compress.
    names = [random.Random(n).randbytes(40_000).hex() for n in range(10)]
    data_dir = write_data_folder(
        tmp_path / "in", observations=[make_poll_row(name, 10) for name in names]
    )
    metrics = measure_job("export_observations", spark, data_dir, tmp_path)
    assert metrics.shuffled_bytes() < 1.2 * sum(map(len, names))


def test_outlier_detection_shuffles_readings_of_unskewed_contests_once(spark, tmp_path):
    rows = [
        make_poll_row(
            f"c{index}",
            index + n + 1,
            contest_id=contest,
            wave_id=f"w{n}",
            field_end=day(n),
        )
        for contest in range(10)
        for n in range(10)
        for index in range(10)
    ]
    data_dir = write_data_folder(tmp_path / "in", observations=rows)
    metrics = measure_job(
        "rogue_waves", session_with_shard_rows(spark, 1_000), data_dir, tmp_path
    )
    assert [n_rows for n_rows in metrics.shuffles() if n_rows > 100] == [len(rows)]


@pytest.mark.parametrize("shard_rows", [100_000, 5], ids=["broadcast", "joined"])
def test_classification_does_not_shuffle_every_title_category_pair(
    spark, tmp_path, shard_rows
):
    topics = [f"t{letter}" for letter in "abcdefghijklmnopqrst"]
    suffixes = "abcdefghij"
    rows = [
        {"measure": f"fund {topic} {suffix}", "category": topic}
        for topic in topics
        for suffix in suffixes
    ]
    data_dir = write_data_folder(tmp_path / "in", policy_measures=rows)
    session = session_with_shard_rows(spark, shard_rows)
    with recorded(session, tmp_path / "events") as metrics:
        predictions = JOBS["classify_measure_category"](session, data_dir).collect()
    assert [row.predicted == row.category for row in predictions] == [True] * len(rows)
    assert max(metrics.shuffles()) <= 3 * len(rows)


def test_cube_exploded_rows_per_task_do_not_grow_with_table_size(spark, tmp_path):
    def measure_max_exploded_rows(n_rows):
        rows = [{"entity": f"c{n}", "measure": "m"} for n in range(n_rows)]
        run_dir = tmp_path / str(n_rows)
        data_dir = write_data_folder(run_dir, policy_measures=rows)
        metrics = measure_job(
            "feasibility_cube", session_with_shard_rows(spark, 1_000), data_dir, run_dir
        )
        return metrics.most_exploded()

    assert (
        0 < measure_max_exploded_rows(10_000) < 1.25 * measure_max_exploded_rows(2_500)
    )
