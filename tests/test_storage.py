"""Tests for versioned tables and shared storage."""

from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from hustings.publishing.versioned import BUCKET_ROWS_SETTING, VersionedTable
from hustings.sources import folders, tables
from tests.building import collect_sorted_tuples


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value long")


def session_with_bucket_rows(spark, n_rows):
    session = spark.newSession()
    session.conf.set(BUCKET_ROWS_SETTING, n_rows)
    return session


def test_replace_upserts_and_deletes_keys_across_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], n_buckets=64)
    steps = [
        (
            [("a", 1), ("a", 1), ("b", 2), (None, 3)],
            None,
            [("a", 1), ("a", 1), ("b", 2)],
        ),
        ([("a", 4), ("c", 5)], None, [("a", 4), ("b", 2), ("c", 5)]),
        ([], [("c", 0), ("unknown", 0)], [("a", 4), ("b", 2)]),
        ([("c", 6), ("c", 7)], [("a", 0), ("c", 0)], [("b", 2), ("c", 6), ("c", 7)]),
        ([("b", 8)], None, [("b", 8), ("c", 6), ("c", 7)]),
    ]
    reopened = VersionedTable(spark, str(tmp_path), ["key"])
    for rows, keys, expected in steps:
        table.replace(
            make_key_value_df(spark, *rows), keys and make_key_value_df(spark, *keys)
        )
        assert collect_sorted_tuples(reopened.read()) == [*expected, (None, 3)]
    buckets_written = [
        len(list(path.glob("rows/_bucket=*"))) for path in sorted(tmp_path.iterdir())
    ]
    assert buckets_written == [3, 2, 0, 1, 1]
    matched_df = reopened.rows_of(make_key_value_df(spark, ("b", 0), (None, 0)))
    assert collect_sorted_tuples(matched_df) == [("b", 8), (None, 3)]


def test_write_amplification_does_not_grow_with_table_size(spark, tmp_path):
    session = session_with_bucket_rows(spark, 1_000)

    def measure_rewritten_bytes(n_rows):
        df = session.range(n_rows).selectExpr(
            "string(id) AS key", "md5(string(id)) AS value"
        )
        table = VersionedTable(session, f"{tmp_path}/{n_rows}", ["key"])
        table.replace(df)
        table.replace(df.filter("int(key) < 5").selectExpr("key", "'changed' AS value"))
        assert table.read().filter("value != 'changed'").count() == n_rows - 5
        part_files = [*tmp_path.glob(f"{n_rows}/*1/rows/*/*.parquet")]
        assert sum(pq.read_metadata(path).num_rows for path in part_files) < 5 * 1_000
        return sum(path.stat().st_size for path in part_files)

    assert measure_rewritten_bytes(200_000) < 1.25 * measure_rewritten_bytes(20_000)


def test_buckets_split_as_table_grows_and_superseded_buckets_are_listed(
    spark, tmp_path
):
    session, rng, expected = session_with_bucket_rows(spark, 4), random.Random(0), {}
    table = VersionedTable(session, str(tmp_path), ["key"], n_buckets=3)
    for step, size in enumerate([11, 2, 1, 9, 2, 2, 30, 1]):
        upserts = {str(key): step for key in rng.sample(range(300), size)}
        deleted_key = rng.choice([*expected, "unknown"])
        table.replace(
            make_key_value_df(session, *upserts.items()),
            make_key_value_df(session, (deleted_key, 0)),
        )
        expected = {
            key: value for key, value in expected.items() if key != deleted_key
        } | upserts
        assert collect_sorted_tuples(table.rows_of(table.read())) == sorted(
            expected.items()
        )
    active_buckets = {
        str(Path(file.removeprefix("file:")).parent)
        for file in table.read().inputFiles()
    }
    assert len(active_buckets) > len(expected) / 4
    assert sorted([*table.superseded(), *active_buckets]) == sorted(
        map(str, tmp_path.glob("*/rows/_b*"))
    )


def test_replace_handles_hot_keys(hot_spark, tmp_path):
    table = VersionedTable(hot_spark, str(tmp_path), ["key"], ["value"], n_buckets=1)
    initial_rows = [(key, value) for key in ("kept", "replaced") for value in range(20)]
    table.replace(make_key_value_df(hot_spark, *initial_rows))
    for value in (-1, -2):
        table.replace(make_key_value_df(hot_spark, ("replaced", value)))
        assert collect_sorted_tuples(table.read()) == [
            *initial_rows[:20],
            ("replaced", value),
        ]


def test_failed_write_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_key_value_df(spark, ("a", 1)))
    failing_keys_df = spark.range(1).selectExpr("string(raise_error('stopped')) AS key")
    with pytest.raises(Exception, match="stopped"):
        table.replace(make_key_value_df(spark, ("a", 2)), failing_keys_df)
    assert (table.latest_version(), collect_sorted_tuples(table.read())) == (
        0,
        [("a", 1)],
    )
    table.replace(make_key_value_df(spark, ("a", 3)))
    assert (table.latest_version(), collect_sorted_tuples(table.read())) == (
        1,
        [("a", 3)],
    )
    with pytest.raises(ValueError, match="already past"):
        table.replace(make_key_value_df(spark, ("a", 4)), version=1)


def test_overwritten_table_is_archived(spark, tmp_path):
    tables.write_table(make_key_value_df(spark, ("old", 1)), str(tmp_path), "report")
    current_df = tables.write_table(
        make_key_value_df(spark, ("new", 2)), str(tmp_path), "report"
    )
    (archived_dir,) = (tmp_path / "_superseded").iterdir()
    assert collect_sorted_tuples(current_df) == [("new", 2)]
    assert collect_sorted_tuples(spark.read.parquet(str(archived_dir))) == [("old", 1)]


def test_default_outputs_and_checkpoints_use_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    first_dir, second_dir = (
        Path(folders.resolve_output_folder(spark, None, "job")) for _ in range(2)
    )
    assert (
        first_dir != second_dir
        and first_dir.parent == second_dir.parent == checkpoint_dir
    )
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    assert folders.materialize(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before


def test_scratch_context_deletes_only_its_own_dir_on_exit(spark):
    output_dir = folders.resolve_output_folder(spark, None, "job")
    tables.write_table(spark.range(1), output_dir, "table")
    with pytest.raises(InterruptedError), folders.scratch(spark) as scratch_dir:
        tables.write_table(spark.range(1), scratch_dir, "table")
        raise InterruptedError
    assert Path(output_dir).exists() and not Path(scratch_dir).exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_aliases_are_broadcast_only_when_small(spark, small_dir, monkeypatch, capsys):
    def has_broadcast_hint() -> bool:
        tables.read_aliases(spark, small_dir).explain(extended=True)
        return "strategy=broadcast" in capsys.readouterr().out

    assert has_broadcast_hint()
    monkeypatch.setattr(folders, "size_in_bytes", lambda *_: 2**30)
    assert not has_broadcast_hint()
