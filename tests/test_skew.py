"""Tests that splitting hot keys changes partitioning without changing results."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hustings.operators import skew
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame where key 0 and the null key each hold a third of the rows.

    Automatic broadcast joins are disabled in its session.
    """
    session = spark.newSession()
    session.conf.set(skew.HOT_KEY_ROWS_SETTING, "300")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(9000).selectExpr(
        "xxhash64(id) AS row_id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key",
        "nullif(id % 7, 3) AS value",
    )


def test_only_frequent_keys_are_hot(rows):
    assert skew.find_hot_keys(rows, ["key"]).count() == 2
    assert skew.find_hot_keys(rows, ["row_id"]) is None


def test_hot_key_count_is_bounded(hot_spark):
    all_hot_df = hot_spark.range(5000).selectExpr("id % 100 AS key")
    assert [
        row["_shards"] for row in skew.find_hot_keys(all_hot_df, ["key"]).collect()
    ] == [8] * 8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(rows, how):
    lookup_df = rows.sparkSession.range(400).selectExpr(
        "nullif(int(id % 200), 7) AS key", "id AS tag"
    )
    joined_df = skew.salted_join(rows, lookup_df, ["key"], how)
    assert_same_rows(joined_df.toArrow(), rows.join(lookup_df, "key", how).toArrow())


@pytest.mark.parametrize(
    ("how", "key_type"),
    [
        *((how, "bigint") for how in ("inner", "left", "left_semi", "left_anti")),
        ("inner", "int"),
    ],
)
def test_bloom_filter_join_matches_standard_join(rows, how, key_type):
    key_expr = f"nullif({key_type}(id % 1000 * 7), 7) AS key"
    lookup_df = rows.sparkSession.range(2_000).selectExpr(key_expr, "id AS tag")
    joined_df = skew.bloom_filter_join(rows, lookup_df, ["key"], how)
    assert_same_rows(joined_df.toArrow(), rows.join(lookup_df, "key", how).toArrow())


def test_salted_join_rejects_full_outer_join(rows):
    with pytest.raises(ValueError):
        skew.salted_join(rows, rows, ["key"], "full")


@pytest.mark.parametrize("by", [["key"], []])
def test_position_and_preceding_max_match_window_functions(rows, by):
    order_by = [F.desc_nulls_last("value"), "row_id"]
    window = Window.partitionBy(*by).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    actual_df = skew.with_preceding_max(
        skew.with_position(rows, by, order_by), "top", "row_id", by, order_by
    )
    expected_df = rows.withColumns(
        {
            "position": F.row_number().over(window).cast("long"),
            "top": F.max("row_id").over(preceding_window),
        }
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_hot_key_is_split_across_partitions(rows):
    lookup_df = rows.sparkSession.range(500).withColumnRenamed("id", "key")
    joined_df = skew.salted_join(rows, lookup_df, ["key"])
    ranked_df = skew.with_position(rows, ["key"], ["row_id"])
    for result_df in (joined_df, ranked_df):
        pdf = result_df.withColumn("task", F.spark_partition_id()).toPandas()
        assert pdf[pdf.key == 0].task.value_counts(normalize=True).max() < 0.7


def test_sharding_splits_only_hot_keys(rows):
    sharded_df = skew.find_shards(rows, ["key"], F.col("row_id")).deal(rows)
    pdf = sharded_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(pdf) == 9000 and pdf.task.value_counts(normalize=True).max() < 0.25
    assert pdf[pdf.key > 0].groupby("key").task.nunique().max() == 1


def test_find_shards_returns_none_for_unsplittable_hot_key(rows):
    assert skew.find_shards(rows, ["key"], F.lit("the same everywhere")) is None


def test_lookup_rows_are_replicated_to_every_shard_when_key_types_differ(rows):
    lookup_df = rows.sparkSession.range(400).selectExpr(
        "nullif(int(id % 200), 7) AS key", "id AS tag"
    )
    shards = skew.find_shards(rows, ["key"], F.col("row_id"))
    joined_df = shards.deal(rows).join(shards.copy(lookup_df), shards.by).drop("_shard")
    assert_same_rows(joined_df.toArrow(), rows.join(lookup_df, "key").toArrow())


def test_results_are_unchanged_after_shuffle_output_loss(rows):
    lookup_df = rows.sparkSession.range(500).withColumnRenamed("id", "key")
    ranked_df = skew.with_position(
        skew.salted_join(rows, lookup_df, ["key"]), ["key"], ["row_id"]
    )
    expected = ranked_df.toArrow()
    spark_env = rows.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(ranked_df.toArrow(), expected)
