"""Skew-aware joins, running aggregates and deduplication that spread hot keys across tasks.

Joins and running aggregates first detect hot keys, reading only the key columns. If there are none,
they fall back to a plain join or window. Detection only affects how the work is partitioned: the
results are the same either way, and no rows are dropped.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from hustings.sources.folders import materialize

SortOrder = Sequence[Column | str]

# A key with more rows than this is split into shards of about this size.
HOT_KEY_ROWS_SETTING = "spark.hustings.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

_SAMPLES_PER_SHARD = 200

# Enough counters for a top-n sketch to find every key with 1/n of the rows. Spark caps sketch size.
_COUNTERS_PER_KEY = 16
_MAX_SKETCH_KEYS = 1_000_000 // _COUNTERS_PER_KEY

# Maximum size, in shards, of a narrow table that may be broadcast.
_MAX_BROADCAST_SHARDS = 5

# Number of shards that a task can sort or group without spilling.
_SHARDS_PER_TASK = 4

# Above this many partitions Spark buffers and spills shuffle output, so increase task size first.
_SHUFFLE_BYPASS_THRESHOLD = 200
_TASK_GROWTH_FACTOR = 4

# A key sets one bit in each word of its Bloom filter block, selected by six bits of its hash.
_BLOOM_WORD_SHIFTS = {f"_word_{index}": 6 * index for index in range(4)}
_BLOOM_KEYS_PER_BLOCK = 16


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_rows_per_shard(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def estimate_task_count(df: DataFrame, n_rows: int) -> int:
    """Estimate the number of tasks needed to sort or group ``n_rows`` in memory."""
    n_tasks = math.ceil(n_rows / (_SHARDS_PER_TASK * _get_rows_per_shard(df)))
    return max(
        min(n_tasks, _SHUFFLE_BYPASS_THRESHOLD),
        math.ceil(n_tasks / _TASK_GROWTH_FACTOR),
    )


def estimate_partition_count(df: DataFrame, n_rows: int) -> int:
    """Return the session's shuffle partition count, increased if ``n_rows`` would cause spills."""
    return max(get_shuffle_partitions(df), estimate_task_count(df, n_rows))


def _get_broadcast_row_limit(df: DataFrame) -> int:
    return _MAX_BROADCAST_SHARDS * _get_rows_per_shard(df)


def _is_broadcastable(materialized_df: DataFrame) -> bool:
    return materialized_df.count() <= _get_broadcast_row_limit(materialized_df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow table and add a broadcast hint if it is within the row limit."""
    materialized_df = materialize(df)
    return (
        F.broadcast(materialized_df)
        if _is_broadcastable(materialized_df)
        else materialized_df
    )


def _key_hash(keys: Sequence[Column | str]) -> Column:
    """Hash the key columns. A collision only causes a non-hot key to be treated as hot."""
    return F.xxhash64(F.lit(0), *keys)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_shard: int | None = None
) -> DataFrame | None:
    """Return each hot key's hash (``_hot``) and shard count (``_shards``), or None if none is hot.

    Row counts are estimated from a small sample to minimize the shuffle. The result has at most
    one row per shuffle partition, so it is safe to broadcast. Any key cut off by that limit has no
    more rows than an average partition.
    """
    spark = df.sparkSession
    rows_per_shard = min(
        _get_rows_per_shard(df), rows_per_shard or _get_rows_per_shard(df)
    )
    n_partitions = get_shuffle_partitions(df)
    sample_fraction = min(1.0, _SAMPLES_PER_SHARD / rows_per_shard)
    n_shards = F.ceil(F.count("*") / (sample_fraction * rows_per_shard))
    hot_keys = (
        df.select(_key_hash(keys).alias("_hot"))
        .sample(fraction=sample_fraction, seed=0)
        .groupBy("_hot")
        .agg(n_shards.alias("_shards"))
        .filter(F.col("_shards") > 1)
        .orderBy(F.desc("_shards"), "_hot")
        .limit(n_partitions)
        .withColumn("_shards", F.least("_shards", F.lit(n_partitions)))
        .collect()
    )
    if not hot_keys:
        return None
    hot_keys_json = F.lit(json.dumps([row.asDict() for row in hot_keys]))
    entries = F.from_json(hot_keys_json, "array<struct<_hot: bigint, _shards: bigint>>")
    return F.broadcast(spark.range(1, numPartitions=1).select(F.inline(entries)))


class ShardPlan(NamedTuple):
    """A plan to partition a table of ``n_rows`` by ``keys``, salting hot keys with ``spread_by``.

    After ``deal``, rows can be grouped, numbered and joined on ``by`` without another shuffle.
    As in ``find_hot_keys``, ``hot`` holds at most about one key per shuffle partition.
    """

    keys: Sequence[str]
    key_hash: Column
    spread_by: Column
    hot: DataFrame | None
    n_rows: int

    @property
    def by(self) -> list[str]:
        """The columns that identify a shard."""
        return [*self.keys] if self.hot is None else [*self.keys, "_shard"]

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign each row to a shard and repartition by shard."""
        return self._shuffle(
            df, lambda n_shards: F.pmod(F.xxhash64(self.spread_by), n_shards)
        )

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row to every shard of its key and repartition by shard."""
        return self._shuffle(
            lookup_df, lambda n_shards: F.explode(F.sequence(F.lit(0), n_shards - 1))
        )

    def _shuffle(self, df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        if self.hot is not None:
            df = df.join(F.broadcast(self.hot), self.key_hash == F.col("_hot"), "left")
            df = df.withColumn("_shard", salt_fn(F.coalesce("_shards", F.lit(1))))
        return df.drop("_hot", "_shards").repartition(
            estimate_partition_count(df, self.n_rows), *self.by
        )


def observe_shards(
    df: DataFrame, keys: Sequence[str], spread_by: Column
) -> tuple[DataFrame, Callable[[], ShardPlan | None]]:
    """Attach an observation to ``df`` that detects hot keys without an extra scan.

    Returns the observed DataFrame and a function to call after an action has run on it. The function
    returns the ``ShardPlan``, or None if a single (key, ``spread_by``) pair would overload a task.
    """
    rows_per_shard = _get_rows_per_shard(df)
    top_k = min(get_shuffle_partitions(df), _MAX_SKETCH_KEYS)
    rows_per_sample = math.ceil(rows_per_shard / _SAMPLES_PER_SHARD)
    is_sampled = F.pmod(_key_hash([*keys, "row_id"]), F.lit(rows_per_sample)) == 0
    # Cast first: another table may store the same keys as other types, which hash differently.
    key_hash = _key_hash(
        [F.col(name).try_cast(df.schema[name].dataType) for name in keys]
    )
    sample_cols = {
        "_key": F.when(is_sampled, key_hash),
        "_part": F.when(is_sampled, _key_hash([*keys, spread_by])),
    }
    # Request one extra item to account for the null from unsampled rows.
    sketch_args = f"{top_k + 1}, {_COUNTERS_PER_KEY * top_k}"
    sketches = [
        F.expr(f"approx_top_k({name}, {sketch_args}) AS {name}") for name in sample_cols
    ]
    observation = Observation()
    observed_df = df.withColumns(sample_cols).observe(
        observation, F.count("*").alias("n_rows"), *sketches
    )

    def get_counts_above(threshold: float, sketch_name: str) -> dict[int, int]:
        row_counts = {
            key: n * rows_per_sample
            for key, n in observation.get[sketch_name]
            if key is not None
        }
        return {
            key: row_count
            for key, row_count in row_counts.items()
            if row_count > threshold
        }

    def build_shard_plan() -> ShardPlan | None:
        try:
            n_rows = observation.get["n_rows"]
        except Py4JJavaError:
            # Spark optimizes away a scan that cannot return rows, leaving no observed metrics.
            return None
        rows_per_task = max(
            n_rows / estimate_partition_count(df, n_rows), rows_per_sample
        )
        if get_counts_above(max(rows_per_shard, rows_per_task), "_part"):
            return None
        hot_key_threshold = min(rows_per_shard, rows_per_task)
        # Shards are hashed to tasks, so many small shards balance the load better.
        hot_keys = [
            {
                "_hot": key,
                "_shards": math.ceil(_SHARDS_PER_TASK * row_count / hot_key_threshold),
            }
            for key, row_count in get_counts_above(hot_key_threshold, "_key").items()
        ]
        hot_keys_df = (
            df.sparkSession.createDataFrame(pa.Table.from_pylist(hot_keys))
            if hot_keys
            else None
        )
        return ShardPlan(keys, key_hash, spread_by, hot_keys_df, n_rows)

    return observed_df.drop(*sample_cols), build_shard_plan


def find_shards(
    df: DataFrame, keys: Sequence[str], spread_by: Column
) -> ShardPlan | None:
    """Build the ``observe_shards`` plan in a dedicated scan of only the required columns."""
    observed_df, build_shard_plan = observe_shards(df, keys, spread_by)
    observed_df.count()
    return build_shard_plan()


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("row_id",),
    rows_per_shard: int | None = None,
) -> DataFrame:
    """Equi-join ``df`` to ``lookup_df``, salting the hot keys of ``df``.

    The salt is a hash of ``spread_by``, so it is deterministic across task retries. Only the
    ``lookup_df`` rows of hot keys are replicated, once per shard. For a many-to-many join, set
    ``rows_per_shard`` to use smaller shards than the session setting.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    hot_keys_df = find_hot_keys(df, on, rows_per_shard)
    if hot_keys_df is None:
        return df.join(lookup_df, list(on), how)

    key_hash = _key_hash(
        [F.col(name).try_cast(df.schema[name].dataType) for name in on]
    )
    n_shards = F.coalesce("_shards", F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        tagged_df = input_df.withColumn("_hot", key_hash).join(
            hot_keys_df, "_hot", "left"
        )
        return tagged_df.withColumn("_shard", salt).drop("_hot", "_shards")

    salted_df = add_salt(df, F.pmod(F.xxhash64(*spread_by), n_shards))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_shards - 1)))
    return salted_df.join(replicated_df, [*on, "_shard"], how).drop("_shard")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Broadcast-join a small ``lookup_df`` to avoid shuffling ``df``; otherwise use ``salted_join``."""
    materialized_df = materialize(lookup_df)
    if _is_broadcastable(materialized_df):
        return df.join(F.broadcast(materialized_df), list(on), how)
    return salted_join(df, materialized_df, on, how, spread_by)


def _split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], n_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches using a broadcast Bloom filter."""

    def add_hash_and_block(input_df: DataFrame) -> DataFrame:
        block = F.pmod(
            F.shiftright("_hash", 6 * len(_BLOOM_WORD_SHIFTS)), F.lit(n_blocks)
        )
        return input_df.withColumn("_hash", _key_hash(on)).withColumn("_block", block)

    bit_masks = {
        word: f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
        for word, shift in _BLOOM_WORD_SHIFTS.items()
    }
    word_aggs = [
        F.expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()
    ]
    bloom_filter_df = materialize(
        add_hash_and_block(lookup_df).groupBy("_block").agg(*word_aggs)
    )
    might_match = F.expr(
        " AND ".join(
            f"zeroifnull({word}) & {mask} != 0" for word, mask in bit_masks.items()
        )
    )
    probe_df = add_hash_and_block(df).join(
        F.broadcast(bloom_filter_df), "_block", "left"
    )
    temp_cols = ["_hash", *bloom_filter_df.columns]
    return probe_df.filter(might_match).drop(*temp_cols), probe_df.filter(
        ~might_match
    ).drop(*temp_cols)


def bloom_filter_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("row_id",),
    store_candidates: bool = False,
) -> DataFrame:
    """Join like ``lookup_join``, optimized for a ``lookup_df`` that matches few rows of ``df``.

    If the lookup is too large to broadcast, only rows that pass a Bloom filter are shuffled. Any
    other rows that the join keeps come from a second scan, so ``df`` must be deterministic. Hot key
    detection adds another scan, unless ``store_candidates`` materializes the possible matches.
    """
    materialized_df = materialize(lookup_df)
    n_keys = materialized_df.count()
    if n_keys <= _get_broadcast_row_limit(materialized_df):
        return df.join(F.broadcast(materialized_df), list(on), how)
    if df.select(*on).dtypes != materialized_df.select(*on).dtypes:
        # Skip the Bloom filter: equal values of different types hash differently.
        return salted_join(df, materialized_df, on, how, spread_by)
    n_blocks = min(
        math.ceil(n_keys / _BLOOM_KEYS_PER_BLOCK),
        _get_broadcast_row_limit(materialized_df),
    )
    candidates_df, unmatched_df = _split_by_bloom_filter(
        df, materialized_df, on, n_blocks
    )
    if store_candidates:
        candidates_df = materialize(candidates_df)
    joined_df = salted_join(candidates_df, materialized_df, on, how, spread_by)
    if how in ("left", "left_anti"):
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    return joined_df


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, spread_by: Sequence[str], keep: bool = True
) -> DataFrame:
    """Keep rows that match ``keys_df``, or drop them if ``keep`` is False. Matching is null-safe."""
    join_key = F.struct(*keys_df.columns).alias("_key")
    how = "left_semi" if keep else "left_anti"
    distinct_keys_df = keys_df.select(join_key).distinct()
    return bloom_filter_join(
        df.select("*", join_key), distinct_keys_df, ["_key"], how, spread_by
    ).drop("_key")


def deduplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop exact duplicate rows, identified by ``keys``. Supports streaming DataFrames.

    Streaming deduplication shuffles every row, so each Arrow batch is first deduplicated map-side.
    In batch mode, Spark does this automatically.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates(list(keys))


def range_partition_groups(
    df: DataFrame, by: Sequence[str], order: SortOrder, n_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort groups of any size. By default, Spark picks the partition count.

    ``_stretch`` identifies a segment (one group's rows in one partition), and ``_place`` increments
    within it. There is at most one segment per group plus one per partition. Spark samples the range
    boundaries, so the result is materialized to keep them fixed for later steps and retries.
    """
    segment = F.struct(*by, F.spark_partition_id().alias("_range"))
    return materialize(
        df.repartitionByRange(*([n_partitions] if n_partitions else []), *by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns({"_stretch": segment, "_place": F.monotonically_increasing_id()})
    )


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with non-hot keys and rows with hot keys (None if there are none)."""
    hot_keys_df = find_hot_keys(df, keys)
    if hot_keys_df is None:
        return df, None
    is_hot = _key_hash(keys) == F.col("_hot")
    return df.join(hot_keys_df, is_hot, "left_anti"), df.join(
        hot_keys_df, is_hot, "left_semi"
    )


def _split_hot_groups(
    df: DataFrame, by: Sequence[str], order: SortOrder
) -> tuple[DataFrame, DataFrame | None]:
    """Return the non-hot rows, and any hot groups range-partitioned into a bounded number of segments."""
    non_hot_df, hot_df = split_hot_keys(df, by)
    if hot_df is None:
        return non_hot_df, None
    # Range partitioning reads its input twice, so materialize to avoid rescanning the non-hot rows.
    return non_hot_df, range_partition_groups(
        materialize(hot_df), by, order, get_shuffle_partitions(df)
    )


def _preceding_rows_window(
    partition_cols: Sequence[Column | str], order: SortOrder
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _preceding_segments_window(by: Sequence[str]) -> WindowSpec:
    segment = F.col("_stretch")
    return _preceding_rows_window([segment[name] for name in by], [segment["_range"]])


def number_rows_across_segments(
    segments_df: DataFrame, by: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Number each group's rows from 1, using per-segment offsets to avoid another sort."""
    n_preceding_rows = F.zeroifnull(F.sum("_size").over(_preceding_segments_window(by)))
    offsets_df = (
        segments_df.groupBy("_stretch")
        .agg(F.count("*").alias("_size"), F.min("_place").alias("_first"))
        .select("_stretch", (n_preceding_rows + 1 - F.col("_first")).alias("_shift"))
    )
    return (
        segments_df.join(broadcast_if_small(offsets_df), "_stretch")
        .withColumn(output_col, F.expr("_place + _shift"))
        .drop("_stretch", "_place", "_shift")
    )


def with_position(
    df: DataFrame, by: Sequence[str], order: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each group. ``order`` must break all ties."""
    non_hot_df, hot_df = _split_hot_groups(df, by, order)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    non_hot_df = non_hot_df.withColumn(output_col, row_number.cast("long"))
    return (
        non_hot_df
        if hot_df is None
        else non_hot_df.unionByName(number_rows_across_segments(hot_df, by, output_col))
    )


def with_position_in_large_groups(
    df: DataFrame, by: Sequence[str], order: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each group, for a fixed number of arbitrarily large groups."""
    return number_rows_across_segments(
        range_partition_groups(df, by, order, get_shuffle_partitions(df)),
        by,
        output_col,
    )


def _with_preceding(
    df: DataFrame,
    output_col: str,
    value: Column | str,
    by: Sequence[str],
    order: SortOrder,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``aggregate(value)`` over the preceding rows in each group.

    For a hot group, the running aggregate within the row's segment is combined with the aggregate
    of all preceding segments.
    """
    non_hot_df, hot_df = _split_hot_groups(df, by, order)
    running_agg = aggregate(value).over(_preceding_rows_window(by, order))
    non_hot_df = non_hot_df.withColumn(output_col, combine(running_agg, F.lit(None)))
    if hot_df is None:
        return non_hot_df

    prefix_aggs_df = (
        hot_df.groupBy("_stretch")
        .agg(aggregate(value).alias("_total"))
        .select(
            "_stretch",
            aggregate("_total").over(_preceding_segments_window(by)).alias("_carried"),
        )
    )
    hot_df = (
        hot_df.withColumn(
            "_own",
            aggregate(value).over(_preceding_rows_window(["_stretch"], ["_place"])),
        )
        .join(F.broadcast(prefix_aggs_df), "_stretch")
        .withColumn(output_col, combine(F.col("_own"), F.col("_carried")))
    )
    return non_hot_df.unionByName(hot_df.select(*non_hot_df.columns))


def with_preceding_sum(
    df: DataFrame,
    output_col: str,
    value: Column | str,
    by: Sequence[str],
    order: SortOrder,
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows; 0 for the first row."""

    def add_partial_sums(segment_sum: Column, prefix_sum: Column) -> Column:
        return F.zeroifnull(segment_sum) + F.zeroifnull(prefix_sum)

    return _with_preceding(df, output_col, value, by, order, F.sum, add_partial_sums)


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: Column | str,
    by: Sequence[str],
    order: SortOrder,
) -> DataFrame:
    """Add the maximum ``value`` over the group's preceding rows; null for the first row."""
    return _with_preceding(df, output_col, value, by, order, F.max, F.greatest)


def with_preceding_min(
    df: DataFrame,
    output_col: str,
    value: Column | str,
    by: Sequence[str],
    order: SortOrder,
) -> DataFrame:
    """Add the minimum ``value`` over the group's preceding rows; null for the first row."""
    return _with_preceding(df, output_col, value, by, order, F.min, F.least)
