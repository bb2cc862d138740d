"""Incrementally update stored tables from the observations and their correction feed.

Each job stores the latest update per key, so the feed can be replayed in full or in part, in any
order and any number of times. It also stores a checksum of the inputs to each logical partition of
its table, and recomputes only the partitions whose inputs were added to, changed or removed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.weights import weighted_mean
from hustings.keys import CONTEST_KEY, POLLED_SCENARIO_KEY, READING_KEY, SERIES_KEY
from hustings.operators import revisions
from hustings.operators.prepare import (
    Aliases,
    normalize_labels,
    prepare_observations,
    to_readings,
)
from hustings.operators.skew import filter_by_keys, bloom_filter_join
from hustings.publishing.versioned import VersionedTable
from hustings.sources.folders import materialize
from hustings.sources.tables import run_concurrently


def _merge_update_history(updates: DataFrame, path: str) -> DataFrame:
    """Upsert updates into the history table at ``path`` and return the latest for every key."""
    history_table = VersionedTable(updates.sparkSession, path, READING_KEY)
    if not history_table.exists():
        history_table.replace(revisions.get_latest_updates(updates))
        return history_table.read()
    existing_updates = history_table.rows_of(updates)
    latest_updates = revisions.get_latest_updates(updates.unionByName(existing_updates))
    new_updates = materialize(
        latest_updates.join(existing_updates, "update_id", "left_anti")
    )
    if not new_updates.isEmpty():
        history_table.replace(new_updates)
    return history_table.read()


def _compute_partition_checksums(
    observations: DataFrame, latest_updates: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Return each partition's row count and sum of row hashes, for change detection."""

    def hash_rows(df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so include a null flag for each column.
        row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
        return df.select(*partition_cols, row_hash.cast("decimal(28)").alias("digest"))

    row_hashes = hash_rows(observations).union(hash_rows(latest_updates))
    agg_exprs = F.sum("digest").alias("digest"), F.count("*").alias("n_rows")
    return materialize(row_hashes.groupBy(*partition_cols).agg(*agg_exprs))


def _recompute_changed_partitions(
    checksums: DataFrame, path: str, recompute: Callable[[DataFrame | None], None]
) -> None:
    """Call ``recompute`` with the partitions whose checksums changed, or None for a full refresh.

    Their stored checksums are cleared first and written last, so an interrupted run leaves those
    partitions marked for recomputation.
    """
    checksums = checksums.drop("n_rows")
    partition_cols = checksums.drop("digest").columns
    checksum_table = VersionedTable(checksums.sparkSession, path, partition_cols)
    if not checksum_table.exists():
        recompute(None)
        checksum_table.replace(checksums, most_rows=checksums.count())
        return
    unmatched = (
        checksums.union(checksum_table.read())
        .groupBy(*checksums.columns)
        .count()
        .filter("count = 1")
    )
    changed = materialize(unmatched.select(*partition_cols).distinct())
    if not changed.isEmpty():
        checksum_table.replace(changed.withColumn("digest", F.lit(None)))
        recompute(changed)
        checksum_table.replace(
            filter_by_keys(checksums, changed, partition_cols), keys=changed
        )


def _filter_to_partitions(
    df: DataFrame, partitions: DataFrame | None, id_col: str
) -> DataFrame:
    return df if partitions is None else filter_by_keys(df, partitions, [id_col])


def _overwrite_partitions(
    table: VersionedTable,
    df: DataFrame,
    partitions: DataFrame | None,
    max_rows: int | None = None,
) -> None:
    keys = table.read() if partitions is None and table.exists() else partitions
    table.replace(df, keys, most_rows=max_rows)


def merge_updates(
    observations: DataFrame, updates: DataFrame, folder: str
) -> DataFrame:
    """Store the observations with inserts, replacements and withdrawals applied, and return them.

    After the first run, only polled scenarios whose latest updates or rows changed are overwritten.
    """
    spark = observations.sparkSession
    target = VersionedTable(
        spark, f"{folder}/merged_observations", POLLED_SCENARIO_KEY, ["origin_id"]
    )
    quarantine = VersionedTable(spark, f"{folder}/quarantined_updates", ["update_id"])

    def quarantine_unkeyed_updates() -> None:
        unkeyed = revisions.get_unkeyed_updates(updates)
        if quarantine.exists():
            unkeyed = unkeyed.join(
                quarantine.rows_of(unkeyed), "update_id", "left_anti"
            )
        if not (quarantine.exists() and unkeyed.isEmpty()):
            quarantine.replace(unkeyed)

    steps = [
        lambda: _merge_update_history(updates, f"{folder}/merged_updates"),
        quarantine_unkeyed_updates,
    ]
    latest_updates, _ = run_concurrently(spark, steps)
    checksums = _compute_partition_checksums(
        observations, latest_updates, POLLED_SCENARIO_KEY
    )

    def merge_partitions(partitions: DataFrame | None) -> None:
        inputs = _filter_to_partitions(
            observations, partitions, "row_id"
        ), _filter_to_partitions(latest_updates, partitions, "update_id")
        max_rows = (
            None if target.exists() else checksums.agg(F.sum("n_rows")).first()[0] or 0
        )
        _overwrite_partitions(
            target, revisions.apply_updates(*inputs), partitions, max_rows
        )

    _recompute_changed_partitions(
        checksums, f"{folder}/merged_inputs", merge_partitions
    )
    return target.read()


def _aggregate_before_and_after(
    observations: DataFrame, latest_updates: DataFrame, aliases: Aliases
) -> DataFrame:
    """Aggregate each series into ``before`` and ``after`` (score, n_rows) structs in one pass."""
    superseded = latest_updates.select(*READING_KEY, F.lit(False).alias("after"))
    original = bloom_filter_join(observations, superseded, READING_KEY, "left").fillna(
        True, ["after"]
    )
    upserts = revisions.to_upsert_rows(latest_updates).withColumn("after", F.lit(True))
    combined = original.withColumn("before", F.lit(True)).unionByName(
        upserts, allowMissingColumns=True
    )
    phases = ("before", "after")
    masked_cols = {
        f"{name}_{phase}": F.when(F.col(phase), F.col(name))
        for name in ("score", "weight")
        for phase in phases
    }

    def build_average_struct(phase: str) -> Column:
        score = weighted_mean(f"score_{phase}", f"weight_{phase}").alias("score")
        return F.struct(score, F.count(f"weight_{phase}").alias("n_rows")).alias(phase)

    readings = to_readings(prepare_observations(combined, aliases)).withColumns(
        masked_cols
    )
    return readings.groupBy(*SERIES_KEY).agg(*map(build_average_struct, phases))


def refresh_averages(
    observations: DataFrame, updates: DataFrame, aliases: Aliases, folder: str
) -> DataFrame:
    """Refresh the tables of pre-update and post-update averages, and return them joined by series.

    A contest is recomputed when its observations, its latest updates or their aliases change.
    """
    spark = observations.sparkSession
    tables = {
        "before": VersionedTable(spark, f"{folder}/entered_averages", CONTEST_KEY),
        "after": VersionedTable(spark, f"{folder}/corrected_averages", CONTEST_KEY),
    }
    latest_updates = _merge_update_history(updates, f"{folder}/averaged_updates")
    original = observations.select(
        "row_id", *READING_KEY, "scenario", "source", "score", "sample_size"
    )

    def recompute(contests: DataFrame | None) -> None:
        inputs = _filter_to_partitions(
            original, contests, "row_id"
        ), _filter_to_partitions(latest_updates, contests, "update_id")
        averages = materialize(_aggregate_before_and_after(*inputs, aliases))
        for phase, table in tables.items():
            _overwrite_partitions(
                table,
                averages.select(*SERIES_KEY, f"{phase}.*").filter("n_rows > 0"),
                contests,
            )

    normalized = (normalize_labels(df, aliases) for df in (original, latest_updates))
    _recompute_changed_partitions(
        _compute_partition_checksums(*normalized, CONTEST_KEY),
        f"{folder}/averaged_inputs",
        recompute,
    )

    before, after = (
        table.read().withColumnsRenamed(
            {"score": f"score_{phase}", "n_rows": f"n_{phase}"}
        )
        for phase, table in tables.items()
    )
    counts = [F.zeroifnull(name).alias(name) for name in ("n_before", "n_after")]
    joined = before.join(after, list(SERIES_KEY), "full")
    return joined.select(*SERIES_KEY, "score_before", "score_after", *counts)
