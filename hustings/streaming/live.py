"""Stream writers that maintain the live tables from any streaming source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hustings.functions.weights import (
    mean_from_partial_sums,
    merge_partial_sums,
    weighted_mean,
    weighted_sums,
)
from hustings.keys import (
    POLLED_SCENARIO_KEY,
    QUESTION_KEY,
    RACE_KEY,
    READING_KEY,
    SERIES_KEY,
)
from hustings.operators import duels, revisions, standings, trends
from hustings.operators.prepare import filter_not_null
from hustings.operators.skew import deduplicate_rows, filter_by_keys
from hustings.publishing.loading import publish_files
from hustings.publishing.versioned import VersionedTable
from hustings.streaming.sinks import (
    build_aggregate_sink,
    build_distinct_aggregate_sink,
    build_reduce_sink,
)


def build_current_files_writer(
    files: DataFrame, folder: str, kind: str = "observations"
) -> DataStreamWriter:
    """Publish each contest's latest file as it arrives. The audit log makes replays idempotent."""
    return files.writeStream.foreachBatch(
        lambda batch, _: publish_files(batch, folder, [kind])
    )


def averages(readings: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Maintain the weighted mean, partial sums and counts for each series.

    Distinct counts are not additive, and a set per series would grow without bound in one row.
    Instead, the first occurrence of a scenario id is added as a separate row with no weight. The
    deduplication state stores each polled scenario's candidates as an array, which takes far fewer
    rows than one per candidate.
    """
    value_columns = ["score", "weight", "field_end"]
    scenario_key = [*POLLED_SCENARIO_KEY, "scenario"]

    def explode_entities(lineups: DataFrame) -> DataFrame:
        return lineups.select(*scenario_key, F.explode("entities").alias("entity"))

    def find_new_lineups(batch: DataFrame, seen: DataFrame | None) -> DataFrame:
        scenario_entities = filter_not_null(batch, "scenario_id").select(
            *scenario_key, "entity"
        )
        new_entities = (
            scenario_entities
            if seen is None
            else scenario_entities.subtract(explode_entities(seen))
        )
        return new_entities.groupBy(*scenario_key).agg(
            F.collect_set("entity").alias("entities")
        )

    def aggregate(batch: DataFrame, lineups: DataFrame) -> DataFrame:
        # Co-locate each race's line-ups so their rows are partially aggregated before the shuffle.
        first_occurrences = explode_entities(lineups.hint("rebalance", *RACE_KEY))
        rows = batch.select(*SERIES_KEY, *value_columns).unionByName(
            first_occurrences, allowMissingColumns=True
        )
        return rows.groupBy(*SERIES_KEY).agg(
            weighted_mean().alias("score"),
            *weighted_sums(),
            F.count("scenario_id").alias("n_readings"),
            F.max("field_end").alias("latest_date"),
        )

    def merge(partials: DataFrame) -> DataFrame:
        sums = partials.groupBy(*SERIES_KEY).agg(
            *merge_partial_sums(),
            F.sum("n_readings").alias("n_readings"),
            F.max("latest_date").alias("latest_date"),
        )
        return sums.withColumn("score", mean_from_partial_sums())

    projected = readings.select(*scenario_key, "entity", *value_columns)
    return build_distinct_aggregate_sink(
        projected, table, scenario_key, find_new_lineups, aggregate, merge
    )


def weekly_points(readings: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Maintain weekly means and partial sums per series. A late wave updates its original week."""

    def aggregate(batch: DataFrame) -> DataFrame:
        return trends.weekly_trend(batch, with_sums=True)

    def merge(partials: DataFrame) -> DataFrame:
        sums = partials.groupBy(*SERIES_KEY, "week_start").agg(*merge_partial_sums())
        return sums.withColumn("score", mean_from_partial_sums())

    projected = readings.select(*SERIES_KEY, "score", "weight", "field_end")
    return build_aggregate_sink(projected, table, aggregate, merge)


def build_reading_state_writer(
    updates: DataFrame, table: VersionedTable
) -> DataStreamWriter:
    """Maintain each reading's latest state, handling duplicate and out-of-order updates."""

    def find_new_ids(batch: DataFrame, seen: DataFrame | None) -> DataFrame:
        ids = deduplicate_rows(batch.select("update_id"), ["update_id"])
        return ids if seen is None else ids.subtract(seen)

    def aggregate(batch: DataFrame, new_ids: DataFrame) -> DataFrame:
        return revisions.latest_states(filter_by_keys(batch, new_ids, ["update_id"]))

    keyed_updates = filter_not_null(updates, *READING_KEY)
    return build_distinct_aggregate_sink(
        keyed_updates,
        table,
        ["update_id"],
        find_new_ids,
        aggregate,
        revisions.merge_states,
    )


def build_quarantine_writer(updates: DataFrame, path: str) -> DataStreamWriter:
    """Append updates that cannot be applied to a Parquet quarantine table."""
    return (
        revisions.get_unkeyed_updates(updates)
        .writeStream.format("parquet")
        .option("path", path)
    )


def leaders(rows: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Maintain the top two rows for each race's latest date. A later date replaces both."""
    value_columns = ["row_id", "field_end", "entity", "score"]

    def select_top_two(candidates: DataFrame) -> DataFrame:
        return standings.latest_leaders(candidates).select(
            *RACE_KEY, "position", *value_columns
        )

    return build_reduce_sink(
        filter_not_null(rows, "field_end").select(*RACE_KEY, *value_columns),
        table,
        select_top_two,
    )


def duel_margins(duel_rows: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Maintain both sides of each run-off question, completing the pair when the second arrives."""
    side_columns = ["row_id", "entity", "score"]

    def unpivot_sides(questions: DataFrame) -> DataFrame:
        side_structs = (
            F.struct(*(F.col(f"{name}_{suffix}").alias(name) for name in side_columns))
            for suffix in "ab"
        )
        return questions.select(*QUESTION_KEY, F.inline(F.array(*side_structs)))

    return build_reduce_sink(
        duel_rows.select(*QUESTION_KEY, *side_columns),
        table,
        duels.first_two_sides,
        unpivot_sides,
    )
