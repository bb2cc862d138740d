"""Apply the correction feed. Each update is a full reading; the latest issued per key takes precedence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.parsing import parse_decimal
from hustings.keys import READING_KEY
from hustings.operators.ordering import first_rows
from hustings.operators.prepare import coerce_numeric, filter_not_null
from hustings.operators.skew import (
    deduplicate_rows,
    bloom_filter_join,
    with_preceding_min,
    with_preceding_sum,
)
from hustings.sources.folders import materialize
from hustings.sources.schemas import FILE_SCHEMAS

_READING_COLUMNS = ("contest_id", *FILE_SCHEMAS["observations"].names)


def _is_withdrawn() -> Column:
    return F.col("withdrawn").eqNullSafe(True)


def _latest_update_order() -> list[Column]:
    return [F.desc_nulls_last("issued_at"), F.desc("update_id")]


def get_unkeyed_updates(updates: DataFrame) -> DataFrame:
    """Return deduplicated updates that cannot be applied due to a null key. Supports streaming input."""
    unkeyed = updates.filter(F.col("scenario_id").isNull() | F.col("entity").isNull())
    return deduplicate_rows(unkeyed, ["update_id"])


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per key by ``issued_at``, breaking ties by highest ``update_id``."""
    return first_rows(
        filter_not_null(updates, *READING_KEY), READING_KEY, _latest_update_order()
    )


def to_base_rows(observations: DataFrame) -> DataFrame:
    """Project observations to the merged table's schema, adding lineage columns."""
    lineage_cols = [F.lit("base").alias("origin"), F.col("row_id").alias("origin_id")]
    return observations.select(*lineage_cols, *_READING_COLUMNS)


def to_upsert_rows(latest_updates: DataFrame) -> DataFrame:
    """Project the latest updates to the merged table's schema, excluding withdrawals."""
    lineage_cols = [
        F.lit("update").alias("origin"),
        F.col("update_id").alias("origin_id"),
    ]
    return latest_updates.filter(~_is_withdrawn()).select(
        *lineage_cols, *_READING_COLUMNS
    )


def apply_updates(observations: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Merge the output of ``get_latest_updates`` into the observations as upserts and deletes."""
    updated_keys = latest_updates.select(*READING_KEY)
    unchanged = bloom_filter_join(
        observations, updated_keys, READING_KEY, "left_anti", store_candidates=True
    )
    return to_base_rows(unchanged).unionByName(to_upsert_rows(latest_updates))


def latest_states(updates: DataFrame) -> DataFrame:
    """Return the latest update and distinct update count per key. Supports streaming input.

    A withdrawn key is kept as a tombstone so that a late-arriving older update cannot restore it.
    """
    value_cols = [
        "withdrawn",
        "scenario",
        "source",
        "field_end",
        "score",
        "sample_size",
    ]
    keyed = filter_not_null(updates, *READING_KEY).select(
        *READING_KEY, "update_id", "issued_at", *value_cols
    )
    deduplicated = coerce_numeric(
        deduplicate_rows(keyed, ["update_id"]), ["score", "sample_size"]
    )
    latest = F.max(F.struct("issued_at", "update_id", *value_cols))
    return (
        deduplicated.withColumn("withdrawn", _is_withdrawn())
        .groupBy(*READING_KEY)
        .agg(
            *(
                latest[name].alias(name)
                for name in ("update_id", "issued_at", *value_cols)
            ),
            F.count("*").alias("n_updates"),
        )
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Merge ``latest_states`` results from disjoint sets of updates into one state per key."""
    value_cols = states.drop(
        *READING_KEY, "update_id", "issued_at", "n_updates"
    ).columns
    latest = F.max(F.struct("issued_at", "update_id", *value_cols))
    return states.groupBy(*READING_KEY).agg(
        *(latest[name].alias(name) for name in ("update_id", "issued_at", *value_cols)),
        F.sum("n_updates").alias("n_updates"),
    )


def revision_history(observations: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every version of each corrected reading with its validity period (SCD Type 2).

    Version 0 is the original reading, if there is one; updates are numbered from 1.
    """
    keyed = filter_not_null(updates, *READING_KEY)
    revisions = keyed.select(
        *READING_KEY, "update_id", "issued_at", "score", "withdrawn"
    ).distinct()
    matched = bloom_filter_join(
        observations, keyed.select(*READING_KEY).distinct(), READING_KEY, "left_semi"
    )
    originals = first_rows(matched, READING_KEY).select(*READING_KEY, "score")
    versions = materialize(revisions.unionByName(originals, allowMissingColumns=True))

    is_update = F.col("update_id").isNotNull().cast("long")
    oldest_first = [F.asc_nulls_first("issued_at"), F.asc("update_id")]
    numbered = with_preceding_sum(
        versions, "n_earlier", is_update, READING_KEY, oldest_first
    )
    history = with_preceding_min(
        numbered, "valid_to", "issued_at", READING_KEY, _latest_update_order()
    )
    return history.select(
        *READING_KEY,
        (F.col("n_earlier") + is_update).alias("version"),
        "update_id",
        F.col("issued_at").alias("valid_from"),
        "valid_to",
        parse_decimal("score").alias("score"),
        _is_withdrawn().alias("withdrawn"),
        (F.col("valid_to").isNull() & ~_is_withdrawn()).alias("is_current"),
    )
