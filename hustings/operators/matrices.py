"""Pivot tables of unweighted mean scores.

The wide format has one column per pivot value and suits a single contest or a fixed list of
values. Pivot values differ across contests, so the long format represents the same tables as one
row per non-null cell, with row and column numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.keys import CONTEST_KEY
from hustings.operators.prepare import filter_not_null
from hustings.operators.selection import filter_facets
from hustings.operators.skew import salted_join
from hustings.sources.folders import materialize


def _aggregate_mean_scores(
    df: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    means = (
        filter_not_null(df, *keys)
        .groupBy(*by, *keys)
        .agg(F.avg("score").alias("score"))
    )
    return filter_not_null(means, "score")


def _build_matrix_cells(
    df: DataFrame, index_col: str, pivot_col: str, by: Sequence[str]
) -> DataFrame:
    rank_exprs = {
        name: F.dense_rank()
        .over(Window.partitionBy(*by).orderBy(order_col))
        .cast("long")
        for name, order_col in (("row_no", index_col), ("column_no", pivot_col))
    }
    return _aggregate_mean_scores(df, [index_col, pivot_col], by).withColumns(
        rank_exprs
    )


def _pivot_scores(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    values: Sequence[str] | None,
    by: Sequence[str],
) -> DataFrame:
    means = _aggregate_mean_scores(
        filter_facets(df, {pivot_col: values}), [index_col, pivot_col], by
    )
    pivot_values = None if values is None else list(values)
    return means.groupBy(*by, index_col).pivot(pivot_col, pivot_values).max("score")


def scenario_cells(readings: DataFrame, by: Sequence[str] = CONTEST_KEY) -> DataFrame:
    """Return the non-null cells of each candidate-by-scenario matrix in long format."""
    return _build_matrix_cells(readings, "entity", "scenario", by)


def scenario_matrix(
    readings: DataFrame,
    sources: Sequence[str] | None = None,
    scenarios: Sequence[str] | None = None,
    by: Sequence[str] = CONTEST_KEY,
) -> DataFrame:
    """Pivot to one row per candidate and one column per scenario; untested pairs are null.

    If ``scenarios`` is omitted, Spark runs an extra job to find the distinct values and fails if
    there are more than ``spark.sql.pivotMaxValues``.
    """
    return _pivot_scores(
        filter_facets(readings, {"source": sources}),
        "entity",
        "scenario",
        scenarios,
        by,
    )


def duel_cells(duels: DataFrame, by: Sequence[str] = CONTEST_KEY) -> DataFrame:
    """Return the non-null cells of each duel-by-candidate matrix in long format."""
    return _build_matrix_cells(duels, "duel", "entity", by)


def duel_rows(duels: DataFrame, entities: Sequence[str] | None = None) -> DataFrame:
    """Return one row per duel, with its contest's ``entities`` and an aligned ``scores`` array."""
    means = _aggregate_mean_scores(
        filter_facets(duels, {"entity": entities}), ["duel", "entity"], CONTEST_KEY
    )
    score_map = F.map_from_entries(F.collect_list(F.struct("entity", "score")))
    duel_scores = materialize(
        means.groupBy(*CONTEST_KEY, "duel").agg(score_map.alias("filled"))
    )
    headers = (
        duel_scores.select(
            *CONTEST_KEY, F.explode(F.map_keys("filled")).alias("entity")
        )
        .groupBy(*CONTEST_KEY)
        .agg(F.sort_array(F.collect_set("entity")).alias("entities"))
    )
    scores = F.transform("entities", lambda entity: F.try_element_at("filled", entity))
    joined = salted_join(duel_scores, headers, CONTEST_KEY, spread_by=["duel"])
    return joined.select(*CONTEST_KEY, "duel", "entities", scores.alias("scores"))


def duel_matrix(
    duels: DataFrame,
    entities: Sequence[str] | None = None,
    by: Sequence[str] = CONTEST_KEY,
) -> DataFrame:
    """Pivot to one row per duel and one column per candidate, averaging over all waves."""
    return _pivot_scores(duels, "duel", "entity", entities, by)
