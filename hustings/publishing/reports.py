"""Write the published reports, each a folder of Parquet tables overwritten on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.labels import format_value_label
from hustings.keys import CONTEST_KEY, DUEL_KEY, RACE_KEY, SERIES_KEY
from hustings.models.qualification import DEFAULT_SIGMA, topk_probability
from hustings.operators import (
    averages,
    context,
    duels,
    matrices,
    measures,
    standings,
    trends,
)
from hustings.operators.formatting import format_values
from hustings.operators.ordering import published_score_order
from hustings.operators.prepare import filter_not_null, to_readings
from hustings.operators.selection import filter_facets
from hustings.operators.skew import observe_shards, with_position
from hustings.sources.folders import materialize
from hustings.sources.tables import write_table, write_tables

Report = dict[str, DataFrame]


def write_first_round(
    prepared: DataFrame,
    folder: str,
    sigma: float = DEFAULT_SIGMA,
    scenario: str | None = None,
) -> Report:
    """Write the headlines, averages, top-two probabilities, trends and matrix of all scenarios.

    Makes three passes: one for the headlines, one for the trends, and one that aggregates every
    series for the other tables and for selecting trend lines. The first also detects large races,
    so the other passes can shuffle their readings once, by race, and shard only those races.
    """

    def filter_scenario(df: DataFrame) -> DataFrame:
        return filter_facets(df, {"scenario": scenario})

    df = filter_not_null(prepared, "scenario", "source")
    df, shards_by_id = observe_shards(df, RACE_KEY, averages.scenario_shard_key())
    df, shards_by_day = observe_shards(df, RACE_KEY, F.col("field_end"))
    # This eagerly triggers the action that the shard observations block on.
    headlines = standings.headlines(filter_scenario(df))

    readings = to_readings(prepared)
    extra_aggs = [F.max("score").alias("peak"), F.avg("score").alias("plain_mean")]
    all_series = materialize(
        averages.weighted_average(readings, RACE_KEY, extra_aggs, shards_by_id())
    )
    series = filter_scenario(all_series)
    unweighted = all_series.withColumn("score", F.col("plain_mean"))
    top_series = standings.top_by_peak(
        series.withColumn("score", F.col("peak")), trends.TREND_LINES
    )
    tables = {
        "headlines": headlines,
        "averages": series.drop("peak", "plain_mean"),
        "top_two_chances": topk_probability(series, sigma=sigma),
        "trends": trends.weighted_trend(
            filter_scenario(readings), top_series, RACE_KEY, shards_by_day()
        ),
        "scenario_matrix": matrices.scenario_cells(unweighted),
    }
    return write_tables(tables, folder)


def write_runoff(duel_rows: DataFrame, folder: str) -> Report:
    """Write the duel summaries, each duel's rows ranked by score, the duel matrix and the winners.

    The rows are parsed and ranked once, and all four tables are derived from that ranking.
    """
    ranked = materialize(
        with_position(
            filter_not_null(duel_rows, "duel"), DUEL_KEY, published_score_order()
        )
    )
    tables = {
        "summaries": format_values(
            duels.duel_summary(ranked), "score", decimals=0, unit="%"
        ),
        "ranked_rows": ranked,
        "duel_matrix": matrices.duel_cells(ranked),
        "winners": ranked.filter("position = 1").select(*DUEL_KEY, "entity", "score"),
    }
    return write_tables(tables, folder)


def write_labels(
    estimates: DataFrame, probabilities: DataFrame, summaries: DataFrame, folder: str
) -> DataFrame:
    """Write ``labels``: display text for averages, probabilities, margins and undecided shares."""
    first_round = (
        estimates.join(probabilities.drop("score"), list(SERIES_KEY), "left")
        .withColumnsRenamed({"scenario": "subject", "score": "average"})
        .withColumn("page", F.lit("first round"))
    )
    runoff = summaries.withColumnsRenamed({"duel": "subject", "winner": "entity"})
    runoff = runoff.withColumn("page", F.lit("run-off"))
    labels = first_round.unionByName(runoff, allowMissingColumns=True).select(
        *CONTEST_KEY,
        "page",
        "subject",
        "entity",
        "average",
        format_value_label("average", unit="%").alias("average_label"),
        "probability",
        format_value_label("probability", unit="%").alias("probability_label"),
        "margin",
        format_value_label("margin", decimals=0, unit="pts").alias("margin_label"),
        "undecided_pct",
        format_value_label("undecided_pct", unit="%").alias("undecided_label"),
    )
    return write_table(labels, folder, "labels")


def write_programmes(selected_measures: DataFrame, folder: str) -> Report:
    """Write the three views of the measures, their detail cards and the midpoint ranking."""
    tables = {
        **{
            view: measures.measure_view(selected_measures, view)
            for view in measures.VIEWS
        },
        "detail_cards": measures.measure_detail(selected_measures),
        "midpoints": measures.rank_by_midpoint(selected_measures),
    }
    return write_tables(tables, folder)


def write_context(indicators: DataFrame, changes: DataFrame, folder: str) -> Report:
    """Write the macroeconomic indicators and the change log."""
    tables = {
        "macro_figures": context.format_macro_indicators(indicators),
        "change_log": context.format_change_log(changes),
    }
    return write_tables(tables, folder)
