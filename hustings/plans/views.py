"""Plans for saved views and their filter options."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.keys import CONTEST_KEY, MEASURE_KEY
from hustings.models import qualification
from hustings.operators import saved_views, selection
from hustings.plans import inputs
from hustings.sources.tables import read_table


def _load_view_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "view_settings")


def saved_view_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute poll averages for each saved view, applying its scenario and pollster filters."""
    return saved_views.view_averages(
        _load_view_settings(spark, data_dir), inputs.load_readings(spark, data_dir)
    )


def saved_view_qualification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-two probabilities for each saved view, using its pollster filter and ``sigma``.

    Uses numerical integration, which is more precise than simulation with any number of draws a
    view can request.
    """
    sigma = F.col("sigma")
    settings = _load_view_settings(spark, data_dir).withColumn(
        "sigma", qualification.valid_sigma_or_default(sigma)
    )
    scores = saved_views.view_scores(
        settings, inputs.load_readings(spark, data_dir), "sigma"
    )
    return qualification.topk_probability(scores, sigma=sigma, by=["setting_id"])


def saved_view_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coverage, latest date and top two rows for each saved view."""
    return saved_views.view_headlines(
        _load_view_settings(spark, data_dir), inputs.load_race_rows(spark, data_dir)
    )


def saved_view_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily trend of the leading candidates for each saved view."""
    return saved_views.view_trends(
        _load_view_settings(spark, data_dir), inputs.load_readings(spark, data_dir)
    )


def saved_view_scenario_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the candidate-by-scenario matrix for each saved view's pollster filter."""
    readings = inputs.load_readings(spark, data_dir)
    return saved_views.view_scenario_cells(
        _load_view_settings(spark, data_dir), readings
    )


def entity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual readings for each saved view's selected candidate."""
    return saved_views.focus_histories(
        _load_view_settings(spark, data_dir), inputs.load_readings(spark, data_dir)
    )


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures that match each saved view's candidate and category filters."""
    measure_columns = ["row_id", *MEASURE_KEY, "category", "budget_direction"]
    measures = read_table(spark, data_dir, "policy_measures").select(*measure_columns)
    return saved_views.selected_measures(_load_view_settings(spark, data_dir), measures)


def _select_facet_values(
    df: DataFrame, column: str, scope: str | None = None
) -> DataFrame:
    return df.select(
        *CONTEST_KEY,
        F.lit(column).alias("facet"),
        (F.col(scope) if scope else F.lit("")).alias("scope"),
        F.col(column).alias("value"),
        "row_id",
    )


def distinct_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each contest's distinct pollsters, candidates per scenario and categories, sorted."""
    facet_values = (
        _select_facet_values(read_table(spark, data_dir, "observations"), "source")
        .unionByName(
            _select_facet_values(
                inputs.load_readings(spark, data_dir), "entity", scope="scenario"
            )
        )
        .unionByName(
            _select_facet_values(
                read_table(spark, data_dir, "policy_measures"), "category"
            )
        )
    )
    return selection.distinct_sorted(
        facet_values, "value", by=[*CONTEST_KEY, "facet", "scope"]
    )


def distinct_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each contest's distinct duels and programme candidates in order of first appearance."""
    duel_values = _select_facet_values(read_table(spark, data_dir, "duels"), "duel")
    facet_values = duel_values.unionByName(
        _select_facet_values(read_table(spark, data_dir, "policy_measures"), "entity")
    )
    return selection.distinct_first_seen(
        facet_values, "value", by=[*CONTEST_KEY, "facet"]
    )
