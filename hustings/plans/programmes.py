"""Economic programme plans: policy measures, cost estimates and macroeconomic context."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.keys import MEASURE_KEY
from hustings.models import suggestions
from hustings.operators import context, formatting, measures
from hustings.plans import inputs
from hustings.publishing import exports, reports
from hustings.publishing.evaluation import publish_predictions
from hustings.sources.folders import resolve_output_folder
from hustings.sources.tables import estimate_row_count

_RANGE_COLUMNS = ("row_id", *MEASURE_KEY, "amount_low", "amount_high")


def programme_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    entities: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Write the programme comparison report and return costed measures ordered by midpoint.

    Writes the ``comparison``, ``budget`` and ``feasibility`` views, plus ``detail_cards`` and
    ``midpoints``, optionally filtered by candidate and category.
    """
    filtered_df = measures.select_measures(
        inputs.load_measures(spark, data_dir), entities, categories
    )
    folder = resolve_output_folder(spark, output_dir, "programme_report")
    return reports.write_programmes(filtered_df, folder)["midpoints"]


def export_measures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    entities: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Export the selected measures as CSV, including their long-form notes.

    Writes ``measures_csv``, and returns the same rows with their ``position`` in the contest.
    """
    filtered_df = measures.select_measures(
        inputs.load_measures(spark, data_dir), entities, categories
    )
    folder = resolve_output_folder(spark, output_dir, "export_measures")
    n_rows = estimate_row_count(spark, data_dir, "policy_measures")
    return exports.MEASURES.write_and_list(filtered_df, folder, n_rows)


def measure_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comparison, budget and feasibility views of every categorized measure."""
    return measures.stack_measure_views(
        measures.select_measures(inputs.load_measures(spark, data_dir))
    )


def measure_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record of each categorized measure as its detail card."""
    return measures.measure_detail(
        measures.select_measures(inputs.load_measures(spark, data_dir))
    )


def drop_unestimated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop measures whose external estimate has neither a lower nor an upper bound."""
    return measures.drop_unestimated(
        inputs.load_measures(spark, data_dir).select(*_RANGE_COLUMNS)
    )


def range_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every measure with the midpoint of its external estimate, if it has one."""
    return measures.range_midpoint(
        inputs.load_measures(spark, data_dir).select(*_RANGE_COLUMNS)
    )


def programme_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum estimates by candidate and budget direction, and report how much is uncosted."""
    return measures.programme_totals(inputs.load_measures(spark, data_dir))


def feasibility_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate measures by party, legal route, European constraint and funding, with subtotals."""
    return measures.feasibility_cube(inputs.load_measures(spark, data_dir))


def announced_vs_estimated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the amount a candidate announced for each measure with its external estimate range."""
    return measures.announced_vs_estimated(inputs.load_measures(spark, data_dir))


def measures_against_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express each costed measure as a share of its contest's latest budget balance."""
    indicators = inputs.load_indicators(spark, data_dir)
    return measures.measures_against_balance(
        inputs.load_measures(spark, data_dir), indicators
    )


def frontrunner_programmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cost estimate coverage for the programmes of each race's two poll leaders."""
    measures_df = inputs.load_normalized_measures(spark, data_dir)
    return measures.frontrunner_programmes(
        inputs.load_readings(spark, data_dir), measures_df
    )


def shared_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measures proposed by multiple candidates in a contest and compare their estimates."""
    return measures.shared_measures(inputs.load_normalized_measures(spark, data_dir))


def classify_measure_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each measure's category from its title and report the held-out accuracy.

    Uncategorized measures are excluded from every programme view. Returns one row per measure with
    a title, with its ``split`` and ``predicted`` category. Writes ``categories`` and
    ``categories_evaluation``.
    """
    predictions = suggestions.suggest_categories(inputs.load_measures(spark, data_dir))
    folder = resolve_output_folder(spark, output_dir, "classify_measure_category")
    return publish_predictions(
        predictions, suggestions.category_accuracy, folder, "categories"
    )


def estimate_missing_amounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the order of magnitude of each measure's amount and report the held-out error.

    Trained on measures that have an external estimate. Returns one row per measure, with its
    ``split``, ``midpoint`` and ``predicted`` amount. Writes ``amounts`` and ``amounts_evaluation``.
    """
    predictions = suggestions.suggest_amounts(inputs.load_measures(spark, data_dir))
    folder = resolve_output_folder(spark, output_dir, "estimate_missing_amounts")
    return publish_predictions(
        predictions, suggestions.amount_errors, folder, "amounts"
    )


def macro_context_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contest's macroeconomic indicators in input order, formatted with their units."""
    return context.format_macro_indicators(inputs.load_indicators(spark, data_dir))


def format_values(
    spark: SparkSession, data_dir: str, decimals: int | None = 1
) -> DataFrame:
    """Add a display label with the rounded value and unit to each macroeconomic indicator."""
    indicators = inputs.load_indicators(spark, data_dir).select(
        "row_id", "indicator", "value", "unit"
    )
    return formatting.format_values(indicators, "value", decimals, F.col("unit"))
