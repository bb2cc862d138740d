"""Economic programme analysis. Amounts are unsigned, so budget directions are never netted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions import clamp
from hustings.functions.amounts import midpoint
from hustings.functions.text import normalize_title
from hustings.functions.weights import round_for_comparison
from hustings.keys import CANDIDATE_KEY, CONTEST_KEY, MEASURE_KEY, RACE_KEY
from hustings.operators.averages import top_k_averages
from hustings.operators.ordering import first_rows
from hustings.operators.prepare import filter_not_null
from hustings.operators.selection import filter_facets
from hustings.operators.skew import estimate_partition_count, salted_join, with_position

# The columns that each view shows after the candidate and the measure.
VIEWS = {
    "comparison": (
        "category",
        "budget_direction",
        "status",
        "costing_precision",
        "funding_identified",
        "confidence",
    ),
    "budget": (
        "budget_direction",
        "amount_announced",
        "amount_low",
        "amount_high",
        "funding_announced",
    ),
    "feasibility": (
        "legal_vehicle",
        "eu_constraint",
        "political_constraint",
        "funding_identified",
        "costing_precision",
    ),
}

# The columns shown on a measure's detail card.
DETAIL_COLUMNS = (
    "budget_direction",
    "costing_precision",
    "funding_identified",
    "status",
    "economic_note",
    "political_note",
    "legal_vehicle",
    "eu_constraint",
    "source_url",
)

_CUBE_BITS = {
    "party": 8,
    "legal_vehicle": 4,
    "eu_constraint": 2,
    "funding_identified": 1,
}
_COSTED_DIRECTIONS = ("spending", "revenue", "forgone revenue")
_BALANCE_NAME_PATTERN = r"\ABudget balance ([0-9]{4})\z"
_ID_COLUMNS = ("row_id", *MEASURE_KEY)


def select_measures(
    measures: DataFrame,
    entities: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Filter measures by candidate and category. By default, keep all that have a category."""
    entity_filter = {} if entities is None else {"entity": entities}
    return filter_facets(measures, {**entity_filter, "category": categories})


def measure_view(
    measures: DataFrame, view: str, id_cols: Sequence[str] = ("row_id", *CONTEST_KEY)
) -> DataFrame:
    """Select the columns of the "comparison", "budget" or "feasibility" view."""
    if view not in VIEWS:
        raise ValueError(f"unknown view {view!r}; choose from {', '.join(VIEWS)}")
    return measures.select(*id_cols, "entity", "measure", *VIEWS[view])


def stack_measure_views(measures: DataFrame) -> DataFrame:
    """Stack all three views in a single scan. Columns outside a row's view are null."""
    views_by_column: dict[str, list[str]] = {}
    for view, columns in VIEWS.items():
        for name in columns:
            views_by_column.setdefault(name, []).append(view)
    return measures.withColumn("view_name", F.explode(F.lit(list(VIEWS)))).select(
        "view_name",
        *_ID_COLUMNS,
        *(
            F.when(F.col("view_name").isin(views), F.col(name)).alias(name)
            for name, views in views_by_column.items()
        ),
    )


def measure_detail(
    measures: DataFrame,
    entity: str | None = None,
    measure: str | None = None,
    by: Sequence[str] = CONTEST_KEY,
) -> DataFrame:
    """Return details for one or all measures, using each measure's first record by ``row_id``."""
    filters = {"entity": entity, "measure": measure}
    filtered = filter_facets(
        measures,
        {name: None if value is None else [value] for name, value in filters.items()},
    )
    dedup_keys = [*by, *filters]
    return first_rows(
        filtered.select(*dedup_keys, "row_id", *DETAIL_COLUMNS), dedup_keys
    )


def drop_unestimated(
    measures: DataFrame, low: str = "amount_low", high: str = "amount_high"
) -> DataFrame:
    """Drop measures where both bounds of the estimate range are null."""
    return measures.filter(F.col(low).isNotNull() | F.col(high).isNotNull())


def range_midpoint(
    measures: DataFrame, low: str = "amount_low", high: str = "amount_high"
) -> DataFrame:
    """Add the range's ``midpoint``, falling back to the non-null bound if one is missing."""
    return measures.withColumn("midpoint", midpoint(low, high))


def rank_by_midpoint(measures: DataFrame) -> DataFrame:
    """Rank each contest's costed measures by ascending midpoint, adding ``position``."""
    columns = [
        *_ID_COLUMNS,
        "category",
        "budget_direction",
        "amount_low",
        "amount_high",
    ]
    costed = range_midpoint(drop_unestimated(measures.select(*columns)))
    return with_position(
        costed, CONTEST_KEY, [round_for_comparison("midpoint"), "row_id"]
    )


def deduplicate_measures(measures: DataFrame) -> DataFrame:
    """Keep the first record per candidate and measure to avoid double counting."""
    return first_rows(filter_not_null(measures, "entity", "measure"), MEASURE_KEY)


def _measure_counts() -> list[Column]:
    return [F.count("*").alias("n_measures"), F.count(midpoint()).alias("n_estimated")]


def programme_totals(measures: DataFrame) -> DataFrame:
    """Sum the external estimates per candidate and budget direction."""
    direction = F.coalesce("budget_direction", F.lit("undetermined")).alias(
        "budget_direction"
    )
    totals = (
        deduplicate_measures(measures)
        .groupBy(*CANDIDATE_KEY, direction)
        .agg(
            *_measure_counts(),
            F.sum(F.coalesce("amount_low", "amount_high")).alias("total_low"),
            F.sum(F.coalesce("amount_high", "amount_low")).alias("total_high"),
        )
    )
    return totals.withColumn("total_midpoint", midpoint("total_low", "total_high"))


def feasibility_cube(measures: DataFrame) -> DataFrame:
    """Count measures and candidates in a cube of party, legal vehicle, EU constraint and funding.

    ``rolled_up`` is a bitmask of the rolled-up dimensions. A small cube is built per candidate
    within a single task and the cubes are then summed. This avoids shuffling the 16x row expansion
    that ``cube`` with a distinct count would produce. Spark would size the partitions from their
    small input, so the partition count is set explicitly from the expanded row count.
    """
    dimensions = [F.coalesce(name, F.lit("unknown")).alias(name) for name in _CUBE_BITS]
    base_counts = (
        deduplicate_measures(measures)
        .groupBy(*CANDIDATE_KEY, *dimensions)
        .agg(*_measure_counts())
    )
    grouping_ids = F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(sum(_CUBE_BITS.values())))
    )
    masked_dimensions = [
        F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name)).alias(name)
        for name, bit in _CUBE_BITS.items()
    ]
    sum_exprs = [F.sum(name).alias(name) for name in ("n_measures", "n_estimated")]
    n_partitions = estimate_partition_count(
        measures, measures.count() * 2 ** len(_CUBE_BITS)
    )
    return (
        base_counts.repartition(n_partitions, *CANDIDATE_KEY)
        .withColumn("rolled_up", grouping_ids)
        .groupBy(*CANDIDATE_KEY, "rolled_up", *masked_dimensions)
        .agg(*sum_exprs)
        .groupBy("rolled_up", *_CUBE_BITS)
        .agg(*sum_exprs, F.count("*").alias("n_candidates"))
    )


def announced_vs_estimated(measures: DataFrame) -> DataFrame:
    """Classify each announced amount as below, within or above the external estimate range."""
    announced = F.col("amount_announced")
    low = F.least("amount_low", "amount_high")
    high = F.greatest("amount_low", "amount_high")
    verdict = (
        F.when(announced < low, "below")
        .when(announced > high, "above")
        .otherwise("within")
    )
    return drop_unestimated(filter_not_null(measures, "amount_announced")).select(
        *_ID_COLUMNS,
        "budget_direction",
        announced,
        low.alias("range_low"),
        high.alias("range_high"),
        verdict.alias("verdict"),
        (announced - clamp(announced, low, high)).alias("gap"),
    )


def latest_balances(indicators: DataFrame) -> DataFrame:
    """Return each contest's latest budget balance in billions, by year and then ``row_id``."""
    year = F.regexp_extract("indicator", _BALANCE_NAME_PATTERN, 1).try_cast("long")
    balances = filter_not_null(indicators, "value").filter(
        (F.col("unit") == "bn") & F.col("indicator").rlike(_BALANCE_NAME_PATTERN)
    )
    return balances.groupBy(*CONTEST_KEY).agg(
        F.max(year).alias("balance_year"),
        F.max_by("value", F.struct(year, "row_id")).alias("balance"),
    )


def measures_against_balance(measures: DataFrame, indicators: DataFrame) -> DataFrame:
    """Express costed measures as a percentage of their contest's latest absolute budget balance."""
    costed = range_midpoint(drop_unestimated(measures))
    return salted_join(costed, latest_balances(indicators), CONTEST_KEY, "left").select(
        *_ID_COLUMNS,
        "budget_direction",
        "midpoint",
        "balance_year",
        "balance",
        F.try_divide(100 * F.col("midpoint"), F.abs("balance")).alias("share_pct"),
    )


def frontrunner_programmes(readings: DataFrame, measures: DataFrame) -> DataFrame:
    """Return measure counts and totals by budget direction for each race's top two candidates."""
    amount_exprs = {
        direction.replace(" ", "_"): F.when(
            F.col("budget_direction") == direction, midpoint()
        )
        for direction in _COSTED_DIRECTIONS
    }
    programmes = (
        deduplicate_measures(measures)
        .groupBy(*CANDIDATE_KEY)
        .agg(
            *_measure_counts(),
            *(F.sum(amount).alias(name) for name, amount in amount_exprs.items()),
        )
    )
    leaders = top_k_averages(readings, 2).join(programmes, list(CANDIDATE_KEY), "left")
    count_exprs = [
        F.zeroifnull(name).alias(name) for name in ("n_measures", "n_estimated")
    ]
    return leaders.select(
        *RACE_KEY, "position", "entity", "score", *count_exprs, *amount_exprs
    )


def shared_measures(measures: DataFrame) -> DataFrame:
    """Find titles proposed by multiple candidates in a contest, ignoring case and spacing."""
    return (
        filter_not_null(measures, "entity", "measure")
        .groupBy(*CONTEST_KEY, normalize_title("measure").alias("title"))
        .agg(
            F.count_distinct("entity").alias("n_entities"),
            F.count("*").alias("n_rows"),
            F.min_by("entity", "row_id").alias("first_entity"),
            F.min(midpoint()).alias("min_midpoint"),
            F.max(midpoint()).alias("max_midpoint"),
        )
        .filter((F.col("title") != "") & (F.col("n_entities") > 1))
    )
