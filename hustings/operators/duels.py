"""Run-off poll analysis. Scores are always polled directly, never derived from the first round."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.weights import round_for_comparison, weighted_mean
from hustings.keys import (
    CANDIDATE_KEY,
    CONTEST_KEY,
    DUEL_KEY,
    PAIRING_KEY,
    QUESTION_KEY,
    RACE_KEY,
)
from hustings.operators.averages import top_k_averages
from hustings.operators.ordering import published_score_order, first_rows, top_rows
from hustings.operators.prepare import filter_not_null, sample_weight
from hustings.operators.skew import salted_join
from hustings.operators.standings import latest_date
from hustings.sources.folders import materialize


def duel_summary(
    duels: DataFrame, duel: str | None = None, by: Sequence[str] = DUEL_KEY
) -> DataFrame:
    """Return each duel's top-scoring row, its margin over the next row and the duel's latest date.

    By default all waves of a duel are ranked together, so both rows may belong to the same
    candidate. Add ``duel_id`` to ``by`` to get the margin per wave.
    """
    if duel is not None:
        duels = duels.filter(F.col("duel") == duel)
    duels = filter_not_null(duels, *by)
    next_score = F.lead("score").over(
        Window.partitionBy(*by).orderBy(*published_score_order())
    )
    winners = (
        top_rows(duels, 2, by, published_score_order())
        .withColumn("margin", F.col("score") - next_score)
        .filter(F.col("position") == 1)
        .withColumnRenamed("entity", "winner")
        .select(*by, "winner", "score", "margin", "undecided_pct", "sample_size")
    )
    return winners.join(latest_date(duels, by), list(by))


def duel_wave_summary(duels: DataFrame) -> DataFrame:
    """Compute ``duel_summary`` per wave and flag each duel's latest waves with ``is_latest``."""
    waves = materialize(duel_summary(duels, by=[*DUEL_KEY, "duel_id"]))
    latest_dates = waves.groupBy(*DUEL_KEY).agg(
        F.max("latest_date").alias("latest_date"), F.lit(True).alias("is_latest")
    )
    flagged = salted_join(
        waves, latest_dates, [*DUEL_KEY, "latest_date"], "left", spread_by=["duel_id"]
    )
    return flagged.select(
        *waves.columns, F.col("is_latest").isNotNull().alias("is_latest")
    )


def duel_winners(duels: DataFrame, by: Sequence[str] = DUEL_KEY) -> DataFrame:
    """Return the candidate and score from each duel's top-scoring row."""
    winners = first_rows(filter_not_null(duels, *by), by, published_score_order())
    return winners.select(*by, "entity", "score")


def build_duel_questions(duels: DataFrame) -> DataFrame:
    """Build one row per question that has exactly two scored candidates.

    Candidates are deduplicated by keeping the lowest ``row_id``, then assigned to sides a and b in
    name order. Each side has its own ``entity``, ``score``, ``weight`` and ``field_end`` columns.
    The duel label is ignored.
    """
    value_cols = ("score", "weight", "field_end")
    sides = (
        sample_weight(filter_not_null(duels, "duel_id", "entity", "score"))
        .groupBy(*QUESTION_KEY, "entity")
        .agg(*(F.min_by(name, "row_id").alias(name) for name in value_cols))
    )
    side_struct = F.struct("entity", *value_cols)
    paired = sides.groupBy(*QUESTION_KEY).agg(
        F.min(side_struct).alias("a"),
        F.max(side_struct).alias("b"),
        F.count("*").alias("n_sides"),
    )
    return paired.filter(F.col("n_sides") == 2).select(
        *QUESTION_KEY,
        *(
            F.col(side)[name].alias(f"{name}_{side}")
            for name in ("entity", *value_cols)
            for side in "ab"
        ),
    )


def weighted_pairing_averages(questions: DataFrame) -> DataFrame:
    """Compute sample-weighted mean scores and win counts over all of each pairing's questions."""
    score_a = weighted_mean("score_a", "weight_a")
    score_b = weighted_mean("score_b", "weight_b")
    return questions.groupBy(*PAIRING_KEY).agg(
        score_a.alias("score_a"),
        score_b.alias("score_b"),
        round_for_comparison(score_a - score_b).alias("margin"),
        F.count("*").alias("n_questions"),
        F.count_if(F.col("score_a") > F.col("score_b")).alias("wins_a"),
        F.count_if(F.col("score_b") > F.col("score_a")).alias("wins_b"),
        F.max(F.greatest("field_end_a", "field_end_b")).alias("latest_date"),
    )


def unweighted_pairing_averages(questions: DataFrame) -> DataFrame:
    """Compute unweighted mean scores over all of each pairing's questions."""
    return questions.groupBy(*PAIRING_KEY).agg(
        F.avg("score_a").alias("score_a"),
        F.avg("score_b").alias("score_b"),
        F.count("*").alias("n_questions"),
    )


def round_robin_standings(questions: DataFrame) -> DataFrame:
    """Count wins, ties and losses per candidate, flagging any who beats all others polled."""
    margin = round_for_comparison("score_a") - round_for_comparison("score_b")

    def build_outcome(entity_col: str, entity_margin: Column) -> Column:
        return F.struct(F.col(entity_col).alias("entity"), entity_margin.alias("lead"))

    outcomes = unweighted_pairing_averages(questions).select(
        *CONTEST_KEY,
        F.inline(
            F.array(
                build_outcome("entity_a", margin), build_outcome("entity_b", -margin)
            )
        ),
    )
    standings = outcomes.groupBy(*CANDIDATE_KEY).agg(
        F.count("*").alias("n_opponents"),
        F.count_if(F.col("lead") > 0).alias("wins"),
        F.count_if(F.col("lead") == 0).alias("ties"),
        F.count_if(F.col("lead") < 0).alias("losses"),
    )
    n_other_candidates = F.count("*").over(Window.partitionBy(*CONTEST_KEY)) - 1
    return standings.withColumn("beats_all", F.col("wins") == n_other_candidates)


def likely_runoff(readings: DataFrame, questions: DataFrame) -> DataFrame:
    """Return mean run-off scores for each race's top two candidates, or nulls if never polled."""
    finalists = (
        top_k_averages(readings, 2)
        .groupBy(*RACE_KEY)
        .agg(
            F.min_by("entity", "position").alias("first_entity"),
            F.max_by("entity", "position").alias("second_entity"),
            F.min("entity").alias("entity_a"),
            F.max("entity").alias("entity_b"),
        )
        .filter(F.col("entity_a") != F.col("entity_b"))
    )

    def get_runoff_score(finalist: str) -> Column:
        is_side_a = F.col(f"{finalist}_entity") == F.col("entity_a")
        score = F.when(is_side_a, F.col("score_a")).otherwise(F.col("score_b"))
        return score.alias(f"{finalist}_runoff_score")

    return finalists.join(
        unweighted_pairing_averages(questions), list(PAIRING_KEY), "left"
    ).select(
        *RACE_KEY,
        "first_entity",
        "second_entity",
        F.zeroifnull("n_questions").alias("n_questions"),
        get_runoff_score("first"),
        get_runoff_score("second"),
    )


def runoff_gain(duels: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare each run-off score with its institute's latest first-round scores as of that date.

    The as-of join uses a single timeline of first-round and run-off dates instead of matching row
    by row. Each first-round date collects the run-off dates before the next first-round date, so
    the array size is bounded by the number of calendar days.
    """
    join_keys = ["contest_id", "source", "entity"]
    runoff_scores = filter_not_null(duels, "source", "field_end", "score")
    first_round_scores = (
        filter_not_null(readings, "field_end")
        .groupBy(*join_keys, "field_end", "scenario")
        .agg(F.avg("score").alias("first_round_score"))
    )
    timeline = filter_not_null(first_round_scores, "first_round_score").unionByName(
        runoff_scores.select(*join_keys, "field_end").distinct(),
        allowMissingColumns=True,
    )
    day = F.col("field_end")
    is_runoff = F.isnull("scenario")
    first_round_date = F.max(F.when(~is_runoff, day)).over(
        Window.partitionBy(*join_keys).orderBy(day)
    )
    poll_window = Window.partitionBy(*join_keys, "first_round_date")
    matches = (
        timeline.withColumn("first_round_date", first_round_date)
        .withColumn(
            "runoff_days", F.collect_list(F.when(is_runoff, day)).over(poll_window)
        )
        .filter(~is_runoff)
        .withColumn("field_end", F.explode("runoff_days"))
    )
    return salted_join(runoff_scores, matches, [*join_keys, "field_end"]).select(
        "row_id",
        "scenario",
        *join_keys,
        "first_round_date",
        "first_round_score",
        F.col("score").alias("runoff_score"),
        round_for_comparison(F.col("score") - F.col("first_round_score")).alias("gain"),
    )


def first_two_sides(duels: DataFrame) -> DataFrame:
    """Pair each question's first scored row with its first scored row for a different candidate.

    Reprocessing the two sides of a previous result together with new rows is equivalent to
    processing all rows at once, so a stream only needs to keep two rows of state per question.
    """
    scored = filter_not_null(duels, "duel_id", "entity", "score")
    sides = scored.groupBy(*QUESTION_KEY, "entity").agg(
        F.min("row_id").alias("row_id"), F.min_by("score", "row_id").alias("score")
    )
    paired = (
        top_rows(sides, 2, QUESTION_KEY, ["row_id"])
        .groupBy(*QUESTION_KEY)
        .agg(
            *(
                F.max(F.when(F.col("position") == position, F.col(name))).alias(
                    f"{name}_{side}"
                )
                for position, side in enumerate("ab", start=1)
                for name in ("row_id", "entity", "score")
            )
        )
    )
    score_diff = F.col("score_a") - F.col("score_b")
    return paired.withColumns(
        {
            "complete": F.col("entity_b").isNotNull(),
            "margin": F.abs(score_diff),
            "winner": F.when(score_diff > 0, F.col("entity_a")).when(
                score_diff < 0, F.col("entity_b")
            ),
        }
    )
