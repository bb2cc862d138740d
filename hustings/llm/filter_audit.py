"""Audit overlap between document filters by counting removals at each step of every filter order.

A document's filter results are encoded as a bitmask, with one bit set per failed filter. The effect
of any order on a corpus group (``part``) depends only on its document counts per mask (``cells``).
The texts are therefore scanned once, and a recursive CTE enumerates the orders over those counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm import documents
from hustings.operators.skew import get_shuffle_partitions, salted_join
from hustings.sources.folders import materialize

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Duplicate groups this small are never worth salting across tasks.
_SMALL_GROUP_LIMIT = 200

# Mask predicate for each metric, given the bits ``applied`` before a step and the step's ``bit``.
_MASK_CONDITIONS = {
    "kept": "cell.mask & (applied | bit) = 0",
    "removed": "cell.mask & (applied | bit) = bit",
    "redundant": "cell.mask & bit != 0 AND cell.mask & applied != 0",
    "unique_fails": "cell.mask = bit",
}

# Each level extends every prefix by each unused filter and sums the mask counts for that step.
# LIMIT ALL disables Spark's recursion row limit, which many groups would otherwise exceed.
_PREFIX_STEPS_SQL = """
WITH RECURSIVE steps (part, prefix, applied, figures) AS (
  SELECT part, '', 0, CAST(NULL AS ARRAY<BIGINT>) FROM {parts}
  UNION ALL
  SELECT part, prefix || letter, applied | bit, array(%s)
  FROM (
    SELECT part, prefix, applied, letter, shiftleft(1, place) AS bit
    FROM steps LATERAL VIEW posexplode(split({letters}, '')) AS place, letter
    WHERE getbit(applied, place) = 0
  ) JOIN {parts} USING (part)
)
SELECT * FROM steps LIMIT ALL
"""


def count_by_failure_mask(
    df: DataFrame, filters: Sequence[Column], group_col: Column, flags: Sequence[Column]
) -> DataFrame:
    """Count rows per ``part`` and ``mask``, in total (``n_docs``) and for each flag (``marked``).

    Map-side aggregation means each task shuffles only a few rows per group, regardless of its size.
    """
    mask = sum(
        F.when(fails, 1 << index).otherwise(0) for index, fails in enumerate(filters)
    )
    group_key = F.coalesce(group_col.cast("string"), F.lit(""))
    return df.groupBy(group_key.alias("part"), mask.alias("mask")).agg(
        F.count("*").alias("n_docs"),
        F.array(*map(F.count_if, flags)).cast("array<long>").alias("marked"),
    )


def _build_metric_sql(flag_names: Iterable[str]) -> dict[str, str]:
    """Build each step metric's SQL as an array sum, since a recursive CTE cannot group rows."""

    def sum_if(count_sql: str, condition: str) -> str:
        return f"aggregate(cells, 0L, (total, cell) -> total + if({condition}, {count_sql}, 0))"

    metrics = {
        name: sum_if("cell.n_docs", condition)
        for name, condition in _MASK_CONDITIONS.items()
    }
    for index, flag in enumerate(flag_names):
        metrics[f"{flag}_lost"] = sum_if(
            f"cell.marked[{index}]", _MASK_CONDITIONS["removed"]
        )
    return metrics


def _compute_step_metrics(
    mask_counts: DataFrame, letters: str, metric_exprs: Iterable[str]
) -> DataFrame:
    """Return one row per group and filter order ``prefix``, with the metrics of its last step."""
    counts_array = F.collect_list(F.struct("mask", "n_docs", "marked")).alias("cells")
    groups = materialize(
        mask_counts.groupBy("part").agg(counts_array)
    )  # At most one entry per mask.
    query = _PREFIX_STEPS_SQL % ", ".join(metric_exprs)
    return materialize(
        mask_counts.sparkSession.sql(query, parts=groups, letters=letters)
    )


def audit_filter_orders(
    df: DataFrame,
    filters: Mapping[str, Column],
    group_col: Column,
    flags: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return metrics per ``part``, ``filter_order`` and one-based ``step``, including zero counts.

    ``filters`` maps single-letter names to failure conditions; a null condition passes. With n
    filters, each ``group_col`` value (``part``) has n * n! output rows, which count:

    - ``kept`` and ``removed``: rows remaining after the step, and rows removed by it;
    - ``redundant``: rows that fail the step's filter but were already removed;
    - ``unique_fails``: rows that fail only the step's filter;
    - ``<flag>_lost``: rows removed by the step that match that entry of ``flags``.

    ``shapley`` is the filter's total removals across all orders, or n! times its Shapley value.
    A null group is treated as an empty string. Duplicate rows are each counted, other columns are
    ignored, and empty input produces empty output.
    """
    letters, flags = "".join(filters), flags or {}
    if len(letters) != len(filters) or not re.fullmatch("[A-Za-z]+", letters):
        raise ValueError("there must be filters, each named by one letter")
    mask_counts = count_by_failure_mask(
        df, [*filters.values()], group_col, [*flags.values()]
    )
    metrics = _build_metric_sql(flags)
    steps = _compute_step_metrics(mask_counts, letters, metrics.values())
    orders = steps.filter(F.length("prefix") == len(letters)).select(
        "part",
        F.col("prefix").alias("filter_order"),
        F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"),
    )
    filter_window = Window.partitionBy("part", F.right("prefix", F.lit(1)))
    return (
        orders.withColumn("prefix", F.left("filter_order", "step"))
        .join(steps, ["part", "prefix"])
        .withColumns(
            {name: F.col("figures")[index] for index, name in enumerate(metrics)}
        )
        .withColumn("shapley", F.sum("removed").over(filter_window))
        .select("part", "filter_order", "step", *metrics, "shapley")
    )


def _compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Compute the text metrics used by the standard filters, as one narrow row per document."""
    text = documents.text_or_empty()
    words = F.array_remove(F.split(text, _WHITESPACE_PATTERN), "")

    def count_words(words: Column) -> Column:
        counts = F.struct(F.size(words), F.size(F.array_distinct(words)))
        return counts.cast("struct<n_words: long, n_distinct: long>")

    without_uppercase = F.regexp_replace(text, "[A-Z]+", "")
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long"),
        "source",
        documents.let(words, count_words).alias("words"),
        F.length(text).cast("long").alias("n_characters"),
        (F.octet_length(text) - F.octet_length(without_uppercase))
        .cast("long")
        .alias("n_capitals"),
        text.rlike("[#$%&*|]").alias("has_symbol"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )


def evaluate_standard_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, failures ``A`` to ``E``, ``good`` and ``toxic``.

    A text fails A if it has fewer than 200 words, B if fewer than half are distinct, C if over 2%
    of its characters are uppercase A-Z, D if it contains any of ``#$%&*|``, and E if a document
    with a smaller id has the same text. Words are split on ASCII whitespace.

    Null texts are treated as empty, and long texts are not truncated. Null ids sort last and match
    no labels. Rows with the same id and text do not count as duplicates of each other. A document
    is good or toxic if any of its ``labels`` has ``quality`` or ``toxic``, respectively, set to 1.
    """
    text_metrics = materialize(_compute_text_metrics(docs))
    sort_key = F.coalesce("doc_id", F.lit(documents.MAX_DOC_ID))
    duplicate_groups = (
        text_metrics.groupBy("digest")
        .agg(F.min(sort_key).alias("first_id"), F.count("*").alias("n_copies"))
        .filter(F.col("n_copies") > 1)
    )
    label_flags = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    labelled_df = materialize(
        salted_join(text_metrics, label_flags, ["doc_id"], "left", spread_by=["row"])
    )
    # Salt a duplicate group once it exceeds the average row count per shuffle partition.
    skew_threshold = max(
        labelled_df.count() // get_shuffle_partitions(labelled_df), _SMALL_GROUP_LIMIT
    )
    return salted_join(
        labelled_df, duplicate_groups, ["digest"], "left", ["row"], skew_threshold
    ).select(
        "doc_id",
        "source",
        F.expr("words.n_words < 200").alias("A"),
        F.expr("100 * words.n_distinct < 50 * words.n_words").alias("B"),
        F.expr("100 * n_capitals > 2 * n_characters").alias("C"),
        F.col("has_symbol").alias("D"),
        F.coalesce(sort_key > F.col("first_id"), F.lit(False)).alias("E"),
        *[F.coalesce(flag, F.lit(False)).alias(flag) for flag in ("good", "toxic")],
    )


def audit_standard_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit all orders of the standard filters by source, counting good and toxic rows removed."""
    filters = {letter: F.col(letter) for letter in "ABCDE"}
    flags = {flag: F.col(flag) for flag in ("good", "toxic")}
    return audit_filter_orders(
        evaluate_standard_filters(docs, labels), filters, F.col("source"), flags
    )
