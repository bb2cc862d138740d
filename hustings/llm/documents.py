"""Shared helpers for corpus operators: document keys and expressions over word arrays.

A documents table has an integer ``doc_id`` and a ``text``. Both are nullable and ids may be
duplicated, so per-document results are keyed by the id and a hash of the text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentinel for null ids, so that those documents sort last.
MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build a non-null ``doc`` key that sorts by id. Duplicate rows share the same key."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("digest")).alias("doc")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``results`` and add ``build_columns(result)``, overwriting same-named columns.

    ``results`` has at most one row per ``doc``; ``result`` is that row as a struct, or null.
    """
    key_col = unique_column_name(docs, "_doc")
    result_col = unique_column_name(docs, "_found")
    result_struct = F.struct(*results.drop("doc").columns)
    keyed_results = results.select(
        F.col("doc").alias(key_col), result_struct.alias(result_col)
    )
    joined_df = docs.withColumn(key_col, document_key()).join(
        keyed_results, key_col, "left"
    )
    return joined_df.withColumns(dict(build_columns(F.col(result_col)))).drop(
        key_col, result_col
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a higher-order function's lambda for every element,
    which is quadratic in document length.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def window_starts(items: Column, width: int) -> Column:
    """Return the zero-based start index of each sliding window of ``width`` items."""
    starts = F.sequence(F.lit(0), F.size(items) - width)
    return F.when(F.size(items) >= width, starts).otherwise(
        F.array().cast("array<int>")
    )


def merge_windows(starts: Column, width: int) -> Column:
    """Merge overlapping or adjacent windows into ``(start, end)`` ranges, end exclusive."""

    def merge(sorted_starts: Column) -> Column:
        def has_gap(start: Column, neighbour_index: Column) -> Column:
            return F.coalesce(
                F.abs(start - F.get(sorted_starts, neighbour_index)) > width,
                F.lit(True),
            )

        first_starts = F.filter(
            sorted_starts, lambda start, index: has_gap(start, index - 1)
        )
        last_starts = F.filter(
            sorted_starts, lambda start, index: has_gap(start, index + 1)
        )
        return F.zip_with(
            first_starts,
            last_starts,
            lambda a, b: F.struct(a.alias("start"), (b + width).alias("end")),
        )

    return let(F.sort_array(starts), merge)


def covered_length(ranges: Column) -> Column:
    """Count the positions in the union of possibly overlapping ``(start, end)`` ranges."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return F.struct(
            covered.cast("long").alias("covered"), max_end.cast("long").alias("reach")
        )

    def add_range(acc: Column, next_range: Column) -> Column:
        max_end = F.greatest(acc["reach"], next_range["end"])
        added_length = max_end - F.greatest(acc["reach"], next_range["start"])
        return make_state(acc["covered"] + added_length, max_end)

    return F.aggregate(F.sort_array(ranges), make_state(F.lit(0), F.lit(0)), add_range)[
        "covered"
    ]
