"""Deduplicate spans of consecutive lines across a corpus using sliding windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm import documents
from hustings.llm.documents import let
from hustings.operators.skew import salted_join
from hustings.sources.folders import materialize

_TRIM_CHARS = " \t\x0b\x0c\r"


def _split_lines() -> Column:
    return F.split(documents.text_or_empty(), "\n")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_TRIM_CHARS))


def _non_blank_indexes(lines: Column) -> Column:
    """Return the indexes of the non-blank lines."""
    return F.array_compact(
        F.transform(lines, lambda line, index: F.when(_trim_line(line) != "", index))
    )


def _build_line_windows(docs: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return each window's ``doc``, ``start`` among the non-blank lines, and one hash per line."""

    def hash_lines(lines: Column) -> Column:
        return F.transform(
            _non_blank_indexes(lines),
            lambda index: F.xxhash64(_trim_line(lines[index])),
        )

    def build_windows(hashes: Column) -> Column:
        def build_window(start: Column) -> Column:
            fields = [
                hashes[start + offset].alias(name)
                for offset, name in enumerate(key_cols)
            ]
            return F.struct(start.alias("start"), *fields)

        return F.transform(documents.window_starts(hashes, len(key_cols)), build_window)

    doc_windows = docs.select(
        documents.document_key(),
        let(let(_split_lines(), hash_lines), build_windows).alias("windows"),
    )
    # A non-outer explode would make Spark filter on the array first, computing it twice.
    return doc_windows.select("doc", F.inline_outer("windows")).filter(
        F.col("start").isNotNull()
    )


def find_repeated_ranges(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return the merged ``ranges`` of duplicate non-blank lines for each ``doc`` that has any.

    Each window's first occurrence is found with map-side partial aggregation. The join back to it
    is salted, so the occurrences of a very common window are spread over many tasks.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    key_cols = [f"line_{offset}" for offset in range(window_lines)]
    windows = materialize(_build_line_windows(docs, key_cols))
    position = F.struct("doc", "start")
    duplicates = (
        windows.groupBy(*key_cols)
        .agg(F.min(position).alias("first"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    return (
        salted_join(windows, duplicates, key_cols, spread_by=["doc", "start"])
        .filter(position != F.col("first"))
        .groupBy("doc")
        .agg(
            documents.merge_windows(F.collect_set("start"), window_lines).alias(
                "ranges"
            )
        )
    )


def _remove_line_ranges(lines: Column, ranges: Column) -> Column:
    def expand_ranges(non_blank: Column) -> Column:
        return F.flatten(
            F.transform(
                ranges,
                lambda r: F.slice(non_blank, r["start"] + 1, r["end"] - r["start"]),
            )
        )

    retained_indexes = F.array_except(
        documents.window_starts(lines, 1), let(_non_blank_indexes(lines), expand_ranges)
    )
    return F.array_join(F.transform(retained_indexes, lambda index: lines[index]), "\n")


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove from ``text`` the lines of any window that occurs earlier in the corpus.

    A window is ``window_lines`` consecutive lines, compared after trimming whitespace. Blank lines
    are skipped and always preserved. Occurrences are ordered by ``doc_id``, then line number, so
    duplicates within a document are also removed. Every row is returned, with ``n_lines_removed``
    added or replaced and its other columns unchanged.

    Null and empty texts, and texts shorter than a window, are unchanged. Null ids sort last.
    Different texts with the same id are ordered by digest. Rows with the same id and text are
    treated as one document and get the same result. Runtime is linear in the length of a text.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        ranges = result["ranges"]
        deduplicated_text = let(
            _split_lines(), lambda lines: _remove_line_ranges(lines, ranges)
        )
        return {
            "text": F.when(ranges.isNull(), F.col("text")).otherwise(deduplicated_text),
            "n_lines_removed": F.zeroifnull(documents.covered_length(ranges)),
        }

    return documents.join_document_results(
        docs, find_repeated_ranges(docs, window_lines), build_output_columns
    )
