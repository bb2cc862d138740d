"""Read WARC files into a binary ``record`` column using built-in Spark expressions.

Files are split into *parts* wherever a blank line is followed by a version line. Almost always,
each part is one record that matches its declared length. A first pass finds the files where this
does not hold, because a record is corrupt or has other records nested in its block. Only their
parts are materialized, assigned byte offsets and reassembled. The result is therefore independent
of input splits, and no task reads ahead based on a length that may be wrong. The same pass finds
corrupt gzip files, and only those are decompressed in Python.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm import gzip_salvage, tasks
from hustings.llm.warc_records import RECORD_END
from hustings.operators.skew import with_preceding_max, with_preceding_sum
from hustings.sources import folders
from hustings.sources.folders import materialize

_MEMBER_END = b"\x00"
_COMPRESSED_BATCH_BYTES = 2**19
_VERSION_PREFIX = b"WARC/1."
_CONTENT_LENGTH_PATTERN = r"(?im)^Content-Length[ \t]*:[ \t]*([0-9]{1,18})[ \t]*$"
_VERSION_LINE_LOOKAHEAD = r"(?=WARC/1\.[01]\r?\n)"

# Maps each byte to one character, so string functions can split and join arbitrary binary data.
_RAW_BYTES_ENCODING = "ISO-8859-1"


def _restore_delimiters(lines: DataFrame) -> DataFrame:
    """Return each ``file`` and ``part``, restoring the delimiter bytes stripped from both ends."""
    line = F.col("value").cast("binary")
    prefix = F.when(F.startswith(line, F.lit(b"WARC/")), F.lit(b"")).otherwise(
        F.lit(_VERSION_PREFIX)
    )
    return lines.select("file", F.concat(prefix, line, F.lit(RECORD_END)).alias("part"))


def _part_size() -> Column:
    """Return a part's size in bytes, excluding a duplicate terminator.

    ``_restore_delimiters`` adds one to the last part of each file.
    """
    has_double_terminator = F.endswith("part", F.lit(2 * RECORD_END))
    return F.length("part") - F.when(has_double_terminator, len(RECORD_END)).otherwise(
        0
    )


def _declared_size() -> Column:
    """Return the record's size in bytes from a part's headers, or null if they give no length."""
    header = F.substring_index(F.col("part").cast("string"), RECORD_END.decode(), 1)
    content_length = F.regexp_extract(header, _CONTENT_LENGTH_PATTERN, 1).try_cast(
        "long"
    )
    return F.octet_length(header) + content_length + 2 * len(RECORD_END)


def _is_complete_record() -> Column:
    declared_size = F.coalesce(_declared_size(), F.lit(-1))
    return F.array_contains(F.array(F.length("part"), _part_size()), declared_size)


def _parts_to_records(parts: DataFrame) -> DataFrame:
    """Trim extra terminators, reparsing headers only for parts that end in two terminators."""
    has_extra_terminator = (_part_size() < F.length("part")) & (
        _declared_size() == _part_size()
    )
    record = F.when(
        has_extra_terminator, F.substring("part", 1, _part_size())
    ).otherwise(F.col("part"))
    return parts.select(record.alias("record"))


def _split_irregular_parts(parts: DataFrame) -> DataFrame:
    """Add a ``place`` sort key and re-split irregular parts at version lines.

    Truncated records have no terminator, so the initial split misses those boundaries.
    """
    split_text = F.split(F.decode("part", _RAW_BYTES_ENCODING), _VERSION_LINE_LOOKAHEAD)
    split_bytes = F.transform(
        split_text, lambda text: F.encode(text, _RAW_BYTES_ENCODING)
    )
    fragments = F.posexplode(
        F.when(_is_complete_record(), F.array("part")).otherwise(split_bytes)
    )
    return (
        parts.withColumn("line", F.monotonically_increasing_id())
        .select("file", "line", fragments.alias("index", "part"))
        .select(
            "file.path", F.struct("file.block", "line", "index").alias("place"), "part"
        )
    )


def _find_enclosing_records(fragments: DataFrame) -> DataFrame:
    """Map each fragment within another record's block to that record's ``place``, as ``owner``.

    A declared length is trusted only if it ends exactly on a fragment boundary.
    """
    window_keys = (["path"], ["place"])
    start = F.col("start")
    size_cols = {
        "length": F.length("part"),
        "size": _part_size(),
        "declared": _declared_size(),
    }
    sizes_df = materialize(fragments.withColumns(size_cols).drop("part"))
    offsets_df = materialize(
        with_preceding_sum(sizes_df, "start", "length", *window_keys)
    )
    end_offsets = offsets_df.selectExpr(
        "path", "explode(array(start + length, start + size)) AS end"
    )
    spans = materialize(
        offsets_df.filter("declared > length")
        .withColumn("end", start + F.col("declared"))
        .join(end_offsets, ["path", "end"], "left_semi")
    )
    outermost_spans = (
        with_preceding_max(spans, "reached", "end", *window_keys)
        .filter(start >= F.zeroifnull("reached"))
        .select("path", "place", F.struct("end", "place").alias("claim"))
    )
    offsets_with_spans = materialize(
        offsets_df.join(outermost_spans, ["path", "place"], "left")
    )
    return (
        with_preceding_max(offsets_with_spans, "last", "claim", *window_keys)
        .filter(start < F.col("last.end"))
        .select("path", "place", F.col("last.place").alias("owner"))
    )


def _reassemble_records(parts: DataFrame) -> DataFrame:
    fragments = materialize(_split_irregular_parts(parts))
    sorted_parts = F.sort_array(F.collect_list(F.struct("place", "part")))["part"]
    decoded_parts = F.transform(
        sorted_parts, lambda part: F.decode(part, _RAW_BYTES_ENCODING)
    )
    return (
        fragments.join(_find_enclosing_records(fragments), ["path", "place"], "left")
        .groupBy("path", F.coalesce("owner", "place"))
        .agg(
            F.encode(F.array_join(decoded_parts, ""), _RAW_BYTES_ENCODING).alias("part")
        )
        .select("part")
    )


def _read_delimited_text(
    spark: SparkSession, path: str, stop_at_damage: bool = False
) -> DataFrame:
    """Read text split at record boundaries. Corrupt gzip fails unless ``stop_at_damage`` is set."""
    file_col = F.expr(
        "named_struct('path', _metadata.file_path, 'block', _metadata.file_block_start)"
    )
    reader = spark.read.option("ignoreCorruptFiles", stop_at_damage)
    return reader.text(
        path, lineSep=(RECORD_END + _VERSION_PREFIX).decode()
    ).withColumn("file", file_col)


def _find_irregular_files(
    lines: DataFrame, gzip_files: DataFrame
) -> tuple[list[str], list[str]]:
    """Return the paths needing reassembly and the gzip paths whose last record was not reached."""
    is_last = (
        _declared_size().eqNullSafe(F.length("part") - len(RECORD_END))
        & _is_complete_record()
    )
    scanned_files = (
        _restore_delimiters(lines)
        .groupBy("file.path")
        .agg(
            F.bool_and(_is_complete_record()).alias("is_even"),
            F.bool_or(is_last).alias("has_end"),
        )
    )
    gzip_paths = gzip_files.selectExpr(
        "_metadata.file_path AS path", "true AS is_compressed"
    )
    files = scanned_files.join(gzip_paths, "path", "full").fillna(False)
    irregular_files = files.filter("NOT (is_even AND has_end)")
    # Safe to collect: Spark's file listing already holds these paths on the driver.
    is_corrupt = dict(
        irregular_files.selectExpr("path", "is_compressed AND NOT has_end").collect()
    )
    return [path for path in is_corrupt if not is_corrupt[path]], [
        path for path in is_corrupt if is_corrupt[path]
    ]


def _salvage_records(files: DataFrame) -> DataFrame:
    """Recover records from corrupt gzip files.

    Headers of lost records skip reassembly, where their declared length could span other records.
    """
    parts = materialize(gzip_salvage.salvage_parts(files))
    if parts.filter(~F.col("is_lost") & ~_is_complete_record()).isEmpty():
        return parts.select("part")
    file_col = F.struct("path", F.lit(0).alias("block")).alias("file")
    reassembled = _reassemble_records(
        parts.filter("NOT is_lost").select(file_col, "part")
    )
    return reassembled.union(parts.filter("is_lost").select("part"))


def read_records(
    spark: SparkSession, path: str, max_salvaged_bytes: int = 1_500_000_000
) -> DataFrame:
    """Read all records from ``.warc`` or ``.warc.gz`` files. Uncompressed files are splittable.

    A record containing nested records is returned intact. A truncated record, or one with a wrong
    or missing length, is returned with its available bytes so that parsing reports the error; later
    records are unaffected. Duplicates are preserved. Empty files produce no rows.

    If the gzip stream is corrupt, the interrupted record is returned without its block and reported
    the same way. Reading resumes at the next gzip member that starts a record. Earlier records in
    the corrupt member are returned as decompressed and can only be verified by their digests. A
    corrupt file is loaded into a single task's memory, so one larger than ``max_salvaged_bytes``
    fails the job instead.
    """
    gzip_files = spark.read.load(path, "binaryFile", pathGlobFilter="*.gz")
    salvageable = gzip_files.filter(F.col("length") <= max_salvaged_bytes)
    irregular_paths, corrupt_paths = _find_irregular_files(
        _read_delimited_text(spark, path, stop_at_damage=True), salvageable
    )
    lines = _read_delimited_text(spark, path)
    file_path = F.col("_metadata.file_path")
    parts = _restore_delimiters(
        lines.filter(~file_path.isin(irregular_paths + corrupt_paths))
    ).select("part")
    if irregular_paths:
        parts = parts.union(
            _reassemble_records(
                _restore_delimiters(lines.filter(file_path.isin(irregular_paths)))
            )
        )
    if corrupt_paths:
        parts = parts.union(
            _salvage_records(gzip_files.filter(file_path.isin(corrupt_paths)))
        )
    return _parts_to_records(parts)


def _compress_record(record: bytes) -> bytes:
    """Compress a record as a gzip member, ensuring the output ends with ``_MEMBER_END``.

    A member ends with the most significant byte of its uncompressed size. At 16 MiB and above that
    byte is nonzero, so an empty member is appended.
    """
    member = gzip.compress(record, compresslevel=6, mtime=0)
    return (
        member if member.endswith(_MEMBER_END) else member + gzip.compress(b"", mtime=0)
    )


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield rows of concatenated gzip members, each without its trailing ``_MEMBER_END``.

    Nulls are dropped here because an upstream filter would make Spark compute every record twice.
    """
    for batch in tasks.slice_batches(batches, "record", _COMPRESSED_BATCH_BYTES):
        if members := b"".join(
            map(_compress_record, batch["record"].drop_null().to_pylist())
        ):
            yield pa.record_batch({"unclosed": [members.removesuffix(_MEMBER_END)]})


def write_records(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write a new directory of ``.warc.gz`` files, or ``.warc`` files if ``compression="none"``.

    Each record is a separate gzip member, so archive tools can seek to it by offset. Null records
    are skipped. Files are renamed to their final extension once all of them have been written.
    """
    if compression == "gzip":
        terminator, suffix = _MEMBER_END, ".warc.gz"
        output_df = records.select("record").mapInArrow(
            _compress_batches, "unclosed binary"
        )
    elif compression == "none":
        terminator, suffix = RECORD_END, ".warc"
        unterminated = F.substring("record", 1, F.length("record") - len(terminator))
        output_df = records.filter(F.col("record").isNotNull()).select(
            unterminated.alias("unclosed")
        )
    else:
        raise ValueError("compression must be gzip or none")

    # Spark's text writer appends lineSep to every row, which restores the stripped terminator.
    output_df.select(F.col("unclosed").cast("string")).write.text(
        path, "none", lineSep=terminator.decode()
    )

    spark = records.sparkSession
    for name in folders.list_folder(spark, path):
        if name.endswith(".txt"):
            folders.move(
                spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}{suffix}"
            )
