"""Recover records from a corrupt compressed archive that a standard gzip reader cannot finish.

Crawlers compress each record as a separate gzip member, so a flipped bit or an interrupted write
corrupts only one member. The next member is located by its magic bytes and decompressed prefix.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Generator, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame

from hustings.llm.warc_records import RECORD_END

_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_SIGNATURE = re.compile(rb"\x1f\x8b\x08")
_RECORD_START = b"WARC/1."
_DECOMPRESS_CHUNK_BYTES = 16_384
_SLICE_BYTES = 2**23


def _decompress_until_error(decompressor, chunk: memoryview) -> Iterator[bytes]:
    """Decompress byte by byte up to the first error. A single call would lose all the output."""
    with suppress(zlib.error):
        for offset in range(len(chunk)):
            yield decompressor.decompress(chunk[offset : offset + 1])


def _decompress_member(
    data: memoryview, offset: int, buffer: bytearray
) -> Generator[bytes, None, int]:
    """Decompress a member into ``buffer``, flushing each part as soon as the next record starts.

    Returns the member's end offset, or 0 if it is corrupt.
    """
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    boundary = RECORD_END + _RECORD_START
    is_corrupt = False
    while not (decompressor.eof or is_corrupt) and (
        chunk := data[offset : offset + _DECOMPRESS_CHUNK_BYTES]
    ):
        snapshot = decompressor.copy()
        search_start = max(0, len(buffer) - len(boundary))
        try:
            buffer += decompressor.decompress(chunk)
        except zlib.error:
            buffer += b"".join(_decompress_until_error(snapshot, chunk))
            is_corrupt = True
        offset += len(chunk) - len(decompressor.unused_data)
        while (end := buffer.find(boundary, search_start)) >= 0:
            yield bytes(buffer[: end + len(RECORD_END)])
            del buffer[: end + len(RECORD_END)]
            search_start = 0
    return offset if decompressor.eof else 0


def _find_next_member(data: memoryview, after: int) -> int:
    """Return the offset of the next member that holds a record, skipping gzipped HTTP bodies."""
    for signature in _SIGNATURE.finditer(data, after + 1):
        chunk = data[signature.start() : signature.start() + _DECOMPRESS_CHUNK_BYTES]
        with suppress(zlib.error):
            prefix = zlib.decompressobj(_GZIP_WINDOW).decompress(
                chunk, len(_RECORD_START)
            )
            if prefix == _RECORD_START:
                return signature.start()
    return len(data)


class LostRecord(bytes):
    """The recoverable headers of a record lost to a corrupt or truncated gzip member."""


def iter_archive_parts(data: memoryview) -> Iterator[bytes]:
    """Yield decompressed bytes split at record boundaries, with a ``LostRecord`` for each gap."""
    offset, buffer = 0, bytearray()
    while offset < len(data):
        end = yield from _decompress_member(data, offset, buffer)
        if not end:
            yield LostRecord(buffer.partition(RECORD_END)[0] + RECORD_END)
            buffer.clear()
        elif buffer.endswith(RECORD_END):
            yield bytes(buffer)
            buffer.clear()
        offset = end or _find_next_member(data, offset)
    if buffer:
        yield bytes(buffer + RECORD_END)


def salvage_parts(files: DataFrame) -> DataFrame:
    """Decompress each file's ``content`` into ordered rows of ``path``, ``part`` and ``is_lost``.

    A task holds one file's compressed bytes and a few megabytes of decompressed output in memory.
    """

    def to_record_batch(path: str, parts: list[bytes]) -> pa.RecordBatch:
        is_lost = [isinstance(part, LostRecord) for part in parts]
        return pa.record_batch(
            {"path": [path] * len(parts), "part": parts, "is_lost": is_lost}
        )

    def salvage_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path, content in (row for batch in batches for row in zip(*batch.columns)):
            parts, n_bytes = [], 0
            for part in iter_archive_parts(memoryview(content.as_buffer()).cast("B")):
                parts.append(part)
                if (n_bytes := n_bytes + len(part)) > _SLICE_BYTES:
                    yield to_record_batch(path.as_py(), parts)
                    parts, n_bytes = [], 0
            if parts:
                yield to_record_batch(path.as_py(), parts)

    schema = "path string, part binary, is_lost boolean"
    return files.select("path", "content").mapInArrow(salvage_partition, schema)
