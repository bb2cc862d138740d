"""Parse and serialize WARC records (ISO 28500), and decode the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

RECORD_END = b"\r\n\r\n"

# Maximum size of a single Spark value, in bytes.
MAX_VALUE_BYTES = 2**31 - 1

_GZIP_MAGIC = b"\x1f\x8b"
_DECOMPRESS_CHUNK_BYTES = 16_384
_BLANK_LINE = re.compile(rb"\n\r?\n")
_CHUNK_SIZE = re.compile(rb"\s*([0-9A-Fa-f]+)[^\n]*\n")


class MalformedRecord(ValueError):
    """Raised when a record cannot be parsed or decoded."""


class Message(NamedTuple):
    """A WARC record or HTTP response. ``fields`` maps lowercase header names to their values."""

    first_line: str
    headers: list[tuple[str, str]]
    fields: dict[str, str]
    body: bytes


def parse_message(data: bytes) -> Message:
    """Parse a message into headers and body, preserving header order, case and duplicates."""
    header_bytes, *body = _BLANK_LINE.split(data, 1)
    try:
        first_line, *lines = header_bytes.decode().split("\n")
    except UnicodeDecodeError:
        first_line, *lines = header_bytes.decode("latin-1").split("\n")
    headers: list[tuple[str, str]] = []
    for line in lines:
        name, colon, value = line.partition(":")
        if headers and line.startswith((" ", "\t")):
            headers[-1] = (headers[-1][0], f"{headers[-1][1]} {line.strip()}")
        elif colon:
            headers.append((name.strip(), value.strip()))
    fields = {name.lower(): value for name, value in headers}
    return Message(first_line.strip(), headers, fields, b"".join(body))


def _parse_content_length(record: Message) -> int | None:
    length = record.fields.get("content-length", "")
    return int(length) if length.isdecimal() and len(length) < 20 else None


def parse_record(data: bytes) -> Message:
    """Parse and validate a WARC record, trimming the body to its content block."""
    record = parse_message(data)
    length = _parse_content_length(record)
    if not record.first_line.startswith("WARC/"):
        raise MalformedRecord("not a WARC record")
    if length is None or not record.fields.get("warc-record-id"):
        raise MalformedRecord("no Content-Length or no WARC-Record-ID")
    if len(record.body) < length:
        raise MalformedRecord("the block is shorter than its Content-Length")
    if record.body[length:].strip(b"\r\n"):
        raise MalformedRecord("the block is longer than its Content-Length")
    return record._replace(body=record.body[:length])


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None or empty."""
    lines = "".join(
        [f"{name}: {value}\r\n" for name, value in headers.items() if value]
    )
    header_text = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header_text.encode(), block, RECORD_END])


def digest(data: bytes) -> str:
    """Return the digest in the ``sha1:<base32>`` format used by web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def matches_digest(data: bytes, expected_digest: str | None) -> bool | None:
    """Check data against a hex or Base32 digest; return None if it is missing or unsupported."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    if len(value) == 2 * len(actual) and not value.endswith("="):
        return value == actual.hex()
    return value.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def decode_chunked_body(response: Message) -> bytes:
    """Decode chunked transfer encoding, returning the body unchanged if it is not validly chunked.

    Crawlers often decode the body but keep the Transfer-Encoding header.
    """
    body, chunks, offset = response.body, [], 0
    if "chunked" in response.fields.get("transfer-encoding", "").lower():
        while offset < len(body) and (size_match := _CHUNK_SIZE.match(body, offset)):
            offset = size_match.end() + int(size_match[1], 16)
            if offset == size_match.end():
                return b"".join(chunks)
            chunks.append(body[size_match.end() : offset])
    return body


def _decompress_body(body: bytes, encoding: str, max_bytes: int) -> bytes:
    """Decompress and concatenate all members of a compressed body in linear time."""
    has_header = encoding != "deflate" or body[:1] == b"\x78"
    wbits = 32 + zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS
    decompressor = zlib.decompressobj(wbits)
    decompressed = bytearray()
    offset = 0
    while not decompressor.eof:
        if not (chunk := body[offset : offset + _DECOMPRESS_CHUNK_BYTES]):
            raise MalformedRecord("the compressed body is cut short")
        try:
            decompressed += decompressor.decompress(chunk)
        except zlib.error as error:
            raise MalformedRecord(f"the body is not valid {encoding}") from error
        if len(decompressed) > max_bytes:
            raise MalformedRecord("the compressed body inflates too far")
        offset += len(chunk) - len(decompressor.unused_data)
        if decompressor.eof and body.startswith(_GZIP_MAGIC, offset):
            decompressor = zlib.decompressobj(wbits)
    return bytes(decompressed)


def content(response: Message, max_inflated_bytes: int = MAX_VALUE_BYTES) -> bytes:
    """Return the full response body after transfer decoding and decompression."""
    body = decode_chunked_body(response)
    encoding = response.fields.get("content-encoding", "").lower()
    is_gzip = encoding in ("gzip", "x-gzip")
    if encoding in ("", "identity") or is_gzip and not body.startswith(_GZIP_MAGIC):
        return body
    if not is_gzip and encoding != "deflate":
        raise MalformedRecord(f"unknown content encoding {encoding}")
    return _decompress_body(body, encoding, max_inflated_bytes)
