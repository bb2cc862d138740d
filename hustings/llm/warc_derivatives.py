"""Derive metadata records and plain-text conversion records from WARC responses.

Both reference their source response and each other. Their IDs are derived deterministically from
that response, so task retries and reruns produce identical bytes. No shuffle is required.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hustings.llm import html_pages, warc_records
from hustings.llm.html_pages import Page
from hustings.llm.warc_records import MAX_VALUE_BYTES, MalformedRecord, Message

_SLICE_BYTES = 4_000_000
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}


class Derivative(NamedTuple):
    """An output row of ``build_derivatives``."""

    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    concurrent_to: str | None = None
    target_uri: str | None = None
    source_block_digest: str | None = None
    source_payload_digest: str | None = None
    block_digest: str | None = None
    problem: str | None = None
    record: bytes | None = None


_SCHEMA = pa.schema(
    [
        (name, pa.binary() if name == "record" else pa.string())
        for name in Derivative._fields
    ]
)


def _read_content(response: Message, max_inflated_bytes: int) -> Page | None:
    """Parse an HTML or plain-text response into a ``Page``; return None for other content."""
    if not response.first_line.startswith("HTTP/"):
        raise MalformedRecord("the block is not an HTTP response")
    content_type = response.fields.get("content-type", "").lower()
    if content_type and not content_type.startswith((*_HTML_TYPES, "text/plain")):
        return None
    text = html_pages.decode(
        warc_records.content(response, max_inflated_bytes), content_type
    )
    if content_type.startswith("text/plain"):
        return Page(text, None, [], [])
    return (
        html_pages.parse_page(text)
        if content_type or text.lstrip().startswith("<")
        else None
    )


def _check_digests(source: Message, response: Message) -> str | None:
    if (
        warc_records.matches_digest(source.body, source.fields.get("warc-block-digest"))
        is False
    ):
        return "the block does not match its digest"
    payload_digest = source.fields.get("warc-payload-digest")
    # Crawlers differ on whether the payload is hashed before or after transfer decoding.
    payloads = (response.body, warc_records.decode_chunked_body(response))
    if all(
        warc_records.matches_digest(payload, payload_digest) is False
        for payload in payloads
    ):
        return "the payload does not match its digest"
    return None


def _build_metadata_json(
    source: Message, response: Message, page: Page | None, digests: list[str]
) -> str:
    metadata = {
        "WARC-Version": source.first_line,
        "WARC-Headers": source.headers,
        "Block-Digest": digests[0],
        "Payload-Digest": digests[1],
        "Payload-Length": len(response.body),
        "HTTP-Status-Line": response.first_line,
        "HTTP-Headers": response.headers,
    }
    if page:
        metadata |= {"Title": page.title, "Metas": page.metas, "Links": page.links}
    return json.dumps(metadata)


def _derive_records(data: bytes, max_inflated_bytes: int) -> list[Derivative]:
    try:
        source = warc_records.parse_record(data)
    except MalformedRecord as error:
        fields = warc_records.parse_message(data).fields
        source_id, uri = fields.get("warc-record-id"), fields.get("warc-target-uri")
        return [Derivative(refers_to=source_id, target_uri=uri, problem=str(error))]
    if source.fields.get("warc-type", "").lower() != "response":
        return []
    response = warc_records.parse_message(source.body)
    page, problem = None, _check_digests(source, response)
    try:
        page = _read_content(response, max_inflated_bytes)
    except MalformedRecord as error:
        problem = problem or str(error)

    source_id, uri = (
        source.fields["warc-record-id"],
        source.fields.get("warc-target-uri") or None,
    )
    digests = [
        source.fields.get("warc-block-digest") or warc_records.digest(source.body),
        source.fields.get("warc-payload-digest") or warc_records.digest(response.body),
    ]
    text_by_type = {"metadata": _build_metadata_json(source, response, page, digests)}
    if page:
        text_by_type["conversion"] = page.text
    record_ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {digests[0]} {warc_type}').urn}>"
        for warc_type in text_by_type
    }

    def build_derivative(warc_type: str) -> Derivative:
        block = text_by_type[warc_type].encode(errors="replace")
        sibling_id = record_ids.get(
            "conversion" if warc_type == "metadata" else "metadata"
        )
        block_digest = warc_records.digest(block)
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_ids[warc_type],
            "WARC-Date": source.fields.get("warc-date"),
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Refers-To-Block-Digest": digests[0],
            "WARC-Refers-To-Payload-Digest": digests[1],
            # The WARC standard allows this header in metadata records, but not conversion records.
            "WARC-Concurrent-To": sibling_id if warc_type == "metadata" else None,
            "WARC-Block-Digest": block_digest,
            "Content-Type": _CONTENT_TYPES[warc_type],
        }
        record = warc_records.format_record(headers, block)
        return Derivative(
            warc_type,
            record_ids[warc_type],
            source_id,
            sibling_id,
            uri,
            *digests,
            block_digest,
            problem,
            record,
        )

    return [build_derivative(warc_type) for warc_type in text_by_type]


def _iter_derivative_batches(
    records: pa.Array, max_inflated_bytes: int
) -> Iterator[list[tuple]]:
    """Yield ``(source_index, *derivative)`` tuples in batches of a few megabytes."""
    buffer, buffered_bytes = [], 0
    for source_index, record in enumerate(records):
        for derivative in _derive_records(record.as_py() or b"", max_inflated_bytes):
            buffer.append((source_index, *derivative))
            buffered_bytes += len(derivative.record or b"")
        if buffer and (
            buffered_bytes > _SLICE_BYTES or source_index + 1 == len(records)
        ):
            yield buffer
            buffer, buffered_bytes = [], 0


def build_derivatives(
    records: DataFrame,
    keep: Sequence[str] = (),
    max_inflated_bytes: int = MAX_VALUE_BYTES,
) -> DataFrame:
    """Return one ``Derivative`` row per record derived from the binary WARC ``record`` column.

    Every response produces a ``metadata`` record: JSON with all its WARC and HTTP headers in order,
    its digests, and the page's title, meta tags and links. HTML and plain text also produce a
    ``conversion`` record with the full text, which is empty for an empty page. Source digests are
    verified and kept as declared, or computed if missing. Other record types are skipped. Use
    ``warc_files.write_records`` to write the result as WARC files.

    A null, empty or malformed record produces one row with the error in ``problem``, plus its ID
    and target URI if present. Digest mismatches and undecodable bodies are also reported there,
    alongside whatever could be derived. So are bodies that decompress to more than
    ``max_inflated_bytes``, which can be lowered to guard against decompression bombs. Records are
    not deduplicated, and empty input produces no rows. Columns in ``keep`` are passed through as
    the leading columns; on a name collision, the output column takes precedence.
    """
    keep = [name for name in keep if name.lower() not in _SCHEMA.names]
    source_df = records.select(*keep, F.col("record").cast("binary"))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for derived_rows in _iter_derivative_batches(
                batch["record"], max_inflated_bytes
            ):
                source_indices, *columns = zip(*derived_rows)
                derived_cols = [
                    pa.array(values, field.type)
                    for values, field in zip(columns, _SCHEMA)
                ]
                passthrough_cols = [
                    column.take([*source_indices]) for column in batch.columns[:-1]
                ]
                yield pa.record_batch(
                    [*passthrough_cols, *derived_cols], names=[*keep, *_SCHEMA.names]
                )

    fields = [*source_df.schema.fields[:-1], *from_arrow_schema(_SCHEMA)]
    return source_df.mapInArrow(process_partition, StructType(fields))
