"""Tests for derived WARC records: links, headers, digests, text extraction and file round trips.

All responses, including the corrupt ones, are synthetic.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import random
import re
import zlib
from collections import Counter
from email.parser import BytesParser
from html.parser import HTMLParser

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hustings.llm import gzip_salvage, html_pages, jobs, warc_files, warc_records
from hustings.llm.warc_derivatives import build_derivatives
from tests.events import recorded
from tests.llm.corpus import generate_text, read_stored_rows

PAGE = b"""<!DOCTYPE html><title>A &amp; B</title><meta name=robots content='none'>
<script>var p = "</p>";</script><!-- <p>hidden --><p title="a > b">One <b>bo</b>ld
   word<br>2 < 3<a HREF="/next?a=1&amp;b=2">Next</a><img src=pic.png>"""


def response(name, body=PAGE, http="Content-Type: text/html", warc="", kind="response"):
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + body
    header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{name}>\r\n{warc}"
        f"WARC-Date: 2020-02-03T04:05:06Z\r\nWARC-Target-URI: http://example.org/{name}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def adjust_content_length(record, delta):
    return re.sub(
        rb"(?<=Length: )\d+",
        lambda match: b"%d" % (int(match[0]) + delta),
        record,
        count=1,
    )


def session_with_split_size(spark, n_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", n_bytes)
    return session


def table(spark, records):
    return spark.createDataFrame(pa.table({"record": pa.array(records, pa.binary())}))


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_and_verify_record(record):
    """Verify a record's framing and block digest, then return its headers and block."""
    raw_headers, rest = record.split(b"\r\n\r\n", 1)
    headers = BytesParser().parsebytes(raw_headers.removeprefix(b"WARC/1.1\r\n"))
    block = rest[: int(headers["Content-Length"])]
    assert rest[len(block) :] == b"\r\n\r\n" and headers["WARC-Block-Digest"] == sha1(
        block
    )
    return headers, block


def test_derived_records_are_linked_and_preserve_source_headers(spark):
    http = "Content-Type: text/html\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2;\r\n folded"
    source = response(
        "a", http=http, warc=f"WARC-Payload-Digest: {sha1(PAGE)}\r\nX-Crawl: 7\r\n"
    )
    rows = build_derivatives(table(spark, [source])).collect()
    (metadata, metadata_json), (conversion, text) = (
        parse_and_verify_record(row.record) for row in rows
    )
    assert text == b"A & B\nOne bold word\n2 < 3Next"
    for headers, row in zip((metadata, conversion), rows):
        assert (
            headers["WARC-Refers-To"] == row.refers_to == "<urn:a>"
            and row.problem is None
        )
        assert (headers["WARC-Type"], headers["WARC-Record-ID"]) == row[:2]
        assert headers["WARC-Target-URI"] == "http://example.org/a"
        assert headers["WARC-Date"] == "2020-02-03T04:05:06Z"
        assert (
            headers["WARC-Refers-To-Payload-Digest"]
            == row.source_payload_digest
            == sha1(PAGE)
        )
    assert (
        metadata["WARC-Concurrent-To"]
        == conversion["WARC-Record-ID"]
        != rows[0].record_id
    )
    fields = json.loads(metadata_json)
    assert fields["Block-Digest"] == sha1(source.split(b"\r\n\r\n", 1)[1][:-4])
    assert ["X-Crawl", "7"] in fields["WARC-Headers"] and fields["Title"] == "A & B"
    assert fields["HTTP-Headers"][1:] == [
        ["Set-Cookie", "a=1"],
        ["Set-Cookie", "b=2; folded"],
    ]
    assert fields["Metas"] == [{"name": "robots", "content": "none"}]
    assert [link["url"] for link in fields["Links"]] == ["/next?a=1&b=2", "pic.png"]


def test_handles_encodings_and_edge_case_records(spark):
    plain_header = "Content-Type: text/plain"
    long_text = generate_text(0, 200_000)
    gzipped = gzip.compress(b"zip")
    chunked = b"3\r\n%b\r\n%x;x=y\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:3],
        len(gzipped) - 3,
        gzipped[3:],
    )
    gzip_headers = f"{plain_header}\r\nContent-Encoding: gzip"
    records = [
        response("gzip", chunked, f"{gzip_headers}\r\nTransfer-Encoding: chunked"),
        response(
            "deflate",
            zlib.compress(b"flat"),
            f"{plain_header}\r\nContent-Encoding: deflate",
        ),
        response("latin", b"<meta charset=latin-1>\xe9"),
        response("unknown", b"caf\xc3\xa9\xff", f"{plain_header}; charset=nonsense"),
        *[response("empty", b""), response("long", long_text.encode())],
        *[response("twice", b"2")] * 2,
        response("image", b"\x89PNG", "Content-Type: image/png"),
        response("broken", gzipped[:-9], gzip_headers),
        response("altered", b"x", warc=f"WARC-Block-Digest: {sha1(b'other')}\r\n"),
        *[
            response("request", kind="request"),
            None,
            b"",
            b"\xff junk",
            response("cut")[:-30],
        ],
    ]
    source_df = table(spark, records).withColumns(
        {"problem": F.lit(1), "crawl": F.lit("May")}
    )
    rows = build_derivatives(source_df, keep=["crawl", "problem"]).collect()
    texts = [
        (r.refers_to, parse_and_verify_record(r.record)[1])
        for r in rows
        if r.warc_type == "conversion"
    ]
    assert [(urn[5:-1], text.decode()) for urn, text in texts] == [
        *[("gzip", "zip"), ("deflate", "flat"), ("latin", "é"), ("unknown", "café�")],
        *[
            ("empty", ""),
            ("long", long_text),
            ("twice", "2"),
            ("twice", "2"),
            ("altered", "x"),
        ],
    ]
    assert Counter(row.warc_type for row in rows) == {
        "metadata": 11,
        "conversion": 9,
        None: 4,
    }
    problem_ids = {row.refers_to for row in rows if row.problem}
    assert problem_ids == {"<urn:broken>", "<urn:altered>", "<urn:cut>", None}
    assert len({row for row in rows if row.refers_to == "<urn:twice>"}) == 2
    assert {row.crawl for row in rows} == {"May"}


def test_empty_input_produces_no_derivatives(spark):
    assert build_derivatives(table(spark, [])).isEmpty()


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_records_round_trip_through_files(spark, tmp_path, compression):
    session = session_with_split_size(spark, 5_000)
    nested = response(
        "archive", response("inner") * 2, "Content-Type: application/warc"
    )
    records = [
        nested,
        *[response(n, bytes(range(256)) + b"\r\n" * (n % 4)) for n in range(60)],
    ]
    warc_files.write_records(
        table(session, records).coalesce(1), f"{tmp_path}/w", compression
    )
    (part,) = (tmp_path / "w").glob("part-*")
    decompress = gzip.decompress if compression == "gzip" else bytes
    assert decompress(part.read_bytes()) == b"".join(records)
    reloaded = warc_files.read_records(session, f"{tmp_path}/w").collect()
    assert sorted(row.record for row in reloaded) == sorted(records)


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    records = [response("a"), response("huge", b"0" * 2**24), response("b", b"")]
    warc_files.write_records(
        table(spark, [*records, None]).coalesce(1), f"{tmp_path}/w"
    )
    (part,) = (tmp_path / "w").glob("part-*.warc.gz")
    remaining, members = part.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [sha1(member) for member in members if member] == [*map(sha1, records)]
    reloaded = warc_files.read_records(spark, f"{tmp_path}/w").collect()
    assert [sha1(row.record) for row in reloaded] == [*map(sha1, records)]


def test_empty_input_round_trips_through_files(spark, tmp_path):
    warc_files.write_records(table(spark, []), f"{tmp_path}/w")
    assert warc_files.read_records(spark, f"{tmp_path}/w").isEmpty()


def test_job_derives_records_from_archive_directory(spark, tmp_path):
    (tmp_path / "one.warc").write_bytes(
        response("a") + response("asked", kind="request")
    )
    (tmp_path / "two.warc.gz").write_bytes(
        b"".join(gzip.compress(response(n)) for n in "bc")
    )
    rows = jobs.derived_records(spark, str(tmp_path)).collect()
    assert sorted((row.refers_to, row.warc_type) for row in rows) == [
        (f"<urn:{name}>", warc_type)
        for name in "abc"
        for warc_type in ("conversion", "metadata")
    ]


def test_corrupt_record_is_reported_without_affecting_others(spark, tmp_path):
    corruptions = {
        **{
            f"by{n}": lambda record, n=n: adjust_content_length(record, n)
            for n in (-10, 10, 3_000, 10**9)
        },
        "truncated": lambda record: record[:-100],
        "unmeasured": lambda record: record.replace(b"Content-Length", b"Size"),
    }
    for name, corrupt in corruptions.items():
        records = [response(f"{name}:{n}") for n in range(100)]
        records[1] = corrupt(records[1])
        (tmp_path / f"{name} 100%.warc.gz").write_bytes(
            b"".join(map(gzip.compress, records))
        )
    rows = jobs.derived_records(spark, str(tmp_path)).collect()
    intact_ids = [
        f"<urn:{name}:{n}>" for name in corruptions for n in range(100) if n != 1
    ]
    assert sorted(
        row.refers_to for row in rows if row.warc_type == "conversion"
    ) == sorted(intact_ids)
    problem_ids = sorted(row.refers_to for row in rows if row.problem)
    assert problem_ids == sorted(f"<urn:{name}:1>" for name in corruptions)


def corrupt_byte(data, offset):
    return data[:offset] + bytes([data[offset] ^ 0x55]) + data[offset:][1:]


def test_corrupt_gzip_member_loses_only_its_own_record(spark, tmp_path):
    corruptions = {
        "signature": (0, lambda member: corrupt_byte(member, 0)),
        "checksum": (1, lambda member: corrupt_byte(member, -6)),
        "stream": (20, lambda member: corrupt_byte(member, -40)),
        "gap": (30, lambda member: member[:-40]),
        "ending": (49, lambda member: member[:-40]),
    }
    intact_ids = [f"<urn:sound:{n}>" for n in range(50)]
    for name, (index, corrupt) in {**corruptions, "sound": (0, bytes)}.items():
        members = [gzip.compress(response(f"{name}:{n}"), mtime=0) for n in range(50)]
        members[index] = corrupt(members[index])
        (tmp_path / f"{name} 100%.warc.gz").write_bytes(b"".join(members))
        intact_ids += [
            f"<urn:{name}:{n}>" for n in range(50) if n != index and name in corruptions
        ]
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    rows = jobs.derived_records(spark, str(tmp_path)).collect()
    assert sorted(
        row.refers_to for row in rows if row.warc_type == "conversion"
    ) == sorted(intact_ids)
    corrupt_ids = [
        f"<urn:{name}:{index}>" for name, (index, _) in corruptions.items() if index
    ]
    assert Counter(row.refers_to for row in rows if row.problem) == Counter(
        [*corrupt_ids, None]
    )


def test_nested_records_stay_intact_after_corrupt_gzip_data(spark, tmp_path):
    outer = response("outer", response("a") + response("b"))
    (tmp_path / "one.warc.gz").write_bytes(b"junk" + gzip.compress(outer))
    rows = warc_files.read_records(spark, str(tmp_path)).collect()
    assert sorted(row.record for row in rows) == [warc_records.RECORD_END, outer]


def test_corrupt_file_over_salvage_limit_fails_instead_of_dropping_records(
    spark, tmp_path
):
    members = b"".join(gzip.compress(response(n)) for n in range(9))
    (tmp_path / "cut.warc.gz").write_bytes(members[:-40])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warc_files.read_records(spark, str(tmp_path), max_salvaged_bytes=100).collect()


def test_corruption_at_any_offset_leaves_adjacent_members_intact():
    random_body = gzip.compress(random.Random(0).randbytes(300), mtime=0)
    records = [
        response("a"),
        response("b", random_body, "Content-Encoding: gzip"),
        response("c"),
    ]
    for level in (0, 9):
        first, middle, last = (
            gzip.compress(record, level, mtime=0) for record in records
        )
        for offset in range(1, len(middle)):
            for corrupted in (corrupt_byte(middle, offset), middle[:offset]):
                before, part, after = gzip_salvage.iter_archive_parts(
                    memoryview(first + corrupted + last)
                )
                assert (before, after) == (records[0], records[2])
                assert part == records[1] or isinstance(part, gzip_salvage.LostRecord)


@pytest.mark.parametrize("member_bytes", [101, 10**9])
def test_truncated_file_is_salvaged_regardless_of_member_boundaries(member_bytes):
    records = [response(n, generate_text(n, 200).encode()) for n in range(100)]
    raw = b"".join(records)
    offsets = range(0, len(raw), member_bytes)
    data = b"".join(
        gzip.compress(raw[offset : offset + member_bytes]) for offset in offsets
    )
    *parts, lost = gzip_salvage.iter_archive_parts(memoryview(data[:-5]))
    assert b"".join(parts) == b"".join(records[:-1])
    assert isinstance(lost, gzip_salvage.LostRecord) and b"<urn:99>" in lost


@pytest.mark.parametrize(
    ("session", "split_bytes"), [("spark", 10**8), ("hot_spark", 700)]
)
def test_nested_records_stay_intact_for_any_split_size(
    request, tmp_path, session, split_bytes
):
    def make_archive(name, records):
        return response(name, b"".join(records), "Content-Type: application/warc")

    inner = make_archive("inner", [response(n, bytes(range(256))) for n in range(8)])
    records = [
        response("a"),
        make_archive(
            "outer", [inner, adjust_content_length(response("b"), 10**6), inner]
        ),
    ]
    records += [
        adjust_content_length(response("c"), 700),
        *[response("a")] * 2,
        response("d", b""),
        inner,
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(records))
    (tmp_path / "empty.warc").touch()
    session = request.getfixturevalue(session)
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        rows = warc_files.read_records(session, str(tmp_path)).collect()
    finally:
        session.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(row.record for row in rows) == sorted(records)


def test_files_are_scanned_twice_and_only_misframed_files_are_shuffled(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/even.warc").write_bytes(b"".join(map(response, range(500))))
    (tmp_path / "in/uneven.warc").write_bytes(
        adjust_content_length(response("a"), 9) + response("b")
    )
    with recorded(spark, tmp_path / "events") as metrics:
        assert len(warc_files.read_records(spark, f"{tmp_path}/in").collect()) == 502
    assert (
        sum(metrics.scans(f"{tmp_path}/in")) == 2 * 502 and max(metrics.shuffles()) < 10
    )


def test_large_compressed_body_is_fully_converted_unless_size_limit_is_set(spark):
    http = "Content-Type: text/plain\r\nContent-Encoding: gzip"
    records_df = table(spark, [response("a", gzip.compress(b"a" * 2**20) * 130, http)])
    _, converted = (
        build_derivatives(records_df).select("block_digest", "problem").collect()
    )
    assert converted == (sha1(b"a" * 130 * 2**20), None)
    (limited,) = build_derivatives(records_df, max_inflated_bytes=3 * 2**20).collect()
    assert limited.warc_type == "metadata" and "inflates too far" in limited.problem


def test_many_gzip_members_do_not_take_quadratic_time():
    header = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n\r\n"
    message = warc_records.parse_message(
        header + gzip.compress(b"a") * 400_000 + b"\r\n"
    )
    assert warc_records.content(message) == b"a" * 400_000


def test_charset_is_detected_at_any_offset_but_only_in_meta_tags():
    prefix = b"<!-- <meta charset=koi8-r> --><script charset=utf-8>%b</script>" % (
        b"x;" * 5_000
    )
    meta_tag = b"<meta http-equiv=Content-Type content='text/html; charset=latin-1'>"
    page = html_pages.decode(prefix + meta_tag + "été".encode("latin-1"), "text/html")
    assert html_pages.parse_page(page).text == "été"


def test_extracted_text_and_links_match_reference_parser(spark, small_dir, tmp_path):
    class ReferenceParser(HTMLParser):
        def __init__(self, html):
            super().__init__()
            self.seen, self.links = "", []
            self.feed(html)
            self.close()

        def handle_starttag(self, tag, attributes):
            self.links += [
                value for name, value in attributes if (tag, name) == ("a", "href")
            ]

        def handle_data(self, data):
            if self.cdata_elem not in ("script", "style"):
                self.seen += data

    pages = dict(read_stored_rows(small_dir, "pages", ["page_id", "html"]))
    records_df = table(
        spark, [response(page_id, html.encode()) for page_id, html in pages.items()]
    )
    warc_files.write_records(records_df, f"{tmp_path}/w")
    derived = [
        parse_and_verify_record(row.record)
        for row in jobs.derived_records(spark, f"{tmp_path}/w").collect()
    ]
    blocks = {
        (headers["WARC-Refers-To"], headers["WARC-Type"]): block
        for headers, block in derived
    }
    assert len(derived) == 2 * len(pages)
    for page_id, html in pages.items():
        fields, expected = json.loads(
            blocks[f"<urn:{page_id}>", "metadata"]
        ), ReferenceParser(html)
        text = blocks[f"<urn:{page_id}>", "conversion"].decode()
        assert "".join(text.split()) == "".join(expected.seen.split())
        assert [
            link["url"] for link in fields["Links"] if link["path"] == "A@/href"
        ] == expected.links
        assert fields["Payload-Digest"] == sha1(html.encode())


def test_out_of_range_character_reference_is_replaced():
    assert html_pages.parse_page(f"a&#{'9' * 5_000};b").text == "a\ufffdb"


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", "<script>", '<p x="', "<title", "<a b='c' "]
)
def test_unclosed_markup_does_not_take_quadratic_time(opening):
    assert html_pages.parse_page("seen<p>" + opening * 100_000).text.startswith("seen")
