"""Tests for WARC derivative records and archive round trips.

All records, pages and corrupted inputs here are synthetic.
"""

import gzip
import hashlib
import json
import zlib

import pyarrow as pa
import pytest

from tallybridge.errors import SettingError
from tallybridge.llm.derivatives import build_derivatives
from tallybridge.llm.warc import (
    digest,
    format_record,
    parse_message,
    parse_record,
    read_archives,
    write_archives,
)
from tallybridge.llm.web_pages import parse_html, parse_page
from tests.llm.corpus import table

SAMPLE_HTML = """<!DOCTYPE html><html><head><title>Caf&eacute;</title><meta name=robots content='a > b'>
<style>p { color: red }</style><script>if (a < b) write("<p>no</p>")</script></head>
<body><!-- <a href="/hidden"> --><p>One <B>bold</B>
word &amp; 1 < 2<br>été</p><A class=x HREF="/next?a=1&amp;b=2">Next</A></body></html>""".encode()
EXPECTED_TEXT = "Café\nOne bold word & 1 < 2\nété\nNext"


def http(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def response(block: bytes, fields: dict[str, str | None] | None = None) -> bytes:
    default_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2025-03-01T12:00:00Z",
        "WARC-Target-URI": "https://example.org/",
    }
    return format_record((default_fields | (fields or {})).items(), block)


def make_records_df(spark, records):
    return table(spark, enumerate(records), number=pa.int64(), record=pa.binary())


def test_derivatives_reference_the_response_and_preserve_headers_and_digests(spark):
    block = http(
        SAMPLE_HTML, "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b\r\n c"
    )
    digests = {
        "WARC-Block-Digest": digest(block),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(SAMPLE_HTML).hexdigest()}",
    }
    source = response(block, digests | {"WARC-IP-Address": "192.0.2.1"})
    rows = build_derivatives(make_records_df(spark, [source])).collect()
    metadata, conversion = derivatives = [parse_record(row.record) for row in rows]
    for row, record, warc_type in zip(rows, derivatives, ("metadata", "conversion")):
        assert row[:6] == (
            "<urn:test:1>",
            "https://example.org/",
            *digests.values(),
            True,
            warc_type,
        )
        assert record.fields[:6] == [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", row.record_id),
            ("WARC-Date", "2025-03-01T12:00:00Z"),
            ("WARC-Target-URI", "https://example.org/"),
            ("WARC-Refers-To", "<urn:test:1>"),
            ("WARC-Block-Digest", digest(record.body)),
        ]
    assert conversion.body.decode() == EXPECTED_TEXT
    metadata_json = json.loads(metadata.body)
    assert (
        list(map(tuple, metadata_json["warc"]["headers"]))
        == parse_record(source).fields
    )
    assert metadata_json["http"]["headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b c"],
    ]
    assert metadata_json["conversion"] == {
        "id": rows[1].record_id,
        "digest": digest(EXPECTED_TEXT.encode()),
    }
    assert metadata_json["page"] == {
        "title": "Café",
        "metas": [{"name": "robots", "content": "a > b"}],
        "links": [{"tag": "a", "url": "/next?a=1&b=2"}],
    }


@pytest.mark.parametrize(
    ("body", "headers"),
    [
        (b"3\r\n<p>\r\n2;x=y\r\n\xc3\xa9\r\n0\r\n\r\n", ["Transfer-Encoding: chunked"]),
        (b"<p>\xc3\xa9", ["Transfer-Encoding: chunked"]),
        (gzip.compress("é".encode(), mtime=0), ["content-encoding: GZIP"]),
        (zlib.compress("é".encode(), wbits=-15), ["Content-Encoding: deflate"]),
        (b"\xe9", ["Content-Type: text/plain; charset=ISO-8859-1"]),
        (
            b'<meta charset="latin-1">\xe9',
            ["Content-Type: text/html; charset=unheard-of"],
        ),
        ("é".encode("utf-16"), ["Content-Type: text/html; charset=ascii"]),
    ],
)
def test_decodes_transfer_encodings_content_encodings_and_charsets(body, headers):
    assert parse_page(parse_message(http(body, *headers))).text == "é"


@pytest.mark.parametrize(
    "unit", ["<", "<a '", '<p "', "<!--", "<script ", "<title ", "&#1", "9"]
)
def test_parses_long_malformed_html_in_linear_time(unit):
    assert parse_html("start &#" + unit * 200_000).text.startswith("start")


def test_handles_malformed_and_edge_case_records(spark):
    sources = [
        None,
        b"junk",
        response(http(SAMPLE_HTML))[:-1],
        response(http(SAMPLE_HTML), {"WARC-Record-ID": None}),
        response(http(SAMPLE_HTML), {"WARC-Type": "request"}),
        response(http(b"\x89PNG", "Content-Type: image/png")),
        response(b"a DNS answer"),
        response(http(b"\xff", "Content-Encoding: gzip")),
        response(
            http(b""),
            {"WARC-Payload-Digest": digest(b"other"), "WARC-Target-URI": None},
        ),
        *[response(http(b"<p>word " * 300_000))] * 2,
    ]
    records_df = make_records_df(spark, sources).selectExpr("*", "1 AS problem")
    rows = build_derivatives(records_df, carry=["number"]).collect()
    outcomes = [
        [
            (row.warc_type, bool(row.problem), row.source_verified)
            for row in rows
            if row.number == n
        ]
        for n in range(9)
    ]
    assert outcomes == [[(None, True, None)]] * 4 + [
        [],
        [("metadata", False, None)],
        [("metadata", False, None)],
        [("metadata", True, None)],
        [("metadata", False, False), ("conversion", False, False)],
    ]
    original, duplicate = (
        [row.record for row in rows if row.number == n] for n in (9, 10)
    )
    assert (
        original == duplicate
        and parse_record(original[1]).body.count(b"word") == 300_000
    )
    with pytest.raises(SettingError):
        build_derivatives(records_df, carry=["problem"])
    assert build_derivatives(make_records_df(spark, [])).collect() == []


def test_archives_round_trip_byte_for_byte(spark, output_dir):
    sources = list(
        map(response, [http(SAMPLE_HTML), b"", bytes(range(256)) + b"\r\n\r\nWARC/1.1"])
    )
    write_archives(make_records_df(spark, [*sources, None]), output_dir)
    rows = read_archives(spark, output_dir).collect()
    assert sorted(row.record for row in rows) == sorted(sources)


def test_reads_plain_and_per_record_gzip_archives_up_to_truncation(spark, tmp_path):
    entry = response(http(SAMPLE_HTML)) + b"\r\n\r\n"
    (tmp_path / "cut.warc").write_bytes(entry * 2 + entry[:-40])
    (tmp_path / "cut.warc.gz").write_bytes((gzip.compress(entry) * 3)[:-60])
    rows = read_archives(spark, str(tmp_path)).orderBy("file", "number").collect()
    outcomes = [(row.record, bool(row.damage)) for row in rows]
    assert outcomes == [(entry[:-4], False), (entry[:-4], False), (None, True)] * 2
