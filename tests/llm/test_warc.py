"""Tests for WARC round trips and for linking derived records to their source responses.

All pages, URLs and corrupt records are synthetic.
"""

import gzip
import hashlib
import json
import time
from html.parser import HTMLParser

import pytest

from gangway.llm.html_pages import parse_page
from gangway.llm.warc import RECORD_SCHEMA, read_warc, write_warc
from gangway.llm.warc_derivatives import derive_records, digest
from gangway.session import create_local_df
from tests.helpers import read_table_rows
from tests.llm.corpus import with_clashing_columns

HTML_PAGE = (
    "<!DOCTYPE html><TITLE>Caf&eacute; <b></TITLE><meta name=robots content='a > b'>"
    '<script src="s.js">if (a < b) x = "</p>";</SCRIPT><!-- <p>no --><h1>One &amp;\n two</h1>'
    '<p>1 < 2, <a title=">" href="/?a=1&amp;b">an<i>chor</i></a><br>é'
)
EXPECTED_TEXT = "Café <b>\nOne & two\n1 < 2, anchor\né"


def make_response_record(
    index, payload: bytes, http_headers="Content-Type: text/html", **extra_headers
):
    headers = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:test:{index}>"}
    headers |= {
        "WARC-Target-URI": f"http://example.org/{index}",
        "WARC-Date": "2025-03-03T00:00:00Z",
    }
    headers |= {name.replace("_", "-"): value for name, value in extra_headers.items()}
    return (
        list(headers.items()),
        f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload,
    )


def collect_derived_records(spark, records, **options):
    records_df = with_clashing_columns(create_local_df(spark, records, RECORD_SCHEMA))
    return derive_records(records_df, **options).collect()


def serialise_record(headers, block) -> bytes:
    lines = [
        "WARC/1.0",
        *(f"{name}: {value}" for name, value in headers),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_response_yields_linked_metadata_and_conversion_records(spark):
    payload = HTML_PAGE.encode()
    http_headers = "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n c"
    headers, block = make_response_record(
        1, payload, http_headers, WARC_Payload_Digest=digest(payload)
    )
    metadata, conversion = collect_derived_records(spark, [(headers, block)])

    assert (conversion.warc_type, conversion.block.decode()) == (
        "conversion",
        EXPECTED_TEXT,
    )
    assert dict(metadata.headers)["WARC-Concurrent-To"] == conversion.record_id
    assert metadata.record_id != conversion.record_id
    for record in (metadata, conversion):
        record_headers = dict(record.headers)
        assert record_headers["WARC-Refers-To"] == record.refers_to == "<urn:test:1>"
        assert (
            record_headers["WARC-Target-URI"]
            == record.target_uri
            == "http://example.org/1"
        )
        assert record_headers["WARC-Source-Payload-Digest"] == digest(payload)
        assert record_headers["WARC-Block-Digest"] == digest(record.block)
        assert record.source_intact

    envelope = json.loads(metadata.block)["Envelope"]
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"] == dict(headers)
    assert http_metadata["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a", "b c"],
    }
    assert http_metadata["HTML-Metadata"]["Head"]["Metas"] == [
        {"name": "robots", "content": "a > b"}
    ]
    assert [link["url"] for link in http_metadata["HTML-Metadata"]["Links"]] == [
        "s.js",
        "/?a=1&b",
    ]


def test_extracted_text_matches_stdlib_html_parser(small_dir):
    class TextExtractor(HTMLParser):
        seen = ""

        def handle_data(self, data):
            self.seen += data * (self.cdata_elem not in ("script", "style"))

    for page in read_table_rows(small_dir, "pages"):
        parser = TextExtractor()
        parser.feed(page["html"])
        parser.close()
        assert "".join(parse_page(page["html"]).text.split()) == "".join(
            parser.seen.split()
        )


@pytest.mark.parametrize(
    "part", ["<", "<a ", '<a b="', "<!--", "<script>", "</title ", "&#", "=  "]
)
def test_parses_malformed_markup_in_linear_time(part):
    start_time = time.process_time()
    for prefix in ("", "<title>", "<a ", "<meta "):
        parse_page(prefix + part * 100_000)
    assert time.process_time() - start_time < 5


def test_replaces_out_of_range_character_reference():
    assert parse_page(f"a&#{'9' * 5000};b").text == "a�b"


def test_handles_http_encodings_and_charsets(spark):
    compressed = gzip.compress(HTML_PAGE.encode("cp1252"))
    chunked = b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (compressed[:9], compressed[9:], b"")
    )
    gzip_headers = (
        "Content-Encoding: gzip\r\nContent-Type: text/html; charset=windows-1252"
    )
    records = [
        make_response_record(
            0, chunked, f"Transfer-Encoding: chunked\r\n{gzip_headers}"
        ),
        make_response_record(1, HTML_PAGE.encode("utf-16")),
        make_response_record(
            2, HTML_PAGE.encode(), "Content-Type: text/html; charset=zip"
        ),
        make_response_record(3, EXPECTED_TEXT.encode(), "Content-Type: text/plain"),
        make_response_record(4, b"\x89PNG", "Content-Type: image/png"),
        make_response_record(5, b"\xff damaged", gzip_headers),
        make_response_record(6, gzip.compress(bytes(10**6)), gzip_headers),
    ]
    derived = collect_derived_records(spark, records, max_body_bytes=10**5)
    assert [row.block.decode() for row in derived if row.warc_type == "conversion"] == [
        EXPECTED_TEXT
    ] * 4
    assert [b"Not-Converted" in row.block for row in derived[8:]] == [True] * 3


def test_handles_edge_case_records(spark):
    valid = make_response_record(
        1,
        b"x" * 10**6,
        WARC_Payload_Digest=f"SHA256:{hashlib.sha256(b'x' * 10**6).hexdigest()}",
    )
    bad_digest = make_response_record(2, b"x", WARC_Block_Digest=digest(b"y"))
    with_nulls = [("warc-type", "response"), (None, "x"), ("x", None), None], None
    ignored = [(None, b"x"), ([("WARC-Type", "request")], b"GET /")]
    conversions = collect_derived_records(
        spark, [valid, valid, bad_digest, with_nulls, *ignored]
    )[1::2]
    assert [(row.source_intact, len(row.block)) for row in conversions] == [
        (True, 10**6),
        (True, 10**6),
        (False, 1),
        (None, 0),
    ]
    assert conversions[0] == conversions[1] and conversions[3].refers_to is None
    assert collect_derived_records(spark, []) == []


def test_source_and_derived_records_round_trip(spark, tmp_path):
    records = [
        make_response_record(n, bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n" * n)
        for n in range(20)
    ]
    source_df = create_local_df(spark, records, RECORD_SCHEMA).repartition(3)
    combined_df = source_df.union(derive_records(source_df).select("headers", "block"))
    write_warc(combined_df, f"{tmp_path}/archive")

    def collect_normalised_records(df):
        rows = df.collect()
        return sorted(
            (
                [header for header in row.headers if header.name != "Content-Length"],
                row.block,
            )
            for row in rows
        )

    assert collect_normalised_records(
        read_warc(spark, f"{tmp_path}/archive")
    ) == collect_normalised_records(combined_df)


def test_recovers_complete_records_from_corrupt_files(spark, tmp_path):
    records = [make_response_record(i, HTML_PAGE.encode()) for i in range(3)]
    serialised = [serialise_record(*record) for record in records]
    (tmp_path / "plain.warc").write_bytes(
        b"junk\r\nWARC/1.0\r\n\r\n".join(serialised)[:-30]
    )
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, serialised))[:-60]
    )
    record_ids = [
        dict(row.headers)["WARC-Record-ID"]
        for row in read_warc(spark, str(tmp_path)).collect()
    ]
    assert sorted(record_ids) == ["<urn:test:0>"] * 2 + ["<urn:test:1>"] * 2
