"""Test that WARC files round-trip exactly and that derived records match their source responses.

All pages and corrupt records here are synthetic.
"""

import base64
import gzip
import hashlib
import json
import time
import zlib

import pytest

from tests.llm.corpus import LONG_TEXT, with_clashing_columns, words_of
from tillmark.llm.derivatives import build_derivatives, derive_records
from tillmark.llm.markup import parse_page
from tillmark.llm.warc import Message, read_archives, split_records, write_archives
from tillmark.sources.tables import create_local_dataframe

PAGE = (
    "<!DOCTYPE html><html><head><meta name=author content='Ann &amp; Bo'><TITLE>Caf&eacute;\n menu</TITLE>"
    '<style>p{}</style><script src="/s.js">if (a<b) write("</p>")</script></head><body><!-- <p>hidden</p> -->'
    '<h1>Te<b>a</b></h1><p>1 < 2 &amp;lt; <a title="a>b" HREF="/x?a=1&amp;b=2">more</a><br>end'
).encode()
HTML_CONTENT_TYPE = "Content-Type: text/html"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(
    body: bytes = PAGE,
    headers: str = HTML_CONTENT_TYPE,
    number: int = 1,
    kind: str = "response",
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{number}>\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n"
        f"WARC-Target-URI: http://example.com/{number}\r\nWARC-Payload-Digest: {sha1(body)}\r\n"
        f"warc-block-digest: sha256:{hashlib.sha256(block).hexdigest()}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def extract_text(record: bytes) -> str:
    *_, conversion = derive_records(record)
    return Message.parse(conversion["record"]).body[:-4].decode()


def test_parse_page_extracts_text_title_links_and_meta_tags():
    page = parse_page(PAGE.decode())
    assert (
        page.text == "Café menu\nTea\n1 < 2 &lt; more\nend"
        and page.title == "Café menu"
    )
    assert page.links == [
        {"path": "SCRIPT@/src", "url": "/s.js"},
        {"path": "A@/href", "url": "/x?a=1&b=2"},
    ]
    assert page.metas == [{"name": "author", "content": "Ann & Bo"}]


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        "<!--",
        "<script>",
        '<a b="',
        "<a b='>",
        "<",
        "&#1",
        "1",
        "<title",
        "<a b= ",
    ],
)
def test_parses_malformed_markup_in_linear_time(piece):
    start_time = time.process_time()
    parse_page("&#" + piece * 100_000)
    assert time.process_time() - start_time < 5


def test_derived_records_are_linked_and_preserve_headers_and_digests():
    source = response(
        headers=f"{HTML_CONTENT_TYPE}\r\nSet-Cookie: a\r\nSet-Cookie: b,\r\n c"
    )
    rows = list(derive_records(source))
    metadata, conversion = (Message.parse(row["record"]) for row in rows)
    for row, record in zip(rows, (metadata, conversion)):
        block = record.body[: record.block_length()]
        assert record.body == block + b"\r\n\r\n" and row["problem"] is None
        assert (
            record.get("warc-type") == row["warc_type"]
            and record.get("warc-record-id") == row["record_id"]
        )
        assert record.get("warc-refers-to") == row["refers_to"] == "<urn:test:1>"
        assert record.get("warc-block-digest") == row["block_digest"] == sha1(block)
        assert record.get("warc-source-payload-digest") == sha1(PAGE)
        assert record.get("warc-date") == "2024-05-06T07:08:09Z"
        assert record.get("warc-target-uri") == "http://example.com/1"
    assert (
        metadata.get("warc-concurrent-to")
        == conversion.get("warc-record-id")
        != metadata.get("warc-record-id")
    )
    envelope = json.loads(metadata.body)["Envelope"]
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in envelope["WARC-Header-Metadata"]
    )
    assert source.startswith(f"{envelope['Format']}\r\n{warc_header}\r\n".encode())
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http["Headers"] == [
        ["Content-Type", "text/html"],
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, c"],
    ]
    assert http["HTML-Metadata"]["Title"] == "Café menu" and http[
        "Entity-Length"
    ] == len(PAGE)


def test_decodes_http_encodings_and_charsets():
    gzipped = gzip.compress("<p>été".encode())
    chunked = b"5;x=y\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    assert (
        extract_text(
            response(
                chunked,
                f"{HTML_CONTENT_TYPE}\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip",
            )
        )
        == "été"
    )
    assert (
        extract_text(
            response(b"<p>\xe9t\xe9", f"{HTML_CONTENT_TYPE}; charset=ISO-8859-1")
        )
        == "été"
    )
    assert (
        extract_text(
            response(
                b"<meta charset='windows-1252'>\x80",
                f"{HTML_CONTENT_TYPE}; charset=unheard-of",
            )
        )
        == "€"
    )
    assert (
        extract_text(response(b"\xef\xbb\xbf<b>  \xff", "Content-Type: text/plain"))
        == "<b>  �"
    )


def test_flags_corrupt_records_without_failing(spark):
    cases = [
        (
            response(number=1).replace(b"more", b"less"),
            ["metadata", "conversion"],
            "DIGEST_MISMATCH",
        ),
        (
            response(b"junk", f"{HTML_CONTENT_TYPE}\r\nContent-Encoding: gzip", 2),
            ["metadata"],
            "UNDECODABLE",
        ),
        (response(b"\x89PNG", "Content-Type: image/png", 3), ["metadata"], None),
        (response(b"", number=4), ["metadata", "conversion"], None),
        (response(number=5)[:-40], [None], "TRUNCATED"),
        (response(number=6, kind="request"), [], None),
        *(
            (record, [None], "MALFORMED")
            for record in (
                None,
                b"",
                b"\xff\xfe",
                b"WARC/1.1\r\nContent-Length: -1\r\n\r\n",
            )
        ),
        *[(response(LONG_TEXT.encode(), number=7), ["metadata", "conversion"], None)]
        * 2,
    ]
    records_df = create_local_dataframe(
        spark,
        [(record, "mine") for record, *_ in cases],
        "record binary, problem string",
    )
    derived = build_derivatives(with_clashing_columns(records_df)).collect()
    expected = [
        (warc_type, error_code)
        for _, warc_types, error_code in cases
        for warc_type in warc_types
    ]
    assert [(row.warc_type, row.problem) for row in derived] == expected
    assert derived[-2:] == derived[-4:-2]
    assert words_of(Message.parse(derived[-1].record).body.decode()) == words_of(
        LONG_TEXT
    )
    assert build_derivatives(records_df.limit(0)).collect() == []


def test_splits_records_by_content_length():
    records = [
        response(response(), number=1),
        response(b"\r\n\r\n\x00\xff", number=2),
        response(b"", number=3),
    ]
    expected = [
        (len(b"".join(records[:i])), record) for i, record in enumerate(records)
    ]
    gzipped = b"".join(map(gzip.compress, records))
    assert (
        list(split_records(b"".join(records)))
        == list(split_records(gzipped))
        == expected
    )
    assert list(split_records(gzipped[:-30])) == [*expected[:2], (expected[2][0], None)]
    assert [record for _, record in split_records(b"stray\n" + records[2])] == [
        b"stray\n",
        records[2],
    ]
    assert list(split_records(b"")) == []


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_responses_and_derivatives_round_trip(spark, tmp_path, compression):
    sources = [
        response(PAGE + bytes(range(256)) * number, number=number)
        for number in range(20)
    ]
    write_archives(
        create_local_dataframe(spark, zip([*sources, None]), "record binary"),
        str(tmp_path / "crawl"),
        compression,
    )
    crawl_df = read_archives(spark, str(tmp_path / "crawl"))
    assert sorted(row.record for row in crawl_df.collect()) == sorted(sources)
    write_archives(build_derivatives(crawl_df), str(tmp_path / "derived"), compression)
    expected = sorted(
        row["record"] for source in sources for row in derive_records(source)
    )
    assert (
        sorted(
            row.record
            for row in read_archives(spark, str(tmp_path / "derived")).collect()
        )
        == expected
    )


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    sources = [
        response(PAGE + b" " * padding, number=padding) for padding in (0, 17 << 20, 1)
    ]
    write_archives(
        create_local_dataframe(spark, zip(sources), "record binary").coalesce(1),
        str(tmp_path / "crawl"),
    )
    [archive] = (tmp_path / "crawl").glob("part-*")
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
        assert decompressor.eof
    assert (
        archive.name.endswith(".warc.gz")
        and [member for member in members if member] == sources
    )
    assert [record for _, record in split_records(archive.read_bytes())] == sources


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archives(
        create_local_dataframe(spark, [], "record binary"), str(tmp_path / "crawl")
    )
    assert read_archives(spark, str(tmp_path / "crawl")).collect() == []
