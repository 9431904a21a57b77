"""Derive metadata records and plain-text conversion records from WARC responses.

Both reference their response in WARC-Refers-To, and the metadata references the conversion in WARC-Concurrent-To.
IDs and dates are derived from the response, so reruns and task retries produce identical bytes. No shuffle is needed.
"""

import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillmark.llm.batches import arrow_schema
from tillmark.llm.markup import Page, parse_page
from tillmark.llm.warc import Message, batch_rows, build_record, digest, matches_digest

HTML_TYPES = ("text/html", "application/xhtml+xml")
CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,8})(?:;[^\n]*)?[ \r]*\n")
# Larger bodies are reported in `problem`: a decompression bomb of a few kilobytes could otherwise exhaust memory.
MAX_DECOMPRESSED_BYTES = 256 << 20
DERIVATIVES_SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, source_payload_digest string, "
    "block_digest string, problem string, record binary"
)


def _dechunk(body: bytes) -> bytes:
    """Decode chunked transfer encoding, if present. Some crawlers strip the framing but keep the header."""
    chunks, position = [], 0
    while size_match := CHUNK_SIZE.match(body, position):
        position = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _decompress(payload: bytes, encoding: str) -> bytes | None:
    if encoding in ("", "identity"):
        return payload
    # Auto-detect a gzip or zlib header, then fall back to raw deflate.
    for wbits in (
        (zlib.MAX_WBITS + 32, -zlib.MAX_WBITS)
        if encoding in ("gzip", "x-gzip", "deflate")
        else ()
    ):
        decompressor = zlib.decompressobj(wbits)
        try:
            content = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
        except zlib.error:
            continue
        return content if decompressor.eof else None
    return None


def _decode_content(content: bytes, content_type: str) -> str:
    """Decode using the Content-Type charset, falling back to the one in the page's head and then to UTF-8."""
    for charset in CHARSET.findall(
        f"{content_type} {content[:1024].decode('latin-1')}"
    ):
        try:
            return (
                content.decode(charset, "replace")
                .encode(errors="replace")
                .decode("utf-8-sig")
            )
        except (LookupError, UnicodeError):
            continue
    return content.decode("utf-8-sig", "replace")


def _extract_page(http: Message, content: bytes) -> Page | None:
    content_type = (http.get("content-type") or "").lower()
    if (
        content_type.startswith(HTML_TYPES)
        or not content_type
        and content.lstrip().startswith(b"<")
    ):
        return parse_page(_decode_content(content, content_type))
    return (
        Page(_decode_content(content, content_type), None, [], [])
        if content_type.startswith("text/plain")
        else None
    )


def _build_envelope(
    source: Message,
    http: Message,
    payload: bytes,
    page: Page | None,
    digests: dict[str, str],
) -> bytes:
    """Build the JSON metadata envelope. Headers are name-value pairs, which preserves their order and duplicates."""
    response = {
        "Status-Line": http.first_line,
        "Headers": http.fields,
        "Entity-Length": len(payload),
    }
    if page:
        response["HTML-Metadata"] = {
            "Title": page.title,
            "Metas": page.metas,
            "Links": page.links,
        }
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": source.fields,
        "Payload-Metadata": {**digests, "HTTP-Response-Metadata": response},
    }
    return json.dumps(
        {"Envelope": envelope}, ensure_ascii=False, separators=(",", ":")
    ).encode()


def derive_records(record: bytes | None) -> Iterator[dict]:
    """Yield the `build_derivatives` output rows for one WARC record."""
    source = Message.parse(record or b"")
    source_id = source.get("warc-record-id")
    length = source.block_length()
    base_row = {"refers_to": source_id, "target_uri": source.get("warc-target-uri")}
    if length is None or not source_id or len(source.body) < length:
        yield base_row | {
            "problem": "TRUNCATED" if length and source_id else "MALFORMED",
            "record": None,
        }
        return
    if (source.get("warc-type") or "").lower() != "response":
        return
    block = source.body[:length]
    http = (
        Message.parse(block) if block.startswith(b"HTTP/") else Message("", [], block)
    )
    payload = (
        _dechunk(http.body)
        if "chunked" in (http.get("transfer-encoding") or "").lower()
        else http.body
    )
    content = _decompress(payload, (http.get("content-encoding") or "").lower())
    page = None if content is None else _extract_page(http, content)
    declared_digest = source.get("warc-payload-digest")
    # Crawlers differ on whether the payload digest covers the chunk framing.
    digest_mismatch = matches_digest(
        source.get("warc-block-digest"), block
    ) is False or all(
        matches_digest(declared_digest, data) is False for data in (payload, http.body)
    )
    digests = {"Block-Digest": digest(block), "Entity-Digest": digest(payload)}
    base_row["source_payload_digest"] = declared_digest or digests["Entity-Digest"]
    base_row["problem"] = (
        "DIGEST_MISMATCH"
        if digest_mismatch
        else "UNDECODABLE" if content is None else None
    )

    blocks = {
        "metadata": (
            "application/json",
            _build_envelope(source, http, payload, page, digests),
        )
    }
    if page:
        blocks["conversion"] = "text/plain; charset=utf-8", page.text.encode()
    id_seed = source_id + digests["Block-Digest"]
    record_ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, warc_type + id_seed).urn}>"
        for warc_type in blocks
    }
    for warc_type, (content_type, derived_block) in blocks.items():
        row = base_row | {
            "warc_type": warc_type,
            "record_id": record_ids[warc_type],
            "block_digest": digest(derived_block),
        }
        fields = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_ids[warc_type]),
            ("WARC-Date", source.get("warc-date")),
            ("WARC-Target-URI", row["target_uri"]),
            ("WARC-Refers-To", source_id),
            (
                "WARC-Concurrent-To",
                record_ids.get("conversion") if warc_type == "metadata" else None,
            ),
            ("WARC-Source-Payload-Digest", row["source_payload_digest"]),
            ("WARC-Block-Digest", row["block_digest"]),
            ("Content-Type", content_type),
        ]
        yield row | {"record": build_record(fields, derived_block)}


def build_derivatives(records: DataFrame) -> DataFrame:
    """Parse the binary `record` column and return one row per derived `record`, with `warc_type`, IDs, URI and digests.

    Every response produces a `metadata` record, whose JSON contains all WARC and HTTP headers, the digests and any
    page title and links. HTML and plain text, even if empty, also produce a `conversion` record with the full text.
    Other record types are skipped, duplicate records produce identical rows, and extra columns are ignored.

    Corrupt input is flagged in `problem` and does not fail the job. A null, `MALFORMED` or `TRUNCATED` record produces
    one row with a null `record`. A response with a `DIGEST_MISMATCH` is still converted; an `UNDECODABLE` one
    produces only metadata.
    """
    schema = arrow_schema(DERIVATIVES_SCHEMA)

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for record in batch["record"]
            for row in derive_records(record.as_py())
        )
        return batch_rows(rows, schema)

    return records.select(col("record").cast("binary")).mapInArrow(
        derive_batches, DERIVATIVES_SCHEMA
    )
