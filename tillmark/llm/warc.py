"""Parse and build WARC (ISO 28500) records, and read and write WARC files with Spark."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from tillmark.llm.batches import SLICE_BYTES, arrow_schema
from tillmark.sources.filesystem import SharedPath

BLANK_LINE = re.compile(rb"\r?\n\r?\n")
HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
LINE_BREAKS = re.compile(r"[\r\n]+")
RECORD_END = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_LEVEL = 6
MEMBER_END = b"\x00"
EXTENSIONS = {"gzip": ".warc.gz", "none": ".warc"}
DIGESTS = ("md5", "sha1", "sha256", "sha512")
RECORDS_SCHEMA = "path string, offset bigint, record binary"


class Message(NamedTuple):
    """A WARC record or HTTP response, consisting of a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        header, *body = BLANK_LINE.split(data, maxsplit=1)
        first_line, *lines = LINE_BREAKS.split(
            HEADER_FOLD.sub(" ", header.decode(errors="replace"))
        )
        parts = (line.partition(":") for line in lines)
        return cls(
            first_line,
            [(name.strip(), value.strip()) for name, colon, value in parts if colon],
            b"".join(body),
        )

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, ignoring the field's case. `name` must be lowercase."""
        return next(
            (value for field, value in self.fields if field.lower() == name), None
        )

    def block_length(self) -> int | None:
        """Return the Content-Length if this is a WARC header with a valid length, otherwise None."""
        length = self.get("content-length") or ""
        return (
            int(length)
            if self.first_line.startswith("WARC/")
            and re.fullmatch("[0-9]{1,12}", length)
            else None
        )


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def matches_digest(declared: str | None, data: bytes) -> bool | None:
    """Check a base32 or hex digest against `data`. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, value = (declared or "").lower().replace("-", "").partition(":")
    if algorithm not in DIGESTS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    return (
        value == actual.hex()
        or value.rstrip("=") == base64.b32encode(actual).decode().rstrip("=").lower()
    )


def build_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Build a complete WARC record, omitting fields whose value is None and adding Content-Length."""
    lines = [f"{name}: {value}" for name, value in fields if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + RECORD_END
    )


def _read(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, to avoid over-allocating when the stream is shorter than `length`."""
    chunks = []
    while length and (chunk := stream.read(min(length, SLICE_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_records(content: bytes) -> Iterator[tuple[int, bytes | None]]:
    """Yield (uncompressed offset, record) for each record in a plain or gzipped WARC file.

    Records are split by Content-Length, so a block may itself look like a record. Text between records is
    yielded unchanged. If the gzip stream is corrupt or truncated, the last record yielded is None.
    """
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(GZIP_MAGIC)
        else io.BytesIO(content)
    )
    offset, lines = 0, []
    try:
        while line := stream.readline():
            if lines and line.startswith(b"WARC/"):
                yield offset, b"".join(lines)
                offset, lines = stream.tell() - len(line), []
            lines.append(line)
            if not line.strip():
                if len(lines) > 1:
                    header = b"".join(lines)
                    length = Message.parse(header).block_length()
                    block = _read(stream, length or 0)
                    yield offset, header + block + (
                        RECORD_END if len(block) == length else b""
                    )
                offset, lines = stream.tell(), []
        if lines:
            yield offset, b"".join(lines)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield offset, None


def batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches with roughly `SLICE_BYTES` of `record` data each."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row["record"] or b"") + 256
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read the WARC files at `location` into rows of `path`, `offset` and `record`; see `split_records`.

    Each task loads one whole file at a time, so files must be under 2 GB. The WARC standard recommends 1 GB.
    """
    schema = arrow_schema(RECORDS_SCHEMA)

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {"path": path.as_py(), "offset": offset, "record": record}
            for batch in batches
            for path, content in zip(batch["path"], batch["content"])
            for offset, record in split_records(content.as_py())
        )
        return batch_rows(rows, schema)

    return (
        spark.read.format("binaryFile")
        .load(location)
        .select("path", "content")
        .mapInArrow(extract_records, RECORDS_SCHEMA)
    )


def gzip_member(record: bytes) -> bytes:
    """Compress a record as its own gzip member, ensuring that the output ends with `MEMBER_END`.

    A member ends with the most significant byte of its uncompressed size. If that is non-zero, append an empty member.
    """
    member = gzip.compress(record, GZIP_LEVEL, mtime=0)
    return (
        member if member.endswith(MEMBER_END) else member + gzip.compress(b"", mtime=0)
    )


def write_archives(
    records: DataFrame, location: str, compression: str = "gzip"
) -> None:
    """Write the non-null `record` values to a new directory, as one `.warc.gz` or `.warc` file per partition.

    `compression` is "gzip" or "none". With gzip, each record is a separate member, as the standard recommends, so
    indexers and replay tools can seek to it. Spark's text writer passes the bytes through unchanged, using the
    records' common terminator as the line separator, and its commit protocol makes task retries safe.
    """
    if compression not in EXTENSIONS:
        raise ValueError(f"compression must be one of {', '.join(EXTENSIONS)}")

    def compress_records(raw_records: pa.Array) -> pa.Array:
        return pa.array(
            [gzip_member(record.as_py()) for record in raw_records], pa.binary()
        )

    output = records.filter("record IS NOT NULL").select("record")
    terminator = RECORD_END
    if compression == "gzip":
        output = output.select(
            arrow_udf(compress_records, "binary")("record").alias("record")
        )
        terminator = MEMBER_END
    unterminated = expr(
        f"cast(substring(record, 1, length(record) - {len(terminator)}) AS string)"
    )
    output.select(unterminated).write.text(
        location, compression="none", lineSep=terminator.decode()
    )
    output_dir = SharedPath(records.sparkSession, location)
    for name in output_dir.names():
        output_dir.publish(name, name.removesuffix(".txt") + EXTENSIONS[compression])
