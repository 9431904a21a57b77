"""Read delivered CSV files as one binary row each and parse them with built-in Spark expressions.

Spark's CSV source applies one schema to all files and cannot report which file failed. Here each file
is parsed with its own header, and a malformed file yields a row marked unreadable instead of failing the job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    concat,
    explode,
    format_string,
    get,
    length,
    lit,
    nullif,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    split,
    substr,
    transform,
    try_validate_utf8,
    when,
    zeroifnull,
)

from tillmark.functions.text import snake_case
from tillmark.sources.filesystem import SharedPath
from tillmark.sources.schemas import EXCEPTIONS_HEADER, SALES_HEADER, TILL_HEADER
from tillmark.sources.tables import conform_to_schema, locate_table, read_table

RECORDS_PER_CHUNK = 2_000

# Files up to this size (about one chunk) are parsed without a shuffle.
SMALL_FILE_BYTES = 200_000

# RFC 4180 fields and records. Possessive quantifiers keep matching linear on files of any size.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\r\n]*+)'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

# Matches the next record with at most %d delimiters. Otherwise consumes the rest of the file and captures nothing.
_NEXT_RECORD_PATTERN = rf"\G[\r\n]*+(?!\z)(?:({_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,%d}}+)(?![^\r\n])|(?s:.++))"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the files listed in `delivery_manifest`, or the `export_files` table if there is no manifest.

    Files are read from `<data_dir>/files`. A file that is listed in the manifest but missing has
    null `file_bytes`.
    """
    if locate_table(spark, data_dir, "delivery_manifest") is None:
        return read_table(spark, data_dir, "export_files")
    header = when(col("dataset") == "exceptions", lit([*EXCEPTIONS_HEADER])).otherwise(
        lit([*SALES_HEADER])
    )
    manifest = read_table(spark, data_dir, "delivery_manifest").withColumn(
        "required_columns", header
    )
    return conform_to_schema(_join_manifest_files(manifest, data_dir), "export_files")


def read_till_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the files listed in `till_manifest`, or the `raw_files` table if there is no manifest.

    See `read_deliveries` for the directory layout and how missing files are handled.
    """
    if locate_table(spark, data_dir, "till_manifest") is None:
        return read_table(spark, data_dir, "raw_files")
    manifest = read_table(spark, data_dir, "till_manifest").withColumn(
        "required_columns", lit([*TILL_HEADER])
    )
    return conform_to_schema(_join_manifest_files(manifest, data_dir), "raw_files")


def _join_manifest_files(manifest: DataFrame, data_dir: str) -> DataFrame:
    spark = manifest.sparkSession
    root = (SharedPath(spark, data_dir) / "files").absolute()
    files = (
        spark.read.format("binaryFile")
        .load(root, recursiveFileLookup=True)
        .select(
            substr("path", lit(len(root) + 2)).alias("file_path"),
            col("modificationTime").alias("received_at"),
            col("content").alias("file_bytes"),
        )
    )
    # Unlike an outer join, an inner join can avoid shuffling the file contents.
    matched = files.join(manifest, "file_path")
    missing = manifest.join(files, "file_path", "left_anti")
    return matched.unionByName(missing, allowMissingColumns=True)


def with_decoded_text(files: DataFrame) -> DataFrame:
    """Decode `file_bytes` into a `text` column, stripping any byte-order mark. Invalid UTF-8 yields null."""
    text = col("text")
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    decoded = files.withColumn(
        "text", evaluate_once(try_validate_utf8(col("file_bytes").cast("string")))
    )
    return decoded.withColumn("text", evaluate_once(without_bom))


def parse_files(deliveries: DataFrame) -> DataFrame:
    """Replace each delivery's `file_bytes` with its parsed contents and metadata.

    Adds `size_bytes` and `sha256`, and for readable files `header`, `records` (their raw text),
    `row_count` and `missing_columns`. A file is readable if it is UTF-8 CSV with distinct header
    names and no record has more fields than the header. A byte-order mark and empty lines are skipped.
    """
    header = col("header")
    lines = regexp_extract_all(
        "text", format_string(_NEXT_RECORD_PATTERN, size(header) - 1), 1
    )
    files = (
        with_decoded_text(deliveries)
        .withColumn(
            "header", evaluate_once(_fields(regexp_extract("text", _RECORD_PATTERN, 0)))
        )
        .withColumn("lines", evaluate_once(lines))
    )
    is_readable = F.expr(
        "try_element_at(lines, -1) != '' AND size(array_distinct(header)) = size(header)"
    )
    return files.select(
        *(name for name in deliveries.columns if name != "file_bytes"),
        octet_length("file_bytes").cast("bigint").alias("size_bytes"),
        sha2("file_bytes", 256).alias("sha256"),
        when(is_readable, header).alias("header"),
        when(is_readable, F.slice("lines", 2, size("lines"))).alias("records"),
        when(is_readable, size("lines") - 1).cast("bigint").alias("row_count"),
        when(is_readable, sort_array(array_except("required_columns", header))).alias(
            "missing_columns"
        ),
    )


def explode_records(files: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode parsed files into one row per record, with `file_id`, `keep_cols`, `record_no` and the raw `record`.

    A file without records yields one row with a null `record_no`. Only large files are chunked and
    repartitioned, so that their records can be split into fields in parallel.
    """
    chunks = F.expr(
        f"transform(sequence(1, greatest(size(records), 1), {RECORDS_PER_CHUNK}),"
        f" start -> slice(records, start, {RECORDS_PER_CHUNK}))"
    )
    is_small = zeroifnull("size_bytes") <= SMALL_FILE_BYTES
    small_files = files.filter(is_small).select(
        "file_id", *keep_cols, lit(0).alias("chunk_no"), col("records").alias("chunk")
    )
    large_file_chunks = files.filter(~is_small).select(
        "file_id", *keep_cols, posexplode(chunks).alias("chunk_no", "chunk")
    )
    return (
        small_files.unionByName(large_file_chunks.repartition("file_id", "chunk_no"))
        .select("*", posexplode_outer("chunk").alias("offset", "record"))
        .withColumn(
            "record_no", F.expr(f"bigint(chunk_no) * {RECORDS_PER_CHUNK} + offset + 1")
        )
        .drop("chunk_no", "chunk", "offset")
    )


def split_records(files: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Apply `explode_records` and split each record into a `fields` array."""
    return (
        explode_records(files, *keep_cols)
        .withColumn("fields", evaluate_once(_fields(col("record"))))
        .drop("record")
    )


def extract_named_fields(
    files: DataFrame, field_names: Sequence[str], *keep_cols: Column | str
) -> DataFrame:
    """Apply `split_records` and add one string column per field name, resolved against each file's header."""
    field_indices = array(*(header_place(lit(name)) for name in field_names)).alias(
        "places"
    )
    field_cols = {
        snake_case(name): field_at(F.expr(f"places[{index}]"))
        for index, name in enumerate(field_names)
    }
    return (
        split_records(files, field_indices, *keep_cols)
        .withColumns(field_cols)
        .drop("places")
    )


def header_place(name: Column) -> Column:
    """Return the zero-based index of `name` in `header`, or -1 if it is absent."""
    return (array_position("header", name) - 1).cast("int")


def field_at(index: Column) -> Column:
    """Return the value at `index` in `fields`, or null if it is empty or the index is out of bounds."""
    return nullif(get("fields", index), lit(""))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that it is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter on it, but does not inline generator output.
    """
    return explode(array(expr))


def _fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(raw: Column) -> Column:
    inner = substr(raw, lit(2), length(raw) - 2)
    return when(raw.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(raw)
