"""Auditing, validation and lenient parsing of till CSV files with malformed quoting.

A quote starts a quoted section only if it is the field's first character. After the closing quote, and in unquoted
fields, quotes are literal text. Lines end in LF or CRLF. A byte-order mark and empty lines are skipped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    col,
    concat,
    count_if,
    element_at,
    expr,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillmark.functions.lines import LINE_COLUMNS
from tillmark.functions.numbers import sum_of
from tillmark.functions.text import any_decimal, any_timestamp
from tillmark.operators.deliveries import first_failure
from tillmark.operators.relational import named
from tillmark.sources.deliveries import (
    evaluate_once,
    explode_records,
    field_at,
    header_place,
    with_decoded_text,
)
from tillmark.sources.schemas import TILL_HEADER

CONVERSIONS = {
    "quantity": any_decimal,
    "invoice_date": any_timestamp,
    "unit_price": any_decimal,
}
RECORD_FLAGS = ("padded", *(f"coerced_{name}" for name in CONVERSIONS))

# Possessive quantifiers prevent backtracking, keeping matching linear in the file size.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
# Matches the next record; %s is the quantifier for the number of delimiters.
# If no record matches, the fallback consumes the rest of the file and captures nothing.
_NEXT_RECORD_PATTERN = rf"\G(?:\r?\n)*+(?!\z)(?:({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})%s+)(?=\r?\n|\z)|(?s:.++))"


def _split_raw_fields(record: Column) -> Column:
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def _strip_quoted_prefix(field: Column) -> Column:
    return regexp_replace(field, rf'\A"{_QUOTED_CONTENT_PATTERN}"', "")


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_extract(field, rf'\A"({_QUOTED_CONTENT_PATTERN})', 1),
            lit('""'),
            lit('"'),
        )
        return when(
            field.startswith('"'), concat(unescaped, _strip_quoted_prefix(field))
        ).otherwise(field)

    return transform(_split_raw_fields(record), unquote)


def decode_till_files(raw_files: DataFrame) -> DataFrame:
    """Decode each file's bytes into `header` and `lines` (including the header line), and add a `readable` status.

    The status is 'PASS', or the first of MISSING, NOT_UTF8, EMPTY, UNCLOSED_QUOTE and TOO_WIDE that applies.
    """

    def extract_lines(delimiter_quantifier: Column) -> Column:
        return regexp_extract_all(
            "text", format_string(_NEXT_RECORD_PATTERN, delimiter_quantifier), 1
        )

    width_limited_lines = extract_lines(format_string("{0,%d}", size("header") - 1))
    failure_conditions = {
        "MISSING": isnull("file_bytes"),
        "NOT_UTF8": isnull("text"),
        "EMPTY": size("lines") == 0,
        "UNCLOSED_QUOTE": element_at("lines", -1) == "",
        "TOO_WIDE": element_at(width_limited_lines, -1) == "",
    }
    return (
        with_decoded_text(raw_files)
        .withColumn("lines", evaluate_once(extract_lines(lit("*"))))
        .withColumn("header", evaluate_once(_fields(get("lines", 0))))
        .withColumn("readable", evaluate_once(first_failure(failure_conditions)))
        .withColumn("size_bytes", octet_length("file_bytes").cast("bigint"))
        .drop("file_bytes", "text")
    )


def audit_quoting(files: DataFrame) -> DataFrame:
    """Return each decoded file's `status` and, if it is readable, its counts of records and irregular fields."""
    is_readable = col("readable") == "PASS"
    field_checks = {
        "bare_quote_fields": lambda field: ~field.startswith('"') & field.contains('"'),
        "trailing_text_fields": lambda field: field.startswith('"')
        & (_strip_quoted_prefix(field) != ""),
        "multiline_fields": lambda field: field.contains("\n"),
    }
    counts = {"row_count": F.count("record") - 1}
    counts |= {
        name: F.sum(size(F.filter("fields", predicate)))
        for name, predicate in field_checks.items()
    }
    quoting_status = expr(
        "if(bare_quote_fields + trailing_text_fields > 0, 'STRAY_QUOTES', 'WELL_QUOTED')"
    )
    return (
        explode_records(
            files.withColumn("records", when(is_readable, col("lines"))), "readable"
        )
        .withColumn("fields", evaluate_once(_split_raw_fields(col("record"))))
        .groupBy("file_id", "readable")
        .agg(*(when(is_readable, count).alias(name) for name, count in counts.items()))
        .select(
            "file_id",
            when(is_readable, quoting_status)
            .otherwise(col("readable"))
            .alias("status"),
            *counts,
        )
    )


def validate_till_files(files: DataFrame) -> DataFrame:
    """Add each decoded file's rejection `reason`, or 'PASS', and replace `lines` with `records` (null if rejected)."""
    missing_columns = sort_array(array_except("required_columns", "header"))
    failure_conditions = {
        "REPEATED_COLUMNS": size(array_distinct("header")) < size("header"),
        "MISSING_COLUMNS": size(missing_columns) > 0,
        "ROW_MISMATCH": size("lines") - 1 != col("expected_rows"),
    }
    reason = when(
        col("readable") == "PASS", first_failure(failure_conditions)
    ).otherwise(col("readable"))
    records = when(reason == "PASS", F.slice("lines", 2, size("lines")))
    return files.withColumns(
        {"reason": reason, "missing_columns": missing_columns, "records": records}
    ).drop("lines")


def parse_till_lines(accepted_files: DataFrame) -> DataFrame:
    """Parse accepted files into typed invoice lines with `RECORD_FLAGS` and a `coerced_values` count.

    Strings are left unchanged and prices are not rounded. Short records are padded with nulls, and
    unparseable numbers and dates are coerced to null.
    """
    column_positions = array(*(header_place(lit(name)) for name in TILL_HEADER)).alias(
        "places"
    )
    raw_columns = {
        name: field_at(col("places")[index]) for index, name in enumerate(LINE_COLUMNS)
    }
    typed_values = struct(
        *(convert(col(name)).alias(name) for name, convert in CONVERSIONS.items())
    )
    coercion_flags = {
        f"coerced_{name}": isnotnull(name) & isnull(f"typed.{name}")
        for name in CONVERSIONS
    }
    return (
        explode_records(
            accepted_files.filter("expected_rows > 0"),
            column_positions,
            size("header").alias("width"),
        )
        .withColumn("fields", evaluate_once(_fields(col("record"))))
        .withColumns(raw_columns)
        .withColumn("typed", evaluate_once(typed_values))
        .select(
            "file_id",
            "record_no",
            *(
                f"typed.{name}" if name in CONVERSIONS else name
                for name in LINE_COLUMNS
            ),
            sum_of(flag.cast("int") for flag in coercion_flags.values()).alias(
                "coerced_values"
            ),
            *named({"padded": size("fields") < col("width"), **coercion_flags}),
        )
    )


def build_load_report(accepted_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report each accepted file's `row_count` and per-flag counts from the output of `parse_till_lines`."""
    counts = lines.groupBy("file_id").agg(
        F.count("*").alias("row_count"),
        *(count_if(flag).alias(flag) for flag in RECORD_FLAGS),
    )
    file_metadata = accepted_files.select("file_id", "file_path", "expected_rows")
    return file_metadata.join(counts, "file_id", "left").fillna(
        0, ["row_count", *RECORD_FLAGS]
    )
