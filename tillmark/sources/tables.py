"""Read the declared tables from Parquet or CSV, and build small DataFrames from Python values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    floor,
    format_string,
    from_csv,
    isnotnull,
    lit,
    raise_error,
    timestamp_add,
    try_to_timestamp,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tillmark.errors import InputError
from tillmark.functions.text import any_timestamp, snake_case
from tillmark.sources.filesystem import SharedPath
from tillmark.sources.schemas import TABLE_SCHEMAS, widen_decimal_type

READ_FAILURES = (PySparkException, Py4JJavaError)

# Session config keys. Disabling multiLine for files without quoted line breaks makes them splittable.
CSV_MULTI_LINE = "spark.tillmark.csv.multiLine"
DATE_FORMAT = "spark.tillmark.dateFormat"

# RFC 4180: quotes are escaped by doubling, backslashes are literal and fields may span lines.
CSV_READ_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "multiLine": True,
    "escape": '"',
    # Defaults to NUL, which would drop NUL characters adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
}


def locate_table(spark: SparkSession, data_dir: str, table: str) -> str | None:
    """Find the file or directory `<table>.parquet`, or else `<table>.csv`, in `data_dir`. Return None if missing."""
    candidate_paths = (
        SharedPath(spark, data_dir) / f"{table}.{suffix}"
        for suffix in ("parquet", "csv")
    )
    return next((str(path) for path in candidate_paths if path.exists()), None)


def read_raw_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its source schema. All CSV fields are read as strings."""
    location = locate_table(spark, data_dir, table)
    if location is None:
        raise InputError(f"{table} is missing from {data_dir}")
    try:
        return (
            _read_csv(spark, location)
            if location.endswith(".csv")
            else spark.read.parquet(location)
        )
    except READ_FAILURES as exc:
        raise InputError(f"{table} is empty or unreadable at {location}") from exc


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema. Extra columns are dropped; missing columns raise `InputError`."""
    return conform_to_schema(read_raw_table(spark, data_dir, table), table)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to match the table's schema. Values that cannot be cast become null.

    Decimals keep their source precision. Monetary values stored as strings or doubles keep ten decimal places.
    """
    casts = _build_column_casts(df, table)
    return df.select(
        *(
            casts[name].alias(name) if name in casts else name
            for name in TABLE_SCHEMAS[table]
        )
    )


def coerced_values(df: DataFrame, table: str) -> dict[str, int]:
    """Count the values per column that `conform_to_schema` coerces to null. Skip the scan if no casts are needed."""
    count_exprs = [
        count_if(isnotnull(name) & value.isNull()).alias(name)
        for name, value in _build_column_casts(df, table).items()
    ]
    return (
        {
            name: count
            for name, count in df.agg(*count_exprs).first().asDict().items()
            if count
        }
        if count_exprs
        else {}
    )


def _build_column_casts(df: DataFrame, table: str) -> dict[str, Column]:
    source_types = dict(df.dtypes)
    missing_columns = [
        name for name in TABLE_SCHEMAS[table] if name not in source_types
    ]
    if missing_columns:
        raise InputError(f"{table} lacks the columns {', '.join(missing_columns)}")
    return {
        name: _lenient_cast(df.sparkSession, col(name), source_types[name], target_type)
        for name, target_type in TABLE_SCHEMAS[table].items()
        if source_types[name].split("(")[0] != target_type.split("(")[0]
    }


def _lenient_cast(
    spark: SparkSession, value: Column, source_type: str, target_type: str
) -> Column:
    if target_type in ("int", "bigint"):
        # Spreadsheets export integers as '6.0'. Non-integer values become null instead of being truncated.
        number = value.try_cast("decimal(38,10)")
        return when(number == floor(number), number).try_cast(target_type)
    if (source_type, target_type) == ("string", "timestamp_ntz"):
        pattern = spark.conf.get(DATE_FORMAT, None)
        return coalesce(
            value.try_cast(target_type),
            _parse_timestamp(value, pattern) if pattern else any_timestamp(value),
        )
    return value.try_cast(widen_decimal_type(target_type))


def _parse_timestamp(text: Column, pattern: str) -> Column:
    """Parse a timestamp as UTC, because the session time zone would shift times in a daylight saving gap."""
    instant = try_to_timestamp(concat(text, lit("Z")), lit(f"{pattern}X"))
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), expr("timestamp_ntz '1970-01-01'")
    )


def _read_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV fields as strings to preserve leading zeros in IDs. `received_at` defaults to the file's mtime.

    Short records are padded with nulls. A value beyond the last header column fails the read, as fields may be shifted.
    """
    options = CSV_READ_OPTIONS | {
        "mode": "PERMISSIVE",
        "multiLine": spark.conf.get(CSV_MULTI_LINE, "true"),
    }
    header_schema = spark.read.options(**options).csv(location).schema
    read_schema = StructType([*header_schema, StructField("_uneven", StringType())])
    raw_df = (
        spark.read.options(**options, columnNameOfCorruptRecord="_uneven")
        .schema(read_schema)
        .csv(location)
    )
    extra_field = from_csv("_uneven", read_schema.toDDL(), {"escape": '"'})["_uneven"]
    columns = {snake_case(name): col(f"`{name}`") for name in header_schema.names}
    # Including every field in the error also prevents column pruning, so the parser always checks the field count.
    record_text = concat_ws(",", *columns.values())
    error_expr = raise_error(
        format_string("a record has more fields than the header: %.200s", record_text)
    )
    columns.setdefault("received_at", col("_metadata.file_modification_time"))
    validated_df = raw_df.where(
        when(extra_field.isNotNull(), error_expr.cast("boolean")).otherwise(True)
    )
    return validated_df.select(
        *(column.alias(name) for name, column in columns.items())
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of parameters or metadata. Using Arrow avoids a Spark job and provides size statistics."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
