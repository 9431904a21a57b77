"""Write tables as Parquet, CSV or JSON, and records as `KEY = value` text."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    nullif,
    to_json,
)
from pyspark.sql.types import AtomicType, StructType

from tillmark.session import ActionPool
from tillmark.sources.scratch import new_scratch_path
from tillmark.sources.tables import CSV_READ_OPTIONS

_TIMESTAMPS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {**_TIMESTAMPS, "ignoreNullFields": False},
    "csv": {
        **_TIMESTAMPS,
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        # Multiline CSV files are not splittable, so limit their size.
        "maxRecordsPerFile": 1_000_000,
    },
}
_READ_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMPS,
    "csv": {**_TIMESTAMPS, **CSV_READ_OPTIONS, "lineSep": "\n"},
}


def _infer_file_format(location: str) -> str:
    suffix = location.rpartition(".")[2]
    if suffix not in _WRITE_OPTIONS:
        raise ValueError(f"{location} must end in one of .{', .'.join(_WRITE_OPTIONS)}")
    return suffix


def write_table(frame: DataFrame, location: str, *partition_by: str) -> DataFrame:
    """Overwrite the table at `location` and read it back, inferring the format from the file extension.

    For CSV, arrays and structs are serialized as JSON strings.
    """
    file_format = _infer_file_format(location)
    if file_format == "csv":
        nested_columns = [
            field.name
            for field in frame.schema
            if not isinstance(field.dataType, AtomicType)
        ]
        frame = frame.withColumns({name: to_json(name) for name in nested_columns})
    writer = frame.write.format(file_format).options(
        partitionOverwriteMode="static", **_WRITE_OPTIONS[file_format]
    )
    writer.partitionBy(*partition_by).mode("overwrite").save(location)
    return read_output_table(frame.sparkSession, location, frame.schema)


def read_output_table(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read a table written by `write_table`, restoring the original column order."""
    file_format = _infer_file_format(location)
    stored_df = (
        spark.read.format(file_format)
        .options(**_READ_OPTIONS[file_format])
        .schema(schema)
        .load(location)
    )
    return stored_df.to(schema.toNullable())


def write_report(
    frame: DataFrame, file_name: str, output_dir: str | None, *partition_by: str
) -> DataFrame:
    """Write a table under `output_dir`, defaulting to a new scratch subdirectory, and read it back."""
    report_dir = output_dir or new_scratch_path(frame.sparkSession, "report")
    return write_table(frame, f"{report_dir}/{file_name}", *partition_by)


def write_reports(
    reports: Mapping[str, DataFrame], output_dir: str | None
) -> dict[str, DataFrame]:
    """Write multiple reports, keyed by file name, concurrently. See `write_report`."""
    spark = next(iter(reports.values())).sparkSession
    report_dir = output_dir or new_scratch_path(spark, "report")
    with ActionPool(spark) as pool:
        return dict(
            zip(
                reports,
                pool.map(
                    write_table,
                    reports.values(),
                    (f"{report_dir}/{name}" for name in reports),
                ),
            )
        )


def format_key_values(record: Mapping[str, object]) -> str:
    """Format a record as one `KEY = value` line per entry."""
    return "".join(
        f"{key.upper()} = {'NONE' if value in (None, '') else value}\n"
        for key, value in record.items()
    )


def write_key_values(frame: DataFrame, location: str) -> None:
    """Write each row as a block of `KEY = value` lines, in parallel."""

    def format_field(name: str, dtype: str) -> Column:
        value = (
            array_join(name, ", ")
            if dtype.startswith("array")
            else col(name).cast("string")
        )
        return format_string(
            f"{name.upper()} = %s\n", coalesce(nullif(value, lit("")), lit("NONE"))
        )

    text_df = frame.select(
        concat(*(format_field(name, dtype) for name, dtype in frame.dtypes)).alias(
            "value"
        )
    )
    text_df.write.mode("overwrite").text(location)
