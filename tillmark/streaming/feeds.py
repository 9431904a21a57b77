"""Streaming sources for the declared tables: read a landing directory or replay a stored table."""

import math
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmark.sources.schemas import TABLE_SCHEMAS, widen_decimal_type
from tillmark.sources.scratch import temporary_folder
from tillmark.sources.tables import conform_to_schema, locate_table, read_raw_table

REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int = 1000,
    source_schema: StructType | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory, oldest first, conformed to the table's schema.

    Files must use the declared types unless `source_schema` is given. Monetary values may have up to ten decimal
    places. `maxFileAge` is raised because, by default, Spark skips files over a week older than the newest one.
    """
    declared_schema = ", ".join(
        f"{name} {widen_decimal_type(dtype)}"
        for name, dtype in TABLE_SCHEMAS[table].items()
    )
    reader = spark.readStream.schema(source_schema or declared_schema)
    return conform_to_schema(
        reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d").parquet(
            folder
        ),
        table,
    )


@contextmanager
def replayed_table(
    spark: SparkSession, folder: str, table: str, batches: int = REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Replay a stored table as a stream of roughly `batches` micro-batches to backfill a streaming job.

    Parquet is read in place, partitioned or not. A file cannot span micro-batches, so CSV tables and Parquet tables
    with fewer files than batches are first staged as temporary Parquet files. The rows are the same either way.
    """
    source_df = read_raw_table(spark, folder, table)
    location = locate_table(spark, folder, table)

    def create_stream(path: str, num_files: int) -> DataFrame:
        return read_parquet_stream(
            spark, path, table, max(1, math.ceil(num_files / batches)), source_df.schema
        )

    if (
        location.endswith(".parquet")
        and (num_files := len(source_df.inputFiles())) >= batches
    ):
        yield create_stream(location, num_files)
        return
    with temporary_folder(spark, f"{table}-feed") as staging_dir:
        rows_per_file = math.ceil(
            source_df.count() / (batches * spark.sparkContext.defaultParallelism)
        )
        source_df.write.option("maxRecordsPerFile", rows_per_file).mode(
            "append"
        ).parquet(str(staging_dir))
        # Files are streamed by modification time. Assign times in name order so every replay keeps the table's order.
        now_millis = time.time_ns() // 1_000_000
        for age_seconds, name in enumerate(reversed(staging_dir.names())):
            (staging_dir / name).set_modified(now_millis - 1000 * age_seconds)
        yield create_stream(str(staging_dir), len(staging_dir.names()))
