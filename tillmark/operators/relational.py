"""Join and reshaping helpers that are robust to data skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    inline,
    lit,
    max_by,
    octet_length,
    struct,
)

from tillmark.sources.scratch import materialize
from tillmark.sources.tables import create_local_dataframe

MAX_SMALL_ROWS = 200_000
MAX_SMALL_BYTES = 32 << 20
SIZE_PROBE_ROWS = 4096


def materialize_summary(frame: DataFrame) -> DataFrame:
    """Materialize a summary for reuse, as a local DataFrame if it is small and as a checkpoint otherwise.

    Most summaries have few rows and need a single job. Larger ones are checkpointed and checked against
    the size limits before being collected to the driver.
    """
    if frame.isLocal():
        return frame
    arrow_table = frame.limit(SIZE_PROBE_ROWS + 1).toArrow()
    if (
        arrow_table.num_rows > min(SIZE_PROBE_ROWS, MAX_SMALL_ROWS)
        or arrow_table.nbytes > MAX_SMALL_BYTES
    ):
        checkpoint = materialize(frame)
        row_count, size_bytes = checkpoint.agg(
            count("*"), F.sum(octet_length(struct("*").cast("string")))
        ).first()
        if row_count > MAX_SMALL_ROWS or size_bytes > MAX_SMALL_BYTES:
            return checkpoint
        arrow_table = checkpoint.toArrow()
    return frame.sparkSession.createDataFrame(arrow_table, frame.schema)


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Materialize a summary and broadcast it if it is small; otherwise fall back to a shuffle join.

    The planner cannot know the size of an aggregate, and would shuffle the large side first.
    """
    materialized = materialize_summary(frame)
    return broadcast(materialized) if materialized.isLocal() else materialized


def broadcast_if_few_rows(frame: DataFrame, rows: int) -> DataFrame:
    """Broadcast a DataFrame if its known row count is small.

    Unlike `broadcast_if_small`, this collects no data and assumes only a few fixed-width columns.
    """
    return broadcast(frame) if rows <= MAX_SMALL_ROWS else frame


def with_summary(
    frame: DataFrame, summary: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each row to its group's summary on `keys`. Without join keys, `summary` must be a single row."""
    if keys:
        return frame.join(broadcast_if_small(summary), list(keys))
    global_summary = materialize_summary(summary.select(struct("*").alias("summary")))
    return frame.withColumn("summary", global_summary.scalar()).select(
        *frame.columns, "summary.*"
    )


def last_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order`. Using `max_by` allows partial aggregation before the shuffle."""
    value_columns = [name for name in frame.columns if name not in keys]
    last_rows = frame.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order)).alias("winner")
    )
    return last_rows.select(*keys, "winner.*").select(*frame.columns)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def named(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _labelled_struct_array(
    label_column: str, rows: Mapping[str, Mapping[str, Column]]
) -> Column:
    return array(
        *(
            struct(lit(label).alias(label_column), *named(row))
            for label, row in rows.items()
        )
    )


def explode_labelled_rows(
    label_column: str, rows: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Explode each input row into one row per entry in `rows`, with the entry's key in `label_column`."""
    return inline(_labelled_struct_array(label_column, rows))


def summary_rows(
    frame: DataFrame, label_column: str, rows: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute one labelled row of aggregates per entry in `rows` in a single pass, even for empty input."""
    return frame.agg(_labelled_struct_array(label_column, rows).alias("rows")).select(
        inline("rows")
    )


def fill_missing_labels(
    summary: DataFrame, label_column: str, labels: Iterable[str]
) -> DataFrame:
    """Ensure a summary has a row for every label, so that a report keeps its shape on empty input."""
    expected = create_local_dataframe(
        summary.sparkSession, [(label,) for label in labels], f"{label_column} string"
    )
    return expected.join(summary, label_column, "left")
