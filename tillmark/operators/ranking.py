"""Scalable row numbers, running totals and lagged values.

A window function shuffles an entire group to a single task. These operators instead range-partition the rows,
number each partition independently, and derive global offsets from per-partition totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from tillmark.operators.relational import broadcast_if_small
from tillmark.sources.scratch import materialize


def with_position(
    frame: DataFrame,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    running: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the 1-based row number as `position` and the group's row count as `group_rows`.

    Rows are grouped by the `within` columns, which must be non-null, and sorted by `order`, which must be unique.
    Each `name: column` entry in `running` adds the column's running total as `name` and group total as `name_total`.
    """
    running = running or {}
    # Range boundaries are sampled, so materialize to ensure that both uses below see the same partitioning.
    partitioned = materialize(
        frame.repartitionByRange(*within, *order)
        .sortWithinPartitions(*within, *order)
        .withColumns(
            {"_block": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_totals = partitioned.groupBy(*within, "_block").agg(
        count("*").alias("_rows"),
        F.min("_row").alias("_first_row"),
        *(F.sum(column).alias(name) for name, column in running.items()),
    )
    group_window = Window.partitionBy(*within)
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partition_totals.select(
        *within,
        "_block",
        (
            zeroifnull(F.sum("_rows").over(preceding_window)) - col("_first_row") + 1
        ).alias("_shift"),
        F.sum("_rows").over(group_window).alias("group_rows"),
        *(
            zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in running
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in running),
    )
    running_window = (
        Window.partitionBy(*within, "_block")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(broadcast_if_small(offsets), [*within, "_block"])
        .withColumn("position", expr("_row + _shift"))
        .withColumns(
            {
                name: col(name) + F.sum(column).over(running_window)
                for name, column in running.items()
            }
        )
        .drop("_block", "_row", "_shift")
    )


def with_previous(
    frame: DataFrame, column: str, order: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Add `column` lagged by one row as `previous`, which is null for the first row of each group."""
    numbered = with_position(frame, [*within, *order]).drop("group_rows")
    lagged = numbered.select(
        *within, (col("position") + 1).alias("position"), col(column).alias("previous")
    )
    return numbered.join(lagged, [*within, "position"], "left").select(
        *frame.columns, "previous"
    )
