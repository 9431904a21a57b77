"""Quantile sketches stored as DataFrames of counts in logarithmic buckets (DDSketch; Masson et al., 2019).

Sketches merge by summing counts, so results are independent of row order and partitioning, and a new batch's
sketch can be merged into a stored one. Each quantile is within `RELATIVE_ERROR` of the true value at that rank.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, isnotnull, lit, log, when

RELATIVE_ERROR = 0.005
GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the non-null, non-negative values per group and `bucket` as `weight`. Zero maps to the null bucket."""
    bucket = ceil(log(value_col) / math.log(GROWTH)).alias("bucket")
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, bucket)
        .agg(count("*").alias("weight"))
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same `keys` by summing their bucket weights."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("weight").alias("weight"))


def sketch_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's total `weight` and named quantiles. The window covers at most a few thousand buckets."""
    window = Window.partitionBy(*keys)
    cumulative_weights = sketches.withColumns(
        {
            "reached": F.sum("weight").over(window.orderBy("bucket")),
            "total": F.sum("weight").over(window),
        }
    )
    bucket_value = coalesce(2 * F.pow(GROWTH, "bucket") / (GROWTH + 1), lit(0.0))
    return cumulative_weights.groupBy(*keys).agg(
        F.sum("weight").alias("weight"),
        *(
            F.min(
                when(col("reached") >= col("total") * probability, bucket_value)
            ).alias(name)
            for name, probability in probabilities.items()
        ),
    )
