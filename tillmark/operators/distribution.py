"""Compute exact order statistics without loading an entire column into a single task.

Spark's exact `percentile` collects every distinct value of a group in one buffer. This module counts
values first, so duplicates add no cost, then computes cumulative counts at two levels: within narrow
value ranges (bands), and across band totals. Measures are whole days, counts or cents, so the size
and number of bands depend on the magnitude of the values rather than on the row count.
"""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tillmark.operators.ranking import with_position
from tillmark.operators.relational import (
    broadcast_if_small,
    materialize_summary,
    fill_missing_labels,
    with_summary,
)
from tillmark.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5

# Monotonic in the value; each band spans about 1/256 of its values' magnitude. Must be non-nullable, or the
# join on it would add a null filter to only one of the two levels and prevent shuffle reuse.
_BAND_EXPR = "coalesce(floor(signum(value) * log1p(abs(value)) * 256), 0)"


def unpivot_values(
    df: DataFrame, measures: Mapping[str, str], *id_columns: str
) -> DataFrame:
    """Unpivot to one row per input row and measure, with the measure's label as `variable` and its `value`."""
    stack_args = ", ".join(
        f"'{label}', double({expression})" for label, expression in measures.items()
    )
    return df.selectExpr(
        *id_columns, f"stack({len(measures)}, {stack_args}) AS (variable, value)"
    )


def value_counts(values: DataFrame, keys: Sequence[str] = ("variable",)) -> DataFrame:
    """Count the occurrences of each non-null `value` per group, as `weight`."""
    return (
        values.filter("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(count("*").alias("weight"))
    )


def _get_group_keys(counts: DataFrame) -> list[str]:
    return [name for name in counts.columns if name not in ("value", "weight")]


def _band_totals(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count values per group and `band`: in the band (`size`), in lower bands (`below`) and in the group (`total`)."""
    window = Window.partitionBy(*keys).orderBy("band")
    return (
        counts.groupBy(*keys, "band")
        .agg(F.sum("weight").alias("size"))
        .select(
            "*",
            (F.sum("size").over(window) - col("size")).alias("below"),
            F.sum("size")
            .over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )
            .alias("total"),
        )
    )


def with_cumulative_counts(counts: DataFrame) -> DataFrame:
    """Add the number of smaller values in the group (`below`) and the group size (`total`) to value counts."""
    keys = _get_group_keys(counts)
    banded = counts.withColumn("band", expr(_BAND_EXPR))
    running_count = F.sum("weight").over(
        Window.partitionBy(*keys, "band").orderBy("value")
    )
    return (
        banded.withColumn("up_to", running_count)
        .join(_band_totals(banded, keys), [*keys, "band"])
        .selectExpr(
            *keys, "value", "weight", "below + up_to - weight AS below", "total"
        )
    )


def quantile(probability: float) -> Column:
    """Aggregate `with_cumulative_counts` output to the linearly interpolated value at sorted position q(n-1)."""
    numerator, denominator = Fraction(str(probability)).as_integer_ratio()
    scaled_position = f"{numerator} * (total - 1)"
    low, high = (
        f"max(if(below <= {scaled_position} div {denominator} + {offset}, value, NULL))"
        for offset in (0, 1)
    )
    return expr(
        f"{low} + max({scaled_position} % {denominator}) / {denominator} * ({high} - {low})"
    )


def quantiles(
    counts: DataFrame, probabilities: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute exact quantiles from value counts, with one row per group and one column per named quantile."""
    columns = (
        quantile(probability).alias(name) for name, probability in probabilities.items()
    )
    return (
        with_cumulative_counts(counts).groupBy(*_get_group_keys(counts)).agg(*columns)
    )


def grouped_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per group with the exact median of each column, as `median_<column>`."""
    values = unpivot_values(df, {name: name for name in columns}, *keys)
    medians = quantiles(value_counts(values, [*keys, "variable"]), {"median": 0.5})
    return medians.groupBy(*keys).agg(
        *(
            expr(f"max(if(variable = '{name}', median, NULL)) AS median_{name}")
            for name in columns
        )
    )


def with_fences(quartiles: DataFrame) -> DataFrame:
    """Add `iqr` and the Tukey fences, 1.5 interquartile ranges beyond the quartiles.

    Fences for amounts in cents have at most five decimal places. Rounding off the floating-point error
    beyond that prevents a value exactly on a fence from being treated as an outlier.
    """
    return quartiles.selectExpr(
        "*",
        "q3 - q1 AS iqr",
        f"round(q1 - {IQR_MULTIPLIER} * (q3 - q1), 6) AS lower_limit",
        f"round(q3 + {IQR_MULTIPLIER} * (q3 - q1), 6) AS upper_limit",
    )


def box_statistics(counts: DataFrame) -> DataFrame:
    """Compute each group's size, mean, maximum, quartiles, whiskers and outlier counts from value counts."""
    keys = _get_group_keys(counts)
    return (
        with_summary(counts, with_fences(quantiles(counts)), keys)
        .groupBy(*keys, *QUARTILES)
        .agg(
            expr("sum(weight) AS value_count"),
            expr("sum(value * weight) / sum(weight) AS mean_value"),
            expr("max(value) AS max_value"),
            expr(
                "least(q1, min(if(value >= lower_limit, value, NULL))) AS whisker_low"
            ),
            expr(
                "greatest(q3, max(if(value <= upper_limit, value, NULL))) AS whisker_high"
            ),
            expr("sum(if(value < lower_limit, weight, 0)) AS fliers_low"),
            expr("sum(if(value > upper_limit, weight, 0)) AS fliers_high"),
        )
    )


def box_plot_table(values: DataFrame, labels: Iterable[str]) -> DataFrame:
    """Return quartiles, whiskers and outlier counts for each `variable` in `labels`, even if it has no values."""
    return (
        fill_missing_labels(
            box_statistics(materialize(value_counts(values))), "variable", labels
        )
        .select(
            "variable",
            *QUARTILES,
            "whisker_low",
            "whisker_high",
            "fliers_low",
            "fliers_high",
        )
        .fillna(0, ["fliers_low", "fliers_high"])
    )


def rows_at_positions(
    values: DataFrame, keys: Sequence[str], tiebreaker: str, positions: Sequence[str]
) -> DataFrame:
    """Return the rows at the given positions in each group, ordered by `value` and then `tiebreaker`.

    Positions are 1-based SQL expressions over the group size `total`. The output column `mark` is the
    index of the matching entry in `positions`. Band sizes determine which band contains each position,
    so only the rows in those bands are sorted.
    """
    band_keys = [*keys, "band"]
    banded = values.withColumn("band", expr(_BAND_EXPR))
    targets = broadcast_if_small(
        _band_totals(banded.withColumn("weight", lit(1)), keys)
        .selectExpr("*", f"posexplode(array({', '.join(positions)})) AS (mark, wanted)")
        .filter("wanted > below AND wanted <= below + size")
        .selectExpr(*band_keys, "mark", "wanted - below AS position")
    )
    ranked = with_position(
        banded.join(targets, band_keys, "left_semi"),
        ["value", tiebreaker],
        within=band_keys,
    )
    return ranked.join(targets, [*band_keys, "position"]).select(
        *keys, "mark", "value", tiebreaker
    )


def histogram(
    values: DataFrame, keys: Sequence[str], bins: int, bin_expr: str
) -> DataFrame:
    """Count `value` in equal-width bins per group, including empty bins.

    The range runs from the minimum to the maximum value, padded by 0.5 on each side if they are equal.
    `bin_expr` is a SQL expression over `value`, `low` and `high`; the maximum is clamped to the last bin.
    """
    padding = "if(min(value) = max(value), 0.5, 0)"
    ranges = materialize_summary(
        values.groupBy(*keys)
        .agg(
            expr(f"min(value) - {padding} AS low"),
            expr(f"max(value) + {padding} AS high"),
        )
        .filter("low IS NOT NULL")
    )
    bin_counts = (
        with_summary(values, ranges, keys)
        .groupBy(*keys, expr(f"int(least({bin_expr}, {bins - 1})) AS bin_no"))
        .count()
    )
    width = f"double(high - low) / {bins}"
    return (
        ranges.withColumn("bin_no", expr(f"explode(sequence(0, {bins - 1}))"))
        .join(bin_counts, [*keys, "bin_no"], "left")
        .selectExpr(
            *keys,
            "bin_no",
            f"low + bin_no * ({width}) AS bin_start",
            f"low + bin_no * ({width}) + {width} AS bin_end",
            "coalesce(count, 0) AS count",
        )
    )
