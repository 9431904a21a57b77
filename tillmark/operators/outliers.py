"""Flag outlier customers using the 1.5 * IQR rule. Outliers are never removed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from tillmark.functions.numbers import any_of, percent
from tillmark.operators.customers import MEASURES
from tillmark.operators.distribution import (
    quantiles,
    unpivot_values,
    value_counts,
    with_fences,
)
from tillmark.operators.relational import (
    materialize_summary,
    summary_rows,
    with_summary,
)

OUTLIER_FLAGS = {
    **{label: f"{name}_outlier" for label, name in MEASURES.items()},
    "Any_RFM_Outlier": "any_rfm_outlier",
}


def measure_quartiles(customers: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute exact quartiles, IQR and outlier limits per group and measure. The result is materialized eagerly."""
    counts = value_counts(
        unpivot_values(customers, MEASURES, *keys), [*keys, "variable"]
    )
    return materialize_summary(with_fences(quantiles(counts)))


def pivot_by_measure(
    summary: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Pivot on `variable` to one row per group, with columns such as `recency_iqr`."""
    return summary.groupBy(*keys).agg(
        *(
            expr(f"max(if(variable = '{label}', {column}, NULL)) AS {name}_{column}")
            for label, name in MEASURES.items()
            for column in columns
        )
    )


def with_outlier_flags(
    customers: DataFrame, quartiles: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add an outlier flag per measure, plus `any_rfm_outlier`. A value exactly on a limit is not flagged."""
    flags = {
        f"{name}_outlier": expr(
            f"double({name}) NOT BETWEEN {name}_lower_limit AND {name}_upper_limit"
        )
        for name in MEASURES.values()
    }
    return (
        with_summary(
            customers,
            pivot_by_measure(quartiles, keys, "lower_limit", "upper_limit"),
            keys,
        )
        .withColumns(flags)
        .select(
            *customers.columns, *flags, any_of(map(col, flags)).alias("any_rfm_outlier")
        )
    )


def outlier_summary(flagged: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Return each measure's outlier limits, with the count and rate of flagged customers per measure and overall."""
    aggregations = {
        label: {
            "flagged_customers": count_if(flag),
            "flagged_rate_percent": percent(count_if(flag), count("*")),
        }
        for label, flag in OUTLIER_FLAGS.items()
    }
    limit_columns = ("q1", "q3", "iqr", "lower_limit", "upper_limit")
    return (
        summary_rows(flagged, "variable", aggregations)
        .join(quartiles, "variable", "left")
        .select("variable", *limit_columns, "flagged_customers", "flagged_rate_percent")
    )
