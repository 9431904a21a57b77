"""Three feature scaling methods that turn the RFM measures into candidate inputs for clustering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, stddev_pop, when

from tillmark.functions.hashing import fingerprint
from tillmark.functions.numbers import (
    is_finite,
    is_infinite,
    is_missing,
    sample_skewness,
)
from tillmark.operators.customers import MEASURES
from tillmark.operators.distribution import quantiles, unpivot_values, value_counts
from tillmark.operators.outliers import pivot_by_measure
from tillmark.operators.relational import explode_labelled_rows, with_summary
from tillmark.sources.tables import create_local_dataframe

CANDIDATES = ("STANDARD_RAW", "LOG_STANDARD", "ROBUST_RAW")
FEATURES = tuple(f"{name}_scaled" for name in MEASURES.values())


def _standard_scaler_aggregates(value_expr: str, prefix: str) -> list[str]:
    """Build SQL aggregates for the mean and population standard deviation.

    Constant columns use exact values so that they scale to 0.
    """
    is_constant = f"min({value_expr}) = max({value_expr})"
    return [
        f"if({is_constant}, min({value_expr}), avg({value_expr})) AS {prefix}_mean",
        f"if({is_constant}, 0D, stddev_pop({value_expr})) AS {prefix}_std",
    ]


def scale_candidates(
    customers: DataFrame, quartiles: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Scale the measures within each group, returning one row per candidate and customer.

    STANDARD_RAW subtracts the mean and divides by the population standard deviation, LOG_STANDARD does the
    same to ln(1 + value), and ROBUST_RAW uses the median and the interquartile range.
    Outliers are neither clipped nor removed.
    """
    moments = customers.groupBy(*within).agg(
        *(
            expr(agg_expr)
            for name in MEASURES.values()
            for agg_expr in _standard_scaler_aggregates(f"double({name})", name)
            + _standard_scaler_aggregates(f"log1p({name})", f"{name}_log")
        )
    )
    robust_stats = pivot_by_measure(quartiles, within, "median_value", "iqr")
    customers_with_stats = with_summary(
        with_summary(customers, moments, within), robust_stats, within
    )

    def scale_features(transform: str, center: str, scale: str) -> dict[str, Column]:
        return {
            feature: expr(
                f"({transform}({name}) - {name}_{center}) / coalesce(nullifzero({name}_{scale}), 1D)"
            )
            for feature, name in zip(FEATURES, MEASURES.values())
        }

    candidates = {
        "STANDARD_RAW": scale_features("double", "mean", "std"),
        "LOG_STANDARD": scale_features("log1p", "log_mean", "log_std"),
        "ROBUST_RAW": scale_features("double", "median_value", "iqr"),
    }
    scaled = customers_with_stats.select(
        *within, "customer_id", explode_labelled_rows("candidate", candidates)
    )
    return scaled.select(*within, "candidate", "customer_id", *FEATURES)


def find_incomplete_candidates(scaled: DataFrame, customers: DataFrame) -> list[str]:
    """Return the candidates that do not contain exactly the expected customers, once each, with finite values.

    Compares fingerprints of the customer IDs to avoid a join.
    """
    ids = scaled.select(
        "candidate", when(is_finite(*FEATURES), col("customer_id")).alias("customer_id")
    )
    combined_ids = ids.unionByName(
        customers.selectExpr("'expected' AS candidate", "customer_id")
    )
    fingerprints = dict(
        combined_ids.groupBy("candidate").agg(fingerprint(["customer_id"])).collect()
    )
    return [
        name
        for name in CANDIDATES
        if fingerprints.get(name) != fingerprints.get("expected")
    ]


def compare_candidates(scaled: DataFrame) -> DataFrame:
    """Compute descriptive statistics for each feature and scaling candidate."""
    features_by_label = {
        f"{label}_Scaled": feature for label, feature in zip(MEASURES, FEATURES)
    }
    keys = ["candidate", "variable"]
    unpivoted = unpivot_values(scaled, features_by_label, "candidate")
    feature_stats = unpivoted.groupBy(*keys).agg(
        count("*").alias("customers"),
        count_if(is_missing("value")).alias("missing_count"),
        count_if(is_infinite("value")).alias("infinite_count"),
        avg("value").alias("mean_value"),
        stddev_pop("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        sample_skewness("value").alias("skewness"),
    )
    medians = quantiles(value_counts(unpivoted, keys), {"median_value": 0.5})
    expected = create_local_dataframe(
        scaled.sparkSession,
        [(candidate, label) for candidate in CANDIDATES for label in features_by_label],
        "candidate string, variable string",
    )
    stat_columns = (
        "mean_value",
        "median_value",
        "std_value",
        "min_value",
        "max_value",
        "skewness",
    )
    return expected.join(
        feature_stats.join(medians, keys, "left"), keys, "left"
    ).selectExpr(
        "candidate",
        "variable AS feature",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("customers", "missing_count", "infinite_count")
        ),
        *(f"if(abs({name}) < 1e-9, 0D, {name}) AS {name}" for name in stat_columns),
    )
