"""Scoring, outlier, distribution, profiling and scaling queries on an existing `customer_rfm` table."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.errors import AcceptanceError
from tillmark.operators import (
    diagnostics,
    outliers,
    profiles,
    scaling,
    scoring,
    validation,
)
from tillmark.operators.customers import filter_valid_customers
from tillmark.sources.sinks import write_report
from tillmark.sources.tables import read_table


def _load_valid_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_customers(read_table(spark, data_dir, "customer_rfm"))


def rfm_acceptance_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected_customers: int | None = None,
) -> DataFrame:
    """Run the acceptance checks on the customer table and report the failing row count for each."""
    matrix = validation.acceptance_matrix(
        read_table(spark, data_dir, "customer_rfm"), expected_customers
    )
    return write_report(matrix, "rfm_acceptance_matrix.csv", output_dir)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quintile scores from 1 to 5 for recency, frequency and monetary value."""
    return scoring.with_scores(_load_valid_customers(spark, data_dir)).select(
        "customer_id", *scoring.SCORE_COLUMNS
    )


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the three quintile scores, for callers that tolerate small errors at quintile boundaries.

    The scores are still exact: finding the boundaries only takes one count per bucket and a sort of
    twelve narrow buckets.
    """
    return scoring.with_scores(_load_valid_customers(spark, data_dir)).select(
        "customer_id", *scoring.SCORES
    )


def rfm_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per RFM score combination."""
    return scoring.score_distribution(
        scoring.with_scores(_load_valid_customers(spark, data_dir))
    )


def rfm_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recency, frequency and monetary outlier flags for each customer."""
    customers = _load_valid_customers(spark, data_dir)
    flagged = outliers.with_outlier_flags(
        customers, outliers.measure_quartiles(customers)
    )
    return flagged.select("customer_id", *outliers.OUTLIER_FLAGS.values())


def rfm_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier bounds and the number of flagged customers for each measure."""
    customers = _load_valid_customers(spark, data_dir)
    quartiles = outliers.measure_quartiles(customers)
    return outliers.outlier_summary(
        outliers.with_outlier_flags(customers, quartiles), quartiles
    )


def rfm_distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments, exact quantiles, and missing and invalid value counts for each measure."""
    return diagnostics.distribution_summary(read_table(spark, data_dir, "customer_rfm"))


def approx_rfm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail quantiles of each measure with a bounded rank error."""
    return diagnostics.approx_quantiles(_load_valid_customers(spark, data_dir))


def rfm_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Spearman correlations between measures and flag the strongest pair."""
    return diagnostics.spearman_matrix(_load_valid_customers(spark, data_dir))


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers in 50 equal-width bins per measure, on both raw and log scales."""
    return diagnostics.measure_histograms(_load_valid_customers(spark, data_dir))


def rfm_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each measure: quartiles, whiskers and outlier counts."""
    return diagnostics.box_plots(_load_valid_customers(spark, data_dir))


def monetary_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spend and compute their cumulative share (the Pareto curve)."""
    return profiles.monetary_concentration(_load_valid_customers(spark, data_dir))


def top_decile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top 10% of customers by spend with the rest."""
    return profiles.top_decile_profile(_load_valid_customers(spark, data_dir))


def score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, median measures and share of spend for each score combination."""
    return profiles.score_profile(
        scoring.with_scores(_load_valid_customers(spark, data_dir))
    )


def score_median_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot median spend by recency score and frequency score for a heatmap."""
    return profiles.score_median_matrix(
        scoring.with_scores(_load_valid_customers(spark, data_dir))
    )


def scaling_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the scaled features for all three scaling candidates.

    Raises `AcceptanceError` if any candidate drops customers or produces non-finite values.
    """
    customers = _load_valid_customers(spark, data_dir)
    scaled = scaling.scale_candidates(customers, outliers.measure_quartiles(customers))
    if incomplete := scaling.find_incomplete_candidates(scaled, customers):
        raise AcceptanceError(
            f"customers are lost or values are not finite in {', '.join(incomplete)}"
        )
    return write_report(scaled, "scaled_features.parquet", output_dir, "candidate")


def scaling_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's center, spread, range and skewness across the three scaling candidates."""
    customers = _load_valid_customers(spark, data_dir)
    return scaling.compare_candidates(
        scaling.scale_candidates(customers, outliers.measure_quartiles(customers))
    )
