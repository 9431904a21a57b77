"""Backfill the streaming jobs from stored tables and return their results."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.lines import line_amount
from tillmark.sources.scratch import new_scratch_path
from tillmark.sources.tables import read_table
from tillmark.streaming.intake import IntakeStream
from tillmark.streaming.lines import (
    CleanLinesStream,
    CustomerStream,
    FeedHealthStream,
    MonthlySalesStream,
)
from tillmark.streaming.segments import OnlineKMeansStream, SegmentScoringStream


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming invoice lines and route each to the clean or exception table.

    Monetary columns keep their original data types.
    """
    routed = CleanLinesStream(spark, new_scratch_path(spark, "clean-lines")).backfill(
        data_dir
    )
    amounts = read_table(spark, data_dir, "invoice_lines").select(
        "unit_price", line_amount().alias("transaction_amount")
    )
    return routed.withColumns(
        {name: routed[name].cast(dtype) for name, dtype in amounts.dtypes}
    )


def stream_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer RFM table incrementally, updating it with each micro-batch."""
    return CustomerStream(spark, new_scratch_path(spark, "customers")).backfill(
        data_dir
    )


def stream_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month and country, updating the totals for late-arriving lines."""
    return MonthlySalesStream(spark, new_scratch_path(spark, "monthly-sales")).backfill(
        data_dir
    )


def stream_daily_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's data quality metrics for each delivery date."""
    return FeedHealthStream(spark, new_scratch_path(spark, "feed-health")).backfill(
        data_dir
    )


def stream_export_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each delivered file path."""
    return IntakeStream(spark, new_scratch_path(spark, "intake")).backfill(data_dir)


def stream_segment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming customers with the saved models and track segment sizes and center drift."""
    centers = read_table(spark, data_dir, "model_centers")
    return SegmentScoringStream(
        spark, new_scratch_path(spark, "segments"), centers
    ).backfill(data_dir)


def stream_kmeans_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an online K-Means update to the saved centers for each micro-batch and return the final centers."""
    centers = read_table(spark, data_dir, "model_centers")
    return OnlineKMeansStream(
        spark, new_scratch_path(spark, "centers"), centers
    ).backfill(data_dir)
