"""Customer RFM queries over `invoice_lines`: current values, monthly snapshots and per-country scores."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import customers, outliers, scoring, validation
from tillmark.operators.cleaning import net_eligible_lines
from tillmark.operators.customers import (
    CUSTOMER_COLUMNS,
    MEASURES,
    cast_monetary_to_double,
    build_customers,
)
from tillmark.operators.relational import materialize_summary
from tillmark.plans.customer_merge import CustomerMerge
from tillmark.plans.features import run_features
from tillmark.sources.scratch import materialize, new_scratch_path, stashed
from tillmark.sources.sinks import write_key_values, write_report
from tillmark.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last purchase date, recency, frequency and monetary value."""
    rfm_df = build_customers(net_eligible_lines(_lines(spark, data_dir)))
    return cast_monetary_to_double(rfm_df).select(*CUSTOMER_COLUMNS, "reference_date")


def rfm_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute RFM for five selected customers from their lines, raising if any differs from the customer table."""
    lines_df = _lines(spark, data_dir)
    validation_df = materialize_summary(
        validation.spot_check(build_customers(net_eligible_lines(lines_df)), lines_df)
    )
    validation.raise_if_any(
        validation_df.filter("validation_status != 'PASS'"), "the spot check failed"
    )
    return validation_df


def rfm_full_recount(
    spark: SparkSession, data_dir: str, customers_dir: str | None = None
) -> DataFrame:
    """Independently recompute every customer's RFM values from their lines and compare with the customer table.

    Uses the stored `customer_rfm` table if `customers_dir` is given; otherwise builds the table from the lines.
    """
    lines_df = _lines(spark, data_dir)
    if customers_dir:
        return validation.recount(
            read_table(spark, customers_dir, "customer_rfm"), lines_df
        )
    return validation.recount(build_customers(net_eligible_lines(lines_df)), lines_df)


def rfm_evidence_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a one-row summary of input size, date range and output checks, and write it as `KEY = value` text."""
    rfm_df = build_customers(net_eligible_lines(_lines(spark, data_dir)))
    flagged_df = outliers.with_outlier_flags(rfm_df, outliers.measure_quartiles(rfm_df))
    summary_df = materialize_summary(validation.evidence_summary(flagged_df))
    write_key_values(
        summary_df,
        f"{output_dir or new_scratch_path(spark, 'evidence')}/evidence_summary.txt",
    )
    return summary_df


def rfm_feature_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Build, validate and write the customer features, and return the customers with outlier flags and scores."""
    return run_features(
        spark,
        data_dir,
        output_dir or new_scratch_path(spark, "features"),
        file_format=file_format,
    )


def rfm_incremental_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge deliveries into a stored customer table in monthly batches and return that table.

    The customer totals are also written as plain Parquet to `customers/totals`.
    """
    customer_merge = CustomerMerge(
        spark, output_dir or new_scratch_path(spark, "customers")
    )
    customer_merge.merge(_lines(spark, data_dir))
    customer_merge.store.publish("totals")
    return customer_merge.table()


def rfm_late_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile customer metrics at the last month-end close with a recomputation that includes late-arriving lines."""
    return customers.late_reconciliation(_lines(spark, data_dir))


def _build_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.monthly_snapshots(
        net_eligible_lines(_lines(spark, data_dir), "invoice_no", "invoice_date")
    )


def rfm_monthly_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build month-end snapshots of the customer table and write them partitioned by month."""
    snapshots_df = cast_monetary_to_double(_build_monthly_snapshots(spark, data_dir))
    return write_report(
        snapshots_df, "rfm_snapshots.parquet", output_dir, "snapshot_month"
    )


def score_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per total RFM score transition between consecutive month-end snapshots."""
    snapshots_df = _build_monthly_snapshots(spark, data_dir)
    with stashed(
        cast_monetary_to_double(snapshots_df).drop("last_purchase_date")
    ) as materialized_df:
        return materialize(scoring.score_migration(materialized_df))


def rfm_scores_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers within each country, so that small markets are scored against their own distribution."""
    eligible_df = net_eligible_lines(
        _lines(spark, data_dir).filter("country IS NOT NULL"), "country"
    )
    scored_df = scoring.with_scores(
        build_customers(eligible_df, "country"), within=["country"]
    )
    return cast_monetary_to_double(scored_df).select(
        "country", "customer_id", *MEASURES.values(), *scoring.SCORES
    )
