"""Data quality, revenue, purchase behavior and exception queries over `invoice_lines`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillmark.functions.dates import month_start
from tillmark.functions.hashing import fingerprint
from tillmark.operators import cleaning, exceptions, sales
from tillmark.operators.cleaning import PURCHASE_COLUMNS
from tillmark.operators.findings import headline_findings
from tillmark.plans import exports
from tillmark.plans.analysis import register_inputs, run_analysis
from tillmark.plans.cleaning import run_cleaning
from tillmark.plans.monthly_refresh import MonthlySales
from tillmark.sources.scratch import materialize, new_scratch_path
from tillmark.sources.sinks import write_report
from tillmark.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def line_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows failing each check: nulls, duplicates, cancellations, invalid quantities and invalid prices."""
    return cleaning.quality_audit(_lines(spark, data_dir))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate lines and the amount by which they would overstate revenue."""
    return cleaning.duplicate_lines(_lines(spark, data_dir))


def input_baseline_record(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record each delivery day's size and fingerprint, and verify that the input still matches this baseline."""
    output_dir = output_dir or new_scratch_path(spark, "baseline")
    baseline_df = exports.record_baseline(_lines(spark, data_dir), output_dir)
    exports.require_unchanged(_lines(spark, data_dir), output_dir)
    return baseline_df


def clean_transactions_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean, eligible and exception tables, and return the deduplicated lines with their flags."""
    return run_cleaning(
        spark, data_dir, output_dir or new_scratch_path(spark, "cleaning")
    )


def csv_export_read_back(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the clean lines to one CSV directory per month and return the read-back results for each."""
    return exports.export_clean_lines(
        _lines(spark, data_dir), output_dir or new_scratch_path(spark, "export")
    )


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines, invoices, customers and revenue by month, flagging the highest and lowest revenue months."""
    clean_df = cleaning.net_clean_lines(_lines(spark, data_dir), "invoice_date")
    return sales.monthly_trends(sales.invoice_parts(clean_df, "invoice_date"))


def monthly_trends_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly table as of the start of the latest delivery month, then refresh it with that month's lines.

    Each batch name includes a content fingerprint, so a rerun skips a batch only if none of its lines have changed.
    """
    lines_df = _lines(spark, data_dir)
    monthly_sales = MonthlySales(
        spark, output_dir or new_scratch_path(spark, "monthly-sales")
    )
    max_received_at = lines_df.agg(F.max("received_at").cast("string")).first()[0]
    is_open = col("received_at") >= month_start(lit(max_received_at)).cast(
        "timestamp_ntz"
    )
    for in_open_month, content_hash in sorted(
        lines_df.groupBy(is_open).agg(fingerprint(lines_df.columns)).collect()
    ):
        batch_name = (
            f"{'open month' if in_open_month else 'closed months'} {content_hash}"
        )
        monthly_sales.refresh(lines_df.filter(is_open == in_open_month), batch_name)
    return monthly_sales.table()


def country_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by revenue, with their revenue share and cumulative share."""
    clean_df = cleaning.net_clean_lines(_lines(spark, data_dir), "country")
    return sales.country_contribution(sales.invoice_parts(clean_df, "country"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct invoice and customer counts per month, per country and overall."""
    return sales.approx_distinct_counts(_lines(spark, data_dir))


def _load_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.invoice_totals(
        cleaning.eligible_lines(_lines(spark, data_dir), "stock_code")
    )


def invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value, distinct product count and total quantity per customer and invoice."""
    return _load_invoice_totals(spark, data_dir).withColumn(
        "invoice_value", col("invoice_value").cast("double")
    )


def purchase_behavior_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for invoice value, products per invoice and invoices per customer."""
    return sales.purchase_behavior(
        materialize(
            _load_invoice_totals(spark, data_dir).drop("invoice_no", "total_quantity")
        )
    )


def _load_invoice_values(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    invoices_df = sales.invoice_parts(
        cleaning.net_eligible_lines(_lines(spark, data_dir), "invoice_no")
    )
    return materialize(
        invoices_df.selectExpr(*columns, "transaction_amount AS invoice_value")
    )


def purchase_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for invoice value and invoices per customer."""
    return sales.purchase_box_plots(
        _load_invoice_values(spark, data_dir, "customer_id")
    )


def invoice_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices in 60 equal-width bins of invoice value."""
    return sales.invoice_value_histogram(_load_invoice_values(spark, data_dir))


def exception_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellations, returns and invalid lines per month in mutually exclusive categories."""
    return exceptions.monthly_profile(
        cleaning.exception_lines(_lines(spark, data_dir), "invoice_date")
    )


def exception_monthly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot exception line counts into a month-by-category matrix for a stacked chart."""
    return exceptions.monthly_matrix(exception_monthly_profile(spark, data_dir))


def exception_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank exception categories by line count."""
    return exceptions.category_totals(exception_monthly_profile(spark, data_dir))


def exceptions_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exceptions by country and category, with their share of the country's lines."""
    return exceptions.by_country(
        cleaning.deduplicate_lines(_lines(spark, data_dir), "country", "invoice_no")
    )


def exceptions_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by exception line count, with their exception rate and most frequent category."""
    return exceptions.by_product(
        cleaning.deduplicate_lines(_lines(spark, data_dir), "stock_code", "invoice_no")
    )


def analysis_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize six key findings as text and write each with its source table name for traceability."""
    findings_df = headline_findings(
        cleaning.deduplicate_lines(
            _lines(spark, data_dir), *PURCHASE_COLUMNS, "country"
        )
    )
    return write_report(
        findings_df, "interpretation_registry.parquet", output_dir
    ).drop("source_table")


def question_input_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the dataset, columns and operation for each analysis question, with input completeness metrics."""
    registry_df = register_inputs(
        _lines(spark, data_dir), output_dir or new_scratch_path(spark, "questions")
    )
    return registry_df.select(
        "question_id",
        "dataset",
        "input_columns",
        "operation",
        "input_rows",
        "missing_values",
    )


def analysis_questions_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer the seven predefined analysis questions and return each output table's row count and control total."""
    return run_analysis(
        spark, data_dir, output_dir or new_scratch_path(spark, "analysis")
    )
