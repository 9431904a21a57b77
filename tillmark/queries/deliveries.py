"""Validate and load branch CSV exports (`export_files`) and raw till CSV files (`raw_files`)."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import deliveries, tills
from tillmark.plans.intake import run_export_rfm, run_ingest
from tillmark.plans.tills import run_till_load
from tillmark.sources.deliveries import parse_files, read_deliveries, read_till_files
from tillmark.sources.scratch import new_scratch_path
from tillmark.sources.sinks import write_report


def export_input_verification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each delivered file is present, readable, complete and of the declared size."""
    verification_df = deliveries.verify_files(
        parse_files(read_deliveries(spark, data_dir))
    )
    return write_report(verification_df, "input_verification.parquet", output_dir)


def export_eligibility_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file in the `eligible` dataset for records that would distort customer metrics."""
    files_df = parse_files(
        read_deliveries(spark, data_dir).filter("dataset = 'eligible'")
    )
    return deliveries.eligibility_checks(
        files_df.filter(deliveries.has_required_columns())
    )


def export_checksum_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the checksums of the first and latest delivery of each file path."""
    report_df = deliveries.checksum_report(read_deliveries(spark, data_dir))
    return write_report(report_df, "input_checksum_report.parquet", output_dir)


def export_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from the files' values to show schema drift in each dataset."""
    return deliveries.infer_column_types(parse_files(read_deliveries(spark, data_dir)))


def export_exception_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank exception categories by record count in the latest exception files."""
    files_df = parse_files(
        deliveries.get_latest_deliveries(read_deliveries(spark, data_dir), "exceptions")
    )
    return deliveries.count_exception_categories(
        files_df.filter(deliveries.has_required_columns())
    )


def export_ingest_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the latest sales files into one typed table, quarantining files that fail validation."""
    return run_ingest(spark, data_dir, output_dir or new_scratch_path(spark, "ingest"))


def export_rfm_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the customer RFM table from the latest `eligible` files that pass validation."""
    return run_export_rfm(
        spark, data_dir, output_dir or new_scratch_path(spark, "export-rfm")
    )


def csv_quoting_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each till file's CSV quoting as valid, recoverable or unparseable, and report malformed fields."""
    return tills.audit_quoting(
        tills.decode_till_files(read_till_files(spark, data_dir))
    )


def raw_csv_load_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the till files into typed invoice lines, counting values that fail to parse."""
    return run_till_load(
        spark, data_dir, output_dir or new_scratch_path(spark, "tills")
    )
