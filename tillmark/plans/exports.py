"""Export monthly CSV partitions with checksum verification, and record and validate input baselines."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, length, lit, nullif, zeroifnull

from tillmark.errors import AcceptanceError, InputError
from tillmark.functions.dates import month_label
from tillmark.functions.hashing import sum_row_hashes
from tillmark.functions.lines import LINE_COLUMNS, is_clean, line_amount
from tillmark.operators.cleaning import (
    find_changed_days,
    compute_daily_baseline,
    aggregate_duplicates,
)
from tillmark.operators.validation import raise_if_any
from tillmark.sources.filesystem import SharedPath
from tillmark.sources.sinks import write_table
from tillmark.sources.tables import create_local_dataframe


def export_clean_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the clean lines as CSV partitioned by invoice month and return the read-back verification report.

    Raise `AcceptanceError` if the summed row hashes differ between the data written and the data read back.
    CSV cannot distinguish empty strings from nulls, so empty strings are written as null.
    """
    spark = lines.sparkSession
    purchases = lines.filter(is_clean()).select(*LINE_COLUMNS)
    if purchases.isEmpty():
        raise InputError("there are no clean lines to export")
    empty_to_null = {
        name: nullif(name, lit(""))
        for name, dtype in purchases.dtypes
        if dtype == "string"
    }
    deduplicated = aggregate_duplicates(purchases, LINE_COLUMNS).drop("copies")
    clean = deduplicated.withColumns(
        {**empty_to_null, "transaction_amount": line_amount()}
    )
    checksum = sum_row_hashes(clean.columns).alias("hashes")
    observation = Observation()
    export_dir = SharedPath(spark, output_dir) / "clean_lines.csv"
    export_lines = clean.observe(observation, checksum).withColumn(
        "invoice_month", month_label("invoice_date")
    )
    monthly_stats = (
        write_table(export_lines, str(export_dir), "invoice_month")
        .groupBy("invoice_month")
        .agg(
            count("*").alias("row_count"),
            lit(len(clean.columns)).alias("column_count"),
            count_distinct("customer_id").alias("customers"),
            F.sum("transaction_amount").cast("double").alias("amount_total"),
            zeroifnull(F.sum(length("description"))).alias("description_chars"),
            checksum,
        )
        .collect()
    )
    status = (
        "PASS"
        if sum(int(row.hashes) for row in monthly_stats)
        == int(observation.get["hashes"])
        else "FAIL"
    )
    verification = create_local_dataframe(
        spark,
        (
            (
                *row[:-1],
                (export_dir / f"invoice_month={row.invoice_month}").size(),
                status,
            )
            for row in monthly_stats
        ),
        "invoice_month string, row_count bigint, column_count int, customers bigint, amount_total double,"
        " description_chars bigint, size_bytes bigint, status string",
    )
    report = write_table(
        verification.coalesce(1), f"{output_dir}/export_verification.csv"
    )
    if status != "PASS":
        raise AcceptanceError(
            f"the lines read back from {export_dir} differ from those written"
        )
    return report


def record_baseline(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the input's size and fingerprint per delivery date as JSON and return the stored baseline."""
    return write_table(
        compute_daily_baseline(lines), f"{output_dir}/input_baseline.json"
    )


def require_unchanged(lines: DataFrame, output_dir: str) -> None:
    """Raise an error listing the changed dates if the input no longer matches the baseline in `output_dir`."""
    reader = lines.sparkSession.read.schema("delivery_date date, fingerprint string")
    raise_if_any(
        find_changed_days(lines, reader.json(f"{output_dir}/input_baseline.json")),
        "the input has changed",
    )
