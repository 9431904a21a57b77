"""Ingest delivered CSV files into a typed table, or build the customer table directly from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tillmark.operators import deliveries
from tillmark.operators.customers import (
    CUSTOMER_COLUMNS,
    cast_monetary_to_double,
    build_customers,
)
from tillmark.operators.validation import raise_if_any
from tillmark.session import run_concurrently
from tillmark.sources.deliveries import parse_files, read_deliveries
from tillmark.sources.scratch import materialize, stashed
from tillmark.sources.sinks import write_table
from tillmark.sources.store import BatchStore, StoredTable

_INGEST_TABLES = {
    "lines": StoredTable(
        "file_id bigint, record_no bigint, dataset string, invoice_no string, stock_code string, description string,"
        " quantity double, invoice_date timestamp_ntz, unit_price double, customer_id string, country string,"
        " transaction_amount double",
        partition_by=("dataset",),
    ),
    "loaded": StoredTable(
        "file_id bigint, file_path string, dataset string, expected_rows bigint, sha256 string"
    ),
    "quarantine": StoredTable(
        "file_id bigint, file_path string, reason string, missing_columns array<string>"
    ),
}


def ingest_store(spark: SparkSession, output_dir: str) -> BatchStore:
    """Return the store holding the typed `lines` of all `loaded` files and the files currently in `quarantine`."""
    return BatchStore(spark, output_dir, _INGEST_TABLES)


def run_ingest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Incrementally load sales files and return the lines from the latest delivery of each path.

    Quarantined files are retried on every run, since a missing file may have arrived in the meantime.
    """
    store = ingest_store(spark, output_dir)
    latest_deliveries = deliveries.get_latest_deliveries(
        read_deliveries(spark, input_dir), "clean", "eligible"
    )
    pending = parse_files(
        deliveries.filter_unloaded_files(latest_deliveries, store.read("loaded"))
    )
    with stashed(
        pending.withColumn(
            "reason", deliveries.first_failure(deliveries.file_failure_conditions())
        )
    ) as files:
        _load_files(store, files)
    return store.read("lines").join(latest_deliveries, "file_id", "left_semi")


def _load_files(store: BatchStore, files: DataFrame) -> None:
    """Load accepted files and quarantine the rest. Commit only if each loaded file has its expected row count."""
    accepted = files.filter("reason = 'PASS'")
    run_concurrently(
        store.spark,
        lambda: store.append("lines", deliveries.parse_sales_lines(accepted)),
        lambda: store.append("loaded", accepted),
        lambda: store.replace("quarantine", files.filter("reason != 'PASS'")),
    )
    actual_counts = (
        store.read_versions("lines", [store.next_version]).groupBy("file_id").count()
    )
    row_counts = accepted.select("file_id", "expected_rows").join(
        actual_counts, "file_id", "left"
    )
    raise_if_any(
        row_counts.filter("coalesce(count, 0) != expected_rows"),
        "stored lines differ from the declared rows",
    )
    store.commit(f"load-{store.next_version}")


def run_export_rfm(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Build the customer table from the eligible files that match their baselines and pass all validation rules.

    Also write a report of rejected files with all their failures, and a JSON baseline for each accepted file.
    """
    latest_deliveries = deliveries.get_latest_deliveries(
        read_deliveries(spark, input_dir), "eligible"
    )
    with stashed(parse_files(latest_deliveries)) as files:
        invoices = materialize(deliveries.aggregate_file_invoices(files))
        validated = materialize(deliveries.validate_eligible_files(files, invoices))
    accepted = validated.filter(size("failures") == 0).drop("failures")

    def write_customers() -> DataFrame:
        customers = build_customers(
            invoices.join(accepted, "file_id", "left_semi")
        ).select(*CUSTOMER_COLUMNS)
        return write_table(
            cast_monetary_to_double(customers), f"{output_dir}/customer_rfm.csv"
        )

    stored_customers, *_ = run_concurrently(
        spark,
        write_customers,
        lambda: write_table(
            validated.filter(size("failures") > 0), f"{output_dir}/refused_files.json"
        ),
        lambda: write_table(accepted, f"{output_dir}/input_baseline.json"),
    )
    return stored_customers
