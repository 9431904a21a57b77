"""Ingest raw till CSV files into a single typed table, loading each file exactly once."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import tills
from tillmark.operators.deliveries import filter_unloaded_files
from tillmark.operators.validation import raise_if_any
from tillmark.session import run_concurrently
from tillmark.sources.deliveries import read_till_files
from tillmark.sources.scratch import stashed
from tillmark.sources.store import BatchStore, StoredTable


def _flag_columns_ddl(data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in tills.RECORD_FLAGS)


_TABLES = {
    "lines": StoredTable(
        "file_id bigint, record_no bigint, invoice_no string, stock_code string, description string, quantity double,"
        " invoice_date timestamp_ntz, unit_price double, customer_id string, country string, coerced_values int,"
        f" {_flag_columns_ddl('boolean')}"
    ),
    "report": StoredTable(
        f"file_id bigint, file_path string, expected_rows bigint, row_count bigint, {_flag_columns_ddl('bigint')}"
    ),
    "quarantine": StoredTable(
        "file_id bigint, file_path string, reason string, missing_columns array<string>"
    ),
}


def till_store(spark: SparkSession, output_dir: str) -> BatchStore:
    """Return the store of typed `lines` and `report` for all loaded files, and `quarantine` for current rejects."""
    return BatchStore(spark, output_dir, _TABLES)


def run_till_load(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Incrementally load pending files and return the stored lines for all files in the input.

    Nothing is committed unless the stored row count of every valid file matches its declared count.
    """
    store = till_store(spark, output_dir)
    files_df = read_till_files(spark, input_dir)
    pending_df = filter_unloaded_files(files_df, store.read("report"))
    with stashed(
        tills.validate_till_files(tills.decode_till_files(pending_df))
    ) as validation_df:
        valid_df = validation_df.filter("reason = 'PASS'")
        run_concurrently(
            spark,
            lambda: store.append("lines", tills.parse_till_lines(valid_df)),
            lambda: store.replace(
                "quarantine", validation_df.filter("reason != 'PASS'")
            ),
        )
        store.append(
            "report",
            tills.build_load_report(
                valid_df, store.read_versions("lines", [store.next_version])
            ),
        )
    report_df = store.read_versions("report", [store.next_version])
    raise_if_any(
        report_df.filter("row_count != expected_rows"),
        "stored lines differ from the declared rows",
    )
    store.commit(f"load-{store.next_version}")
    return (
        store.read("lines")
        .join(files_df, "file_id", "left_semi")
        .drop(*tills.RECORD_FLAGS)
    )
