"""Maintain the latest verification record per output file from monthly batches of read-back checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from tillmark.functions.dates import month_label
from tillmark.functions.hashing import fingerprint
from tillmark.operators.registries import current_checks, output_status
from tillmark.sources.scratch import stashed
from tillmark.sources.store import BatchStore, StoredTable

_VERIFICATION_TABLE = StoredTable(
    "run_id bigint, file_path string, check_id bigint, checked_at timestamp_ntz, size_bytes bigint, row_count bigint,"
    " status string",
    merge=current_checks,
)


def verification_store(spark: SparkSession, location: str) -> BatchStore:
    return BatchStore(spark, location, {"verification": _VERIFICATION_TABLE})


def upsert_checks(checks: DataFrame, location: str) -> DataFrame:
    """Upsert the checks in monthly batches and return the stored table.

    The latest check per file is kept regardless of batch order. Batch names combine the month and a content
    fingerprint, so replays are skipped while late-arriving checks for an already merged month are still applied.
    """
    store = verification_store(checks.sparkSession, location)
    check_results = checks.withColumns(
        {"status": output_status(), "month": month_label("checked_at")}
    ).drop("readable")
    with stashed(current_checks(check_results, "month"), "month") as batches:
        batch_names = dict(
            batches.groupBy("month")
            .agg(concat_ws(".", "month", fingerprint(batches.columns)))
            .collect()
        )
        pending_months = sorted(
            month for month, name in batch_names.items() if name not in store.batches
        )
        for month in pending_months:
            batch = batches.filter(col("month") == month).drop("month")
            store.upsert("verification", batch)
            store.commit(batch_names[month])
    store.publish("verification")
    return store.read("verification")
