"""Incrementally update a stored customer table from monthly batches of deliveries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_list,
    count_if,
    flatten,
    isnull,
    size,
)

from tillmark.functions.dates import month_label
from tillmark.functions.lines import LINE_KEY, is_eligible
from tillmark.operators import customers
from tillmark.operators.cleaning import PURCHASE_COLUMNS, deduplicate_with_first_receipt
from tillmark.session import run_concurrently
from tillmark.sources.schemas import TOTAL
from tillmark.sources.scratch import stashed
from tillmark.sources.store import BatchStore, StoredTable


def _merge_customer_totals(versions: DataFrame) -> DataFrame:
    return customers.add_up_totals(
        versions, array_distinct(flatten(collect_list("batches"))).alias("batches")
    )


_INVOICE_KEY = ["customer_id", "invoice_no"]
_LEDGER_TABLES = {
    "lines": StoredTable(
        "line_key_high bigint, line_key_low bigint, sold_in string",
        partition_by=("sold_in",),
    ),
    "invoices": StoredTable(
        f"customer_id string, invoice_no string, sold_at timestamp_ntz, value {TOTAL}, batch string",
        partition_by=("batch",),
    ),
}
_CUSTOMERS_TABLE = StoredTable(
    f"{customers.RUNNING_TOTALS_SCHEMA}, batches array<string>",
    merge=_merge_customer_totals,
)


class CustomerMerge:
    """A customer table with narrow ledger tables for detecting redelivered lines and invoices that span batches.

    New lines are written to the ledgers first, with their invoices batched by month of first receipt. Each
    batch is then upserted and committed separately, so an interrupted merge resumes after the last commit.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.ledger = BatchStore(spark, f"{location}/ledger", _LEDGER_TABLES)
        self.store = BatchStore(
            spark, f"{location}/customers", {"totals": _CUSTOMERS_TABLE}
        )

    def merge(self, deliveries: DataFrame) -> None:
        """Merge raw invoice lines idempotently, skipping lines already merged in any batch."""
        self._upsert_pending()
        with stashed(self.unseen_lines(deliveries)) as new_lines:
            if new_lines.isEmpty():
                return
            invoices = new_lines.groupBy(
                *_INVOICE_KEY, month_label("received_at").alias("batch")
            ).agg(
                F.max("invoice_date").alias("sold_at"),
                F.sum("transaction_amount").alias("value"),
            )
            run_concurrently(
                self.ledger.spark,
                lambda: self.ledger.append("lines", new_lines),
                lambda: self.ledger.append("invoices", invoices),
            )
        self.ledger.commit(f"delivery-{self.ledger.next_version}")
        self._upsert_pending()

    def unseen_lines(self, deliveries: DataFrame) -> DataFrame:
        """Return unmerged eligible lines. Duplicates share an invoice date, so only the input's months are scanned."""
        eligible = deliveries.filter(is_eligible()).withColumn(
            "sold_in", month_label("invoice_date")
        )
        deduplicated = deduplicate_with_first_receipt(
            eligible, *PURCHASE_COLUMNS, "sold_in"
        )
        if not self.ledger.batches:
            return deduplicated
        months = [
            row.sold_in for row in eligible.select("sold_in").distinct().collect()
        ]
        existing_keys = self.ledger.read("lines").filter(col("sold_in").isin(months))
        return deduplicated.join(existing_keys, list(LINE_KEY), "left_anti")

    def table(self) -> DataFrame:
        """Return customers as of the last commit. Recency is computed on read to keep it current for all customers."""
        return customers.cast_monetary_to_double(
            customers.with_recency(self.store.read("totals"))
        ).select(
            *customers.CUSTOMER_COLUMNS,
            size("batches").cast("bigint").alias("batches"),
            array_max("batches").alias("last_batch"),
        )

    def _upsert_pending(self) -> None:
        version = self.ledger.next_version - 1
        batch_names = {
            month: f"{month}.{version}"
            for month in self.ledger.partitions("invoices", version)
        }
        pending_months = [
            month
            for month, name in batch_names.items()
            if name not in self.store.batches
        ]
        if not pending_months:
            return
        with stashed(self._changes(version), "batch") as changes:
            for month in pending_months:
                batch = changes.filter(col("batch") == month).drop("batch")
                self.store.upsert("totals", batch)
                self.store.commit(batch_names[month])

    def _changes(self, version: int) -> DataFrame:
        """Return a ledger version's deltas per batch and customer, counting each invoice only in its first batch."""
        incoming = self.ledger.read_versions("invoices", [version])
        # Semi-join to this delivery's invoices first, so the invoice history is scanned but not aggregated in full.
        existing = self.ledger.read_versions("invoices", range(version)).join(
            incoming, _INVOICE_KEY, "left_semi"
        )
        first_batch = F.min("batch").over(Window.partitionBy(*_INVOICE_KEY))
        return (
            incoming.join(
                existing.selectExpr(*_INVOICE_KEY, "true AS known").distinct(),
                _INVOICE_KEY,
                "left",
            )
            .withColumn("is_new", isnull("known") & (col("batch") == first_batch))
            .groupBy("batch", "customer_id")
            .agg(
                F.max("sold_at").alias("last_purchase_date"),
                count_if("is_new").alias("frequency"),
                F.sum("value").alias("monetary"),
                array("batch").alias("batches"),
            )
        )
