"""Incrementally refresh a monthly sales table, overwriting only the partitions affected by new lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, when

from tillmark.functions.dates import month_label
from tillmark.functions.lines import LINE_KEY, is_clean
from tillmark.operators.cleaning import deduplicate_with_first_receipt
from tillmark.operators.sales import invoice_parts, sales_totals
from tillmark.sources.schemas import AMOUNT
from tillmark.sources.store import BatchStore, StoredTable
from tillmark.sources.tables import create_local_dataframe

_LINES_TABLE = StoredTable(
    "line_key_high bigint, line_key_low bigint, customer_id string, invoice_no string,"
    f" transaction_amount {AMOUNT}, invoice_month string",
    partition_by=("invoice_month",),
)
_MONTHS_SCHEMA = (
    "line_rows bigint, unique_invoices bigint, unique_customers bigint, revenue double, previous_revenue double,"
    " refreshed_by string, invoice_month string"
)


class MonthlySales:
    """Clean lines and their monthly totals, both partitioned by invoice month."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.store = BatchStore(spark, location, {"clean_lines": _LINES_TABLE})
        self._months = self.store.root / "monthly_trends"

    def refresh(self, deliveries: DataFrame, batch_name: str) -> None:
        """Merge raw invoice lines as `batch_name`, skipping the batch if it is already committed.

        New lines are committed last, so a retry after a failure still treats them as new and rewrites
        the same partitions with the same totals.
        """
        if batch_name in self.store.batches:
            return
        purchases = deliveries.filter(is_clean()).withColumn(
            "invoice_month", month_label("invoice_date")
        )
        new_lines = deduplicate_with_first_receipt(
            purchases, "customer_id", "invoice_no", "invoice_month"
        )
        if self.store.batches:
            # Duplicates share an invoice date, so only the months present in this batch need to be scanned.
            batch_months = [
                row.invoice_month
                for row in purchases.select("invoice_month").distinct().collect()
            ]
            new_lines = new_lines.join(
                self._stored_lines(batch_months), list(LINE_KEY), "left_anti"
            )
        version = self.store.next_version
        self.store.append("clean_lines", new_lines)

        existing = self._stored_lines(self.store.partitions("clean_lines", version))
        merged = existing.unionByName(
            self.store.read_versions("clean_lines", [version]).drop("version")
        )
        old_totals = existing.groupBy("invoice_month").agg(
            expr("double(sum(transaction_amount)) AS previous_revenue")
        )
        new_totals = (
            sales_totals(invoice_parts(merged, "invoice_month"), "invoice_month")
            .join(old_totals, "invoice_month", "left")
            .withColumns(
                {
                    "revenue": col("revenue").cast("double"),
                    "refreshed_by": lit(batch_name),
                }
            )
        )
        writer = new_totals.write.partitionBy("invoice_month").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(str(self._months))
        self.store.commit(batch_name)

    def table(self) -> DataFrame:
        """Return the monthly totals with each month's change type from the latest refresh."""
        spark = self.store.spark
        if self._months.exists():
            monthly_totals = spark.read.schema(_MONTHS_SCHEMA).parquet(
                str(self._months)
            )
        else:
            monthly_totals = create_local_dataframe(spark, [], _MONTHS_SCHEMA)
        is_refreshed = col("refreshed_by").isin(self.store.batches[-1:])
        change_type = (
            when(~is_refreshed, "UNCHANGED")
            .when(isnull("previous_revenue"), "INSERTED")
            .otherwise("UPDATED")
        )
        return monthly_totals.select(
            "invoice_month",
            "line_rows",
            "unique_invoices",
            "unique_customers",
            "revenue",
            when(is_refreshed, col("previous_revenue"))
            .otherwise(col("revenue"))
            .alias("previous_revenue"),
            change_type.alias("change_type"),
        )

    def _stored_lines(self, months: list[str]) -> DataFrame:
        return self.store.read("clean_lines").filter(col("invoice_month").isin(months))
