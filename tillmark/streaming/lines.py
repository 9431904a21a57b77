"""Streaming jobs for invoice lines. None uses a watermark, so late data is always processed."""

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_from_unix_date,
    expr,
    isnotnull,
    lit,
    xxhash64,
)

from tillmark.functions.dates import month_label, month_start
from tillmark.functions.lines import (
    LINE_COLUMNS,
    LINE_KEY,
    is_clean,
    is_eligible,
    line_amount,
    line_key,
)
from tillmark.operators import customers
from tillmark.operators.cleaning import (
    PURCHASE_COLUMNS,
    count_lines_per_bucket,
    aggregate_duplicates,
    invoice_bucket,
)
from tillmark.operators.exceptions import daily_feed_health
from tillmark.operators.relational import (
    MAX_SMALL_ROWS,
    explode_labelled_rows,
    last_per_key,
)
from tillmark.session import run_concurrently
from tillmark.sources.schemas import MONEY_SCALE, TOTAL, ddl
from tillmark.sources.store import StoredTable, keep_all
from tillmark.streaming.job import StreamJob, deduplicate_stream

_ROUTED_LINES = StoredTable(
    f"{ddl('clean_lines')}, route string, is_eligible boolean", merge=keep_all
)
_SALES_TOTALS = ("line_rows", "unique_invoices", "unique_customers", "revenue")
_LINE_FACT = (*LINE_KEY, "invoice_date", "quantity", "unit_price")


def _aggregate_increments(
    lines_df: DataFrame, group_columns: list[str], distinct_columns: list[str]
) -> DataFrame:
    """Return the new lines and new values of `distinct_columns` that each micro-batch adds to each group.

    Each line is exploded into one row for the line itself and one per distinct column, such as invoice or customer,
    with unrelated columns set to null. Only previously unseen rows are emitted, so distinct counts become
    additive across batches and a group's values never need to be collected into a set.
    """
    columns_by_fact = {
        "line": _LINE_FACT,
        **{name: (name,) for name in distinct_columns},
    }
    projections = {
        fact: {
            name: col(name) if name in fact_columns else lit(None)
            for name in (*_LINE_FACT, *distinct_columns)
        }
        for fact, fact_columns in columns_by_fact.items()
    }
    return deduplicate_stream(
        lines_df.withColumns(line_key())
        .select(*group_columns, explode_labelled_rows("fact", projections))
        .drop("fact")
    )


def _collect_batch_stats(batch_df: DataFrame) -> list[Row]:
    """Collect the line count, invoice date range and a null-date flag per `clean` status and invoice `bucket`."""
    return (
        batch_df.groupBy(is_clean().alias("clean"), invoice_bucket().alias("bucket"))
        .agg(
            expr("count(*) AS lines"),
            expr("min(unix_date(date(invoice_date))) AS first_day"),
            expr("max(unix_date(date(invoice_date))) AS last_day"),
            expr("any(invoice_date IS NULL) AS undated"),
        )
        .collect()
    )


def _find_duplicate_candidates(
    stored_df: DataFrame, incoming_df: DataFrame, batch_stats: list[Row]
) -> DataFrame:
    """Return a superset of the stored lines that have an incoming duplicate, cast to the incoming types.

    Duplicates share an invoice date, so a pushed-down date filter skips unrelated Parquet data. For small batches,
    a broadcast semi join on the invoice hash narrows the candidates further.
    """
    invoice_date = col("invoice_date")
    dated_stats = [row for row in batch_stats if row.first_day is not None]
    date_filter = invoice_date.isNull() & lit(any(row.undated for row in batch_stats))
    if dated_stats:
        day_bounds = (
            min(row.first_day for row in dated_stats),
            max(row.last_day for row in dated_stats) + 1,
        )
        date_filter |= invoice_date.between(
            *(date_from_unix_date(lit(day)).cast("timestamp_ntz") for day in day_bounds)
        )
    price = col("unit_price").try_cast(incoming_df.schema["unit_price"].dataType)
    candidates_df = stored_df.filter(
        date_filter & price.eqNullSafe(col("unit_price"))
    ).withColumn("unit_price", price)
    if sum(row.lines for row in batch_stats) <= MAX_SMALL_ROWS:
        invoice_hash = xxhash64(*PURCHASE_COLUMNS)
        candidates_df = candidates_df.join(
            broadcast(incoming_df.select(invoice_hash.alias("named"))),
            invoice_hash == col("named"),
            "left_semi",
        )
    return candidates_df.select(*LINE_COLUMNS)


def _deduplicate_against_stored(
    stored_df: DataFrame, incoming_df: DataFrame, batch_stats: list[Row]
) -> DataFrame:
    """Deduplicate incoming lines and drop those that are already stored."""
    candidates_df = _find_duplicate_candidates(stored_df, incoming_df, batch_stats)
    bucket_sizes = count_lines_per_bucket(candidates_df) + Counter(
        {row.bucket: row.lines for row in batch_stats}
    )
    combined_df = incoming_df.withColumn("known", lit(False)).union(
        candidates_df.withColumn("known", lit(True))
    )
    deduplicated_df = aggregate_duplicates(
        combined_df, LINE_COLUMNS, F.max("known").alias("known"), sizes=bucket_sizes
    )
    return deduplicated_df.filter("NOT known").select(*LINE_COLUMNS)


class CleanLinesStream(StreamJob):
    """Deduplicate lines and append each one to the clean or exception table.

    The two tables hold every line seen so far, so batches are deduplicated against them without streaming state.
    """

    source = "invoice_lines"
    tables = dict.fromkeys(("clean", "exception"), _ROUTED_LINES)
    output_mode = "append"
    stateful = False

    def transform(self, stream_df: DataFrame) -> DataFrame:
        lines_df = stream_df.select(*LINE_COLUMNS)
        if lines_df.schema["unit_price"].dataType.scale <= MONEY_SCALE:
            return lines_df
        # Round to the stored scale so that incoming duplicates match stored lines.
        return lines_df.withColumn("unit_price", F.round("unit_price", MONEY_SCALE))

    def write_batch(self, batch_df: DataFrame) -> None:
        batch_stats = _collect_batch_stats(batch_df)

        def append_new_lines(route: str) -> None:
            is_clean_route = route == "clean"
            route_stats = [row for row in batch_stats if row.clean == is_clean_route]
            new_lines_df = _deduplicate_against_stored(
                self.store.read(route),
                batch_df.filter(is_clean() == is_clean_route),
                route_stats,
            )
            derived_columns = {
                "transaction_amount": line_amount(),
                "route": lit(route),
                "is_eligible": is_eligible(),
            }
            self.store.upsert(route, new_lines_df.withColumns(derived_columns))

        run_concurrently(
            self.spark, *(partial(append_new_lines, route) for route in self.tables)
        )

    def result(self) -> DataFrame:
        return self.store.read("clean").unionByName(self.store.read("exception"))


class CustomerStream(StreamJob):
    """Incrementally update each customer's last purchase date, invoice count and total spend."""

    source = "invoice_lines"
    tables = {
        "customers": StoredTable(
            customers.RUNNING_TOTALS_SCHEMA, merge=customers.add_up_totals
        )
    }

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return _aggregate_increments(
            stream_df.filter(is_eligible()), ["customer_id"], ["invoice_no"]
        )

    def write_batch(self, batch_df: DataFrame) -> None:
        updates_df = batch_df.groupBy("customer_id").agg(
            F.max("invoice_date").alias("last_purchase_date"),
            count("invoice_no").alias("frequency"),
            F.sum(line_amount()).alias("monetary"),
        )
        self.store.upsert("customers", updates_df)

    def result(self) -> DataFrame:
        rfm_df = customers.with_recency(self.store.read("customers"))
        return customers.cast_monetary_to_double(rfm_df).select(
            *customers.CUSTOMER_COLUMNS
        )


def _merge_sales_totals(versions: DataFrame) -> DataFrame:
    return versions.groupBy("invoice_month", "country").agg(
        *(F.sum(name).alias(name) for name in _SALES_TOTALS)
    )


class MonthlySalesStream(StreamJob):
    """Incrementally update line counts, distinct invoice and customer counts, and revenue by month and country."""

    source = "invoice_lines"
    tables = {
        "sales": StoredTable(
            "invoice_month string, country string, line_rows bigint, unique_invoices bigint, unique_customers bigint,"
            f" revenue {TOTAL}",
            merge=_merge_sales_totals,
        )
    }

    def transform(self, stream_df: DataFrame) -> DataFrame:
        purchases_df = stream_df.filter(is_clean() & isnotnull("country")).withColumn(
            "month", month_start("invoice_date")
        )
        return _aggregate_increments(
            purchases_df, ["month", "country"], ["invoice_no", "customer_id"]
        )

    def write_batch(self, batch_df: DataFrame) -> None:
        updates_df = batch_df.groupBy("month", "country").agg(
            count("quantity").alias("line_rows"),
            count("invoice_no").alias("unique_invoices"),
            count("customer_id").alias("unique_customers"),
            F.sum(line_amount()).alias("revenue"),
        )
        self.store.upsert(
            "sales",
            updates_df.withColumn("invoice_month", month_label("month")).drop("month"),
        )

    def result(self) -> DataFrame:
        return self.store.read("sales").withColumn(
            "revenue", col("revenue").cast("double")
        )


class FeedHealthStream(StreamJob):
    """Count cancellation, negative-quantity, invalid-price, guest and late rows per delivery date."""

    source = "invoice_lines"
    tables = {
        "days": StoredTable(
            "delivery_date date, line_rows bigint, cancellation_rows bigint, negative_quantity_rows bigint,"
            " invalid_price_rows bigint, guest_rows bigint, late_rows bigint, exception_percent double",
            merge=partial(last_per_key, keys=["delivery_date"], order=["version"]),
        )
    }

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return daily_feed_health(stream_df)

    def write_batch(self, batch_df: DataFrame) -> None:
        self.store.upsert("days", batch_df)

    def result(self) -> DataFrame:
        return self.store.read("days")
