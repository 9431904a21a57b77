"""Build the customer recency, frequency and monetary value (RFM) table and its historical snapshots.

All operators keep monetary values as exact decimals so that equal amounts tie when ranked.
`cast_monetary_to_double` converts them to doubles for the final output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lead,
    nullifzero,
    struct,
    when,
)

from tillmark.functions.dates import (
    calendar_days_between,
    day_after,
    month_label,
    month_start,
)
from tillmark.functions.lines import is_eligible
from tillmark.functions.numbers import is_close
from tillmark.operators.cleaning import (
    PURCHASE_COLUMNS,
    deduplicate_with_first_receipt,
    line_count,
)
from tillmark.operators.relational import with_summary
from tillmark.sources.schemas import TOTAL
from tillmark.sources.scratch import materialize

MEASURES = {"Recency": "recency", "Frequency": "frequency", "Monetary": "monetary"}
CUSTOMER_COLUMNS = ("customer_id", "last_purchase_date", *MEASURES.values())
VALIDITY_RULES = {
    "recency": "recency >= 0",
    "frequency": "frequency > 0",
    "monetary": "monetary > 0",
}
RUNNING_TOTALS_SCHEMA = f"customer_id string, last_purchase_date timestamp_ntz, frequency bigint, monetary {TOTAL}"


def filter_valid_customers(customers: DataFrame) -> DataFrame:
    """Keep customers whose three RFM measures are all non-null and in range."""
    return customers.filter(" AND ".join(VALIDITY_RULES.values()))


def cast_monetary_to_double(customers: DataFrame) -> DataFrame:
    return customers.withColumn("monetary", col("monetary").cast("double"))


def customer_totals(eligible_lines: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate deduplicated or net eligible lines per customer. Grouping by invoice first reduces customer skew."""
    return eligible_lines.groupBy(*group_cols, "customer_id").agg(
        F.min("invoice_date").alias("first_purchase_date"),
        F.max("invoice_date").alias("last_purchase_date"),
        count_distinct("invoice_no").alias("frequency"),
        F.sum("transaction_amount").alias("monetary"),
        line_count(eligible_lines).alias("line_rows"),
    )


def add_up_totals(partial_totals: DataFrame, *more: Column) -> DataFrame:
    """Merge each customer's partial totals. Batches must not share lines or double-count invoices."""
    return partial_totals.groupBy("customer_id").agg(
        F.max("last_purchase_date").alias("last_purchase_date"),
        F.sum("frequency").alias("frequency"),
        F.sum("monetary").alias("monetary"),
        *more,
    )


def with_recency(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Add `reference_date` (the day after the group's latest purchase) and `recency` in days relative to it."""
    reference_dates = totals.groupBy(*group_cols).agg(
        day_after(F.max("last_purchase_date")).alias("reference_date")
    )
    joined = with_summary(totals, reference_dates, group_cols)
    return joined.withColumn(
        "recency", calendar_days_between("last_purchase_date", "reference_date")
    )


def build_customers(eligible_lines: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `customer_totals` and add recency. Totals are materialized so the lines are scanned only once."""
    return with_recency(materialize(customer_totals(eligible_lines, *group_cols)))


def monthly_snapshots(eligible_lines: DataFrame) -> DataFrame:
    """Build a month-end snapshot of the customer table for every month with sales.

    Lines are aggregated to one row per customer and active month. Running totals over this smaller
    table are then forward-filled into each snapshot until the customer's next active month.
    """
    invoice_months = eligible_lines.groupBy(
        "customer_id", "invoice_no", month_start("invoice_date").alias("month")
    ).agg(
        F.max("invoice_date").alias("last_purchase_date"),
        F.sum("transaction_amount").alias("spend"),
    )
    first_month = F.min("month").over(Window.partitionBy("customer_id", "invoice_no"))
    activity = materialize(
        invoice_months.withColumn("is_new", col("month") == first_month)
        .groupBy("customer_id", "month")
        .agg(
            F.max("last_purchase_date").alias("last_purchase_date"),
            count_if("is_new").alias("new_invoices"),
            F.sum("spend").alias("spend"),
        )
    )
    month_ends = (
        activity.groupBy("month")
        .agg(F.max("last_purchase_date").alias("latest"))
        .agg(collect_list(struct("month", "latest")).alias("month_ends"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    running_totals = activity.select(
        "*",
        F.sum("new_invoices").over(customer_window).alias("frequency"),
        F.sum("spend").over(customer_window).alias("monetary"),
        lead("month").over(customer_window).alias("next_month"),
    )
    snapshot_months = "filter(month_ends, e -> e.month >= month AND (next_month IS NULL OR e.month < next_month))"
    return (
        with_summary(running_totals, month_ends)
        .withColumn("snapshot", explode(expr(snapshot_months)))
        .withColumn(
            "recency",
            calendar_days_between(
                "last_purchase_date", day_after(col("snapshot.latest"))
            ),
        )
        .select(
            month_label("snapshot.month").alias("snapshot_month"), *CUSTOMER_COLUMNS
        )
    )


def late_reconciliation(lines: DataFrame) -> DataFrame:
    """Reconcile customer totals at the last monthly close against a recount with late arrivals. Expects raw lines."""
    eligible_lines = lines.filter(is_eligible())
    cutoff = eligible_lines.agg(
        month_start(F.max("invoice_date")).cast("timestamp_ntz").alias("cutoff")
    )
    lines_before_cutoff = with_summary(eligible_lines, cutoff).filter(
        "invoice_date < cutoff"
    )
    invoices = (
        deduplicate_with_first_receipt(lines_before_cutoff, *PURCHASE_COLUMNS, "cutoff")
        .groupBy("customer_id", "invoice_no")
        .agg(
            expr("max(if(received_at < cutoff, invoice_date, NULL)) AS closed_date"),
            expr("max(invoice_date) AS recount_date"),
            expr(
                "sum(if(received_at < cutoff, transaction_amount, NULL)) AS closed_value"
            ),
            expr("sum(transaction_amount) AS recount_value"),
        )
    )
    prefixes = ("closed", "recount")
    customers = invoices.groupBy("customer_id").agg(
        *(
            F.max(f"{prefix}_date").alias(f"{prefix}_last_purchase")
            for prefix in prefixes
        ),
        *(count(f"{prefix}_date").alias(f"{prefix}_frequency") for prefix in prefixes),
        *(
            F.sum(f"{prefix}_value").cast("double").alias(f"{prefix}_monetary")
            for prefix in prefixes
        ),
    )
    is_match = expr(
        "closed_last_purchase = recount_last_purchase AND closed_frequency = recount_frequency"
    ) & is_close(col("recount_monetary"), col("closed_monetary"))
    return customers.withColumns(
        {
            "closed_frequency": nullifzero("closed_frequency"),
            "status": when(isnull("closed_last_purchase"), "MISSING")
            .when(is_match, "MATCH")
            .otherwise("MISMATCH"),
        }
    )
