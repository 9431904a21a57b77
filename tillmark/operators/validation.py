"""Data quality and acceptance checks for the customer table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    length,
    lit,
    struct,
    xxhash64,
)

from tillmark.errors import AcceptanceError
from tillmark.functions.dates import calendar_days_between, day_after
from tillmark.functions.lines import LINE_COLUMNS, is_eligible, line_amount
from tillmark.functions.numbers import is_close, check_status
from tillmark.operators.cleaning import aggregate_duplicates
from tillmark.operators.customers import CUSTOMER_COLUMNS, MEASURES, VALIDITY_RULES
from tillmark.operators.relational import summary_rows, union_all, with_summary
from tillmark.sources.tables import create_local_dataframe

SPOT_CHECK_SEED = 42
MAX_ERROR_EXAMPLES = 10


def raise_if_any(violations: DataFrame, message: str) -> None:
    """Raise `AcceptanceError` with example rows if `violations` is not empty."""
    examples = violations.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise AcceptanceError(
            f"{message}: " + "; ".join(str(row.asDict()) for row in examples)
        )


def acceptance_matrix(
    customers: DataFrame, expected_count: int | None = None
) -> DataFrame:
    """Return one row per check with its violation count. RFM-01 runs only if `expected_count` is given."""
    has_nulls = " OR ".join(f"{name} IS NULL" for name in CUSTOMER_COLUMNS)

    def count_invalid(measure: str) -> Column:
        return expr(f"count_if(({VALIDITY_RULES[measure]}) IS NOT TRUE)")

    checks = {
        "RFM-02": (
            "No customer id occurs twice",
            expr("count(*) - count(DISTINCT customer_id)"),
        ),
        "RFM-03": ("Every column is filled", expr(f"count_if({has_nulls})")),
        "RFM-04": ("Recency is zero or more days", count_invalid("recency")),
        "RFM-05": ("Every customer has an invoice", count_invalid("frequency")),
        "RFM-06": ("Every customer has spent something", count_invalid("monetary")),
        "RFM-07": (
            "Recency is counted up to the day after the latest purchase",
            count_if(
                col("recency")
                != calendar_days_between("last_purchase_date", "counted_to")
            ),
        ),
    }
    if expected_count is not None:
        count_diff = F.abs(F.count("*") - expected_count)
        checks = {
            "RFM-01": ("The table has one row for each expected customer", count_diff),
            **checks,
        }
    enriched = with_summary(
        customers,
        customers.agg(day_after(F.max("last_purchase_date")).alias("counted_to")),
    )
    rows = {
        name: {"check_text": lit(text), "offending_rows": count}
        for name, (text, count) in checks.items()
    }
    return summary_rows(enriched, "check_id", rows).withColumn(
        "status", check_status(col("offending_rows") == 0)
    )


def _select_spot_check_customers(customers: DataFrame, seed: int) -> dict[str, str]:
    """Select a customer ID for each spot check role. All-digit IDs of any length are compared numerically."""
    numeric_id_customers = customers.filter(col("customer_id").rlike(r"\A[0-9]+\z"))
    digits = expr("trim(LEADING '0' FROM customer_id)")
    numeric_sort_key = struct(length(digits), digits)
    sorted_by_role = {
        "MIN_CUSTOMER_ID": numeric_id_customers.orderBy(
            numeric_sort_key, "customer_id"
        ),
        "MAX_CUSTOMER_ID": numeric_id_customers.orderBy(
            numeric_sort_key.desc(), "customer_id"
        ),
        "MAX_FREQUENCY": customers.orderBy(desc("frequency"), "customer_id"),
        "MAX_MONETARY": customers.orderBy(desc("monetary"), "customer_id"),
    }
    top_rows = (
        frame.limit(1).select(lit(role).alias("role"), "customer_id")
        for role, frame in sorted_by_role.items()
    )
    ids_by_role = dict(union_all(top_rows).collect())
    remaining = customers.filter(~col("customer_id").isin(list(ids_by_role.values())))
    sampled_row = (
        remaining.orderBy(xxhash64(lit(seed), "customer_id"), "customer_id")
        .select("customer_id")
        .first()
    )
    return ids_by_role | (
        {f"RANDOM_STATE_{seed}": sampled_row.customer_id} if sampled_row else {}
    )


def recount(
    customers: DataFrame, lines: DataFrame, only: Sequence[str] | None = None
) -> DataFrame:
    """Reconcile all customers, or just the IDs in `only`, against measures recomputed from raw lines.

    To keep the check independent of the main pipeline, it deduplicates on all line columns and aggregates
    by invoice first.
    """
    eligible = lines.filter(is_eligible()).select(*LINE_COLUMNS)
    latest_sale = eligible.agg(F.max("invoice_date").alias("invoice_date"))
    if only is not None:
        customers, eligible = (
            frame.filter(col("customer_id").isin(list(only)))
            for frame in (customers, eligible)
        )
    recomputed = (
        aggregate_duplicates(eligible, LINE_COLUMNS)
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.max("invoice_date").alias("sold_at"), F.sum(line_amount()).alias("value")
        )
        .groupBy("customer_id")
        .agg(
            F.max("sold_at").alias("last_purchase_date"),
            F.count("*").alias("frequency"),
            F.sum("value").cast("double").alias("monetary"),
        )
    )
    expected = with_summary(recomputed, latest_sale).withColumn(
        "recency", calendar_days_between("last_purchase_date", "invoice_date") + 1
    )
    recorded = customers.select(
        "customer_id", struct(*CUSTOMER_COLUMNS).alias("recorded")
    )
    is_match = expr(
        " AND ".join(
            f"{name} = recorded.{name}"
            for name in ("last_purchase_date", "recency", "frequency")
        )
    ) & is_close(col("monetary"), col("recorded.monetary"))
    return recorded.join(expected, "customer_id", "full").select(
        *CUSTOMER_COLUMNS, check_status(is_match).alias("validation_status")
    )


def spot_check(
    customers: DataFrame, lines: DataFrame, seed: int = SPOT_CHECK_SEED
) -> DataFrame:
    """Run `recount` on five customers: lowest ID, highest ID, highest frequency, highest spend and one at random."""
    ids_by_role = _select_spot_check_customers(customers, seed)
    results = recount(customers, lines, only=list(ids_by_role.values()))
    roles = create_local_dataframe(
        customers.sparkSession,
        ids_by_role.items(),
        "selection_role string, customer_id string",
    )
    return roles.join(results, "customer_id").select("selection_role", *results.columns)


def evidence_summary(flagged_customers: DataFrame) -> DataFrame:
    """Summarize a run's input and output in one row, given the result of `build_customers` with outlier flags."""
    return flagged_customers.selectExpr(
        "coalesce(sum(line_rows), 0) AS input_rows",
        "count(DISTINCT customer_id) AS input_customers",
        "min(first_purchase_date) AS min_invoice_date",
        "max(last_purchase_date) AS max_invoice_date",
        "max(reference_date) AS reference_date",
        "count(*) AS rfm_rows",
        "count(*) - count(DISTINCT customer_id) AS duplicate_customer_ids",
        " + ".join(f"count_if({name} IS NULL)" for name in MEASURES.values())
        + " AS missing_values",
        " + ".join(f"count_if(NOT {rule})" for rule in VALIDITY_RULES.values())
        + " AS invalid_values",
        "count_if(any_rfm_outlier) AS outlier_customers",
    )
