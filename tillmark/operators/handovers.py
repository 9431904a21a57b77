"""Validate partner handovers: the sales lines partners declare eligible, and their own customer tables.

Each handover is processed independently, and lines are not deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnull,
    size,
    some,
    struct,
    when,
)

from tillmark.functions.lines import eligibility_faults
from tillmark.functions.numbers import any_of, is_close, names_where
from tillmark.operators.customers import CUSTOMER_COLUMNS, customer_totals, with_recency
from tillmark.sources.scratch import materialize

HANDOVER_KEY = "handover_id"


def validate_handovers(handovers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per handover with its `input_rows` and all its `failures`. Any invalid line fails the handover."""
    error_conditions = eligibility_faults()
    line_stats = lines.groupBy(HANDOVER_KEY).agg(
        count("*").alias("input_rows"),
        count_distinct("customer_id").alias("customers"),
        *(
            some(condition).alias(f"fails_{name}")
            for name, condition in error_conditions.items()
        ),
    )
    failure_conditions = {
        "NO_LINES": expr("input_rows = 0"),
        "ROWS": expr("input_rows != expected_rows"),
        "CUSTOMERS": expr("customers != expected_customers"),
        **{name: col(f"fails_{name}") for name in error_conditions},
    }
    handover_stats = handovers.join(line_stats, HANDOVER_KEY, "left").fillna(
        0, ["input_rows", "customers"]
    )
    return handover_stats.select(
        HANDOVER_KEY, "input_rows", names_where(failure_conditions).alias("failures")
    )


def handover_customers(lines: DataFrame) -> DataFrame:
    """Build each handover's customer table, sorted by ID, with recency relative to that handover's latest sale."""
    totals = materialize(
        customer_totals(lines, HANDOVER_KEY).orderBy(HANDOVER_KEY, "customer_id")
    )
    return with_recency(totals, HANDOVER_KEY).select(HANDOVER_KEY, *CUSTOMER_COLUMNS)


def reconcile_handovers(declared: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile the partners' `declared` customer tables against values recomputed from their valid lines.

    Return one row per handover and customer on either side, with the recomputed values, the `declared_rows` count,
    the columns where any declared row mismatches (`differing`), and a `status`: MISSING if the customer is undeclared,
    UNKNOWN if it has no valid lines, else MISMATCH, REPEATED or MATCH. Spend is compared with a rounding tolerance.
    """
    join_keys = [HANDOVER_KEY, "customer_id"]
    measures = CUSTOMER_COLUMNS[1:]
    recomputed = handover_customers(
        lines.filter(~any_of(eligibility_faults().values()))
    )
    matches = {name: col(f"declared.{name}") == col(name) for name in measures}
    matches["monetary"] = is_close(col("declared.monetary"), col("monetary"))
    is_comparable = expr("declared IS NOT NULL AND frequency IS NOT NULL")
    mismatches = {
        name: some(is_comparable & ~is_match.eqNullSafe(True))
        for name, is_match in matches.items()
    }
    status = (
        when(col("declared_rows") == 0, "MISSING")
        .when(isnull("frequency"), "UNKNOWN")
        .when(size("differing") > 0, "MISMATCH")
        .when(col("declared_rows") > 1, "REPEATED")
        .otherwise("MATCH")
    )
    return (
        recomputed.withColumn("monetary", col("monetary").cast("double"))
        .join(
            declared.select(*join_keys, struct(*measures).alias("declared")),
            join_keys,
            "full",
        )
        .groupBy(*join_keys, *measures)
        .agg(
            count("declared").alias("declared_rows"),
            names_where(mismatches).alias("differing"),
        )
        .withColumn("status", status)
    )
