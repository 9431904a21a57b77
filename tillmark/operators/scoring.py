"""RFM quintile scores from 1 to 5.

For each measure, customers are ordered by value and then by ID, and position p of n scores ceil(5p/n).
Recency is reversed so that 5 is always best. Scores change at only four positions, so each customer is
compared with the four quintile boundaries, which avoids a full ranking.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, lag

from tillmark.operators.customers import MEASURES
from tillmark.operators.distribution import rows_at_positions, unpivot_values
from tillmark.operators.relational import with_summary

SCORES = ("r_score", "f_score", "m_score")
SCORE_COLUMNS = (*SCORES, "rfm_score_string", "rfm_total_score")

_UPPER_QUINTILES = (2, 3, 4, 5)


def quintile_boundaries(customers: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with the value and ID of the first customer in quintiles 2 to 5 of each measure."""
    unpivoted = unpivot_values(customers, MEASURES, *within, "customer_id")
    start_positions = [
        f"{quintile - 1} * total div 5 + 1" for quintile in _UPPER_QUINTILES
    ]
    return (
        rows_at_positions(
            unpivoted, [*within, "variable"], "customer_id", start_positions
        )
        .groupBy(*within)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(variable || mark, struct(value, customer_id)))) AS found"
            )
        )
        .selectExpr(
            *within,
            *(
                f"found['{label}{index}'].{field} AS {name}_{quintile}_{field}"
                for label, name in MEASURES.items()
                for index, quintile in enumerate(_UPPER_QUINTILES)
                for field in ("value", "customer_id")
            ),
        )
    )


def with_rfm_scores(
    customers: DataFrame, boundaries: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add the R, F and M scores, their concatenation and their sum, using the output of `quintile_boundaries`."""

    def build_quintile_expr(measure: str) -> str:
        when_clauses = (
            f"WHEN {measure}_value < {measure}_{quintile}_value OR {measure}_value = {measure}_{quintile}_value"
            f" AND customer_id < {measure}_{quintile}_customer_id THEN {quintile - 1}L"
            for quintile in _UPPER_QUINTILES
        )
        return f"CASE {' '.join(when_clauses)} ELSE 5L END"

    customer_values = customers.selectExpr(
        "*", *(f"double({name}) AS {name}_value" for name in MEASURES.values())
    )
    return (
        with_summary(customer_values, boundaries, within)
        .selectExpr(
            *customers.columns,
            f"6 - {build_quintile_expr('recency')} AS r_score",
            f"{build_quintile_expr('frequency')} AS f_score",
            f"{build_quintile_expr('monetary')} AS m_score",
        )
        .selectExpr(
            "*",
            "concat(r_score, f_score, m_score) AS rfm_score_string",
            "r_score + f_score + m_score AS rfm_total_score",
        )
    )


def with_scores(customers: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add exact RFM scores within each group.

    `customers` is scanned several times but never shuffled, so it should be a materialized table.
    """
    return with_rfm_scores(customers, quintile_boundaries(customers, within), within)


def score_distribution(scored: DataFrame) -> DataFrame:
    """Count customers per RFM score combination."""
    return scored.groupBy(*SCORES).agg(count("*").alias("customers"))


def score_migration(snapshots: DataFrame) -> DataFrame:
    """Count customers per total score transition between consecutive monthly snapshots.

    A `previous_total` of 0 indicates a new customer.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_month")
    return (
        with_scores(snapshots, ["snapshot_month"])
        .select(
            "snapshot_month",
            lag("rfm_total_score", 1, 0).over(customer_window).alias("previous_total"),
            col("rfm_total_score").alias("current_total"),
        )
        .groupBy("snapshot_month", "previous_total", "current_total")
        .agg(count("*").alias("customers"))
    )
