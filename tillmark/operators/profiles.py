"""Customer spend profiles: Pareto curve, top decile and RFM score combinations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from tillmark.functions.numbers import percent
from tillmark.operators.customers import MEASURES
from tillmark.operators.distribution import (
    grouped_medians,
    rows_at_positions,
    unpivot_values,
)
from tillmark.operators.ranking import with_position
from tillmark.operators.relational import with_summary
from tillmark.operators.scoring import SCORES

TOP_CUSTOMERS = 50


def monetary_concentration(customers: DataFrame) -> DataFrame:
    """Rank customers by spend and compute their individual and cumulative shares of the total."""
    ranked = with_position(
        customers.select("customer_id", *MEASURES.values()),
        [desc("monetary"), "customer_id"],
        running={"running": "monetary"},
    )
    return ranked.select(
        "customer_id",
        col("position").alias("customer_rank"),
        "recency",
        "frequency",
        col("monetary").cast("double"),
        percent(col("monetary"), col("running_total")).alias("monetary_share_percent"),
        percent(col("running"), col("running_total")).alias("cumulative_share_percent"),
        percent(col("position"), col("group_rows")).alias("customer_percent"),
        (col("position") <= TOP_CUSTOMERS).alias(f"in_top_{TOP_CUSTOMERS}"),
    )


def _spend_shares(customers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate customer count, spend and share of total spend per group.

    Intended for a small, fixed number of groups, as the unpartitioned window holds one row per group.
    """
    totals = customers.groupBy(*keys).agg(
        count("*").alias("customers"),
        F.sum("monetary").alias("spend"),
        F.min("monetary").cast("double").alias("min_monetary"),
    )
    return totals.withColumns(
        {
            "total_monetary": col("spend").cast("double"),
            "monetary_share_percent": percent(
                col("spend"), F.sum("spend").over(Window.partitionBy())
            ),
        }
    )


def top_decile_profile(customers: DataFrame) -> DataFrame:
    """Compare the top 10% of customers by spend with the rest, breaking ties at the cutoff by customer ID."""
    negated_spend = unpivot_values(customers, {"Monetary": "-monetary"}, "customer_id")
    cutoff = rows_at_positions(
        negated_spend, ["variable"], "customer_id", ["(total + 9) div 10"]
    )
    segmented = with_summary(
        customers, cutoff.selectExpr("-value AS least", "customer_id AS last_id")
    ).selectExpr(
        "*",
        "if(if(double(monetary) = least, customer_id <= last_id, double(monetary) > least),"
        " 'TOP_10_PERCENT', 'REST') AS customer_group",
    )
    medians = grouped_medians(segmented, ["customer_group"], ["recency", "frequency"])
    return (
        _spend_shares(segmented, ["customer_group"])
        .select(
            "customer_group",
            "customers",
            "total_monetary",
            "monetary_share_percent",
            "min_monetary",
        )
        .join(medians, "customer_group")
    )


def score_profile(scored: DataFrame) -> DataFrame:
    """Compute the customer count, median RFM measures and share of spend for each score combination."""
    medians = grouped_medians(scored, SCORES, list(MEASURES.values()))
    return (
        _spend_shares(scored, SCORES)
        .join(medians, list(SCORES))
        .select(
            *SCORES,
            "customers",
            *(f"median_{name}" for name in MEASURES.values()),
            "total_monetary",
            "monetary_share_percent",
        )
    )


def score_median_matrix(scored: DataFrame) -> DataFrame:
    """Pivot median spend by recency score (rows) and frequency score (columns). Empty cells are null."""
    pivot_exprs = (
        expr(f"max(if(f_score = {score}, median_monetary, NULL)) AS f{score}")
        for score in range(1, 6)
    )
    return (
        grouped_medians(scored, ["r_score", "f_score"], ["monetary"])
        .groupBy("r_score")
        .agg(*pivot_exprs)
    )
