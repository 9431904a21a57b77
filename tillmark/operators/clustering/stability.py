"""Measure clustering stability across random states using the adjusted Rand index (ARI)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    sort_array,
    stddev_pop,
    struct,
)

from tillmark.functions.numbers import is_finite, check_status
from tillmark.operators.clustering.points import MODEL_KEY

RANDOM_STATES = (0, 7, 21, 42, 84, 123, 2026)
STABLE_MEAN_ARI = 0.80
STABLE_MIN_ARI = 0.60

_FIT_PAIR_KEY = (*MODEL_KEY, "state_a", "state_b")


def label_patterns(labels: DataFrame) -> DataFrame:
    """Count the `customers` with each label `pattern` across a model's fits.

    A single shuffle by customer covers all pairs of fits, avoiding a self-join that would emit one row per pair.
    """
    per_customer = labels.groupBy(*MODEL_KEY, "customer_id").agg(
        sort_array(collect_set(struct("random_state", "cluster_id"))).alias("pattern")
    )
    return per_customer.groupBy(*MODEL_KEY, "pattern").agg(
        count("*").alias("customers")
    )


def agreement_matrix(patterns: DataFrame) -> DataFrame:
    """Compute the ARI for every ordered pair of a model's fits, over the customers labelled by both."""
    contingency = (
        patterns.withColumn("a", explode("pattern"))
        .withColumn("b", explode("pattern"))
        .groupBy(
            *MODEL_KEY,
            *(col(f"{side}.random_state").alias(f"state_{side}") for side in "ab"),
            *(col(f"{side}.cluster_id").alias(f"cluster_{side}") for side in "ab"),
        )
        .agg(F.sum("customers").alias("cell"))
        .repartition(*MODEL_KEY)
    )
    marginals = {
        f"size_{side}": F.sum("cell").over(
            Window.partitionBy(*_FIT_PAIR_KEY, f"cluster_{side}")
        )
        for side in "ab"
    }
    # Each customer pairs with the other n - 1 in its group. The factor of 1/2 in n(n - 1)/2 cancels out in the ARI.
    pair_counts = (
        contingency.withColumns(marginals)
        .groupBy(*_FIT_PAIR_KEY)
        .agg(
            expr("sum(cell) AS shared"),
            expr("every(cell = size_a AND cell = size_b) AS identical"),
            expr("sum(cell * (cell - 1D)) AS in_both"),
            expr("sum(cell * (size_a - 1D)) AS in_a"),
            expr("sum(cell * (size_b - 1D)) AS in_b"),
        )
    )
    expected_index = "in_a * in_b / (shared * (shared - 1D))"
    ari = f"if(identical, 1D, (in_both - {expected_index}) / ((in_a + in_b) / 2 - {expected_index}))"
    # Pairs of fits with no shared customers are absent from the contingency table but still need a row in the matrix.
    return (
        pair_counts.groupBy(*MODEL_KEY, "state_a")
        .agg(
            expr(
                f"map_from_entries(collect_list(struct(state_b, struct(shared, {ari} AS ari)))) AS found"
            )
        )
        .withColumn(
            "states", collect_list("state_a").over(Window.partitionBy(*MODEL_KEY))
        )
        .withColumn("state_b", explode("states"))
        .selectExpr(
            *_FIT_PAIR_KEY,
            "coalesce(found[state_b].shared, 0) AS shared_customers",
            "found[state_b].ari AS ari",
        )
    )


def stability_status() -> Column:
    """Return 'PASS' if the `mean_ari` and `min_ari` columns meet the stability thresholds, otherwise 'WARNING'."""
    is_stable = (col("mean_ari") >= STABLE_MEAN_ARI) & (
        col("min_ari") >= STABLE_MIN_ARI
    )
    return check_status(
        is_finite("mean_ari", "min_ari") & is_stable, otherwise="WARNING"
    )


def stability_summary(matrix: DataFrame) -> DataFrame:
    """Summarize each model's ARI over unordered pairs of distinct fits and add its stability status."""
    ari = expr("if(state_a < state_b, ari, NULL)")
    return (
        matrix.groupBy(*MODEL_KEY)
        .agg(
            expr("count_if(state_a = state_b) AS fits"),
            count(ari).alias("pairs"),
            avg(ari).alias("mean_ari"),
            stddev_pop(ari).alias("std_ari"),
            F.min(ari).alias("min_ari"),
            F.max(ari).alias("max_ari"),
        )
        .withColumn("stability_status", stability_status())
    )
