"""Profile clusters with business metrics and validate clustering inputs and stored assignments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    size,
    some,
    sort_array,
    struct,
    try_divide,
    when,
)

from tillmark.functions.numbers import (
    is_finite,
    is_infinite,
    is_missing,
    percent,
    sum_of,
    check_status,
)
from tillmark.operators.clustering.points import FIT_KEY, MODEL_KEY, TINY_CLUSTER_RATIO
from tillmark.operators.customers import MEASURES
from tillmark.operators.distribution import grouped_medians
from tillmark.operators.relational import (
    materialize_summary,
    fill_missing_labels,
    with_summary,
)
from tillmark.operators.scaling import CANDIDATES, FEATURES

CUSTOMER_TABLE_LABEL = "RFM_REFERENCE"
TINY_CLUSTER_ADVICE = "WARNING_REVIEW_EXTREMES_NO_AUTOMATIC_REMOVAL"

_CLUSTER_ID_IN_RANGE = "cluster_id >= 0 AND cluster_id < k"


def with_balance_metrics(fits: DataFrame, customer_count: Column) -> DataFrame:
    """Add the min and max of the `cluster_sizes` array, their shares of all customers, and the imbalance ratio."""
    min_size = array_min("cluster_sizes")
    max_size = array_max("cluster_sizes")
    return fits.withColumns(
        {
            "min_cluster_size": min_size,
            "max_cluster_size": max_size,
            "min_cluster_ratio": min_size / customer_count,
            "max_cluster_ratio": max_size / customer_count,
            "imbalance_ratio": try_divide(max_size, min_size),
        }
    )


def size_balance(labels: DataFrame) -> DataFrame:
    """Return each stored fit's cluster sizes (ids 0 to k-1, as a JSON string), balance metrics and warnings."""
    sizes = (
        labels.filter(_CLUSTER_ID_IN_RANGE)
        .distinct()
        .groupBy(*FIT_KEY, "cluster_id")
        .count()
        .groupBy(*FIT_KEY)
        .agg(
            expr("sum(count) AS customers"),
            expr("map_from_entries(collect_list(struct(cluster_id, count))) AS found"),
        )
        .selectExpr(
            *FIT_KEY,
            "customers",
            "transform(sequence(0, k - 1), id -> coalesce(found[id], 0)) AS cluster_sizes",
        )
    )
    return with_balance_metrics(sizes, col("customers")).withColumns(
        {
            "cluster_sizes": expr("concat('[', array_join(cluster_sizes, ', '), ']')"),
            "empty_clusters": expr(
                "size(filter(cluster_sizes, members -> members = 0))"
            ),
            "tiny_warning": col("min_cluster_ratio") < TINY_CLUSTER_RATIO,
        }
    )


def sizes_by_model(labels: DataFrame) -> DataFrame:
    """Count customers by model name and cluster. Expects deduplicated labels from one fit per model."""
    model_name = expr("concat(candidate, ' k=', k) AS model")
    return materialize_summary(
        labels.groupBy(model_name, "cluster_id").agg(count("*").alias("customers"))
    )


def size_matrix(sizes: DataFrame) -> DataFrame:
    """Reshape `sizes_by_model` output to one row per cluster id, listing its size in every model (null if absent)."""
    models = sizes.agg(sort_array(collect_set("model")).alias("models"))
    size_maps = sizes.groupBy("cluster_id").agg(
        expr("map_from_entries(collect_list(struct(model, customers))) AS found")
    )
    return with_summary(size_maps, models).selectExpr(
        "cluster_id",
        "transform(models, name -> struct(name AS model, found[name] AS customers)) AS sizes",
    )


def cluster_profiles(members: DataFrame) -> DataFrame:
    """Return each cluster's size, medians and maxima, flagging clusters under 1% of customers for review.

    `members` has one row per model and customer, with `cluster_id` and the unscaled measures.
    """
    cluster_key = [*MODEL_KEY, "cluster_id"]
    medians = grouped_medians(members, cluster_key, list(MEASURES.values()))
    return (
        members.groupBy(*cluster_key)
        .agg(
            count("*").alias("customers"),
            F.max("frequency").alias("max_frequency"),
            F.max("monetary").cast("double").alias("max_monetary"),
        )
        .withColumn(
            "ratio",
            col("customers") / F.sum("customers").over(Window.partitionBy(*MODEL_KEY)),
        )
        .join(medians, cluster_key, "left")
        .select(
            *cluster_key,
            "customers",
            "ratio",
            *medians.columns[len(cluster_key) :],
            "max_frequency",
            "max_monetary",
        )
        .withColumn("tiny_warning", col("ratio") < TINY_CLUSTER_RATIO)
        .withColumn(
            "review", check_status(~col("tiny_warning"), otherwise=TINY_CLUSTER_ADVICE)
        )
    )


def score_crosstab(members: DataFrame) -> DataFrame:
    """Cross-tabulate clusters by RFM score, with each cell's share of cluster size and of total model spend."""
    cells = members.groupBy(*MODEL_KEY, "cluster_id", "rfm_score_string").agg(
        count("*").alias("customers"), F.sum("monetary").alias("spend")
    )
    model_spend = F.sum("spend").over(Window.partitionBy(*MODEL_KEY))
    cluster_size = F.sum("customers").over(Window.partitionBy(*MODEL_KEY, "cluster_id"))
    return cells.withColumn("model_spend", model_spend).select(
        *MODEL_KEY,
        "cluster_id",
        "rfm_score_string",
        "customers",
        percent(col("customers"), cluster_size).alias("cluster_percent"),
        col("spend").cast("double").alias("total_monetary"),
        percent(col("spend"), col("model_spend")).alias("monetary_share_percent"),
    )


def _with_known_flag(per_customer: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `known`: true if the id exists in the customer table, otherwise null."""
    return per_customer.join(
        customers.selectExpr("customer_id", "true AS known"), "customer_id", "left"
    )


def _with_customer_count(summary: DataFrame, customers: DataFrame) -> DataFrame:
    return with_summary(summary, customers.agg(count("*").alias("expected")))


def verify_inputs(customers: DataFrame, features: DataFrame) -> DataFrame:
    """Check that each candidate has the same ids as the customer table, no duplicates and only finite values."""
    unscaled = customers.select(
        "customer_id",
        lit(CUSTOMER_TABLE_LABEL).alias("candidate"),
        *(
            col(name).cast("double").alias(feature)
            for name, feature in zip(MEASURES.values(), FEATURES)
        ),
    )
    per_customer = (
        features.filter(col("candidate").isin(*CANDIDATES))
        .unionByName(unscaled)
        .groupBy("candidate", "customer_id")
        .agg(
            count("*").alias("copies"),
            sum_of(count_if(is_missing(name)) for name in FEATURES).alias("missing"),
            sum_of(count_if(is_infinite(name)) for name in FEATURES).alias("infinite"),
        )
    )
    totals = (
        _with_known_flag(per_customer, customers)
        .groupBy("candidate")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("customers"),
            F.sum("missing").alias("missing_values"),
            F.sum("infinite").alias("infinite_values"),
            count("known").alias("known"),
        )
    )
    filled_totals = fill_missing_labels(
        totals, "candidate", [CUSTOMER_TABLE_LABEL, *CANDIDATES]
    ).fillna(0)
    violation_count = "duplicate_rows + missing_values + infinite_values + absent_customers + unknown_customers"
    return (
        _with_customer_count(filled_totals, customers)
        .selectExpr(
            "candidate",
            "row_count",
            "customers",
            "row_count - customers AS duplicate_rows",
            "missing_values",
            "infinite_values",
            "expected - known AS absent_customers",
            "customers - known AS unknown_customers",
        )
        .withColumn(
            "status", check_status(expr(f"row_count > 0 AND {violation_count} = 0"))
        )
    )


def screen_customers(customers: DataFrame, features: DataFrame) -> DataFrame:
    """Return one row per customer id in either table, with any reason it cannot be clustered in `problem`.

    `points` holds the customer's distinct valid feature vectors. At most one per candidate is allowed.
    """
    point = when(is_finite(*FEATURES), struct("candidate", *FEATURES))
    scaled = (
        features.filter(col("candidate").isin(*CANDIDATES))
        .groupBy("customer_id")
        .agg(collect_set(point).alias("points"), some(point.isNull()).alias("unusable"))
    )
    rejection_reason = (
        when(isnull("known"), "UNKNOWN_CUSTOMER")
        .when(
            size(array_distinct("points.candidate")) < size("points"),
            "CONFLICTING_FEATURES",
        )
        .when(size("points") == len(CANDIDATES), None)
        .when(col("unusable"), "FEATURES_NOT_FINITE")
        .otherwise("FEATURES_ABSENT")
    )
    return (
        customers.select("customer_id", *MEASURES.values(), lit(True).alias("known"))
        .join(scaled, "customer_id", "full")
        .select(
            "customer_id",
            *MEASURES.values(),
            "points",
            rejection_reason.alias("problem"),
        )
    )


def validate_assignments(labels: DataFrame, customers: DataFrame) -> DataFrame:
    """Check that each stored fit assigns every customer exactly once and has no empty clusters."""
    per_customer = labels.groupBy(*FIT_KEY, "customer_id").agg(
        count("*").alias("copies"),
        expr(f"count_if(({_CLUSTER_ID_IN_RANGE}) IS NOT TRUE) AS out_of_range"),
    )
    cluster_counts = (
        labels.filter(_CLUSTER_ID_IN_RANGE)
        .groupBy(*FIT_KEY)
        .agg(count_distinct("cluster_id").alias("used"))
    )
    per_fit = (
        _with_known_flag(per_customer, customers)
        .groupBy(*FIT_KEY)
        .agg(
            expr("sum(copies) AS assignment_rows"),
            expr("count(*) AS ids"),
            expr("count(known) AS known"),
            expr("sum(out_of_range) AS out_of_range_rows"),
        )
        .join(cluster_counts, list(FIT_KEY), "left")
        .withColumn("empty_clusters", expr("greatest(k, 0) - coalesce(used, 0)"))
    )
    violation_count = "duplicate_rows + unassigned_customers + unknown_customers + empty_clusters + out_of_range_rows"
    return (
        _with_customer_count(per_fit, customers)
        .selectExpr(
            *FIT_KEY,
            "assignment_rows",
            "assignment_rows - ids AS duplicate_rows",
            "expected - known AS unassigned_customers",
            "ids - known AS unknown_customers",
            "empty_clusters",
            "out_of_range_rows",
        )
        .withColumn("status", check_status(expr(f"{violation_count} = 0")))
    )
