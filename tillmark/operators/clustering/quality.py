"""Compute inertia, Calinski-Harabasz and Davies-Bouldin scores for multiple fits at once from labeled points.

Partial aggregation reduces the points to one row per cluster, which is all the metrics need.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from tillmark.operators.clustering.points import FIT_KEY, squared_distance
from tillmark.operators.relational import materialize_summary, with_summary
from tillmark.operators.scaling import FEATURES

CLUSTER_KEY = (*FIT_KEY, "cluster_id")

# The scores are undefined for a single cluster or one cluster per point.
IS_DEGENERATE = "clusters IN (1, points)"


def cluster_moments(points: DataFrame) -> DataFrame:
    """Compute each cluster's `size`, `center` (struct of means) and `scatter` (within-cluster sum of squares)."""
    mean_exprs = (
        f"if(min({name}) = max({name}), min({name}), avg({name})) AS {name}"
        for name in FEATURES
    )
    return points.groupBy(*CLUSTER_KEY).agg(
        count("*").alias("size"),
        expr(f"struct({', '.join(mean_exprs)}) AS center"),
        expr(
            f"count(*) * ({' + '.join(f'var_pop({name})' for name in FEATURES)}) AS scatter"
        ),
    )


def cluster_geometry(points: DataFrame, moments: DataFrame | None = None) -> DataFrame:
    """Return `cluster_moments` with an added `spread` column, the mean distance to the center.

    Eagerly scans the points: once if `moments` is provided, otherwise twice.
    """
    moments = materialize_summary(
        cluster_moments(points) if moments is None else moments
    )
    spreads = (
        with_summary(points.select(*CLUSTER_KEY, *FEATURES), moments, CLUSTER_KEY)
        .groupBy(*CLUSTER_KEY)
        .agg(expr(f"avg(sqrt({squared_distance('center')})) AS spread"))
    )
    return materialize_summary(spreads.join(moments, list(CLUSTER_KEY)))


def variance_metrics(moments: DataFrame) -> DataFrame:
    """Compute each fit's within-cluster dispersion, between-cluster dispersion and Calinski-Harabasz score."""
    fit_window = Window.partitionBy(*FIT_KEY)
    overall_mean = struct(
        *(
            (
                F.sum(expr(f"size * center.{name}")).over(fit_window)
                / F.sum("size").over(fit_window)
            ).alias(name)
            for name in FEATURES
        )
    )
    return (
        moments.select(
            *FIT_KEY, "size", "scatter", "center.*", overall_mean.alias("overall")
        )
        .groupBy(*FIT_KEY)
        .agg(
            expr("sum(size) AS points"),
            expr("int(count(*)) AS clusters"),
            expr("sum(scatter) AS inertia"),
            expr(
                f"if(count(*) = 1, 0D, sum(size * ({squared_distance('overall')}))) AS between_dispersion"
            ),
        )
        .selectExpr(
            "*",
            f"CASE WHEN {IS_DEGENERATE} THEN NULL WHEN inertia = 0 THEN 1D"
            " ELSE between_dispersion / (clusters - 1) / (inertia / (points - clusters)) END AS calinski_harabasz",
        )
    )


def davies_bouldin(geometry: DataFrame) -> DataFrame:
    """Compute each fit's Davies-Bouldin score: the mean similarity of each cluster to its most similar cluster."""
    squared_distance_expr = " + ".join(
        f"pow(a.center.{name} - b.center.{name}, 2)" for name in FEATURES
    )
    # Identical centers get zero similarity, which also handles comparing a cluster with itself.
    max_similarity_expr = f"array_max(transform(shapes, b -> coalesce(try_divide(a.spread + b.spread, sqrt({squared_distance_expr})), 0D)))"
    return (
        geometry.groupBy(*FIT_KEY)
        .agg(
            expr("sum(size) AS points"),
            expr("int(count(*)) AS clusters"),
            expr(
                "sort_array(collect_list(struct(cluster_id, center, spread))) AS shapes"
            ),
        )
        .selectExpr(
            *FIT_KEY,
            "clusters",
            f"if({IS_DEGENERATE}, NULL, aggregate(shapes, 0D, (total, a) -> total + {max_similarity_expr}) / clusters)"
            " AS davies_bouldin",
        )
    )
