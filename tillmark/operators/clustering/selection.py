"""Select one model per search based on its metrics. Each window partition holds models from a single search."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    lag,
    lead,
    lit,
    nullifzero,
    row_number,
    some,
    when,
)

from tillmark.functions.numbers import (
    any_of,
    is_finite,
    is_missing,
    sum_of,
    check_status,
)
from tillmark.operators.clustering.kmeans import K_VALUES
from tillmark.operators.clustering.points import TINY_CLUSTER_RATIO
from tillmark.operators.clustering.stability import stability_status
from tillmark.operators.scaling import CANDIDATES
from tillmark.operators.validation import raise_if_any

# Maps each ranking metric to whether a higher value is better.
QUALITY_METRICS = {
    "silhouette": True,
    "davies_bouldin": False,
    "calinski_harabasz": True,
    "imbalance_ratio": False,
}
SHORTLIST_SIZE = 2

# A fit counts as failed if any of these metrics is missing.
FIT_METRICS = ("inertia", "silhouette", "davies_bouldin", "calinski_harabasz")

# Penalties added to a model's mean rank.
SHORTLIST_TINY_PENALTY = 3
SELECTION_TINY_PENALTY = 4
SELECTION_UNSTABLE_PENALTY = 3

DECISION_RULE = "Lowest mean rank of four quality metrics and stability, with penalties for tiny or unstable clusters"


def grid_acceptance(
    metrics: DataFrame, k_values: Sequence[int] = K_VALUES
) -> DataFrame:
    """Check that each search has exactly one successful fit per scaling and k, and list missing and failed models."""
    grid = lit([f"{candidate}/{k}" for candidate in CANDIDATES for k in k_values])
    in_grid = col("candidate").isin(*CANDIDATES) & col("k").isin(*k_values)
    model_name = when(in_grid, concat_ws("/", "candidate", "k"))
    violation_count = (
        "duplicate_rows + unknown_models + size(missing_models) + size(failed_models)"
    )
    return (
        metrics.groupBy("search_id", "candidate", "k")
        .agg(
            count("*").alias("copies"),
            some(any_of(map(is_missing, FIT_METRICS))).alias("failed"),
        )
        .groupBy("search_id")
        .agg(
            expr("sum(copies) AS metric_rows"),
            expr("sum(copies - 1) AS duplicate_rows"),
            count_if(model_name.isNull()).alias("unknown_models"),
            array_except(grid, collect_list(model_name)).alias("missing_models"),
            array_intersect(grid, collect_list(when(col("failed"), model_name))).alias(
                "failed_models"
            ),
        )
        .withColumn("status", check_status(expr(f"{violation_count} = 0")))
    )


def find_elbows(metrics: DataFrame) -> DataFrame:
    """Compute the second difference of each inertia curve and flag the k where it is largest."""
    curve_window = Window.partitionBy("search_id", "candidate")
    k_window = curve_window.orderBy("k")
    curvature = (
        lag("inertia").over(k_window)
        - 2 * col("inertia")
        + lead("inertia").over(k_window)
    )
    is_max_curvature = col("discrete_curvature") == F.max("discrete_curvature").over(
        curve_window
    )
    return (
        metrics.filter(is_finite("inertia"))
        .select("search_id", "candidate", "k", "inertia")
        .distinct()
        .withColumn("discrete_curvature", curvature)
        .withColumn("elbow_candidate", coalesce(is_max_curvature, lit(False)))
    )


def _metric_ranks(
    metrics: Mapping[str, bool], window: WindowSpec, suffix: str
) -> dict[str, Column]:
    """Build a rank column per metric, where 1 is best. Ties share a rank and non-finite values rank last."""

    def get_sort_order(name: str, higher_is_better: bool) -> Column:
        value = when(is_finite(name), col(name))
        return value.desc_nulls_last() if higher_is_better else value.asc_nulls_last()

    return {
        f"{name}_{suffix}": F.rank()
        .over(window.orderBy(get_sort_order(name, higher_is_better)))
        .cast("bigint")
        for name, higher_is_better in metrics.items()
    }


def _mean_rank(ranks: Mapping[str, Column], penalty: Column) -> Column:
    """Return the mean rank plus `penalty`. Sums integers and divides once so that tied scores are exactly equal."""
    return (sum_of(map(col, ranks)) + len(ranks) * penalty) / len(ranks)


def shortlist_models(metrics: DataFrame) -> DataFrame:
    """Rank the values of k within each search and candidate, and flag the top two."""
    candidate_window = Window.partitionBy("search_id", "candidate")
    ranks = _metric_ranks(QUALITY_METRICS, candidate_window, "rank")
    return (
        metrics.filter(is_finite(*QUALITY_METRICS, "min_cluster_ratio"))
        .distinct()
        .withColumns(
            {**ranks, "tiny_warning": col("min_cluster_ratio") < TINY_CLUSTER_RATIO}
        )
        .withColumn(
            "composite",
            _mean_rank(ranks, SHORTLIST_TINY_PENALTY * col("tiny_warning").cast("int")),
        )
        .withColumn(
            "shortlisted",
            row_number().over(candidate_window.orderBy("composite", "k"))
            <= SHORTLIST_SIZE,
        )
    )


def select_models(shortlisted: DataFrame) -> DataFrame:
    """Score each search's shortlisted models and select the best. Requires `mean_ari` and `min_ari` columns.

    Ties are broken by higher silhouette, then order in `CANDIDATES`, then lower k.
    """
    shortlist_window = Window.partitionBy("search_id", "shortlisted")
    ranks = _metric_ranks(
        {**QUALITY_METRICS, "mean_ari": True}, shortlist_window, "global_rank"
    )
    penalty = expr(
        f"{SELECTION_TINY_PENALTY} * int(tiny_warning) + {SELECTION_UNSTABLE_PENALTY} * int(stability_status != 'PASS')"
    )
    precedence = nullifzero(
        array_position(lit(list(CANDIDATES)), col("candidate"))
    ).asc_nulls_last()
    ranking_window = shortlist_window.orderBy(
        "selection_score", desc("silhouette"), precedence, "candidate", "k"
    )
    row_num = row_number().over(ranking_window)
    is_shortlisted = col("shortlisted")
    return (
        shortlisted.withColumns(
            {name: when(is_shortlisted, rank) for name, rank in ranks.items()}
        )
        .withColumn("stability_status", when(is_shortlisted, stability_status()))
        .withColumn("selection_score", _mean_rank(ranks, penalty))
        .withColumn(
            "selection_status",
            when(~is_shortlisted, "REJECTED")
            .when(row_num == 1, "SELECTED")
            .otherwise("SHORTLISTED"),
        )
    )


def get_selection_decisions(selection: DataFrame) -> DataFrame:
    """Return each search's selected model with the decision rule. Raises unless every search selected exactly one."""
    is_selected = col("selection_status") == "SELECTED"
    counts = selection.groupBy("search_id").agg(count_if(is_selected).alias("selected"))
    raise_if_any(
        counts.filter("selected != 1"), "a search must select exactly one model"
    )
    return selection.filter(is_selected).withColumn("decision_rule", lit(DECISION_RULE))
