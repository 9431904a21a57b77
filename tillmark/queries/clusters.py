"""Evaluate stored fits (`cluster_labels`) and logged model searches (`search_metrics`)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmark.operators.clustering import (
    quality,
    segments,
    selection,
    silhouette,
    stability,
)
from tillmark.operators.clustering.points import (
    PRIMARY_RANDOM_STATE,
    explode_labels,
    points_with_labels,
    get_primary_labels,
)
from tillmark.operators.customers import filter_valid_customers
from tillmark.operators.scoring import with_scores
from tillmark.sources.scratch import materialize, new_scratch_path
from tillmark.sources.sinks import write_report
from tillmark.sources.tables import read_table

_SEARCH_MODEL_KEY = ("search_id", "candidate", "k")


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cluster_labels")


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_rfm")


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scaled_features")


def _read_labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return points_with_labels(
        _read_features(spark, data_dir), _read_labels(spark, data_dir)
    ).drop("customer_id")


def cluster_input_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each scaled feature set has exactly the expected customers, no duplicates and finite values."""
    return segments.verify_inputs(
        _read_customers(spark, data_dir), _read_features(spark, data_dir)
    )


def assignment_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored fit assigns every customer exactly once and has no empty clusters."""
    return segments.validate_assignments(
        _read_labels(spark, data_dir), _read_customers(spark, data_dir)
    )


def cluster_size_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cluster sizes, imbalance, and empty or tiny clusters for each stored fit."""
    return segments.size_balance(_read_labels(spark, data_dir))


def cluster_size_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return cluster sizes by cluster ID and model, and write a report pivoted by model."""
    sizes_df = segments.sizes_by_model(
        get_primary_labels(_read_labels(spark, data_dir))
    )
    write_report(
        sizes_df.groupBy("cluster_id").pivot("model").sum("customers"),
        "cluster_size_matrix.csv",
        output_dir,
    )
    return segments.size_matrix(sizes_df)


def cluster_profile_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each cluster in unscaled units, flagging clusters with under 1% of customers."""
    members_df = get_primary_labels(_read_labels(spark, data_dir)).join(
        filter_valid_customers(_read_customers(spark, data_dir)), "customer_id"
    )
    return segments.cluster_profiles(
        materialize(members_df.drop("customer_id", "last_purchase_date"))
    )


def cluster_score_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each cluster's customers and spend by RFM score combination."""
    scored_df = with_scores(filter_valid_customers(_read_customers(spark, data_dir)))
    return segments.score_crosstab(
        get_primary_labels(_read_labels(spark, data_dir)).join(scored_df, "customer_id")
    )


def cluster_variance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia and the Calinski-Harabasz index for each stored fit."""
    return quality.variance_metrics(
        quality.cluster_moments(explode_labels(_read_labelled_points(spark, data_dir)))
    )


def davies_bouldin_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Davies-Bouldin index, a measure of cluster overlap, for each stored fit."""
    points_df = explode_labels(materialize(_read_labelled_points(spark, data_dir)))
    return quality.davies_bouldin(quality.cluster_geometry(points_df))


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored fit's mean silhouette score to within 0.01, in time linear in the customer count."""
    points_df = explode_labels(materialize(_read_labelled_points(spark, data_dir)))
    return silhouette.approx_silhouette(points_df, quality.cluster_geometry(points_df))


def silhouette_by_customer(
    spark: SparkSession,
    data_dir: str,
    candidate: str = "LOG_STANDARD",
    k: int = 4,
    random_state: int = PRIMARY_RANDOM_STATE,
) -> DataFrame:
    """Compute each customer's exact silhouette score for one stored fit. Negative scores indicate misassignment."""
    fit_filter = (
        (col("candidate") == candidate)
        & (col("k") == k)
        & (col("random_state") == random_state)
    )
    points_df = points_with_labels(
        _read_features(spark, data_dir),
        _read_labels(spark, data_dir).filter(fit_filter),
    )
    return silhouette.silhouette_by_customer(
        materialize(explode_labels(points_df).filter(fit_filter))
    )


def ari_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted Rand index between each model's stored fits for every pair of random states."""
    return stability.agreement_matrix(
        stability.label_patterns(_read_labels(spark, data_dir))
    )


def stability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stability of each stored model's clusters across random states."""
    return stability.stability_summary(ari_matrix(spark, data_dir))


def search_grid_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each logged search fitted all three scalings for k from 2 to 10; list missing and failed models."""
    return selection.grid_acceptance(read_table(spark, data_dir, "search_metrics"))


def elbow_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the elbow point of each logged inertia curve."""
    return selection.find_elbows(read_table(spark, data_dir, "search_metrics"))


def model_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortlist the two best values of k per scaling in each logged search, including their metric ranks."""
    rank_cols = (f"{metric}_rank" for metric in selection.QUALITY_METRICS)
    ranked_df = selection.shortlist_models(
        read_table(spark, data_dir, "search_metrics")
    )
    return ranked_df.select(
        *_SEARCH_MODEL_KEY, *rank_cols, "tiny_warning", "composite", "shortlisted"
    )


def model_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select one model per logged search, and write the selection matrix and decisions."""
    output_dir = output_dir or new_scratch_path(spark, "selection")
    ranked_df = selection.shortlist_models(
        read_table(spark, data_dir, "search_metrics")
    )
    matrix_df = write_report(
        selection.select_models(ranked_df), "selection_matrix.parquet", output_dir
    )
    write_report(
        selection.get_selection_decisions(matrix_df),
        "model_decisions.parquet",
        output_dir,
    )
    return matrix_df.select(
        *_SEARCH_MODEL_KEY,
        "tiny_warning",
        "stability_status",
        "selection_score",
        "selection_status",
    )
