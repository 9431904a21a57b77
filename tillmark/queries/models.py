"""Train, update and apply K-Means models on `scaled_features`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_list, sort_array, struct

from tillmark.operators.clustering import search, stability
from tillmark.operators.clustering.fits import centers_to_df, fits_to_df
from tillmark.operators.clustering.kmeans import KMeansTrainer, refit_from_labels
from tillmark.operators.clustering.points import (
    FIT_KEY,
    MODEL_KEY,
    PRIMARY_RANDOM_STATE,
    assign_nearest,
    get_invalid_feature_rows,
    get_valid_points,
)
from tillmark.operators.customers import MEASURES
from tillmark.operators.relational import with_summary
from tillmark.operators.scaling import FEATURES
from tillmark.plans.clustering import run_cluster_search
from tillmark.plans.segmentation import read_segments, run_segmentation
from tillmark.plans.warm_start import update_saved_models
from tillmark.sources.scratch import (
    materialize,
    materialize_on_all_cores,
    new_scratch_path,
)
from tillmark.sources.sinks import write_report, write_reports
from tillmark.sources.tables import read_table

# Default (scaling candidate, k) pairs for the seed stability test.
DEFAULT_SHORTLIST = (
    ("STANDARD_RAW", 5),
    ("STANDARD_RAW", 10),
    ("LOG_STANDARD", 2),
    ("LOG_STANDARD", 4),
    ("ROBUST_RAW", 2),
    ("ROBUST_RAW", 3),
)


def _load_valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_points(read_table(spark, data_dir, "scaled_features"))


def kmeans_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidate: str = "LOG_STANDARD",
    k: int = 2,
    random_state: int = PRIMARY_RANDOM_STATE,
) -> DataFrame:
    """Fit one model, save its centers and configuration, and return each customer's cluster assignment."""
    points = materialize(
        _load_valid_points(spark, data_dir).filter(col("candidate") == candidate)
    )
    with KMeansTrainer(points) as trainer:
        fits = trainer.fit([(candidate, k, random_state)])
    centers = centers_to_df(spark, fits)
    coordinates = centers.select("cluster_id", array(*FEATURES).alias("center"))
    assigned = with_summary(
        assign_nearest(points, centers), coordinates, ["cluster_id"]
    )
    reports = {
        "assignments.parquet": assigned.select(
            "customer_id", "cluster_id", "center", "squared_distance"
        ),
        "model_centers.parquet": centers,
        "model_configuration.json": search.with_training_config(
            fits_to_df(spark, fits), trainer
        ),
    }
    return write_reports(reports, output_dir)["assignments.parquet"]


def kmeans_metric_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each scaling candidate for k from 2 to 10 and return each model's centers, quality and balance metrics."""
    points = materialize_on_all_cores(_load_valid_points(spark, data_dir))
    with KMeansTrainer(points) as trainer:
        fits = trainer.fit_grid()
    return write_report(
        search.score_fits(trainer.blocks, fits), "kmeans_metrics.parquet", output_dir
    ).select(
        *MODEL_KEY,
        "points",
        "centers",
        "cluster_sizes",
        "inertia",
        "silhouette",
        "davies_bouldin",
        "calinski_harabasz",
        "min_cluster_ratio",
        "imbalance_ratio",
        "iterations",
    )


def kmeans_seed_stability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[tuple[str, int]] = DEFAULT_SHORTLIST,
) -> DataFrame:
    """Fit each model with seven seeds and return each fit with its adjusted Rand index (ARI) against the others."""
    points = materialize_on_all_cores(_load_valid_points(spark, data_dir))
    with KMeansTrainer(points) as trainer:
        fits, pairwise_ari = search.refit_with_random_states(trainer, models)
    summary = stability.stability_summary(pairwise_ari)
    ari_by_fit = pairwise_ari.groupBy(
        *MODEL_KEY, col("state_a").alias("random_state")
    ).agg(
        sort_array(collect_list(struct("state_b", "ari"))).getField("ari").alias("ari")
    )
    refits = (
        fits_to_df(spark, fits)
        .join(ari_by_fit, list(FIT_KEY))
        .join(summary.select(*MODEL_KEY, "stability_status"), list(MODEL_KEY))
    )
    reports = {
        "refits.parquet": refits,
        "ari_matrix.csv": pairwise_ari,
        "stability_summary.csv": summary,
    }
    saved_refits = write_reports(reports, output_dir)["refits.parquet"]
    return saved_refits.select(
        *FIT_KEY, "points", "centers", "inertia", "ari", "stability_status"
    )


def kmeans_warm_start(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Warm-start each model from its saved centers, train to convergence and return the updated centers."""
    saved_centers = read_table(spark, data_dir, "model_centers")
    updated_centers = update_saved_models(
        _load_valid_points(spark, data_dir),
        saved_centers,
        output_dir or new_scratch_path(spark, "warm-start"),
    )
    return updated_centers.select(
        *MODEL_KEY, "cluster_id", *FEATURES, "iterations", "customers", "inertia"
    )


def kmeans_refit_from_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each segmentation from its saved labels to convergence and report which customers are reassigned."""
    features = read_table(spark, data_dir, "scaled_features")
    return refit_from_labels(features, read_table(spark, data_dir, "cluster_labels"))


def nearest_center_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign customers to the nearest center of each saved model, quarantining rows with invalid features."""
    features = read_table(spark, data_dir, "scaled_features")
    assigned = assign_nearest(
        get_valid_points(features), read_table(spark, data_dir, "model_centers")
    )
    output_dir = output_dir or new_scratch_path(spark, "assignments")
    write_report(get_invalid_feature_rows(features), "set_aside.parquet", output_dir)
    assignments = assigned.select(
        *MODEL_KEY, "customer_id", "cluster_id", "squared_distance"
    )
    return write_report(assignments, "assignments.parquet", output_dir, *MODEL_KEY)


def cluster_search_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid-search 27 models, test the best for stability and return the selected model's cluster assignments."""
    return run_cluster_search(
        spark, data_dir, output_dir or new_scratch_path(spark, "clustering")
    )


def segmentation_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run cleaning, feature engineering, analysis and model search on `invoice_lines` and return the segments."""
    output_dir = output_dir or new_scratch_path(spark, "segmentation")
    run_segmentation(spark, data_dir, output_dir)
    return read_segments(spark, output_dir).select(
        "customer_id", *MEASURES.values(), *MODEL_KEY, "cluster_id"
    )
