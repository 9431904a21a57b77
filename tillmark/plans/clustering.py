"""Grid-search K-Means over three scalings and nine values of k, select a model and assign customers to clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count_distinct, inline, lit

from tillmark.errors import InputError
from tillmark.operators.clustering import search, segments, selection
from tillmark.operators.clustering.fits import Fit, centers_to_df
from tillmark.operators.clustering.kmeans import K_VALUES, KMeansTrainer
from tillmark.operators.clustering.points import (
    MODEL_KEY,
    PRIMARY_RANDOM_STATE,
    assign_nearest,
)
from tillmark.operators.clustering.stability import RANDOM_STATES, stability_summary
from tillmark.operators.customers import MEASURES, cast_monetary_to_double
from tillmark.operators.relational import materialize_summary
from tillmark.operators.scaling import FEATURES
from tillmark.plans.run import Baselines, JobRun
from tillmark.sources.scratch import materialize_on_all_cores

JOB = "clustering"
INPUTS = ("customer_rfm", "scaled_features")

_REPORT_COLUMNS = (
    *MODEL_KEY,
    "inertia",
    *selection.QUALITY_METRICS,
    "stability_status",
    "tiny_warning",
)


def run_cluster_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    baselines: Baselines | None = None,
    k_values: Sequence[int] = K_VALUES,
    search_id: int = 1,
) -> DataFrame:
    """Run the grid search on `customer_rfm` and `scaled_features` and return the selected model's cluster assignments.

    Customers without finite features under every scaling are quarantined and not clustered.
    """
    with JobRun(spark, JOB, input_dir, output_dir) as run:
        customers, features = run.open(*INPUTS, baselines=baselines)
        run.publish(
            "cluster_input_verification.csv",
            lambda: segments.verify_inputs(customers, features),
        )
        validated = materialize_on_all_cores(
            segments.screen_customers(customers, features)
        )
        quarantined = validated.filter("problem IS NOT NULL").select(
            "customer_id", "problem"
        )
        run.publish("quarantined_customers.parquet", quarantined, may_be_empty=True)
        points = validated.filter("problem IS NULL").select(
            "customer_id", *MEASURES.values(), inline("points")
        )

        with KMeansTrainer(points) as trainer:
            grid = {(fit.candidate, fit.k): fit for fit in trainer.fit_grid(k_values)}
            if not grid:
                raise InputError(
                    f"over {min(k_values)} different customers with complete features are needed"
                )
            best_model, metrics = _select_model(run, trainer, grid, search_id)
        missing_models = _check_grid(run, metrics, points, k_values)

        params = {
            "random_state": PRIMARY_RANDOM_STATE,
            "n_init": trainer.starts,
            "max_iter": trainer.max_iterations,
        }
        assignments = _assign_clusters(
            points, [grid[best_model.candidate, best_model.k]]
        ).select(
            "customer_id",
            *MEASURES.values(),
            "cluster_id",
            *MODEL_KEY,
            *(lit(value).alias(name) for name, value in params.items()),
        )
        stored_assignments = run.publish(
            "customer_segments.parquet", cast_monetary_to_double(assignments)
        ).result()
        cluster_sizes = [
            row["count"]
            for row in stored_assignments.groupBy("cluster_id").count().collect()
        ]
        run.check(
            "ALL_ASSIGNED",
            "Every accepted customer has a cluster",
            sum(cluster_sizes) == best_model.points,
        )
        run.check(
            "NO_EMPTY_CLUSTER",
            "Every cluster of the selected model is used",
            len(cluster_sizes) == best_model.k,
        )
        row_counts = {name: output.row_count for name, output in run.outputs().items()}
        run.check(
            "STABILITY_TESTED",
            "The model was refitted from every state",
            best_model.fits == len(RANDOM_STATES),
        )
        run.check(
            "ONE_DECISION",
            "Exactly one model is selected",
            row_counts["model_decision"] == 1,
        )
        run.finish(
            {
                "customers": best_model.points,
                "quarantined_customers": row_counts["quarantined_customers"],
                "models_evaluated": len(grid),
                "models_missing": ", ".join(missing_models),
                **{f"selected_{name}": best_model[name] for name in _REPORT_COLUMNS},
            }
        )
    return stored_assignments


def _assign_clusters(points: DataFrame, fits: Sequence[Fit]) -> DataFrame:
    return assign_nearest(points, centers_to_df(points.sparkSession, fits))


def _check_grid(
    run: JobRun, metrics: DataFrame, points: DataFrame, k_values: Sequence[int]
) -> list[str]:
    """Check that the stored metrics cover the full grid and return the missing models.

    Missing models only cause a warning if each has too few distinct points for its k.
    """
    acceptance = materialize_summary(selection.grid_acceptance(metrics, k_values))
    run.publish("grid_acceptance.csv", acceptance)
    summary, warn_only = acceptance.first(), False
    if summary.missing_models and not (
        summary.duplicate_rows or summary.unknown_models or summary.failed_models
    ):
        distinct_counts = dict(
            points.groupBy("candidate").agg(count_distinct(*FEATURES)).collect()
        )
        warn_only = all(
            int(k) >= distinct_counts.get(name, 0)
            for name, k in (model.split("/") for model in summary.missing_models)
        )
    severity = "WARNING" if warn_only else "FAIL"
    run.check(
        "FULL_GRID",
        "Every scaling was fitted and scored with every k",
        summary.status == "PASS",
        severity,
    )
    return summary.missing_models


def _select_model(
    run: JobRun,
    trainer: KMeansTrainer,
    grid: dict[tuple[str, int], Fit],
    search_id: int,
) -> tuple[Row, DataFrame]:
    """Score the grid, refit the shortlist and write the results. Return the selected model and the stored metrics."""
    scores = materialize_summary(
        search.score_fits(trainer.blocks, list(grid.values()))
    ).coalesce(1)
    metrics = scores.withColumn("search_id", lit(search_id).cast("bigint"))
    stored_metrics = run.publish("kmeans_metrics.csv", metrics)
    run.publish("elbow_candidates.csv", lambda: selection.find_elbows(metrics))

    ranked = selection.shortlist_models(metrics)
    shortlist = sorted(
        map(tuple, ranked.filter("shortlisted").select(*MODEL_KEY).collect())
    )
    run.publish(
        "tiny_cluster_review.csv",
        lambda: segments.cluster_profiles(
            _assign_clusters(trainer.points, [grid[key] for key in shortlist])
        ),
    )
    refits, ari_matrix = search.refit_with_random_states(
        trainer, shortlist, known=grid.values()
    )
    run.publish(
        "shortlist_refits.csv", lambda: search.score_fits(trainer.blocks, refits)
    )
    run.publish("ari_matrix.csv", ari_matrix)

    selection_matrix = selection.select_models(
        ranked.join(stability_summary(ari_matrix), list(MODEL_KEY), "left")
    )
    selection_matrix = materialize_summary(selection_matrix).coalesce(1)
    decision = selection.get_selection_decisions(selection_matrix)
    run.publish("selection_matrix.csv", selection_matrix)
    run.publish("model_decision.csv", decision)
    run.publish(
        "model_configuration.csv",
        search.with_training_config(decision.select(*scores.columns), trainer),
    )
    best_model = decision.first()
    centers = centers_to_df(run.spark, [grid[best_model.candidate, best_model.k]])
    run.publish("model_centers.parquet", centers.drop("iterations", "settled"))
    return best_model, stored_metrics.result()
