"""Apply patches to both the figure registry and the question registry to keep them consistent."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import figures, patches
from tillmark.plans.run import JobRun, measure

JOB = "figure_patch"
INPUTS = ("question_registry", "registry_patches", "run_outputs")


def run_figure_patch(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write patched copies of both registries and return the stored figures with their failed checks.

    The inputs are not modified, so the job is idempotent.
    """
    with JobRun(spark, JOB, input_dir, output_dir) as run:
        publish = partial(run.publish, may_be_empty=True)
        questions, patch_requests, outputs = run.open(*INPUTS, may_be_empty=True)
        audit = publish(
            "patch_outcomes.parquet",
            lambda: patches.audit_patches(patch_requests, questions),
        ).result()
        stored_questions = publish(
            "question_registry.parquet", patches.apply_patches(questions, audit)
        )
        registry = figures.extract_figures(questions)
        patched = publish(
            "figure_registry.parquet", figures.patch_figures(registry, audit)
        ).result()

        publish("figure_audit_log.parquet", figures.figure_changes(patched))
        publish(
            "question_acceptance_matrix.parquet",
            figures.validate_question_outputs(stored_questions.result(), outputs),
        )
        figure_checks = publish(
            "figure_checks.parquet", figures.check_figures(patched, outputs)
        )

        figure_tables = figures.extract_figures(
            stored_questions.result()
        ), patched.select(*figures.FIGURE_COLUMNS)
        question_stats, figure_stats = run.pool.map(measure, figure_tables)
        run.check(
            "REGISTRIES_AGREE",
            "Both registries hold the same figures",
            question_stats == figure_stats,
        )
        run.check(
            "ROWS_KEPT",
            "No row was added or lost",
            figure_stats.rows == run.inputs["question_registry"].rows,
        )
        run.finish(
            {
                "figures": figure_stats.rows,
                "changed_fields": run.outputs()["figure_audit_log"].row_count,
            }
        )
    return figure_checks.result()
