"""Derive the figure registry from the question registry, apply the same patches and validate it against the files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, col, count, expr, isnull, size, struct

from tillmark.functions.numbers import names_where, check_status
from tillmark.operators.patches import TARGET, apply_patches
from tillmark.operators.registries import OUTPUT_KEY, current_checks, output_status
from tillmark.operators.relational import explode_labelled_rows

FIGURE_COLUMNS = (*TARGET, "figure_id", "source_dataset", "figure_path", "chart_type")
# Maps the patchable fields shared by both registries to their figure registry column names.
QUESTION_TO_FIGURE_COLUMNS = {
    "figure_id": "figure_id",
    "dataset": "source_dataset",
    "figure_path": "figure_path",
}


def extract_figures(questions: DataFrame) -> DataFrame:
    return questions.withColumnsRenamed(QUESTION_TO_FIGURE_COLUMNS).select(
        *FIGURE_COLUMNS
    )


def patch_figures(figures: DataFrame, audit: DataFrame) -> DataFrame:
    """Apply the highest-precedence patches to the figures, keeping the original values in `before`."""
    with_originals = figures.withColumn(
        "before", struct(*QUESTION_TO_FIGURE_COLUMNS.values())
    )
    return apply_patches(with_originals, audit, QUESTION_TO_FIGURE_COLUMNS).drop(
        "changed_fields"
    )


def figure_changes(patched: DataFrame) -> DataFrame:
    """Return one row per field changed by `patch_figures`."""
    fields = {
        name: {"old_value": col(f"before.{name}"), "new_value": col(name)}
        for name in QUESTION_TO_FIGURE_COLUMNS.values()
    }
    return patched.select(*TARGET, explode_labelled_rows("field_name", fields)).filter(
        "old_value IS DISTINCT FROM new_value"
    )


def _with_failed_checks(
    figures: DataFrame, files: DataFrame, output_column: str, prefix: str = ""
) -> DataFrame:
    """Add `output_column` listing the failed checks for `<prefix>figure_id` and `<prefix>figure_path`."""
    checked = keyed = figures.withColumns(
        {"id": col(f"{prefix}figure_id"), "file_path": col(f"{prefix}figure_path")}
    )
    for column in ("id", "file_path"):
        duplicate_flags = keyed.groupBy("run_id", column).agg(
            (count("*") > 1).alias(f"shared_{column}")
        )
        checked = checked.join(
            duplicate_flags.filter(f"shared_{column}"), ["run_id", column], "left"
        )
    checks = {
        "DUPLICATE_ID": col("shared_id"),
        "DUPLICATE_PATH": col("shared_file_path"),
        "NO_FILE": isnull("found"),
    }
    return checked.join(files, list(OUTPUT_KEY), "left").select(
        *figures.columns, names_where(checks).alias(output_column)
    )


def check_figures(patched: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return each patched figure with its `failed_checks` and whether patching introduced any of them.

    IDs and paths must be unique within a run, and each path's current check must show a readable, non-empty file.
    """
    readable_files = (
        current_checks(outputs)
        .filter("readable AND size_bytes > 0")
        .selectExpr(*OUTPUT_KEY, "true AS found")
    )
    checked = _with_failed_checks(patched, readable_files, "failed_checks")
    checked = _with_failed_checks(checked, readable_files, "failed_before", "before.")
    has_new_failures = size(array_except("failed_checks", "failed_before")) > 0
    return checked.select(
        *FIGURE_COLUMNS, "failed_checks", has_new_failures.alias("broken_by_patch")
    )


def validate_question_outputs(questions: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return each question's table and figure paths, and whether both files passed their current checks."""
    files = current_checks(outputs).withColumn("status", output_status())
    for kind in ("table", "figure"):
        file_statuses = files.selectExpr(
            "run_id", f"file_path AS {kind}_path", f"status AS {kind}_status"
        )
        questions = questions.join(
            file_statuses, ["run_id", f"{kind}_path"], "left"
        ).fillna("FAIL", f"{kind}_status")
    status = check_status(
        expr("table_status = 'PASS' AND figure_status = 'PASS'")
    ).alias("status")
    return questions.select(
        *TARGET, "table_path", "table_status", "figure_path", "figure_status", status
    )
