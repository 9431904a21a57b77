"""Split raw invoice lines into clean, eligible and exception tables, and reconcile the row counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.lines import (
    EXCEPTION_FLAGS,
    LINE_COLUMNS,
    is_clean,
    is_eligible,
)
from tillmark.operators.cleaning import classify_lines, quality_audit, with_line_flags
from tillmark.plans.run import Baselines, JobRun

JOB = "cleaning"
INPUTS = ("invoice_lines",)

_STORED_COLUMNS = (*LINE_COLUMNS, "transaction_amount", "copies")


def run_cleaning(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    baselines: Baselines | None = None,
) -> DataFrame:
    """Audit and split `invoice_lines`, and return the stored, deduplicated lines with their flags.

    Duplicates of a line are either all clean or all exceptions, so the two tables are deduplicated separately
    and each row is shuffled once.
    """
    with JobRun(spark, JOB, input_dir, output_dir) as run:
        [raw] = run.open(*INPUTS, baselines=baselines)
        clean = run.publish(
            "clean_lines.parquet",
            lambda: classify_lines(raw.filter(is_clean())).select(*_STORED_COLUMNS),
            may_be_empty=True,
        )
        exceptions = run.publish(
            "exception_lines.parquet",
            lambda: classify_lines(raw.filter(~is_clean())).select(
                *_STORED_COLUMNS, *EXCEPTION_FLAGS
            ),
            may_be_empty=True,
        )
        run.publish("line_quality_audit.csv", lambda: quality_audit(raw))
        run.publish(
            "eligible_lines.parquet",
            clean.result().filter(is_eligible()),
            may_be_empty=True,
        )

        stored_lines = clean.result().unionByName(
            exceptions.result().select(*_STORED_COLUMNS)
        )
        total_copies = stored_lines.agg(F.sum("copies")).first()[0]
        input_count = run.inputs["invoice_lines"].rows
        run.check(
            "ROWS_RECONCILED",
            "The stored lines' copies add up to the input rows",
            total_copies == input_count,
        )
        row_counts = {
            name: output.row_count
            for name, output in run.outputs().items()
            if name.endswith("_lines")
        }
        duplicate_count = (
            input_count - row_counts["clean_lines"] - row_counts["exception_lines"]
        )
        run.finish(
            {"input_rows": input_count, "duplicate_rows": duplicate_count, **row_counts}
        )
    return with_line_flags(stored_lines)
