"""Queries over partner-supplied data (`handovers`, `handover_lines`, `handover_customers`)."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators.handovers import reconcile_handovers
from tillmark.plans.handovers import run_handovers
from tillmark.sources.scratch import new_scratch_path
from tillmark.sources.tables import read_table


def handover_feature_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each handover, list all failed checks, and export customer features for accepted handovers as CSV."""
    return run_handovers(
        spark, data_dir, output_dir or new_scratch_path(spark, "handovers")
    )


def handover_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile partner customer tables against RFM values recomputed from the accompanying invoice lines."""
    return reconcile_handovers(
        *(
            read_table(spark, data_dir, name)
            for name in ("handover_customers", "handover_lines")
        )
    )
