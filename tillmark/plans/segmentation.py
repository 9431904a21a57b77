"""Restartable four-stage pipeline from raw invoice lines to customer segments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillmark.errors import AcceptanceError
from tillmark.plans import analysis, cleaning, clustering, features
from tillmark.plans.run import (
    Baseline,
    Baselines,
    measure,
    read_acceptance,
    tables_folder,
)
from tillmark.sources.tables import read_table

# Entry point and input tables for each stage.
STAGES = {
    cleaning.JOB: (cleaning.run_cleaning, cleaning.INPUTS),
    features.JOB: (
        partial(features.run_features, cleaned=True),
        features.CLEANED_INPUTS,
    ),
    analysis.JOB: (
        partial(analysis.run_analysis, cleaned=True),
        analysis.CLEANED_INPUTS,
    ),
    clustering.JOB: (clustering.run_cluster_search, clustering.INPUTS),
}


def run_segmentation(
    spark: SparkSession, input_dir: str, output_dir: str, stage: str | None = None
) -> list[str]:
    """Run all out-of-date stages, or only `stage` if given, and return the names of those executed.

    Each stage validates its inputs against the checksums recorded upstream. A stage is up to date only
    if it has an accepted run on the current input, so new invoice lines trigger a rerun.
    """
    if stage is not None and stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; choose from {', '.join(STAGES)}")
    upstream: dict[str, Baseline] = {}
    executed = []
    for name, (run_stage, inputs) in STAGES.items():
        if name == stage or not _is_up_to_date(
            spark, name, input_dir, output_dir, upstream
        ):
            if stage not in (None, name):
                raise AcceptanceError(
                    f"{stage} needs an accepted run of {name} on the current input"
                )
            baselines = {
                table: upstream[table] for table in inputs if table in upstream
            }
            run_stage(
                spark,
                tables_folder(output_dir) if baselines else input_dir,
                output_dir,
                baselines,
            )
            executed.append(name)
        if name == stage:
            break
        upstream |= read_acceptance(spark, output_dir, name).outputs
    return executed


def _is_up_to_date(
    spark: SparkSession,
    stage: str,
    input_dir: str,
    output_dir: str,
    upstream: Baselines,
) -> bool:
    acceptance = read_acceptance(spark, output_dir, stage)
    return acceptance is not None and all(
        baseline.fingerprint
        == (
            upstream.get(table) or measure(read_table(spark, input_dir, table))
        ).fingerprint
        for table, baseline in acceptance.inputs.items()
    )


def read_segments(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the customer cluster assignments. Requires an accepted run of the final stage."""
    if read_acceptance(spark, output_dir, clustering.JOB) is None:
        raise AcceptanceError(f"{output_dir} holds no accepted segmentation")
    return spark.read.parquet(f"{tables_folder(output_dir)}/customer_segments.parquet")
