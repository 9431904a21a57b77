"""Warm-start saved models from their stored centers, with periodic checkpointing."""

import time

from pyspark.sql import DataFrame

from tillmark.operators.clustering.fits import (
    CENTERS_SCHEMA,
    Fit,
    centers_to_df,
    load_fits,
    split_model_groups,
)
from tillmark.operators.clustering.kmeans import continue_training
from tillmark.operators.relational import union_all
from tillmark.sources.sinks import write_table
from tillmark.sources.store import BatchStore, StoredTable

CHECKPOINT_INTERVAL_SECONDS = 30.0

_FINISHED = "finished"


def update_saved_models(
    points_df: DataFrame,
    centers_df: DataFrame,
    output_dir: str,
    interval_seconds: float = CHECKPOINT_INTERVAL_SECONDS,
) -> DataFrame:
    """Train each model to convergence and return the stored centers with their cluster sizes and inertia.

    If a previous call was interrupted, resume from the checkpoint in `output_dir`.
    """
    groups = split_model_groups(centers_df)
    updated_dfs = (
        _update_group(
            points_df,
            group_df,
            f"{output_dir}/_progress/{index + 1}-of-{len(groups)}",
            interval_seconds,
        )
        for index, group_df in enumerate(groups)
    )
    return write_table(union_all(updated_dfs), f"{output_dir}/updated_centers.parquet")


def _update_group(
    points_df: DataFrame,
    centers_df: DataFrame,
    checkpoint_dir: str,
    interval_seconds: float,
) -> DataFrame:
    spark = points_df.sparkSession
    store = BatchStore(spark, checkpoint_dir, {"centers": StoredTable(CENTERS_SCHEMA)})
    last_checkpoint_time = time.monotonic()

    def save_checkpoint(fits: list[Fit], state: str) -> None:
        store.replace("centers", centers_to_df(spark, fits))
        store.commit(state)

    def checkpoint_if_due(fits: list[Fit]) -> None:
        nonlocal last_checkpoint_time
        if time.monotonic() - last_checkpoint_time >= interval_seconds:
            save_checkpoint(fits, "in-progress")
            last_checkpoint_time = time.monotonic()

    interrupted = store.batches and store.batches[-1] != _FINISHED
    initial_fits = load_fits(
        store.read("centers")
        if interrupted
        else centers_df.drop("iterations", "settled")
    )
    save_checkpoint(
        continue_training(points_df, initial_fits, checkpoint_if_due), _FINISHED
    )
    return store.read("centers")
