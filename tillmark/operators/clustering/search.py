"""Score newly trained fits and evaluate their stability."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillmark.operators.clustering import kernels
from tillmark.operators.clustering.blocks import PointBlocks
from tillmark.operators.clustering.fits import Fit, fits_to_df
from tillmark.operators.clustering.kmeans import KMeansTrainer
from tillmark.operators.clustering.points import FIT_KEY, FIT_KEY_SCHEMA
from tillmark.operators.clustering.quality import (
    CLUSTER_KEY,
    davies_bouldin,
    variance_metrics,
)
from tillmark.operators.clustering.segments import with_balance_metrics
from tillmark.operators.clustering.silhouette import (
    CELL_SUMS_SCHEMA,
    cell_sums,
    silhouette_from_cell_sums,
)
from tillmark.operators.clustering.stability import RANDOM_STATES, agreement_matrix
from tillmark.operators.relational import materialize_summary
from tillmark.operators.scaling import FEATURES
from tillmark.sources.tables import create_local_dataframe


def _moments_from_fits(spark: SparkSession, fits: Sequence[Fit]) -> DataFrame:
    """Derive `cluster_moments` from the sums computed during training."""
    rows = []
    for fit in fits:
        means = kernels.update_centers(fit.centers, fit.sums)
        scatter = np.maximum(
            fit.sums[:, -1]
            - fit.sums[:, 0] * np.square(means - fit.centers).sum(axis=1),
            0,
        )
        clusters = zip(
            fit.cluster_ids, fit.sizes, map(tuple, means.tolist()), scatter.tolist()
        )
        rows += [(*fit.key, *cluster) for cluster in clusters]
    center_fields = ", ".join(f"{name}: double" for name in FEATURES)
    schema = f"{FIT_KEY_SCHEMA}, cluster_id int, size bigint, center struct<{center_fields}>, scatter double"
    return create_local_dataframe(spark, rows, schema)


def _aggregate_blocks(
    blocks: PointBlocks,
    fits: Sequence[Fit],
    agg_fn: Callable[..., tuple],
    agg_schema: str,
) -> DataFrame:
    """Apply `agg_fn` per block and fit, returning cluster IDs and the aggregate columns in `agg_schema`.

    `agg_fn` receives the fit, the point labels and each point's offset from its cluster mean.
    """

    def summarize_block(candidate: str, points: np.ndarray) -> Iterator[tuple]:
        for fit in (fit for fit in fits if fit.candidate == candidate):
            labels = kernels.nearest(points, fit.centers)[0]
            means = kernels.update_centers(fit.centers, fit.sums)
            cluster_indices, *columns = agg_fn(
                fit, labels, points - means.T.take(labels, axis=1)
            )
            yield *fit.key, np.take(fit.cluster_ids, cluster_indices), *columns

    return blocks.summaries(
        summarize_block, f"{FIT_KEY_SCHEMA}, cluster_id int, {agg_schema}"
    )


def _compute_geometry(blocks: PointBlocks, fits: Sequence[Fit]) -> DataFrame:
    """Compute `cluster_geometry` for the given fits."""

    def sum_distances(_: Fit, labels: np.ndarray, offsets: np.ndarray) -> tuple:
        nonempty_clusters = np.flatnonzero(np.bincount(labels))
        return (
            nonempty_clusters,
            np.bincount(labels, np.sqrt(np.square(offsets).sum(axis=0)))[
                nonempty_clusters
            ],
        )

    distances = _aggregate_blocks(
        blocks, fits, sum_distances, "distance double"
    ).groupBy(*CLUSTER_KEY)
    moments = distances.agg(F.sum("distance").alias("spread")).join(
        _moments_from_fits(blocks.spark, fits), list(CLUSTER_KEY)
    )
    return materialize_summary(moments.withColumn("spread", expr("spread / size")))


def _compute_silhouettes(
    blocks: PointBlocks, fits: Sequence[Fit], geometry: DataFrame
) -> DataFrame:
    """Compute `approx_silhouette` for the given fits."""
    spreads = {
        row[:-1]: row.spread
        for row in geometry.select(*CLUSTER_KEY, "spread").collect()
    }

    def aggregate_cells(fit: Fit, labels: np.ndarray, offsets: np.ndarray) -> tuple:
        return cell_sums(
            labels,
            offsets,
            np.array(
                [
                    spreads.get((*fit.key, cluster_id), 0.0)
                    for cluster_id in fit.cluster_ids
                ]
            ),
        )

    return silhouette_from_cell_sums(
        _aggregate_blocks(blocks, fits, aggregate_cells, CELL_SUMS_SCHEMA), geometry
    )


def score_fits(blocks: PointBlocks, fits: Sequence[Fit]) -> DataFrame:
    """Return one row per fit with its centers, cluster sizes, and balance and quality metrics.

    All fits share two passes over the data. Tasks emit only per-cluster and per-cell sums, never per-point labels.
    """
    spark = blocks.spark
    geometry = _compute_geometry(blocks, fits)
    metrics = {
        "silhouette": _compute_silhouettes(blocks, fits, geometry),
        "davies_bouldin": davies_bouldin(geometry),
        "calinski_harabasz": variance_metrics(geometry),
    }
    scored_df = with_balance_metrics(fits_to_df(spark, fits), col("points"))
    for name, metric_df in metrics.items():
        scored_df = scored_df.join(metric_df.select(*FIT_KEY, name), list(FIT_KEY))
    return scored_df


def refit_with_random_states(
    trainer: KMeansTrainer,
    models: Iterable[tuple[str, int]],
    known: Iterable[Fit] = (),
    random_states: Sequence[int] = RANDOM_STATES,
) -> tuple[list[Fit], DataFrame]:
    """Fit each model with every random state, reusing `known` fits, and return the fits and their agreement matrix."""
    fit_keys = [(*model, seed) for model in models for seed in random_states]
    fits_by_key = {fit.key: fit for fit in known}
    fits_by_key |= {
        fit.key: fit
        for fit in trainer.fit(key for key in fit_keys if key not in fits_by_key)
    }
    fits = [fits_by_key[key] for key in fit_keys if key in fits_by_key]
    centers = defaultdict(dict)
    for fit in fits:
        centers[fit.candidate, fit.k][fit.random_state] = fit.centers
    return fits, materialize_summary(
        agreement_matrix(trainer.blocks.label_patterns(dict(centers)))
    )


def with_training_config(fits: DataFrame, trainer: KMeansTrainer) -> DataFrame:
    """Add columns for the training time and the settings needed to reproduce the fits."""
    settings = {
        "init": "k-means++",
        "algorithm": "lloyd",
        "n_init": trainer.starts,
        "max_iter": trainer.max_iterations,
        "seconds_fitting": trainer.seconds_fitting,
    }
    return fits.withColumns({name: lit(value) for name, value in settings.items()})
