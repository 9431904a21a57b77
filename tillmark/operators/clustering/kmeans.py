"""Train multiple K-Means models at once, sharing each pass over the data between them."""

import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, var_pop

from tillmark.functions.numbers import sum_of
from tillmark.operators.clustering import kernels
from tillmark.operators.clustering.blocks import PointBlocks, SeedingTrials
from tillmark.operators.clustering.fits import (
    Fit,
    centers_to_df,
    load_fits,
    split_model_groups,
)
from tillmark.operators.clustering.points import (
    MODEL_KEY,
    PRIMARY_RANDOM_STATE,
    assign_nearest,
    explode_labels,
    points_with_labels,
)
from tillmark.operators.relational import union_all
from tillmark.operators.scaling import FEATURES
from tillmark.sources.scratch import materialize

K_VALUES = range(2, 11)
NUM_INITS = 20
MAX_ITERATIONS = 500

# Greedy k-means++ picks each initial center after the first as the best of this many samples.
SEED_TRIALS = 4

# A saved model has converged once its total squared center shift is at most this fraction of the mean variance.
CENTER_SHIFT_TOLERANCE = 1e-4

# A new fit has converged once updating its centers would reduce its inertia by at most this fraction.
# Unlike variance, inertia is not inflated by extreme outliers that form their own cluster.
INERTIA_TOLERANCE = 2e-5

# If a cluster's points are identical, its inertia and inertia reduction are rounding noise of up to this much per point.
_NOISE_PER_POINT = 1e-20


def _compute_cluster_sums(blocks: PointBlocks, fits: Sequence[Fit]) -> list[Fit]:
    results = (
        blocks.cluster_sums([(fit.candidate, fit.centers) for fit in fits])
        if fits
        else []
    )
    return [
        replace(fit, sums=sums, farthest=farthest)
        for fit, (sums, farthest) in zip(fits, results)
    ]


def _lloyd_step(fit: Fit) -> Fit:
    return replace(
        fit,
        centers=kernels.update_centers(fit.centers, fit.sums),
        iterations=fit.iterations + 1,
        sums=None,
    )


def _has_converged(centers: np.ndarray, sums: np.ndarray) -> bool:
    num_points, *_, inertia = sums.sum(axis=0)
    return (
        kernels.inertia_reduction(centers, sums)
        <= INERTIA_TOLERANCE * inertia + _NOISE_PER_POINT * num_points
    )


class _KMeansPlusPlusInit:
    """A single greedy k-means++ initialization (Arthur and Vassilvitskii, 2007) that adds one center per pass.

    The initial centers for a smaller k are a prefix of those for a larger k, so one initialization covers every k.
    """

    def __init__(
        self, candidate: str, random_state: int, start: int, num_centers: int
    ) -> None:
        self.candidate = candidate
        self.wanted = num_centers
        self.chosen = np.empty((0, len(FEATURES)))
        self.exhausted = False
        self._proposals = None
        self._random = np.random.default_rng([random_state % 2**32, start])

    @property
    def different_points(self) -> int:
        """The number of distinct points: exact if all were chosen as centers, otherwise a lower bound."""
        return len(self.chosen) + (not self.exhausted)

    def next_step(self) -> SeedingTrials:
        salts = self._random.integers(2**64, size=SEED_TRIALS, dtype=np.uint64)
        return SeedingTrials(self.candidate, self.chosen, self._proposals, salts)

    def take(self, inertias: np.ndarray, samples: np.ndarray) -> None:
        if self._proposals is None:
            self._proposals, self.exhausted = samples[0, :1], bool(
                np.isnan(samples).all()
            )
            return
        # Compare in float32 to mask rounding differences from task summation order and keep reruns deterministic.
        best = np.argmin(inertias.astype(np.float32))
        self.chosen = np.vstack([self.chosen, self._proposals[best]])
        self._proposals, self.exhausted = samples[best], inertias[best] == 0


class KMeansTrainer:
    """Fits K-Means models on the full dataset. Use as a context manager.

    Every run of every model uses all points for both initialization and training. Runs share passes over the data:
    initialization takes max(k) + 1 passes, and each Lloyd iteration takes one pass for all runs that have not
    converged yet. Tasks return only a few aggregates per center.
    """

    def __init__(
        self,
        points: DataFrame,
        starts: int = NUM_INITS,
        max_iterations: int = MAX_ITERATIONS,
    ) -> None:
        self.points = points
        self.starts = starts
        self.max_iterations = max_iterations
        self.blocks = PointBlocks(points)
        self.seconds_fitting = 0.0

    def __enter__(self) -> "KMeansTrainer":
        self.blocks.__enter__()
        return self

    def __exit__(self, *exc_info) -> None:
        self.blocks.__exit__(*exc_info)

    def fit_grid(
        self,
        k_values: Sequence[int] = K_VALUES,
        random_state: int = PRIMARY_RANDOM_STATE,
    ) -> list[Fit]:
        """Fit each candidate for every k smaller than its number of distinct points."""
        return self._fit(
            [
                (name, k, random_state)
                for name in self.blocks.candidates()
                for k in k_values
            ],
            spare=1,
        )

    def fit(self, fit_keys: Iterable[tuple[str, int, int]]) -> list[Fit]:
        """Fit each (candidate, k, random_state) key, skipping those with fewer than k distinct points.

        Clusters are non-empty and numbered in descending order of size.
        """
        return self._fit(list(fit_keys), spare=0)

    def _fit(self, fit_keys: list[tuple[str, int, int]], spare: int) -> list[Fit]:
        start_time = time.perf_counter()
        initializers = self._seed(fit_keys)
        active = {
            ((name, k, seed), start): Fit(name, k, seed, range(k), init.chosen[:k])
            for name, k, seed in fit_keys
            for start, init in enumerate(initializers[name, seed])
            if k + spare <= init.different_points
        }
        finished = defaultdict(list)
        while active:
            evaluated = zip(
                active, _compute_cluster_sums(self.blocks, list(active.values()))
            )
            active = {}
            for (key, start), fit in evaluated:
                if next_fit := self._successor(fit):
                    active[key, start] = next_fit
                else:
                    # Compare in float32 so equivalent runs always tie; the lowest start index breaks the tie.
                    finished[key].append((np.float32(fit.inertia), start, fit))
        self.seconds_fitting += time.perf_counter() - start_time
        return [
            _sort_clusters_by_size(min(finished[key])[-1])
            for key in fit_keys
            if key in finished
        ]

    def _seed(
        self, fit_keys: list[tuple[str, int, int]]
    ) -> dict[tuple[str, int], list[_KMeansPlusPlusInit]]:
        """Run all k-means++ initializations and return them keyed by candidate and random state."""
        max_k = {(name, seed): k for name, k, seed in sorted(fit_keys)}
        initializers = {
            key: [_KMeansPlusPlusInit(*key, start, k) for start in range(self.starts)]
            for key, k in max_k.items()
        }
        pending = [init for group in initializers.values() for init in group]
        while pending := [
            init
            for init in pending
            if len(init.chosen) < init.wanted and not init.exhausted
        ]:
            for initializer, *trial_results in zip(
                pending, *self.blocks.try_seeds([init.next_step() for init in pending])
            ):
                initializer.take(*trial_results)
        return initializers

    def _successor(self, fit: Fit) -> Fit | None:
        """Return the fit after one more iteration, or None if it has finished. Empty clusters are reseeded first."""
        if fit.iterations >= self.max_iterations:
            return None
        distance, *farthest_point = fit.farthest
        if 0 in fit.sizes and distance > 0:
            reseeded = _lloyd_step(fit)
            reseeded.centers[fit.sizes.index(0)] = farthest_point
            return reseeded
        return (
            None
            if fit.iterations and _has_converged(fit.centers, fit.sums)
            else _lloyd_step(fit)
        )


def _sort_clusters_by_size(fit: Fit) -> Fit:
    order = np.lexsort((*fit.centers.T[::-1], -fit.sums[:, 0]))
    return replace(fit, centers=fit.centers[order], sums=fit.sums[order], settled=True)


def continue_training(
    points: DataFrame,
    fits: Sequence[Fit],
    on_iteration: Callable[[list[Fit]], None] | None = None,
) -> list[Fit]:
    """Run standard Lloyd iterations from the given centers until each model converges or hits the iteration limit.

    Centers of empty clusters are left unchanged, and models with no points are dropped.
    `on_iteration` is called with all models after each pass; training can resume from any of these checkpoints.
    """
    mean_variance = sum_of(map(var_pop, FEATURES)) / len(FEATURES)
    points = materialize(
        points.filter(col("candidate").isin(sorted({fit.candidate for fit in fits})))
    )
    tolerances = dict(
        points.groupBy("candidate")
        .agg(CENTER_SHIFT_TOLERANCE * mean_variance)
        .collect()
    )
    fits_by_key = {fit.key: fit for fit in fits if fit.candidate in tolerances}
    with PointBlocks(points) as blocks:
        while active := [fit for fit in fits_by_key.values() if not fit.settled]:
            for fit in _compute_cluster_sums(blocks, active):
                updated = _lloyd_step(fit)
                converged = (
                    np.square(updated.centers - fit.centers).sum()
                    <= tolerances[fit.candidate]
                )
                fits_by_key[fit.key] = replace(
                    updated,
                    settled=bool(converged) or updated.iterations >= MAX_ITERATIONS,
                )
            if on_iteration:
                on_iteration(list(fits_by_key.values()))
        return _compute_cluster_sums(blocks, list(fits_by_key.values()))


def refit_from_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Warm-start each model from its primary fit's cluster means and flag the points that change cluster."""
    points = materialize(
        points_with_labels(
            features, labels.filter(col("random_state") == PRIMARY_RANDOM_STATE)
        )
    )
    means = (
        explode_labels(points)
        .groupBy(*MODEL_KEY, "cluster_id")
        .agg(*(avg(name).alias(name) for name in FEATURES))
    )
    trained = (
        continue_training(points, load_fits(group))
        for group in split_model_groups(materialize(means))
    )
    return (
        union_all(
            assign_nearest(
                points, materialize(centers_to_df(points.sparkSession, fits))
            )
            for fits in trained
        )
        .selectExpr(
            *MODEL_KEY,
            "customer_id",
            "get(labels, int(array_position(labels.k, k)) - 1).cluster_id AS old_cluster_id",
            "cluster_id AS new_cluster_id",
        )
        .withColumn("moved", expr("coalesce(old_cluster_id != new_cluster_id, false)"))
    )
