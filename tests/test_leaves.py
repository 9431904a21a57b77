"""Test that leaf-based passes match a full scan while pruning most distance computations."""

import numpy as np
import pytest

from tests.test_kmeans import create_features_df
from tillmark.operators.clustering import kernels
from tillmark.operators.clustering.kmeans import KMeansTrainer
from tillmark.operators.clustering.leaves import Leaves, leaf_order, summarize_leaves

POINT_GENERATORS = {
    "long tails": lambda rng, size: rng.lognormal(0, 2, (3, size)),
    "ties on borders": lambda rng, size: rng.integers(5, size=(3, size)).astype(float),
    "one point": lambda rng, size: np.full((3, size), 0.1),
}


def build_leaves(points: np.ndarray) -> Leaves:
    ordered = points.take(leaf_order(points), axis=1)
    return Leaves(ordered, *summarize_leaves(ordered))


@pytest.mark.parametrize("cloud", POINT_GENERATORS)
@pytest.mark.parametrize("k", [1, 2, 10])
def test_cluster_sums_match_full_scan(cloud, k):
    rng = np.random.default_rng(k)
    leaves = build_leaves(POINT_GENERATORS[cloud](rng, 16_000))
    for centers in rng.choice(leaves.points.T, (10, k)):
        sums, farthest = leaves.cluster_sums(centers)
        expected = kernels.cluster_sums(leaves.points, centers[None])
        assert sums == pytest.approx(expected[0], rel=1e-11, abs=0) and np.array_equal(
            farthest, expected[1]
        )


def test_cluster_sums_prune_most_points(monkeypatch):
    rng = np.random.default_rng(1)
    counts = []
    nearest = kernels.nearest
    leaves = build_leaves(rng.normal(size=(3, 64_000)))
    monkeypatch.setattr(
        kernels,
        "nearest",
        lambda x, centers: counts.append(x.shape[1]) or nearest(x, centers),
    )
    sums, _ = leaves.cluster_sums(rng.normal(size=(3, 3)))
    assert sums[0, :, 0].sum() == 64_000 and sum(counts) < 16_000


@pytest.mark.parametrize("cloud", POINT_GENERATORS)
@pytest.mark.parametrize("unlikely", [1 / 16, 1, 10**6])
def test_seed_sampling_matches_full_scan(cloud, unlikely, monkeypatch):
    monkeypatch.setattr("tillmark.operators.clustering.leaves._UNLIKELY", unlikely)
    rng = np.random.default_rng(2)
    leaves = build_leaves(POINT_GENERATORS[cloud](rng, 16_000))
    hashes = rng.integers(2**64, size=16_000, dtype=np.uint64)
    seeds = rng.choice(leaves.points.T, 12)
    for chosen, proposals in [
        (seeds[:0], None),
        (seeds[:0], seeds[:1]),
        *((seeds[:n], seeds[8:]) for n in range(9)),
    ]:
        args = hashes, chosen, proposals, rng.integers(2**64, size=4, dtype=np.uint64)
        (inertias, samples), expected = leaves.try_seeds(*args), kernels.try_seeds(
            leaves.points, *args
        )
        assert inertias == pytest.approx(
            expected[0], rel=1e-11, abs=0
        ) and np.array_equal(samples, expected[1])


def test_fit_is_independent_of_block_size(spark):
    points = create_features_df(
        spark, even=np.random.default_rng(3).lognormal(size=(9001, 3))
    )
    fits = []
    for num_partitions in (1, 4):
        with KMeansTrainer(
            points.repartition(num_partitions), starts=2, max_iterations=3
        ) as trainer:
            fits += trainer.fit([("even", 3, 0)])
    assert fits[0].sizes == fits[1].sizes and fits[0].centers == pytest.approx(
        fits[1].centers, rel=1e-11
    )


def test_cluster_sums_prune_most_leaves(monkeypatch):
    rng = np.random.default_rng(4)
    counts = []
    distances = kernels.squared_distances
    leaves = build_leaves(rng.random((3, 128_032)) * [[1000], [1], [1]])
    monkeypatch.setattr(
        kernels,
        "squared_distances",
        lambda x, y: counts.append(x.shape[1]) or distances(x, y),
    )
    sums, _ = leaves.cluster_sums(np.array([[200.0, 0, 0], [700, 1, 1]]))
    assert sums[0, :, 0].sum() == 128_032 and max(counts) < 1000
