"""Test that multipole distance sums match direct pairwise sums with bounded work per point."""

from functools import cache
from itertools import groupby, product

import numpy as np
import pandas as pd
import pytest

from tillmark.operators.clustering import kernels, multipoles, silhouette
from tillmark.operators.scaling import FEATURES

SHAPES = {
    "ball": lambda points: points,
    "line": lambda points: points * [[1], [0], [0]],
    "on_cell_borders": lambda points: np.round(8 * points) / 8,
    "heavy_tails": lambda points: points / points[:, ::-1],
    "tight_lumps": lambda points: np.sign(points) * [[0.3], [0.7], [0]] + 1e-9 * points,
    "far_outlier": lambda points: np.column_stack([points, [1e12, 0, 0]]),
    "far_from_zero": lambda points: points - 1e9,
    "below_resolution": lambda points: points * 1e-20 + [[1], [0], [0]],
    "barely_negative": lambda points: points * [[8], [8], [5e-324]],
}


@pytest.fixture(scope="module")
def series():
    return cache(multipoles.distance_series)


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(
            np.square(left[:, None] - right)
            for left, right in zip(points, other_points)
        )
    )


@pytest.mark.parametrize("shape", SHAPES)
def test_each_point_is_counted_once_across_tree_levels(series, shape):
    rng = np.random.default_rng(1)
    points = np.unique(SHAPES[shape](rng.normal(size=(3, 3000))), axis=1)
    weights = rng.choice([1, 2, 1000], points.shape[1], p=[0.8, 0.19, 0.01])
    cells = multipoles.build_cell_tree(
        np.vstack([points, weights]), int(np.log2(np.abs(points).max()))
    )
    levels = groupby(cells, lambda cell: cell.level)
    actual = sum(
        multipoles.distance_sums(points, list(level), series) for _, level in levels
    )
    np.testing.assert_allclose(
        actual, pairwise_distances(points, points) @ weights, rtol=1e-12
    )


def test_single_distance_is_accurate_to_ten_digits_at_cell_boundaries(
    series, monkeypatch
):
    monkeypatch.setattr(multipoles, "MIN_SERIES_PAIRS", 0)
    offsets = (0, 0.5, 1 - 1e-12)
    points = np.array(
        [
            *product(
                [index + offset for index in range(-2, 4) for offset in offsets],
                repeat=3,
            )
        ]
    ).T
    for coords in product(offsets, repeat=3):
        source = np.array([*coords, 1.0])[:, None]
        actual = multipoles.distance_sums(
            points, [multipoles.Cell(0, np.zeros(3, int), source, None)], series
        )
        np.testing.assert_allclose(
            actual, pairwise_distances(points, source[:3])[:, 0], rtol=1e-10
        )


def test_silhouette_computes_direct_distances_only_for_nearby_points(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    size = 60_000
    pair_count = spark.sparkContext.accumulator(0)
    points = rng.normal(size=(3, size))
    points[:, -500:] = points[:, :500]
    labels = np.where(rng.random(size) < 0.001, 2, points[0] > 0.3).astype(np.int32)
    customers = pd.DataFrame(
        {
            "customer_id": range(size),
            "cluster_id": labels,
            **dict(zip(FEATURES, points)),
        }
    )

    def with_pair_count(distance_fn):
        def wrapper(left, right):
            pair_count.add(left.shape[1] * right.shape[1])
            return distance_fn(left, right)

        return wrapper

    monkeypatch.setattr(
        multipoles, "_one_by_one", with_pair_count(multipoles._one_by_one)
    )
    monkeypatch.setattr(
        kernels, "distance_sums", with_pair_count(kernels.distance_sums)
    )
    actual = (
        silhouette.silhouette_by_customer(spark.createDataFrame(customers))
        .toPandas()
        .sort_values("customer_id")
    )
    assert list(actual["customer_id"]) == list(range(size))
    assert 0 < pair_count.value / size < 15_000

    membership = labels[:, None] == np.arange(3)
    own_mask = membership[::300]
    means = (
        pairwise_distances(points[:, ::300], points)
        @ membership
        / (membership.sum(axis=0) - own_mask)
    )
    np.testing.assert_allclose(
        actual["own_distance"][::300], means[own_mask], rtol=1e-12
    )
    np.testing.assert_allclose(
        actual["neighbor_distance"][::300],
        np.where(own_mask, np.inf, means).min(axis=1),
        rtol=1e-12,
    )
