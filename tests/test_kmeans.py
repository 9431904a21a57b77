"""Test K-Means against single-machine reference implementations and the invariants of a valid fit."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import assert_rows, rows, table
from tillmark.operators.clustering import blocks, fits as saved_fits
from tillmark.operators.clustering.kmeans import KMeansTrainer
from tillmark.operators.clustering.points import assign_nearest, get_valid_points
from tillmark.operators.clustering.stability import RANDOM_STATES
from tillmark.operators.scaling import FEATURES
from tillmark.plans.warm_start import update_saved_models
from tillmark.queries import models
from tillmark.sources.tables import read_table


@pytest.fixture(params=["sample_dir", "odd_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def points(tables) -> dict[str, pd.DataFrame]:
    return brute_force.points_by_candidate(tables)


def create_features_df(spark, **candidates: np.ndarray):
    records = [
        (str(n), name, *point)
        for name, data in candidates.items()
        for n, point in enumerate(data.tolist())
    ]
    return table(spark, "scaled_features", records)


def test_fit_assigns_every_point_to_nearest_center(spark, tables, points, tmp_path):
    result = (
        models.kmeans_fit(spark, tables, str(tmp_path))
        .toPandas()
        .set_index("customer_id")
    )
    data = points["LOG_STANDARD"].loc[result.index].to_numpy()
    centers = np.stack(result.groupby("cluster_id")["center"].first())
    assert len(data) == len(points["LOG_STANDARD"]) and len(centers) == 2
    assert list(result["cluster_id"]) == list(brute_force.nearest(data, centers))
    brute_force.assert_good_centers(data, centers)
    configuration = spark.read.json(str(tmp_path / "model_configuration.json")).first()
    assert configuration.inertia == pytest.approx(result["squared_distance"].sum())
    assert (
        configuration.n_init,
        configuration.max_iter,
        configuration.random_state,
    ) == (20, 500, 42)


def test_metric_grid(spark, tables, points):
    grid = models.kmeans_metric_grid(spark, tables).collect()
    expected_models = {
        (name, k)
        for name in points
        for k in range(2, 11)
        if k < len(points[name].drop_duplicates())
    }
    assert sorted((row.candidate, row.k) for row in grid) == sorted(expected_models)
    for row in grid:
        data = points[row.candidate].to_numpy()
        labels = brute_force.nearest(data, row.centers)
        sizes = np.bincount(labels)
        brute_force.assert_good_centers(data, row.centers)
        assert row.cluster_sizes == list(sizes) == sorted(
            sizes, reverse=True
        ) and row.points == len(data)
        assert row.inertia == pytest.approx(brute_force.inertia(data, row.centers))
        assert row.silhouette == pytest.approx(
            brute_force.silhouettes(data, labels).mean(), abs=0.01
        )
        assert row.davies_bouldin == pytest.approx(
            brute_force.davies_bouldin(data, labels)
        )
        assert row.calinski_harabasz == pytest.approx(
            brute_force.calinski_harabasz(data, labels)
        )
        assert (row.min_cluster_ratio, row.imbalance_ratio) == (
            sizes.min() / len(data),
            sizes.max() / sizes.min(),
        )
        assert 1 <= row.iterations <= 500


def test_seed_stability(spark, tables, points):
    fits = {
        row[:3]: row for row in models.kmeans_seed_stability(spark, tables).collect()
    }
    assert len(fits) == 42
    for name, k in models.DEFAULT_SHORTLIST:
        data, refits = points[name].to_numpy(), [
            fits[name, k, state] for state in RANDOM_STATES
        ]
        labels = [brute_force.nearest(data, fit.centers) for fit in refits]
        ari_scores = [
            brute_force.adjusted_rand(*pair) for pair in combinations(labels, 2)
        ]
        for fit, fit_labels in zip(refits, labels):
            brute_force.assert_good_centers(data, fit.centers)
            assert fit.ari == pytest.approx(
                [brute_force.adjusted_rand(fit_labels, other) for other in labels]
            )
            assert fit.stability_status == (
                "PASS"
                if np.mean(ari_scores) >= 0.8 and min(ari_scores) >= 0.6
                else "WARNING"
            )


def test_warm_start_matches_reference_lloyd(spark, tables, points):
    saved_centers = (
        pd.read_parquet(f"{tables}/model_centers.parquet")
        .dropna()
        .sort_values("cluster_id")
    )
    expected = []
    for (name, k), model in saved_centers[
        saved_centers["candidate"].isin(points)
    ].groupby(["candidate", "k"]):
        data = points[name].to_numpy()
        centers, iterations = brute_force.lloyd(data, model[list(FEATURES)].to_numpy())
        labels = brute_force.nearest(data, centers)
        for index, cluster_id in enumerate(model["cluster_id"]):
            offsets = data[labels == index] - centers[index]
            cluster_stats = len(offsets), np.square(offsets).sum()
            expected.append(
                (name, int(k), cluster_id, *centers[index], iterations, *cluster_stats)
            )
    assert_rows(models.kmeans_warm_start(spark, tables), expected)


def test_interrupted_warm_start_resumes_with_same_result(
    spark, odd_dir, tmp_path, monkeypatch
):
    def run_update(folder: str):
        points = get_valid_points(read_table(spark, odd_dir, "scaled_features"))
        return update_saved_models(
            points,
            read_table(spark, odd_dir, "model_centers"),
            str(tmp_path / folder),
            0,
        )

    calls = []
    cluster_sums = blocks.PointBlocks.cluster_sums

    def fail_on_second_call(self, centers):
        calls.append(centers)
        if len(calls) == 2:
            raise InterruptedError
        return cluster_sums(self, centers)

    monkeypatch.setattr(blocks.PointBlocks, "cluster_sums", fail_on_second_call)
    with pytest.raises(InterruptedError):
        run_update("stopped")
    resumed_df = run_update("stopped")
    resume_call_count = len(calls) - 2
    assert_rows(resumed_df, rows(run_update("whole")))
    assert resume_call_count == len(calls) - 2 - resume_call_count - 1


def test_refit_from_labels(spark, tables, points):
    labels = (
        pd.read_parquet(f"{tables}/cluster_labels.parquet")
        .query("random_state == 42")
        .drop_duplicates()
    )
    expected = []
    for (name, k), fit in labels.groupby(["candidate", "k"]):
        old_labels = dict(zip(fit["customer_id"], fit["cluster_id"]))
        seeds = points[name].groupby(old_labels).mean()
        centers, _ = brute_force.lloyd(points[name].to_numpy(), seeds.to_numpy())
        for key, label in zip(
            points[name].index,
            seeds.index[brute_force.nearest(points[name].to_numpy(), centers)],
        ):
            expected.append(
                (
                    name,
                    int(k),
                    key,
                    old_labels.get(key),
                    int(label),
                    old_labels.get(key, label) != label,
                )
            )
    assert_rows(models.kmeans_refit_from_labels(spark, tables), expected)


@pytest.mark.parametrize(
    "query",
    [
        models.kmeans_fit,
        models.kmeans_metric_grid,
        models.kmeans_seed_stability,
        models.kmeans_warm_start,
        models.kmeans_refit_from_labels,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_fits_are_valid_and_independent_of_partitioning(spark, monkeypatch):
    rng = np.random.default_rng(5)
    datasets = {
        "tails": np.vstack([rng.lognormal(0, 1.2, (6000, 3)), [[1e9, 0, 0]]]),
        "far_away": 1e4
        + rng.normal(0, 1, (6000, 3))
        + 4 * rng.integers(0, 2, (6000, 3)),
    }
    fit_keys = [(name, k, 42) for name in datasets for k in (3, 8)]
    with KMeansTrainer(create_features_df(spark, **datasets).coalesce(1)) as trainer:
        fits = trainer.fit(fit_keys)
    monkeypatch.setattr(blocks, "MAX_UNREDUCED_TASKS", 0)
    with KMeansTrainer(create_features_df(spark, **datasets).repartition(7)) as trainer:
        refits = trainer.fit(fit_keys)
    for fit, refit in zip(fits, refits, strict=True):
        brute_force.assert_good_centers(datasets[fit.candidate], fit.centers)
        assert (
            sum(fit.sizes) == len(datasets[fit.candidate]) and fit.sizes == refit.sizes
        )
        assert fit.centers == pytest.approx(refit.centers)


def test_near_duplicate_points_leave_no_empty_clusters(spark):
    data = np.repeat([[1 + n * 1e-7, 1, 1] for n in (0, 1, 5, 6)], 3, axis=0)
    with KMeansTrainer(create_features_df(spark, close=data)) as trainer:
        assert [fit.sizes for fit in trainer.fit_grid()] == [[6, 6], [6, 3, 3]]
        assert [
            fit.sizes
            for fit in trainer.fit([("close", 4, 0), ("close", 5, 0), ("absent", 2, 0)])
        ] == [[3] * 4]


@pytest.mark.parametrize("heights", [(800, 900), (2000, 2200)])
def test_separates_two_small_outlier_clusters(spark, heights):
    rng = np.random.default_rng(1)
    inliers = rng.normal(size=(20_000, 3))
    data = np.vstack(
        [
            inliers,
            *(
                [0.1, 0.1, height] + rng.normal(0, 0.001, (100, 3))
                for height in heights
            ),
        ]
    )
    with KMeansTrainer(create_features_df(spark, far=data).coalesce(2)) as trainer:
        [fit] = trainer.fit([("far", 3, 42)])
    assert fit.sizes == [20_000, 100, 100]
    brute_force.assert_good_centers(data, fit.centers)


def test_iterations_count_full_passes_of_best_initialization(spark, monkeypatch):
    data = np.random.default_rng(6).random((500, 3))
    calls = []
    original = blocks.PointBlocks.cluster_sums
    monkeypatch.setattr(
        blocks.PointBlocks,
        "cluster_sums",
        lambda self, arg: calls.append(arg) or original(self, arg),
    )
    with KMeansTrainer(create_features_df(spark, even=data).coalesce(2)) as trainer:
        [fit] = trainer.fit([("even", 4, 0)])
    runs = [centers for _, centers in calls[0]]
    assert len(runs) == 20 and all(
        (brute_force.distances(seeds, data).min(axis=1) == 0).all() for seeds in runs
    )
    for _ in range(fit.iterations):
        runs = [brute_force.run_lloyd_step(data, centers) for centers in runs]
    assert any(
        np.allclose(np.sort(centers, axis=0), np.sort(fit.centers, axis=0))
        for centers in runs
    )
    assert len(calls[-1]) < 20


def test_seeds_are_sampled_in_proportion_to_squared_distance(spark):
    data = np.array([[x, 0.0, 0.0] for x in (0, 1, 1, 1, 2, 3)])
    salts = np.random.default_rng(7).integers(2**64, size=(1000, 4), dtype=np.uint64)
    with blocks.PointBlocks(
        create_features_df(spark, row=data).repartition(3)
    ) as packed:
        inertias, samples = packed.try_seeds(
            [blocks.SeedingTrials("row", data[:0], data[:1], salt) for salt in salts]
        )
    proportions = np.bincount(samples[:, 0, :, 0].astype(int).ravel()) / salts.size
    assert (inertias == 16).all() and proportions == pytest.approx(
        [0, 3 / 16, 4 / 16, 9 / 16], abs=0.025
    )


def test_batched_warm_start_matches_unbatched(spark, odd_dir, monkeypatch):
    expected = rows(models.kmeans_warm_start(spark, odd_dir))
    monkeypatch.setattr(saved_fits, "CENTERS_PER_GROUP", len(expected))
    assert_rows(models.kmeans_warm_start(spark, odd_dir), expected)


def test_join_assignment_matches_map_side_assignment(spark, odd_dir, request):
    def collect_assignments() -> list[tuple]:
        points = get_valid_points(read_table(spark, odd_dir, "scaled_features"))
        return rows(assign_nearest(points, read_table(spark, odd_dir, "model_centers")))

    map_side_assignments = collect_assignments()
    request.getfixturevalue("nothing_is_small")
    assert collect_assignments() == map_side_assignments
