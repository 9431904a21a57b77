"""Test cluster quality metrics against hand-computed values and a brute-force silhouette."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import rows, table
from tillmark.operators.clustering import quality, silhouette, stability
from tillmark.queries import clusters
from tillmark.sources.tables import create_local_dataframe


def create_labelled_df(spark, **fits: tuple[np.ndarray, np.ndarray]):
    records = [
        (name, 9, 42, str(n), int(label), *map(float, point))
        for name, (features, labels) in fits.items()
        for n, (point, label) in enumerate(zip(features, labels))
    ]
    return create_local_dataframe(
        spark,
        records,
        "candidate string, k int, random_state int, customer_id string, cluster_id int,"
        " recency_scaled double, frequency_scaled double, monetary_scaled double",
    )


def estimates(points_df) -> dict[str, float]:
    return dict(
        rows(
            silhouette.approx_silhouette(
                points_df, quality.cluster_geometry(points_df)
            ),
            "candidate",
            "silhouette",
        )
    )


def test_quality_metrics_match_known_values(spark):
    features = [(0, 0, 0), (0, 1, 0), (1, 0, 0), (5, 5, 0), (5, 6, 0), (9, 0, 0)]
    points_df = create_labelled_df(spark, six=(features, [0, 0, 0, 1, 1, 2]))
    variance = quality.variance_metrics(quality.cluster_moments(points_df)).first()
    assert (variance.inertia, variance.calinski_harabasz) == pytest.approx(
        (1.833333, 83.045455)
    )
    assert quality.davies_bouldin(quality.cluster_geometry(points_df)).first()[
        -1
    ] == pytest.approx(0.135642, abs=1e-6)
    assert np.mean(
        rows(silhouette.silhouette_by_customer(points_df), "silhouette")
    ) == pytest.approx(0.702375, abs=1e-6)
    assert estimates(points_df)["six"] == pytest.approx(0.702375, abs=1e-6)


def test_adjusted_rand_index_matches_known_values(spark):
    fits = {1: [0, 0, 0, 1, 1, 2], 2: [0, 0, 1, 1, 1, 2], 3: [2, 2, 2, 0, 0, 1]}
    labels = [
        (str(n), "c", 3, seed, label)
        for seed, fit in fits.items()
        for n, label in enumerate(fit)
    ]
    matrix_df = stability.agreement_matrix(
        stability.label_patterns(table(spark, "cluster_labels", labels))
    )
    assert dict(
        rows(matrix_df.where("state_a = 1"), "state_b", "ari")
    ) == pytest.approx({1: 1, 2: 0.318182, 3: 1})


def test_clusters_of_identical_points(spark):
    separated = [(0.1, 0.7, 0.3)] * 3 + [(5.3, 0.7, 0.3)] * 7
    coincident = [(0.1, 0.7, 0.3)] * 10
    points_df = create_labelled_df(
        spark,
        apart=(separated, [0] * 3 + [1] * 7),
        together=(coincident, [0] * 3 + [1] * 7),
    )
    geometry_df = quality.cluster_geometry(points_df)
    assert (
        rows(quality.variance_metrics(geometry_df), "inertia", "calinski_harabasz")
        == [(0, 1)] * 2
    )
    assert rows(quality.davies_bouldin(geometry_df), "davies_bouldin") == [(0,)] * 2
    assert estimates(points_df) == {"apart": 1, "together": 0}
    exact_df = silhouette.silhouette_by_customer(
        points_df.where("candidate = 'together'")
    )
    assert set(rows(exact_df, "own_distance", "neighbor_distance", "silhouette")) == {
        (0, 0, 0)
    }


def test_exact_silhouette_across_multiple_blocks(spark):
    rng = np.random.default_rng(7)
    features = rng.lognormal(size=(300, 3)).round(1)
    labels = rng.choice(3, 300, p=[0.9, 0.09, 0.01])
    exact_df = silhouette.silhouette_by_customer(
        create_labelled_df(spark, c=(features, labels)), max_block_points=40
    )
    scores = dict(rows(exact_df, "customer_id", "silhouette"))
    assert [scores[str(n)] for n in range(300)] == pytest.approx(
        brute_force.silhouettes(features, labels), abs=1e-10
    )


def test_approx_silhouette_on_edge_case_distributions(spark):
    rng, n = np.random.default_rng(8), 3000
    line = rng.random((n, 1)) * [1, 0, 0]
    cauchy = rng.standard_cauchy((n, 3))
    gaussian = rng.normal(size=(n, 3))
    blobs = rng.integers(0, 4, (n, 3)) + rng.normal(0, 0.01, (n, 3))
    two_scales = np.vstack(
        [gaussian[:1500] * 1e-6, gaussian[1500:] * 1e-6 + 3e-6, [[1e3, 0, 0]] * 2]
    )
    fits = {
        "line": (line, (line[:, 0] * 5).astype(int)),
        "diagonal": (line[:, [0, 0, 0]], (line[:, 0] * 2).astype(int)),
        "sheet": (gaussian * [1, 1, 0], gaussian[:, 0] > 0),
        "tails": (cauchy, cauchy[:, 0] > 0),
        "shuffled": (gaussian, rng.integers(0, 4, n)),
        "nested": (gaussian, np.square(gaussian).sum(axis=1) > 2),
        "lumps": (blobs, blobs[:, 0] > 1.5),
        "outlier": (
            np.vstack([gaussian, [[1e4, 0, 0]]]),
            np.append(gaussian[:, 0] > 0, True),
        ),
        "two_scales": (two_scales, np.repeat([0, 1, 2], [1500, 1500, 2])),
    }
    expected = {
        name: brute_force.silhouettes(*fit).mean() for name, fit in fits.items()
    }
    assert estimates(create_labelled_df(spark, **fits)) == pytest.approx(
        expected, abs=0.005
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_approx_silhouette_on_stored_labels(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = brute_force.points_by_candidate(data_dir)
    expected = {}
    labels_pdf = pd.read_parquet(f"{data_dir}/cluster_labels.parquet").drop_duplicates()
    for key, fit_pdf in labels_pdf.groupby(["candidate", "k", "random_state"]):
        joined_pdf = fit_pdf.join(points[key[0]], on="customer_id", how="inner")
        features = joined_pdf[points[key[0]].columns].to_numpy()
        labels = joined_pdf["cluster_id"].to_numpy()
        mean = (
            None
            if len(set(labels)) in (1, len(labels))
            else brute_force.silhouettes(features, labels).mean()
        )
        expected[key] = pytest.approx((len(labels), len(set(labels)), mean), abs=0.01)
    assert {
        row[:3]: row[3:] for row in rows(clusters.approx_silhouette(spark, data_dir))
    } == expected
