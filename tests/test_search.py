"""Test that scoring new fits from per-partition sums matches scoring every labeled point."""

import numpy as np

from tests.support import assert_rows, executed_plan, rows
from tests.test_kmeans import create_features_df
from tillmark.operators.clustering import quality, search, silhouette
from tillmark.operators.clustering.fits import centers_to_df
from tillmark.operators.clustering.kmeans import KMeansTrainer
from tillmark.operators.clustering.points import FIT_KEY, assign_nearest


def test_scores_match_per_point_scoring_without_materializing_assignments(
    spark, capsys
):
    skewed = np.random.default_rng(1).lognormal(0, 1.5, (4000, 3))
    duplicates = np.eye(3).repeat(9, axis=0)
    points = create_features_df(spark, tails=skewed, heaps=duplicates).repartition(3)
    with KMeansTrainer(points, starts=1, max_iterations=2) as trainer:
        fits = trainer.fit(
            [(name, k, 0) for name in ("tails", "heaps") for k in (2, 3)]
        )
    scores_df = search.score_fits(trainer.blocks, fits)
    assert "squared_distance" not in executed_plan(scores_df, capsys)
    labeled_df = assign_nearest(points, centers_to_df(spark, fits), FIT_KEY)
    geometry = quality.cluster_geometry(labeled_df)
    actual = scores_df.toArrow()
    expected = silhouette.approx_silhouette(labeled_df, geometry).join(
        quality.davies_bouldin(geometry), list(FIT_KEY)
    )
    columns = [*FIT_KEY, "silhouette", "davies_bouldin"]
    assert len(actual) == 4
    assert_rows(actual.select(columns), rows(expected.select(columns)))
