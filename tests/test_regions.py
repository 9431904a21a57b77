"""Test that repartitioning large inputs by region balances partitions without changing the fit."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from tests.support import rows
from tests.test_kmeans import create_features_df
from tillmark.operators.clustering import regions
from tillmark.operators.clustering.kmeans import KMeansTrainer
from tillmark.operators.scaling import FEATURES


def test_repartition_colocates_neighbors_without_skew_from_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(regions, "MIN_POINTS_FOR_REGIONS", 1)
    points = create_features_df(
        spark,
        row=np.arange(9000)[:, None] * [0, 1.0, 0],
        heap=np.ones((9000, 3)),
        few=np.eye(3),
    )
    hashed_df = points.select(
        "candidate", *FEATURES, xxhash64("customer_id").alias("lot")
    ).repartition(4)
    partitioned = (
        regions.repartition_by_region(hashed_df, 1500)
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert rows(partitioned, *hashed_df.columns) == rows(hashed_df)
    actual = partitioned.to_pandas()
    assert actual["task"].value_counts().max() <= 1500
    assert (
        np.mean(
            np.diff(actual.query("candidate == 'row'").sort_values(FEATURES[1])["task"])
            == 0
        )
        > 0.9
    )


def test_fit_is_independent_of_region_partitioning(spark, monkeypatch):
    points = create_features_df(
        spark, even=np.random.default_rng(3).lognormal(size=(3001, 3))
    )
    fits = []
    for min_points in (1, 10**6):
        monkeypatch.setattr(regions, "MIN_POINTS_FOR_REGIONS", min_points)
        with KMeansTrainer(points, starts=2, max_iterations=3) as trainer:
            fits += trainer.fit([("even", 3, 0)])
    assert fits[0].sizes == fits[1].sizes and fits[0].centers == pytest.approx(
        fits[1].centers, rel=1e-11
    )
