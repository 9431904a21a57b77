"""Convert trained models between Python objects and the DataFrames used to store them."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tillmark.functions.numbers import is_finite
from tillmark.operators.clustering.points import FIT_KEY_SCHEMA, MODEL_KEY
from tillmark.operators.scaling import FEATURES
from tillmark.sources.tables import create_local_dataframe

CENTERS_PER_GROUP = 100_000

CENTERS_SCHEMA = (
    f"{FIT_KEY_SCHEMA}, cluster_id int, {', '.join(f'{name} double' for name in FEATURES)},"
    " iterations int, settled boolean, customers bigint, inertia double"
)


@dataclass(frozen=True)
class Fit:
    """A model's cluster centres, one per row.

    After evaluation, `sums` holds each cluster's point count, feature sums and sum of squared distances
    to its centre. `farthest` holds the largest squared distance from any point to its nearest centre,
    followed by that point's coordinates.
    """

    candidate: str
    k: int
    random_state: int | None
    cluster_ids: Sequence[int]
    centers: np.ndarray
    iterations: int = 0
    settled: bool = False
    sums: np.ndarray | None = None
    farthest: np.ndarray | None = None

    @property
    def key(self) -> tuple[str, int, int | None]:
        return self.candidate, self.k, self.random_state

    @property
    def sizes(self) -> list[int]:
        return self.sums[:, 0].astype(int).tolist()

    @property
    def inertia(self) -> float:
        return float(self.sums[:, -1].sum())


def split_model_groups(centers: DataFrame) -> list[DataFrame]:
    """Split a DataFrame with one row per centre into groups of complete models that can be trained together."""
    num_groups = centers.count() // CENTERS_PER_GROUP + 1
    return [
        centers.filter(pmod(xxhash64(*MODEL_KEY), lit(num_groups)) == index)
        for index in range(num_groups)
    ]


def load_fits(centers: DataFrame) -> list[Fit]:
    """Load the fits in one group from `split_model_groups`, ignoring non-finite centres."""
    rows = centers.filter(is_finite(*FEATURES)).toArrow().to_pylist()
    rows.sort(key=lambda row: (row["candidate"], row["k"], row["cluster_id"]))
    fits = []
    for (candidate, k), group in groupby(
        rows, lambda row: (row["candidate"], row["k"])
    ):
        clusters = list(group)
        progress = {
            name: clusters[0][name]
            for name in ("iterations", "settled")
            if name in clusters[0]
        }
        coordinates = np.array([[row[name] for name in FEATURES] for row in clusters])
        fits.append(
            Fit(
                candidate,
                k,
                None,
                [row["cluster_id"] for row in clusters],
                coordinates,
                **progress,
            )
        )
    return fits


def centers_to_df(spark: SparkSession, fits: Iterable[Fit]) -> DataFrame:
    """Build a DataFrame with one row per centre. `customers` and `inertia` are null for unevaluated fits."""
    rows = (
        (
            *fit.key,
            cluster_id,
            *fit.centers[index].tolist(),
            fit.iterations,
            fit.settled,
            *(
                (None, None)
                if fit.sums is None
                else (int(fit.sums[index, 0]), float(fit.sums[index, -1]))
            ),
        )
        for fit in fits
        for index, cluster_id in enumerate(fit.cluster_ids)
    )
    return create_local_dataframe(spark, rows, CENTERS_SCHEMA).coalesce(1)


def fits_to_df(spark: SparkSession, fits: Iterable[Fit]) -> DataFrame:
    """Build a DataFrame with one row per fit. The fits must already be evaluated."""
    return create_local_dataframe(
        spark,
        (
            (
                *fit.key,
                sum(fit.sizes),
                fit.centers.tolist(),
                fit.sizes,
                fit.inertia,
                fit.iterations,
            )
            for fit in fits
        ),
        f"{FIT_KEY_SCHEMA}, points bigint, centers array<array<double>>, cluster_sizes array<bigint>,"
        " inertia double, iterations int",
    ).coalesce(1)
