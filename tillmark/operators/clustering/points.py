"""Validate points, join them to stored labels and assign them to the nearest center."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmark.functions.numbers import is_finite
from tillmark.operators.clustering import kernels
from tillmark.operators.relational import materialize_summary
from tillmark.operators.scaling import FEATURES

MODEL_KEY = ("candidate", "k")
FIT_KEY = (*MODEL_KEY, "random_state")
FIT_KEY_SCHEMA = "candidate string, k int, random_state int"
PRIMARY_RANDOM_STATE = 42
TINY_CLUSTER_RATIO = 0.01


def get_valid_points(features: DataFrame) -> DataFrame:
    """Return the distinct rows where all three features are finite."""
    return features.where(is_finite(*FEATURES)).distinct()


def get_invalid_feature_rows(features: DataFrame) -> DataFrame:
    """Return the rows with a null, NaN or infinite feature."""
    return features.where(~is_finite(*FEATURES))


def get_primary_labels(labels: DataFrame) -> DataFrame:
    """Return the distinct labels from each model's primary fit."""
    return (
        labels.where(col("random_state") == PRIMARY_RANDOM_STATE)
        .drop("random_state")
        .distinct()
    )


def points_with_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per valid point with a `labels` array from the stored fits (null if the point is unlabeled).

    Both sides are grouped by the join key, so deduplication and the join share the same shuffle.
    """
    join_keys = ["candidate", "customer_id"]
    labels_by_point = labels.groupBy(*join_keys).agg(
        collect_set(struct("k", "random_state", "cluster_id")).alias("labels")
    )
    valid_points = (
        features.where(is_finite(*FEATURES))
        .groupBy(*join_keys)
        .agg(*(F.max(name).alias(name) for name in FEATURES))
    )
    return valid_points.join(labels_by_point, join_keys, "left")


def explode_labels(points: DataFrame) -> DataFrame:
    """Explode the output of `points_with_labels` into one row per fit and labeled point."""
    return points.select("*", inline("labels")).drop("labels")


def squared_distance(center: str) -> str:
    """Build a SQL expression for the squared distance between the row's features and the `center` struct."""
    return " + ".join(
        f"({name} - {center}.{name}) * ({name} - {center}.{name})" for name in FEATURES
    )


def assign_nearest(
    points: DataFrame, centers: DataFrame, keys: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Return one row per point and model of its candidate, with the nearest `cluster_id` and its `squared_distance`.

    `keys` identify a model in `centers`. Ties go to the lowest cluster ID, and non-finite centers are
    ignored. Small sets of centers are shipped in the task closure; larger ones are joined.
    """
    centers = materialize_summary(
        centers.where(is_finite(*FEATURES)).select(*keys, "cluster_id", *FEATURES)
    )
    assign_fn = _assign_in_tasks if centers.isLocal() else _assign_by_join
    return assign_fn(points, centers, [name for name in keys if name != "candidate"])


def _assign_in_tasks(
    points: DataFrame, centers: DataFrame, model_columns: list[str]
) -> DataFrame:
    """Assign points in vectorized NumPy batches, avoiding Spark's interpreted per-row lambda evaluation."""
    clusters_by_model = defaultdict(list)
    for candidate, *model, cluster_id, x, y, z in sorted(centers.collect()):
        clusters_by_model[candidate, *model].append((cluster_id, (x, y, z)))
    models = {
        key: tuple(map(np.array, zip(*clusters)))
        for key, clusters in clusters_by_model.items()
    }
    key_fields = (centers.schema[name] for name in (*model_columns, "cluster_id"))
    schema = (
        StructType([*points.schema, *key_fields])
        .add("squared_distance", "double")
        .toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for candidate, model_keys in groupby(models, lambda key: key[0]):
                candidate_batch = batch.filter(pc.equal(batch["candidate"], candidate))
                coordinates = np.array(
                    [candidate_batch[name].to_numpy() for name in FEATURES]
                )
                for key in model_keys if len(candidate_batch) else ():
                    cluster_ids, model_centers = models[key]
                    labels, distances = kernels.nearest(coordinates, model_centers)
                    columns = [
                        *(np.full(len(candidate_batch), value) for value in key[1:]),
                        cluster_ids[labels],
                        distances,
                    ]
                    yield pa.record_batch(
                        [*candidate_batch.columns, *columns], schema=arrow_schema
                    )

    return points.mapInArrow(assign_batches, schema)


def _assign_by_join(
    points: DataFrame, centers: DataFrame, model_columns: list[str]
) -> DataFrame:
    """Assign points with a salted join to avoid skew on the low-cardinality `candidate` key."""
    num_salts = points.sparkSession.sparkContext.defaultParallelism
    models = centers.groupBy("candidate", *model_columns).agg(
        collect_set(struct("cluster_id", *FEATURES)).alias("centers")
    )
    nearest_expr = f"array_min(transform(centers, c -> struct({squared_distance('c')} AS squared_distance, c.cluster_id)))"
    return (
        points.withColumn("_salt", pmod(xxhash64(*points.columns), lit(num_salts)))
        .join(
            models.withColumn("_salt", explode(sequence(lit(0), lit(num_salts - 1)))),
            ["candidate", "_salt"],
        )
        .withColumn("nearest", expr(nearest_expr))
        .select(
            *points.columns,
            *model_columns,
            "nearest.cluster_id",
            "nearest.squared_distance",
        )
    )
