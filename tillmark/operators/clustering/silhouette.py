"""Silhouette scores using unsquared Euclidean distance, computed per point or approximated for many fits at once.

A point's silhouette is (b - a) / max(a, b), where a is its mean distance to the rest of its cluster
and b is the lowest mean distance to another cluster. Spark's ClusteringEvaluator uses squared distances,
so its scores differ.
"""

import math
from collections.abc import Iterator
from functools import cache
from itertools import batched, combinations_with_replacement, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    count,
    expr,
    greatest,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillmark.operators.clustering import kernels, multipoles
from tillmark.operators.clustering.points import (
    FIT_KEY,
    FIT_KEY_SCHEMA,
    squared_distance,
)
from tillmark.operators.clustering.quality import CLUSTER_KEY
from tillmark.operators.clustering.regions import with_region
from tillmark.operators.relational import with_summary
from tillmark.operators.scaling import FEATURES
from tillmark.sources.scratch import materialize

MAX_BLOCK_POINTS = 250_000
CELLS_PER_CHUNK = 256

# Below this threshold, computing pairwise distances directly is faster than a multipole expansion.
MIN_POINTS_TO_SPLIT = 50_000

# Side length of a grid cell, as a fraction of its ring's radius.
CELL_SIDE = 0.25

# Second-order correction: the mean distance between two cells is approximately
# sqrt(squared distance between their means + CELL_BLUR * sum of their variances).
CELL_BLUR = 2 / 3

CELL_SUMS_SCHEMA = f"cell bigint, points bigint, squared double, {', '.join(f'{name} double' for name in FEATURES)}"

_POINT_KEY = ("cluster_id", *FEATURES)
_CELL_KEY = {"target": pa.int32(), "level": pa.int32(), "index": pa.list_(pa.int64())}
_CORNER_TYPE = pa.list_(pa.float64())
_CELL_SCHEMA = pa.schema(
    {
        **_CELL_KEY,
        "low": _CORNER_TYPE,
        "high": _CORNER_TYPE,
        "places": pa.binary(),
        "moments": pa.binary(),
    }
)


def _items_by_cluster(items: pd.DataFrame) -> dict[int, np.ndarray]:
    """Group rows by cluster ID into the matrix layout expected by `kernels.distance_sums`."""
    return {
        key: group[[*FEATURES, "weight", "blur"]].to_numpy(float).T
        for key, group in items.groupby("cluster_id")
    }


def _mean_cell_silhouette(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """Compute one fit's mean silhouette. Points share their cell's score, and singleton clusters score 0."""
    clusters = list(_items_by_cluster(cells).values())
    sizes = np.array([cluster[3].sum() for cluster in clusters])
    result = {
        **dict(zip(FIT_KEY, key)),
        "points": int(sizes.sum()),
        "clusters": len(clusters),
        "silhouette": None,
    }
    if len(clusters) in (1, sizes.sum()):
        return pd.DataFrame([result])
    sums = [np.empty((len(clusters), cluster.shape[1])) for cluster in clusters]
    for i, j in combinations_with_replacement(range(len(clusters)), 2):
        sums[i][j], sums[j][i] = kernels.distance_sums(clusters[i], clusters[j])
    total = 0.0
    for i in np.flatnonzero(sizes > 1):
        intra_dist = sums[i][i] / (sizes[i] - 1)
        nearest_dist = np.delete(sums[i] / sizes[:, None], i, axis=0).min(axis=0)
        total += clusters[i][3] @ (
            (nearest_dist - intra_dist)
            / np.maximum(np.maximum(intra_dist, nearest_dist), np.finfo(float).tiny)
        )
    return pd.DataFrame([{**result, "silhouette": total / sizes.sum()}])


def approx_silhouette(points: DataFrame, geometry: DataFrame) -> DataFrame:
    """Estimate the mean silhouette of each fit from all labelled points and their `cluster_geometry`.

    Each cluster is aggregated into an exponential grid (Har-Peled and Mazumdar, 2004): rings of cells that
    double in size with distance from the centroid, starting from the cluster's spread. Any mean distance to
    the cluster then has a small relative error, regardless of its scale or tails. No point is more than n
    spreads away, so a cluster has at most 512 cells in each of log2(n) rings, and only cells are compared.
    """
    offsets = {name: f"({name} - center.{name})" for name in FEATURES}
    ring_radius = "spread * shiftleft(1L, int(ceil(log2(greatest(1, try_divide(sqrt(squared), spread))))))"
    variance = f"avg(squared) - {' - '.join(f'pow(avg({offset}), 2)' for offset in offsets.values())}"
    cells = (
        with_summary(points.select(*CLUSTER_KEY, *FEATURES), geometry, CLUSTER_KEY)
        .withColumn("squared", expr(squared_distance("center")))
        .withColumn("side", CELL_SIDE * expr(ring_radius))
        .groupBy(
            *CLUSTER_KEY,
            "side",
            *(
                expr(f"floor(try_divide({offset}, side))")
                for offset in offsets.values()
            ),
        )
        .agg(
            # Average the offsets from the centroid so that identical points keep their exact coordinates.
            *(
                expr(f"first(center.{name}) + avg({offset}) AS {name}")
                for name, offset in offsets.items()
            ),
            count("*").alias("weight"),
            expr(f"{CELL_BLUR}D * greatest({variance}, 0) AS blur"),
        )
        .select(*CLUSTER_KEY, *FEATURES, "weight", "blur")
    )
    return _silhouette_of_cells(cells)


def cell_sums(
    labels: np.ndarray, offsets: np.ndarray, spreads: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Aggregate one task's points into the grid cells used by `approx_silhouette`.

    Returns each cell's cluster label, followed by the `CELL_SUMS_SCHEMA` columns. `offsets` are relative to
    each point's cluster centroid, and `spreads` has one entry per label.
    """
    squared_dists = np.square(offsets).sum(axis=0)
    spread = np.where(spreads > 0, spreads, np.inf)[labels]
    rings = np.ceil(np.log2(np.maximum(1, np.sqrt(squared_dists) / spread))).astype(
        np.int64
    )
    codes = rings
    side_lengths = CELL_SIDE * spread * (1 << rings)
    index_bound = math.ceil(1 / CELL_SIDE) + 1
    for offset in offsets:
        codes = (
            codes * (2 * index_bound)
            + index_bound
            + np.floor(offset / side_lengths).astype(np.int64)
        )
    encoded = pa.array(codes * len(spreads) + labels).dictionary_encode()
    (cells, cell_labels), cell_indices = np.divmod(
        encoded.dictionary.to_numpy(), len(spreads)
    ), np.array(encoded.indices, np.intp)
    return (
        cell_labels,
        cells,
        *(
            np.bincount(cell_indices, values)
            for values in (None, squared_dists, *offsets)
        ),
    )


def silhouette_from_cell_sums(
    partial_sums: DataFrame, geometry: DataFrame
) -> DataFrame:
    """Compute the `approx_silhouette` estimate by merging the partial `cell_sums` from all tasks."""
    offsets = {name: f"sum({name}) / sum(points)" for name in FEATURES}
    variance = f"sum(squared) / sum(points) - {' - '.join(f'pow({offset}, 2)' for offset in offsets.values())}"
    return _silhouette_of_cells(
        with_summary(partial_sums, geometry, CLUSTER_KEY)
        .groupBy(*CLUSTER_KEY, "cell")
        .agg(
            *(
                expr(f"first(center.{name}) + {offset} AS {name}")
                for name, offset in offsets.items()
            ),
            F.sum("points").alias("weight"),
            expr(f"{CELL_BLUR}D * greatest({variance}, 0) AS blur"),
        )
    )


def _silhouette_of_cells(cells: DataFrame) -> DataFrame:
    # The data is small but expensive to process, so set the partition count to prevent AQE from coalescing by size.
    repartitioned = cells.repartition(
        2 * cells.sparkSession.sparkContext.defaultParallelism, *FIT_KEY
    )
    return repartitioned.groupBy(*FIT_KEY).applyInPandas(
        _mean_cell_silhouette,
        f"{FIT_KEY_SCHEMA}, points bigint, clusters int, silhouette double",
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in batches
        for i in range(len(batch))
        for row in batch.slice(i, 1).to_pylist()
    )


def _pack_block(places: pa.Table) -> pa.Table:
    """Serialize a region to one row: its bounding box and a matrix with one column per point, sorted by cluster."""
    sorted_points = places.sort_by([(name, "ascending") for name in _POINT_KEY])
    matrix = np.array(
        [sorted_points[name].to_numpy() for name in (*_POINT_KEY, "weight")], float
    )
    bounds = {"low": [matrix[1:-1].min(axis=1)], "high": [matrix[1:-1].max(axis=1)]}
    return pa.table(
        {"tile": places["region"][:1], **bounds, "places": [matrix.tobytes()]}
    )


def _unpack_block(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a block into its cluster IDs and a point matrix whose last row holds the weights."""
    matrix = np.frombuffer(row["places"]).reshape(len(_POINT_KEY) + 1, -1)
    return matrix[0].astype(np.int32), matrix[1:]


def _pack_cell(target: int, cell: multipoles.Cell) -> dict:
    point_bytes, moment_bytes = (
        None if values is None else values.tobytes()
        for values in (cell.places, cell.moments)
    )
    values = (target, cell.level, cell.index, *cell.reach(), point_bytes, moment_bytes)
    return dict(zip(_CELL_SCHEMA.names, values))


def _unpack_cell(row: dict) -> multipoles.Cell:
    weighted_points = row["places"] and np.frombuffer(row["places"]).reshape(
        len(FEATURES) + 1, -1
    )
    moments = row["moments"] and np.frombuffer(row["moments"])
    return multipoles.Cell(
        row["level"], np.array(row["index"]), weighted_points, moments
    )


def _sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum one cell's moments across all blocks that share it, streaming the input rows."""
    total = 0
    for row in _rows(batches):
        total += np.frombuffer(row["moments"])
    yield pa.RecordBatch.from_pylist([row | {"moments": total.tobytes()}], _CELL_SCHEMA)


def _build_cells(blocks: DataFrame, top_level: int, divide: bool) -> DataFrame:
    """Build the cell tree for each `target` cluster, including the bounds of each cell's interaction range."""

    def generate_cell_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cluster_ids, weighted_points in map(_unpack_block, _rows(batches)):
            for target in np.unique(cluster_ids):
                cell_tree = multipoles.build_cell_tree(
                    weighted_points[:, cluster_ids == target], top_level, divide
                )
                for cells in batched(cell_tree, CELLS_PER_CHUNK):
                    yield pa.RecordBatch.from_pylist(
                        [_pack_cell(target, cell) for cell in cells], _CELL_SCHEMA
                    )

    cells = materialize(
        blocks.mapInArrow(generate_cell_batches, from_arrow_schema(_CELL_SCHEMA))
    )
    internal_cells = (
        cells.where("places IS NULL")
        .groupBy(*_CELL_KEY)
        .applyInArrow(_sum_moments, cells.schema)
    )
    return cells.where("places IS NOT NULL").unionByName(internal_cells)


def _tile_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the distances from each point in a tile to each target cluster.

    Input is streamed, so each tile must start with its block, followed by the cells in range of it, sorted by key.
    """
    cached_series = cache(multipoles.distance_series)
    for _, tile_rows in groupby(_rows(batches), itemgetter("tile")):
        cluster_ids, weighted_points = _unpack_block(next(tile_rows))
        for target, target_rows in groupby(tile_rows, itemgetter("target")):
            sums = sum(
                multipoles.distance_sums(weighted_points[:-1], cells, cached_series)
                for _, level_rows in groupby(target_rows, itemgetter("level"))
                for cells in batched(map(_unpack_cell, level_rows), CELLS_PER_CHUNK)
            )
            columns = [
                cluster_ids,
                *weighted_points[:-1],
                np.full(len(sums), target, np.int32),
                sums,
            ]
            yield pa.record_batch(columns, [*_POINT_KEY, "target", "distance"])


def _distance_sums(places: DataFrame, max_block_points: int) -> DataFrame:
    """Compute the total `distance` from each weighted point to all points in each `target` cluster."""
    num_points, extent = places.agg(
        count("*"), F.max(greatest(*map(F.abs, FEATURES)))
    ).first()
    min_partitions = max(
        math.ceil(num_points / max_block_points),
        places.sparkSession.sparkContext.defaultParallelism,
    )
    depth = (min_partitions - 1).bit_length()
    blocks = materialize(
        with_region(places, num_points, depth)
        .repartitionById(1 << depth, col("region"))
        .groupBy("region")
        .applyInArrow(
            _pack_block,
            "tile int, low array<double>, high array<double>, places binary",
        )
    )
    cells = _build_cells(
        blocks,
        top_level=math.frexp(extent or 1)[1] - 1,
        divide=num_points >= MIN_POINTS_TO_SPLIT,
    )
    bounding_boxes = blocks.agg(
        collect_list(struct("tile", "low", "high")).alias("boxes")
    )
    overlaps = " AND ".join(
        f"box.low[{n}] <= high[{n}] AND box.high[{n}] >= low[{n}]"
        for n in range(len(FEATURES))
    )
    schema = f"cluster_id int, {', '.join(f'{name} double' for name in FEATURES)}, target int, distance double"
    return (
        with_summary(cells, bounding_boxes)
        .selectExpr(
            f"explode(filter(boxes, box -> {overlaps}).tile) AS tile",
            *_CELL_KEY,
            "places",
            "moments",
        )
        .unionByName(blocks.select("tile", "places"), allowMissingColumns=True)
        .repartitionById(1 << depth, col("tile"))
        .sortWithinPartitions("tile", *map(asc_nulls_first, _CELL_KEY))
        .mapInArrow(_tile_sums, schema)
    )


def silhouette_by_customer(
    points: DataFrame, max_block_points: int = MAX_BLOCK_POINTS
) -> DataFrame:
    """Compute each point's silhouette against all other points in one fit. `points` should be materialized.

    Identical points are deduplicated into weighted points, then partitioned by region into blocks of up to about
    `max_block_points`, regardless of cluster size. Each task holds one block. It computes distances to nearby points
    directly and sums the rest from cell moments (see `multipoles`), so compute and shuffle volume scale linearly
    with the number of points. The expansion is accurate to at least ten digits for any distance, and to about
    thirteen for a mean over many points.
    """
    weighted_points = materialize(
        points.groupBy(*_POINT_KEY).agg(count("*").alias("weight"))
    )
    sizes = weighted_points.groupBy(col("cluster_id").alias("target")).agg(
        F.sum("weight").alias("size")
    )
    mean_distances = (
        with_summary(
            _distance_sums(weighted_points, max_block_points), sizes, ["target"]
        )
        .groupBy(*_POINT_KEY)
        .agg(
            expr(
                "max(if(target = cluster_id, try_divide(distance, size - 1), NULL)) AS a"
            ),
            expr("min(if(target = cluster_id, NULL, distance / size)) AS b"),
        )
    )
    return points.join(mean_distances, list(_POINT_KEY), "left").selectExpr(
        "customer_id",
        "cluster_id",
        "a AS own_distance",
        "b AS neighbor_distance",
        "if(b IS NULL, NULL, coalesce(try_divide(b - a, greatest(a, b)), 0D)) AS silhouette",
    )
