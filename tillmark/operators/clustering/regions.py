"""Spatially partition points so that nearby points are processed by the same task.

With random partitioning, each task's points are sparse and its leaf bounding boxes stay wide regardless of data size.
When a task holds all points from a few regions, the boxes shrink as the data grows and fewer cross a cluster boundary.
Regions are derived from a bounded sample. They only affect partitioning: every point is kept exactly once.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillmark.operators.scaling import FEATURES

MIN_POINTS_FOR_REGIONS = 200_000

# Most work is near cluster boundaries, so give each task several scattered regions to balance the load.
REGIONS_PER_TASK = 64
MAX_REGIONS = 8192
SAMPLE_PER_REGION = 32


class RegionSplits(NamedTuple):
    """The split `feature` and threshold `value` for each region. `lot` is the row hash threshold used to break ties."""

    feature: np.ndarray
    value: np.ndarray
    lot: np.ndarray

    def halves(
        self, regions: np.ndarray, points: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        values = points[self.feature[regions], np.arange(len(hashes))]
        thresholds = self.value[regions]
        return 2 * regions + np.where(
            values == thresholds, hashes >= self.lot[regions], values > thresholds
        )


def group_by_candidate(rows: pa.Table) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield each candidate with its points and their row hashes."""
    candidates = rows["candidate"].combine_chunks().dictionary_encode()
    points = np.array([rows[name].to_numpy() for name in FEATURES])
    hashes = rows["lot"].to_numpy()
    for code, candidate in enumerate(candidates.dictionary.to_pylist()):
        mask = candidates.indices.to_numpy() == code
        yield candidate, points.compress(mask, axis=1), hashes[mask]


def _median_split(points: np.ndarray, hashes: np.ndarray) -> tuple:
    feature = np.ptp(points, axis=1).argmax()
    median_index = np.lexsort((hashes, points[feature]))[len(hashes) // 2]
    return feature, points[feature, median_index], hashes[median_index]


def _bisect_sample(points: np.ndarray, hashes: np.ndarray) -> Iterator[RegionSplits]:
    """Yield the median splits, one tree level at a time, that divide a sample into equal-sized regions."""
    hashes, unique_indices = np.unique(hashes, return_index=True)
    points, regions = points[:, unique_indices], np.zeros(len(hashes), np.intp)
    for depth in range((len(hashes) // SAMPLE_PER_REGION).bit_length() - 1):
        members = (np.flatnonzero(regions == region) for region in range(1 << depth))
        splits = RegionSplits(
            *map(
                np.array,
                zip(
                    *(
                        _median_split(points[:, indices], hashes[indices])
                        for indices in members
                    )
                ),
            )
        )
        regions = splits.halves(regions, points, hashes)
        yield splits


def repartition_by_region(df: DataFrame, points_per_task: int) -> DataFrame:
    """Repartition materialized rows (`candidate`, features, `lot`) evenly by region. Small inputs are left unchanged."""
    row_count = df.count()
    if row_count < MIN_POINTS_FOR_REGIONS:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * (row_count // (parallelism * points_per_task) + 1)
    sample_modulus = (
        row_count
        // (SAMPLE_PER_REGION * min(REGIONS_PER_TASK * num_partitions, MAX_REGIONS))
        + 1
    )
    sample = df.filter(pmod("lot", lit(sample_modulus)) == 0).toArrow()
    splits_by_candidate = {
        candidate: list(_bisect_sample(points, hashes))
        for candidate, points, hashes in group_by_candidate(sample)
    }

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for candidate, points, hashes in group_by_candidate(pa.table(batch)):
                regions = np.zeros(len(hashes), np.intp)
                for splits in splits_by_candidate.get(candidate, ()):
                    regions = splits.halves(regions, points, hashes)
                # Offset each round-robin cycle by one so that no partition always gets the outermost region.
                partition_ids = (
                    (regions + regions // num_partitions) % num_partitions
                ).astype(np.int32)
                columns = [
                    pa.repeat(candidate, len(hashes)),
                    *points,
                    hashes,
                    partition_ids,
                ]
                yield pa.record_batch(columns, [*batch.schema.names, "task"])

    assigned_df = df.mapInArrow(
        assign_partitions, df.schema.toNullable().add("task", "integer")
    )
    return assigned_df.repartitionById(num_partitions, col("task")).drop("task")


def with_region(rows: DataFrame, total: int, depth: int) -> DataFrame:
    """Add a `region` column that splits `total` distinct, materialized rows into up to 2 ** depth balanced regions."""

    def extract_points_and_hashes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.array([table[name].to_numpy() for name in FEATURES]),
            table["lot"].to_numpy(),
        )

    hashed_df = rows.withColumn("lot", xxhash64(*rows.columns))
    sample_modulus = total // (4 * SAMPLE_PER_REGION << depth) + 1
    sample = hashed_df.filter(pmod("lot", lit(sample_modulus)) == 0).toArrow()
    splits_by_level = list(
        islice(_bisect_sample(*extract_points_and_hashes(sample)), depth)
    )

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (points, hashes), regions = extract_points_and_hashes(
                pa.table(batch)
            ), np.zeros(len(batch), np.intp)
            for splits in splits_by_level:
                regions = splits.halves(regions, points, hashes)
            yield pa.record_batch(
                [*batch.columns[:-1], regions.astype(np.int32)],
                [*batch.schema.names[:-1], "region"],
            )

    return hashed_df.mapInArrow(
        assign_regions, rows.schema.toNullable().add("region", "integer")
    )
