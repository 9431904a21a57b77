"""Points cached as packed arrays for the repeated full passes that K-Means makes.

Each pass evaluates any number of models at once and returns a few aggregates per centre.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmark.operators.clustering import kernels
from tillmark.operators.clustering.leaves import (
    POINTS_PER_LEAF,
    Boxes,
    Leaves,
    leaf_order,
    summarize_leaves,
)
from tillmark.operators.clustering.regions import (
    group_by_candidate,
    repartition_by_region,
)
from tillmark.operators.scaling import FEATURES
from tillmark.sources.scratch import materialize

SUM_COLUMNS = ("size", *FEATURES, "inertia")

# Above this number of tasks, partial sums are reduced with a shuffle before being collected to the driver.
MAX_UNREDUCED_TASKS = 64

# Number of points a task packs at a time. Larger blocks give their leaves tighter bounding boxes.
POINTS_PER_BLOCK = 1 << 20
MIN_POINTS_FOR_LEAVES = 8192

# On blocks without leaves, models are evaluated in chunks of about this many distances to fit in the CPU cache.
_DISTANCES_PER_CHUNK = 20_000
_SAMPLE_COLUMNS = ("priority", *(f"picked_{name}" for name in FEATURES))

Batches = Iterator[pa.RecordBatch]


class ClusterStats(NamedTuple):
    """The two outputs of `kernels.cluster_sums` for one model, aggregated over all points."""

    sums: np.ndarray
    farthest: np.ndarray


class SeedingTrials(NamedTuple):
    """One seeding step of a K-Means run: the centres `chosen` so far, `proposals` for the next, and a salt per draw."""

    candidate: str
    chosen: np.ndarray
    proposals: np.ndarray | None
    salts: np.ndarray


def _coalesce_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= POINTS_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _split_into_blocks(
    points: np.ndarray, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (points, hashes, leaf summary) for a block of full leaves, if large enough, then for the unindexed rest."""
    num_indexed = (
        len(hashes) - len(hashes) % POINTS_PER_LEAF
        if len(hashes) >= MIN_POINTS_FOR_LEAVES
        else 0
    )
    if num_indexed:
        order = leaf_order(points[:, :num_indexed])
        sorted_points = points.take(order, axis=1)
        yield sorted_points, hashes[order], summarize_leaves(sorted_points)
    if num_indexed < len(hashes):
        yield points[:, num_indexed:], hashes[num_indexed:], np.empty(0)


def _pack_blocks(batches: Batches) -> Batches:
    for table in _coalesce_batches(batches):
        for candidate, points, hashes in group_by_candidate(table):
            for arrays in _split_into_blocks(points, hashes):
                packed = {
                    name: [values.tobytes()]
                    for name, values in zip(("points", "lots", "leaves"), arrays)
                }
                yield pa.record_batch({"candidate": [candidate], **packed})


def _unpack_blocks(
    batches: Batches,
) -> Iterator[tuple[str, np.ndarray, np.ndarray, Leaves | None]]:
    for batch in batches:
        for block in batch.to_pylist():
            points = np.frombuffer(block["points"]).reshape(len(FEATURES), -1)
            summary = np.frombuffer(block["leaves"]).reshape(
                len(Boxes._fields) - 1, len(FEATURES), -1
            )
            leaves = Leaves(points, *summary) if summary.size else None
            yield block["candidate"], points, np.frombuffer(
                block["lots"], np.uint64
            ), leaves


class PointBlocks:
    """Context manager that caches point blocks. After executor loss, blocks are reloaded from a checkpoint."""

    def __init__(self, points: DataFrame) -> None:
        self.spark = points.sparkSession
        # `lot` is a row hash used in place of random numbers. Identical points differ in it via their other columns.
        hashed_df = points.select(
            "candidate", *FEATURES, xxhash64(*sorted(points.columns)).alias("lot")
        )
        schema = "candidate string, points binary, lots binary, leaves binary"
        self._blocks = materialize(
            repartition_by_region(hashed_df, POINTS_PER_BLOCK).mapInArrow(
                _pack_blocks, schema
            )
        )
        self._tasks = self._blocks.rdd.getNumPartitions()

    def __enter__(self) -> "PointBlocks":
        self._blocks.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.unpersist()

    def candidates(self) -> list[str]:
        return sorted(
            row.candidate
            for row in self._blocks.select("candidate").distinct().collect()
        )

    def cluster_sums(
        self, models: Sequence[tuple[str, np.ndarray]]
    ) -> list[ClusterStats]:
        """Compute cluster statistics for each (candidate, centres) pair."""
        offsets = np.cumsum([0, *(len(centers) for _, centers in models)])
        groups = defaultdict(list)
        for offset, (candidate, centers) in zip(offsets, models):
            groups[candidate, len(centers)].append(
                (offset + np.arange(len(centers)), centers)
            )
        stacks = [
            (candidate, *map(np.array, zip(*members)))
            for (candidate, _), members in groups.items()
        ]

        def process_block(
            candidate: str, points: np.ndarray, _: np.ndarray, leaves: Leaves | None
        ) -> Iterator[tuple]:
            chunk_size = 1 if leaves else _DISTANCES_PER_CHUNK // points.shape[1] + 1
            for _, slots, centers in (
                stack for stack in stacks if stack[0] == candidate
            ):
                for start in range(0, len(centers), chunk_size):
                    chunk = centers[start : start + chunk_size]
                    sums, farthest = (
                        leaves.cluster_sums(*chunk)
                        if leaves
                        else kernels.cluster_sums(points, chunk)
                    )
                    yield slots[start : start + chunk_size], sums, farthest[:, None]

        sums, samples = self._tally(offsets[-1], process_block)
        return [
            ClusterStats(totals, samples[offset])
            for offset, totals in zip(offsets, np.split(sums, offsets[1:-1]))
        ]

    def try_seeds(
        self, steps: Sequence[SeedingTrials]
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each step and proposal, return the resulting inertia and points sampled by resulting squared distance.

        Without proposals, points are sampled uniformly.
        """
        num_draws = len(steps[0].salts)
        slots = np.arange(len(steps) * num_draws * num_draws).reshape(
            -1, num_draws, num_draws
        )

        def process_block(
            candidate: str,
            points: np.ndarray,
            hashes: np.ndarray,
            leaves: Leaves | None,
        ) -> Iterator[tuple]:
            for step_slots, (step_candidate, *args) in zip(slots, steps):
                if step_candidate != candidate:
                    continue
                inertias, draws = (
                    leaves.try_seeds(hashes, *args)
                    if leaves
                    else kernels.try_seeds(points, hashes, *args)
                )
                yield step_slots, inertias[:, None, None], draws

        sums, samples = self._tally(slots.size, process_block)
        return sums[slots[:, :, 0], -1], samples[slots, 1:]

    def _tally(
        self, num_slots: int, process_block: Callable[..., Iterator[tuple]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate all points in one pass. For each block, `process_block` yields slot indices, sums and samples.

        For each slot, the sums are totalled and the sample with the highest priority is kept.
        """
        columns = [*SUM_COLUMNS, *_SAMPLE_COLUMNS]

        def reduce_partition(batches: Batches) -> Batches:
            sums = np.zeros((num_slots, len(SUM_COLUMNS)))
            samples = np.full((num_slots, len(_SAMPLE_COLUMNS)), -1.0)
            for block in _unpack_blocks(batches):
                for slots, block_sums, block_samples in process_block(*block):
                    sums[slots] += block_sums
                    samples[slots] = np.where(
                        block_samples[..., :1] > samples[slots, :1],
                        block_samples,
                        samples[slots],
                    )
            used_slots = np.flatnonzero(samples[:, 0] >= 0)
            yield pa.record_batch(
                [used_slots, *sums[used_slots].T, *samples[used_slots].T],
                ["slot", *columns],
            )

        partial_df = self._blocks.mapInArrow(
            reduce_partition,
            "slot long, " + ", ".join(f"{name} double" for name in columns),
        )
        if self._tasks > MAX_UNREDUCED_TASKS:
            sum_exprs = (F.sum(name).alias(name) for name in SUM_COLUMNS)
            reduced_df = partial_df.groupBy("slot").agg(
                *sum_exprs, F.max(struct(*_SAMPLE_COLUMNS)).alias("pick")
            )
            partial_df = reduced_df.select("slot", *SUM_COLUMNS, "pick.*")
        slot_ids, *values = (
            column.to_numpy() for column in partial_df.toArrow().columns
        )
        partial_sums = values[: len(SUM_COLUMNS)]
        partial_samples = values[len(SUM_COLUMNS) :]
        order = np.lexsort((*partial_samples[::-1], slot_ids))
        best_rows = order[np.diff(slot_ids[order], append=num_slots) > 0]
        samples = np.full((num_slots, len(_SAMPLE_COLUMNS)), np.nan)
        samples[slot_ids[best_rows]] = np.column_stack(partial_samples)[best_rows]
        return (
            np.column_stack(
                [np.bincount(slot_ids, col, num_slots) for col in partial_sums]
            ).astype(float),
            samples,
        )

    def summaries(
        self,
        summarize_block: Callable[[str, np.ndarray], Iterator[Sequence]],
        schema: str,
    ) -> DataFrame:
        """Apply `summarize_block` to each block's candidate and points. It yields columns as arrays or scalars."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def summarize_partition(batches: Batches) -> Batches:
            for candidate, points, *_ in _unpack_blocks(batches):
                for columns in summarize_block(candidate, points):
                    yield pa.record_batch(
                        [*map(np.array, np.broadcast_arrays(*columns))],
                        schema=arrow_schema,
                    )

        return self._blocks.mapInArrow(summarize_partition, schema)

    def label_patterns(
        self, fits: Mapping[tuple[str, int], Mapping[int, np.ndarray]]
    ) -> DataFrame:
        """Count the points assigned each combination of labels across a model's fits, without a join.

        `fits` holds the centres keyed by model and random state. The result has the same schema that
        `stability.label_patterns` produces from stored labels, but a pattern may appear in multiple rows.
        """

        def count_patterns(batches: Batches) -> Batches:
            counts = defaultdict(Counter)
            for candidate, points, *_ in _unpack_blocks(batches):
                for model in (model for model in fits if model[0] == candidate):
                    labels = [
                        kernels.nearest(points, centers)[0].tolist()
                        for centers in fits[model].values()
                    ]
                    counts[model].update(zip(*labels))
            for (candidate, k), patterns in counts.items():
                model_fields = {
                    "candidate": candidate,
                    "k": k,
                    "states": list(fits[candidate, k]),
                }
                rows = [
                    {**model_fields, "clusters": pattern, "customers": size}
                    for pattern, size in patterns.items()
                ]
                yield pa.RecordBatch.from_pylist(rows)

        schema = "candidate string, k long, states array<long>, clusters array<long>, customers long"
        return self._blocks.mapInArrow(count_patterns, schema).selectExpr(
            "candidate",
            "int(k) AS k",
            "zip_with(states, clusters, (s, c) -> struct(int(s) AS random_state, int(c) AS cluster_id)) AS pattern",
            "customers",
        )
