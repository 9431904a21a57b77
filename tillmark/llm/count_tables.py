"""Join many key sets to their aggregated counts when shuffling one row per key would be too expensive.

Keys are uniformly distributed hashes, and the count table is range-partitioned by key. Each sender splits its sorted
keys into cells, one per partition, and packs each cell into a single row. Each partition aggregates the cells it
receives and responds to each cell with the totals for its keys. Hot keys do not cause skew, because a key reaches
its partition only once per sender.

With very many partitions, cells would be nearly empty, so each sender targets at most `fan_out` partitions.
Beyond that, cells go through a tree aggregation: intermediate mergers combine the cells of many senders and then
act as senders themselves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

KEY_RANGE = 1 << 56
MAX_FAN_OUT = 16_384
CELLS_SCHEMA = "part bigint, sender bigint, first_key bigint, asks boolean, gaps binary, counts binary"
RESPONSES_SCHEMA = "sender bigint, first_key bigint, totals binary"


def pack(values: np.ndarray) -> bytes:
    """Split integers into byte planes and compress each as a separate zstd block with its own statistics."""
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    stream = zstandard.ZstdCompressor(1).compressobj(planes.size)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(blocks) + stream.flush()


def unpack(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
        .ravel()
    )


def totals_by_cell(answers: pa.Table) -> Iterator[np.ndarray]:
    """Unpack one sender's responses into per-cell totals, in ascending key order."""
    return map(unpack, answers.sort_by("first_key")["totals"].to_pylist())


def _sum_cells(cells: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the sorted unique keys, their summed counts, and each cell's indices into those arrays."""
    cell_keys = [np.cumsum(unpack(deltas)) for deltas in cells["gaps"].to_pylist()]
    keys, indices = np.unique(np.concatenate(cell_keys), return_inverse=True)
    sums = np.bincount(
        indices,
        np.concatenate([unpack(counts) for counts in cells["counts"].to_pylist()]),
    )
    return (
        keys,
        sums,
        np.split(indices, np.cumsum([len(cell) for cell in cell_keys])[:-1]),
    )


def _build_responses(
    cells: pa.Table, totals: np.ndarray, key_indices: list[np.ndarray]
) -> pa.Table:
    packed = pa.array((pack(totals[indices]) for indices in key_indices), pa.binary())
    return (
        cells.select(["sender", "first_key"])
        .append_column("totals", packed)
        .filter(cells["asks"])
    )


def _count_and_join(cells: pa.Table) -> pa.Table:
    return _build_responses(cells, *_sum_cells(cells)[1:])


def _propagate_totals(cells: pa.Table, answers: pa.Table) -> pa.Table:
    _, sums, key_indices = _sum_cells(cells)
    return _build_responses(
        cells,
        np.concatenate(list(totals_by_cell(answers))) if len(answers) else sums,
        key_indices,
    )


@dataclass(frozen=True)
class CountTable:
    """A range-partitioned count table with `width` keys per partition and `levels` intermediate merge stages."""

    width: int
    fan_out: int
    levels: int

    @classmethod
    def with_partitions(cls, num_partitions: int) -> "CountTable":
        depth = max(math.ceil(math.log(num_partitions, MAX_FAN_OUT)), 1)
        return cls(
            -(-KEY_RANGE // num_partitions),
            math.ceil(num_partitions ** (1 / depth)),
            depth - 1,
        )

    def cells(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, asks: bool
    ) -> pa.RecordBatch:
        """Pack ascending keys and their counts into `CELLS_SCHEMA` rows. Set `asks` to request their totals."""
        partition_ids = keys // (self.width * self.fan_out**self.levels)
        starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
        spans = [slice(start, stop) for start, stop in pairwise([*starts, len(keys)])]
        return pa.record_batch(
            {
                "part": partition_ids[starts],
                "sender": np.full(len(spans), sender),
                "first_key": keys[starts],
                "asks": np.full(len(spans), asks),
                "gaps": pa.array(
                    (pack(np.diff(keys[span], prepend=0)) for span in spans),
                    pa.binary(),
                ),
                "counts": pa.array((pack(counts[span]) for span in spans), pa.binary()),
            }
        )

    def join(self, cells: DataFrame) -> DataFrame:
        """Return a `RESPONSES_SCHEMA` row for each cell with `asks` set, holding its keys' totals across all cells."""
        if not self.levels:
            return cells.groupBy("part").applyInArrow(_count_and_join, RESPONSES_SCHEMA)
        next_level = CountTable(self.width, self.fan_out, self.levels - 1)
        mergers_per_partition = self.fan_out**self.levels

        def merge_cells(group: pa.Table) -> pa.Table:
            keys, sums, _ = _sum_cells(group)
            return pa.table(
                next_level.cells(
                    group["merger"][0].as_py(),
                    keys,
                    sums,
                    pc.any(group["asks"]).as_py(),
                )
            )

        merger_id = col("part") * mergers_per_partition + pmod(
            xxhash64("sender"), lit(mergers_per_partition)
        )
        by_merger = cells.withColumn("merger", merger_id).groupBy("merger")
        responses_df = next_level.join(
            by_merger.applyInArrow(merge_cells, CELLS_SCHEMA)
        )
        return by_merger.cogroup(responses_df.groupBy("sender")).applyInArrow(
            _propagate_totals, RESPONSES_SCHEMA
        )
