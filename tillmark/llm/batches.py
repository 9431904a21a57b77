"""Apply vectorised kernels to text in size-bounded slices, independent of Spark's Arrow batch size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20
ROW_BYTES = 64

Columns = Sequence[np.ndarray | pa.Array | Sequence]


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of `texts` of at most `max_bytes` each. An oversized text gets its own slice."""
    offsets = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    offsets, (offsets[start - 1] if start else 0) + max_bytes, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def apply_text_kernel(
    kernel: Callable[[pa.Array], Columns], ddl: str, text: Column
) -> Column:
    """Apply `kernel` to slices of a non-null text column, returning one struct with schema `ddl` per row."""
    schema = arrow_schema(ddl)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                record_batch(kernel(texts[span]), schema).to_struct_array()
                for span in slice_by_bytes(texts)
            ]
        )

    return arrow_udf(process_batch, ddl)(text)


def map_slices(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `kernel` to each partition's iterator of slices. `df` must have a non-null `text` column."""
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in kernel(
            batch[span]
            for batch in batches
            for span in slice_by_bytes(batch["text"], max_bytes)
        ):
            yield record_batch(columns, schema)

    return df.mapInArrow(process_partition, ddl)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the numeric `key` so that no group is split across batches."""

    def concat_batches(chunks: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        return (
            pa.Table.from_batches(chunks).combine_chunks().to_batches()
            if any(map(len, chunks))
            else []
        )

    buffer = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if buffer and buffer[-1][key][0].as_py() == keys[-1]:
            buffer.append(batch)
            continue
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        yield from concat_batches([*buffer, batch[:last_group_start]])
        buffer = [batch[last_group_start:]]
    yield from concat_batches(buffer)


def map_groups(
    df: DataFrame, key: str, kernel: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply `kernel` to rows grouped by a numeric `key`. Each call receives many small, complete groups."""
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, key):
            yield record_batch(kernel(batch), schema)

    return (
        df.repartition(key).sortWithinPartitions(key).mapInArrow(process_partition, ddl)
    )
