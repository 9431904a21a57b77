"""Row hashes and order-independent table fingerprints."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, count, expr, lit


def row_hash(
    columns: Sequence[str], seed: int = 0, casts: Mapping[str, str] | None = None
) -> Column:
    """Return a 64-bit hash of the columns, first casting those in `casts` to the given types.

    `xxhash64` skips nulls, so each value is preceded by its null flag. Otherwise swapping a value
    with a null in an adjacent column would produce the same hash.
    """
    values = (
        f"cast(`{name}` AS {casts[name]})" if name in (casts or {}) else f"`{name}`"
        for name in columns
    )
    return expr(
        f"xxhash64({seed}, "
        + ", ".join(f"isnull({value}), {value}" for value in values)
        + ")"
    )


def sum_row_hashes(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for the exact sum of the row hashes.

    The sum is independent of row order and file layout, and is additive across partitions. Duplicate
    rows do not cancel out as they would under XOR.
    """
    return coalesce(F.sum(row_hash(columns).cast("decimal(28,0)")), lit(0))


def fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate to a checksum string that changes whenever the multiset of rows does, barring hash collisions."""
    return concat_ws(":", count("*"), sum_row_hashes(columns))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
