"""Join helpers that avoid shuffling text where possible and salt hot keys to prevent skew."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillmark.sources.scratch import materialize

MAX_BROADCAST_VALUES = 200_000
SALTS_PER_PARTITION = 4
BUCKETS_PER_PARTITION = 16


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize_lookup(
    lookup: DataFrame, values_per_row: Column | None = None
) -> DataFrame:
    """Materialize a lookup table of fixed-width values for joining to texts.

    The values are counted, and the table is broadcast only if it is small. Otherwise both sides are shuffled as usual.
    For rows that contain an array, `values_per_row` gives its length.
    """
    materialized = materialize(lookup)
    num_values = (
        materialized.count()
        if values_per_row is None
        else materialized.agg(F.sum(values_per_row)).first()[0] or 0
    )
    return (
        broadcast(materialized) if num_values <= MAX_BROADCAST_VALUES else materialized
    )


def prefilter_by_keys(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Prefilter `df` for a shuffle join with the materialized `lookup`, keeping at least the rows that match on `key`.

    Only key hashes pass through the driver. If there are too many to broadcast, `df` is returned unfiltered.
    """
    if lookup.count() > MAX_BROADCAST_VALUES:
        return df
    hashes = broadcast(lookup.select(xxhash64(key).alias("wanted_hash")))
    return df.join(hashes, xxhash64(key) == col("wanted_hash"), "left_semi")


def _rows_per_salt(df: DataFrame, total_rows: int) -> int:
    return total_rows // (SALTS_PER_PARTITION * shuffle_partitions(df)) + 1


def _salt_count(counts: DataFrame, key: str) -> Column | None:
    """Return an expression mapping each key's hash to its salt count, or None if no key needs salting."""
    total_rows, max_key_rows = counts.agg(F.sum("uses"), F.max("uses")).first()
    rows_per_salt = _rows_per_salt(counts, total_rows or 0)
    return (
        _salt_count_for_size(counts, key, rows_per_salt)
        if (max_key_rows or 0) > rows_per_salt
        else None
    )


def _salt_count_for_size(counts: DataFrame, key: str, rows_per_salt: int) -> Column:
    # Round salt counts up to powers of two to keep the number of CASE branches small, however many keys are hot.
    hashes_by_salt_count = defaultdict(list)
    for key_hash, num_rows in sorted(
        counts.filter(col("uses") > rows_per_salt)
        .select(xxhash64(key), "uses")
        .collect()
    ):
        hashes_by_salt_count[
            1 << ((num_rows - 1) // rows_per_salt).bit_length()
        ].append(f"{key_hash}L")
    cases = (
        f"WHEN xxhash64(`{key}`) IN ({', '.join(hashes)}) THEN {salt_count}"
        for salt_count, hashes in hashes_by_salt_count.items()
    )
    return (
        expr(f"CASE {' '.join(cases)} ELSE 1 END") if hashes_by_salt_count else lit(1)
    )


def compute_salt_count(df: DataFrame, key: str) -> Column:
    """Compute how many salts each key in the materialized `df` needs so that no key dominates a partition.

    Rows are counted by hash bucket first. Keys are counted only in buckets large enough to contain a hot key.
    """
    bucket = pmod(xxhash64(key), lit(BUCKETS_PER_PARTITION * shuffle_partitions(df)))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    rows_per_salt = _rows_per_salt(df, sum(bucket_sizes.values()))
    candidates = df.filter(
        bucket.isin(
            [
                bucket_id
                for bucket_id, size in bucket_sizes.items()
                if size > rows_per_salt
            ]
        )
    )
    return _salt_count_for_size(
        candidates.groupBy(key).agg(count("*").alias("uses")), key, rows_per_salt
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner join `df` to a materialized `lookup` that has one row per key, with that key's `df` row count in `uses`.

    Keys whose row count exceeds a fraction of the average partition size are salted by the `spread_by` column.
    Only those keys' hashes are collected, and there are at most `SALTS_PER_PARTITION` of them per partition.
    If the lookup is too large to materialize, pass its keys and `uses` as materialized `counts` to compute it only once.
    """
    salt_count = _salt_count(lookup if counts is None else counts, key)
    if salt_count is None:
        return df.join(lookup, key).drop("uses")
    salted = df.withColumn("salt", pmod(xxhash64(spread_by), salt_count))
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0).cast("bigint"), salt_count - 1))
    )
    return salted.join(replicated_lookup, [key, "salt"]).drop("salt", "uses")


def find_duplicate_key_rows(df: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Return rows of the materialized `df` whose numeric `key` is duplicated, using a hash join to avoid a sort."""
    duplicate_keys = materialize(
        df.groupBy(key).agg(count("*").alias("uses")).filter("uses > 1")
    )
    return salted_join(
        df, duplicate_keys.hint("shuffle_hash"), key, spread_by, counts=duplicate_keys
    )
