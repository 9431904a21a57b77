"""Versioned Parquet tables with exactly-once batch commits."""

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillmark.sources.filesystem import SharedPath
from tillmark.sources.tables import create_local_dataframe

COMPACT_AFTER = 16


@dataclass(frozen=True)
class StoredTable:
    """A table's schema, partition columns and, for upsert tables, a function that merges rows by key.

    The input to `merge` has an extra `version` column, which increases with each batch. Append-only tables with
    many small batches use `keep_all` as their merge function to enable compaction.
    """

    schema: str
    partition_by: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None


def keep_all(versions: DataFrame) -> DataFrame:
    return versions


class BatchStore:
    """A single-writer store that commits each batch atomically across its tables.

    A batch writes to `<table>/version=<n>` for every table and is then recorded in `_commits`.
    Readers see only committed versions, so an interrupted batch can be retried safely.
    Versions of upsert tables are deltas that must be merged on read. They are stored under `_versions`;
    use `publish` to export a snapshot as plain Parquet.
    """

    def __init__(
        self, spark: SparkSession, location: str, tables: Mapping[str, StoredTable]
    ) -> None:
        self.spark = spark
        self.root = SharedPath(spark, location)
        self._tables = tables
        self._commits = self.root / "_commits"
        commit_files = self._commits.names()
        self.batches = [unquote(name.partition("-")[2]) for name in commit_files]
        self._first_version = (
            json.loads((self._commits / commit_files[-1]).read_text())
            if commit_files
            else {}
        )
        self._replaced: set[str] = set()
        self._own_folders: dict[tuple[str, int], Callable[[], None]] = {}

    @property
    def next_version(self) -> int:
        return len(self.batches)

    def append(self, table: str, rows: DataFrame) -> None:
        """Stage rows to be appended to a non-upsert table on the next commit."""
        spec = self._tables[table]
        typed_df = rows.to(StructType.fromDDL(spec.schema))
        writer = typed_df.write.partitionBy(*spec.partition_by).option(
            "partitionOverwriteMode", "static"
        )
        version_dir = self._folder(table, self.next_version)
        if cleanup := version_dir.create_folder():
            self._own_folders[table, self.next_version] = cleanup
        writer.mode("overwrite").parquet(str(version_dir))
        self._replaced.discard(table)

    def replace(self, table: str, rows: DataFrame) -> None:
        """Stage rows to overwrite the table on the next commit."""
        self.append(table, rows)
        self._replaced.add(table)

    def upsert(self, table: str, rows: DataFrame) -> None:
        """Merge one row per changed key into the table, inserting new keys and updating existing ones.

        Most batches write only their own rows, which are merged on read. Every 16th batch also compacts the
        previous 15, every 256th the previous 255, and so on. After n batches, a row has been rewritten at most
        log16(n) times, and a reader opens at most 15 directories per compaction level.
        """
        start_version = self._first_batch_in(table, self.next_version)
        if versions_to_compact := [
            version
            for version in self._live_versions(table)
            if version >= start_version
        ]:
            updates_df = rows.withColumn("version", lit(self.next_version))
            existing_df = self.read_versions(table, versions_to_compact)
            rows = self._tables[table].merge(
                existing_df.unionByName(updates_df.select(*existing_df.columns))
            )
        self.append(table, rows)

    def commit(self, batch_id: str) -> None:
        """Atomically commit all staged writes under `batch_id`.

        Superseded versions written by this instance are deleted, so re-read tables after a commit.
        """
        first_version = self._first_version | dict.fromkeys(
            self._replaced, self.next_version
        )
        self._commits.publish_text(
            f"{self.next_version:010d}-{quote(batch_id, safe='')}",
            json.dumps(first_version),
        )
        self._first_version, self._replaced = first_version, set()
        self.batches.append(batch_id)
        for table, version in list(self._own_folders):
            if version not in self._live_versions(table):
                self._own_folders.pop((table, version))()

    def publish(self, table: str) -> None:
        """Export a snapshot of an upsert table to `<root>/<table>` as plain Parquet with one row per key."""
        self.read(table).write.mode("overwrite").parquet(str(self.root / table))

    def superseded(self, table: str) -> list[str]:
        """List obsolete version directories left by earlier runs. Their owner is responsible for deleting them."""
        live_dirs = {
            f"version={version}"
            for version in (*self._live_versions(table), self.next_version)
        }
        return [
            str(self._home(table) / name)
            for name in self._home(table).names()
            if name not in live_dirs
        ]

    def read(self, table: str) -> DataFrame:
        """Read the table as of the latest commit."""
        live_versions = self._live_versions(table)
        merge = self._tables[table].merge
        rows = self.read_versions(table, live_versions)
        return (merge(rows) if merge and len(live_versions) > 1 else rows).drop(
            "version"
        )

    def read_versions(self, table: str, versions: Iterable[int]) -> DataFrame:
        """Read the given versions, committed or not, including the `version` column."""
        schema = f"{self._tables[table].schema}, version int"
        version_dirs = [str(self._folder(table, version)) for version in versions]
        if not version_dirs:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", str(self._home(table))
        )
        return reader.parquet(*version_dirs).to(StructType.fromDDL(schema))

    def partitions(self, table: str, version: int) -> list[str]:
        """List a version's values for the first partition column without running a Spark job."""
        return [
            unquote(name.partition("=")[2])
            for name in self._folder(table, version).names()
            if "=" in name
        ]

    def _home(self, table: str) -> SharedPath:
        return (
            self.root / "_versions" / table
            if self._tables[table].merge
            else self.root / table
        )

    def _folder(self, table: str, version: int) -> SharedPath:
        return self._home(table) / f"version={version}"

    def _first_batch_in(self, table: str, version: int) -> int:
        num_batches = 1
        while (
            self._tables[table].merge
            and (version + 1) % (num_batches * COMPACT_AFTER) == 0
        ):
            num_batches *= COMPACT_AFTER
        return version + 1 - num_batches

    def _live_versions(self, table: str) -> list[int]:
        live_versions, version = [], self.next_version - 1
        while version >= self._first_version.get(table, 0):
            live_versions.append(version)
            version = self._first_batch_in(table, version) - 1
        return live_versions[::-1]
