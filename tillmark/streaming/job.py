"""Base class for streaming jobs. Spark checkpoints offsets and state; a `BatchStore` manages the output."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from tillmark.errors import InputError
from tillmark.session import is_local
from tillmark.sources.store import BatchStore, StoredTable
from tillmark.streaming.feeds import replayed_table

_START_LOCK = threading.Lock()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires the 'update' output mode.

    Unlike `dropDuplicates`, this uses partial aggregation to combine duplicates before the shuffle, so
    frequent rows do not cause skew. It relies on `current_timestamp` being fixed for each micro-batch.
    """
    grouped = stream_df.withColumn("batch_time", current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg(expr("min(batch_time) = max(batch_time) AS is_first"))
        .filter("is_first")
        .drop("is_first")
    )


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the defaults that a query captures at startup. User settings take precedence.

    Late data is never dropped, so state is unbounded and is kept on disk in RocksDB rather than on the heap.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class StreamJob(ABC):
    """Stream the `source` table into the output `tables`. Restarting at the same location resumes the job."""

    source: str
    tables: Mapping[str, StoredTable]
    output_mode = "update"
    # A stateful micro-batch must be computed only once. Stateless ones can safely be recomputed.
    stateful = True

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.store = BatchStore(spark, location, self.tables)

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame) -> None:
        """Write one micro-batch of the transformed stream to every table in the store."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the latest committed batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or with `availableNow` if none is given."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(self.store.root / "_progress"))
            .foreachBatch(self._commit_batch)
        )
        with _apply_state_store_defaults(self.spark):
            return (
                writer.trigger(processingTime=trigger_interval)
                if trigger_interval
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def backfill(self, data_dir: str) -> DataFrame:
        """Replay the full source table in `data_dir` through `catch_up`. Requires a new output location."""
        if self.store.batches:
            raise InputError(
                f"{self.store.root} already holds batches; a backfill needs a new location"
            )
        with replayed_table(self.spark, data_dir, self.source) as stream_df:
            return self.catch_up(stream_df)

    def _commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == self.store.next_version - 1:
            # Already committed before a restart. The batch must still run so that its rows reach the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        if batch_id != self.store.next_version:
            raise InputError(
                f"the progress saved in {self.store.root} does not belong to its tables"
            )
        if self.stateful and len(self.tables) > 1:
            batch_df.persist()
        try:
            self.write_batch(batch_df)
        finally:
            batch_df.unpersist()
        self.store.commit(str(batch_id))
