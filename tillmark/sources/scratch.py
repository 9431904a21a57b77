"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tillmark.errors import InputError
from tillmark.session import is_local
from tillmark.sources.filesystem import SharedPath

_SETUP_LOCK = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    A checkpoint directory must be configured except in local mode, which falls back to the session's temporary
    directory. Spark deletes that directory on shutdown.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        scratch_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not scratch_dir:
            if not is_local(spark):
                raise InputError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            scratch_dir = f"{SparkFiles.getRootDirectory()}/tillmark"
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame as a reliable checkpoint that survives executor loss."""
    get_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_on_all_cores(frame: DataFrame) -> DataFrame:
    """Materialize with at least one partition per core, for rows costlier to process than their size suggests."""
    checkpointed_df = materialize(frame)
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        checkpointed_df
        if checkpointed_df.rdd.getNumPartitions() >= num_cores
        else materialize(checkpointed_df.repartition(num_cores))
    )


def temporary_folder(
    spark: SparkSession, prefix: str
) -> AbstractContextManager[SharedPath]:
    """Return a context manager that creates a scratch subdirectory and deletes it on exit."""
    return SharedPath(spark, get_scratch_dir(spark)).temporary_child(prefix)


@contextmanager
def stashed(frame: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize a large DataFrame as temporary Parquet so that each read can prune columns and partitions."""
    with temporary_folder(frame.sparkSession, "stash") as temp_dir:
        frame.write.partitionBy(*partition_by).mode("append").parquet(str(temp_dir))
        yield frame.sparkSession.read.schema(frame.schema).parquet(str(temp_dir))
