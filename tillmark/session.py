"""SparkSession defaults and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults. The library also works with any other session."""
    builder = SparkSession.builder.appName("tillmark").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return True if Spark is running in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


class ActionPool(ThreadPoolExecutor):
    """Thread pool that runs independent actions concurrently so small jobs do not leave the cluster idle.

    Submitted work inherits the caller's job group and tags, and is cancelled with them.
    """

    def __init__(self, spark: SparkSession, max_workers: int = 8) -> None:
        super().__init__(max_workers)
        self._spark = spark

    def submit(self, action: Callable, /, *args, **kwargs) -> Future:
        return super().submit(
            inheritable_thread_target(self._spark)(action), *args, **kwargs
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions concurrently and return their results in input order."""
    with ActionPool(spark) as pool:
        return list(pool.map(lambda action: action(), actions))
