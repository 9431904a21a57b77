"""Fault injection helpers for testing job recovery."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tillmark.sources.store import BatchStore


@contextmanager
def stopped_at_commit(number: int, after_it: bool = False) -> Iterator[None]:
    """Inject a failure just before commit `number` (1-based), or just after it if `after_it` is set."""
    original_commit = BatchStore.commit
    call_counter = count(1)

    def failing_commit(self: BatchStore, batch: str) -> None:
        should_fail = next(call_counter) == number
        if after_it or not should_fail:
            original_commit(self, batch)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchStore, "commit", failing_commit)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped by the test"
        ):
            yield


def simulate_executor_loss(spark) -> None:
    """Drop the executor's shuffle outputs and cached RDD blocks. Checkpoints and written tables are unaffected."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
