"""Validate CSV files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, max_by, when

from tillmark.operators.deliveries import file_failure_conditions, first_failure
from tillmark.sources.deliveries import parse_files
from tillmark.sources.store import StoredTable, keep_all
from tillmark.streaming.job import StreamJob


def _merge_path_states(states: DataFrame) -> DataFrame:
    return states.groupBy("file_path").agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("refused").alias("refused"),
        F.max("accepted_file_id").alias("accepted_file_id"),
        max_by("accepted_sha256", "accepted_file_id").alias("accepted_sha256"),
        F.max("last_file_id").alias("last_file_id"),
    )


class IntakeStream(StreamJob):
    """Track the latest valid file for each path, and quarantine rejected deliveries with the failure reason."""

    source = "export_files"
    tables = {
        "paths": StoredTable(
            "file_path string, deliveries bigint, refused bigint, accepted_file_id bigint, accepted_sha256 string,"
            " last_file_id bigint",
            merge=_merge_path_states,
        ),
        "quarantine": StoredTable(
            "file_id bigint, file_path string, sha256 string, reason string",
            merge=keep_all,
        ),
    }
    output_mode = "append"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        reason = first_failure(file_failure_conditions()).alias("reason")
        return parse_files(stream_df).select("file_id", "file_path", "sha256", reason)

    def write_batch(self, batch_df: DataFrame) -> None:
        states = batch_df.selectExpr(
            "file_path",
            "1 AS deliveries",
            "int(reason != 'PASS') AS refused",
            "if(reason = 'PASS', file_id, NULL) AS accepted_file_id",
            "if(reason = 'PASS', sha256, NULL) AS accepted_sha256",
            "file_id AS last_file_id",
        )
        self.store.upsert("paths", _merge_path_states(states))
        self.store.upsert("quarantine", batch_df.filter("reason != 'PASS'"))

    def result(self) -> DataFrame:
        status = (
            when(isnull("accepted_file_id"), "REFUSED")
            .when(expr("accepted_file_id = last_file_id"), "CURRENT")
            .otherwise("STALE")
        )
        return (
            self.store.read("paths").withColumn("status", status).drop("last_file_id")
        )
