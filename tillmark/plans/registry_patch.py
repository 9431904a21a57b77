"""Merge corrections into the registries with an audit trail. Result tables are never modified."""

from dataclasses import astuple
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tillmark.operators.relational import last_per_key
from tillmark.plans.run import CHECK_SCHEMA, OUTPUT_SCHEMA, JobRun
from tillmark.sources.store import BatchStore, StoredTable
from tillmark.sources.tables import create_local_dataframe

JOB = "registry_patch"

_REGISTRIES = ("question_registry", "statement_registry")


def _make_upsert_table(schema: str, *keys: str) -> StoredTable:
    return StoredTable(
        schema, merge=partial(last_per_key, keys=keys, order=["version"])
    )


_HISTORY_TABLES = {
    "output_verification": _make_upsert_table(OUTPUT_SCHEMA, "file_path"),
    "acceptance_matrix": _make_upsert_table(CHECK_SCHEMA, "check_id"),
}


def patch_history_store(spark: SparkSession, output_dir: str) -> BatchStore:
    """Return the store for the change log and the latest verification and acceptance rows across runs."""
    return BatchStore(spark, f"{output_dir}/history", _HISTORY_TABLES)
