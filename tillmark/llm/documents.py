"""Document keys, and helpers for joining and filtering documents by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tillmark.llm.joins import materialize_lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return `text` as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def doc_key() -> Column:
    """Build a non-null key that sorts by ID and distinguishes different texts with the same ID."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        doc_id(),
        xxhash64(col("text").cast("string")).alias("text_hash"),
    ).alias("key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(doc_key(), sanitized_text())


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select `key` and nest all input columns in a `row` struct to avoid name collisions with intermediate columns."""
    return docs.select(doc_key(), struct("*").alias("row"))


def with_text_bytes(docs: DataFrame, keyed_df: DataFrame) -> DataFrame:
    """Join `keyed_df` to its documents, adding the `row` struct and a binary `text` column.

    The full row is included even when only the text is needed. This keeps the shuffle identical to other
    shuffles of `select_keyed_rows`, so Spark can reuse the exchange.
    """
    return (
        select_keyed_rows(docs)
        .join(keyed_df, "key")
        .withColumn("text", col("row.text").cast("binary"))
    )


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the rows whose key is not in `exclusions`."""
    return (
        select_keyed_rows(docs)
        .join(
            materialize_lookup(exclusions.select("key").distinct()), "key", "left_anti"
        )
        .select("row.*")
    )
