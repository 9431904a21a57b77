"""Shared utilities for training text models: top-k selection, bounded sampling and an optimizer."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, floor, lit, log, pmod, xxhash64

from tillmark.llm.documents import doc_id, sanitized_text
from tillmark.sources.scratch import materialize


def top_rows(
    df: DataFrame, score_col: str, tie_break_col: str, limit: int
) -> DataFrame:
    """Return the `limit` rows with the highest positive score.

    A plain limit would send that many rows from every partition to one task. To avoid this, rows are first
    counted in narrow score buckets, and only the buckets needed to reach the limit are sorted.
    """
    materialized = materialize(df)
    bucket = floor(32 * log(score_col))
    histogram = dict(
        sorted(materialized.groupBy(bucket).count().collect(), reverse=True)
    )
    cutoff = next(
        (
            bucket_id
            for bucket_id, total in zip(histogram, accumulate(histogram.values()))
            if total >= limit
        ),
        None,
    )
    return (
        (materialized if cutoff is None else materialized.filter(bucket >= cutoff))
        .orderBy(desc(score_col), tie_break_col)
        .limit(limit)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Return `text` and `label` for at most `max_examples` documents, sampled by a seeded hash of their ID.

    `labels` has `doc_id` and an integer `label`. Rows with a null or negative label are ignored, and
    the highest label is used when an ID has several. Only the sampled labels are broadcast.
    """
    candidates = (
        labels.select(doc_id(), col("label").cast("int"))
        .filter("doc_id IS NOT NULL AND label >= 0")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("luck", 1 / (pmod(xxhash64(lit(seed), "doc_id"), lit(1 << 52)) + 1))
    )
    sampled_labels = materialize(
        top_rows(candidates, "luck", "doc_id", max_examples).drop("luck")
    )
    return (
        docs.select(doc_id(), sanitized_text())
        .join(broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimizer (Kingma and Ba). Updates the parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self._state, gradients, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            param -= (
                learning_rate
                * (exp_avg / (1 - 0.9**self._steps))
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self._steps)) + 1e-8)
            )
