"""Rule-based quality filtering with adaptive thresholds per language and source.

Typical word length varies by language, and typical symbol frequency varies by source. Each signal therefore
gets a quantile sketch per cohort (language and source), and a document fails if a signal lies far outside its
cohort's interquartile range (IQR). These thresholds drop nothing from a cohort without outliers.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from tillmark.llm.batches import Columns, as_bytes, apply_text_kernel
from tillmark.llm.documents import doc_id, sanitized_text
from tillmark.llm.joins import salted_join
from tillmark.llm.sketches import build_sketches, merge_sketches, sketch_quantiles
from tillmark.llm.words import Words, dense_ids, count_occurrences
from tillmark.operators.relational import explode_labelled_rows
from tillmark.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)


class Signal(NamedTuple):
    """A ratio of two count columns. `min_spread` is a floor on the IQR, needed because most texts have no symbols."""

    part: str
    whole: str
    min_spread: float
    may_be_too_low: bool = False

    def value(self) -> Column:
        return try_divide(self.part, self.whole)


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.5, may_be_too_low=True),
    "symbols": Signal("n_symbols", "n_words", 0.03),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.12),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.12),
}


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by word trigrams that repeat within each text. Trigrams are compared exactly."""
    trigram_ends = np.flatnonzero(words.positions >= 2)
    vocab_size = len(words.vocabulary)
    bigram_ids = dense_ids(
        (words.owners[trigram_ends] * vocab_size + words.ids[trigram_ends - 2])
        * vocab_size
        + words.ids[trigram_ends - 1]
    )
    repeated_ends = trigram_ends[
        count_occurrences(bigram_ids * vocab_size + words.ids[trigram_ends]) > 1
    ]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[repeated_ends] = is_repeated[repeated_ends - 1] = is_repeated[
        repeated_ends - 2
    ] = True
    return words.sum_by_text(is_repeated)


def _compute_counts(texts: pa.Array) -> Columns:
    words = Words.of(texts)
    encoded_texts = as_bytes(texts)
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in encoded_texts
    ]
    return (
        words.counts,
        words.sum_by_text(pc.utf8_length(words.vocabulary).to_numpy()[words.ids]),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded_texts],
        [len(lines) - len(set(lines)) for lines in lines_by_text],
        _count_repeated_words(words),
        [len(lines) for lines in lines_by_text],
    )


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `cohort` (language and source, both nullable) and text statistics for each row.

    The statistics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_lines` (non-blank lines),
    `n_dup_lines` (duplicates of an earlier line) and `n_repeat_words`. All are 0 for a null or empty text.
    """
    counts = apply_text_kernel(
        _compute_counts,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
        sanitized_text(),
    )
    cohort = struct(
        *(col(name).cast("string").alias(name) for name in ("lang", "source"))
    )
    return docs.select(doc_id(), cohort.alias("cohort"), counts.alias("counts")).select(
        "doc_id", "cohort", "counts.*"
    )


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch per `cohort` and `signal` from all documents with at least one word."""
    values = explode_labelled_rows(
        "signal", {name: {"value": signal.value()} for name, signal in SIGNALS.items()}
    )
    return build_sketches(
        metrics.select("cohort", values), ["cohort", "signal"], "value"
    )


def adaptive_limits(
    sketches: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 100
) -> DataFrame:
    """Compute `low` and `high` thresholds per `cohort` and `signal`, `iqr_multiplier` IQRs beyond the quartiles.

    A cohort smaller than `min_documents` falls back to its language's merged sketch, then to the corpus-wide sketch.
    """
    sketches = materialize(sketches.withColumn("language", struct("cohort.lang")))

    def compute_quartiles(name: str, *keys: str) -> DataFrame:
        quantiles = sketch_quantiles(
            merge_sketches(sketches, keys), keys, {"q1": 0.25, "q3": 0.75}
        )
        return quantiles.select(*keys, struct("weight", "q1", "q3").alias(name))

    quartiles = (
        when(col("own.weight") >= min_documents, col("own"))
        .when(col("of_language.weight") >= min_documents, col("of_language"))
        .otherwise(col("of_corpus"))
    )
    min_spread = coalesce(
        *(
            when(col("signal") == name, signal.min_spread)
            for name, signal in SIGNALS.items()
        )
    )
    margin = iqr_multiplier * greatest(quartiles["q3"] - quartiles["q1"], min_spread)
    is_two_sided = col("signal").isin(
        [name for name, signal in SIGNALS.items() if signal.may_be_too_low]
    )
    return (
        compute_quartiles("own", "cohort", "language", "signal")
        .join(
            compute_quartiles("of_language", "language", "signal"),
            ["language", "signal"],
        )
        .join(compute_quartiles("of_corpus", "signal"), "signal")
        .select(
            "cohort",
            "signal",
            when(is_two_sided, quartiles["q1"] - margin).otherwise(0.0).alias("low"),
            (quartiles["q3"] + margin).alias("high"),
        )
    )


def apply_quality_rules(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 100
) -> DataFrame:
    """Return the `measure_documents` counts for each row, plus `base_failed`, `kept` and `failed_signals`.

    A document fails the base rules if it has fewer than 50 words (including null and empty texts) or if over half
    of its words are repeated. It is kept if it passes the base rules and is within all `adaptive_limits` (inclusive).
    A null language or source forms a regular cohort. Duplicate rows are each counted and get the same result.
    """
    metrics = materialize(measure_documents(docs))
    limit_entries = collect_list(struct("signal", struct("low", "high")))
    limits = (
        adaptive_limits(sketch_signals(metrics), iqr_multiplier, min_documents)
        .groupBy("cohort")
        .agg(map_from_entries(limit_entries).alias("limits"))
    )
    cohorts = (
        metrics.groupBy("cohort")
        .agg(count("*").alias("uses"))
        .join(limits, "cohort", "left")
    )
    violations = [
        when(
            ~signal.value().between(
                col("limits")[name]["low"], col("limits")[name]["high"]
            ),
            name,
        )
        for name, signal in SIGNALS.items()
    ]
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return (
        salted_join(metrics, materialize(cohorts), "cohort", spread_by="doc_id")
        .withColumns(
            {
                "base_failed": base_failed,
                "failed_signals": array_compact(array(*violations)),
            }
        )
        .withColumn("kept", ~col("base_failed") & (size("failed_signals") == 0))
        .select(
            "doc_id",
            *COUNT_COLUMNS[:-1],
            "base_failed",
            "kept",
            "failed_signals",
            COUNT_COLUMNS[-1],
        )
    )
