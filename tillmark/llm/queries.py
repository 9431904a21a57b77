"""Queries that run each corpus operator on the full tables in a data directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic)
and `benchmark` (item_id, text), all in Parquet.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tillmark.llm.decontamination import contamination_report, find_contamination
from tillmark.llm.documents import sanitized_text
from tillmark.llm.language_model import score_with_backoff
from tillmark.llm.line_chunks import dedup_lines
from tillmark.llm.minhash import MinHash
from tillmark.llm.mixing import assign_cyclic_weights, measure_sizes, plan_mix
from tillmark.llm.near_duplicates import group_near_duplicates
from tillmark.llm.passages import PassageMatcher
from tillmark.llm.quality_model import score_quality, train_quality_model
from tillmark.llm.quality_rules import apply_quality_rules
from tillmark.llm.secret_scan import BASE_RULES, find_secrets, spans_by_document
from tillmark.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

FOLDS = 5
GOOD_QUALITY_THRESHOLD = 0.3
SEVERITY_LEVELS = 3
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are reserved for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def _training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the binary labels in `data_dir`, with one non-toxic and three toxic grades."""
    labels = _training_labels(spark, data_dir, "toxic")
    return train_toxicity_model(
        read_corpus_table(spark, data_dir), labels, flag_levels=SEVERITY_LEVELS
    )


def standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights 1, 2, 3 and a word budget equal to the corpus size."""
    sizes = measure_sizes(docs)
    return plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated probability of good quality and whether it is in the holdout set."""
    docs = read_corpus_table(spark, data_dir)
    model = train_quality_model(docs, _training_labels(spark, data_dir, "quality"))
    predicted = (col("score") >= GOOD_QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 3) and whether it is toxic."""
    return score_toxicity(
        read_corpus_table(spark, data_dir), toxicity_model(spark, data_dir)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate line chunks and long passages, and report the number of characters removed per document."""
    text_length = length(sanitized_text()).cast("bigint")
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", text_length.alias("before")
    )
    removed_chars = col("before") - text_length
    deduped = dedup_lines(docs, passages=PassageMatcher())
    return deduped.select(
        "doc_id",
        "text",
        removed_chars.alias("removed_chars"),
        (removed_chars > 0).alias("changed"),
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and perplexity under a leave-one-document-out trigram model."""
    return score_with_backoff(read_corpus_table(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, within an edit distance of 10% of the item's length."""
    docs = read_corpus_table(spark, data_dir)
    return contamination_report(
        docs, find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality filter result, using the thresholds for its language and source."""
    return apply_quality_rules(read_corpus_table(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose word bigram sets have a Jaccard similarity of at least 0.8."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir), MinHash(shingle_words=2)
    ).drop("key")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`, with counts and a digest of the base rule matches."""
    docs = read_corpus_table(spark, data_dir)
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return spans_by_document(docs, find_secrets(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count (including repeats) and target shards in the standard mix."""
    plan = standard_mix(read_corpus_table(spark, data_dir))
    return plan.withColumn("shards", col("pieces.shard")).drop("pieces", "key")
