"""Toxicity severity scoring with cumulative-link ordinal regression on sparse word features.

P(grade > k) = sigmoid(w . x - threshold[k]), with one weight vector shared across the ordered thresholds.
Features are binary indicators for words and word prefixes, so the model also covers unseen inflections.
Weights are non-negative, so padding a text with harmless words cannot lower its score.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, log, when, xxhash64

from tillmark.llm.batches import Columns, map_slices, apply_text_kernel
from tillmark.llm.documents import doc_id, sanitized_text
from tillmark.llm.learning import Adam, labelled_sample, sigmoid
from tillmark.llm.words import Words, distinct, hash_strings

PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
STEM_LENGTHS = (4, 6)
# Minimum likelihood-ratio statistic for selecting a feature (one-sided p = 0.005).
MIN_EVIDENCE = 6.63
# Also require a minimum odds ratio: with enough labels, even common words pass the likelihood-ratio test.
MIN_ODDS_RATIO = 3
TRAINING_STEPS = 600
LEARNING_RATE = 0.3
# L1 regularisation strength, relative to the loss summed (not averaged) over examples.
L1_PENALTY = 0.5
MIN_THRESHOLD_GAP = 1e-3
# Below 0.5 because keeping a toxic text is more costly than dropping a non-toxic one.
TOXICITY_THRESHOLD = 0.3
SEVERITY_SCHEMA = "severity double, grade int, toxic_probability double"


def _hash_features(words: Words) -> np.ndarray:
    """Hash each lowercased, punctuation-trimmed word and its stems, returning one column per vocabulary entry."""
    tokens = pc.utf8_trim(pc.utf8_lower(words.vocabulary), PUNCTUATION)
    stem_hashes = (
        hash_strings(pc.utf8_slice_codeunits(tokens, 0, length)) + length
        for length in STEM_LENGTHS
    )
    return np.stack([hash_strings(tokens), *stem_hashes]).view(np.int64)


@dataclass(frozen=True)
class Presence:
    """A sparse binary text-by-feature matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(
        cls, words: Words, vocab_hashes: np.ndarray, features: np.ndarray
    ) -> "Presence":
        """Build the matrix of which `features` occur in each text, given the vocabulary's feature hashes."""
        index = (
            pc.index_in(pa.array(vocab_hashes.ravel()), pa.array(features))
            .fill_null(-1)
            .to_numpy()
        )
        index = index.reshape(vocab_hashes.shape)
        width = max(len(features), 1)
        matched_positions = np.flatnonzero((index >= 0).any(axis=0)[words.ids])
        columns = index[:, words.ids[matched_positions]]
        flat_indices = distinct(
            (words.owners[matched_positions] * width + columns)[columns >= 0]
        )
        return cls(
            flat_indices // width,
            flat_indices % width,
            (len(words.counts), len(features)),
        )

    @classmethod
    def in_texts(cls, texts: pa.Array, features: np.ndarray) -> "Presence":
        words = Words.of(texts)
        return cls.of(words, _hash_features(words), features)

    def row_sums(self, column_weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, column_weights[self.columns], self.shape[0])

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, row_weights[self.rows], self.shape[1])

    def as_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.searchsorted(self.rows, np.arange(self.shape[0] + 1)), self.columns
        )


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade > k), with one row per text and one column per threshold."""
        return sigmoid(
            Presence.in_texts(texts, self.features).row_sums(self.weights)[:, None]
            - self.thresholds
        )

    def assess(self) -> Column:
        """Score the `text` column, returning a struct of the expected grade, the median grade and P(grade > 0)."""

        def score_batch(texts: pa.Array) -> Columns:
            probabilities = self.exceedance(texts)
            return (
                probabilities.sum(axis=1),
                (probabilities >= 0.5).sum(axis=1),
                probabilities[:, 0],
            )

        return apply_text_kernel(score_batch, SEVERITY_SCHEMA, sanitized_text())


def fit_cumulative_link(
    presence: Presence, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit sparse non-negative weights and ascending thresholds by L1-penalised maximum likelihood."""
    weights = np.zeros(presence.shape[1])
    if not grades.any():
        return weights, np.array([np.inf])
    max_grade = int(grades.max())
    grade_cdf = np.cumsum(np.bincount(grades) + 0.5) / (
        len(grades) + 0.5 * (max_grade + 1)
    )
    thresholds = np.log(grade_cdf[:-1] / (1 - grade_cdf[:-1]))
    gaps = MIN_THRESHOLD_GAP * np.arange(max_grade)
    optimiser = Adam([weights, thresholds])
    for step in range(TRAINING_STEPS):
        scores = presence.row_sums(weights)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        # -log P(grade) = softplus(lower - score) + softplus(score - upper) - log(1 - exp(lower - upper))
        lower_term = sigmoid(cutpoints[grades] - scores)
        upper_term = sigmoid(scores - cutpoints[grades + 1])
        gap_term = (1 / np.expm1(np.diff(cutpoints)))[grades]
        lower_sums = np.bincount(grades, lower_term + gap_term)[1:]
        upper_sums = np.bincount(grades, upper_term + gap_term)[:-1]
        gradients = [
            presence.column_sums(upper_term - lower_term) + L1_PENALTY,
            lower_sums - upper_sums,
        ]
        optimiser.step(gradients, LEARNING_RATE * (1 - step / TRAINING_STEPS))
        np.maximum(weights, 0, out=weights)
        thresholds[:] = np.maximum.accumulate(thresholds - gaps) + gaps
    return weights, thresholds


def grade_flags(presence: Presence, flagged: np.ndarray, levels: int) -> np.ndarray:
    """Convert binary labels to grades, binning flagged texts into 1 to `levels` by toxicity score quantile."""
    if not flagged.any():
        return flagged.astype(np.int64)
    scores = presence.row_sums(
        fit_cumulative_link(presence, flagged.astype(np.int64))[0]
    )
    bin_edges = distinct(np.quantile(scores[flagged], np.arange(1, levels) / levels))
    return np.where(flagged, 1 + np.searchsorted(bin_edges, scores), 0)


def select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most significantly overrepresented in texts above grade 0, by a likelihood-ratio test."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = Words.of(batch["text"])
            flagged = batch["label"].to_numpy() > 0
            vocab_hashes = _hash_features(words)
            features = distinct(vocab_hashes.ravel())
            presence = Presence.of(words, vocab_hashes, features)
            yield features, presence.column_sums(flagged), presence.column_sums(
                ~flagged
            )

    toxic_rate = examples.agg(
        (count_if(col("label") > 0) + 0.5) / (count("*") + 1)
    ).first()[0]
    counts = (
        map_slices(
            examples, count_features, "feature bigint, flagged bigint, clean bigint"
        )
        .groupBy("feature")
        .agg(F.sum("flagged").alias("flagged"), F.sum("clean").alias("clean"))
    )
    flagged, clean = col("flagged"), col("clean")

    def g_test_term(observed: Column, prior: float) -> Column:
        return when(
            observed > 0, 2 * observed * log(observed / ((flagged + clean) * prior))
        ).otherwise(0.0)

    top_features = (
        counts.filter(flagged * (1 - toxic_rate) >= MIN_ODDS_RATIO * clean * toxic_rate)
        .select(
            "feature",
            (
                g_test_term(flagged, toxic_rate) + g_test_term(clean, 1 - toxic_rate)
            ).alias("evidence"),
        )
        .filter(col("evidence") >= MIN_EVIDENCE)
        .orderBy(desc("evidence"), "feature")
        .limit(max_features)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    flag_levels: int | None = None,
    max_examples: int = 100_000,
    max_features: int = 4096,
    seed: int = 0,
) -> ToxicityModel:
    """Train on up to `max_examples` rows of `labels` (`doc_id` and an ordinal `label`, where 0 is non-toxic).

    For binary labels, pass `flag_levels` to split the flagged texts into that many grades. These derived
    grades measure the amount of abusive language, not a human judgement of its severity.
    Null labels are ignored. If no label is above 0, the model classifies every text as non-toxic.
    """
    sample = labelled_sample(docs, labels, max_examples, seed)
    features = select_features(sample, max_features)
    feature_indices = apply_text_kernel(
        lambda texts: [Presence.in_texts(texts, features).as_lists()],
        "at array<int>",
        col("text"),
    )
    examples = (
        sample.select(
            xxhash64("text").alias("text_hash"),
            "label",
            feature_indices["at"].alias("columns"),
        )
        .dropDuplicates(["text_hash", "label"])
        .orderBy("text_hash", "label")
        .limit(max_examples)
        .toArrow()
    )
    index_lists = examples["columns"].combine_chunks()
    grades = examples["label"].to_numpy()
    rows = index_lists.value_parent_indices().to_numpy()
    columns = index_lists.flatten().to_numpy()
    presence = Presence(rows, columns, (len(index_lists), len(features)))
    if flag_levels:
        grades = grade_flags(presence, grades > 0, flag_levels)
    weights, thresholds = fit_cumulative_link(presence, grades)
    return ToxicityModel(features[weights > 0], weights[weights > 0], thresholds)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, reject_from: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, expected `severity`, median `grade`, `toxic_probability` and `toxic` for each row.

    Duplicate rows are preserved. Null and empty texts have no features, so they get the lowest severity.
    A row is toxic if its probability is at least `reject_from`.
    """
    scored = docs.select(doc_id(), model.assess().alias("result")).select(
        "doc_id", "result.*"
    )
    return scored.withColumn("toxic", col("toxic_probability") >= reject_from)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, reject_from: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter out the rows that `score_toxicity` marks as toxic, without a shuffle. Other rows are unchanged."""
    return docs.filter(model.assess()["toxic_probability"] < reject_from)
