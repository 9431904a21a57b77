"""Document quality classifier: a two-layer network over pooled word vectors, calibrated by temperature scaling.

Word vectors are learned from all documents. The network is trained on a bounded sample of labelled documents.
Scoring reads only the text and requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from tillmark.llm.batches import matrix_to_list_array, apply_text_kernel
from tillmark.llm.documents import doc_id, sanitized_text
from tillmark.llm.learning import Adam, labelled_sample, sigmoid
from tillmark.llm.word_vectors import WordVectors, learn_word_vectors

CALIBRATION_FOLDS = 5
EPOCHS = 20
MIN_STEPS = 250
BATCH_SIZE = 256
LEARNING_RATE = 0.005
# L2 penalty, divided by the number of examples so that it weakens as the training set grows.
WEIGHT_PENALTY = 2.0


@dataclass(frozen=True)
class Network:
    """Feed-forward network with standardised inputs, one ReLU hidden layer and a single output logit."""

    center: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.center) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward(features)[2]

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        ]

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, l2_penalty: float
    ) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy plus `l2_penalty` times half the sum of squared weights."""
        inputs, hidden, logits = self._forward(features)
        grad_output = (sigmoid(logits) - labels) / len(labels)
        grad_hidden = np.outer(grad_output, self.output_weights) * (hidden > 0)
        return [
            inputs.T @ grad_hidden + l2_penalty * self.hidden_weights,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_output + l2_penalty * self.output_weights,
            grad_output.sum(keepdims=True),
        ]


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int
) -> Network:
    """Train on seeded mini-batches. With no training examples, every logit is 0."""
    rng, (num_examples, dim) = np.random.default_rng(seed), features.shape
    if not num_examples:
        return Network(
            np.zeros(dim),
            np.ones(dim),
            np.zeros((dim, 1)),
            np.zeros(1),
            np.zeros(1),
            np.zeros(1),
        )
    network = Network(
        center=features.mean(axis=0),
        scale=features.std(axis=0) + 1e-3,
        hidden_weights=rng.normal(scale=dim**-0.5, size=(dim, hidden_units)),
        hidden_bias=np.zeros(hidden_units),
        # Alternate signs to assign half the units to each class. Otherwise all may fit the majority class.
        output_weights=np.resize([1.0, -1.0], hidden_units) / hidden_units,
        output_bias=np.zeros(1),
    )
    optimiser = Adam(network.parameters)
    num_steps = max(EPOCHS * num_examples // BATCH_SIZE, MIN_STEPS)
    for step in range(num_steps):
        batch_idx = rng.integers(num_examples, size=BATCH_SIZE)
        gradients = network.gradients(
            features[batch_idx], labels[batch_idx], WEIGHT_PENALTY / num_examples
        )
        optimiser.step(gradients, LEARNING_RATE * (1 - step / num_steps))
    return network


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises cross-entropy. A weak prior keeps it near 1 when there are few labels."""

    def loss(temperature: float) -> float:
        return (
            np.logaddexp(0, np.where(labels, -logits, logits) / temperature).sum()
            + 2 * np.log(temperature) ** 2
        )

    return float(min(np.geomspace(1 / 16, 16, 321), key=loss))


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.network.logits(self.vectors.pool(texts)) / self.temperature)

    def score(self) -> Column:
        """Return the predicted probability that the row's `text` is high quality."""
        return apply_text_kernel(
            lambda texts: [self.probabilities(texts)], "score double", sanitized_text()
        )["score"]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    hidden_units: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Train on at most `max_examples` rows of `labels` (`doc_id`, and `label` 0 for low or 1 for high quality).

    One fifth of the labelled texts is held out to calibrate the temperature. Duplicate texts count
    once and land in the same split. Null labels are ignored; with no labels, every score is 0.5.
    """
    vectors = learn_word_vectors(docs, seed=seed)
    pooled = apply_text_kernel(
        lambda texts: [matrix_to_list_array(vectors.pool(texts))],
        "values array<float>",
        col("text"),
    )
    examples = (
        labelled_sample(docs, labels, max_examples, seed)
        .select(
            xxhash64("text").alias("text_hash"),
            "label",
            pooled["values"].alias("features"),
        )
        .dropDuplicates(["text_hash", "label"])
        .orderBy("text_hash", "label")
        .limit(max_examples)
        .toArrow()
    )
    features = (
        pc.list_flatten(examples["features"])
        .to_numpy()
        .reshape(-1, vectors.pooled_width)
    )
    targets = examples["label"].to_numpy() > 0
    is_holdout = examples["text_hash"].to_numpy() % CALIBRATION_FOLDS == 0
    network = fit_network(
        features[~is_holdout], targets[~is_holdout], hidden_units, seed
    )
    return QualityModel(
        vectors,
        network,
        fit_temperature(network.logits(features[is_holdout]), targets[is_holdout]),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score` for every row, including duplicates.

    Identical texts get identical scores. Null, empty and blank texts are all scored as a text without words.
    """
    return docs.select(doc_id(), model.score().alias("score"))
