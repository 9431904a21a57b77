"""Word vectors trained with random indexing in two passes over the corpus.

Each word has a fixed, sparse, random index vector. Its embedding is the sum of the index vectors of its
neighbours across all occurrences. Partial sums can be merged across tasks, and the collected result is
bounded by the vocabulary size times the number of dimensions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.batches import Columns, map_slices
from tillmark.llm.documents import sanitized_text
from tillmark.llm.learning import top_rows
from tillmark.llm.words import Words

# An out-of-vocabulary word is represented by its shape: its case and its trailing punctuation character, if any.
ENDINGS = tuple("!\"#$%&'()*+,-./0123456789:;<=>?@[\\]^_`{|}~")
CASES = 4
SHAPES = CASES * (len(ENDINGS) + 1)
INDEX_SIGNS = (1, -1, 1, -1)


def _word_shapes(vocabulary: pa.Array) -> np.ndarray:
    case_checks = (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper)
    case = np.select(
        [check(vocabulary).to_numpy(zero_copy_only=False) for check in case_checks],
        [1, 2, 3],
    )
    suffix = pc.index_in(
        pc.utf8_slice_codeunits(vocabulary, -1), pa.array(ENDINGS)
    ).fill_null(len(ENDINGS))
    return suffix.to_numpy() * CASES + case


def _vector_indices(words: Words, known_hashes: np.ndarray) -> np.ndarray:
    """Return each word's row in the embedding table, which lists known words followed by word shapes."""
    indices = (
        pc.index_in(pa.array(words.vocabulary_hashes()), pa.array(known_hashes))
        .fill_null(-1)
        .to_numpy()
    )
    return np.where(
        indices >= 0, indices, len(known_hashes) + _word_shapes(words.vocabulary)
    )[words.ids]


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one row per hash in `known`, then one per word shape. Rows have norm 1, or 0 if unseen."""

    known: np.ndarray
    vectors: np.ndarray

    @property
    def pooled_width(self) -> int:
        return 3 * self.vectors.shape[1]

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's word vectors into their mean, standard deviation and RMS of successive differences.

        Texts with no words get a zero vector.
        """
        words = Words.of(texts)
        indices = _vector_indices(words, self.known)
        pooled = np.zeros((len(texts), self.pooled_width), np.float32)
        for text_index, (start, stop) in enumerate(pairwise(words.offsets)):
            if stop > start:
                pooled[text_index] = self._pool_one(indices[start:stop])
        return pooled

    def _pool_one(self, indices: np.ndarray, chunk_size: int = 4096) -> np.ndarray:
        total, sum_squares, sum_squared_diffs = np.zeros((3, self.vectors.shape[1]))
        for start in range(0, len(indices), chunk_size):
            window = self.vectors[indices[start : start + chunk_size + 1]]
            chunk = window[:chunk_size]
            diffs = window[1:] - window[:-1]
            total += chunk.sum(axis=0)
            sum_squares += np.einsum("ij,ij->j", chunk, chunk)
            sum_squared_diffs += np.einsum("ij,ij->j", diffs, diffs)
        mean = total / len(indices)
        std = np.sqrt(np.maximum(sum_squares / len(indices) - mean**2, 0))
        return np.concatenate(
            [mean, std, np.sqrt(sum_squared_diffs / max(len(indices) - 1, 1))]
        )


def frequent_words(docs: DataFrame, size: int) -> np.ndarray:
    """Return the hashes of the `size` most frequent words in the corpus. Ties go to the smaller hash."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = Words.of(batch["text"])
            frequencies = np.bincount(words.ids, minlength=len(words.vocabulary))
            yield words.vocabulary_hashes().view(np.int64)[
                frequencies > 0
            ], frequencies[frequencies > 0]

    counts_df = map_slices(
        docs.select(sanitized_text()), count_words, "word bigint, uses bigint"
    )
    top_words_df = top_rows(
        counts_df.groupBy("word").agg(F.sum("uses").alias("uses")), "uses", "word", size
    )
    return np.sort(top_words_df.toArrow()["word"].to_numpy().view(np.uint64))


def learn_word_vectors(
    docs: DataFrame, vocabulary_size: int = 16_384, dimensions: int = 64, seed: int = 0
) -> WordVectors:
    """Train word vectors by summing the index vectors of each word's left and right neighbours over all documents."""
    known_hashes = frequent_words(docs, vocabulary_size)
    num_rows = len(known_hashes) + SHAPES
    # Non-zero positions of each index vector. A word has separate positions as a left and as a right neighbour.
    positions = np.random.default_rng(seed).integers(
        dimensions, size=(len(INDEX_SIGNS), 2, num_rows), dtype=np.int16
    )
    names = [f"d{dim}" for dim in range(dimensions)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros((num_rows, dimensions), np.int64)
        for batch in batches:
            words = Words.of(batch["text"])
            indices = _vector_indices(words, known_hashes)
            bigram_ends = np.flatnonzero(words.positions)
            left = indices[bigram_ends - 1]
            right = indices[bigram_ends]
            for sign, (left_positions, right_positions) in zip(INDEX_SIGNS, positions):
                np.add.at(sums.ravel(), right * dimensions + left_positions[left], sign)
                np.add.at(
                    sums.ravel(), left * dimensions + right_positions[right], sign
                )
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield nonzero_rows, *sums[nonzero_rows].T

    partial_df = map_slices(
        docs.select(sanitized_text()),
        sum_contexts,
        ", ".join(f"{name} bigint" for name in ["row", *names]),
    )
    totals = (
        partial_df.groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in names))
        .toArrow()
    )
    contexts = np.zeros((num_rows, dimensions))
    contexts[totals["row"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in names]
    )
    norms = np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)
    return WordVectors(known_hashes, (contexts / norms).astype(np.float32))
