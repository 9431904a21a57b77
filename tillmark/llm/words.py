"""Tokenize batches of text into flat word arrays and hash their n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmark.functions.hashing import mix64

BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def _get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' bytes and boundary offsets, read directly from the Arrow buffers."""
    binary = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[binary.offset :][
        : len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window starting at each byte offset as a uint64."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


def _hash_spans(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    chunk_counts = np.maximum((lengths + 7) >> 3, 1)
    first_chunks = np.cumsum(chunk_counts) - chunk_counts
    byte_offsets = (
        np.arange(chunk_counts.sum()) - np.repeat(first_chunks, chunk_counts)
    ) << 3
    values = windows[np.repeat(starts, chunk_counts) + byte_offsets]
    values &= BYTE_MASKS[np.minimum(np.repeat(lengths, chunk_counts) - byte_offsets, 8)]
    chunk_hashes = mix64(values + (byte_offsets.view(np.uint64) + 1) * GOLDEN_GAMMA)
    return mix64(np.add.reduceat(chunk_hashes, first_chunks) + lengths.view(np.uint64))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing the hashes of its eight-byte chunks."""
    data, offsets = _get_string_buffers(strings)
    return _hash_spans(_uint64_windows(data), offsets[:-1], np.diff(offsets))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word and offsets as in `Words.offsets`. Much cheaper than building a vocabulary."""
    empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
    data, text_offsets = _get_string_buffers(
        pc.binary_join_element_wise(texts, empty, space)
    )
    # uint8 subtraction wraps around, so one comparison covers the five characters from tab to carriage return.
    bounds = np.flatnonzero(
        np.diff((data != ord(" ")) & (data - ord("\t") > 4), prepend=False)
    )
    starts = bounds[::2].copy()
    lengths = bounds[1::2] - bounds[::2]
    windows = _uint64_windows(data)
    values = (windows[starts] & BYTE_MASKS.take(lengths, mode="clip")) + lengths.view(
        np.uint64
    ) * GOLDEN_GAMMA
    over_8_bytes = np.flatnonzero(lengths > 8)
    values[over_8_bytes] += mix64(
        windows[starts[over_8_bytes] + lengths[over_8_bytes] - 8]
    )
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    values[over_16_bytes] += _hash_spans(
        windows, starts[over_16_bytes] + 8, lengths[over_16_bytes] - 16
    )
    return mix64(values), np.searchsorted(starts, text_offsets)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def dense_ids(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode the values as dense integer IDs."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def run_lengths(sorted_values: np.ndarray) -> np.ndarray:
    """Count the occurrences of each distinct value in a sorted array."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    [boundaries] = is_boundary.nonzero()
    return boundaries[1:] - boundaries[:-1]


def count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, how often its value occurs in the array."""
    order = np.argsort(values)
    runs = run_lengths(values[order])
    counts = np.empty_like(order)
    counts[order] = np.repeat(runs, runs)
    return counts


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens. The words of text `i` are `vocabulary[ids[offsets[i] : offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.int64)
        offsets = tokens.offsets.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        empty = np.flatnonzero(ids == encoded.dictionary.index("").as_py())
        return cls(
            encoded.dictionary,
            np.delete(ids, empty),
            offsets - np.searchsorted(empty, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self.ids)) - np.repeat(self.offsets[:-1], self.counts)

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, word_values, len(self.counts))

    def vocabulary_hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)

    def ngram_hashes(self, order: int) -> Iterator[np.ndarray]:
        """For n from 1 to `order`, yield hashes of the n-grams ending at each word, truncated at the text's start."""
        ngrams = unigrams = self.vocabulary_hashes()[self.ids]
        yield ngrams
        for _ in range(order - 1):
            context = np.roll(mix64(ngrams), 1)
            context[self.offsets[:-1][self.counts > 0]] = 0
            ngrams = context + unigrams
            yield ngrams
