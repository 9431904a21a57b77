"""Shingle sets and their MinHash signatures, computed with one-permutation hashing."""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmark.errors import InputError
from tillmark.functions.hashing import mix64
from tillmark.llm.words import Words, distinct

EMPTY = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for texts whose `shingle_words`-word shingle sets have a Jaccard similarity of at least `min_percent`.

    With 48 bands of 8 bins, the false negative rate is 1 in 7,000 at a similarity of 0.8 and 1 in 4 million at 0.85,
    while 1 in 8,000 pairs at 0.2 shares a bucket. A lower `min_percent` needs fewer bins per band.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 48
    band_bins: int = 8

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_bins) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise InputError(
                "shingles and bands cannot be empty, and the similarity must be from 1 to 100 percent"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

        A text shorter than `shingle_words` yields a single shingle. A text without words yields none.
        """
        words = Words.of(pc.ascii_lower(texts))
        *_, ngrams = words.ngram_hashes(self.shingle_words)
        return [
            distinct(
                ngrams[max(start, min(start + self.shingle_words, stop) - 1) : stop]
            )
            for start, stop in pairwise(words.offsets.tolist())
        ]

    def is_link(
        self, intersection_size: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check the Jaccard threshold using integer arithmetic. `total_size` is the sum of both set sizes."""
        return 100 * intersection_size >= self.min_percent * (
            total_size - intersection_size
        )

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute signatures by partitioning each set's hashes into bins and taking the minimum per bin."""
        num_bins = self.bands * self.band_bins
        hashes = mix64(np.concatenate(shingle_sets))
        row_offsets = np.repeat(
            np.arange(len(shingle_sets)) * num_bins,
            [len(shingles) for shingles in shingle_sets],
        )
        min_hashes = np.full((len(shingle_sets), num_bins), EMPTY, np.uint64)
        np.minimum.at(
            min_hashes.ravel(),
            row_offsets + (hashes % num_bins).astype(np.int64),
            hashes >> 1,
        )
        return _densify(min_hashes)

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return an LSH bucket key per set and band, hashed from the band's index and bin values."""
        banded = self.signatures(shingle_sets).reshape(
            len(shingle_sets), self.bands, self.band_bins
        )
        keys = np.arange(self.bands, dtype=np.uint64)
        for bin_index in range(self.band_bins):
            keys = mix64(keys + banded[:, :, bin_index])
        return keys.view(np.int64)


def _densify(min_hashes: np.ndarray) -> np.ndarray:
    """Fill empty bins using optimal densification (Shrivastava, 2017).

    Each empty bin follows its own pseudorandom probe sequence, which is the same for every text, and copies
    the first non-empty bin it finds.
    """
    num_bins = min_hashes.shape[1]
    dense = min_hashes.copy()
    is_empty = min_hashes == EMPTY
    rows, columns = np.nonzero(is_empty & ~is_empty.all(axis=1, keepdims=True))
    for attempt in count(1):
        if not len(rows):
            return dense
        probes = (
            mix64(np.arange(num_bins, dtype=np.uint64) + attempt * num_bins) % num_bins
        )
        dense[rows, columns] = probed_values = min_hashes[rows, probes[columns]]
        rows = rows[probed_values == EMPTY]
        columns = columns[probed_values == EMPTY]
