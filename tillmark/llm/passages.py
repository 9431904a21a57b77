"""Detect long passages duplicated from an earlier document, regardless of line boundaries.

This applies content-defined chunking to words instead of lines. A rolling hash over word hashes selects the minimum
of each window as an anchor (winnowing; Schleimer, Wilkerson and Aiken, 2003), so a long passage has the same
anchor wherever it occurs. Anchor occurrences selected by identical windows are matched only to the first such
occurrence. Where the windows differ, such as at the edge of a quote, those first occurrences are matched window by
window, so every window is matched to an earlier occurrence if one exists. The earlier document's words are then
joined to the later document and compared byte for byte.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from tillmark.functions.hashing import mix64
from tillmark.llm.batches import (
    Columns,
    as_bytes,
    map_groups,
    map_slices,
    slice_by_bytes,
)
from tillmark.llm.documents import KEY_TYPE, select_keyed_texts, with_text_bytes
from tillmark.llm.joins import compute_salt_count, salted_join, prefilter_by_keys
from tillmark.llm.words import GOLDEN_GAMMA, dense_ids, hash_words, run_lengths
from tillmark.sources.scratch import materialize

# Earlier documents are read in fixed-size word blocks, so each block is extracted once however often it is requested.
BLOCK_WORDS = 64
LOCATION_SCHEMA = f"key {KEY_TYPE}, position int"
MATCH = f"{LOCATION_SCHEMA}, first struct<key: {KEY_TYPE}, position: int>"
# Window matching is split into multiple groups for anchors with at least this many distinct contexts.
MAX_GROUP_CONTEXTS = 256
# Texts are hashed in slices small enough for their arrays to fit in the CPU cache.
HASH_SLICE_BYTES = 256 << 10
MATCH_RUN = re.compile(b"\x01+")

# (alignment id, word offset in the later text, words from the earlier text)
Excerpt = tuple[int, int, bytes]


class HashedWords(NamedTuple):
    """Hashes over the concatenated words of a batch of texts, where text `i` starts at `offsets[i]`.

    For each start position, `anchors` holds the candidate anchor hash and `lowest` the minimum such hash in the window,
    or 0 if the window crosses a text boundary. `sums` holds the prefix sums used by `_rolling_hash`.
    """

    offsets: np.ndarray
    sums: np.ndarray
    anchors: np.ndarray
    lowest: np.ndarray


@lru_cache(maxsize=8)
def _power_table(exponent: int, bits: int) -> np.ndarray:
    return np.cumprod(
        np.full(1 << bits, pow(GOLDEN_GAMMA, exponent, 1 << 64), np.uint64)
    )


def _powers(exponent: int, count: int) -> np.ndarray:
    return _power_table(exponent, count.bit_length())[:count]


def _rolling_hash(
    prefix_sums: np.ndarray, width: int, starts: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Compute polynomial hashes of `width`-word windows from the prefix sums of the weighted word hashes."""
    window_sums = prefix_sums[width:][starts] - prefix_sums[:-width][starts]
    return mix64(window_sums * _powers(-1, len(prefix_sums))[:-width][starts])


def _merge_adjacent_blocks(
    excerpts: Iterable[Excerpt],
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield the start offset and words of each run of adjacent blocks with the same alignment."""
    blocks_by_alignment = defaultdict(dict)
    for alignment, offset, content in excerpts:
        blocks_by_alignment[alignment][offset] = content
    for blocks in blocks_by_alignment.values():
        for start in (
            offset for offset in blocks if offset - BLOCK_WORDS not in blocks
        ):
            words = []
            while content := blocks.get(start + len(words)):
                words += content.split()
            yield start, words


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum over each sliding window of `width` values."""
    covered = 1
    while step := min(covered, width - covered):
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class PassageMatcher:
    """Match passages of at least `min_words` words, ignoring whitespace differences.

    Anchors are `anchor_words` long. A shorter length yields fewer anchors, but they recur more often outside a passage.
    """

    min_words: int = 51
    anchor_words: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must be from 1 to min_words")

    def hashed(self, texts: pa.Array | HashedWords) -> HashedWords:
        """Precompute hashes. Pass the result as `texts` to the other methods to avoid rehashing."""
        if isinstance(texts, HashedWords):
            return texts
        word_hashes, offsets = hash_words(texts)
        prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(word_hashes * _powers(1, len(word_hashes)), out=prefix_sums[1:])
        anchor_hashes = _rolling_hash(prefix_sums, self.anchor_words)
        window_mins = _sliding_extreme(
            np.minimum, anchor_hashes, self.min_words - self.anchor_words + 1
        ).copy()
        invalid_starts = offsets[1:, None] - np.arange(1, self.min_words)
        window_mins[
            invalid_starts[(invalid_starts >= 0) & (invalid_starts < len(window_mins))]
        ] = 0
        return HashedWords(offsets, prefix_sums, anchor_hashes, window_mins)

    def anchors(
        self, texts: pa.Array | HashedWords
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, starting word position and fingerprint of each anchor."""
        offsets, _, hashes, window_mins = self.hashed(texts)
        if not len(window_mins):
            return tuple(np.empty((3, 0), np.int64))
        width = self.min_words - self.anchor_words + 1
        selected = np.flatnonzero(
            hashes
            == _sliding_extreme(np.maximum, np.pad(window_mins, width - 1), width)
        )
        rows = np.searchsorted(offsets, selected, "right") - 1
        positions = selected - offsets[rows]
        fingerprints = hashes[selected].view(np.int64)
        # In repetitive text every position can tie for the minimum. Keeping one per anchor length is enough.
        keep_mask = np.diff(
            [rows, positions // self.anchor_words, fingerprints], prepend=-1
        ).any(axis=0)
        return rows[keep_mask], positions[keep_mask], fingerprints[keep_mask]

    def windows(
        self, texts: pa.Array | HashedWords, rows: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the anchor index, start and hash of each `min_words`-word window that selects a given anchor."""
        if not len(rows):
            return tuple(np.empty((3, 0), np.int64))
        offsets, sums, hashes, window_mins = self.hashed(texts)
        lookback = self.min_words - self.anchor_words
        starts = offsets[rows] + positions
        # An anchor also represents any ties that follow it within one anchor length.
        nearby_mins = sliding_window_view(
            np.pad(window_mins, (lookback, self.min_words)), self.min_words
        )[starts]
        anchors, shifts = np.divmod(
            np.flatnonzero(nearby_mins == hashes[starts, None]), self.min_words
        )
        shifts -= lookback
        return (
            anchors,
            positions[anchors] + shifts,
            _rolling_hash(sums, self.min_words, starts[anchors] + shifts).view(
                np.int64
            ),
        )

    def contexts(
        self, texts: pa.Array | HashedWords, rows: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return a context hash per anchor, combining all its `windows` and its offset within each."""
        anchors, starts, hashes = self.windows(texts, rows, positions)
        context_hashes = np.zeros(len(rows), np.uint64)
        np.add.at(
            context_hashes,
            anchors,
            mix64((hashes + starts - positions[anchors]).view(np.uint64)),
        )
        return context_hashes.view(np.int64)

    def repeated_words(
        self, words: list[bytes], excerpts: Iterable[Excerpt]
    ) -> bytearray:
        """Return a mask with 1 for each word in a run of at least `min_words` that matches one alignment's excerpts."""
        mask = bytearray(len(words))
        for offset, excerpt_words in _merge_adjacent_blocks(excerpts):
            start = max(offset, 0)
            stop = max(offset + len(excerpt_words), 0)
            if 0 in mask[start:stop]:
                for run in MATCH_RUN.finditer(
                    bytes(map(eq, words[start:stop], excerpt_words[start - offset :]))
                ):
                    if len(run[0]) >= self.min_words:
                        mask[start + run.start() : start + run.end()] = run[0]
        return mask


def _group_into_lists(
    parent_indices: np.ndarray, num_lists: int, columns: Iterable[np.ndarray]
) -> list[pa.Array]:
    """Group each column's values into `num_lists` lists by `parent_indices`, which must be sorted ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1))
    return [pa.ListArray.from_arrays(offsets, values) for values in columns]


def _extract_anchors(docs: DataFrame, matcher: PassageMatcher) -> DataFrame:
    """Return each anchor's `key`, `position`, `fingerprint` and `context`, exploded from one materialized row per text."""

    def extract_chunk(texts: pa.Array, chunk: slice) -> Columns:
        hashed = matcher.hashed(texts[chunk])
        rows, positions, fingerprints = matcher.anchors(hashed)
        return (
            rows + chunk.start,
            positions,
            fingerprints,
            matcher.contexts(hashed, rows, positions),
        )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rows, *columns = np.hstack(
                [
                    extract_chunk(batch["text"], chunk)
                    for chunk in slice_by_bytes(batch["text"], HASH_SLICE_BYTES)
                ]
            )
            yield batch["key"], *_group_into_lists(rows, len(batch), columns)

    schema = f"key {KEY_TYPE}, positions array<int>, fingerprints array<bigint>, contexts array<bigint>"
    return (
        materialize(map_slices(select_keyed_texts(docs), extract_batches, schema))
        .select("*", posexplode("fingerprints").alias("number", "fingerprint"))
        .selectExpr(
            "key",
            "positions[number] AS position",
            "fingerprint",
            "contexts[number] AS context",
        )
    )


def _sort_by_location(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the batch sorted by `key` and `position`, along with a batch-local document id for each row."""
    is_null_id, doc_id, text_hash = batch["key"].flatten()
    keys = np.array(
        [
            text_hash,
            doc_id.fill_null(np.iinfo(np.int64).min),
            is_null_id.cast(pa.int64()),
        ]
    )
    order = np.lexsort((batch["position"].to_numpy(), *keys))
    return batch.take(order), np.cumsum(np.diff(keys[:, order], prepend=0).any(axis=0))


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the first occurrence of its value."""
    ids = dense_ids(values)
    first_indices = np.full(len(values), len(values))
    np.minimum.at(first_indices, ids, np.arange(len(values)))
    return first_indices[ids]


def _build_locations(keys: pa.Array, positions: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays([keys, pa.array(positions)], ["key", "position"])


def _match_by_context(anchors: DataFrame) -> DataFrame:
    """Match materialized anchors that may occur in another document to the `first` location with the same windows.

    Occurrences of an anchor share one `group`; very frequent anchors are salted across several. If `first` is in the
    anchor's own document, its windows still need matching. `crowded` flags anchors that need multiple groups for this.
    """
    max_contexts = MAX_GROUP_CONTEXTS

    def match_anchors(batch: pa.RecordBatch) -> Columns:
        sizes = run_lengths(batch["group"].to_numpy())
        batch, doc_ids = _sort_by_location(
            batch.filter(np.repeat(sizes > 1, sizes) | np.array(batch["divided"]))
        )
        groups, is_salted, positions = (
            np.array(batch[name]) for name in ("group", "divided", "position")
        )
        group_idx = _first_occurrence_indices(groups)
        first_idx = _first_occurrence_indices(groups ^ batch["context"].to_numpy())
        in_first_doc = doc_ids[first_idx] == doc_ids
        needs_window_match = np.isin(
            group_idx, group_idx[in_first_doc & (doc_ids[group_idx] != doc_ids)]
        )
        num_splits = (
            np.bincount(group_idx[in_first_doc], minlength=len(group_idx))[group_idx]
            // max_contexts
            + 1
        )
        groups = groups + batch["key"].field("text_hash").to_numpy() % num_splits
        is_split = is_salted | (num_splits > 1)
        selected = np.flatnonzero(~in_first_doc | needs_window_match | is_salted)
        first = _build_locations(
            batch["key"].take(first_idx[selected]), positions[first_idx[selected]]
        )
        return (
            batch["key"].take(selected),
            positions[selected],
            first,
            groups[selected],
            is_split[selected],
        )

    num_salts = compute_salt_count(anchors, "fingerprint")
    group = xxhash64("fingerprint", pmod(xxhash64("key"), num_salts))
    salted = anchors.select(
        "key",
        "position",
        "context",
        group.alias("group"),
        (num_salts > 1).alias("divided"),
    )
    return map_groups(
        salted, "group", match_anchors, f"{MATCH}, group bigint, crowded boolean"
    )


def _attach_windows(
    docs: DataFrame, anchors: DataFrame, matcher: PassageMatcher
) -> DataFrame:
    """Return each anchor with the `starts` and `fingerprints` of the windows that select it."""

    def compute_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rows = np.repeat(np.arange(len(batch)), batch["anchors"].value_lengths())
            positions, *passthrough = batch["anchors"].flatten().flatten()
            anchor_idx, *columns = matcher.windows(
                batch["text"], rows, positions.to_numpy()
            )
            yield batch["key"].take(rows), positions, *passthrough, *_group_into_lists(
                anchor_idx, len(rows), columns
            )

    anchor = struct("position", "group", "crowded")
    by_document = materialize(
        anchors.groupBy("key").agg(collect_set(anchor).alias("anchors"))
    )
    texts = prefilter_by_keys(select_keyed_texts(docs), by_document, "key")
    schema = f"{LOCATION_SCHEMA}, group bigint, crowded boolean, starts array<int>, fingerprints array<bigint>"
    return map_slices(
        texts.join(by_document.hint("shuffle_hash"), "key"),
        compute_windows,
        schema,
        HASH_SLICE_BYTES,
    )


def _match_within_groups(windows: DataFrame) -> DataFrame:
    """Match runs of windows from `_attach_windows` to their `first` location; `further` is the last window's offset.

    Identical windows select identical anchors, so they are co-located in the anchor's group and need no separate rows.
    The exception is the group's first occurrence of a `crowded` anchor's window, which is emitted with its
    `fingerprint` because another group may contain an earlier occurrence.
    """

    def match_windows(batch: pa.RecordBatch) -> Columns:
        batch, doc_ids = _sort_by_location(batch)
        rows = np.repeat(np.arange(len(batch)), batch["starts"].value_lengths())
        starts, fingerprints = (
            batch[name].flatten().to_numpy() for name in ("starts", "fingerprints")
        )
        first_idx = _first_occurrence_indices(fingerprints)
        in_first_doc = doc_ids[rows] == doc_ids[rows[first_idx]]
        matched = np.flatnonzero(~in_first_doc)
        unresolved = np.flatnonzero(in_first_doc & np.array(batch["crowded"])[rows])
        alignments = [
            rows[matched],
            rows[first_idx[matched]],
            starts[matched] - starts[first_idx[matched]],
        ]
        boundaries = np.diff(alignments, prepend=-1), np.diff(alignments, append=-1)
        run_start, run_end = (
            np.append(matched[boundary.any(axis=0)], unresolved)
            for boundary in boundaries
        )
        first = _build_locations(
            batch["key"].take(rows[first_idx[run_start]]), starts[first_idx[run_start]]
        )
        return (
            batch["key"].take(rows[run_start]),
            starts[run_start],
            first,
            starts[run_end] - starts[run_start],
            fingerprints[run_start],
        )

    return map_groups(
        windows, "group", match_windows, f"{MATCH}, further int, fingerprint bigint"
    )


def _match_by_fingerprint(windows: DataFrame) -> DataFrame:
    """Match each materialized window with a duplicate `fingerprint` to that fingerprint's `first` location."""
    first = F.min(struct("key", "position")).alias("first")
    first_locations = materialize(
        windows.groupBy("fingerprint")
        .agg(first, F.count("*").alias("uses"))
        .filter("uses > 1")
    )
    return salted_join(windows, first_locations, "fingerprint", spread_by="key")


def _request_surrounding_blocks(
    matches: DataFrame, words_before: int, words_after: int | Column
) -> DataFrame:
    """Request the blocks covering the given word range around each match's `first` location, if in another document."""
    first_position = col("first.position")
    bounds = (
        greatest(first_position - words_before, lit(0)),
        first_position + words_after,
    )
    return (
        matches.filter("key != first.key")
        .withColumn(
            "number",
            explode(sequence(*(floor(bound / BLOCK_WORDS) for bound in bounds))),
        )
        .select(
            "key",
            struct("first.key", "number").alias("block"),
            (col("position") - first_position).alias("shift"),
        )
    )


def _build_block_requests(docs: DataFrame, matcher: PassageMatcher) -> DataFrame:
    """Materialize each earlier `block` that a document must be compared with, and the `shift` that aligns them."""
    by_context = materialize(_match_by_context(_extract_anchors(docs, matcher)))
    by_run = materialize(
        _match_within_groups(
            _attach_windows(docs, by_context.filter("key = first.key"), matcher)
        )
    )
    by_window = _match_by_fingerprint(by_run.filter("key = first.key").drop("first"))
    window_words = matcher.min_words
    anchor_words = matcher.anchor_words
    requests = (
        _request_surrounding_blocks(
            by_context, window_words - anchor_words, window_words + anchor_words
        )
        .union(
            _request_surrounding_blocks(by_run, 0, col("further") + window_words - 1)
        )
        .union(_request_surrounding_blocks(by_window, 0, window_words - 1))
    )
    return materialize(requests.distinct())


def _fetch_block_content(docs: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Return the rows of `block_counts` (`block`, `uses`) with each block's words added as `content`."""

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = [text.split() for text in as_bytes(batch["text"])]
            rows = np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths())
            blocks, counts = batch["wanted"].flatten().flatten()
            starts = blocks.field("number").to_numpy() * BLOCK_WORDS
            yield blocks, counts, [
                b" ".join(words[row][start : start + BLOCK_WORDS])
                for row, start in zip(rows, starts)
            ]

    by_document = block_counts.groupBy("block.key").agg(
        collect_list(struct("block", "uses")).alias("wanted")
    )
    schema = (
        f"block struct<key: {KEY_TYPE}, number: bigint>, uses bigint, content binary"
    )
    return map_slices(with_text_bytes(docs, by_document), extract_blocks, schema)


def find_earlier_excerpts(docs: DataFrame, matcher: PassageMatcher) -> DataFrame:
    """Return `key` and `excerpts` for each document that shares a window with an earlier one.

    The excerpts are the input to `PassageMatcher.repeated_words`. A document receives at most a few blocks per
    window, so the size of its list is bounded by its length.
    """
    requests = _build_block_requests(docs, matcher)
    block_counts = materialize(
        requests.groupBy("block").agg(F.count("*").alias("uses"))
    )
    excerpt = struct(
        xxhash64("block.key", "shift").alias("alignment"),
        (col("block.number") * BLOCK_WORDS + col("shift")).alias("offset"),
        "content",
    )
    joined = salted_join(
        requests.hint("shuffle_hash"),
        _fetch_block_content(docs, block_counts),
        "block",
        "key",
        counts=block_counts,
    )
    return joined.groupBy("key").agg(collect_list(excerpt).alias("excerpts"))
