"""Detect benchmark contamination in documents using approximate substring matching.

An item that allows k edits is split into k + 1 pieces, so at least one piece must match exactly. A single
Aho-Corasick pass finds the pieces, and Myers' bit-parallel algorithm computes the edit distance around
each hit. There are no false negatives within the edit budget, and document text is never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnotnull,
    length,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from tillmark.errors import InputError
from tillmark.llm.batches import Columns, map_slices
from tillmark.llm.documents import (
    KEY_TYPE,
    doc_key,
    select_keyed_texts,
    sanitized_text,
    exclude_documents,
)
from tillmark.operators.relational import union_all
from tillmark.sources.scratch import materialize

BLOCK_CHARS = 4_000_000


def normalize(text: str) -> str:
    """Lowercase the text and collapse whitespace, so case and line wrapping do not count as edits."""
    return " ".join(text.lower().split())


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text (Myers, 1999).

    `v_pos` and `v_neg` encode one column of the distance matrix as bit vectors of its +1 and -1 vertical deltas.
    """
    char_masks = defaultdict(int)
    for row, character in enumerate(pattern):
        char_masks[character] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    v_pos, v_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for character in text:
        match_mask = char_masks[character]
        diagonal = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diagonal | v_pos)
        h_neg = v_pos & diagonal
        if h_pos & last_bit:
            distance += 1
        elif h_neg & last_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        h_pos <<= 1
        v_pos = ((h_neg << 1) | ~(diagonal | h_pos)) & full_mask
        v_neg = h_pos & diagonal & full_mask
    return min_distance


class Piece(NamedTuple):
    """A piece of the item at index `item`, ending at `stop`, plus its partner's halves and their offsets from `stop`."""

    item: int
    stop: int
    partner_halves: tuple[tuple[str, int], ...]

    def is_promising(self, text: str, stop: int) -> bool:
        """Return whether this piece is unpaired or half of its partner occurs near the expected offset.

        Unless an unpaired piece matches exactly, some pair has at most one edit. One piece of that pair
        then matches exactly, as does half of the other, shifted by at most one character.
        """
        for half, offset in self.partner_halves:
            if (
                text.find(
                    half,
                    max(stop + offset - 1, 0),
                    max(stop + offset + len(half) + 1, 0),
                )
                >= 0
            ):
                return True
        return not self.partner_halves


def _splits_word(text: str, position: int) -> bool:
    return 0 < position < len(text) and text[position - 1 : position + 1].isalnum()


class Matcher:
    """Searches texts for normalized, non-empty items. Items shorter than `min_chars` need an exact whole-word match."""

    def __init__(
        self, items: Sequence[str], error_percent: int, min_chars: int = 0
    ) -> None:
        self._items, self._min_chars = items, min_chars
        self._budgets = [
            len(item) * error_percent // 100 if len(item) >= min_chars else 0
            for item in items
        ]
        pieces_by_text = defaultdict(list)
        for item_index, (item, max_edits) in enumerate(zip(items, self._budgets)):
            spans = list(
                pairwise(len(item) * i // (max_edits + 1) for i in range(max_edits + 2))
            )
            for piece_index, (start, stop) in enumerate(spans):
                halves = ()
                if piece_index ^ 1 < len(spans):
                    low, high = spans[piece_index ^ 1]
                    halves = tuple(
                        (item[a:b], a - stop)
                        for a, b in pairwise((low, (low + high) // 2, high))
                    )
                pieces_by_text[item[start:stop]].append(Piece(item_index, stop, halves))
        self._automaton = ahocorasick.Automaton()
        for piece_text, pieces in pieces_by_text.items():
            self._automaton.add_word(piece_text, pieces)
        self._automaton.make_automaton()

    def search(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the index and minimum edit distance of each item found in a normalized text within its edit budget."""
        starts_by_item = defaultdict(set)
        for end_index, pieces in self._automaton.iter(text):
            for piece in pieces:
                if piece.is_promising(text, end_index + 1):
                    starts_by_item[piece.item].add(end_index + 1 - piece.stop)
        for item_index, starts in starts_by_item.items():
            item, max_edits = self._items[item_index], self._budgets[item_index]
            if len(item) < self._min_chars:
                if not all(
                    _splits_word(text, start) or _splits_word(text, start + len(item))
                    for start in starts
                ):
                    yield item_index, 0
                continue
            windows = _merge_windows(
                (max(start - max_edits, 0), start + len(item) + max_edits)
                for start in sorted(starts)
            )
            distance = min(
                substring_distance(item, text[low:high]) for low, high in windows
            )
            if distance <= max_edits:
                yield item_index, distance


def _merge_windows(sorted_windows: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for low, high in sorted_windows:
        if merged and low <= merged[-1][1]:
            merged[-1][1] = high
        else:
            merged.append([low, high])
    return merged


def _scan_item_block(
    texts: DataFrame, block: DataFrame, error_percent: int, min_chars: int
) -> DataFrame:
    normalized_items = [(item_id, normalize(text)) for item_id, text in block.collect()]
    items = [(item_id, text) for item_id, text in normalized_items if text]

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        matcher = Matcher([text for _, text in items], error_percent, min_chars)
        for batch in batches:
            matches = [
                (row, items[item_index][0], distance)
                for row, text in enumerate(batch["text"].to_pylist())
                for item_index, distance in matcher.search(normalize(text))
            ]
            if matches:
                row_indices, item_ids, distances = zip(*matches)
                yield batch["key"].take(list(row_indices)), item_ids, distances

    schema = f"key {KEY_TYPE}, item_id bigint, distance int"
    return materialize(
        map_slices(texts.filter(lit(bool(items))), search_batches, schema)
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = 10,
    min_chars: int = 20,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return `key`, `item_id` and edit `distance`, once per document and item (`item_id`, `text`) it contains.

    After `normalize`, an item may differ in up to `error_percent` of its characters. Null and blank items never
    match. Items shorter than `min_chars` characters are prone to false positives, so they must match exactly
    and may not start or end inside an alphanumeric run.
    The total item size is computed first, and items are sent to the executors in blocks of about `block_chars`
    characters, with one scan of the documents per block.
    """
    if not 0 <= error_percent <= 25:
        raise InputError("the error budget must be from 0 to 25 percent")
    unique_items = items.select(
        col("item_id").cast("bigint"), sanitized_text()
    ).distinct()
    num_blocks = (
        unique_items.agg(F.sum(length("text") + 1)).first()[0] or 0
    ) // block_chars + 1
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    texts = select_keyed_texts(docs)
    matches = union_all(
        _scan_item_block(
            texts, unique_items.filter(block_id == i), error_percent, min_chars
        )
        for i in range(num_blocks)
    )
    return matches.groupBy("key", "item_id").agg(F.min("distance").alias("distance"))


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, sorted `item_ids` and `min_distance` (null if uncontaminated) for every row.

    Null and empty texts are never contaminated.
    """
    matches_by_doc = matches.groupBy("key").agg(
        collect_list("item_id").alias("ids"), F.min("distance").alias("min_distance")
    )
    return (
        docs.select(doc_key())
        .join(matches_by_doc, "key", "left")
        .select(
            "key.doc_id",
            isnotnull("min_distance").alias("contaminated"),
            coalesce(sort_array("ids"), array()).alias("item_ids"),
            "min_distance",
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, error_percent: int = 10
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, leaving the others unchanged."""
    return exclude_documents(docs, find_contamination(docs, items, error_percent))
