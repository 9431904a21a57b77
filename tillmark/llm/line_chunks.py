"""Deduplicate runs of lines across the corpus, keeping the first occurrence of each.

Texts are split by content-defined chunking, using a rolling hash of the last few lines. Boundaries depend only
on nearby lines, so a passage is chunked the same way wherever it appears. Only chunk fingerprints are
shuffled at first. Chunks with duplicate fingerprints are then compared byte for byte. Documents are shuffled
once, and that exchange is used both to fetch those bytes and to rewrite the texts.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress
from operator import not_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    inline,
    length,
    lit,
    sequence,
    struct,
    when,
)

from tillmark.llm.batches import Columns, as_bytes, map_slices
from tillmark.llm.documents import (
    KEY_TYPE,
    WORD_PATTERN,
    select_keyed_rows,
    select_keyed_texts,
    with_text_bytes,
)
from tillmark.llm.joins import find_duplicate_key_rows
from tillmark.llm.passages import Excerpt, PassageMatcher, find_earlier_excerpts
from tillmark.sources.scratch import materialize, stashed

# Base and prime modulus of the polynomial rolling hash over line hashes.
BASE = 1_000_003
MODULUS = (1 << 61) - 1
LOCATION_COLUMNS = ("key", "first_line", "lines")
LOCATION_SCHEMA = f"key {KEY_TYPE}, first_line int, lines int"
SPACED_WORD = re.compile(rb"\s*\S+")


@dataclass(frozen=True)
class Chunker:
    """Splits texts into content-defined chunks of lines.

    A boundary occurs every `border_every` lines on average, based on the last `window` lines, and at the
    end of the text. A chunk starts at the previous boundary or the start of the window, whichever is earlier.
    Cyclically repeating lines may never trigger a boundary, so any window that occurs more than once between
    two boundaries is also followed by one.
    Chunks with fewer than `window` non-blank lines are ignored, which excludes lone headings and horizontal rules.
    A line with more than `paragraph_words` words is treated as an unwrapped paragraph and also forms its own chunk.
    """

    window: int = 2
    border_every: int = 2
    paragraph_words: int = 50

    def borders(self, lines: list[bytes]) -> Iterator[int]:
        """Yield the 1-based line numbers after which a chunk ends."""
        hashes = list(map(xxhash.xxh3_64_intdigest, lines))
        oldest_weight = pow(BASE, self.window, MODULUS)
        rolling_hash = 0
        window_hashes = []
        for line_number, (newest_hash, oldest_hash) in enumerate(
            zip(hashes, [0] * self.window + hashes), 1
        ):
            rolling_hash = (
                rolling_hash * BASE + newest_hash - oldest_hash * oldest_weight
            ) % MODULUS
            if line_number < self.window:
                continue
            window_hashes.append(rolling_hash)
            if rolling_hash % self.border_every == 0 or line_number == len(lines):
                if len(set(window_hashes)) < len(window_hashes):
                    counts = Counter(window_hashes)
                    yield from (
                        i
                        for i, value in enumerate(
                            window_hashes[:-1], line_number + 1 - len(window_hashes)
                        )
                        if counts[value] > 1
                    )
                yield line_number
                window_hashes.clear()

    def spans(self, lines: list[bytes]) -> set[tuple[int, int]]:
        """Return the half-open (start, stop) line range of each chunk."""
        limit = self.paragraph_words
        long_lines = (
            (i, line) for i, line in enumerate(lines) if len(line) > 2 * limit
        )
        chunk_spans = {
            (i, i + 1) for i, line in long_lines if len(line.split(None, limit)) > limit
        }
        prev_boundary = 0
        for boundary in self.borders(lines):
            start, prev_boundary = min(prev_boundary, boundary - self.window), boundary
            if sum(1 for line in lines[start:boundary] if line.strip()) >= self.window:
                chunk_spans.add((start, boundary))
        return chunk_spans

    def fingerprint(self, chunk: bytes) -> int:
        return xxhash.xxh3_64_intdigest(chunk) >> 1


def _fingerprint_chunks(texts: DataFrame, chunker: Chunker) -> DataFrame:
    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            chunks = [
                (
                    row,
                    start,
                    stop - start,
                    chunker.fingerprint(b"\n".join(lines[start:stop])),
                )
                for row, lines in enumerate(
                    text.split(b"\n") for text in as_bytes(batch["text"])
                )
                for start, stop in chunker.spans(lines)
            ]
            row_indices, *columns = np.array(chunks, np.int64).reshape(-1, 4).T
            yield batch["key"].take(row_indices), *columns

    return map_slices(
        texts, fingerprint_batches, f"{LOCATION_SCHEMA}, fingerprint bigint"
    )


def _extract_span_bytes(candidates: DataFrame) -> DataFrame:
    """Extract the bytes of each line range in `spans` from `text`."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            lines = [text.split(b"\n") for text in as_bytes(batch["text"])]
            row_indices = np.repeat(
                np.arange(len(batch)), batch["spans"].value_lengths()
            )
            starts, lengths = (
                values.to_numpy() for values in batch["spans"].flatten().flatten()
            )
            contents = [
                b"\n".join(lines[row][start:stop])
                for row, start, stop in zip(row_indices, starts, starts + lengths)
            ]
            yield batch["key"].take(row_indices), starts, lengths, contents

    return map_slices(candidates, extract_spans, f"{LOCATION_SCHEMA}, content binary")


def find_repeated_chunks(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return `key`, `first_line` (0-based) and `lines` for each chunk that is byte-identical to an earlier chunk.

    Chunks are ordered by document ID, then by position in the document. Lines are split on line feeds.
    Duplicate rows are treated as one document and are not deduplicated against each other.
    """
    with stashed(_fingerprint_chunks(select_keyed_texts(docs), chunker)) as chunks:
        candidates = materialize(
            find_duplicate_key_rows(chunks, "fingerprint", spread_by="key")
            .groupBy("key")
            .agg(collect_set(struct("first_line", "lines")).alias("spans"))
        )
    contents = _extract_span_bytes(with_text_bytes(docs, candidates))
    first_occurrences = (
        contents.groupBy("content")
        .agg(F.min(struct(*LOCATION_COLUMNS)).alias("place"))
        .select("place.*")
    )
    return candidates.select("key", inline("spans")).join(
        first_occurrences, list(LOCATION_COLUMNS), "left_anti"
    )


def _remove_repeated_words(line: bytes, duplicate_mask: bytearray) -> bytes:
    """Remove the masked words, preserving indentation, trailing whitespace and the spacing of the remaining words."""
    remaining = b"".join(
        compress(SPACED_WORD.findall(line.strip()), map(not_, duplicate_mask))
    ).lstrip()
    return line[: -len(line.lstrip())] + remaining + line[len(line.rstrip()) :]


def _deduplicate_lines(
    lines: list[bytes], drop_indices: set[int], duplicate_mask: bytearray
) -> Iterator[bytes]:
    """Yield the lines not in `drop_indices` with masked words removed, skipping lines that lose all their words."""
    stop = 0
    for index, line in enumerate(lines):
        start, stop = stop, stop + len(line.split())
        if index in drop_indices:
            continue
        line_mask = duplicate_mask[start:stop]
        if 1 not in line_mask:
            yield line
        elif 0 in line_mask:
            yield _remove_repeated_words(line, line_mask)


def _deduplicate_text(
    text: Column, drop_indices: Column, excerpts: Column, passages: PassageMatcher
) -> Column:
    """Remove the lines in `drop_indices` and the duplicate passages confirmed by `excerpts` from the text."""

    def rewrite_text(
        text: bytes, drop_indices: set[int], excerpts: Iterable[Excerpt]
    ) -> bytes:
        lines = text.split(b"\n")
        if len(drop_indices) == len(lines):
            return b""
        return b"\n".join(
            _deduplicate_lines(
                lines, drop_indices, passages.repeated_words(text.split(), excerpts)
            )
        )

    def to_list(values: pa.Array) -> list:
        """Convert to a Python list via NumPy to avoid creating an Arrow scalar per value."""
        return values.to_numpy(zero_copy_only=False).tolist()

    def rewrite_batch(
        texts: pa.Array, drop_indices: pa.Array, excerpts: pa.Array
    ) -> pa.Array:
        deduped_texts = [None] * len(texts)
        for row in compress(range(len(texts)), to_list(texts.is_valid())):
            row_drop_indices = drop_indices[row]
            row_excerpts = excerpts[row]
            deduped_texts[row] = rewrite_text(
                texts[row].as_py(),
                set(
                    to_list(row_drop_indices.values)
                    if row_drop_indices.is_valid
                    else ()
                ),
                (
                    zip(*map(to_list, row_excerpts.values.flatten()))
                    if row_excerpts.is_valid
                    else ()
                ),
            )
        return pa.array(deduped_texts, pa.binary())

    return arrow_udf(rewrite_batch, "binary")(
        text.cast("binary"), drop_indices, excerpts
    ).cast("string")


def dedup_lines(
    docs: DataFrame,
    chunker: Chunker = Chunker(),
    drop_emptied: bool = False,
    passages: PassageMatcher | None = None,
    min_share: float = 0.0,
) -> DataFrame:
    """Remove the lines found by `find_repeated_chunks` from `text`, keeping all columns and, by default, all rows.

    With `passages`, long word sequences that occur in an earlier document are also removed, even mid-line.
    Other texts, including null and empty ones, are preserved byte for byte. A text that loses every line becomes
    empty; with `drop_emptied`, rows that lose all their words are dropped. Rows that retain less than `min_share`
    of their characters are always dropped. If present, `n_chars` is updated where the text changes.
    """
    line_indices = sequence("first_line", col("first_line") + col("lines") - 1)
    duplicate_lines = (
        find_repeated_chunks(docs, chunker)
        .groupBy("key")
        .agg(flatten(collect_list(line_indices)).alias("cut"))
    )
    annotated = select_keyed_rows(docs).join(duplicate_lines, "key", "left")
    if passages:
        annotated = annotated.join(find_earlier_excerpts(docs, passages), "key", "left")
    else:
        annotated = annotated.withColumn("excerpts", lit(None))
    text = col("row.text")
    deduped_text = col("rest")
    candidate_text = when(col("cut").isNotNull() | col("excerpts").isNotNull(), text)
    dedup_expr = _deduplicate_text(
        candidate_text, col("cut"), col("excerpts"), passages or PassageMatcher()
    )
    # The explode blocks predicate pushdown, so the UDF runs once per text and is not re-evaluated for the filters.
    rewritten = annotated.select("row", explode(array(dedup_expr)).alias("rest"))
    is_modified = coalesce(deduped_text != text, lit(False))
    if drop_emptied:
        rewritten = rewritten.filter(~is_modified | deduped_text.rlike(WORD_PATTERN))
    if min_share:
        rewritten = rewritten.filter(
            ~is_modified | (length(deduped_text) >= min_share * length(text))
        )
    updated_row = col("row").withField("text", deduped_text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length(deduped_text).cast(docs.schema["n_chars"].dataType)
        )
    return rewritten.select(
        when(is_modified, updated_row).otherwise(col("row")).alias("row")
    ).select("row.*")
