"""Score documents with a fully distributed stupid-backoff n-gram model (Brants et al., 2007).

    S(word | context) = count(context word) / count(context)    if that n-gram was seen,
                        backoff * S(word | shorter context)     otherwise.

Scoring is implemented as a join. Documents are exploded into n-grams, which are hash-partitioned. Each partition
aggregates its shard of the count table and joins it to its n-grams. The counts are then joined back to the
documents, and word scores are summed per document.

One row per n-gram would make the shuffle many times larger than the corpus. Instead, documents are grouped into
blocks, and each block emits each distinct n-gram once, in the packed row format of `count_tables`.
N-grams are compared by 56-bit hashes; among 10^12 distinct trigrams, one in 24,000 collides and shares a count.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    try_divide,
    when,
)

from tillmark.errors import InputError
from tillmark.llm.batches import Columns, arrow_schema, map_slices, record_batch
from tillmark.llm.count_tables import (
    CELLS_SCHEMA,
    KEY_RANGE,
    CountTable,
    pack,
    totals_by_cell,
    unpack,
)
from tillmark.llm.documents import doc_id, sanitized_text
from tillmark.llm.words import Words, count_occurrences, run_lengths
from tillmark.sources.scratch import materialize, stashed

BLOCK_BYTES = 8 << 20
BLOCKS_SCHEMA = (
    "doc_ids array<bigint>, vocabulary binary, ids binary, offsets binary, words bigint"
)
SCORES_SCHEMA = "doc_id bigint, n_words bigint, log10_score double, matched_words bigint, unseen_words bigint"


def _pack_words(words: Words) -> tuple[bytes, bytes, bytes]:
    """Serialize words, assigning IDs by descending frequency and then alphabetically to improve compression."""
    frequencies = np.bincount(words.ids, minlength=len(words.vocabulary))
    word_counts = pa.table({"uses": frequencies, "word": words.vocabulary})
    sort_indices = pc.sort_indices(
        word_counts, [("uses", "descending"), ("word", "ascending")]
    )
    sorted_words = pa.ListArray.from_arrays(
        [0, len(sort_indices)], words.vocabulary.take(sort_indices).cast(pa.string())
    )
    vocabulary = zstandard.compress(pc.binary_join(sorted_words, " ")[0].as_buffer())
    return (
        vocabulary,
        pack(np.argsort(sort_indices.to_numpy())[words.ids]),
        pack(words.offsets),
    )


def _unpack_words(block: dict) -> Words:
    vocabulary = pc.split_pattern(
        pa.array([zstandard.decompress(block["vocabulary"])]), " "
    ).flatten()
    return Words(vocabulary, unpack(block["ids"]), unpack(block["offsets"]))


def _blocks(
    docs: DataFrame, block_bytes: int, counted: bool, scored: bool
) -> DataFrame:
    """Tokenize documents into lowercase words and return one packed row per block of documents."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = Words.of(pc.utf8_lower(batch["text"]))
            yield [
                [value]
                for value in (
                    batch["doc_id"].to_pylist(),
                    *_pack_words(words),
                    len(words.ids),
                )
            ]

    blocks = map_slices(
        docs.select(doc_id(), sanitized_text()),
        pack_batches,
        BLOCKS_SCHEMA,
        block_bytes,
    )
    return blocks.withColumns({"counted": lit(counted), "scored": lit(scored)})


def _iter_ngram_keys(
    words: Words, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield a mask of end positions and the n-gram keys. Longer n-grams have higher keys."""
    num_preceding = np.minimum(words.positions, order).astype(np.int16)
    keys_per_length = KEY_RANGE // order
    for context_length, hashes in enumerate(words.ngram_hashes(order)):
        end_mask = num_preceding >= context_length
        yield end_mask, (
            hashes[end_mask] % keys_per_length + context_length * keys_per_length
        ).view(np.int64)


def _partition_ngrams(
    order: int, table: CountTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams and their counts as count table cells."""
    for block in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        for _, ngram_keys in _iter_ngram_keys(_unpack_words(block), order):
            keys, counts = np.unique(ngram_keys, return_counts=True)
            yield table.cells(
                block["block"], keys, counts * block["counted"], asks=block["scored"]
            )


def _look_up_totals(keys: np.ndarray, cells: Iterator[np.ndarray]) -> np.ndarray:
    """Return each key's total count, consuming just enough cells to cover the distinct keys in ascending order."""
    sort_indices = np.argsort(keys)
    repeats = run_lengths(keys[sort_indices])
    totals = np.empty(len(keys), np.int64)
    while len(repeats):
        cell = next(cells)
        expanded = np.repeat(cell, repeats[: len(cell)])
        totals[sort_indices[: len(expanded)]] = expanded
        repeats = repeats[len(cell) :]
        sort_indices = sort_indices[len(expanded) :]
    return totals


def _counts_by_word(
    words: Words, joined: pa.Table, order: int, leave_one_out: bool
) -> Iterator[np.ndarray]:
    """For each length, yield the count of the n-gram ending at each word, or 0 where too few words precede it."""
    cells = totals_by_cell(joined)
    for end_mask, keys in _iter_ngram_keys(words, order):
        counts = np.zeros(len(end_mask), np.int64)
        counts[end_mask] = _look_up_totals(keys, cells)
        if leave_one_out:
            doc_spans = pairwise(np.append(0, np.cumsum(end_mask))[words.offsets])
            counts[end_mask] -= np.concatenate(
                [count_occurrences(keys[start:stop]) for start, stop in doc_spans]
            )
        yield counts


def _sum_by_document(
    block: dict, joined: pa.Table, order: int, backoff: float, corpus_words: int
) -> Columns:
    words = _unpack_words(block)
    # Unigrams use the corpus size as their context count. Unseen words back off to a count of 1.
    context_count = np.repeat(
        np.maximum(corpus_words - words.counts * block["counted"], 1), words.counts
    )
    frequency = 1 / context_count
    longest_match = np.zeros(len(context_count), np.int16)
    for length, count in enumerate(
        _counts_by_word(words, joined, order, block["counted"]), 1
    ):
        np.divide(
            count, np.maximum(context_count, count), out=frequency, where=count > 0
        )
        longest_match[count > 0] = length
        context_count = np.roll(count, 1)
    scores = np.log10(frequency) + np.log10(backoff) * (
        np.minimum(words.positions + 1, order) - longest_match
    )
    return (
        block["doc_ids"],
        words.counts,
        *map(words.sum_by_text, (scores, longest_match == order, longest_match == 0)),
    )


def score_with_backoff(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each row's lowercased words using n-gram counts from all `training` documents.

    Without `training`, scoring is leave-one-out over `docs`, since a document's own n-grams would otherwise
    always match. Duplicate rows are counted and scored separately, so they boost each other's scores.

    Returns `doc_id`, `n_words`, `log10_score` (summed over words), `matched_words` (matched with their full
    context), `unseen_words` (out of vocabulary; these back off once more, to a count of 1), `mean_log10_score`
    and `perplexity`. A text that is null or has no words gets a `log10_score` of 0 and nulls for the last two.
    `block_bytes` bounds task memory and does not affect the result.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise InputError(
            "the order must be at least 1 and the backoff factor above 0 and at most 1"
        )
    source = _blocks(docs, block_bytes, counted=training is None, scored=True)
    if training is not None:
        source = source.unionByName(
            _blocks(training, block_bytes, counted=True, scored=False)
        )
    # Materialize the blocks once so their IDs and contents are stable across downstream task retries.
    with stashed(source.withColumn("block", monotonically_increasing_id())) as blocks:
        word_counts = blocks.agg(
            F.sum("words"), F.sum(when(col("counted"), col("words")))
        ).first()
        total_words, corpus_words = (count or 0 for count in word_counts)
        # Size each count table partition to use about as much memory as one block.
        num_partitions = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            4 * order * total_words // block_bytes,
        )
        table = CountTable.with_partitions(num_partitions)
        joined = table.join(
            blocks.drop("doc_ids", "words").mapInArrow(
                partial(_partition_ngrams, order, table), CELLS_SCHEMA
            )
        )
        schema = arrow_schema(SCORES_SCHEMA)

        def score_block(block: pa.Table, counts: pa.Table) -> pa.Table:
            columns = _sum_by_document(
                block.to_pylist()[0], counts, order, backoff, corpus_words
            )
            return pa.table(record_batch(columns, schema))

        cogrouped = (
            blocks.filter("scored").groupBy("block").cogroup(joined.groupBy("sender"))
        )
        scores = materialize(cogrouped.applyInArrow(score_block, SCORES_SCHEMA))
    mean_score = try_divide("log10_score", "n_words")
    return scores.withColumns(
        {"mean_log10_score": mean_score, "perplexity": F.pow(10.0, -mean_score)}
    )
