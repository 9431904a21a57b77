"""Test that duplicate passages are removed regardless of which documents contain partial copies."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, make_documents, words_of
from tests.llm.test_line_chunks import make_line, texts_by_id, reference_deduplicate
from tests.support import session_settings
from tillmark.llm.line_chunks import Chunker, dedup_lines
from tillmark.llm.passages import BLOCK_WORDS, PassageMatcher
from tillmark.llm.words import hash_words


def test_deduplicates_full_copies_despite_earlier_partial_quotes(spark):
    words = make_line(1, 53).split()
    quotes = [" ".join([*words[:50], "own"]), " ".join(["own", *words[3:]])]
    copies = [f"before{n} {' '.join(words)} after{n}" for n in range(40)]
    actual = texts_by_id(
        dedup_lines(
            create_documents_df(spark, make_documents(quotes + copies)),
            passages=PassageMatcher(),
        )
    )
    assert actual == [
        *quotes,
        copies[0],
        *(f"before{n} after{n}" for n in range(1, 40)),
    ]


def test_overlapping_and_repetitive_quotes_match_reference(spark, nothing_is_broadcast):
    # The repetitive text is synthetic test data.
    rng = random.Random(3)
    sources = [
        make_line(1, 150).split(),
        *(make_line(n, n).split() * 150 for n in (1, 3, 7)),
    ]

    def sample_quote() -> str:
        return " ".join(
            rng.choice(sources)[rng.randrange(80) :][: rng.randrange(20, 75)]
        )

    texts = [
        f" own{n} ".join([sample_quote(), sample_quote()] * rng.randrange(1, 3))
        for n in range(150)
    ]
    actual = texts_by_id(
        dedup_lines(
            create_documents_df(spark, make_documents(texts)), passages=PassageMatcher()
        )
    )
    assert actual == reference_deduplicate(texts, Chunker(), passage_words=51)


@pytest.mark.parametrize("most", [3, 10**6])
def test_handles_groups_that_exceed_limit_or_span_arrow_batches(
    spark, monkeypatch, most
):
    monkeypatch.setattr("tillmark.llm.passages.MAX_GROUP_CONTEXTS", most)
    rng = random.Random(4)
    sources = [make_line(n, 120).split() for n in (1, 1, 1, 1, *range(2, 9))]
    quotes = (
        rng.choice(sources)[rng.randrange(40) :][: rng.randrange(45, 80)]
        for _ in range(120)
    )
    texts = [
        f"{' '.join(quote)} {make_line(100 + n, 200)}" for n, quote in enumerate(quotes)
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = texts_by_id(
            dedup_lines(
                create_documents_df(spark, make_documents(texts)),
                passages=PassageMatcher(),
            )
        )
    assert actual == reference_deduplicate(texts, Chunker(), passage_words=51) != texts


@settings(deadline=None)
@given(
    st.lists(st.text("aaab é\x00\x08\t\n\x0b\x0c\r\x0e\x1c😀", max_size=40), max_size=6)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    texts = [
        *texts,
        *(
            " ".join(f"{'a' * pos}b".ljust(size, "a") for pos in range(size))
            for size in range(36)
        ),
    ]
    hashes, offsets = hash_words(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in words_of(text)]
    assert [words[start:stop] for start, stop in zip(offsets, offsets[1:])] == list(
        map(words_of, texts)
    )
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_texts_are_hashed_once_for_anchors_and_contexts(monkeypatch):
    hash_calls, matcher = [], PassageMatcher()
    monkeypatch.setattr(
        "tillmark.llm.passages.hash_words",
        lambda texts: hash_calls.append(texts) or hash_words(texts),
    )
    hashed = matcher.hashed(pa.array([make_line(1, 200), "short", make_line(1, 200)]))
    rows, positions, _ = matcher.anchors(hashed)
    contexts = matcher.contexts(hashed, rows, positions)
    assert (
        len(hash_calls) == 1
        and set(rows) == {0, 2}
        and list(contexts[rows == 0]) == list(contexts[rows == 2])
    )


def test_match_spans_adjacent_blocks_only_with_same_alignment():
    source_words = make_line(1, 2 * BLOCK_WORDS).encode().split()
    first_block = b" ".join(source_words[:BLOCK_WORDS])
    second_block = b" ".join(source_words[BLOCK_WORDS:])
    words = [b"own", *source_words[31:91], b"own"]
    for alignment, is_repeated in ((7, 1), (8, 0)):
        excerpts = [
            (alignment, BLOCK_WORDS - 30, second_block),
            (7, -30, first_block),
            (7, -30, first_block),
        ]
        assert list(PassageMatcher().repeated_words(words, excerpts)) == [
            0,
            *[is_repeated] * 60,
            0,
        ]
