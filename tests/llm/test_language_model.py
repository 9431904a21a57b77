"""Test Stupid Backoff scores against recursive and SQL reference implementations."""

import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    make_documents,
    words_of,
)
from tests.support import assert_matches_sql, assert_rows
from tillmark import InputError
from tillmark.llm import count_tables, queries, queries_sql
from tillmark.llm.language_model import score_with_backoff


def count_ngrams(texts: list[str | None], order: int) -> Counter:
    counts = Counter()
    for words in (words_of((text or "").lower()) for text in texts):
        counts.update(
            tuple(words[i - n : i])
            for i in range(1, len(words) + 1)
            for n in range(min(i, order) + 1)
        )
    return counts


def log_score(
    text: str | None, counts: Counter, order: int, held_out_counts: Counter = Counter()
) -> float:
    def score(ngram: tuple) -> float:
        if not ngram:
            return 1 / max(counts[()] - held_out_counts[()], 1)
        count = counts[ngram] - held_out_counts[ngram]
        return (
            count / (counts[ngram[:-1]] - held_out_counts[ngram[:-1]])
            if count
            else 0.4 * score(ngram[1:])
        )

    words = words_of((text or "").lower())
    return math.fsum(
        math.log10(score(tuple(words[max(i - order, 0) : i])))
        for i in range(1, len(words) + 1)
    )


def leave_one_out_scores(documents: list[tuple], order: int) -> list[tuple]:
    counts = count_ngrams([text for _, text, *_ in documents], order)
    return [
        (doc_id, log_score(text, counts, order, count_ngrams([text], order)))
        for doc_id, text, *_ in documents
    ]


def random_texts(seed: int, num_texts: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(rng.choices([*"aaaAbbcdefg", f"rare{seed}{n}"], k=rng.randrange(25)))
        for n in range(num_texts)
    ]


def test_score_matches_hand_computed_value(spark):
    training_df = create_documents_df(spark, make_documents(["a b c", "a b d", "b c"]))
    [row] = score_with_backoff(
        create_documents_df(spark, make_documents(["A b c a x"])), training_df
    ).collect()
    expected = math.log10(2 / 8 * 2 / 2 * 1 / 2 * (0.16 * 2 / 8) * (0.064 / 8))
    assert tuple(row) == pytest.approx(
        (0, 5, expected, 1, 1, expected / 5, 10 ** (-expected / 5))
    )


@pytest.mark.parametrize("order, block_bytes", [(1, 1 << 20), (3, 500), (5, 2000)])
def test_leave_one_out_scores_match_reference_across_block_sizes(
    spark, order, block_bytes
):
    documents = make_documents(random_texts(1, 80))
    scores_df = score_with_backoff(
        create_documents_df(spark, documents), order=order, block_bytes=block_bytes
    )
    assert_rows(
        scores_df.select("doc_id", "log10_score"),
        leave_one_out_scores(documents, order),
    )


@pytest.mark.parametrize("training", [random_texts(2, 50), []])
def test_scores_with_separate_training_corpus(spark, training):
    texts = random_texts(3, 30)
    counts = count_ngrams(training, 3)
    scores_df = score_with_backoff(
        create_documents_df(spark, make_documents(texts)),
        create_documents_df(spark, make_documents(training)),
        block_bytes=900,
    )
    assert_rows(
        scores_df.select("doc_id", "log10_score"),
        enumerate(log_score(text, counts, 3) for text in texts),
    )


def test_scores_match_reference_with_multilevel_count_merge(spark, monkeypatch):
    monkeypatch.setattr(count_tables, "MAX_FAN_OUT", 3)
    assert count_tables.CountTable.with_partitions(20).levels == 2
    texts = random_texts(4, 3)
    training = random_texts(5, 70)
    scores_df = score_with_backoff(
        create_documents_df(spark, make_documents(texts)),
        create_documents_df(spark, make_documents(training)),
        block_bytes=500,
    )
    expected = enumerate(
        log_score(text, count_ngrams(training, 3), 3) for text in texts
    )
    assert_rows(scores_df.select("doc_id", "log10_score"), expected)


def test_handles_edge_case_inputs(odd_docs, no_docs):
    scores_df = score_with_backoff(odd_docs, block_bytes=100_000)
    assert_rows(
        scores_df.select("doc_id", "log10_score"),
        leave_one_out_scores(EDGE_CASE_DOCUMENTS, 3),
    )
    assert {row[1:] for row in scores_df.filter("n_words = 0").collect()} == {
        (0, 0.0, 0, 0, None, None)
    }
    assert score_with_backoff(odd_docs.filter("text IS NULL")).count() == 2
    assert score_with_backoff(no_docs).collect() == []
    with pytest.raises(InputError):
        score_with_backoff(no_docs, backoff=0)


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.backoff_scores(spark, sample_dir),
        sample_dir,
        queries_sql.BACKOFF_SCORES,
    )
