"""Test MinHash signatures against exact Jaccard similarity, and groups against a brute-force comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    make_document,
    make_documents,
    prose,
    words_of,
)
from tests.support import assert_matches_sql, assert_rows, rows
from tillmark.llm import queries, queries_sql
from tillmark.llm.minhash import EMPTY, MinHash
from tillmark.llm.near_duplicates import drop_near_duplicates, group_near_duplicates


def shingles(text: str | None, width: int) -> set[tuple]:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_groups(texts: list[str], width: int) -> list[tuple]:
    shingle_sets, roots = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 80 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def make_word_range(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


@pytest.mark.parametrize("size", [10, 100, 3000])
def test_signatures_estimate_jaccard_similarity(size):
    minhash = MinHash(shingle_words=1)
    texts = [
        make_word_range(start, start + size, f"t{n}-")
        for n in range(40)
        for start in (0, size // 5)
    ]
    signatures = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    assert (signatures != EMPTY).all()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        4 / 6, abs=0.02
    )
    assert np.array_equal(
        minhash.signatures(minhash.shingle_sets(pa.array(texts[3:4])))[0], signatures[3]
    )


@pytest.mark.parametrize("width, tile_shingles", [(2, 10**6), (5, 2000)])
def test_groups_match_brute_force_near_similarity_threshold(
    spark, width, tile_shingles, request
):
    if width == 5:
        request.getfixturevalue("nothing_is_broadcast")
    rng = random.Random(6)
    texts = [prose(n, 30 * width + 40) for n in range(4)]
    for i in range(150):
        words = words_of(rng.choice(texts))
        for _ in range(rng.randrange(8)):
            words[rng.randrange(len(words))] = f"new{i}"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    expected = brute_force_groups(texts, width)
    assert 8 < sum(is_kept for *_, is_kept in expected) < 120
    groups_df = group_near_duplicates(
        create_documents_df(spark, make_documents(texts)), MinHash(width), tile_shingles
    )
    assert_rows(groups_df.drop("key"), expected)


def test_grouping_handles_threshold_transitivity_short_texts_and_non_hub_pairs(spark):
    texts = [
        make_word_range(0, 101),
        make_word_range(0, 81),
        make_word_range(0, 101, "a"),
        make_word_range(0, 80, "a"),
    ]
    texts += [make_word_range(start, start + 100, "b") for start in (30, 0, 20, 10)]
    texts += [
        "One",
        " one\n",
        "É",
        "é",
        "one two",
        LONG_TEXT,
        LONG_TEXT + " end",
        LONG_TEXT[: len(LONG_TEXT) // 2],
    ]
    texts += [
        make_word_range(0, 130, "c"),
        make_word_range(0, 100, "c"),
        make_word_range(1, 101, "c"),
    ]
    groups = (
        group_near_duplicates(
            create_documents_df(spark, make_documents(texts)), MinHash(2)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in groups] == [
        0,
        0,
        2,
        3,
        4,
        4,
        4,
        4,
        8,
        8,
        10,
        11,
        12,
        13,
        13,
        15,
        16,
        17,
        17,
    ]


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    expected = [
        (doc_id, len(shingles(text, 5)), doc_id, True)
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert_rows(group_near_duplicates(odd_docs).drop("key"), expected)
    assert rows(drop_near_duplicates(odd_docs)) == rows(odd_docs.distinct())
    assert drop_near_duplicates(no_docs).collect() == []


def test_deduplicates_large_group_to_one_row(spark):
    exact_duplicates = [
        make_document(doc_id, prose(1)) for doc_id in (None, 7, 7, *range(8, 500))
    ]
    near_duplicates = make_documents((f"{prose(1)} end{n}" for n in range(500)), 500)
    assert rows(
        drop_near_duplicates(
            create_documents_df(spark, exact_duplicates + near_duplicates)
        )
    ) == [make_document(7, prose(1))]


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, sample_dir),
        sample_dir,
        queries_sql.NEAR_DUPLICATE_GROUPS,
    )


def test_broadcasts_only_one_bigint_per_candidate(spark, monkeypatch):
    broadcast_schemas = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_schemas.append(df.dtypes) or original_broadcast(df),
    )
    texts = [prose(1), f"{prose(1)} more", prose(2)]
    assert_rows(
        group_near_duplicates(create_documents_df(spark, make_documents(texts))).drop(
            "key"
        ),
        brute_force_groups(texts, 5),
    )
    assert [[dtype for _, dtype in schema] for schema in broadcast_schemas] == [
        ["bigint"]
    ]
