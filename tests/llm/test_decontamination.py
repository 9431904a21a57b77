"""Test pigeonhole search and bit-parallel edit distance against a dynamic programming reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    make_documents,
    prose,
)
from tests.support import rows
from tillmark.llm import queries
from tillmark.llm.decontamination import (
    Matcher,
    contamination_report,
    drop_contaminated,
    find_contamination,
    normalize,
    substring_distance,
)
from tillmark.sources.tables import create_local_dataframe

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_substring_distance(pattern: str, text: str) -> int:
    code_points = np.array(list(map(ord, text)), int)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in pattern:
        row = np.append(
            row[0] + 1,
            np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(character))),
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def add_typos(text: str, num_edits: int, rng: random.Random) -> str:
    """Return the text with up to `num_edits` random character insertions, deletions or substitutions."""
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", "#", "a"])
            + text[position + rng.randrange(2) :]
        )
    return text


@settings(deadline=None)
@given(st.text("ab😀", min_size=1, max_size=150), st.text("ab😀c", max_size=200))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_substring_distance(
        pattern, text
    )


@pytest.mark.parametrize("percent", [0, 10, 25])
def test_finds_all_matches_within_max_edit_distance(percent):
    rng, margins = random.Random(percent), set()
    for _ in range(1500):
        item = "".join(rng.choices("abcdefgh", k=rng.randrange(1, 70)))
        max_edits = len(item) * percent // 100
        mutated_item = add_typos(item, max_edits + rng.randrange(4), rng)
        text = "x" * rng.randrange(3) + mutated_item + "y" * rng.randrange(3)
        distance = reference_substring_distance(item, text)
        margins.add(distance - max_edits)
        assert list(Matcher([item], percent).search(text)) == [(0, distance)] * (
            distance <= max_edits
        )
    assert {0, 1} <= margins


@pytest.mark.parametrize("block_chars", [10**6, 300])
def test_contamination_matches_all_pairs_comparison(spark, block_chars):
    rng = random.Random(4)
    items = [prose(n, 20) for n in range(5)]
    texts = [
        f"{prose(50 + n, 15)} {add_typos(items[n % 5], n, rng)} {prose(90 + n, 15)}"
        for n in range(30)
    ]
    texts += [items[0].upper().replace(" ", " \n ") + items[1], items[2][:60]]
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(map(normalize, texts))
        for item_id, item in enumerate(map(normalize, items))
        if (distance := reference_substring_distance(item, text)) <= len(item) // 10
    ]
    docs_df = create_documents_df(spark, make_documents(texts))
    items_df = create_local_dataframe(spark, enumerate(items), ITEMS_SCHEMA)
    matches_df = find_contamination(docs_df, items_df, block_chars=block_chars)
    assert (
        sorted(rows(matches_df.select("key.doc_id", "item_id", "distance"))) == expected
        and 10 < len(expected) < 30
    )
    assert sorted(contamination_report(docs_df, matches_df).collect())[-2:] == [
        (30, True, [0, 1], 0),
        (31, False, [], None),
    ]


def test_handles_edge_case_documents_and_benchmark_items(
    spark, odd_docs, no_docs, nothing_is_broadcast
):
    unmatched_items = [(1, None), (2, ""), (3, " \n"), (4, "alon")]
    assert rows(
        drop_contaminated(
            odd_docs, create_local_dataframe(spark, unmatched_items, ITEMS_SCHEMA)
        )
    ) == rows(odd_docs)
    assert drop_contaminated(
        odd_docs, create_local_dataframe(spark, [], ITEMS_SCHEMA)
    ).count() == len(EDGE_CASE_DOCUMENTS)

    leaked_items = [
        (None, LONG_TEXT[-200:]),
        (5, prose(907)),
        (5, prose(907)),
        (6, prose(909)),
        (7, prose(910)),
    ]
    leaked_items += [(8, "alone")]
    items_df = create_local_dataframe(
        spark, unmatched_items + leaked_items, ITEMS_SCHEMA
    )
    dropped_texts = {LONG_TEXT, prose(907), prose(909), prose(910), "alone"}
    assert rows(drop_contaminated(odd_docs, items_df)) == [
        row for row in rows(odd_docs) if row[1] not in dropped_texts
    ]
    assert (
        contamination_report(no_docs, find_contamination(no_docs, items_df)).collect()
        == []
    )


def test_query_finds_all_exact_matches_in_sample_data(spark, sample_dir):
    items = queries.read_corpus_table(spark, sample_dir, "benchmark").collect()
    documents = queries.read_corpus_table(spark, sample_dir).collect()
    exact_match_ids = {
        row.doc_id for row in documents for item in items if item.text in row.text
    }
    report = queries.benchmark_contamination(spark, sample_dir).collect()
    assert len(report) == len(documents)
    assert (
        exact_match_ids
        == {row.doc_id for row in report if row.min_distance == 0}
        != set()
    )


def test_short_items_require_exact_whole_word_match(spark):
    texts = [
        "Who wrote  EMMA?",
        "so (who wrote\nemma?) then",
        "who wrote emmy?",
        "cats scat",
        "a bobcat, a cat.",
        "cat",
    ]
    items_df = create_local_dataframe(
        spark, [(1, "Who wrote Emma?"), (2, "cat")], ITEMS_SCHEMA
    )
    matches_df = find_contamination(
        create_documents_df(spark, make_documents(texts)), items_df
    ).select("key.doc_id", "item_id", "distance")
    assert sorted(rows(matches_df)) == [(0, 1, 0), (1, 1, 0), (4, 2, 0), (5, 2, 0)]
