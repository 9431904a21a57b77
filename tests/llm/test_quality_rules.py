"""Test quality metrics against a reference implementation, and adaptive thresholds per language and source."""

import random
from collections import Counter

import pandas as pd

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    make_documents,
    prose,
    words_of,
)
from tests.support import assert_rows
from tillmark.llm import queries
from tillmark.llm.quality_rules import apply_quality_rules

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(doc_id: int | None, text: str | None, *_) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def code(seed: int) -> str:
    return prose(seed).replace(" ", " #", 40)


def long_words(seed: int) -> str:
    return prose(seed, 160, per_line=2).replace(" ", "")


def test_metrics_and_base_rules_match_reference(spark):
    rng = random.Random(5)
    unique_words = [f"w{n}" for n in range(75)]
    texts = [
        "".join(rng.choices("ab é😀#|  \n\n\r\t ", k=rng.randrange(400)))
        for _ in range(150)
    ]
    texts += [
        " ".join(words)
        for words in (
            unique_words[:49],
            unique_words[:50],
            unique_words + unique_words[:25],
            unique_words[:74] + unique_words[:25],
        )
    ]
    expected = [reference_base_metrics(*row) for row in make_documents(texts)]
    assert [row[-1] for row in expected[-4:]] == [True, False, False, True]
    assert_rows(
        apply_quality_rules(create_documents_df(spark, make_documents(texts))).select(
            *BASE_COLUMNS
        ),
        expected,
    )


def test_thresholds_are_per_cohort_with_fallback_for_small_cohorts(spark):
    documents = [
        *make_documents(map(prose, range(200)), 0, source="news"),
        *make_documents(map(code, range(30)), 200, source="code"),
        *make_documents(map(long_words, range(30)), 300, lang="fi", source="news"),
        *make_documents(
            [code(0), long_words(0), prose(0, 200) + "\nsee more" * 30],
            1000,
            source="news",
        ),
        *make_documents([long_words(1), prose(1)], 2000, lang="fi", source="tiny"),
        *make_documents([prose(2), code(2)], 3000, lang=None, source=None),
    ]
    results = apply_quality_rules(
        create_documents_df(spark, documents), min_documents=20
    ).collect()
    assert len(results) == len(documents) and not any(
        row.base_failed for row in results
    )
    assert {row.doc_id: row.failed_signals for row in results if not row.kept} == {
        1000: ["symbols"],
        1001: ["word_length"],
        1002: ["duplicate_lines"],
        2001: ["word_length"],
        3001: ["symbols"],
    }


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    results = apply_quality_rules(odd_docs).toArrow()
    assert_rows(
        results.select(BASE_COLUMNS),
        [reference_base_metrics(*row) for row in EDGE_CASE_DOCUMENTS],
    )
    assert all(row["kept"] is (not row["base_failed"]) for row in results.to_pylist())
    assert apply_quality_rules(no_docs).collect() == []


def test_query_keeps_high_quality_and_rejects_low_quality_sample_documents(
    spark, sample_dir
):
    results = queries.quality_verdicts(spark, sample_dir).toArrow()
    documents = queries.read_corpus_table(spark, sample_dir).collect()
    assert_rows(
        results.select(BASE_COLUMNS),
        [reference_base_metrics(*row) for row in documents],
    )
    labelled = (
        results.to_pandas()
        .merge(pd.read_parquet(f"{sample_dir}/labels.parquet"))
        .query("n_words >= 50")
    )
    pass_rates = labelled.groupby("quality")["kept"].mean()
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.1
