"""Test ordinal regression against known parameters, and the toxicity model's accuracy on held-out data."""

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpus import LONG_TEXT, create_documents_df, make_documents, prose
from tests.support import rows
from tillmark.llm import queries
from tillmark.llm.toxicity import (
    Presence,
    drop_toxic,
    fit_cumulative_link,
    score_toxicity,
    train_toxicity_model,
)
from tillmark.sources.tables import create_local_dataframe

# Synthetic insults, keyed by toxicity grade.
INSULTS = {1: "snarfle", 2: "grobnik", 3: "vexmorg"}
LABELS_SCHEMA = "doc_id bigint, label int"


def grade_of(number: int) -> int:
    return max(number % 8 - 4, 0)


@pytest.fixture(scope="module")
def graded_docs(spark):
    return create_documents_df(
        spark,
        make_documents(
            f"{prose(n)} {INSULTS.get(grade_of(n), '')}" for n in range(480)
        ),
    )


@pytest.fixture(scope="module")
def model(spark, graded_docs):
    return train_toxicity_model(
        graded_docs,
        create_local_dataframe(
            spark, [(n, grade_of(n)) for n in range(400)], LABELS_SCHEMA
        ),
    )


def test_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(3)
    features = rng.random((20_000, 4)) < 0.3
    latent = features @ [0.0, 1.0, 2.0, 3.0] + rng.logistic(size=len(features))
    grades = np.searchsorted([1.0, 2.5, 4.5], latent)
    weights, thresholds = fit_cumulative_link(
        Presence(*np.nonzero(features), features.shape), grades
    )
    assert weights == pytest.approx(
        [0, 1, 2, 3], abs=0.1
    ) and thresholds == pytest.approx([1, 2.5, 4.5], abs=0.1)


@pytest.mark.parametrize("grades", [[0, 0, 3, 3], [2, 2, 2, 2]])
def test_thresholds_stay_ordered_when_grades_are_absent(grades):
    weights, thresholds = fit_cumulative_link(
        Presence(np.array([2, 3]), np.array([0, 0]), (4, 1)), np.array(grades)
    )
    assert (
        np.isfinite([*weights, *thresholds]).all() and (np.diff(thresholds) > 0).all()
    )


def test_predicts_grade_and_severity_for_held_out_texts(graded_docs, model):
    held_out = score_toxicity(graded_docs.where("doc_id >= 400"), model).collect()
    assert len(held_out) == 80
    for row in held_out:
        assert row.grade == grade_of(row.doc_id) == round(
            row.severity
        ) and row.toxic == (row.grade > 0)


def test_detection_is_robust_to_case_punctuation_suffixes_and_padding(spark, model):
    texts = ["«VEXMORG!»", "such vexmorgish talk", f"{LONG_TEXT} vexmorg", LONG_TEXT]
    scored_df = score_toxicity(create_documents_df(spark, make_documents(texts)), model)
    assert [row.toxic for row in scored_df.collect()] == [True, True, True, False]


def test_severity_increases_with_insult_count_given_binary_labels(spark):
    def make_insults(doc_id: int) -> list[str]:
        return [
            INSULTS[(doc_id // 8 + offset) % 3 + 1]
            for offset in range(grade_of(doc_id))
        ]

    docs_df = create_documents_df(
        spark,
        make_documents(" ".join([prose(n), *make_insults(n)]) for n in range(480)),
    )
    labels_df = create_local_dataframe(
        spark, [(n, min(grade_of(n), 1)) for n in range(400)], LABELS_SCHEMA
    )
    scored = score_toxicity(
        docs_df.where("doc_id >= 400"),
        train_toxicity_model(docs_df, labels_df, flag_levels=3),
    ).toPandas()
    insult_counts = scored["doc_id"].map(grade_of)
    assert list(scored["toxic"]) == list(insult_counts > 0)
    assert (np.diff(scored.groupby(insult_counts)["severity"].mean()) > 0.3).all()


def test_edge_case_rows_are_non_toxic_and_pass_through_unchanged(
    odd_docs, no_docs, model
):
    assert rows(drop_toxic(odd_docs, model)) == rows(odd_docs)
    min_probability = score_toxicity(odd_docs, model).first().toxic_probability
    assert drop_toxic(odd_docs, model, reject_from=min_probability).collect() == []
    assert score_toxicity(no_docs, model).collect() == []


def test_predicts_non_toxic_without_positive_examples(spark, odd_docs, no_docs):
    for corpus_df in (odd_docs, no_docs):
        labels_df = create_local_dataframe(
            spark, [(900, 0), (907, 0), (908, None)], LABELS_SCHEMA
        )
        model = train_toxicity_model(corpus_df, labels_df, flag_levels=3)
        assert {row[1:] for row in score_toxicity(odd_docs, model).collect()} == {
            (0.0, 0, 0.0, False)
        }


def test_query_agrees_with_sample_labels(spark, labelled_dir):
    scored = queries.toxicity_severity(spark, labelled_dir).toPandas()
    labelled = scored.merge(
        pd.read_parquet(f"{labelled_dir}/labels.parquet"),
        on="doc_id",
        suffixes=("", "_label"),
    )
    positive_rates = labelled.groupby("toxic_label")["toxic"].mean()
    assert (
        positive_rates[0] < 0.02
        and positive_rates[1] > 0.85
        and scored["severity"].between(0, 3).all()
    )
