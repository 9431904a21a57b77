"""Test the quality classifier's components and its end-to-end accuracy on held-out data."""

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    make_documents,
    prose,
    words_of,
)
from tillmark.llm import queries
from tillmark.llm.learning import labelled_sample, sigmoid
from tillmark.llm.quality_model import (
    fit_network,
    fit_temperature,
    score_quality,
    train_quality_model,
)
from tillmark.llm.word_vectors import (
    SHAPES,
    WordVectors,
    frequent_words,
    learn_word_vectors,
)
from tillmark.llm.words import hash_strings
from tillmark.sources.tables import create_local_dataframe

LABELS_SCHEMA = "doc_id bigint, label int"


def make_low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text: repeated words, all caps or a pipe-delimited list."""
    words = words_of(prose(seed))
    repetitive_text = " ".join(word for word in words[:8] for _ in range(10))
    return [repetitive_text, "!! ".join(words).upper(), " | ".join(words)][seed % 3]


def test_vocabulary_contains_most_frequent_words_in_corpus(spark):
    texts = [" ".join(f"w{rank}" for rank in range(start, 40)) for start in range(40)]
    expected = [word for word, _ in Counter(" ".join(texts).split()).most_common(10)]
    assert set(
        frequent_words(create_documents_df(spark, make_documents(texts)), 10)
    ) == set(hash_strings(pa.array(expected)))


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    docs_df = create_documents_df(
        spark,
        make_documents(
            [
                "the cat sleeps",
                "the dog sleeps",
                "a cat eats",
                "a dog eats",
                "red ink dries",
            ]
        ),
    )
    embeddings = learn_word_vectors(docs_df)
    cat, dog, ink = embeddings.vectors[
        np.searchsorted(embeddings.known, hash_strings(pa.array(["cat", "dog", "ink"])))
    ]
    assert cat @ dog == pytest.approx(1) and abs(cat @ ink) < 0.5
    assert np.array_equal(
        learn_word_vectors(docs_df.repartition(5)).vectors, embeddings.vectors
    )


def test_pooling_does_not_truncate_long_text():
    vocab_hashes = np.sort(hash_strings(pa.array(["a", "b"])))
    embeddings = (
        np.random.default_rng(0).normal(size=(2 + SHAPES, 4)).astype(np.float32)
    )
    words = ["a"] * 9000 + ["b", "a"] * 500
    vectors = embeddings[
        np.searchsorted(vocab_hashes, hash_strings(pa.array(words)))
    ].astype(float)
    rms_diff = np.sqrt(np.square(np.diff(vectors, axis=0)).mean(axis=0))
    pooled = WordVectors(vocab_hashes, embeddings).pool(
        pa.array([" ".join(words), " "])
    )
    assert pooled[0] == pytest.approx(
        [*vectors.mean(axis=0), *vectors.std(axis=0), *rms_diff], abs=2e-3
    )
    assert not pooled[1].any()


def test_hidden_layer_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(1).normal(size=(6000, 2))
    labels = features[:, 0] * features[:, 1] > 0
    network = fit_network(features[:5000], labels[:5000], hidden_units=16, seed=0)
    assert ((network.logits(features[5000:]) > 0) == labels[5000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    true_logits = rng.normal(scale=2, size=20_000)
    labels = rng.random(len(true_logits)) < sigmoid(true_logits)
    assert fit_temperature(3 * true_logits, labels) == pytest.approx(3, rel=0.1)
    assert fit_temperature(true_logits[:0], labels[:0]) == pytest.approx(1)


def test_sample_respects_size_limit_and_skips_null_labels(spark):
    docs_df = create_documents_df(spark, make_documents(map(str, range(100))))
    labels_df = create_local_dataframe(
        spark,
        [(None, 1), (0, None), (1, 0), (1, 2), *((n, 1) for n in range(2, 100))],
        LABELS_SCHEMA,
    )
    assert labelled_sample(docs_df, labels_df, 30, seed=0).count() == 30
    assert dict(labelled_sample(docs_df, labels_df, 500, seed=0).collect()) == {
        "1": 2
    } | {str(n): 1 for n in range(2, 100)}


def test_classifies_unlabelled_texts_and_scores_edge_case_rows(
    spark, odd_docs, no_docs
):
    docs_df = create_documents_df(
        spark,
        make_documents(
            make_low_quality_text(n) if n % 4 == 0 else prose(n) for n in range(400)
        ),
    )
    model = train_quality_model(
        docs_df,
        create_local_dataframe(
            spark, [(n, int(n % 4 > 0)) for n in range(300)], LABELS_SCHEMA
        ),
    )
    scores = dict(score_quality(docs_df, model).collect())
    assert all((scores[n] > 0.5) == (n % 4 > 0) for n in range(300, 400))

    edge_rows = score_quality(odd_docs, model).collect()
    assert [row.doc_id for row in edge_rows] == [row[0] for row in EDGE_CASE_DOCUMENTS]
    assert all(0 <= row.score <= 1 for row in edge_rows)
    assert [
        edge_rows[1].score,
        edge_rows[2].score,
        edge_rows[8].score,
    ] == pytest.approx([edge_rows[0].score, edge_rows[0].score, edge_rows[7].score])
    assert score_quality(no_docs, model).collect() == []


def test_scores_default_to_half_without_labels(spark, odd_docs, no_docs):
    for corpus_df in (odd_docs, no_docs):
        model = train_quality_model(
            corpus_df, create_local_dataframe(spark, [(900, None)], LABELS_SCHEMA)
        )
        assert {row.score for row in score_quality(odd_docs, model).collect()} == {0.5}


def test_predicts_held_out_labels_without_leakage(spark, labelled_dir, tmp_path):
    scored = queries.quality_scores(spark, labelled_dir).toPandas()
    assert list(scored["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored["doc_id"]
    ]
    assert list(scored["predicted"]) == list(scored["score"] >= 0.3)
    labels = pd.read_parquet(f"{labelled_dir}/labels.parquet")
    held_out = scored[scored["held_out"]].merge(labels)
    assert (held_out["predicted"] == held_out["quality"]).mean() >= 0.95

    labels.loc[labels["doc_id"].isin(held_out["doc_id"]), "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{labelled_dir}/documents.parquet")
    assert queries.quality_scores(spark, str(tmp_path)).toPandas().equals(scored)
