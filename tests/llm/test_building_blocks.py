"""Test tokenization, batching, salted joins, connected components and sketches against reference results."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.llm.corpus import words_of
from tests.support import executed_plan, rows
from tillmark.llm import sketches
from tillmark.llm.batches import slice_by_bytes
from tillmark.llm.components import connected_components
from tillmark.llm.joins import salted_join
from tillmark.llm.words import Words, hash_strings
from tillmark.sources.tables import create_local_dataframe

TEXTS = st.lists(
    st.text("ab é\x00 😀\t\n\x0b\x0c\r\x1c", max_size=30), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    tokens = words.vocabulary.take(words.ids).to_pylist()
    assert [
        tokens[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, texts))


@settings(deadline=None)
@given(TEXTS)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts):
    *_, hashes = Words.of(pa.array(texts)).ngram_hashes(3)
    ngrams = [
        tuple(words[max(i - 2, 0) : i + 1])
        for words in map(words_of, texts)
        for i in range(len(words))
    ]
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_hash_covers_full_string_and_is_independent_of_batch():
    strings = [
        "",
        "\x00",
        "a",
        "a\x00",
        "12345678abcdefgh",
        "abcdefgh12345678",
        "x" * 999 + "y",
        "x" * 1000,
    ]
    batch_hashes = hash_strings(pa.array(strings))
    assert len(set(batch_hashes)) == len(strings)
    assert [
        hash_strings(pa.array(["pad", value, "ding"])[1:2])[0] for value in strings
    ] == list(batch_hashes)


def test_slice_by_bytes_covers_all_texts_and_isolates_oversized_text():
    texts = pa.array(["a" * size for size in (100, 100, 5000, 100, 0, 0)])
    assert [(batch.start, batch.stop) for batch in slice_by_bytes(texts, 400)] == [
        (0, 2),
        (2, 3),
        (3, 6),
    ]


def test_salted_join_distributes_hot_key_without_losing_rows(
    spark, many_partitions, nothing_is_broadcast
):
    facts_df = spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 1000) AS key"
    )
    lookup_df = facts_df.groupBy("key").agg(
        count("*").alias("uses"), F.min("id").alias("first")
    )
    joined = (
        salted_join(facts_df, lookup_df, "key", spread_by="id")
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert rows(joined, "id", "first") == rows(
        facts_df.join(lookup_df, "key"), "id", "first"
    )
    assert max(Counter(joined["task"].to_pylist()).values()) < 2000


def test_salting_adds_no_extra_join(spark, nothing_is_broadcast, capsys):
    facts_df = spark.range(900).selectExpr(
        "id", "struct(if(id % 3 = 0, -1, id % 100) AS number) AS key"
    )
    lookup_df = facts_df.groupBy("key").agg(count("*").alias("uses"))
    joined_df = salted_join(facts_df, lookup_df, "key", spread_by="id")
    plan = executed_plan(joined_df, capsys)
    assert "salt" in plan and plan.count("Join") == 1 and "Broadcast" not in plan
    assert sorted(row.id for row in joined_df.collect()) == list(range(900))


def test_connected_components_of_long_chain_large_star_and_cycle(spark):
    chain = random.Random(1).sample(range(100, 164), 64)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 300)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
    ]
    expected = [
        (2, 1),
        (3, 1),
        *((node, 100) for node in range(101, 164)),
        *((node, 200) for node in range(201, 301)),
    ]
    assert (
        sorted(
            rows(
                connected_components(
                    create_local_dataframe(spark, edges, "one int, other int")
                )
            )
        )
        == expected
    )


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    values = np.append(np.random.default_rng(2).lognormal(0, 3, 3000), np.zeros(500))
    records = [("all", n % 7, value) for n, value in enumerate([*values, None])]
    df = create_local_dataframe(spark, records, "g string, part int, v double")
    merged_df = sketches.merge_sketches(
        sketches.build_sketches(df, ["g", "part"], "v"), ["g"]
    )
    assert rows(merged_df) == rows(sketches.build_sketches(df, ["g"], "v"))
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    estimates = sketches.sketch_quantiles(merged_df, ["g"], probabilities).first()
    assert estimates.weight == len(values)
    for name, probability in probabilities.items():
        exact = np.sort(values)[math.ceil(probability * len(values)) - 1]
        assert estimates[name] == pytest.approx(exact, rel=sketches.RELATIVE_ERROR)
