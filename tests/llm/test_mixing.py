"""Test Sainte-Lague apportionment against a sequential reference, and check data mixing invariants."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    make_documents,
    prose,
    words_of,
)
from tests.support import rows
from tillmark import InputError
from tillmark.llm import queries
from tillmark.llm.apportionment import sainte_lague
from tillmark.llm.mixing import (
    MixConfig,
    assemble_mix,
    assign_cyclic_weights,
    measure_sizes,
    plan_mix,
    shard_quotas,
    source_targets,
)
from tillmark.sources.tables import create_local_dataframe

WEIGHTS_SCHEMA = "source string, weight double"


def reference_sainte_lague(votes: dict, total_seats: int) -> Counter:
    seats = Counter()
    for _ in range(total_seats):
        seats[
            max(
                sorted(votes),
                key=lambda party: Fraction(votes[party]) / (2 * seats[party] + 1),
            )
        ] += 1
    return seats


def assert_valid_plan(plan_pdf, config: MixConfig = MixConfig()) -> None:
    assert (plan_pdf["taken"] <= config.max_epochs * plan_pdf["size"]).all()
    for _, source_pdf in plan_pdf.groupby("source", dropna=False):
        assert set(source_pdf["source_size"]) == {source_pdf["size"].sum()}
        assert (
            abs(source_pdf["taken"].sum() - source_pdf["target"].iloc[0])
            <= config.block_words
        )
        epochs = (source_pdf["taken"] / source_pdf["size"]).dropna()
        assert epochs.empty or epochs.max() - epochs.min() <= 1


@pytest.fixture(scope="module")
def docs(spark):
    doc_counts = {"big": 200, "middle": 60, "small": 5}
    documents = [
        row
        for i, (source, count) in enumerate(doc_counts.items())
        for row in make_documents(
            (prose(1000 * i + n, 30 + n % 41) for n in range(count)),
            1000 * i,
            source=source,
        )
    ]
    return create_documents_df(spark, documents)


def test_sainte_lague_matches_reference(spark):
    rng = random.Random(8)
    votes = dict(
        enumerate(
            [
                53_000,
                24_000,
                23_000,
                300,
                300,
                100,
                0,
                *(rng.randrange(5000) for _ in range(20)),
            ]
        )
    )
    seat_totals = [0, 1, 7, 100, 333, 1000]
    allocations = sainte_lague(
        create_local_dataframe(spark, votes.items(), "party int, votes double"),
        seat_totals,
    ).collect()
    for total in seat_totals:
        assert Counter(
            {row.party: row.seats for row in allocations if row.house == total}
        ) == reference_sainte_lague(votes, total)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sizes_df = create_local_dataframe(
        spark,
        [(name,) for name in (None, "b", "B", "é", "a10", "a2", "b")],
        "source string",
    )
    assert dict(assign_cyclic_weights(sizes_df, (1, 2, 3)).collect()) == {
        "B": 1,
        "a10": 2,
        "a2": 3,
        "b": 1,
        "é": 2,
        None: 3,
    }


def test_redistributes_budget_until_no_source_exceeds_capacity(spark):
    word_counts = [("a", 10), ("b", 100), ("c", 400), (None, 390), ("e", 100)]
    sizes_df = create_local_dataframe(spark, word_counts, "source string, size bigint")
    weights = [
        ("a", 5),
        ("b", 1),
        ("b", 2),
        ("c", 1),
        (None, 1),
        ("e", float("nan")),
        ("absent", 9),
    ]

    def collect_targets(config: MixConfig) -> dict:
        targets_df = source_targets(
            sizes_df, create_local_dataframe(spark, weights, WEIGHTS_SCHEMA), config
        )
        return dict(targets_df.select("party.source", "target").collect())

    assert collect_targets(MixConfig()) == {
        "a": 30,
        "b": 300,
        "c": 335,
        None: 335,
        "e": 0,
    }
    assert collect_targets(MixConfig(budget_share=10)) == {
        "a": 30,
        "b": 300,
        "c": 1200,
        None: 1170,
        "e": 0,
    }


def test_shards_meet_quotas_and_match_source_text(spark, docs):
    config = MixConfig(block_words=32, shards=5)
    sizes_df = measure_sizes(docs)
    weights_df = create_local_dataframe(
        spark, [("big", 10), ("middle", 9), ("small", 1)], WEIGHTS_SCHEMA
    )
    targets_df = source_targets(sizes_df, weights_df, config)
    targets = dict(targets_df.select("party.source", "target").collect())
    total_blocks = round(sum(targets.values()) / 32)
    cumulative_quotas = [
        reference_sainte_lague(targets, total_blocks * num_shards // 5)
        for num_shards in range(6)
    ]
    expected = {
        (name, shard): cumulative_quotas[shard + 1][name]
        - cumulative_quotas[shard][name]
        for name in targets
        for shard in range(5)
    }
    assert {
        (row.party.source, row.shard): row.blocks
        for row in shard_quotas(targets_df, config).collect()
    } == expected

    plan_df = plan_mix(sizes_df, weights_df, config)
    assert_valid_plan(plan_df.toPandas(), config)
    original_texts = dict(docs.select("doc_id", "text").collect())
    word_counts = Counter()
    for row in assemble_mix(docs, plan_df).collect():
        assert (
            words_of(row.text)
            == words_of(original_texts[row.doc_id])[row.first_word :][: row.taken]
        )
        assert row.text in original_texts[row.doc_id] and row.n_chars == len(row.text)
        word_counts[row.source, row.shard] += len(words_of(row.text))
    assert word_counts == {
        source_shard: 32 * quota for source_shard, quota in expected.items()
    }


def test_plan_depends_on_seed_but_not_partitioning(spark, docs, many_partitions):
    weights_df = create_local_dataframe(
        spark, [("big", 1), ("middle", 1), ("small", 1)], WEIGHTS_SCHEMA
    )

    def collect_plan(docs_df, seed: int) -> list[tuple]:
        return rows(plan_mix(measure_sizes(docs_df), weights_df, MixConfig(seed=seed)))

    assert (
        collect_plan(docs, 2)
        != collect_plan(docs, 1)
        == collect_plan(docs.repartition(7), 1)
    )


def test_handles_edge_case_inputs(odd_docs, no_docs):
    plan_df = queries.standard_mix(odd_docs)
    assert plan_df.count() == len(set(EDGE_CASE_DOCUMENTS))
    assert_valid_plan(plan_df.toPandas())
    mixed_rows = assemble_mix(
        odd_docs.withColumn("taken", lit("mine")), plan_df
    ).collect()
    planned_words = plan_df.toPandas()["taken"].sum()
    assert (
        sum(row.taken for row in mixed_rows)
        == sum(len(words_of(row.text)) for row in mixed_rows)
        == planned_words
    )
    assert all(
        row[name] == f"my {name}" for row in mixed_rows for name in CLASHING_COLUMNS
    )
    assert (
        rows(
            queries.standard_mix(odd_docs.where("text IS NULL")),
            "size",
            "target",
            "taken",
        )
        == [(0, 0.0, 0)] * 2
    )
    assert assemble_mix(no_docs, queries.standard_mix(no_docs)).collect() == []
    with pytest.raises(InputError):
        MixConfig(block_words=0)


def test_query_produces_valid_plan_on_sample_data(spark, sample_dir):
    plan_pdf = queries.source_mix(spark, sample_dir).toPandas()
    assert_valid_plan(plan_pdf)
    word_counts = {
        row.doc_id: len(words_of(row.text))
        for row in queries.read_corpus_table(spark, sample_dir).collect()
    }
    assert dict(zip(plan_pdf["doc_id"], plan_pdf["size"])) == word_counts
    assert plan_pdf.groupby("source")["target"].first().sum() == pytest.approx(
        sum(word_counts.values())
    )
