from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    with_clashing_columns,
)


@pytest.fixture
def labelled_dir(sample_dir) -> str:
    """Return the path to the smallest sample dataset with enough labels for training and evaluation."""
    return str(Path(sample_dir).with_name("sf0.01"))


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    """Edge cases: nulls in every column, blank and very long texts, duplicate rows and IDs, clashing column names."""
    return with_clashing_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return create_documents_df(spark, [])


@pytest.fixture
def nothing_is_broadcast(spark, monkeypatch):
    """Disable broadcast joins to force the shuffle joins used for large lookup tables."""
    monkeypatch.setattr("tillmark.llm.joins.MAX_BROADCAST_VALUES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
