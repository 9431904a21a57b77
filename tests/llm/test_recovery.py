"""Test that results are unchanged when all shuffle output is lost between the steps of an operator."""

import pytest

from tests.faults import simulate_executor_loss
from tests.llm.corpus import create_documents_df, make_document, prose
from tests.support import assert_rows, rows
from tillmark.llm.language_model import score_with_backoff
from tillmark.llm.line_chunks import dedup_lines
from tillmark.llm.near_duplicates import group_near_duplicates
from tillmark.llm.queries import standard_mix


@pytest.mark.parametrize(
    "operator", [dedup_lines, score_with_backoff, group_near_duplicates, standard_mix]
)
def test_operator_recovers_from_executor_loss(spark, monkeypatch, operator):
    docs_df = create_documents_df(
        spark,
        [
            make_document(n, f"{prose(n % 9)}\nend{n % 20}", source=str(n % 3))
            for n in range(40)
        ],
    )
    expected = rows(operator(docs_df))
    original_checkpoint = type(docs_df).checkpoint
    executor_losses = []

    def checkpoint_with_executor_loss(df):
        simulate_executor_loss(spark)
        checkpointed_df = original_checkpoint(df)
        executor_losses.append(simulate_executor_loss(spark))
        return checkpointed_df

    monkeypatch.setattr(type(docs_df), "checkpoint", checkpoint_with_executor_loss)
    assert_rows(operator(docs_df), expected)
    assert executor_losses
