"""Test that results are unchanged when all cached blocks and shuffle output are lost between a query's actions."""

import pytest

from tests.faults import simulate_executor_loss
from tests.support import assert_rows, rows
from tillmark.queries import customers, measures, models


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "query",
    [
        customers.rfm_scores_by_country,
        measures.monetary_concentration,
        models.kmeans_fit,
    ],
)
def test_query_recovers_from_executor_loss(spark, odd_dir, monkeypatch, query):
    expected = rows(query(spark, odd_dir))
    dataframe_class = type(spark.range(0))
    executor_losses = []

    def inject_executor_loss_after(action):
        def wrapper(*args, **kwargs):
            result = action(*args, **kwargs)
            executor_losses.append(simulate_executor_loss(spark))
            return result

        return wrapper

    for name in ("checkpoint", "toArrow", "collect"):
        monkeypatch.setattr(
            dataframe_class,
            name,
            inject_executor_loss_after(getattr(dataframe_class, name)),
        )
    result = query(spark, odd_dir)
    assert executor_losses
    assert_rows(result, expected)
