"""Test that invoice line deduplication bounds partition sizes and matches a plain groupBy."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name, spark_partition_id

from tests.support import assert_rows, executed_plan, rows
from tillmark.functions.lines import LINE_COLUMNS
from tillmark.operators import cleaning, customers, findings, validation
from tillmark.plans.customer_merge import CustomerMerge
from tillmark.plans.exports import export_clean_lines


def invoice_lines(spark, invoice_expr: str = "n div 10") -> DataFrame:
    """Generate 4,000 distinct invoice lines plus 400 duplicates received a month later."""
    ids_df = spark.range(0, 4400, 1, 2).selectExpr("id", "id % 4000 AS n")
    return ids_df.selectExpr(
        f"string(nullif({invoice_expr}, 7)) AS invoice_no",
        "string(n) AS stock_code",
        "if(n % 9 = 0, NULL, 'mug') AS description",
        "int(n % 20 - 1) AS quantity",
        "make_timestamp_ntz(2011, 1 + n div 2000, 1, 0, 0, 0) AS invoice_date",
        "cast(2.5 AS decimal(12, 2)) AS unit_price",
        f"string(nullif(({invoice_expr}) % 50, 3)) AS customer_id",
        "'Norway' AS country",
        "make_timestamp_ntz(2011, 1 + n div 2000 + id div 4000, 2, 0, 0, 0) AS received_at",
    )


@pytest.fixture
def assert_dealt_by_invoice(spark, monkeypatch, capsys):
    """Assert that input above LINES_PER_TASK is shuffled by invoice without pre-aggregation and gives the same rows."""

    def check(operator) -> str:
        expected = rows(operator(invoice_lines(spark)))
        monkeypatch.setattr(cleaning, "LINES_PER_TASK", 500)
        result_df = operator(invoice_lines(spark))
        plan = executed_plan(result_df, capsys)
        assert re.search(
            r"hashpartitioning\(customer_id#\d+, invoice_no#.*REPARTITION_BY_NUM.*\n.*Project",
            plan,
        )
        assert_rows(result_df, expected)
        return plan

    return check


@pytest.mark.parametrize("invoice", ["n div 10", "if(n % 4 = 0, 7, n div 10)"])
def test_aggregate_duplicates_bounds_partition_size(
    spark, monkeypatch, many_partitions, invoice
):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 150)
    lines_df = invoice_lines(spark, invoice)
    grouped_df = cleaning.aggregate_duplicates(lines_df, LINE_COLUMNS)
    assert_rows(grouped_df, rows(lines_df.groupBy(*LINE_COLUMNS).count()))
    assert (
        max(
            size
            for _, size in grouped_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 300
    )


def test_net_clean_lines_partitions_by_invoice(assert_dealt_by_invoice):
    assert_dealt_by_invoice(lambda df: cleaning.net_clean_lines(df, "country"))


def test_unseen_lines_partitions_by_invoice(spark, assert_dealt_by_invoice, tmp_path):
    assert_dealt_by_invoice(CustomerMerge(spark, str(tmp_path)).unseen_lines)


def test_classify_lines_partitions_by_invoice(assert_dealt_by_invoice):
    assert_dealt_by_invoice(cleaning.classify_lines)


def test_export_writes_each_invoice_to_one_file(
    spark, monkeypatch, many_partitions, tmp_path
):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 500)
    report_df = export_clean_lines(invoice_lines(spark), str(tmp_path))
    assert rows(report_df, "invoice_month", "row_count") == [
        ("2011-01", 1800),
        ("2011-02", 1800),
    ]
    exported_df = spark.read.csv(str(tmp_path / "clean_lines.csv"), header=True)
    assert exported_df.select("invoice_no", input_file_name()).distinct().count() == 400


def test_headline_findings_partitions_by_invoice(assert_dealt_by_invoice):
    columns = *cleaning.PURCHASE_COLUMNS, "country"
    assert_dealt_by_invoice(
        lambda df: findings.headline_findings(cleaning.deduplicate_lines(df, *columns))
    )


def test_duplicate_lines_scales_partition_count_with_input_size(spark, monkeypatch):
    expected = rows(cleaning.duplicate_lines(invoice_lines(spark)))
    partition_counts = []
    materialize = cleaning.materialize
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 200)
    monkeypatch.setattr(
        cleaning,
        "materialize",
        lambda df: partition_counts.append(df.rdd.getNumPartitions())
        or materialize(df),
    )
    assert_rows(cleaning.duplicate_lines(invoice_lines(spark)), expected)
    assert len(expected) == 400 and partition_counts[0] >= 22


def test_recount_partitions_by_invoice(spark, assert_dealt_by_invoice):
    customers_df = customers.build_customers(
        cleaning.eligible_lines(invoice_lines(spark))
    )
    assert_dealt_by_invoice(lambda df: validation.recount(customers_df, df))


def test_late_reconciliation_partitions_by_invoice(assert_dealt_by_invoice):
    assert_dealt_by_invoice(customers.late_reconciliation)


def test_quality_audit_partitions_by_invoice(assert_dealt_by_invoice):
    assert_dealt_by_invoice(cleaning.quality_audit)
