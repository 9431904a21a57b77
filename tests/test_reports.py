"""Property checks for queries whose results are approximate or not fully specified by a SQL reference."""

import re
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests.brute_force import parse_csv
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import (
    assert_rows,
    customer,
    line,
    rows,
    run_sql,
    table,
    write_tables,
)
from tillmark import AcceptanceError, InputError
from tillmark.operators import cleaning, validation
from tillmark.operators.customers import build_customers
from tillmark.plans import exports
from tillmark.queries import clusters, customers, lines, measures, models
from tillmark.queries.customers_sql import CUSTOMER_COLUMNS, CUSTOMER_CTES
from tillmark.sources.tables import read_table


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def query_customer_tables(data_dir: str, statement: str) -> list[tuple]:
    return rows(run_sql(data_dir, f"WITH {CUSTOMER_CTES} {statement}"))


def test_findings_match_sql_and_include_values_in_text(spark, tables):
    expected = query_customer_tables(
        tables,
        """(SELECT 'Q01-I1', invoice_month, sum(amount)::DOUBLE FROM clean GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 1)
        UNION ALL (SELECT 'Q01-I2', invoice_month, sum(amount) FROM clean GROUP BY 2 ORDER BY 3, 2 LIMIT 1)
        UNION ALL (SELECT 'Q02-I1', country, 100 * sum(amount) / sum(sum(amount)) OVER () FROM clean
            WHERE country IS NOT NULL GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 1)
        UNION ALL SELECT 'Q02-I2', 'countries', count(DISTINCT country) FROM clean
        UNION ALL SELECT 'Q04-I1', 'exceptions', count(*) FROM exceptions
        UNION ALL (SELECT 'Q06-I2', customer_id, monetary FROM customers ORDER BY 3 DESC, 2 LIMIT 1)""",
    )
    findings_df = lines.analysis_findings(spark, tables)
    assert_rows(findings_df.drop("wording"), expected)
    for _, subject, value, wording in findings_df.collect():
        assert subject in wording
        [reported] = re.findall(
            r" (\d+) " if subject in ("countries", "exceptions") else r" (\d+\.\d\d)\b",
            wording,
        )
        assert float(reported) == pytest.approx(round(value, 2), rel=1e-15)


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    counts_sql = "count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS customers FROM clean"
    exact = query_customer_tables(
        tables,
        f"""SELECT 'month', invoice_month, {counts_sql} GROUP BY 2
        UNION ALL SELECT 'all', 'all', {counts_sql} HAVING count(*) > 0
        UNION ALL SELECT 'country', country, {counts_sql} WHERE country IS NOT NULL GROUP BY 2""",
    )
    estimated = {
        row[:2]: row[2:] for row in rows(lines.approx_distinct_counts(spark, tables))
    }
    assert estimated == {row[:2]: pytest.approx(row[2:], rel=0.05) for row in exact}


def test_spot_check_selects_boundary_and_random_customers(spark, tables):
    rows_by_id = {
        row[0]: row
        for row in query_customer_tables(
            tables, f"SELECT {CUSTOMER_COLUMNS} FROM customers"
        )
    }
    checks = {
        role: values for role, *values in rows(customers.rfm_spot_check(spark, tables))
    }
    assert all(values == [*rows_by_id[values[0]], "PASS"] for values in checks.values())
    assert len(checks) == (5 if rows_by_id else 0)
    if rows_by_id:
        ids = sorted(rows_by_id)
        random_id = checks.pop("RANDOM_STATE_42")[0]
        expected = {
            "MIN_CUSTOMER_ID": min(filter(str.isdigit, ids), key=int),
            "MAX_CUSTOMER_ID": max(filter(str.isdigit, ids), key=int),
            "MAX_FREQUENCY": max(
                ids, key=lambda customer_id: rows_by_id[customer_id][3]
            ),
            "MAX_MONETARY": max(
                ids, key=lambda customer_id: rows_by_id[customer_id][4]
            ),
        }
        assert {
            role: values[0] for role, values in checks.items()
        } == expected and random_id not in expected.values()


def test_recount_flags_mismatched_missing_and_unexpected_customers(spark):
    raw_df = table(
        spark,
        "invoice_lines",
        [line(customer=name) for name in ("right", "wrong", "absent")],
    )
    bad_monetary = expr("monetary + if(customer_id = 'wrong', 0.01, 0)")
    corrupted_df = (
        build_customers(cleaning.eligible_lines(raw_df))
        .withColumn("monetary", bad_monetary)
        .replace("absent", "invented")
    )
    statuses = dict(
        rows(
            validation.recount(corrupted_df, raw_df), "customer_id", "validation_status"
        )
    )
    assert statuses == {
        "right": "PASS",
        "wrong": "FAIL",
        "absent": "FAIL",
        "invented": "FAIL",
    }


def test_acceptance_matrix_counts_a_row_under_every_failed_check(
    spark, tmp_path, empty_dir
):
    rfm_rows = [
        customer("fine", 1, 1, 5, last="2024-06-01 23:00"),
        customer("fine", 2, 1, 5, last="2024-05-31 01:00"),
        customer("undated", 9, 1, 5, last=None),
        customer("blank", None, None, None),
        customer("impossible", -1, 0, 5),
    ]
    data_dir = write_tables(tmp_path, customer_rfm=rfm_rows)
    matrix_df = measures.rfm_acceptance_matrix(spark, data_dir, expected_customers=5)
    assert [count for _, count in rows(matrix_df, "check_id", "offending_rows")] == [
        0,
        1,
        2,
        2,
        2,
        1,
        1,
    ]
    assert rows(matrix_df.where("status = 'PASS'"), "check_id") == [("RFM-01",)]
    assert (
        rows(measures.rfm_acceptance_matrix(spark, empty_dir), "status")
        == [("PASS",)] * 6
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"], indirect=True)
def test_monthly_csv_export_round_trips(spark, tables):
    expected = query_customer_tables(
        tables,
        """SELECT invoice_month, count(*), 9, count(DISTINCT nullif(customer_id, '')), sum(amount)::DOUBLE,
            coalesce(sum(length(description)), 0)::BIGINT, 'PASS' FROM clean GROUP BY 1""",
    )
    assert_rows(
        lines.csv_export_read_back(spark, tables)
        .where("size_bytes > 0")
        .drop("size_bytes"),
        expected,
    )


def test_export_overwrites_previous_output_with_portable_csv(spark, tmp_path: Path):
    exports.export_clean_lines(
        table(spark, "invoice_lines", [line(sold="2020-01-01")]), str(tmp_path)
    )
    edge_case_df = table(
        spark, "invoice_lines", [line(text=text) for text in EDGE_CASE_TEXTS]
    )
    exports.export_clean_lines(edge_case_df, str(tmp_path))
    part_files = (tmp_path / "clean_lines.csv").glob("*/*.csv")
    texts = [
        record["description"] or ""
        for part in part_files
        for record in parse_csv(part.read_bytes())[1]
    ]
    assert sorted(texts) == sorted(text or "" for text in EDGE_CASE_TEXTS)
    with pytest.raises(InputError, match="no clean lines"):
        exports.export_clean_lines(
            table(spark, "invoice_lines", [line(quantity=0)]), str(tmp_path)
        )


def test_baseline_summarizes_each_delivery_date(spark, tables):
    expected = run_sql(
        tables,
        """SELECT received_at::DATE, count(*), count(DISTINCT customer_id), min(invoice_date), max(invoice_date)
        FROM invoice_lines GROUP BY 1""",
    )
    assert_rows(
        lines.input_baseline_record(spark, tables).drop("fingerprint"), rows(expected)
    )


def test_baseline_ignores_order_and_partitioning_but_detects_data_changes(
    spark, tmp_path
):
    def line_on_day(day: int, **fields) -> tuple:
        return line(received=f"2024-02-0{day}", **fields)

    before = [
        line_on_day(1),
        line_on_day(1, quantity=2),
        line_on_day(2),
        line_on_day(3),
        line_on_day(4, text=None),
        line_on_day(5, text=None, product="x"),
        line_on_day(6),
    ]
    after = [
        line_on_day(1, quantity=2),
        line_on_day(1),
        *[line_on_day(2)] * 3,
        line_on_day(3, price="1.01"),
        line_on_day(4, text=""),
    ]
    after += [line_on_day(5, text="x", product=None), line_on_day(7)]
    baseline = exports.record_baseline(
        table(spark, "invoice_lines", before), str(tmp_path)
    )
    exports.require_unchanged(
        table(spark, "invoice_lines", before[::-1]).repartition(3), str(tmp_path)
    )
    changed_dates = rows(
        cleaning.find_changed_days(table(spark, "invoice_lines", after), baseline),
        "delivery_date",
    )
    assert [date.day for (date,) in changed_dates] == [2, 3, 4, 5, 6, 7]
    with pytest.raises(AcceptanceError, match="has changed"):
        exports.require_unchanged(table(spark, "invoice_lines", after), str(tmp_path))


def test_evidence_summary_is_written_as_text(spark, tmp_path: Path):
    data_dir = write_tables(
        tmp_path / "in",
        invoice_lines=[line(), line(), line("2", "b", sold="2024-03-01")],
    )
    customers.rfm_evidence_summary(spark, data_dir, str(tmp_path))
    output_lines = "".join(
        part.read_text() for part in tmp_path.glob("evidence_summary.txt/part-*")
    ).splitlines()
    assert {
        "INPUT_ROWS = 2",
        "INPUT_CUSTOMERS = 2",
        "REFERENCE_DATE = 2024-03-02 00:00:00",
    } <= set(output_lines)


def test_saved_cluster_size_matrix_has_one_column_per_model(spark, tmp_path: Path):
    labels = [(str(n), "c", k, 42, n % k) for k in (2, 3) for n in range(7)]
    clusters.cluster_size_matrix(
        spark, write_tables(tmp_path / "in", cluster_labels=labels), str(tmp_path)
    )
    saved_df = spark.read.csv(
        str(tmp_path / "cluster_size_matrix.csv"), header=True, inferSchema=True
    )
    assert rows(saved_df) == [(0, 4, 3), (1, 3, 2), (2, None, 2)]


def test_rows_without_finite_features_are_quarantined(spark, odd_dir, tmp_path: Path):
    models.nearest_center_assignment(spark, odd_dir, str(tmp_path))
    assert set(pd.read_parquet(tmp_path / "set_aside.parquet")["customer_id"]) == {
        "58",
        "59",
    }


def test_saved_decisions_match_selected_models(spark, sample_dir, tmp_path: Path):
    selected_df = clusters.model_selection(spark, sample_dir, str(tmp_path)).where(
        "selection_status = 'SELECTED'"
    )
    decisions_df = spark.read.parquet(str(tmp_path / "model_decisions.parquet"))
    model_key = ("search_id", "candidate", "k")
    assert (
        rows(decisions_df.where("decision_rule IS NOT NULL"), *model_key)
        == rows(selected_df, *model_key)
        != []
    )


def test_customer_in_two_clusters_fails_assignment_validation(spark, tmp_path: Path):
    labels = [("a", "c", 2, 0, 0), ("a", "c", 2, 0, 1)]
    rfm_rows = [customer(name, 1, 1, 1) for name in "ab"]
    result_df = clusters.assignment_acceptance(
        spark, write_tables(tmp_path, cluster_labels=labels, customer_rfm=rfm_rows)
    )
    assert rows(result_df) == [("c", 2, 0, 2, 1, 1, 0, 0, 0, "FAIL")]
