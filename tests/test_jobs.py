"""Test batch job outputs, failure handling and recovery."""

import shutil
from decimal import Decimal
from pathlib import Path

import pandas as pd
import pytest

from tests import brute_force
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    assert_rows,
    at,
    customer,
    line,
    queries_with_sql,
    rows,
    run_sql,
    write_tables,
)
from tillmark import AcceptanceError, InputError
from tillmark.operators.scaling import CANDIDATES
from tillmark.plans import analysis, questions, segmentation
from tillmark.plans.cleaning import run_cleaning
from tillmark.plans.clustering import run_cluster_search
from tillmark.plans.features import run_features
from tillmark.plans.run import Baseline, JobRun, read_acceptance
from tillmark.queries import (
    clusters_sql,
    customers,
    customers_sql,
    handovers,
    measures_sql,
    models,
)
from tillmark.queries.lines import analysis_questions_job, question_input_registry
from tillmark.sources.schemas import TABLE_SCHEMAS
from tillmark.sources.tables import create_local_dataframe, read_table


def read_csv_output(path: Path) -> pd.DataFrame:
    return pd.concat(
        pd.read_csv(part, float_precision="round_trip")
        for part in sorted(path.rglob("part-*.csv"))
    )


def log(
    output_dir: Path, job: str, filename: str = "execution_log.txt"
) -> dict[str, str]:
    return dict(
        entry.split(" = ", 1)
        for entry in (output_dir / "logs" / job / filename).read_text().splitlines()
    )


@pytest.fixture(scope="module")
def segmented(spark, sample_dir, tmp_path_factory) -> Path:
    """Run the pipeline on the sample tables, fail its third stage, resume it and return the output directory."""
    output_dir = tmp_path_factory.mktemp("segmented")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        AcceptanceError, match="monthly_trends.csv is empty"
    ):
        patch.setattr(
            analysis.sales, "monthly_trends", lambda clean_df: clean_df.limit(0)
        )
        segmentation.run_segmentation(spark, sample_dir, str(output_dir))
    assert (
        log(output_dir, "analysis")["STATUS"] == "FAIL"
        and not (output_dir / "logs/clustering").exists()
    )
    assert segmentation.run_segmentation(spark, sample_dir, str(output_dir)) == [
        "analysis",
        "clustering",
    ]
    return output_dir


def test_every_stage_writes_audit_logs(segmented):
    for stage in segmentation.STAGES:
        assert log(segmented, stage)["EXCEPTION"] == "NONE"
        assert log(segmented, stage, "acceptance_summary.txt")["STATUS"] == "PASS"
        assert read_csv_output(segmented / "logs" / stage / "input_verification.csv")[
            "unchanged"
        ].all()
        assert set(
            read_csv_output(segmented / "logs" / stage / "acceptance_matrix.csv")[
                "status"
            ]
        ) == {"PASS"}
        outputs_pdf = read_csv_output(
            segmented / "logs" / stage / "output_verification.csv"
        )
        assert all(
            (segmented / path / "_SUCCESS").exists()
            for path in outputs_pdf["file_path"]
        )


def test_segments_fit_scaled_customer_features(spark, sample_dir, segmented):
    segments_df = models.segmentation_end_to_end(spark, sample_dir, str(segmented))
    columns = "customer_id", "recency", "frequency", "monetary"
    assert_rows(
        segments_df.select(*columns),
        rows(run_sql(sample_dir, customers_sql.RFM_TABLE), *columns),
    )
    tables_dir = str(segmented / "tables")
    scaled_df = read_table(spark, tables_dir, "scaled_features")
    assert_rows(
        scaled_df,
        rows(run_sql(tables_dir, measures_sql.SCALING_CANDIDATES), *scaled_df.columns),
    )
    segments_pdf = segments_df.toPandas()
    [(candidate, k)] = set(zip(segments_pdf["candidate"], segments_pdf["k"]))
    features = (
        brute_force.points_by_candidate(tables_dir)[candidate]
        .loc[segments_pdf["customer_id"]]
        .to_numpy()
    )
    assert set(segments_pdf["cluster_id"]) == set(range(k))
    brute_force.assert_good_centers(
        features, brute_force.means(features, segments_pdf["cluster_id"].to_numpy())
    )


def test_model_selection_is_reproducible_from_stored_metrics(segmented, tmp_path):
    matrix_pdf = read_csv_output(segmented / "tables/selection_matrix.csv")
    matrix_pdf[list(TABLE_SCHEMAS["search_metrics"])].to_parquet(
        tmp_path / "search_metrics.parquet", index=False
    )
    expected = rows(
        run_sql(str(tmp_path), clusters_sql.MODEL_SELECTION),
        "candidate",
        "k",
        "selection_status",
    )
    assert sorted(
        zip(matrix_pdf["candidate"], matrix_pdf["k"], matrix_pdf["selection_status"])
    ) == sorted(expected)
    row_counts = dict(
        kmeans_metrics=27,
        elbow_candidates=27,
        shortlist_refits=42,
        ari_matrix=294,
        model_decision=1,
    )
    assert {
        name: len(read_csv_output(segmented / f"tables/{name}.csv"))
        for name in row_counts
    } == row_counts


def test_customer_tables_are_sorted_by_customer_id(segmented):
    tables_dir = segmented / "tables"
    partition_dirs = list(tables_dir.glob("scaled_features.parquet/candidate=*"))
    assert len(partition_dirs) == 3
    for folder in (
        tables_dir / "customer_rfm.parquet",
        tables_dir / "customer_scores.parquet",
        *partition_dirs,
    ):
        assert pd.concat(map(pd.read_parquet, sorted(folder.glob("part-*"))))[
            "customer_id"
        ].is_monotonic_increasing


def test_rerun_skips_accepted_stages(spark, sample_dir, segmented):
    assert segmentation.run_segmentation(spark, sample_dir, str(segmented)) == []


def test_stage_rejects_stale_or_modified_tables(
    spark, sample_dir, odd_dir, segmented, tmp_path
):
    copy_dir = shutil.copytree(segmented, tmp_path / "copy")
    with pytest.raises(AcceptanceError, match="needs an accepted run of cleaning"):
        segmentation.run_segmentation(spark, odd_dir, str(copy_dir), stage="features")
    part = next((copy_dir / "tables/customer_rfm.parquet").glob("part-*"))
    shutil.copy(part, part.with_name("part-again.parquet"))
    with pytest.raises(InputError, match="customer_rfm misses its baseline: rows"):
        segmentation.run_segmentation(
            spark, sample_dir, str(copy_dir), stage="clustering"
        )
    with pytest.raises(AcceptanceError, match="no accepted segmentation"):
        segmentation.read_segments(spark, str(copy_dir))


def test_analysis_control_totals(spark, tmp_path):
    # Exclude the highest-spending customer, whose spend would mask every other line in the totals.
    lines = [row for row in EDGE_CASE_TABLES["invoice_lines"] if "rich" not in row]
    data_dir = write_tables(tmp_path / "in", invoice_lines=lines)
    run_sql(data_dir, customers_sql.RFM_TABLE).to_pandas().to_parquet(
        f"{data_dir}/customer_rfm.parquet"
    )
    expected = []
    for name, column in analysis.CONTROL_COLUMNS.items():
        values = run_sql(data_dir, queries_with_sql()[name][1])[column].to_pandas()
        expected.append((name, len(values), float(values.sum())))
    assert_rows(
        analysis_questions_job(spark, data_dir, str(tmp_path)).drop("question_id"),
        expected,
    )
    chart_paths = read_csv_output(tmp_path / "tables/figure_registry.csv").set_index(
        "chart_type"
    )["data_path"]
    assert len(chart_paths) == 8 and all(
        len(read_csv_output(tmp_path / path)) for path in chart_paths
    )
    assert (
        read_csv_output(tmp_path / chart_paths["boxplot"])["whisker_high"].notna().all()
    )
    assert (
        read_csv_output(tmp_path / "tables/question_registry.csv")[
            ["input_columns", "operation"]
        ]
        .notna()
        .all(axis=None)
    )


def test_very_large_revenues_are_compared_exactly(spark, tmp_path):
    def get_failed_checks(country_revenue: str) -> list[str]:
        run = JobRun(spark, "job", str(tmp_path), str(tmp_path))
        total = Decimal("1e15")
        float_totals = [
            ("monthly_trends", 1e15),
            ("country_contribution", 1e15 + 0.125),
            ("monetary_concentration", 1e15),
        ]
        controls_df = create_local_dataframe(
            spark,
            [*float_totals, ("score_profile", 1)],
            "table_name string, control_total double",
        )
        exact_totals = dict.fromkeys(dict(float_totals), total) | {
            "country_contribution": Decimal(country_revenue)
        }
        analysis._reconcile_totals(
            run, controls_df.selectExpr("*", "1 AS row_count"), exact_totals
        )
        return [check for check, _, status in run.checks if status != "PASS"]

    assert get_failed_checks("1000000000000000.00") == [] and get_failed_checks(
        "1000000000000000.01"
    ) == ["REVENUE"]


def test_question_registry_records_inputs_and_missing_values(
    spark, tmp_path, empty_dir
):
    lines = [
        line(),
        line(),
        line("2", "b", product=None, country=""),
        line(None, None, sold=None),
    ]
    data_dir = write_tables(
        tmp_path / "in", invoice_lines=[*lines, line("C3", country=None)]
    )
    registry = rows(question_input_registry(spark, data_dir, str(tmp_path)))
    assert [(row[1], *row[4:]) for row in registry] == [
        *[("clean", 3, 2)] * 2,
        ("eligible", 2, 1),
        ("exceptions", 1, 1),
        *[("customers", 2, 0)] * 2,
        ("scored_customers", 2, 0),
    ]
    assert registry[0][2] == [
        "invoice_date",
        "invoice_no",
        "transaction_amount",
    ] and all(row[3] for row in registry)
    stored_pdf = pd.read_parquet(tmp_path / "question_registry.parquet")
    assert set(stored_pdf["figure_id"]) == {f"FIG-Q0{n}" for n in range(1, 8)}
    assert (
        rows(question_input_registry(spark, empty_dir), "input_rows", "missing_values")
        == [(0, 0)] * 7
    )
    with pytest.raises(InputError, match="Q01 needs clean.invoice_date"):
        questions.input_completeness(
            {
                question.dataset: spark.range(1)
                for question in questions.QUESTIONS.values()
            }
        )


def test_invalid_precleaned_input_is_rejected_with_all_failures(spark, tmp_path):
    def to_eligible_rows(*lines: tuple) -> list[tuple]:
        return [(*row[:-1], row[3] * row[5]) for row in lines]

    valid_rows = to_eligible_rows(
        *(line(str(n), str(n), quantity=n) for n in range(1, 30))
    )
    invalid_rows = to_eligible_rows(
        line("C77", "15", quantity=-5), line(customer="16", sold=None)
    )
    data_dir = write_tables(tmp_path / "in", eligible_lines=valid_rows + invalid_rows)
    error_pattern = r"31 instead of 29; .*INVOICE_DATE \(1\), QUANTITY \(1\), TRANSACTION_AMOUNT \(1\), CANCELLATION \(1\)"
    for job in (run_features, analysis.run_analysis):
        with pytest.raises(InputError, match=error_pattern):
            job(
                spark,
                data_dir,
                str(tmp_path),
                {"eligible_lines": Baseline(rows=29)},
                cleaned=True,
            )


def test_recount_detects_stale_csv_features(spark, tmp_path):
    lines = [line(price="2.55"), line("2", "007")]
    customers.rfm_feature_job(
        spark, write_tables(tmp_path / "in", invoice_lines=lines), str(tmp_path), "csv"
    )
    row_counts = {"customer_rfm": 2, "customer_scores": 2, "scaled_features": 6}
    assert {
        name: len(read_csv_output(tmp_path / f"tables/{name}.csv"))
        for name in row_counts
    } == row_counts
    updated_dir = write_tables(
        tmp_path / "grown", invoice_lines=[*lines, line("3", "007")]
    )
    recount_df = customers.rfm_full_recount(
        spark, updated_dir, customers_dir=str(tmp_path / "tables")
    )
    assert rows(recount_df, "customer_id", "validation_status") == [
        ("007", "FAIL"),
        ("a", "PASS"),
    ]


def test_only_accepted_handovers_are_exported_and_rerun_is_idempotent(
    spark, odd_dir, tmp_path
):
    first_run = rows(handovers.handover_feature_job(spark, odd_dir, str(tmp_path)))
    assert (2, 1, [], 1, 0, 0.25 * 11, 0.0) in first_run and (
        4,
        0,
        ["NO_LINES", "ROWS", "CUSTOMERS"],
        *[None] * 4,
    ) in first_run
    assert_rows(
        handovers.handover_feature_job(spark, odd_dir, str(tmp_path)), first_run
    )
    for name, rows_per_customer in (
        ("handover_rfm", 1),
        ("handover_scores", 1),
        ("handover_scaled", 3),
    ):
        stored_pdf = read_csv_output(tmp_path / f"tables/{name}.csv")
        assert dict(stored_pdf["handover_id"].value_counts()) == {
            1: 12 * rows_per_customer,
            2: rows_per_customer,
        }
    assert sorted(
        read_csv_output(tmp_path / "tables/refused_handovers.csv")["handover_id"]
    ) == list(range(3, 14))


def test_incomplete_search_grid_is_reported(spark, tmp_path):
    recency_values = [0.0, 0.1, 5.0, 5.2]
    data_dir = write_tables(
        tmp_path / "in",
        customer_rfm=[customer(str(n), 1, 1, 1) for n in range(4)],
        scaled_features=[
            (str(n), name, x, 0.0, 0.0)
            for name in CANDIDATES
            for n, x in enumerate(recency_values)
        ],
    )
    segments_df = models.cluster_search_job(spark, data_dir, str(tmp_path))
    labels = [label for _, label in rows(segments_df, "customer_id", "cluster_id")]
    assert labels[0] == labels[1] != labels[3]
    checks = read_csv_output(
        tmp_path / "logs/clustering/acceptance_matrix.csv"
    ).set_index("check_id")["status"]
    missing = log(tmp_path, "clustering", "acceptance_summary.txt")[
        "MODELS_MISSING"
    ].split(", ")
    assert checks["FULL_GRID"] == "WARNING" and missing == [
        f"{name}/{k}" for name in CANDIDATES for k in range(4, 11)
    ]


def test_cluster_search_quarantines_customers_without_valid_features(
    spark, odd_dir, tmp_path
):
    segments_df = run_cluster_search(spark, odd_dir, str(tmp_path), k_values=[2, 3])
    assert {customer_id for (customer_id,) in rows(segments_df, "customer_id")} == set(
        map(str, range(58))
    )
    reasons = dict(
        pd.read_parquet(tmp_path / "tables/quarantined_customers.parquet").to_numpy()
    )
    assert [reasons[customer_id] for customer_id in ("58", "60", "007", "unknown")] == [
        "FEATURES_NOT_FINITE",
        "FEATURES_ABSENT",
        "FEATURES_ABSENT",
        "UNKNOWN_CUSTOMER",
    ]


def test_cleaning_rerun_overwrites_tables(spark, odd_dir, tmp_path):
    run_cleaning(spark, odd_dir, str(tmp_path))
    data_dir = write_tables(
        tmp_path / "in",
        invoice_lines=[line(), line(), line(customer=None), line(quantity=-1)],
    )
    assert rows(run_cleaning(spark, data_dir, str(tmp_path)), "copies") == [
        (1,),
        (1,),
        (2,),
    ]
    summary = log(tmp_path, "cleaning", "acceptance_summary.txt")
    expected = {
        "DUPLICATE_ROWS": "1",
        "CLEAN_LINES": "2",
        "ELIGIBLE_LINES": "1",
        "EXCEPTION_LINES": "1",
    }
    assert expected.items() <= summary.items()


def test_all_baseline_mismatches_are_reported_and_logged(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", invoice_lines=[line(), line(), line(invoice="2")]
    )
    with pytest.raises(
        InputError, match="rows 2 instead of 3, customers 1 instead of 2"
    ):
        run_features(
            spark,
            data_dir,
            str(tmp_path),
            {"eligible_lines": Baseline(rows=3, customers=2)},
        )
    assert log(tmp_path, "features")["EXCEPTION"].startswith("InputError")
    assert not (tmp_path / "tables/customer_rfm.parquet").exists()


def test_baseline_for_unknown_input_is_rejected(spark, odd_dir, tmp_path):
    with pytest.raises(InputError, match="does not read invoice_line,"):
        run_cleaning(spark, odd_dir, str(tmp_path), {"invoice_line": Baseline(rows=1)})


def test_input_modified_during_run_fails_integrity_check(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", invoice_lines=[line()])
    with pytest.raises(AcceptanceError, match="INPUT_INTEGRITY"), JobRun(
        spark, "job", data_dir, str(tmp_path)
    ) as run:
        run.open("invoice_lines")
        write_tables(tmp_path / "in", invoice_lines=[line(price="1.01")])
        run.finish({})
    assert read_acceptance(spark, str(tmp_path), "job") is None
    assert (
        log(tmp_path, "job", "acceptance_summary.txt")["FAILED_CHECKS"]
        == "INPUT_INTEGRITY"
    )


def test_job_cannot_overwrite_its_own_input(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables", invoice_lines=[line()])
    with pytest.raises(InputError, match="own input"), JobRun(
        spark, "job", data_dir, str(tmp_path)
    ) as run:
        [lines_df] = run.open("invoice_lines")
        run.publish("invoice_lines.parquet", lines_df).result()
