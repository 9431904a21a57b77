"""Run the seven standard analysis questions and write their result tables and registries."""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from math import isclose

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, row_number, when

from tillmark.functions.lines import is_attributable
from tillmark.operators import (
    cleaning,
    diagnostics,
    exceptions,
    profiles,
    registries,
    sales,
)
from tillmark.operators.customers import (
    CUSTOMER_COLUMNS,
    build_customers,
    filter_valid_customers,
)
from tillmark.operators.interpretations import interpret_results
from tillmark.operators.relational import materialize_summary, union_all
from tillmark.operators.scoring import with_scores
from tillmark.plans import questions
from tillmark.plans.run import Baselines, JobRun
from tillmark.sources.scratch import materialize, stashed
from tillmark.sources.sinks import write_table

JOB = "analysis"
CLEANED_INPUTS = ("clean_lines", "eligible_lines", "exception_lines", "customer_rfm")

# Maps each result table to the column summed for its control total.
CONTROL_COLUMNS = {
    "monthly_trends": "revenue",
    "country_contribution": "revenue",
    "purchase_behavior_summary": "median_value",
    "exception_monthly_profile": "line_rows",
    "rfm_distribution_summary": "median_value",
    "rfm_spearman_matrix": "spearman",
    "monetary_concentration": "monetary",
    "score_profile": "customers",
}
_REVENUE_TABLES = ("monthly_trends", "country_contribution", "monetary_concentration")


@dataclass(frozen=True)
class _Datasets:
    clean: DataFrame
    eligible: DataFrame
    exceptions: DataFrame
    customers: DataFrame | None = None


def run_analysis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    baselines: Baselines | None = None,
    cleaned: bool = False,
    run_id: int = 1,
    owner: str | None = None,
) -> DataFrame:
    """Run the analysis on `invoice_lines`, or on the cleaning and feature job outputs if `cleaned` is set.

    Return each result table's row count and control total, computed by reading back the written data.
    """
    with JobRun(spark, JOB, input_dir, output_dir) as run:
        results, revenues = _write_results(run, _open_datasets(run, baselines, cleaned))
        verified_tables = {
            name for name, output in run.outputs().items() if output.status == "PASS"
        }
        control_totals = run.publish(
            "analysis_control_totals.csv", lambda: _compute_control_totals(results)
        )
        _write_registries(run, results, verified_tables, run_id, owner)
        _reconcile_totals(run, control_totals.result(), revenues)
        run.finish(
            {
                "questions_answered": len(questions.QUESTIONS),
                "result_tables": len(CONTROL_COLUMNS),
            }
        )
    return control_totals.result()


def register_inputs(
    lines: DataFrame, output_dir: str, run_id: int = 1, owner: str | None = None
) -> DataFrame:
    """Write the pre-run question registry with input completeness per question and return the stored table."""
    deduplicated = cleaning.deduplicate_lines(
        lines, *cleaning.PURCHASE_COLUMNS, "country", "stock_code"
    )
    with stashed(cleaning.with_line_flags(deduplicated)) as flagged:
        eligible = flagged.filter("is_eligible")
        customers = build_customers(eligible)
        datasets = {
            "clean": flagged.filter("is_clean"),
            "eligible": eligible,
            "exceptions": flagged.filter("NOT is_clean"),
            "customers": customers,
            "scored_customers": with_scores(customers),
        }
        planned_questions = questions.question_registry(
            lines.sparkSession, run_id, owner, verified=None
        )
        registry = planned_questions.join(
            questions.input_completeness(datasets), "question_id"
        )
        return write_table(registry, f"{output_dir}/question_registry.parquet")


def _open_datasets(
    run: JobRun, baselines: Baselines | None, cleaned: bool
) -> _Datasets:
    if cleaned:
        return _Datasets(*run.open(*CLEANED_INPUTS, baselines=baselines))
    [raw_lines] = run.open("invoice_lines", baselines=baselines)
    return _Datasets(
        cleaning.net_clean_lines(raw_lines, *cleaning.PURCHASE_COLUMNS, "country"),
        cleaning.eligible_lines(raw_lines, "stock_code"),
        cleaning.exception_lines(raw_lines, "invoice_date"),
    )


def _write_results(
    run: JobRun, datasets: _Datasets
) -> tuple[dict[str, DataFrame], dict[str, Decimal]]:
    """Write the result tables and figure data, and return the stored tables and exact revenue totals.

    Each line-level table is aggregated once, and all results are derived from those aggregates.
    """
    futures = {}

    def publish(name: str, build: Callable[[], DataFrame]) -> None:
        futures[name] = run.publish(f"{name}.csv", build)

    invoices = run.pool.submit(materialize, sales.invoice_totals(datasets.eligible))
    publish(
        "exception_monthly_profile",
        lambda: exceptions.monthly_profile(datasets.exceptions),
    )
    exception_profile = futures["exception_monthly_profile"]
    publish(
        "exception_monthly_matrix",
        lambda: exceptions.monthly_matrix(exception_profile.result()),
    )
    publish(
        "exception_category_totals",
        lambda: exceptions.category_totals(exception_profile.result()),
    )
    publish(
        "purchase_behavior_summary", lambda: sales.purchase_behavior(invoices.result())
    )
    publish("purchase_box_plots", lambda: sales.purchase_box_plots(invoices.result()))
    publish(
        "invoice_value_histogram",
        lambda: sales.invoice_value_histogram(invoices.result()),
    )

    subtotals = materialize(
        sales.invoice_parts(datasets.clean, "invoice_date", "country")
    )
    publish("monthly_trends", lambda: sales.monthly_trends(subtotals))
    publish("country_contribution", lambda: sales.country_contribution(subtotals))

    customers = (
        build_customers(subtotals.filter(is_attributable()))
        if datasets.customers is None
        else datasets.customers
    )
    valid_customers = filter_valid_customers(customers.select(*CUSTOMER_COLUMNS))
    scored = run.pool.submit(with_scores, valid_customers)
    publish("rfm_spearman_matrix", lambda: diagnostics.spearman_matrix(valid_customers))
    publish(
        "rfm_distribution_summary", lambda: diagnostics.distribution_summary(customers)
    )
    publish(
        "monetary_concentration",
        lambda: profiles.monetary_concentration(valid_customers),
    )
    publish("score_profile", lambda: profiles.score_profile(scored.result()))
    publish(
        "score_median_matrix", lambda: profiles.score_median_matrix(scored.result())
    )

    duplicate_ids = customers.groupBy("customer_id").count().filter("count > 1")
    run.check(
        "UNIQUE_CUSTOMERS",
        "No customer id occurs twice in the customer table",
        duplicate_ids.isEmpty(),
    )
    revenue = F.sum("transaction_amount")
    country_revenue = F.sum(when(isnotnull("country"), col("transaction_amount")))
    exact_revenues = (
        *subtotals.agg(revenue, country_revenue).first(),
        *valid_customers.agg(F.sum("monetary")).first(),
    )
    return {name: future.result() for name, future in futures.items()}, dict(
        zip(_REVENUE_TABLES, exact_revenues)
    )


def _compute_control_totals(results: dict[str, DataFrame]) -> DataFrame:
    control_values = union_all(
        results[name].select(
            lit(question_id).alias("question_id"),
            lit(name).alias("table_name"),
            col(CONTROL_COLUMNS[name]).cast("decimal(38,15)").alias("value"),
        )
        for question_id, question in questions.QUESTIONS.items()
        for name in question.tables
    )
    return control_values.groupBy("question_id", "table_name").agg(
        count("*").alias("row_count"),
        F.sum("value").cast("double").alias("control_total"),
    )


def _reconcile_totals(
    run: JobRun, control_totals: DataFrame, revenues: dict[str, Decimal]
) -> None:
    """Check that totals reconcile across the result tables, which share the same source lines.

    Stored values are doubles whose sums have rounding errors, so cross-table comparisons use the exact revenues.
    """
    totals = {row.table_name: row for row in control_totals.collect()}
    within_total_revenue = max(revenues.values()) <= revenues["monthly_trends"]
    run.check(
        "REVENUE",
        "Countries and customers account for no more than all revenue",
        within_total_revenue,
    )
    totals_match = all(
        isclose(totals[name].control_total, revenue, rel_tol=1e-12)
        for name, revenue in revenues.items()
    )
    run.check(
        "STORED_REVENUE", "The stored tables add up to the exact revenues", totals_match
    )
    ranked_count = totals["monetary_concentration"].row_count
    profiled_count = totals["score_profile"].control_total
    run.check(
        "CUSTOMERS",
        "The score profile covers every ranked customer",
        ranked_count == profiled_count,
    )


def _write_registries(
    run: JobRun,
    results: dict[str, DataFrame],
    verified_tables: set[str],
    run_id: int,
    owner: str | None,
) -> None:
    """Write the registries and validate them with the same checks used for historical runs."""
    registry = questions.question_registry(run.spark, run_id, owner, verified_tables)
    row_no = row_number().over(
        Window.partitionBy("run_id").orderBy("variable1", "variable2")
    )
    correlations = (
        results["rfm_spearman_matrix"]
        .withColumn("run_id", lit(run_id))
        .withColumn("row_no", row_no)
    )
    run.publish("question_registry.csv", registry)
    run.publish("figure_registry.csv", questions.figure_registry(run.spark, run_id))
    run.publish("run_correlations.csv", correlations.drop("is_strongest"))
    chart_status = run.pool.submit(
        lambda: registries.chart_type_coverage(registry).first().status
    )

    statements = materialize_summary(
        questions.statement_registry(interpret_results(results), run_id)
    ).coalesce(1)
    run.publish("statement_registry.csv", statements, "kind")
    coverage = run.publish(
        "requirement_coverage.csv",
        lambda: registries.requirement_coverage(registry, statements),
    )
    is_unverified = ~col("source_table").isin(
        [questions.table_path(name) for name in verified_tables]
    )
    wording_failures = registries.check_wording(statements).filter("status != 'PASS'")
    run.check(
        "SOURCES",
        "Every interpretation cites a verified table",
        statements.filter(is_unverified).isEmpty(),
    )
    run.check(
        "WORDING",
        "No statement is too short or claims a cause",
        wording_failures.isEmpty(),
    )
    run.check(
        "CHART_TYPES",
        "The figures are unique and cover all required chart types",
        chart_status.result() == "PASS",
    )
    run.check(
        "REQUIREMENTS",
        "All requirements are covered",
        coverage.result().filter("coverage != 'PASS'").isEmpty(),
    )
