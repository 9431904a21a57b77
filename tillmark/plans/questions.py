"""The seven standard analysis questions and the registries that link their results to source tables."""

from collections.abc import Mapping
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_if,
    format_string,
    isnull,
    lit,
    substring_index,
)

from tillmark.errors import InputError
from tillmark.functions.lines import EXCEPTION_FLAGS
from tillmark.functions.numbers import sum_of
from tillmark.operators.customers import MEASURES
from tillmark.operators.registries import PASSED_STATUS
from tillmark.operators.relational import summary_rows, union_all
from tillmark.operators.scoring import SCORES
from tillmark.sources.schemas import TABLE_SCHEMAS, ddl
from tillmark.sources.tables import create_local_dataframe


@dataclass(frozen=True)
class Figure:
    """Figure metadata. `charts` maps each chart type to its source table; rendering is left to a plotting tool."""

    charts: Mapping[str, str]
    title: str
    x_label: str
    y_label: str

    @property
    def table(self) -> str:
        return next(iter(self.charts.values()))


@dataclass(frozen=True)
class Question:
    text: str
    dataset: str
    input_columns: tuple[str, ...]
    operation: str
    tables: tuple[str, ...]
    figure: Figure
    limitations: tuple[str, ...]


QUESTIONS = {
    "Q01": Question(
        "How do lines, invoices, customers and revenue move from month to month?",
        "clean",
        ("invoice_date", "invoice_no", "transaction_amount"),
        "Group by month of sale; count lines and invoices, and sum revenue",
        ("monthly_trends",),
        Figure(
            {"Line chart": "monthly_trends"}, "Revenue by month", "Month", "Revenue"
        ),
        (
            "The first and the last month may be incomplete.",
            "A seasonal pattern needs several years of sales to show.",
        ),
    ),
    "Q02": Question(
        "Which countries bring the revenue, and how concentrated is it?",
        "clean",
        ("country", "transaction_amount", "invoice_no", "customer_id"),
        "Group by country; rank by revenue, with shares and cumulative shares",
        ("country_contribution",),
        Figure(
            {"Horizontal bar chart": "country_contribution"},
            "The 15 largest markets",
            "Revenue",
            "Country",
        ),
        (
            "Costs are unknown, so a large market need not be a profitable one.",
            "Differently spelled names count as different countries, and guests are no customers.",
        ),
    ),
    "Q03": Question(
        "What does a usual invoice look like, and how many does a customer have?",
        "eligible",
        ("customer_id", "invoice_no", "stock_code", "transaction_amount"),
        "Roll lines up to invoices and customers; take quartiles, bins and fliers",
        ("purchase_behavior_summary",),
        Figure(
            {"Histogram": "invoice_value_histogram", "boxplot": "purchase_box_plots"},
            "Invoice values",
            "Invoice value",
            "Invoices",
        ),
        (
            "Very large invoices stay in and weigh on the mean.",
            "Only completed purchases are visible, not visits or abandoned baskets.",
        ),
    ),
    "Q04": Question(
        "When do cancellations, returns and invalid lines occur?",
        "exceptions",
        (*EXCEPTION_FLAGS, "invoice_date", "country", "stock_code"),
        "Give each line one category; count by month and category",
        ("exception_monthly_profile",),
        Figure(
            {"Stacked bar chart": "exception_monthly_matrix"},
            "Exceptions by month",
            "Month",
            "Lines",
        ),
        (
            "Lines are counted, so one long cancelled invoice weighs more than several short ones.",
            "The lines do not record why an order was withdrawn.",
        ),
    ),
    "Q05": Question(
        "How are recency, frequency and monetary value distributed and related?",
        "customers",
        (*MEASURES.values(),),
        "Take moments and quantiles of each measure, and rank correlations of each pair",
        ("rfm_distribution_summary", "rfm_spearman_matrix"),
        Figure(
            {"Heatmap": "rfm_spearman_matrix"},
            "Rank correlation of the measures",
            "Measure",
            "Measure",
        ),
        (
            "Measures that move together need not influence each other.",
            "A long tail is a property of the customer base and no reason to drop customers.",
        ),
    ),
    "Q06": Question(
        "How much of all spend comes from the customers who spend most?",
        "customers",
        ("customer_id", *MEASURES.values()),
        "Rank customers by spend and accumulate their shares",
        ("monetary_concentration",),
        Figure(
            {"Pareto chart": "monetary_concentration"},
            "Concentration of spend",
            "Customer rank",
            "Share of spend",
        ),
        (
            "Past spend before returns is neither margin nor future value.",
            "The shares hold for the observed period and follow no fixed rule.",
        ),
    ),
    "Q07": Question(
        "How large and how valuable is each combination of scores, before any clustering?",
        "scored_customers",
        (*SCORES, *MEASURES.values()),
        "Group by the three scores; count customers, and take medians and shares of spend",
        ("score_profile",),
        Figure(
            {"Profile heatmap": "score_median_matrix"},
            "Median spend",
            "Frequency score",
            "Recency score",
        ),
        (
            "Score combinations describe customers and are not the final segments.",
            "Customers with equal values may score differently, since quintiles are of equal size.",
        ),
    ),
}


def table_path(table: str) -> str:
    return f"tables/{table}.csv"


def question_registry(
    spark: SparkSession, run_id: int, owner: str | None, verified: set[str] | None
) -> DataFrame:
    """Return one row per question. A question passes if all its tables are in `verified`.

    Only charts with verified tables are listed. If `verified` is None (not yet run), all charts are
    listed and the status is null.
    """

    def build_row(question_id: str, question: Question) -> tuple:
        charts = [
            chart
            for chart, table in question.figure.charts.items()
            if verified is None or table in verified
        ]
        passed = verified and verified >= {
            *question.tables,
            *question.figure.charts.values(),
        }
        return (
            run_id,
            question_id,
            question.text,
            question.dataset,
            table_path(question.tables[0]),
            f"FIG-{question_id}",
            table_path(question.figure.table),
            " + ".join(charts),
            owner,
            None if verified is None else PASSED_STATUS if passed else "FAIL",
            question.input_columns,
            question.operation,
        )

    schema = (
        f"{ddl('question_registry')}, input_columns array<string>, operation string"
    )
    return create_local_dataframe(
        spark, map(build_row, QUESTIONS, QUESTIONS.values()), schema
    ).coalesce(1)


def input_completeness(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count the input rows and the nulls in each question's columns, scanning each dataset once."""
    missing_column_errors = [
        f"{question_id} needs {question.dataset}.{column}"
        for question_id, question in QUESTIONS.items()
        for column in question.input_columns
        if column not in datasets[question.dataset].columns
    ]
    if missing_column_errors:
        raise InputError("; ".join(missing_column_errors))

    def build_aggs(question: Question) -> dict:
        null_count = sum_of(
            count_if(isnull(column)) for column in question.input_columns
        )
        return {"input_rows": count("*"), "missing_values": null_count}

    return union_all(
        summary_rows(
            df,
            "question_id",
            {key: build_aggs(q) for key, q in QUESTIONS.items() if q.dataset == name},
        )
        for name, df in datasets.items()
    )


def figure_registry(spark: SparkSession, run_id: int) -> DataFrame:
    """Return one row per chart in each question's figure."""
    rows = (
        (
            run_id,
            question_id,
            f"FIG-{question_id}",
            table_path(table),
            table,
            chart,
            *astuple(question.figure)[1:],
        )
        for question_id, question in QUESTIONS.items()
        for chart, table in question.figure.charts.items()
    )
    schema = (
        "run_id bigint, question_id string, figure_id string, data_path string, table_name string, chart_type string,"
        " title string, x_label string, y_label string"
    )
    return create_local_dataframe(spark, rows, schema).coalesce(1)


def statement_registry(interpretations_df: DataFrame, run_id: int) -> DataFrame:
    """Union the interpretations, each with its source table, with the questions' predefined limitations."""
    limitation_rows = (
        (run_id, question_id, f"{question_id}-L{index}", "limitation", text, None)
        for question_id, question in QUESTIONS.items()
        for index, text in enumerate(question.limitations, start=1)
    )
    statements_df = interpretations_df.withColumns(
        {
            "run_id": lit(run_id).cast("bigint"),
            "question_id": substring_index("point_id", "-", 1),
            "kind": lit("interpretation"),
            "source_table": format_string(table_path("%s"), "table"),
        }
    )
    limitations_df = create_local_dataframe(
        interpretations_df.sparkSession, limitation_rows, ddl("statement_registry")
    )
    return statements_df.select(*TABLE_SCHEMAS["statement_registry"]).unionByName(
        limitations_df
    )
