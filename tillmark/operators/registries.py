"""Validation of analysis run registries: question coverage, output links and statement wording."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    get,
    isnull,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    size,
    sort_array,
    split,
    when,
    zeroifnull,
)

from tillmark.functions.numbers import names_where, check_status
from tillmark.functions.text import strip_whitespace
from tillmark.operators.relational import explode_labelled_rows, last_per_key

QUESTION_IDS = ("Q01", "Q02", "Q03", "Q04", "Q05", "Q06", "Q07")
STATEMENT_KINDS = ("interpretation", "limitation")
PASSED_STATUS = "TECHNICALLY PASS"
OUTPUT_KEY = ("run_id", "file_path")

# Maps each reporting requirement to the questions that cover it.
REQUIREMENTS = {
    "At least five questions": QUESTION_IDS,
    "Descriptive statistics": ("Q03", "Q05"),
    "Groupby/pivot": ("Q01", "Q02", "Q04", "Q07"),
    "Group comparison": ("Q02", "Q04", "Q07"),
    "Time trend": ("Q01",),
    "Revenue": ("Q01", "Q02", "Q06"),
    "RFM": ("Q05", "Q06", "Q07"),
    "Interpretation and limitations": QUESTION_IDS,
}
MIN_QUESTION_CHECKS = {"At least five questions": 5}
STATEMENT_CHECKS = ("Interpretation and limitations",)

# Chart types required in every run, and their accepted aliases.
CHART_TYPES = (
    "line chart",
    "horizontal bar chart",
    "histogram",
    "boxplot",
    "stacked bar chart",
    "heatmap",
    "pareto chart",
)
CHART_SYNONYMS = {"profile heatmap": "heatmap"}

# Matches phrases that imply causation. The leading lookahead is only a performance optimization.
CAUSAL_PHRASE_PATTERN = r"(?=[CLRclr])(?i)(?<![\p{L}\p{N}_])(causes?|leads? to|results? in)(?![\p{L}\p{N}_])"
TOO_SHORT_LENGTH = 10


def current_checks(outputs: DataFrame, *within: str) -> DataFrame:
    """Return the latest read-back check per run and file, breaking ties by the highest `check_id`."""
    return last_per_key(outputs, [*within, *OUTPUT_KEY], ["checked_at", "check_id"])


def output_status() -> Column:
    """Return an output file's check status. It must be readable and non-empty, and a CSV must also have rows."""
    return check_status(
        expr(
            "readable AND size_bytes > 0 AND (NOT endswith(file_path, '.csv') OR row_count > 0)"
        )
    )


def check_output_links(
    questions: DataFrame, statements: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Return the file status of every table and figure referenced in a run's registries."""
    paths = {
        "table": {"file_path": col("table_path")},
        "figure": {"file_path": col("figure_path")},
    }
    question_links = questions.select(
        "run_id",
        col("question_id").alias("record_id"),
        explode_labelled_rows("link_type", paths),
    )
    source_links = statements.filter("kind = 'interpretation'").selectExpr(
        "run_id",
        "point_id AS record_id",
        "'source' AS link_type",
        "source_table AS file_path",
    )
    status = (
        when(isnull("file_path"), "NO_PATH")
        .when(isnull("size_bytes"), "MISSING")
        .when(expr("size_bytes <= 0 OR row_count <= 0"), "EMPTY")
        .when(col("readable"), "OK")
        .otherwise("UNREADABLE")
    )
    return (
        question_links.unionByName(source_links)
        .distinct()
        .join(current_checks(outputs), list(OUTPUT_KEY), "left")
        .select("run_id", "link_type", "record_id", "file_path", status.alias("status"))
    )


def chart_type_coverage(questions: DataFrame) -> DataFrame:
    """Check that each run's figures cover all required chart types, are unique and include no 3D charts."""
    chart_types = (
        questions.select(
            "run_id", explode(split(lower("chart_type"), "[+;]")).alias("item")
        )
        .withColumn("item", strip_whitespace(col("item")))
        .replace(CHART_SYNONYMS, subset="item")
        .groupBy("run_id")
        .agg(collect_set(nullif("item", lit(""))).alias("shown"))
    )
    figure_checks = questions.groupBy("run_id").agg(
        expr("coalesce(some(contains(lower(chart_type), '3d')), false) AS has_3d"),
        expr(
            "count(figure_id) = count(DISTINCT figure_id) AND count(figure_path) = count(DISTINCT figure_path)"
            " AS figures_unique"
        ),
    )
    required_types = lit(list(CHART_TYPES))
    actual_types = coalesce("shown", array())
    return (
        figure_checks.join(chart_types, "run_id", "left")
        .select(
            "run_id",
            size(array_intersect(required_types, actual_types)).alias("covered_types"),
            sort_array(array_except(required_types, actual_types)).alias(
                "missing_types"
            ),
            sort_array(array_except(actual_types, required_types)).alias("extra_types"),
            "has_3d",
            "figures_unique",
        )
        .withColumn(
            "status",
            check_status(
                expr("size(missing_types) = 0 AND figures_unique AND NOT has_3d")
            ),
        )
    )


def check_wording(statements: DataFrame) -> DataFrame:
    """Flag interpretations that use causal language and statements that are too short.

    Deduplication runs after the text column is dropped, so the full text is never shuffled.
    """
    causal_phrase = lower(
        get(regexp_extract_all("wording", lit(CAUSAL_PHRASE_PATTERN)), 0)
    )
    text_length = zeroifnull(length("wording"))
    return (
        statements.select(
            "run_id",
            "point_id",
            text_length.alias("text_length"),
            (text_length <= TOO_SHORT_LENGTH).alias("too_short"),
            when(col("kind") == "interpretation", causal_phrase).alias("causal_phrase"),
        )
        .distinct()
        .withColumn(
            "status", check_status(expr("NOT too_short AND causal_phrase IS NULL"))
        )
    )


def _progress_by_run(questions: DataFrame, statements: DataFrame) -> DataFrame:
    """Summarize question counts and coverage of the required questions for each run.

    `answered` lists those that passed; `discussed` lists those with both an interpretation and a limitation.
    """

    def collect_required_ids(condition: Column) -> Column:
        return collect_set(
            when(condition & col("question_id").isin(*QUESTION_IDS), col("question_id"))
        )

    has_passed = col("technical_status").startswith(PASSED_STATUS)
    answered = questions.groupBy("run_id").agg(
        count("*").alias("questions_executed"),
        count_if(has_passed).alias("questions_passed"),
        collect_required_ids(has_passed).alias("answered"),
    )
    discussed_ids = array_intersect(
        *(collect_required_ids(col("kind") == kind) for kind in STATEMENT_KINDS)
    )
    discussed = statements.groupBy("run_id").agg(discussed_ids.alias("discussed"))
    return answered.join(discussed, "run_id", "left").withColumn(
        "discussed", coalesce("discussed", array())
    )


def requirement_coverage(questions: DataFrame, statements: DataFrame) -> DataFrame:
    """Check whether each run answered the questions needed for each reporting requirement."""

    def build_coverage_columns(requirement: str) -> dict[str, Column]:
        question_ids = REQUIREMENTS[requirement]
        covered = (
            array_intersect("answered", "discussed")
            if requirement in STATEMENT_CHECKS
            else col("answered")
        )
        return {
            "asked": lit(len(question_ids)),
            "needed": lit(MIN_QUESTION_CHECKS.get(requirement, len(question_ids))),
            "missing_questions": array_except(lit(list(question_ids)), covered),
        }

    return (
        _progress_by_run(questions, statements)
        .select(
            "run_id",
            explode_labelled_rows(
                "requirement",
                {name: build_coverage_columns(name) for name in REQUIREMENTS},
            ),
        )
        .withColumn("answered", expr("asked - size(missing_questions)"))
        .withColumn("coverage", check_status(expr("answered >= needed")))
        .select("run_id", "requirement", "answered", "missing_questions", "coverage")
    )


def evaluate_run_acceptance(
    questions: DataFrame, statements: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Return each run's acceptance status and failed checks, based on its questions, statements and outputs."""
    output_counts = (
        current_checks(outputs)
        .groupBy("run_id")
        .agg(
            count("*").alias("outputs_checked"),
            count_if(output_status() == "PASS").alias("outputs_passed"),
        )
    )
    required_count = len(QUESTION_IDS)
    failure_conditions = {
        "QUESTIONS": expr(
            f"questions_executed != {required_count} OR size(answered) != {required_count}"
        ),
        "STATEMENTS": expr(f"size(discussed) != {required_count}"),
        "OUTPUT_READBACK": expr(
            "outputs_checked = 0 OR outputs_passed != outputs_checked"
        ),
    }
    return (
        _progress_by_run(questions, statements)
        .join(output_counts, "run_id", "left")
        .fillna(0, ["outputs_checked", "outputs_passed"])
        .withColumn("failed_checks", names_where(failure_conditions))
        .withColumn("status", check_status(size("failed_checks") == 0))
        .drop("answered", "discussed")
    )
