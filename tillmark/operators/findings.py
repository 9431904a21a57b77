"""Generate text findings from computed values. Findings are descriptive and make no causal claims."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, format_string, lit, struct, when

from tillmark.functions.dates import month_label
from tillmark.functions.lines import is_attributable, is_clean
from tillmark.operators.relational import explode_labelled_rows


class _Headline(NamedTuple):
    """A sentence template with SQL expressions for its subject and value, evaluated over per-dimension summaries."""

    table: str
    sentence: str
    subject: str
    value: str
    decimals: int = 2


_HEADLINES = {
    "Q01-I1": _Headline(
        "monthly_trends",
        "Revenue is highest in %s, at %s.",
        "month.highest.subject",
        "-month.highest.negated",
    ),
    "Q01-I2": _Headline(
        "monthly_trends",
        "Revenue is lowest in %s, at %s.",
        "month.lowest.subject",
        "month.lowest.revenue",
    ),
    "Q02-I1": _Headline(
        "country_contribution",
        "The largest market is %s, with %s percent of the revenue that names a country.",
        "country.highest.subject",
        "100 * double(-country.highest.negated) / country.revenue",
    ),
    "Q02-I2": _Headline(
        "country_contribution",
        "Valid purchases come from %2$s %1$s.",
        "'countries'",
        "nvl(country.subjects, 0)",
        0,
    ),
    "Q04-I1": _Headline(
        "exception_monthly_profile",
        "The %s table has %s lines.",
        "'exceptions'",
        "nvl(exceptions.line_rows, 0)",
        0,
    ),
    "Q06-I2": _Headline(
        "monetary_concentration",
        "Customer %s has spent the most, %s in total.",
        "customer.highest.subject",
        "-customer.highest.negated",
    ),
}


def headline_findings(lines: DataFrame) -> DataFrame:
    """Compute six headline metrics in one pass over all deduplicated lines, each tagged with its result table."""
    clean = col("clean")
    dimensions = {
        "month": when(clean, month_label("invoice_date")),
        "country": when(clean, col("country")),
        "customer": when(clean & is_attributable(), col("customer_id")),
        "exceptions": when(~clean, "exceptions"),
    }
    summary_struct = struct(
        expr("min(struct(-revenue AS negated, subject)) AS highest"),
        expr("min(struct(revenue, subject)) AS lowest"),
        expr("sum(revenue) AS revenue"),
        expr("count(*) AS subjects"),
        expr("sum(line_rows) AS line_rows"),
    )
    dimension_summaries = (
        lines.withColumn("clean", is_clean())
        .select(
            explode_labelled_rows(
                "view", {name: {"subject": dimensions[name]} for name in dimensions}
            ),
            "transaction_amount",
        )
        .filter("subject IS NOT NULL")
        .groupBy("view", "subject")
        .agg(
            F.sum("transaction_amount").alias("revenue"), count("*").alias("line_rows")
        )
        .groupBy("view")
        .agg(summary_struct.alias("ranking"))
        .selectExpr(
            *(
                f"max(if(view = '{name}', ranking, NULL)) AS {name}"
                for name in dimensions
            )
        )
    )
    findings = {
        point_id: {
            "subject": expr(subject),
            "finding_value": expr(f"double({value})"),
            "wording": format_string(
                template, expr(subject), expr(value).cast(f"decimal(38,{decimals})")
            ),
            "source_table": lit(table),
        }
        for point_id, (table, template, subject, value, decimals) in _HEADLINES.items()
    }
    return dimension_summaries.select(
        explode_labelled_rows("point_id", findings)
    ).filter("subject IS NOT NULL")
