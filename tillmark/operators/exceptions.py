"""Aggregate cancellations, returns and invalid lines by month, country and product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    desc,
    element_at,
    expr,
    isnull,
    lit,
    row_number,
    to_date,
    when,
)

from tillmark.functions.dates import month_label, month_start
from tillmark.functions.lines import (
    EXCEPTION_CATEGORIES,
    exception_category,
    exception_flags,
    is_cancellation,
    is_clean,
    is_invalid_unit_price,
    is_negative_quantity,
)
from tillmark.functions.numbers import percent, sum_of
from tillmark.operators.ranking import with_position


def monthly_profile(exceptions: DataFrame) -> DataFrame:
    """Count exception lines by month and category. Each line belongs to exactly one category."""
    return exceptions.groupBy(
        month_label("invoice_date").alias("invoice_month"),
        exception_category().alias("exception_category"),
    ).agg(count("*").alias("line_rows"))


def monthly_matrix(profile: DataFrame) -> DataFrame:
    """Pivot a `monthly_profile` to one column per category, filling missing counts with 0."""
    category_counts = (
        expr(f"sum(if(exception_category = '{label}', line_rows, 0)) AS {name}")
        for name, label in EXCEPTION_CATEGORIES.items()
    )
    matrix = profile.groupBy("invoice_month").agg(*category_counts)
    return matrix.withColumn("total_rows", sum_of(map(col, EXCEPTION_CATEGORIES)))


def rank_categories(counts: DataFrame) -> DataFrame:
    """Add `category_rank` by descending `line_rows`. The global window has at most five rows, one per category."""
    rank = row_number().over(Window.orderBy(desc("line_rows"), "exception_category"))
    return counts.withColumn("category_rank", rank.cast("bigint"))


def category_totals(profile: DataFrame) -> DataFrame:
    """Sum a `monthly_profile` across months and rank the categories by descending line count."""
    return rank_categories(
        profile.groupBy("exception_category").agg(F.sum("line_rows").alias("line_rows"))
    )


def _with_category(lines: DataFrame) -> DataFrame:
    """Add exception flags and category. Clean lines are kept with a null category for the rate denominators."""
    return lines.withColumns(exception_flags()).withColumn(
        "exception_category", when(~is_clean(), exception_category())
    )


def by_country(lines: DataFrame) -> DataFrame:
    """Compute each country's exception counts and rates by category. Expects all deduplicated lines."""
    counts = (
        _with_category(lines.filter("country IS NOT NULL"))
        .groupBy("country", "exception_category")
        .agg(
            count("*").alias("line_rows"),
            expr(
                "count(DISTINCT if(exception_category IS NULL, NULL, invoice_no)) AS unique_invoices"
            ),
        )
    )
    country_total = F.sum("line_rows").over(Window.partitionBy("country"))
    rates = counts.withColumn("rate_percent", percent(col("line_rows"), country_total))
    return rates.filter("exception_category IS NOT NULL")


def by_product(lines: DataFrame) -> DataFrame:
    """Rank products by exception count, with their exception rate and top category. Expects all deduplicated lines."""
    counts = (
        _with_category(lines.filter("stock_code IS NOT NULL"))
        .groupBy("stock_code")
        .agg(
            count("*").alias("all_rows"),
            count("exception_category").alias("exception_rows"),
            expr("-sum(if(quantity < 0, quantity, 0)) AS returned_quantity"),
            array(
                *(
                    expr(f"count_if(exception_category = '{label}')")
                    for label in EXCEPTION_CATEGORIES.values()
                )
            ).alias("by_category"),
        )
        .filter("exception_rows > 0")
    )
    top_category_index = array_position("by_category", array_max("by_category")).cast(
        "int"
    )
    return with_position(counts, [desc("exception_rows"), "stock_code"]).select(
        "stock_code",
        "exception_rows",
        percent(col("exception_rows"), col("all_rows")).alias("rate_percent"),
        "returned_quantity",
        element_at(lit(list(EXCEPTION_CATEGORIES.values())), top_category_index).alias(
            "main_category"
        ),
        col("position").alias("product_rank"),
    )


def daily_feed_health(lines: DataFrame) -> DataFrame:
    """Count cancelled, returned, invalid-price, guest and late-arriving raw rows per delivery date.

    Supports both batch and streaming DataFrames.
    """
    return lines.groupBy(to_date("received_at").alias("delivery_date")).agg(
        count("*").alias("line_rows"),
        count_if(is_cancellation()).alias("cancellation_rows"),
        count_if(is_negative_quantity()).alias("negative_quantity_rows"),
        count_if(is_invalid_unit_price()).alias("invalid_price_rows"),
        count_if(isnull("customer_id")).alias("guest_rows"),
        count_if(to_date("invoice_date") < month_start("received_at")).alias(
            "late_rows"
        ),
        percent(count_if(~is_clean()), count("*")).alias("exception_percent"),
    )
