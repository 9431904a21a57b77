"""Validate delivered CSV files and parse their records. `files` is the output of `sources.deliveries.parse_files`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    every,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    transform,
    when,
    zeroifnull,
)

from tillmark.functions.lines import (
    EXCEPTION_FLAGS,
    LINE_COLUMNS,
    exception_category,
    is_cancellation,
)
from tillmark.functions.numbers import is_positive, names_where, sum_of, check_status
from tillmark.functions.text import (
    BOOLEAN_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_strict_double,
    parse_strict_timestamp,
    parse_flag,
)
from tillmark.operators.exceptions import rank_categories
from tillmark.operators.relational import broadcast_if_small
from tillmark.sources.deliveries import (
    field_at,
    header_place,
    extract_named_fields,
    split_records,
)
from tillmark.sources.schemas import EXCEPTIONS_HEADER, SALES_HEADER

SALES_COLUMNS = (*LINE_COLUMNS, "transaction_amount")

_NUMERIC_COLUMNS = ("quantity", "unit_price", "transaction_amount")


def get_latest_deliveries(deliveries: DataFrame, *datasets: str) -> DataFrame:
    """Return the latest delivery for each path, if it belongs to one of the given datasets.

    Only IDs are aggregated. Redeliveries are rare, so superseded IDs are broadcast to avoid shuffling file contents.
    """
    file_ids = deliveries.select("file_path", "file_id")
    latest_ids = file_ids.groupBy("file_path").agg(F.max("file_id").alias("file_id"))
    superseded_ids = broadcast_if_small(
        file_ids.join(latest_ids, "file_id", "left_anti").select("file_id")
    )
    return deliveries.filter(col("dataset").isin(*datasets)).join(
        superseded_ids, "file_id", "left_anti"
    )


def filter_unloaded_files(files: DataFrame, loaded_ids: DataFrame) -> DataFrame:
    """Return files whose ID is not in `loaded_ids`. New IDs are computed first to avoid shuffling file contents."""
    if loaded_ids.isLocal():
        return files.join(loaded_ids, "file_id", "left_anti")
    new_ids = broadcast_if_small(
        files.select("file_id").join(loaded_ids, "file_id", "left_anti")
    )
    return files.join(new_ids, "file_id", "left_semi")


def has_required_columns() -> Column:
    """Return true for a readable file whose header contains all required columns."""
    return array_size("missing_columns").eqNullSafe(0)


def file_failure_conditions() -> dict[str, Column]:
    """Return file-level failure conditions in order of precedence. Field values are not checked."""
    return {
        "MISSING": expr("size_bytes IS NULL"),
        "EMPTY": expr("size_bytes = 0"),
        "UNREADABLE": expr("size_bytes > 0 AND row_count IS NULL"),
        "MISSING_COLUMNS": expr("array_size(missing_columns) > 0"),
        "ROW_MISMATCH": expr("row_count != expected_rows"),
    }


def _baseline_failure_conditions() -> dict[str, Column]:
    mismatch_expr = "row_count IS NOT NULL AND expected_customers IS NOT NULL AND NOT customers <=> expected_customers"
    return {**file_failure_conditions(), "CUSTOMER_MISMATCH": expr(mismatch_expr)}


def first_failure(conditions: dict[str, Column]) -> Column:
    return coalesce(
        *(when(condition, name) for name, condition in conditions.items()), lit("PASS")
    )


def verify_files(files: DataFrame) -> DataFrame:
    """Return one row per delivery with its content metrics, validated against the sender's declared values."""
    metadata_columns = (
        "size_bytes",
        "row_count",
        "expected_rows",
        "expected_customers",
        "header",
        "missing_columns",
    )
    required_positions = transform(
        array_intersect("required_columns", "header"), header_place
    ).alias("required")
    missing_count = size(
        F.filter("required", lambda position: field_at(position).isNull())
    )
    return (
        extract_named_fields(
            files, ["CustomerID"], *metadata_columns, required_positions
        )
        .groupBy("file_id", *metadata_columns)
        .agg(
            count_distinct("customer_id").alias("customers"),
            F.sum(when(isnotnull("record_no"), missing_count).otherwise(0)).alias(
                "missing_values"
            ),
        )
        .withColumn(
            "customers", when(array_contains("header", "CustomerID"), col("customers"))
        )
        .select(
            "file_id",
            "size_bytes",
            "row_count",
            array_size("header").alias("column_count"),
            "customers",
            "missing_columns",
            when(isnotnull("header"), col("missing_values")).alias("missing_values"),
            first_failure(_baseline_failure_conditions()).alias("status"),
        )
    )


def _parse_sales_records(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    numeric_columns = {
        name: parse_strict_double(col(name)) for name in _NUMERIC_COLUMNS
    }
    return extract_named_fields(files, SALES_HEADER, *passthrough_columns).withColumns(
        {
            **numeric_columns,
            "invoice_date": parse_strict_timestamp(col("invoice_date")),
            "exact_amount": col("transaction_amount").try_cast("decimal(38,10)"),
        }
    )


def parse_sales_lines(files: DataFrame) -> DataFrame:
    """Parse sales files into typed lines. Strings are unchanged; invalid numbers and dates become null."""
    records = _parse_sales_records(files.filter("row_count > 0"), "dataset")
    return records.select("file_id", "record_no", "dataset", *SALES_COLUMNS)


def _record_error_conditions() -> dict[str, Column]:
    return {
        "customer_id_missing": isnull("customer_id"),
        "invoice_no_missing": isnull("invoice_no"),
        "invalid_invoice_date": isnull("invoice_date"),
        "invalid_quantity": ~is_positive("quantity"),
        "invalid_unit_price": ~is_positive("unit_price"),
        "invalid_amount": ~is_positive("transaction_amount"),
        "cancellation_invoice": is_cancellation(),
    }


def _error_counts() -> list[Column]:
    return [
        count_if(isnotnull("record_no") & condition).alias(name)
        for name, condition in _record_error_conditions().items()
    ]


def eligibility_checks(files: DataFrame) -> DataFrame:
    """Count the records that would invalidate customer measures, by sales file and error type."""
    counts = (
        _parse_sales_records(files)
        .groupBy("file_id")
        .agg(count("record_no").alias("row_count"), *_error_counts())
    )
    return counts.withColumn(
        "status", check_status(sum_of(map(col, _record_error_conditions())) == 0)
    )


def aggregate_file_invoices(files: DataFrame) -> DataFrame:
    """Aggregate sales files to one row per file, customer and invoice, including error counts."""
    return (
        _parse_sales_records(files.filter("row_count > 0"))
        .groupBy("file_id", "customer_id", "invoice_no")
        .agg(
            F.max("invoice_date").alias("invoice_date"),
            F.sum("exact_amount").alias("transaction_amount"),
            *_error_counts(),
        )
    )


def validate_eligible_files(files: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return each file's baseline metrics and all its `failures`. `invoices` comes from `aggregate_file_invoices`."""
    error_columns = list(_record_error_conditions())
    file_stats = invoices.groupBy("file_id").agg(
        count_distinct("customer_id").alias("customers"),
        *(F.sum(name).alias(name) for name in error_columns),
    )
    failure_conditions = _baseline_failure_conditions() | {
        name.upper(): col(name) > 0 for name in error_columns
    }
    return (
        files.join(file_stats, "file_id", "left")
        .withColumn("customers", when(isnotnull("row_count"), zeroifnull("customers")))
        .select(
            "file_id",
            "file_path",
            "size_bytes",
            "row_count",
            "customers",
            "sha256",
            names_where(failure_conditions).alias("failures"),
        )
    )


def checksum_report(deliveries: DataFrame) -> DataFrame:
    """Compare the checksums of each path's first and latest delivery. Hashes are shuffled instead of file contents."""
    version_expr = "struct(file_id, sha2(file_bytes, 256) AS sha256, bigint(octet_length(file_bytes)) AS size) AS version"
    return (
        deliveries.selectExpr("file_path", version_expr)
        .groupBy("file_path")
        .agg(
            count("*").alias("deliveries"),
            F.min("version").alias("before"),
            F.max("version").alias("after"),
        )
        .selectExpr(
            "file_path",
            "deliveries",
            "before.sha256 AS sha256_before",
            "after.sha256 AS sha256_after",
            "before.size AS size_before",
            "after.size AS size_after",
            "coalesce(before.sha256 = after.sha256, false) AS unchanged",
        )
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column in each file, and count the results by dataset and column name."""
    patterns = {
        "integer": INTEGER_PATTERN,
        "decimal": DECIMAL_PATTERN,
        "boolean": BOOLEAN_PATTERN,
    }
    inferred_type = when(count("text") == 0, "empty")
    for type_name, pattern in patterns.items():
        inferred_type = inferred_type.when(every(col("text").rlike(pattern)), type_name)
    types_by_file = (
        split_records(files.filter("header IS NOT NULL"), "dataset", "header")
        .select("*", posexplode("header").alias("place", "column_name"))
        .withColumn("text", field_at(col("place")))
        .groupBy("file_id", "dataset", "column_name")
        .agg(
            inferred_type.otherwise("text").alias("inferred_type"),
            count("text").alias("filled"),
            count("record_no").alias("records"),
        )
    )
    return types_by_file.groupBy("dataset", "column_name", "inferred_type").agg(
        expr("count(*) AS files"),
        expr("sum(filled) AS filled_values"),
        expr("sum(records - filled) AS null_values"),
    )


def count_exception_categories(files: DataFrame) -> DataFrame:
    """Parse the string flags in exception files, count records by category and rank the categories."""
    return rank_categories(
        extract_named_fields(files.filter("row_count > 0"), EXCEPTIONS_HEADER)
        .withColumns({name: parse_flag(col(name)) for name in EXCEPTION_FLAGS})
        .groupBy(exception_category().alias("exception_category"))
        .agg(count("*").alias("line_rows"), count_distinct("file_id").alias("files"))
    )
