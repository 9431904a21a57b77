"""Audit and deduplicate raw invoice lines, and separate purchases from exceptions."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    pmod,
    shiftleft,
    to_date,
    xxhash64,
    zeroifnull,
)

from tillmark.functions.hashing import fingerprint
from tillmark.functions.lines import (
    LINE_COLUMNS,
    LINE_KEY,
    exception_flags,
    is_cancellation,
    is_clean,
    is_eligible,
    is_invalid_unit_price,
    is_negative_quantity,
    line_amount,
    line_key,
)
from tillmark.functions.numbers import percent, sum_of
from tillmark.operators.relational import explode_labelled_rows, broadcast_if_few_rows
from tillmark.sources.scratch import materialize

PURCHASE_COLUMNS = ("customer_id", "invoice_no", "invoice_date")

LINES_PER_TASK = 500_000
_INVOICE_KEY = ("customer_id", "invoice_no")
_INVOICE_BUCKETS = 4096


def invoice_bucket() -> Column:
    return pmod(xxhash64(*_INVOICE_KEY), lit(_INVOICE_BUCKETS))


def count_lines_per_bucket(lines: DataFrame) -> Counter[int]:
    """Count the lines in each `invoice_bucket`."""
    return Counter(dict(lines.groupBy(invoice_bucket()).count().collect()))


def aggregate_duplicates(
    lines: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    sizes: Counter[int] | None = None,
) -> DataFrame:
    """Return one row per distinct line with its `keys`, which must identify it, a `copies` count and the aggregates.

    Duplicates are rare, so map-side aggregation would only buffer and spill each task's entire input. Instead, the
    lines are counted and repartitioned by invoice into as many partitions as needed. Co-locating an invoice's lines
    improves compression and allows local aggregation. Skewed invoices that are too large for one task fall back to
    map-side aggregation and are shuffled by line. Pass a precomputed `count_lines_per_bucket` result as `sizes` to
    skip the count.
    """

    def aggregate_by_keys(df: DataFrame) -> DataFrame:
        extra_keys = [name for name in _INVOICE_KEY if name not in keys]
        return (
            df.groupBy(*keys, *extra_keys)
            .agg(count("*").alias("copies"), *aggregates)
            .drop(*extra_keys)
        )

    sizes = count_lines_per_bucket(lines) if sizes is None else sizes
    total = sum(sizes.values())
    if total <= LINES_PER_TASK:
        return aggregate_by_keys(lines)
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * (total // (parallelism * LINES_PER_TASK) + 1)
    skewed_buckets = [
        bucket
        for bucket, size in sizes.items()
        if size > LINES_PER_TASK + 2 * total // _INVOICE_BUCKETS
    ]
    if not skewed_buckets:
        return aggregate_by_keys(lines.repartition(num_partitions, *_INVOICE_KEY))
    is_skewed = invoice_bucket().isin(skewed_buckets)
    return aggregate_by_keys(
        lines.filter(~is_skewed).repartition(num_partitions, *_INVOICE_KEY)
    ).union(aggregate_by_keys(lines.filter(is_skewed)))


def _group_by_line_key(
    lines: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run `aggregate_duplicates` keyed on the given columns, quantity, unit price and line key."""
    return aggregate_duplicates(
        lines.withColumns(line_key()),
        [*columns, "quantity", "unit_price", *LINE_KEY],
        *aggregates,
    )


def deduplicate_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct lines with the given columns, quantity, unit price and `transaction_amount`.

    Columns that the caller does not need are shuffled only as part of the line key.
    """
    return (
        _group_by_line_key(lines, columns)
        .drop(*LINE_KEY, "copies")
        .withColumn("transaction_amount", line_amount())
    )


def eligible_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct purchase lines that have a customer, invoice number and date."""
    return deduplicate_lines(
        lines.filter(is_eligible()), *PURCHASE_COLUMNS, *extra_columns
    )


def exception_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct non-purchase lines with their three exception flags."""
    return deduplicate_lines(
        lines.filter(~is_clean()), "invoice_no", *columns
    ).withColumns(exception_flags())


def net_lines(lines: DataFrame, *group_columns: str) -> DataFrame:
    """Return raw invoice totals plus a reversal per duplicated line, which together aggregate like deduplicated lines.

    `line_rows` and `transaction_amount` can be summed when grouping by `group_columns`. A reversal is
    negative in both and null in the other columns, so distinct counts and min/max values of customers,
    invoices and dates also remain correct.

    Invoice totals are aggregated map-side; only duplicate detection shuffles every line.
    """
    raw_totals_df = lines.groupBy(
        *dict.fromkeys([*PURCHASE_COLUMNS, *group_columns])
    ).agg(
        count("*").alias("line_rows"), F.sum(line_amount()).alias("transaction_amount")
    )
    reversals_df = (
        _group_by_line_key(lines, group_columns)
        .withColumn("line_rows", 1 - col("copies"))
        .filter("line_rows < 0")
        .select(
            *group_columns,
            "line_rows",
            (col("line_rows") * line_amount()).alias("transaction_amount"),
        )
    )
    return raw_totals_df.unionByName(reversals_df, allowMissingColumns=True)


def net_clean_lines(lines: DataFrame, *group_columns: str) -> DataFrame:
    return net_lines(lines.filter(is_clean()), *group_columns)


def net_eligible_lines(lines: DataFrame, *extra_group_columns: str) -> DataFrame:
    return net_lines(lines.filter(is_eligible()), "customer_id", *extra_group_columns)


def line_count(lines: DataFrame) -> Column:
    """Return an aggregate that counts lines: the sum of `line_rows` if that column exists, otherwise the row count."""
    return F.sum("line_rows") if "line_rows" in lines.columns else count("*")


def deduplicate_with_first_receipt(lines: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate like `deduplicate_lines`, but keep the line key and the earliest `received_at`."""
    deduplicated_df = _group_by_line_key(
        lines, columns, F.min("received_at").alias("received_at")
    )
    return deduplicated_df.drop("copies").withColumn(
        "transaction_amount", line_amount()
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct lines with all line columns, the amount, a `copies` count and all five flags."""
    return (
        aggregate_duplicates(lines, LINE_COLUMNS)
        .select(*LINE_COLUMNS, line_amount().alias("transaction_amount"), "copies")
        .transform(with_line_flags)
    )


def with_line_flags(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {**exception_flags(), "is_clean": is_clean(), "is_eligible": is_eligible()}
    )


def quality_audit(lines: DataFrame) -> DataFrame:
    """Count the raw rows that fail each data quality check. A row counts towards every check that it fails."""
    checks = {
        **{f"null_{name}": isnull(name) for name in LINE_COLUMNS},
        "cancellation": is_cancellation(),
        "negative_quantity": is_negative_quantity(),
        "zero_quantity": expr("quantity <=> 0"),
        "invalid_unit_price": is_invalid_unit_price(),
    }
    # Pack the check results into a bitmask so that a single shuffle of narrow rows also detects duplicates.
    failure_mask = sum_of(
        shiftleft(failed.cast("int"), bit) for bit, failed in enumerate(checks.values())
    )
    keyed_df = lines.withColumns({"failures": failure_mask, **line_key()})
    counts_df = aggregate_duplicates(keyed_df, ["failures", *LINE_KEY]).selectExpr(
        *(
            f"sum(copies * getbit(failures, {bit})) AS {name}"
            for bit, name in enumerate(checks)
        ),
        "sum(copies - 1) AS duplicate",
        "coalesce(sum(copies), 0) AS total_rows",
    )
    rows_by_check = {
        name: {"failed_rows": zeroifnull(name)} for name in (*checks, "duplicate")
    }
    return counts_df.select(
        explode_labelled_rows("check_name", rows_by_check), "total_rows"
    ).withColumn("failed_percent", percent(col("failed_rows"), col("total_rows")))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the lines received more than once and the excess revenue that their duplicates would add.

    Counting distinct deliveries for every line would require a second full shuffle. The first and last delivery
    usually determine the count, so only the few lines that may have deliveries in between are looked up again.
    """
    received_range = F.min("received_at").alias("first_received_at"), F.max(
        "received_at"
    ).alias("last_received_at")
    duplicates_df = materialize(
        aggregate_duplicates(lines, LINE_COLUMNS, *received_range)
        .filter("copies > 1")
        .withColumns(line_key())
    )
    ambiguous_df = duplicates_df.filter(
        "copies > 2 AND first_received_at < last_received_at"
    ).select(*LINE_KEY)
    delivery_counts_df = (
        lines.withColumns(line_key())
        .join(
            broadcast_if_few_rows(ambiguous_df, ambiguous_df.count()),
            list(LINE_KEY),
            "left_semi",
        )
        .groupBy(*LINE_KEY)
        .agg(count_distinct("received_at").alias("counted"))
    )
    return duplicates_df.join(delivery_counts_df, list(LINE_KEY), "left").select(
        *LINE_COLUMNS,
        "copies",
        expr(
            "coalesce(counted, if(first_received_at = last_received_at, 1, 2)) AS deliveries"
        ),
        "first_received_at",
        "last_received_at",
        ((col("copies") - 1) * line_amount()).cast("double").alias("surplus_amount"),
    )


def compute_daily_baseline(lines: DataFrame) -> DataFrame:
    """Compute the row count, customer count, invoice date range and content fingerprint for each delivery date."""
    return lines.groupBy(to_date("received_at").alias("delivery_date")).agg(
        count("*").alias("row_count"),
        count_distinct("customer_id").alias("customers"),
        F.min("invoice_date").alias("min_invoice_date"),
        F.max("invoice_date").alias("max_invoice_date"),
        fingerprint([*LINE_COLUMNS, "received_at"]).alias("fingerprint"),
    )


def find_changed_days(lines: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return the delivery dates that were added, removed or changed relative to a `compute_daily_baseline` result."""
    recorded_df = baseline.select("delivery_date", col("fingerprint").alias("recorded"))
    current_df = compute_daily_baseline(lines).select(
        "delivery_date", col("fingerprint").alias("found")
    )
    return recorded_df.join(current_df, "delivery_date", "full").filter(
        "recorded IS DISTINCT FROM found"
    )
