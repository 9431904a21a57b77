"""Rules that classify invoice lines as clean, eligible or exceptions. Flags are never null."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnull, when

from tillmark.functions.hashing import row_hash
from tillmark.functions.numbers import is_positive

# Deduplication key: records that match on these columns are the same invoice line.
LINE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)
LINE_KEY = ("line_key_high", "line_key_low")
EXCEPTION_FLAGS = ("is_cancellation", "is_negative_quantity", "is_invalid_unit_price")

# Mutually exclusive exception categories (column name -> label), in order of precedence.
EXCEPTION_CATEGORIES = {
    "cancellation_negative": "Cancellation + negative quantity",
    "cancellation_only": "Cancellation without negative quantity",
    "negative_only": "Negative quantity without cancellation",
    "invalid_price_only": "Invalid price only",
    "other_exception": "Other exception",
}


def line_key() -> dict[str, Column]:
    """Return a 128-bit hash key that replaces the line's long strings in shuffles and streaming state.

    The key does not depend on the decimal scale of the stored price.
    """
    return {
        name: row_hash(LINE_COLUMNS, seed, {"unit_price": "double"})
        for seed, name in enumerate(LINE_KEY)
    }


def line_amount() -> Column:
    """Return quantity times price as a decimal, so that sums do not depend on row order."""
    return expr("quantity * unit_price")


def is_cancellation() -> Column:
    """Check if `invoice_no` starts with C or c after any whitespace. Most start with a digit and skip the regex."""
    is_candidate = expr(
        "invoice_no IS NOT NULL AND (invoice_no < '0' OR invoice_no >= 'C')"
    )
    return is_candidate & col("invoice_no").rlike(r"(?U)\A\s*[Cc]")


def is_negative_quantity() -> Column:
    return expr("quantity IS NOT NULL AND quantity < 0")


def is_invalid_unit_price() -> Column:
    return ~is_positive("unit_price")


def exception_flags() -> dict[str, Column]:
    return dict(
        zip(
            EXCEPTION_FLAGS,
            (is_cancellation(), is_negative_quantity(), is_invalid_unit_price()),
        )
    )


def is_clean() -> Column:
    """Check for a non-cancelled purchase with positive quantity and price. Every other line is an exception."""
    return is_positive("quantity") & is_positive("unit_price") & ~is_cancellation()


def is_attributable() -> Column:
    """Check that the customer ID, invoice number and invoice date are all non-null."""
    return expr(
        "customer_id IS NOT NULL AND invoice_no IS NOT NULL AND invoice_date IS NOT NULL"
    )


def is_eligible() -> Column:
    """Check if the line is a purchase that counts towards customer metrics."""
    return is_attributable() & is_clean()


def eligibility_faults() -> dict[str, Column]:
    """Return the violation conditions, keyed by name, for validating lines delivered as eligible."""
    return {
        **{
            name.upper(): isnull(name)
            for name in ("customer_id", "invoice_no", "invoice_date")
        },
        **{
            name.upper(): ~is_positive(name)
            for name in ("quantity", "unit_price", "transaction_amount")
        },
        "CANCELLATION": is_cancellation(),
    }


def exception_category() -> Column:
    """Assign an exception line to a single category based on its three flag columns."""
    cancelled, negative, invalid_price = map(col, EXCEPTION_FLAGS)
    return (
        when(cancelled & negative, EXCEPTION_CATEGORIES["cancellation_negative"])
        .when(cancelled, EXCEPTION_CATEGORIES["cancellation_only"])
        .when(negative, EXCEPTION_CATEGORIES["negative_only"])
        .when(invalid_price, EXCEPTION_CATEGORIES["invalid_price_only"])
        .otherwise(EXCEPTION_CATEGORIES["other_exception"])
    )
