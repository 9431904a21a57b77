"""Parse strings into typed values. Invalid input returns null instead of raising."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, regexp_replace, when

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
# Capture groups: an ISO date (1) or month, day and year (2-4), followed by the time of day (5).
DATE_PATTERN = (
    r"\A(?:((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})|([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4}))"
    r"((?:[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)?)\z"
)


def parse_strict_double(text: Column) -> Column:
    """Parse a double from digits with an optional sign and decimal point. '1e3', 'NaN' and ' 6' return null."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a timestamp in the exact format yyyy-MM-dd HH:mm:ss. Invalid dates return null."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def any_decimal(text: Column) -> Column:
    """Parse a finite double, allowing a sign, an exponent, a leading decimal point and surrounding spaces."""
    number = when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return when(F.abs(number) < float("inf"), number)


def any_timestamp(text: Column) -> Column:
    """Parse a timestamp from yyyy-MM-dd or M/d/yyyy, optionally followed by a space or T and H:mm or H:mm:ss."""
    iso_text = when(
        text.contains("/"), regexp_replace(text, DATE_PATTERN, "$4-$2-$3$5")
    ).otherwise(text)
    return when(text.rlike(DATE_PATTERN), iso_text.try_cast("timestamp_ntz"))


def parse_flag(text: Column) -> Column:
    """Return true for 'true' (case-insensitive) and false for anything else, including null."""
    return lower(text).eqNullSafe("true")


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes spaces."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def snake_case(header: str) -> str:
    """Convert a CSV header to a snake_case column name, e.g. 'CustomerID' to 'customer_id'."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", header).lower()
