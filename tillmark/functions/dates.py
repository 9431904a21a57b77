"""Date expressions. Timestamps are timezone-naive, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    datediff,
    expr,
    lit,
    substring_index,
    to_date,
    trunc,
)

MISSING_DATE_LABEL = "NaT"


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month. Group by this and format afterwards: dates are cheaper than strings."""
    return trunc(to_date(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format as yyyy-MM, using 'NaT' for null dates so that those rows form their own group."""
    return coalesce(
        substring_index(to_date(timestamp).cast("string"), "-", 2),
        lit(MISSING_DATE_LABEL),
    )


def day_after(timestamp: Column) -> Column:
    return timestamp + expr("INTERVAL 1 DAY")


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days between two dates, ignoring the time of day."""
    return datediff(to_date(end), to_date(start)).cast("bigint")
