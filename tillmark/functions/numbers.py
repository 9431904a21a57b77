"""Numeric predicates and ratios."""

from collections.abc import Iterable
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, expr, try_divide, when


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(add, terms)


def is_positive(column: str) -> Column:
    """Check if the value is positive (false for null), in a form that allows Parquet predicate pushdown."""
    return expr(f"{column} IS NOT NULL AND {column} > 0")


def is_finite(*columns: str) -> Column:
    """Check that no column is null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return expr(
        " AND ".join(
            f"{name} IS NOT NULL AND abs({name}) < double('inf')" for name in columns
        )
    )


def is_missing(column: str) -> Column:
    return expr(f"{column} IS NULL OR isnan({column})")


def is_infinite(column: str) -> Column:
    return expr(f"abs({column}) <=> double('inf')")


def is_close(
    actual: Column, expected: Column, abs_tol: float = 1e-6, rel_tol: float = 1e-9
) -> Column:
    return F.abs(actual - expected) <= abs_tol + rel_tol * F.abs(expected)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double")) * 100


def sample_skewness(column: str) -> Column:
    """Aggregate to bias-corrected skewness (G1): null for fewer than three values, 0 for a constant column."""
    n = f"double(count({column}))"
    return expr(
        f"CASE WHEN {n} < 3 THEN NULL WHEN min({column}) = max({column}) THEN 0D"
        f" ELSE skewness({column}) * sqrt({n} * ({n} - 1)) / ({n} - 2) END"
    )


def check_status(passed: Column, otherwise: str = "FAIL") -> Column:
    """Return 'PASS' where the condition is true, and `otherwise` where it is false or null."""
    return when(passed, "PASS").otherwise(otherwise)


def names_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
