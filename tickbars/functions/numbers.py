"""Strict number parsing and numeric expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BASIS_POINTS = 10_000

# Spark's casts also accept padding and suffixes such as "1d", so validate the string first.
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def parse_integer(text: str) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer; null if invalid."""
    return F.expr(
        f"IF({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS BIGINT), NULL)"
    )


def parse_decimal(text: str) -> Column:
    """Parse a decimal number with optional fraction and exponent as a double; null if invalid."""
    return F.expr(
        f"IF({text} RLIKE r'{_DECIMAL_PATTERN}', try_cast({text} AS DOUBLE), NULL)"
    )


def is_finite(*values: str) -> Column:
    """Return true if no value is null, NaN or infinite, and false otherwise."""
    predicates = (
        f"({value}) IS NOT NULL AND abs({value}) < double('inf')" for value in values
    )
    return F.expr(" AND ".join(predicates))


def simple_return(price: str, prev_price: str) -> Column:
    """Compute ``(price - prev_price) / prev_price``; null if ``prev_price`` is null or zero."""
    return F.expr(f"try_divide(({price}) - ({prev_price}), {prev_price})")


def magnitude_bucket(value: str, per_e_fold: int) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in the value."""
    return F.expr(f"floor(signum({value}) * log1p(abs({value})) * {per_e_fold})")
