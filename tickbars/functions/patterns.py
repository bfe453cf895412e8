"""Symbol filtering with Java regular expressions."""

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A valid pattern may end inside a \Q quote or a comment, which would consume any appended suffix.
_PATTERN_TERMINATORS = ("", r"\E", "\n")


def get_pattern_error(pattern: str) -> str | None:
    """Return the regex compilation error message, or None if the pattern is valid."""
    try:
        SparkSession.active()._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException as error:
        return str(error).splitlines()[0]
    return None


def matches_whole(pattern: str, column: str = "symbol") -> Column:
    """Return true if the pattern matches the entire string."""
    return F.col(column).rlike(rf"\A{_wrap_in_group(pattern)}\z")


def matches_start(pattern: str, column: str = "symbol") -> Column:
    """Return true if the pattern matches a prefix of the string."""
    return F.col(column).rlike(rf"\A{_wrap_in_group(pattern)}")


def _wrap_in_group(pattern: str) -> str:
    if error := get_pattern_error(pattern):
        raise ValueError(f"Invalid symbol pattern {pattern!r}: {error}")
    groups = (f"(?:{pattern}{terminator})" for terminator in _PATTERN_TERMINATORS)
    return next(group for group in groups if get_pattern_error(group) is None)
