"""Helpers that control how Spark evaluates column expressions."""

from collections.abc import Iterable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(**columns: Column) -> Column:
    """Project columns in a ``select`` so that downstream filters do not recompute them.

    Catalyst inlines an expression into every predicate that references it, which could parse
    the same field many times. It does not inline generator output, so the expressions are
    wrapped in a single-row generator.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def explode_distinct_values(values: Iterable[int], data_type: str) -> Column:
    """Explode each row into one row per distinct value, avoiding a cross join."""
    values_sql = ", ".join(str(int(value)) for value in sorted(set(values)))
    return F.expr(f"explode(CAST(array({values_sql}) AS ARRAY<{data_type}>))")


def row_index_in_partition() -> Column:
    """Return the 0-based row index per partition (low 33 bits of ``monotonically_increasing_id``)."""
    return F.monotonically_increasing_id() % (1 << 33)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def covering_ranges(
    values: Iterable[int], max_ranges: int = 32
) -> list[tuple[int, int]]:
    """Return up to ``max_ranges`` inclusive ranges covering all values, split at the widest gaps.

    Filtering on a few ranges allows predicate pushdown against Parquet min/max statistics.
    """
    sorted_values = sorted(set(values))
    gaps = [(low, high) for low, high in pairwise(sorted_values) if high - low > 1]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    bounds = [
        *sorted_values[:1],
        *(bound for gap in widest_gaps for bound in gap),
        *sorted_values[-1:],
    ]
    return list(zip(bounds[::2], bounds[1::2], strict=True))
