"""Split a table into a few similarly sized batches for incremental jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quantile_cuts(df: DataFrame, value: Column, n_batches: int) -> list[int]:
    """Return the inclusive upper bound of the integer ``value`` for every batch but the last.

    Returns an empty list if the input is empty.
    """
    quantiles = [i / n_batches for i in range(1, n_batches)]
    if not quantiles:
        return []
    return (
        df.agg(F.percentile_approx(value, quantiles, accuracy=32 * n_batches)).first()[
            0
        ]
        or []
    )


def part_number(value: Column, bounds: Sequence[int]) -> Column:
    """Return a value's zero-based batch number given ``bounds``. Equal values share a batch."""
    return F.size(
        F.filter(F.lit(list(bounds)).cast("array<bigint>"), lambda bound: value > bound)
    )


def file_batch_number(n_batches: int) -> Column:
    """Hash ``file_name`` to a zero-based batch number, keeping each file's lines together."""
    return F.pmod(F.xxhash64("file_name"), F.lit(n_batches))
