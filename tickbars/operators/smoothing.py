"""Exponential moving averages (EMAs) without a sequential pass over the series."""

import math
import sys
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Maximum growth factor of the weights within a block, well short of overflowing a double.
_MAX_GROWTH = 1e60


class ExponentialAverage(NamedTuple):
    """An EMA of ``value`` with smoothing factor ``rate``, initialized from row ``start``."""

    value: str
    rate: float
    start: int = 1


def with_exponential_averages(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    averages: Mapping[str, ExponentialAverage],
) -> DataFrame:
    """Add the named EMAs to series whose 1-based row number is in ``position_col``.

    Unrolled, the recurrence is a sum of geometrically weighted values. Within a block of rows this
    is an ordinary running sum, so blocks are processed in parallel. Each block then adds the
    carry-over from preceding blocks, looking back until the weights underflow to zero.
    """
    decays = {name: 1 - average.rate for name, average in averages.items()}
    block_size = max(1, int(math.log(_MAX_GROWTH) / -math.log(min(decays.values()))))
    lookback_blocks = math.ceil(
        math.log(sys.float_info.min) / (block_size * math.log(max(decays.values())))
    )

    terms = [
        f"""CASE WHEN {position_col} < {start} THEN 0 WHEN {position_col} = {start} THEN {value}
                 ELSE {rate!r}D * ({value}) END / pow({decays[name]!r}D, _step) AS _{name}"""
        for name, (value, rate, start) in averages.items()
    ]
    blocks = df.selectExpr(
        "*",
        f"({position_col} - 1) div {block_size} AS _block",
        f"({position_col} - 1) % {block_size} + 1 AS _step",
    ).selectExpr("*", *terms)

    totals = blocks.groupBy(*keys, "_block").agg(
        *(F.sum(f"_{name}").alias(f"_{name}") for name in averages)
    )
    preceding_window = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(-lookback_blocks, -1)
    )
    seeds = totals.withColumns(
        {
            f"_{name}": F.collect_list(f"_{name}").over(preceding_window)
            for name in averages
        }
    ).selectExpr(
        *keys,
        "_block",
        "0L AS _step",
        *(
            f"aggregate(_{name}, 0D, (old, new) -> (old + new) * {decay**block_size!r}D) AS _{name}"
            for name, decay in decays.items()
        ),
    )

    running_window = Window.partitionBy(*keys, "_block").orderBy("_step")
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    ema_columns = {
        name: F.sum(f"_{name}").over(running_window) * F.pow(decay, "_step")
        for name, decay in decays.items()
    }
    seeded = blocks.unionByName(seeds, allowMissingColumns=True)
    return (
        seeded.withColumns(ema_columns)
        .filter("_step > 0")
        .select(*df.columns, *averages)
    )
