"""The Hayashi-Yoshida covariance estimator, which does not require synchronized bars.

It sums the products of two symbols' tick-to-tick log returns wherever their intervals overlap.
The other symbol's intervals that overlap a given one are consecutive, so their returns telescope
to a single log ratio, found by binary search; interval pairs are never enumerated.

High-volume days are split into segments. An interval is replicated to every segment it spans,
and a pair of intervals is counted in the segment where the later one starts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.operators.bars import close_bars
from tickbars.operators.series import sample_segment_bounds, with_segments
from tickbars.operators.tiles import PAIR_KEYS
from tickbars.sources.scratch import materialize

MIN_TICKS_PER_SEGMENT = 250_000

_SEGMENT_KEYS = ["segment", "trade_date", "sector"]
_SCHEMA = "sec1 string, sec2 string, trade_date date, products double"


def overlap_covariances(
    ticks: DataFrame, instruments: DataFrame, min_segment: int = MIN_TICKS_PER_SEGMENT
) -> DataFrame:
    """Compute daily ``covariance`` and ``corr`` for same-sector pairs. Prices must be positive."""
    prices = (
        with_segments(
            close_bars(ticks, [1]),
            sample_segment_bounds(ticks, ["moment"], min_segment),
        )
        .join(instruments.select("symbol", "sector").dropna(), "symbol")
        .selectExpr(*_SEGMENT_KEYS, "symbol", "moment", "close", "segment AS home")
    )
    sums = materialize(
        prices.unionByName(_crossing_interval_endpoints(prices))
        .groupBy(*_SEGMENT_KEYS)
        .applyInArrow(_segment_products, _SCHEMA)
        .groupBy(*PAIR_KEYS, "trade_date")
        .agg(F.sum("products").alias("covariance"))
    )
    pairs = sums.filter("sec1 != sec2")
    variances = sums.filter("sec1 = sec2")
    for leg in "12":
        stddevs = variances.selectExpr(
            f"sec{leg}", "trade_date", f"sqrt(covariance) AS spread{leg}"
        )
        pairs = pairs.join(stddevs, [f"sec{leg}", "trade_date"])
    corr = "try_divide(covariance, spread1 * spread2) AS corr"
    return pairs.selectExpr(*PAIR_KEYS, "trade_date", "covariance", corr)


def _crossing_interval_endpoints(prices: DataFrame) -> DataFrame:
    """Replicate both endpoints of each boundary-crossing interval to every segment it spans."""
    template = (
        "struct({0}(moment) AS moment, {0}_by(close, moment) AS close, segment AS home)"
    )
    endpoints = prices.groupBy(*_SEGMENT_KEYS, "symbol").agg(
        F.expr(template.format("min")).alias("first"),
        F.expr(template.format("max")).alias("last"),
    )
    day_window = Window.partitionBy("symbol", "trade_date").orderBy("segment")
    return (
        endpoints.withColumn("before", F.lag("last").over(day_window))
        .withColumn("segment", F.explode(F.sequence("before.home", "segment")))
        .selectExpr(*_SEGMENT_KEYS, "symbol", "inline(array(before, first))")
    )


def _segment_products(prices: pa.Table) -> pa.Table:
    """Sum return products per pair in one segment; ``sec1 = sec2`` rows hold sums of squares."""
    symbols = prices["symbol"].unique().sort()
    symbol_ids = pc.index_in(prices["symbol"], symbols).to_numpy()
    order = np.lexsort((prices["moment"].to_numpy(), symbol_ids))
    moment, close, source_segment = (
        prices[name].to_numpy()[order] for name in ("moment", "close", "home")
    )
    start_idx = np.flatnonzero(
        (np.diff(symbol_ids[order]) == 0) & (np.diff(moment) > 0)
    )
    batches = _overlap_products(
        symbol=symbol_ids[order][start_idx],
        start=moment[start_idx],
        end=moment[start_idx + 1],
        opens=close[start_idx],
        closes=close[start_idx + 1],
        began_earlier=source_segment[start_idx] < prices["segment"][0].as_py(),
    )
    sec1, sec2, products = map(np.concatenate, zip(*batches, strict=True))
    trade_date = pa.repeat(prices["trade_date"][0], len(products))
    columns = [symbols.take(sec1), symbols.take(sec2), trade_date, products]
    return pa.table(columns, [*PAIR_KEYS, "trade_date", "products"])


def _overlap_products(
    symbol: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    opens: np.ndarray,
    closes: np.ndarray,
    began_earlier: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``sec1, sec2, products`` arrays. Intervals must be sorted by symbol and time."""
    returns = np.log(closes / opens)
    symbols, bounds = _unique_with_starts(symbol)
    yield symbols, symbols, np.add.reduceat(
        np.where(began_earlier, 0, returns**2), bounds
    )

    for sec2, low, high in zip(symbols, bounds, [*bounds[1:], len(symbol)]):
        first = low + np.searchsorted(end[low:high], start[:low], side="right")
        stop = low + np.searchsorted(start[low:high], end[:low], side="left")
        # Skip pairs where both intervals began before this segment; they are already counted.
        first = np.maximum(first, low + (began_earlier[:low] & began_earlier[low]))
        overlaps = np.flatnonzero(first < stop)
        products = returns[overlaps] * np.log(
            closes[stop[overlaps] - 1] / opens[first[overlaps]]
        )
        sec1, starts = _unique_with_starts(symbol[overlaps])
        yield sec1, np.full(len(sec1), sec2), np.add.reduceat(products, starts)


def _unique_with_starts(symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the start index of each."""
    starts = np.flatnonzero(np.diff(symbol, prepend=-1))
    return symbol[starts], starts
