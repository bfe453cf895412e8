"""Minute candles with obvious bad prints (tenfold, zero or negative prices) filtered out."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.operators.bars import merge_candles, partial_candles
from tickbars.operators.series import bar_series, apply_bounded_window
from tickbars.sources.scratch import materialize

MEDIAN_HALF_WINDOW = 5


def filtered_minute_candles(trades: DataFrame, **totals: Column) -> DataFrame:
    """Build one-minute partial candles, with any additive ``totals``, excluding price outliers.

    A minute's ``level`` is the rolling median of its close and ``MEDIAN_HALF_WINDOW`` closes on
    either side, across days. A price is an outlier if it differs from that level by more than a
    factor of three and by more than six times the closes' median absolute deviation. Nothing is
    filtered when the level is zero or negative.
    """

    def collect_window_closes(df: DataFrame, window: WindowSpec) -> DataFrame:
        centered_window = window.rowsBetween(-MEDIAN_HALF_WINDOW, MEDIAN_HALF_WINDOW)
        return df.withColumn("near", F.collect_list("close").over(centered_window))

    by_price = materialize(
        partial_candles(trades, moments.MINUTE_MS, ("symbol", "price"), **totals)
    )
    closes = by_price.groupBy("symbol", "moment").agg(
        F.expr("max(last_tick).price AS close")
    )
    rolling_stats = (
        apply_bounded_window(
            closes,
            bar_series("symbol"),
            collect_window_closes,
            MEDIAN_HALF_WINDOW,
            MEDIAN_HALF_WINDOW,
        )
        .withColumn("level", _median("near"))
        .withColumn(
            "deviation", _median("transform(near, close -> abs(close - level))")
        )
        .select("symbol", "moment", "level", "deviation")
    )
    with_stats = by_price.join(rolling_stats, ["symbol", "moment"])
    valid_candles = with_stats.filter(
        "level <= 0 OR price BETWEEN level / 3 AND level * 3 OR abs(price - level) <= 6 * deviation"
    )
    return merge_candles(valid_candles.drop("price", "level", "deviation"))


def _median(array_expr: str) -> Column:
    """Return the median of an array, using the lower middle value for even lengths."""
    return F.expr(f"sort_array({array_expr})[int((size({array_expr}) - 1) div 2)]")
