"""Additional correlation measures: summaries by bar width, rank correlation and autocorrelation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tickbars.functions.numbers import simple_return
from tickbars.functions.statistics import pearson_corr
from tickbars.operators.bars import (
    FIVE_MINUTES_MS,
    close_bars,
    seconds_to_ms,
    width_in_seconds,
)
from tickbars.operators.ordering import with_position
from tickbars.operators.pair_sums import correlate_pairs
from tickbars.operators.rank_correlation import rank_correlations
from tickbars.operators.series import SeriesSpec, apply_bounded_window
from tickbars.operators.ticks import MAIN_SESSION, positive_price_ticks
from tickbars.operators.tiles import PAIR_KEYS
from tickbars.sources.tables import load

COMPARED_WIDTHS_S = (1, 5, 10, 30, 300, 1800)


def summarize_by_width(
    bars: DataFrame, instruments: DataFrame, min_returns: int = 10
) -> DataFrame:
    """Compute the mean and exact median correlation by bar width and pair ``relation``.

    The median is selected by position after a parallel sort, so no group is held in memory.
    """
    pairs = correlate_pairs(bars).filter(
        f"n_returns >= {min_returns} AND corr IS NOT NULL"
    )
    for leg in "12":
        leg_cols = (
            f"symbol sec{leg}",
            f"underlying underlying{leg}",
            f"sector sector{leg}",
        )
        pairs = pairs.join(instruments.selectExpr(*leg_cols), f"sec{leg}", "left")
    relation_expr = """CASE WHEN underlying1 = underlying2 THEN 'underlying'
                       WHEN sector1 = sector2 THEN 'sector' ELSE 'other' END AS relation"""
    group_keys = ["width", "relation"]
    labeled_pairs = pairs.select(
        width_in_seconds(), F.expr(relation_expr), "corr", *PAIR_KEYS
    )
    ranked = with_position(labeled_pairs, labeled_pairs.columns)

    group_stats = ranked.groupBy(*group_keys).agg(
        F.expr("count(*) AS n_pairs"),
        F.expr("avg(corr) AS mean_corr"),
        F.expr("(min(position) + max(position)) / 2 AS middle"),
    )
    return (
        group_stats.selectExpr(
            "*", "explode(array(floor(middle), ceil(middle))) AS position"
        )
        .join(ranked.select("position", "corr"), "position")
        .groupBy(*group_keys)
        .agg(
            F.expr("max(n_pairs) AS n_pairs"),
            F.expr("max(mean_corr) AS mean_corr"),
            F.expr("avg(corr) AS median_corr"),
        )
    )


def autocorrelations(
    bars: DataFrame, lags: Sequence[int] = (1, 2, 3, 4, 5)
) -> DataFrame:
    """Compute the autocorrelation of returns per symbol, width and lag (``shift``)."""

    def with_lagged_returns(df: DataFrame, window: WindowSpec) -> DataFrame:
        df = df.withColumn("previous", F.lag("close").over(window))
        df = df.withColumn("r", simple_return("close", "previous"))
        return df.withColumns(
            {f"r_{lag}": F.lag("r", lag).over(window) for lag in lags}
        )

    series = SeriesSpec(["symbol", "width_ms"], ["moment"], "trade_date")
    lag_structs = ", ".join(
        f"struct({lag} AS shift, r_{lag} AS earlier)" for lag in lags
    )
    return (
        apply_bounded_window(bars, series, with_lagged_returns, before=max(lags) + 1)
        .selectExpr("symbol", "width_ms", "r", f"inline(array({lag_structs}))")
        .dropna(subset="earlier")
        .groupBy("symbol", width_in_seconds(), "shift")
        .agg(F.expr("count(*) AS n_pairs"), pearson_corr("r", "earlier").alias("corr"))
        .dropna(subset="corr")
    )


def correlation_by_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how correlation grows with bar width for related and unrelated contracts."""
    ticks = positive_price_ticks(load(spark, data_dir, "ticks"))
    bars = close_bars(ticks, seconds_to_ms(COMPARED_WIDTHS_S))
    return summarize_by_width(bars, load(spark, data_dir, "instruments"))


def rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's five-minute rank correlation, which is robust to bad ticks and jumps."""
    ticks = positive_price_ticks(load(spark, data_dir, "ticks"))
    return rank_correlations(close_bars(ticks, [FIVE_MINUTES_MS])).drop("width_ms")


def return_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each symbol's 1-, 5- and 10-second main-session returns."""
    ticks = positive_price_ticks(load(spark, data_dir, "ticks")).filter(
        MAIN_SESSION.hours()
    )
    return autocorrelations(close_bars(ticks, seconds_to_ms([1, 5, 10])))
