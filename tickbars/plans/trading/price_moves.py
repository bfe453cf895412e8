"""Realized volatility, order flow price impact and trade markouts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.functions.columns import explode_distinct_values
from tickbars.functions.numbers import BASIS_POINTS
from tickbars.functions.statistics import pearson_corr, regression_slope
from tickbars.operators.bars import (
    build_candles,
    close_bars,
    seconds_to_ms,
    aggregate_ticks,
    width_in_seconds,
    with_previous_close,
)
from tickbars.operators.series import RunningAggregate, as_of_join
from tickbars.operators.ticks import positive_price_ticks, signed_volume
from tickbars.operators.volatility import daily_volatility
from tickbars.sources.scratch import materialize
from tickbars.sources.tables import load


def estimate_flow_impact(
    ticks: DataFrame, width_ms: int = moments.MINUTE_MS, min_bars: int = 10
) -> DataFrame:
    """Regress each symbol's bar returns on net order flow to get impact in basis points per lot."""
    bars = build_candles(ticks, [width_ms], flow=F.sum(signed_volume()))
    return (
        with_previous_close(bars)
        .dropna(subset="previous")
        .selectExpr(
            "symbol", "flow", f"{BASIS_POINTS} * (close - previous) / previous AS move"
        )
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS n_bars"),
            regression_slope("move", "flow").alias("impact"),
            pearson_corr("move", "flow").alias("corr"),
        )
        .filter(f"n_bars >= {min_bars} AND impact IS NOT NULL")
    )


def compute_markouts(
    ticks: DataFrame, horizons_s: Sequence[int] = (1, 10, 300)
) -> DataFrame:
    """Compute volume-weighted taker markouts, in basis points, per symbol, size class and horizon.

    The markout price is the symbol's last price that day at or before the horizon. Ticks are
    pre-aggregated by millisecond and price, and the as-of join is segmented by minute, so bursts
    of trading are spread across many tasks regardless of horizon length.
    """
    size_class = """CASE WHEN volume > 0 AND direction IN ('B', 'S') THEN
                        CASE WHEN volume < 10 THEN 'small'
                             WHEN volume < 100 THEN 'medium' ELSE 'large' END
                    END AS size_class"""
    aggregated_ticks = aggregate_ticks(
        ticks,
        ["moment", "symbol", "price", F.expr(size_class)],
        volume=F.sum(F.abs(signed_volume())),
        flow=F.sum(signed_volume()),
    ).withColumns({"day": moments.day_of(), "ms": moments.time_ms()})
    aggregated_ticks = materialize(aggregated_ticks.drop("first_tick", "high", "low"))

    probes = (
        aggregated_ticks.filter("size_class IS NOT NULL")
        .drop("moment", "last_tick")
        .withColumn("horizon", explode_distinct_values(horizons_s, "INT"))
        .withColumn("ms", F.col("ms") + F.col("horizon") * moments.SECOND_MS)
    )
    prices = aggregated_ticks.select("symbol", "day", "ms", "last_tick")
    latest_tick = RunningAggregate(F.max, F.col("last_tick"))
    markout = (
        f"{BASIS_POINTS} * sum(flow * (later.price - price) / price) / sum(volume)"
    )
    return (
        as_of_join(
            probes,
            prices,
            ["symbol", "day"],
            "ms",
            moments.MINUTE_MS,
            later=latest_tick,
        )
        .groupBy("symbol", "size_class", "horizon")
        .agg(F.expr("sum(n_ticks) AS n_trades"), F.expr(f"{markout} AS mean_markout"))
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized and jump-robust bipower volatility from 10, 60 and 300 s returns."""
    bars = close_bars(
        positive_price_ticks(load(spark, data_dir, "ticks")),
        seconds_to_ms([10, 60, 300]),
    )
    daily = daily_volatility(bars, ["symbol", "width_ms"]).filter("n_returns > 0")
    metrics = ("n_returns", "volatility", "bipower_volatility")
    return daily.select("symbol", "trade_date", width_in_seconds(), *metrics)


def order_flow_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price impact of one-minute net order flow for each symbol."""
    return estimate_flow_impact(positive_price_ticks(load(spark, data_dir, "ticks")))


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute markouts (post-trade price moves in the taker's favour) by deal size."""
    return compute_markouts(positive_price_ticks(load(spark, data_dir, "ticks")))
