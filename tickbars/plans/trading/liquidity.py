"""Estimate liquidity and trading costs from deals alone, without order book data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.numbers import BASIS_POINTS
from tickbars.operators.bars import (
    with_open_close,
    with_previous_close,
    intraday_window,
)
from tickbars.operators.misprints import filtered_minute_candles
from tickbars.operators.ticks import latest_deal_versions, valid_ticks
from tickbars.sources.tables import load


def compute_liquidity(
    ticks: DataFrame, min_returns: int = 10, max_high_low_ratio: float = 1.25
) -> DataFrame:
    """Compute two daily liquidity metrics per symbol from one-minute log returns.

    ``spread_bp`` is the bid-ask spread implied by negative return autocovariance (Roll's
    estimator), or 0 if the autocovariance is not negative. ``move_bp_per_lot`` is the mean absolute
    one-minute return per lot traded (Amihud's ratio). Deals are deduplicated to their latest
    version, and misprints are excluded.

    Log returns are not meaningful for near-zero prices, such as those of spread instruments. Both
    metrics are therefore null if the day's high exceeds ``max_high_low_ratio`` times its low, or
    if the low is not positive.
    """
    deals = latest_deal_versions(ticks, "volume").filter("volume > 0")
    bars = with_open_close(filtered_minute_candles(deals, volume=F.sum("volume")))
    has_valid_range = F.expr(
        f"min(low) > 0 AND max(high) <= {max_high_low_ratio}D * min(low)"
    )
    spread = F.expr("2 * sqrt(greatest(0, -avg(r * r_before)))")
    return (
        with_previous_close(bars)
        .withColumn("r", F.expr(f"{BASIS_POINTS} * ln(try_divide(close, previous))"))
        .withColumn("r_before", F.lag("r").over(intraday_window("symbol")))
        .groupBy("symbol", "trade_date")
        .agg(
            F.expr("count(previous) AS n_returns"),
            F.expr("sum(volume) AS volume"),
            F.when(has_valid_range, spread).alias("spread_bp"),
            F.when(has_valid_range, F.expr("avg(abs(r) / volume)")).alias(
                "move_bp_per_lot"
            ),
        )
        .filter(f"n_returns >= {min_returns}")
    )


def detect_sweeps(ticks: DataFrame, min_levels: int = 2) -> DataFrame:
    """Find orders filled at multiple price levels and compute slippage from the best fill price.

    Deals with the same symbol, millisecond and taker side are treated as fills of one order.
    Deals are deduplicated to their latest version and must have a positive price and volume.
    """
    order_keys = ["symbol", "moment", "direction"]
    deals = latest_deal_versions(ticks, "volume", "direction")
    price_levels = (
        deals.filter("price > 0 AND volume > 0 AND direction IN ('B', 'S')")
        .groupBy(*order_keys, "price")
        .agg(F.expr("count(*) AS n_fills"), F.expr("sum(volume) AS volume"))
    )
    return (
        price_levels.groupBy(*order_keys)
        .agg(
            F.expr("sum(n_fills) AS n_fills"),
            F.expr("count(*) AS n_levels"),
            F.expr("sum(volume) AS volume"),
            F.expr("IF(direction = 'B', min(price), max(price)) AS best_price"),
            F.expr("IF(direction = 'B', max(price), min(price)) AS worst_price"),
            F.expr("sum(price * volume) / sum(volume) AS vwap"),
        )
        .filter(f"n_levels >= {min_levels}")
        .selectExpr(
            "*", f"{BASIS_POINTS} * abs(vwap - best_price) / best_price AS slippage_bp"
        )
    )


def daily_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the implied spread and price impact per lot for each symbol and day."""
    return compute_liquidity(valid_ticks(load(spark, data_dir, "ticks")))


def sweep_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aggressive orders that swept multiple price levels, reconstructed from their fills."""
    return detect_sweeps(valid_ticks(load(spark, data_dir, "ticks")))
