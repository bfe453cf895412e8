"""Futures analytics: settlement prices, term structure and open interest."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.operators.bars import (
    FIVE_MINUTES_MS,
    close_bars,
    partial_candles,
    with_open_close,
    with_previous_close,
    intraday_window,
)
from tickbars.operators.misprints import filtered_minute_candles
from tickbars.operators.ticks import (
    join_sessions,
    last_open_positions,
    latest_deal_versions,
    positive_price_ticks,
    valid_ticks,
)
from tickbars.sources.tables import load

DAYS_PER_YEAR = 365


def compute_settlement_prices(
    ticks: DataFrame, sessions: DataFrame, closing_minutes: int = 15
) -> DataFrame:
    """Compute a ``settlement`` price per symbol and session that is robust to a single last deal.

    Uses the VWAP of the session's closing minutes, falling back to the session's last price if
    nothing traded in that window; ``method`` records which was used. Deals are deduplicated to
    their latest version, and misprints are excluded.
    """
    deals = latest_deal_versions(ticks, "volume").filter("volume > 0")
    minute_bars = filtered_minute_candles(
        deals, volume=F.sum("volume"), value=F.expr("sum(price * volume)")
    )
    closing_start_ms = (
        moments.hhmm_to_ms("time_to") - closing_minutes * moments.MINUTE_MS
    )
    is_closing = moments.time_ms() >= closing_start_ms
    keys = ("session_id", "symbol", "trade_date", "session_name")
    session_stats = (
        join_sessions(minute_bars, sessions)
        .groupBy(*keys)
        .agg(
            F.max("last_tick").alias("last_tick"),
            F.sum(F.when(is_closing, F.col("volume")).otherwise(0)).alias(
                "closing_volume"
            ),
            F.sum(F.when(is_closing, F.col("value"))).alias("closing_value"),
        )
    )
    return session_stats.selectExpr(
        *keys,
        "coalesce(try_divide(closing_value, closing_volume), last_tick.price) AS settlement",
        "IF(closing_volume > 0, 'closing_vwap', 'last_price') AS method",
        "closing_volume",
        "last_tick.price AS last_price",
    )


def build_expiry_curves(daily_closes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Rank unexpired contracts by expiry per underlying and day; ``position`` 1 is the nearest.

    ``carry`` is the annualized log price change from the previous expiry to this one. It is null
    for the front contract and when the previous contract has the same expiry date.
    """
    expiry_window = Window.partitionBy("underlying", "trade_date").orderBy(
        "expiry_date", "symbol"
    )
    log_price_ratio = F.ln(F.col("close") / F.lag("close").over(expiry_window))
    expiry_gap_days = F.col("days_to_expiry") - F.lag("days_to_expiry").over(
        expiry_window
    )
    return (
        daily_closes.join(instruments, "symbol")
        .withColumn("days_to_expiry", F.date_diff("expiry_date", "trade_date"))
        .filter("days_to_expiry >= 0")
        .select(
            *("underlying", "trade_date"),
            F.row_number().over(expiry_window).alias("position"),
            *("symbol", "days_to_expiry", "close"),
            F.try_divide(DAYS_PER_YEAR * log_price_ratio, expiry_gap_days).alias(
                "carry"
            ),
        )
    )


def compute_position_flows(
    ticks: DataFrame, width_ms: int = FIVE_MINUTES_MS
) -> DataFrame:
    """Count bars and sum absolute open interest changes, in lots, per symbol, day and ``flow``.

    Rising open interest is ``new_longs`` if the price rose and ``new_shorts`` if it fell. Falling
    open interest is ``short_covering`` or ``long_liquidation``, respectively. Bars where either
    the price or open interest is unchanged are excluded.
    """
    bars = with_open_close(
        partial_candles(ticks, width_ms, open_pos=last_open_positions())
    )
    open_interest_change = F.col("open_pos") - F.lag("open_pos").over(
        intraday_window("symbol")
    )
    flow = """IF(close > previous, IF(opened > 0, 'new_longs', 'short_covering'),
                                   IF(opened > 0, 'new_shorts', 'long_liquidation')) AS flow"""
    return (
        with_previous_close(bars.dropna(subset="open_pos"))
        .withColumn("opened", open_interest_change)
        .filter("opened != 0 AND close != previous")
        .groupBy("symbol", "trade_date", F.expr(flow))
        .agg(F.expr("count(*) AS n_bars"), F.expr("sum(abs(opened)) AS lots"))
    )


def settlement_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the settlement price per symbol and session from the session's last 15 minutes."""
    ticks = valid_ticks(load(spark, data_dir, "ticks"))
    return compute_settlement_prices(ticks, load(spark, data_dir, "trading_sessions"))


def futures_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each underlying's daily closes by expiry, with the annualized roll cost."""
    closes = close_bars(
        positive_price_ticks(load(spark, data_dir, "ticks")), [moments.DAY_MS]
    )
    return build_expiry_curves(closes, load(spark, data_dir, "instruments"))


def open_position_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day's price moves by whether open interest rose or fell."""
    return compute_position_flows(valid_ticks(load(spark, data_dir, "ticks")))
