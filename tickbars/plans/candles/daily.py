"""End-of-day tables and the series derived from them."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.functions.numbers import simple_return
from tickbars.operators.bars import OHLC, aggregate_ticks, with_open_close
from tickbars.operators.ticks import (
    filter_feed_by_date,
    last_open_positions,
    positive_price_ticks,
    deduplicate_ticks,
)
from tickbars.sources.store import Store, create_scratch_store
from tickbars.sources.tables import load

SUMMARY_TABLE = "daily_summary"


def summarize_days(
    ticks: DataFrame, instruments: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Compute OHLC, return, overnight gap, volume, turnover and open interest per symbol and day.

    ``history`` holds summaries of the days before these ticks and supplies the previous closes.
    """
    daily_bars = aggregate_ticks(
        deduplicate_ticks(ticks),
        ["symbol", moments.day_of()],
        volume=F.expr("sum(IF(volume > 0, volume, 0))"),
        value=F.expr("sum(IF(volume > 0, price * volume, 0))"),
        open_pos=last_open_positions(),
    )
    daily_bars = with_open_close(daily_bars).withColumn(
        "trade_date", moments.date_of("last_tick.moment")
    )
    prev_close = F.lag("close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    if history is not None:
        last_closes = history.groupBy("symbol").agg(
            F.max_by("close", "trade_date").alias("carried")
        )
        daily_bars = daily_bars.join(last_closes, "symbol", "left")
        prev_close = F.coalesce(prev_close, "carried")
    return (
        daily_bars.withColumn("previous", prev_close)
        .join(instruments.select("symbol", "lot_size"), "symbol", "left")
        .select(
            "symbol",
            "trade_date",
            *OHLC,
            simple_return("close", "previous").alias("day_return"),
            simple_return("open", "previous").alias("overnight_gap"),
            "volume",
            F.expr("value * lot_size AS turnover"),
            "open_pos",
        )
    )


def publish_summary(
    store: Store, feed: DataFrame, instruments: DataFrame, day: date | None = None
) -> None:
    """Overwrite the date-partitioned summary table, or only the partition for ``day`` if given."""
    with store.commit() as txn:
        history, overwrite_dates = None, None
        if day is not None:
            feed = filter_feed_by_date(
                feed, _date_to_int(day), _date_to_int(day + timedelta(days=1))
            )
            overwrite_dates = [day]
            if txn.has(SUMMARY_TABLE):
                history = txn.read(
                    SUMMARY_TABLE, [d for d in txn.dates(SUMMARY_TABLE) if d < day]
                )
        summary = summarize_days(positive_price_ticks(feed), instruments, history)
        txn.replace(SUMMARY_TABLE, summary, by="trade_date", dates=overwrite_dates)


def build_continuous_contracts(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Build a daily series per underlying that tracks its most traded expiring contract.

    ``adjusted_close`` removes roll gaps by back-adjusting the closes before each roll with the two
    contracts' price ratio on the preceding day. Window partitions hold only one row per day.
    """
    daily_bars = aggregate_ticks(
        ticks.filter("volume > 0"), ["symbol", moments.day_of()], volume=F.sum("volume")
    )
    daily_bars = with_open_close(daily_bars).withColumn(
        "trade_date", moments.date_of("last_tick.moment")
    )
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    active_contracts = (
        daily_bars.withColumn(
            "before", F.lag(F.struct("trade_date", "close")).over(symbol_window)
        )
        .join(instruments.filter("expiry_date IS NOT NULL"), "symbol")
        .groupBy("underlying", "trade_date")
        .agg(
            F.expr("min(struct(-volume, expiry_date, symbol, close, before)) AS leader")
        )
        .select(
            "underlying", "trade_date", "leader.symbol", "leader.close", "leader.before"
        )
    )
    underlying_window = Window.partitionBy("underlying").orderBy("trade_date")
    is_roll = F.coalesce(
        F.col("symbol") != F.lag("symbol").over(underlying_window), F.lit(False)
    )
    traded_prev_day = F.col("before.trade_date") == F.lag("trade_date").over(
        underlying_window
    )
    roll_ratio = F.when(
        is_roll & traded_prev_day,
        F.col("before.close") / F.lag("close").over(underlying_window),
    )
    later_days_window = Window.partitionBy("underlying").orderBy(F.desc("trade_date"))
    later_days_window = later_days_window.rowsBetween(Window.unboundedPreceding, -1)
    adjustment_factor = F.coalesce(
        F.product("ratio").over(later_days_window), F.lit(1.0)
    )
    return (
        active_contracts.withColumns({"rolled": is_roll, "ratio": roll_ratio})
        .withColumn("adjusted_close", F.col("close") * adjustment_factor)
        .drop("before", "ratio")
    )


def daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the end-of-day table: OHLC, return, gap, volume, turnover, open interest."""
    store = create_scratch_store(spark)
    publish_summary(
        store, load(spark, data_dir, "ticks"), load(spark, data_dir, "instruments")
    )
    return store.read(SUMMARY_TABLE)


def continuous_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain each underlying's expiring contracts into one back-adjusted daily series."""
    ticks = positive_price_ticks(load(spark, data_dir, "ticks"))
    return build_continuous_contracts(ticks, load(spark, data_dir, "instruments"))


def _date_to_int(day: date) -> int:
    return day.year * 10_000 + day.month * 100 + day.day
