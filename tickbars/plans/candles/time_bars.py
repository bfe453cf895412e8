"""Time-based bars: close bars, shifted grids, and chart, session and gap-filled candles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.operators.bars import (
    FIVE_MINUTES_MS,
    OHLC,
    build_candles,
    close_bars,
    merge_candles,
    partial_candles,
    with_open_close,
)
from tickbars.operators.pairs import bars_to_shift, shift_bars
from tickbars.operators.ticks import (
    MAIN_SESSION,
    join_sessions,
    valid_ticks,
    deduplicate_ticks,
)
from tickbars.sources.candle_files import read_close_bars, write_close_bars
from tickbars.sources.scratch import materialize, create_scratch_folder
from tickbars.sources.tables import load

FINE_WIDTHS_MS = (1_000, 5_000, 10_000)
CHART_WIDTHS_MS = (60_000, 300_000, 3_600_000)
GRID_SHIFTS = range(-5, 6)


def volume_candles(
    ticks: DataFrame, widths_ms: Sequence[int] = CHART_WIDTHS_MS
) -> DataFrame:
    """Build candles with total, buy and sell volume and the volume-weighted average price (VWAP).

    Ticks without a positive volume are dropped, and the rest are deduplicated.
    """
    bars = build_candles(
        deduplicate_ticks(ticks.filter("volume > 0")),
        widths_ms,
        volume=F.sum("volume"),
        value=F.expr("sum(price * volume)"),
        buy_volume=F.expr("sum(IF(direction = 'B', volume, 0))"),
        sell_volume=F.expr("sum(IF(direction = 'S', volume, 0))"),
    )
    metrics = (
        "n_ticks",
        "volume",
        "value / volume AS vwap",
        "buy_volume",
        "sell_volume",
    )
    return bars.selectExpr("symbol", "width_ms", "moment", *OHLC, *metrics)


def candles_by_session(ticks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build one candle per symbol and calendar session in which it traded."""
    group_keys = ("session_id", "symbol", "trade_date", "session_name")
    # Sessions begin and end on whole minutes, so pre-aggregate by minute before the calendar join.
    minute_bars = join_sessions(partial_candles(ticks, moments.MINUTE_MS), sessions)
    partials = merge_candles(
        minute_bars.drop("moment", "time_from", "time_to"), group_keys
    )
    return with_open_close(partials).select(*group_keys, *OHLC, "n_ticks")


def gap_filled_candles(
    ticks: DataFrame,
    width_ms: int = FIVE_MINUTES_MS,
    time_from: int = 1000,
    time_to: int = 1800,
) -> DataFrame:
    """Build a candle for every interval in the time range on every trading day.

    A symbol's series runs from its first tick to the end of its last day. Empty bars are flagged
    as ``filled`` and forward-filled with the last price from any earlier hour or day. Prices carry
    across days through a table of daily closes, so each symbol-day is filled independently.
    """
    traded_bars = materialize(
        build_candles(ticks, [width_ms]).select("symbol", "moment", *OHLC)
    )
    in_time_range = moments.in_time_range(time_from, time_to)
    time_grid = (
        _overnight_prices(traded_bars)
        .selectExpr(
            "*", f"explode(sequence(0L, {moments.DAY_MS - 1}L, {width_ms}L)) AS ms"
        )
        .select(
            "symbol",
            moments.moment_at_time("ms", "midnight").alias("moment"),
            "overnight",
        )
        .filter(in_time_range)
    )
    day_window = Window.partitionBy("symbol", moments.day_of()).orderBy("moment")
    last_price = F.coalesce(
        F.last("close", ignorenulls=True).over(day_window), "overnight"
    )
    return (
        time_grid.join(traded_bars, ["symbol", "moment"], "full")
        .withColumn("latest", last_price)
        .filter(in_time_range & F.isnotnull("latest"))
        .selectExpr(
            "symbol",
            "moment",
            *(f"coalesce({name}, latest) AS {name}" for name in OHLC),
            "close IS NULL AS filled",
        )
    )


def close_bars_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export 1-, 5- and 10-second close bars as time-ordered CSV and read them back."""
    path = f"{create_scratch_folder(spark)}/close_bars"
    write_close_bars(
        close_bars(valid_ticks(load(spark, data_dir, "ticks")), FINE_WIDTHS_MS), path
    )
    return read_close_bars(spark, path)


def shifted_bar_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift close bars by up to five widths in each direction, then filter to the main session."""
    ticks = valid_ticks(load(spark, data_dir, "ticks"))
    bars = bars_to_shift(ticks, MAIN_SESSION, FINE_WIDTHS_MS, GRID_SHIFTS)
    shifted_bars = shift_bars(bars, GRID_SHIFTS).filter(MAIN_SESSION.hours())
    return shifted_bars.select("symbol", "width_ms", "shift", "moment", "close")


def candles_with_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute, five-minute and hourly chart candles with volume and VWAP."""
    return volume_candles(valid_ticks(load(spark, data_dir, "ticks")))


def session_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one candle per symbol and session, respecting the calendar's breaks and short days."""
    ticks = valid_ticks(load(spark, data_dir, "ticks"))
    return candles_by_session(ticks, load(spark, data_dir, "trading_sessions"))


def candles_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a regular five-minute series per symbol, forward-filling empty bars."""
    return gap_filled_candles(valid_ticks(load(spark, data_dir, "ticks")))


def _overnight_prices(traded_bars: DataFrame) -> DataFrame:
    """Return ``symbol, midnight, overnight`` rows, where ``overnight`` is the prior close.

    Covers every market trading day from a symbol's first to its last.
    """
    daily_closes = traded_bars.groupBy(
        "symbol", moments.date_of().alias("traded_on")
    ).agg(F.max_by("close", "moment").alias("close"))
    symbol_window = Window.partitionBy("symbol").orderBy("traded_on")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("traded_on").over(symbol_window), 1), "traded_on"
    )
    trading_days = traded_bars.select(moments.date_of().alias("date")).distinct()
    return (
        daily_closes.withColumns(
            {"until": fill_end_date, "previous": F.lag("close").over(symbol_window)}
        )
        .selectExpr(
            "*", "explode(sequence(unix_date(traded_on), unix_date(until))) AS day"
        )
        .withColumn("date", F.date_from_unix_date("day"))
        .join(trading_days, "date", "left_semi")
        .select(
            "symbol",
            (moments.day_number("date") * 1_000_000_000).alias("midnight"),
            F.expr("IF(date = traded_on, previous, close) AS overnight"),
        )
    )
