"""Derive deduplicated time series from the candle archive, keeping each candle's latest run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.functions.numbers import is_finite, simple_return
from tickbars.operators.bars import OHLC
from tickbars.operators.series import SeriesSpec, bar_series
from tickbars.session import get_shuffle_partitions

# A symbol with at most this many rows is never worth splitting across tasks.
SHORT_SERIES = 10_000


def partition_by_symbol(archive: DataFrame) -> tuple[DataFrame, SeriesSpec]:
    """Prepare the archive for per-symbol operations and return it with a matching series spec.

    If no symbol has over half a task's share of the rows, the archive is repartitioned once by
    symbol and later steps reuse that partitioning. Otherwise each step handles the skew by
    splitting symbols across tasks. Detecting skew requires a scan of the symbol column.
    """
    counts = archive.groupBy("symbol").count()
    n_rows, max_symbol_rows = (
        counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    n_partitions = get_shuffle_partitions(archive.sparkSession)
    if max_symbol_rows > max(SHORT_SERIES, n_rows / n_partitions / 2):
        return archive, bar_series("symbol")
    return archive.repartition(n_partitions, "symbol"), SeriesSpec(
        ["symbol"], ["moment"], segment=None
    )


def has_valid_moment() -> Column:
    """Check that the numeric moment has 17 digits and is a valid timestamp."""
    return F.expr("moment >= 10000000000000000") & moments.is_valid_moment()


def latest_candle_versions(archive: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return each candle from its latest run, unvalidated, with any ``extra_aggs``."""
    price_aggs = (F.expr(f"max_by({name}_price, run_id) AS {name}") for name in OHLC)
    aliased_aggs = (aggregate.alias(name) for name, aggregate in extra_aggs.items())
    return archive.groupBy("symbol", "moment").agg(*price_aggs, *aliased_aggs)


def latest_valid_candles(archive: DataFrame) -> DataFrame:
    """Return the latest candles that have a valid moment and four finite prices.

    If the latest version is invalid, the candle is dropped with no fallback to an older version.
    """
    return latest_candle_versions(archive.filter(has_valid_moment())).filter(
        is_finite(*OHLC)
    )


def current_closes(archive: DataFrame) -> DataFrame:
    """Return ``symbol, moment, close`` of latest candles with a valid moment and positive close."""
    closes = latest_candle_versions(archive.filter(has_valid_moment())).select(
        "symbol", "moment", "close"
    )
    return closes.filter(is_finite("close")).filter("close > 0")


def daily_closes(closes: DataFrame) -> DataFrame:
    """``symbol, trade_date, close`` for every day on which a symbol has candles."""
    by_day = closes.groupBy("symbol", moments.date_of().alias("trade_date"))
    return by_day.agg(F.expr("max_by(close, moment) AS close"))


def daily_returns(closes: DataFrame) -> DataFrame:
    """``symbol, trade_date, close, day_return`` against the symbol's preceding day with candles."""
    previous_close = F.lag("close").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    return (
        daily_closes(closes)
        .withColumn("previous", previous_close)
        .dropna(subset="previous")
        .withColumn("day_return", simple_return("close", "previous"))
        .drop("previous")
    )
