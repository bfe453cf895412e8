"""Technical indicators and candlestick patterns over full series."""

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.functions.numbers import simple_return
from tickbars.operators.archive import (
    partition_by_symbol,
    latest_valid_candles,
    current_closes,
)
from tickbars.operators.bars import intraday_window
from tickbars.operators.series import (
    SeriesSpec,
    apply_bounded_window,
    with_previous,
    with_row_number,
)
from tickbars.operators.smoothing import ExponentialAverage, with_exponential_averages
from tickbars.sources.scratch import materialize
from tickbars.sources.tables import load

# Candlestick patterns as SQL predicates over a candle and the two before it. The trend is 1 for a
# bullish candle and -1 for a bearish one.
PATTERNS = {
    "any": "true",
    "engulf_up": "trend = 1 AND prior.trend = -1 AND open <= prior.close AND close >= prior.open",
    "engulf_down": "trend = -1 AND prior.trend = 1 AND open >= prior.close AND close <= prior.open",
    "three_up": "trend = 1 AND prior.trend = 1 AND earliest_trend = 1",
    "three_down": "trend = -1 AND prior.trend = -1 AND earliest_trend = -1",
}


def bollinger_bands(
    closes: DataFrame, series: SeriesSpec, length: int = 20, num_std: float = 2.0
) -> DataFrame:
    """Compute the moving average of ``length`` closes, Bollinger Bands and a ``breakout`` flag.

    The flag is 1 for a close above all ``length`` preceding closes, -1 for a close below all of
    them, and 0 otherwise.
    """

    def add_rolling_stats(df: DataFrame, window: WindowSpec) -> DataFrame:
        rolling_window = window.rowsBetween(1 - length, 0)
        preceding_window = window.rowsBetween(-length, -1)
        has_full_window = F.lag("close", length - 1).over(window).isNotNull()
        breakout = (
            F.when(F.lag("close", length).over(window).isNull(), 0)
            .when(F.col("close") > F.max("close").over(preceding_window), 1)
            .when(F.col("close") < F.min("close").over(preceding_window), -1)
            .otherwise(0)
        )
        return df.withColumns(
            {
                "mean": F.when(has_full_window, F.avg("close").over(rolling_window)),
                "reach": num_std * F.stddev_pop("close").over(rolling_window),
                "breakout": breakout,
            }
        )

    return apply_bounded_window(
        closes, series, add_rolling_stats, before=length
    ).selectExpr(
        *("symbol", "moment", "close"),
        f"mean AS mean_{length}",
        "mean + reach AS upper_band",
        "mean - reach AS lower_band",
        "breakout",
    )


def recursive_indicators(
    closes: DataFrame,
    series: SeriesSpec,
    spans: tuple[int, ...] = (12, 26),
    rsi_length: int = 14,
) -> DataFrame:
    """Compute EMAs of the closes (``ema_<span>``) and Wilder's RSI (``rsi``)."""
    numbered = _with_position_and_previous(closes, series, previous="close")
    emas = {
        f"ema_{span}": ExponentialAverage("close", 2 / (span + 1)) for span in spans
    }
    rsi_emas = {
        "gain": ExponentialAverage(
            "greatest(close - previous, 0)", 1 / rsi_length, start=2
        ),
        "loss": ExponentialAverage(
            "greatest(previous - close, 0)", 1 / rsi_length, start=2
        ),
    }
    rsi = f"""IF(position > {rsi_length} AND gain + loss >= 1e-9,
                 100 * try_divide(gain, gain + loss), NULL) AS rsi"""
    smoothed = with_exponential_averages(
        numbered, ["symbol"], "position", emas | rsi_emas
    )
    return smoothed.selectExpr("symbol", "moment", *emas, rsi)


def heikin_ashi(candles: DataFrame, series: SeriesSpec) -> DataFrame:
    """Compute Heikin-Ashi candles, which show trends with less noise.

    Each close is the mean of the raw OHLC prices, and each open is the midpoint of the previous
    Heikin-Ashi open and close. The opens are therefore an EMA of the preceding closes.
    """
    averaged = candles.selectExpr("*", "(open + high + low + close) / 4 AS mean")
    numbered = _with_position_and_previous(averaged, series, mean_before="mean")
    open_ema = {
        "opening": ExponentialAverage(
            "coalesce(mean_before, (open + close) / 2)", rate=0.5
        )
    }
    return with_exponential_averages(
        numbered, ["symbol"], "position", open_ema
    ).selectExpr(
        *("symbol", "moment", "opening AS open"),
        "greatest(high, opening, mean) AS high",
        "least(low, opening, mean) AS low",
        "mean AS close",
    )


def pattern_outcomes(candles: DataFrame, horizon: int = 3) -> DataFrame:
    """Summarize same-day returns ``horizon`` candles ahead by symbol and :data:`PATTERNS` entry."""
    day_window = intraday_window("symbol")
    pattern_exprs = ", ".join(
        f"IF({rule}, '{name}', NULL)" for name, rule in PATTERNS.items()
    )
    return (
        candles.filter("least(open, high, low, close) > 0")
        .withColumns(
            {"trade_date": moments.date_of(), "trend": F.expr("signum(close - open)")}
        )
        .withColumns(
            {
                "prior": F.lag(F.struct("open", "close", "trend")).over(day_window),
                "earliest_trend": F.lag("trend", 2).over(day_window),
                "later": F.lead("close", horizon).over(day_window),
            }
        )
        .withColumn("outcome", simple_return("later", "close"))
        .selectExpr("symbol", "outcome", f"explode(array({pattern_exprs})) AS pattern")
        .filter("outcome IS NOT NULL AND pattern IS NOT NULL")
        .groupBy("symbol", "pattern")
        .agg(
            F.expr("count(*) AS n_cases"),
            F.expr("count_if(outcome > 0) AS n_up"),
            F.expr("avg(outcome) AS mean_outcome"),
        )
    )


def candle_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a moving average, Bollinger Bands and breakout flags for every archived series."""
    archive, series = partition_by_symbol(load(spark, data_dir, "candle_archive"))
    return bollinger_bands(current_closes(archive), series)


def exponential_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMAs and RSI over the full history of every archived series."""
    archive, series = partition_by_symbol(load(spark, data_dir, "candle_archive"))
    return recursive_indicators(current_closes(archive), series)


def heikin_ashi_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert archived series to Heikin-Ashi candles, which smooth out noise to show trends."""
    archive, series = partition_by_symbol(load(spark, data_dir, "candle_archive"))
    return heikin_ashi(latest_valid_candles(archive), series)


def candle_pattern_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the classic candlestick patterns and summarize their forward returns."""
    return pattern_outcomes(
        latest_valid_candles(load(spark, data_dir, "candle_archive"))
    )


def _with_position_and_previous(
    df: DataFrame, series: SeriesSpec, **previous: str
) -> DataFrame:
    """Add ``position``, the row number within the series, and values from the previous row."""
    lagged = with_previous(df, series, **previous)
    if series.segment is not None:
        lagged = materialize(lagged)
    return with_row_number(lagged, series, "position")
