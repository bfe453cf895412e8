"""Build OHLC candles and close bars.

A *partial candle* stores its first and last ticks as the structs ``first_tick`` and ``last_tick``,
alongside ``high``, ``low`` and totals such as ``n_ticks``. Merging partial candles of the same bar
is exact, associative and commutative, so batches can be added incrementally. Finalized candles
have ``open`` and ``close`` instead, and roll up to wider bars without their ticks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.functions.columns import explode_distinct_values
from tickbars.operators.ticks import TICK_ORDER

FIVE_MINUTES_MS = 5 * moments.MINUTE_MS
OHLC = ("open", "high", "low", "close")

_MERGE_EXPRS = {
    "first_tick": "min(first_tick)",
    "last_tick": "max(last_tick)",
    "open": "min_by(open, moment)",
    "high": "max(high)",
    "low": "min(low)",
    "close": "max_by(close, moment)",
}


def aggregate_ticks(
    ticks: DataFrame, keys: Sequence[str | Column], **extra_aggs: Column
) -> DataFrame:
    """Aggregate each group of ticks into a partial candle, with any ``extra_aggs``."""
    tick_struct = f"struct({', '.join(TICK_ORDER)})"
    return ticks.groupBy(*keys).agg(
        F.expr(f"min({tick_struct}) AS first_tick"),
        F.expr(f"max({tick_struct}) AS last_tick"),
        F.expr("max(price) AS high"),
        F.expr("min(price) AS low"),
        F.expr("count(*) AS n_ticks"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def partial_candles(
    ticks: DataFrame,
    width_ms: int | str,
    by: Sequence[str] = ("symbol",),
    **extra_aggs: Column,
) -> DataFrame:
    """Build one partial candle per ``by`` and non-empty bar, with the bar start as ``moment``."""
    # Ticks arrive roughly in time order, so the bar is the cheapest leading sort key.
    return aggregate_ticks(
        ticks, [moments.bar_start(width_ms).alias("moment"), *by], **extra_aggs
    )


def merge_candles(
    partials: DataFrame, keys: Sequence[str] = ("symbol", "moment")
) -> DataFrame:
    """Merge partial candles by key. Any additional columns are treated as totals and summed."""
    return partials.groupBy(*keys).agg(*_merge_aggregates(partials.drop(*keys).columns))


def roll_up(candles: DataFrame, widths_ms: Sequence[int]) -> DataFrame:
    """Roll up finalized candles to each of ``widths_ms``, bucketing by start time."""
    return resample_candles(
        candles.withColumn(
            "width_ms", explode_distinct_values(_checked(widths_ms), "BIGINT")
        )
    )


def resample_candles(candles: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Resample finalized candles to each row's ``width_ms``, bucketing by start time."""
    grouped = candles.groupBy(
        moments.bar_start("width_ms").alias("moment"), *by, "width_ms"
    )
    value_cols = candles.drop(*by, "width_ms", "moment").columns
    return grouped.agg(*_merge_aggregates(value_cols)).select(
        *by, "width_ms", "moment", *value_cols
    )


def with_open_close(partials: DataFrame) -> DataFrame:
    """Add the ``open`` and ``close`` prices to partial candles."""
    return partials.selectExpr(
        "*", "first_tick.price AS open", "last_tick.price AS close"
    )


def build_candles(
    ticks: DataFrame, widths_ms: Sequence[int], **totals: Column
) -> DataFrame:
    """Build candles per ``symbol``, ``width_ms`` and bar start, with any additive ``totals``.

    Ticks are aggregated once, at the greatest common divisor of the widths, so the cost of
    additional widths scales with the number of bars rather than ticks.
    """
    base_ms = math.gcd(*_checked(widths_ms))
    base_candles = with_open_close(partial_candles(ticks, base_ms, **totals))
    value_cols = ("moment", *OHLC, "n_ticks", *totals)
    if set(widths_ms) == {base_ms}:
        return base_candles.select(
            "symbol", F.lit(base_ms).cast("bigint").alias("width_ms"), *value_cols
        )
    return roll_up(base_candles.select("symbol", *value_cols), widths_ms)


def close_bars(ticks: DataFrame, widths_ms: Sequence[int]) -> DataFrame:
    """The last price of every non-empty bar: ``symbol, trade_date, width_ms, moment, close``.

    The ticks are aggregated once, at the greatest common divisor of the widths. Such a bar also
    closes a wider one if the symbol's next bar lies beyond that.
    """
    base_ms = math.gcd(*_checked(widths_ms))
    candles = build_candles(ticks, [base_ms]).withColumn(
        "trade_date", moments.date_of()
    )
    base_bars = candles.select("symbol", "trade_date", "width_ms", "moment", "close")
    if set(widths_ms) == {base_ms}:
        return base_bars
    return (
        base_bars.withColumn("ms", moments.time_ms())
        .withColumn("next_ms", F.lead("ms").over(intraday_window("symbol")))
        .withColumn("width_ms", explode_distinct_values(widths_ms, "BIGINT"))
        .filter("next_ms IS NULL OR next_ms div width_ms > ms div width_ms")
        .withColumn("moment", moments.moment_at_time("ms - ms % width_ms"))
        .select(*base_bars.columns)
    )


def intraday_window(*keys: str) -> WindowSpec:
    """Return a window over bars per key and ``trade_date``, bounded in size by the bars per day."""
    return Window.partitionBy(*keys, "trade_date").orderBy("moment")


def with_previous_close(
    bars: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Add the preceding same-day bar's close as ``previous``, and ``trade_date`` if missing."""
    if "trade_date" not in bars.columns:
        bars = bars.withColumn("trade_date", moments.date_of())
    return bars.withColumn("previous", F.lag("close").over(intraday_window(*keys)))


def pooled_candles(ticks: DataFrame, width_ms: int) -> DataFrame:
    """Build candles by time of day across all days, each dated by its earliest tick."""
    time_slot = moments.bar_start(width_ms, moments.TIME_OF_DAY_SQL).alias("slot")
    pooled = aggregate_ticks(ticks, ["symbol", time_slot]).drop("slot")
    with_moment = pooled.withColumn(
        "moment", moments.bar_start(width_ms, "first_tick.moment")
    )
    return with_open_close(with_moment)


def seconds_to_ms(widths_s: Sequence[int]) -> list[int]:
    return [width * moments.SECOND_MS for width in widths_s]


def width_in_seconds() -> Column:
    """Convert ``width_ms`` to seconds for a report's ``width`` column."""
    return F.expr(f"int(width_ms div {moments.SECOND_MS}) AS width")


def merge_sql_exprs(columns: Sequence[str]) -> list[str]:
    """Return the SQL aggregate expressions that merge the given candle columns."""
    return [f"{_MERGE_EXPRS.get(name, f'sum({name})')} AS {name}" for name in columns]


def _merge_aggregates(columns: Sequence[str]) -> list[Column]:
    return list(map(F.expr, merge_sql_exprs(columns)))


def _checked(widths_ms: Sequence[int]) -> Sequence[int]:
    if not widths_ms or min(widths_ms) <= 0:
        raise ValueError(
            f"Give at least one bar width, all positive, not {list(widths_ms)}"
        )
    return widths_ms
