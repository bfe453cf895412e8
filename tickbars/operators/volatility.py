"""Realized volatility from intraday returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.operators.bars import with_previous_close, intraday_window


def daily_volatility(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Compute ``n_returns, volatility, bipower_volatility`` per ``keys`` and ``trade_date``.

    Volatility is the square root of the sum of squared log returns. The bipower version multiplies
    adjacent returns instead of squaring them, which makes it robust to a single jump. Either is
    null on a day with too few bars.
    """
    returns = with_previous_close(bars, keys).selectExpr(
        "*", "ln(close / previous) AS r"
    )
    return (
        returns.withColumn("r_before", F.lag("r").over(intraday_window(*keys)))
        .groupBy(*keys, "trade_date")
        .agg(
            F.expr("count(r) AS n_returns"),
            F.expr("sqrt(sum(r * r)) AS volatility"),
            F.expr("sqrt(pi() / 2 * sum(abs(r * r_before))) AS bipower_volatility"),
        )
    )
