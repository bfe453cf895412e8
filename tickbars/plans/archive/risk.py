"""Risk measures per symbol: maximum drawdown, tail risk and market beta."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.functions.numbers import simple_return
from tickbars.functions.statistics import pearson_corr, regression_slope
from tickbars.operators.archive import (
    partition_by_symbol,
    current_closes,
    daily_returns,
)
from tickbars.operators.series import (
    RunningAggregate,
    SeriesSpec,
    with_previous,
    with_running_aggregates,
)
from tickbars.sources.scratch import materialize
from tickbars.sources.tables import load


def compute_max_drawdowns(closes: DataFrame, series: SeriesSpec) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery timestamps.

    Ties between peaks or drawdowns resolve to the earliest. The timestamps are null if there is
    no drawdown.
    """
    earliest_peak_key = F.expr("struct(close AS price, -moment AS earliness)")
    latest_peak_key = F.expr("struct(close, moment)")
    peaks = {
        "peak": RunningAggregate(F.max, earliest_peak_key),
        "left": RunningAggregate(F.max, latest_peak_key),
    }
    # A drawdown period starts after a close at the running peak and includes the next one, if any.
    drawdown_periods = (
        with_running_aggregates(closes, series, include_own=False, **peaks)
        .selectExpr("*", "greatest(0D, (peak.price - close) / peak.price) AS depth")
        .groupBy("symbol", "left.moment")
        .agg(
            F.expr("max(struct(depth, -moment AS earliness, peak)) AS fall"),
            F.expr("max(moment) FILTER (WHERE depth = 0) AS ended"),
        )
    )
    max_drawdowns = drawdown_periods.groupBy("symbol").agg(
        F.expr("max(struct(fall, ended)) AS worst")
    )
    return max_drawdowns.select("symbol", "worst.fall.*", "worst.ended").selectExpr(
        "symbol",
        "depth AS max_drawdown",
        "IF(depth > 0, -peak.earliness, NULL) AS peak_moment",
        "IF(depth > 0, -earliness, NULL) AS trough_moment",
        "IF(depth > 0, ended, NULL) AS recovery_moment",
    )


def compute_tail_risk(
    closes: DataFrame,
    series: SeriesSpec,
    tail_percents: Sequence[int] = (1, 5),
    min_returns: int = 100,
    accuracy: int = 2_000,
) -> DataFrame:
    """Compute historical value at risk (VaR) and expected shortfall per symbol and tail percent.

    VaR is an observed return with a rank error of at most ``n_returns / accuracy``. Expected
    shortfall is the mean of the returns at or below it.
    """
    lagged = with_previous(closes, series, previous="close").dropna()
    returns = materialize(
        lagged.select("symbol", simple_return("close", "previous").alias("r"))
    )
    quantiles = F.percentile_approx(
        "r", [percent / 100 for percent in tail_percents], accuracy
    )
    thresholds = (
        returns.groupBy("symbol")
        .agg(F.expr("count(*) AS n_returns"), quantiles.alias("value_at_risk"))
        .filter(f"n_returns >= {min_returns}")
        .withColumn("tail_percent", F.lit(list(tail_percents)))
        .selectExpr(
            "symbol", "n_returns", "inline(arrays_zip(tail_percent, value_at_risk))"
        )
    )
    return (
        returns.join(thresholds, "symbol")
        .filter("r <= value_at_risk")
        .groupBy("symbol", "tail_percent", "n_returns", "value_at_risk")
        .agg(F.expr("least(avg(r), value_at_risk) AS shortfall"))
    )


def compute_betas(returns: DataFrame, min_days: int = 10) -> DataFrame:
    """Regress each symbol's daily returns on the equal-weighted market return."""
    returns = materialize(
        returns.selectExpr("symbol", "trade_date", "day_return AS own")
    )
    market_returns = returns.groupBy("trade_date").agg(F.expr("avg(own) AS market"))
    symbol_window = Window.partitionBy("symbol")
    alpha = F.avg("own").over(symbol_window) - F.col("beta") * F.avg("market").over(
        symbol_window
    )
    return (
        returns.join(market_returns, "trade_date")
        .withColumn("beta", regression_slope("own", "market", over=symbol_window))
        .withColumn("alpha", alpha)
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS n_days"),
            F.expr("max(beta) AS beta"),
            F.expr("max(alpha) AS alpha"),
            F.expr(
                "sqrt(avg(pow(own - alpha - beta * market, 2))) AS residual_volatility"
            ),
            pearson_corr("own", "market").alias("corr"),
        )
        .filter(f"n_days >= {min_days} AND beta IS NOT NULL")
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each archived symbol's maximum drawdown and its recovery time, if any."""
    archive, series = partition_by_symbol(load(spark, data_dir, "candle_archive"))
    return compute_max_drawdowns(current_closes(archive), series)


def return_tails_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's 1% and 5% value at risk and expected shortfall from candle returns."""
    archive, series = partition_by_symbol(load(spark, data_dir, "candle_archive"))
    return compute_tail_risk(current_closes(archive), series)


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's market beta and residual volatility."""
    return compute_betas(
        daily_returns(current_closes(load(spark, data_dir, "candle_archive")))
    )
