"""Hedges, spreads and rolling correlations of related contracts."""

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tickbars.functions.numbers import BASIS_POINTS, simple_return
from tickbars.functions.statistics import (
    pearson_corr,
    regression_slope,
    is_non_constant,
)
from tickbars.operators.bars import FIVE_MINUTES_MS, close_bars
from tickbars.operators.ordering import top_per_group
from tickbars.operators.pair_sums import correlate_pairs
from tickbars.operators.pairs import align_pairs
from tickbars.operators.series import (
    RunningAggregate,
    bar_series,
    apply_bounded_window,
    with_previous,
    with_running_aggregates,
)
from tickbars.operators.ticks import positive_price_ticks
from tickbars.operators.tiles import PAIR_KEYS
from tickbars.sources.scratch import materialize
from tickbars.sources.tables import load


def related_pairs(bars: DataFrame, instruments: DataFrame, group_col: str) -> DataFrame:
    """Align the bars of listed symbols that share ``group_col`` (``sector`` or ``underlying``)."""
    listed_bars = bars.join(instruments.select("symbol", group_col).dropna(), "symbol")
    return align_pairs(listed_bars, within=[group_col]).select(
        *PAIR_KEYS, "moment", "p1", "p2"
    )


def best_hedges(
    bars: DataFrame, instruments: DataFrame, top_n: int = 5, min_returns: int = 10
) -> DataFrame:
    """Return each listed symbol's ``top_n`` most strongly correlated partners on other underlyings.

    ``hedge_ratio`` is the regression slope of the symbol's returns on the partner's.
    """
    pairs = correlate_pairs(bars.join(instruments, "symbol", "left_semi"))
    directed_pairs = pairs.filter(
        f"n_returns >= {min_returns} AND corr IS NOT NULL"
    ).selectExpr(
        """inline(array(struct(sec1 AS symbol, sec2 AS partner, variance2 AS variance),
                        struct(sec2 AS symbol, sec1 AS partner, variance1 AS variance)))""",
        "n_returns",
        "corr",
        "covariance",
    )
    candidates = (
        directed_pairs.join(instruments.select("symbol", "underlying"), "symbol")
        .join(
            instruments.selectExpr("symbol AS partner", "underlying AS other"),
            "partner",
        )
        .filter("underlying != other")
    )
    sort_keys = [F.round(F.abs("corr"), 9).desc(), "partner"]
    return top_per_group(candidates, ["symbol"], sort_keys, top_n).selectExpr(
        "symbol",
        "position",
        "partner",
        "n_returns",
        "corr",
        "covariance / variance AS hedge_ratio",
    )


def rolling_correlations(aligned: DataFrame, n_returns: int = 12) -> DataFrame:
    """Compute each pair's rolling correlation over ``n_returns`` returns at every shared bar."""

    def with_rolling_corr(df: DataFrame, window: WindowSpec) -> DataFrame:
        df = df.withColumns({f"q{leg}": F.lag(f"p{leg}").over(window) for leg in "12"})
        df = df.withColumns(
            {f"r{leg}": simple_return(f"p{leg}", f"q{leg}") for leg in "12"}
        )
        frame = window.rowsBetween(1 - n_returns, 0)
        return df.withColumns(
            {
                "n": F.count("r1").over(frame),
                "corr": pearson_corr("r1", "r2", over=frame),
            }
        )

    windowed = apply_bounded_window(
        aligned, bar_series(*PAIR_KEYS), with_rolling_corr, before=n_returns
    )
    return windowed.filter(f"n = {n_returns}").select(*PAIR_KEYS, "moment", "corr")


def spread_signals(
    aligned: DataFrame, lookback: int = 20, entry_threshold: float = 2.0
) -> DataFrame:
    """Compute each pair's price ratio, its ``z_score`` against preceding ratios, and a ``signal``."""

    def with_z_score(df: DataFrame, window: WindowSpec) -> DataFrame:
        frame = window.rowsBetween(-lookback, -1)
        mean = F.avg("ratio").over(frame)
        stddev = F.stddev_samp("ratio").over(frame)
        is_valid = (F.count("*").over(frame) == lookback) & (stddev >= 1e-7 * mean)
        return df.withColumn(
            "z_score", F.when(is_valid, (F.col("ratio") - mean) / stddev)
        )

    ratios = aligned.selectExpr(*PAIR_KEYS, "moment", "p1 / p2 AS ratio")
    signal_expr = f"""CASE WHEN z_score > {entry_threshold} THEN 'high'
                      WHEN z_score < {-entry_threshold} THEN 'low' ELSE 'none' END AS signal"""
    return apply_bounded_window(
        ratios, bar_series(*PAIR_KEYS), with_z_score, lookback
    ).selectExpr("*", signal_expr)


def backtest_signals(signals: DataFrame, exit_threshold: float = 0.5) -> DataFrame:
    """Backtest a mean-reversion strategy on each pair's price ratio, before transaction costs.

    A ``high`` signal sells the ratio and a ``low`` signal buys it, at that bar's closing prices.
    The position is closed once the absolute z-score is below ``exit_threshold`` or undefined.
    """
    series = bar_series(*PAIR_KEYS)
    target_expr = f"""CASE WHEN signal = 'high' THEN -1 WHEN signal = 'low' THEN 1
                      WHEN z_score IS NULL OR abs(z_score) < {exit_threshold} THEN 0 END AS target"""
    target_positions = materialize(
        signals.selectExpr(*PAIR_KEYS, "moment", "ratio", target_expr)
    )
    latest_target = RunningAggregate(
        F.max, F.expr("IF(target IS NULL, NULL, struct(moment, target))")
    )
    lagged = with_previous(target_positions, series, previous="ratio")
    return (
        with_running_aggregates(
            lagged, series, include_own=False, decision=latest_target
        )
        .withColumn("held", F.expr("coalesce(decision.target, 0)"))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.expr("count_if(target != 0 AND target != held) AS n_trades"),
            F.expr("count_if(held != 0) AS n_bars_held"),
            F.expr(f"{BASIS_POINTS} * sum(held * ln(ratio / previous)) AS gain_bp"),
        )
        .filter("n_trades > 0")
        .selectExpr("*", "gain_bp / n_trades AS gain_bp_per_trade")
    )


def mean_reversion(aligned: DataFrame, min_bars: int = 10) -> DataFrame:
    """Regress ``sec1``'s log price on ``sec2``'s and estimate the residual's mean-reversion speed.

    ``reversion`` is the slope of the residual's change on its lagged value, and ``half_life`` is
    the number of shared bars it takes for a deviation to halve.
    """
    log_prices = aligned.selectExpr(*PAIR_KEYS, "moment", "ln(p1) AS y", "ln(p2) AS x")
    regressions = (
        log_prices.groupBy(*PAIR_KEYS)
        .agg(
            F.expr("count(*) AS n_bars"),
            F.when(is_non_constant("y"), regression_slope("y", "x")).alias(
                "hedge_ratio"
            ),
            (F.avg("y") - regression_slope("y", "x") * F.avg("x")).alias("intercept"),
        )
        .filter(f"n_bars >= {min_bars} AND hedge_ratio IS NOT NULL")
    )
    fit_cols = ("n_bars", "hedge_ratio", "intercept")
    residuals = (
        with_previous(log_prices, bar_series(*PAIR_KEYS), y_before="y", x_before="x")
        .join(regressions, list(PAIR_KEYS))
        .selectExpr(
            *PAIR_KEYS,
            *fit_cols,
            "y - intercept - hedge_ratio * x AS now",
            "y_before - intercept - hedge_ratio * x_before AS before",
        )
    )
    slope_expr = "try_divide(sum((now - before) * before), sum(before * before))"
    reversion_expr = f"IF(sqrt(avg(now * now)) < 1e-7, NULL, {slope_expr}) AS reversion"
    half_life_expr = """IF(reversion > -1 AND reversion < 0,
                      try_divide(-ln(2), log1p(reversion)), NULL) AS half_life"""
    return (
        residuals.groupBy(*PAIR_KEYS, *fit_cols)
        .agg(F.expr(reversion_expr))
        .selectExpr("*", half_life_expr)
    )


def top_correlated_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each contract's five best hedges among the contracts on other underlyings."""
    return best_hedges(*_load_bars_and_instruments(spark, data_dir))


def rolling_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling correlation of twelve five-minute returns for each intra-sector pair."""
    return rolling_correlations(
        related_pairs(*_load_bars_and_instruments(spark, data_dir), "sector")
    )


def calendar_spread_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate z-score signals on the price ratio of contracts with the same underlying."""
    return spread_signals(
        related_pairs(*_load_bars_and_instruments(spark, data_dir), "underlying")
    )


def spread_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each pair's calendar spread signals and report trade counts and gains."""
    return backtest_signals(calendar_spread_signals(spark, data_dir))


def pair_mean_reversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hedge ratio and spread mean-reversion speed for each intra-sector pair."""
    return mean_reversion(
        related_pairs(*_load_bars_and_instruments(spark, data_dir), "sector")
    )


def _load_bars_and_instruments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    bars = close_bars(
        positive_price_ticks(load(spark, data_dir, "ticks")), [FIVE_MINUTES_MS]
    )
    return bars, load(spark, data_dir, "instruments")
