"""Momentum and minimum-variance portfolios over all archived symbols."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.functions.numbers import simple_return
from tickbars.operators.archive import current_closes, daily_closes, daily_returns
from tickbars.operators.series import (
    SeriesSpec,
    sample_segment_bounds,
    with_row_number,
    with_segments,
)
from tickbars.sources.scratch import (
    materialize_for_join,
    materialize,
    materialize_with_aggregate,
)
from tickbars.sources.store import materialize_with_dates
from tickbars.sources.tables import load


def momentum_portfolios(
    closes: DataFrame, lookback: int = 5, n_groups: int = 5
) -> DataFrame:
    """Backtest portfolios formed each trading day from quantiles of trailing return.

    A symbol's price is its last close, forward-filled. Symbols that trade on a day are ranked by
    their price relative to ``lookback`` trading days earlier; group 1 holds the losers. For each
    group, ``next_return`` is its members' mean return to the next trading day, ``turnover`` is the
    fraction of new members, and ``wealth`` is the compounded value of one unit invested.
    """
    daily, n_days = _with_market_day_index(daily_closes(closes))
    symbol_window = Window.partitionBy("symbol").orderBy("day")

    def price_as_of(offset: int) -> Column:
        return F.last("close").over(
            symbol_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    scored = materialize(
        daily.withColumn("ratio", F.col("close") / price_as_of(-lookback))
        .withColumn("next", price_as_of(1))
        .filter(f"ratio IS NOT NULL AND day < {n_days - 1}")
        .withColumn("next_return", simple_return("next", "close"))
    )
    rank_series = SeriesSpec(["day"], ["ratio", "symbol"])
    bounds = sample_segment_bounds(scored, [*rank_series.keys, *rank_series.order])
    ranked = with_row_number(with_segments(scored, bounds), rank_series, "place")
    previous_membership = F.lag(
        F.struct((F.col("day") + 1).alias("day"), "quintile")
    ).over(symbol_window)
    running_window = Window.partitionBy("quintile").orderBy("trade_date")
    return (
        ranked.join(materialize_for_join(scored.groupBy("day").count()), "day")
        .withColumn("quintile", F.expr(f"int(1 + {n_groups} * (place - 1) div count)"))
        .withColumn(
            "is_new", ~previous_membership.eqNullSafe(F.struct("day", "quintile"))
        )
        .groupBy("trade_date", "quintile")
        .agg(
            F.expr("count(*) AS n_symbols"),
            F.expr("avg(next_return) AS next_return"),
            F.expr("avg(int(is_new)) AS turnover"),
        )
        .withColumn("wealth", F.product(1 + F.col("next_return")).over(running_window))
    )


def minimum_variance_weights(
    closes: DataFrame, min_returns: int = 20, shrinkage: float = 0.5
) -> DataFrame:
    """Compute the weights of the fully invested, long-only minimum-variance portfolio.

    Missing daily returns are filled with 0, and off-diagonal covariances are reduced by the
    fraction ``shrinkage``. ``marginal_risk`` is a symbol's covariance with the portfolio. The
    covariance matrix is never built: the weights are derived from one dual variable per day,
    solved for by Newton's method using sums over the symbols.
    """
    returns, n_days = _with_market_day_index(daily_returns(closes))
    returns_by_day = "map_from_entries(collect_list(struct(day, day_return))) AS by_day"
    zero_filled = (
        f"transform(sequence(0, {n_days - 1}), day -> coalesce(by_day[day], 0))"
    )
    scale = ((1 - shrinkage) / max(n_days, 1)) ** 0.5
    symbol_stats, max_volatility = materialize_with_aggregate(
        returns.groupBy("symbol")
        .agg(
            F.expr("count(*) AS n_returns"),
            F.expr("sum(day_return) AS total"),
            F.expr(returns_by_day),
        )
        .withColumn("series", F.expr(zero_filled))
        .filter(f"n_returns >= {min_returns} AND array_min(series) < array_max(series)")
        .withColumn(
            "moves",
            F.expr(f"transform(series, r -> (r - total / {n_days}) * {scale}D)"),
        )
        .withColumn("variance", _dot("moves", F.col("moves")) / (1 - shrinkage))
        .selectExpr(
            "symbol",
            "n_returns",
            "moves",
            "variance",
            f"{shrinkage}D * variance AS own",
        ),
        F.expr("coalesce(sqrt(max(variance)), 0)"),
    )
    dual, exposure, total_weight = _solve_minimum_variance(
        symbol_stats.select("moves", "own"), n_days, max_volatility
    )
    raw_weight = F.greatest(F.lit(0.0), 1 - _dot("moves", F.lit(dual))) / F.col("own")
    marginal_risk = (
        F.col("own") * F.col("weight") + _dot("moves", F.lit(exposure)) / total_weight
    )
    return symbol_stats.withColumn("weight", raw_weight / total_weight).select(
        "symbol",
        "n_returns",
        F.sqrt("variance").alias("volatility"),
        "weight",
        marginal_risk.alias("marginal_risk"),
    )


def momentum_portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily quintile portfolios ranked by one-week momentum, with returns and turnover."""
    return momentum_portfolios(current_closes(load(spark, data_dir, "candle_archive")))


def minimum_variance_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long-only minimum-variance portfolio weights for the archived symbols."""
    return minimum_variance_weights(
        current_closes(load(spark, data_dir, "candle_archive"))
    )


def _with_market_day_index(df: DataFrame) -> tuple[DataFrame, int]:
    """Add ``day``, a 0-based index into the sorted distinct dates, and also return their count."""
    materialized, dates = materialize_with_dates(df)
    sorted_dates = F.lit(sorted(map(str, dates))).cast("array<date>")
    day_index = F.array_position(sorted_dates, F.col("trade_date")).cast("int") - 1
    return materialized.withColumn("day", day_index), len(dates)


def _dot(left: str, right: Column) -> Column:
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _solve_minimum_variance(
    symbol_stats: DataFrame, n_days: int, max_volatility: float, max_steps: int = 500
) -> tuple[np.ndarray, np.ndarray, float]:
    """Solve for daily dual variables ``y`` that equal the exposure of the weights they imply.

    A symbol's unnormalized weight is ``max(0, 1 - moves . y) / own``, and the exposure is the
    weighted sum of ``moves``. ``y - exposure`` is the gradient of a convex loss. Returns ``y``,
    the exposure and the sum of the unnormalized weights.
    """
    best_y = y = np.zeros(n_days)
    best_loss = np.inf
    for _ in range(max_steps):
        penalty, total_weight, exposure, hessian = _aggregate_weight_terms(
            symbol_stats, y
        )
        if np.linalg.norm(y - exposure) * max_volatility <= 1e-7:
            return y, exposure, total_weight
        if (loss := y @ y + penalty) > best_loss * (1 + 1e-12):
            y = (best_y + y) / 2
            continue
        best_y, best_loss = y, loss
        y = y - np.linalg.solve(np.eye(n_days) + hessian, y - exposure)
    raise RuntimeError(f"The portfolio's weights did not converge in {max_steps} steps")


def _aggregate_weight_terms(
    symbol_stats: DataFrame, y: np.ndarray
) -> tuple[float, float, np.ndarray, np.ndarray]:
    """Sum the loss, weight, exposure and Hessian terms over the symbols with a positive weight."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 + len(y) + len(y) ** 2)
        for batch in batches:
            scaled_returns = batch["moves"].flatten().to_numpy().reshape(-1, len(y))
            specific_variance = batch["own"].to_numpy()
            slack = np.maximum(1 - scaled_returns @ y, 0)
            weights = slack / specific_variance
            hessian = (
                scaled_returns.T * ((slack > 0) / specific_variance) @ scaled_returns
            )
            totals += np.concatenate(
                [weights @ slack, weights.sum(), weights @ scaled_returns, hessian],
                None,
            )
        yield pa.record_batch({"slot": np.arange(len(totals)), "total": totals})

    sums = (
        symbol_stats.mapInArrow(sum_partition, "slot bigint, total double")
        .groupBy("slot")
        .sum("total")
    )
    indices, totals = (column.to_numpy() for column in sums.toArrow().columns)
    totals = np.bincount(indices, totals, 2 + len(y) + len(y) ** 2)
    exposure, hessian = np.split(totals[2:], [len(y)])
    return float(totals[0]), float(totals[1]), exposure, hessian.reshape(len(y), len(y))
