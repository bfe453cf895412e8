"""Score bars for anomalies in return, volume, order flow and sector-relative return."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.functions.numbers import BASIS_POINTS
from tickbars.operators.bars import (
    FIVE_MINUTES_MS,
    build_candles,
    with_previous_close,
    intraday_window,
)
from tickbars.operators.linear import linear_combination, second_moments
from tickbars.operators.ticks import (
    positive_price_ticks,
    signed_volume,
    deduplicate_ticks,
)
from tickbars.sources.scratch import materialize
from tickbars.sources.tables import load

# Per-bar signals. Returns are scaled to one bar interval, and order flow to its expected
# magnitude under random trading.
SIGNALS = {
    "move": "move_bp / sqrt(bars_elapsed)",
    "volume": "log1p(volume)",
    "flow": "flow / sqrt(greatest(volume, 1))",
    "departure": "departure_bp / sqrt(bars_elapsed)",
}
Z_SCORES = [f"{signal}_z" for signal in SIGNALS]

# Distance between the 10% and 90% quantiles of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.5631


def build_bar_features(
    ticks: DataFrame, instruments: DataFrame, width_ms: int = FIVE_MINUTES_MS
) -> DataFrame:
    """Compute each bar's volume, net order ``flow``, log return and sector-relative return.

    Returns are measured from the previous close that day, or from the open for the day's first
    bar. The sector return is the median across its symbols, so one misprint does not skew the
    others. It is 0 for symbols missing from ``instruments`` and when fewer than three traded.
    """
    bars = build_candles(
        deduplicate_ticks(ticks),
        [width_ms],
        volume=F.expr("sum(IF(volume > 0, volume, 0))"),
        flow=F.sum(signed_volume()),
    )
    elapsed = (
        moments.time_ms() - F.lag(moments.time_ms()).over(intraday_window("symbol"))
    ) / width_ms
    bars = materialize(
        with_previous_close(bars)
        .withColumn("bars_elapsed", F.coalesce(elapsed, F.lit(1.0)))
        .join(instruments.select("symbol", "sector"), "symbol", "left")
        .selectExpr(
            *("symbol", "moment", "sector", "bars_elapsed", "volume", "flow"),
            f"{BASIS_POINTS} * ln(close / coalesce(previous, open)) AS move_bp",
        )
    )
    sector_returns = bars.groupBy("sector", "moment").agg(
        F.expr(
            "IF(count(*) >= 3, percentile_approx(move_bp, 0.5, 1000), 0) AS sector_bp"
        )
    )
    return bars.join(sector_returns, ["sector", "moment"], "left").selectExpr(
        *("symbol", "moment", "bars_elapsed", "move_bp", "volume", "flow"),
        "move_bp - coalesce(sector_bp, 0) AS departure_bp",
    )


def score_bars(bars: DataFrame, alert_threshold: float = 6.0) -> DataFrame:
    """Add a robust z-score per signal, a combined ``score``, its main ``cause`` and an alert flag.

    Each signal is standardized by its per-symbol median and scale. The score is the Mahalanobis
    distance of the four z-scores under their estimated correlation, so a price move against the
    order flow, or one not shared by the sector, scores higher than the same move in line with it.
    """
    signals = bars.selectExpr(
        "*", *(f"{expr} AS _{name}" for name, expr in SIGNALS.items())
    )
    scaling_stats = signals.groupBy("symbol").agg(
        *(_robust_scaling_stats(f"_{name}").alias(f"{name}_norm") for name in SIGNALS)
    )
    z_scores = (
        f"coalesce(try_divide(_{name} - {name}_norm.centre, {name}_norm.spread), 0) AS {name}_z"
        for name in SIGNALS
    )
    scaled = materialize(
        signals.join(scaling_stats, "symbol").selectExpr(*bars.columns, *z_scores)
    )

    whitened = [
        linear_combination(row, Z_SCORES) for row in _compute_whitening_matrix(scaled)
    ]
    magnitudes = ", ".join(
        f"struct(abs({name}_z) AS size, '{name}' AS name)" for name in SIGNALS
    )
    return (
        scaled.drop("bars_elapsed")
        .withColumn(
            "score", F.sqrt(sum(component * component for component in whitened))
        )
        .selectExpr(
            "*",
            f"greatest({magnitudes}).name AS cause",
            f"score > {alert_threshold} AS is_unusual",
        )
    )


def unusual_trading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a surveillance score for each symbol and five-minute bar."""
    ticks = positive_price_ticks(load(spark, data_dir, "ticks"))
    return score_bars(build_bar_features(ticks, load(spark, data_dir, "instruments")))


def _robust_scaling_stats(column: str) -> Column:
    """Return a signal's median and scale, falling back to stddev if the interdecile range is 0."""
    deciles = f"percentile_approx({column}, array(0.1, 0.5, 0.9))"
    robust_scale = f"({deciles}[2] - {deciles}[0]) / {_NORMAL_INTERDECILE_RANGE}"
    scale = f"coalesce(nullif({robust_scale}, 0), stddev_pop({column}))"
    return F.expr(f"struct({deciles}[1] AS centre, {scale} AS spread)")


def _compute_whitening_matrix(scaled: DataFrame, shrinkage: float = 0.1) -> np.ndarray:
    """Estimate the matrix that decorrelates the z-scores, clipping outliers first."""
    gram_matrix = second_moments(
        scaled, [f"greatest(-3, least(3, {z}))" for z in Z_SCORES]
    )
    scales = np.sqrt(np.maximum(gram_matrix.diagonal(), 1))
    correlation = (1 - shrinkage) * gram_matrix / np.outer(scales, scales)
    np.fill_diagonal(correlation, 1)
    return np.linalg.inv(np.linalg.cholesky(correlation))
