"""Measure tick arrival delays and the impact of dropping late ticks from live candles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.functions.columns import explode_distinct_values
from tickbars.operators.bars import partial_candles
from tickbars.operators.ticks import delay_us, ticks_with_valid_moment, valid_ticks
from tickbars.sources.tables import load

GRACE_PERIODS_S = (0, 1, 10, 60, 600, 3600)


def compute_delay_quantiles(
    ticks: DataFrame,
    permilles: Sequence[int] = (500, 900, 990, 999),
    accuracy: int = 5_000,
) -> DataFrame:
    """Compute arrival delay quantiles in milliseconds, per symbol and overall (null symbol).

    Each quantile is an observed delay with a rank error of at most ``n_ticks / accuracy``.
    """
    probabilities = [permille / 1000 for permille in permilles]
    delays = ticks.withColumn("us", delay_us()).selectExpr(
        "symbol", "(us - pmod(us, 1000)) div 1000 AS delay"
    )
    summaries = delays.rollup("symbol").agg(
        F.count("*").alias("n_ticks"),
        F.lit(list(permilles)).alias("permille"),
        F.percentile_approx("delay", probabilities, accuracy).alias("delay_ms"),
    )
    quantiles = summaries.selectExpr(
        "symbol", "n_ticks", "inline(arrays_zip(permille, delay_ms))"
    )
    return quantiles.select("symbol", "permille", "n_ticks", "delay_ms")


def compute_cutoff_losses(
    ticks: DataFrame,
    width_ms: int = moments.MINUTE_MS,
    graces_s: Sequence[int] = GRACE_PERIODS_S,
) -> DataFrame:
    """Count late ticks and affected candles per symbol and grace period.

    Each candle is assumed to be published ``grace_s`` seconds after it ends. ``n_missing`` counts
    the candles that would never be published because all their ticks are late, and ``n_wrong``
    those that would be published with a price other than the final one.
    """
    overdue_us = (
        moments.timestamp_us("received_at")
        - (moments.epoch_ms("bar") + width_ms) * 1000
    )
    missed_cutoffs = (
        F.when(F.col("overdue_us") >= grace * 1_000_000, grace) for grace in graces_s
    )
    classified = (
        ticks.withColumn("bar", moments.bar_start(width_ms))
        .withColumn("overdue_us", overdue_us)
        .withColumn("longest_missed_s", F.greatest(F.lit(-1), *missed_cutoffs))
    )
    is_on_time = "longest_missed_s < grace_s"
    # Colocate each bar's few partial candles before exploding them by grace period.
    compared = (
        partial_candles(classified, width_ms, by=("symbol", "longest_missed_s"))
        .repartition("moment", "symbol")
        .withColumn("grace_s", explode_distinct_values(graces_s, "INT"))
        .groupBy("moment", "symbol", "grace_s")
        .agg(
            F.expr("sum(n_ticks) AS n_ticks"),
            F.expr(f"sum(IF({is_on_time}, 0, n_ticks)) AS n_late"),
            (_merge_ohlc_where(is_on_time) != _merge_ohlc_where("true")).alias(
                "differs"
            ),
        )
    )
    return compared.groupBy("symbol", "grace_s").agg(
        F.expr("sum(n_ticks) AS n_ticks"),
        F.expr("sum(n_late) AS n_late_ticks"),
        F.expr("count(*) AS n_candles"),
        F.expr("count_if(n_late = n_ticks) AS n_missing"),
        F.expr("count_if(n_late < n_ticks AND differs) AS n_wrong"),
    )


def feed_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tick arrival delay quantiles, to help choose a grace period for live candles."""
    return compute_delay_quantiles(
        ticks_with_valid_moment(load(spark, data_dir, "ticks"))
    )


def candle_cutoff_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live one-minute candles that would be missing or wrong at six grace periods."""
    return compute_cutoff_losses(valid_ticks(load(spark, data_dir, "ticks")))


def _merge_ohlc_where(condition: str) -> Column:
    """Aggregate the partial candles that match the condition into an OHLC struct."""
    filter_clause = f"FILTER (WHERE {condition})"
    return F.expr(
        f"""struct((min(first_tick) {filter_clause}).price AS open, max(high) {filter_clause} AS high,
                   min(low) {filter_clause} AS low, (max(last_tick) {filter_clause}).price AS close)"""
    )
