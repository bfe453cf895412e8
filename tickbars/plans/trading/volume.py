"""Trading volume distributions by time of day and by price."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.functions.numbers import is_finite, magnitude_bucket
from tickbars.operators.bars import FIVE_MINUTES_MS
from tickbars.operators.series import (
    RunningAggregate,
    SeriesSpec,
    with_running_aggregates,
)
from tickbars.operators.ticks import MAIN_SESSION, ticks_with_valid_moment
from tickbars.sources.tables import load

# Percentage of daily volume traded at or below each reported price.
BAND_PERCENTS = {"band_low": 15, "median_price": 50, "band_high": 85}


def compute_volume_curves(
    ticks: DataFrame, slot_ms: int = FIVE_MINUTES_MS
) -> DataFrame:
    """Compute the mean and cumulative share of daily volume per symbol and ``slot`` (``hhmm``).

    All days on which the symbol traded are weighted equally, and empty slots count as 0.
    """
    slot_volumes = (
        ticks.filter("volume > 0")
        .groupBy("symbol", moments.bar_start(slot_ms).alias("moment"))
        .agg(F.expr("sum(volume) AS volume"))
    )
    day_window = Window.partitionBy("symbol", moments.day_of())
    volume_shares = slot_volumes.withColumns(
        {
            "share": F.col("volume") / F.sum("volume").over(day_window),
            "opens_day": F.col("moment") == F.min("moment").over(day_window),
        }
    )
    curve = volume_shares.groupBy("symbol", moments.hhmm_of().alias("slot")).agg(
        F.expr("count(*) AS n_days"),
        F.expr("sum(share) AS shares"),
        F.expr("count_if(opens_day) AS n_opened"),
    )
    symbol_window = Window.partitionBy("symbol")
    return (
        curve.withColumn(
            "mean_share", F.col("shares") / F.sum("n_opened").over(symbol_window)
        )
        .withColumn(
            "cumulative_share", F.sum("mean_share").over(symbol_window.orderBy("slot"))
        )
        .drop("shares", "n_opened")
    )


def compute_volume_profiles(ticks: DataFrame) -> DataFrame:
    """Compute the highest-volume price and the central 70% volume band per symbol and day."""
    group_keys = ["symbol", "trade_date"]
    price_levels = (
        ticks.filter("volume > 0")
        .filter(is_finite("price"))
        .groupBy("symbol", moments.day_of().alias("day"), "price")
        .agg(F.expr("sum(volume) AS lots"))
        .withColumn("trade_date", moments.date_of("day * 1000000000"))
    )
    daily_totals = price_levels.groupBy(*group_keys).agg(F.expr("sum(lots) AS volume"))
    series_spec = SeriesSpec(
        group_keys, ["price"], magnitude_bucket("price", per_e_fold=200)
    )
    band_exprs = (
        F.expr(
            f"min(price) FILTER (WHERE below * 100BD >= volume * {percent}BD) AS {name}"
        )
        for name, percent in BAND_PERCENTS.items()
    )
    return (
        with_running_aggregates(
            price_levels, series_spec, below=RunningAggregate(F.sum, F.col("lots"))
        )
        .join(daily_totals, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS n_levels"),
            F.expr("max(volume) AS volume"),
            F.expr("min(struct(-lots, price)).price AS peak_price"),
            *band_exprs,
        )
    )


def intraday_volume_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's average main-session volume curve, for scheduling large orders."""
    return compute_volume_curves(
        ticks_with_valid_moment(load(spark, data_dir, "ticks")).filter(
            MAIN_SESSION.hours()
        )
    )


def volume_at_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily volume profile of each symbol."""
    return compute_volume_profiles(
        ticks_with_valid_moment(load(spark, data_dir, "ticks"))
    )
