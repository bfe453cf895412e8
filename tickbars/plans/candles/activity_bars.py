"""Bars sampled by trading activity instead of fixed time intervals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators.bars import OHLC, aggregate_ticks, with_open_close
from tickbars.operators.range_bars import build_range_bars
from tickbars.operators.series import (
    RunningAggregate,
    SeriesSpec,
    sample_segment_bounds,
    with_running_aggregates,
    with_segments,
)
from tickbars.operators.ticks import TICK_ORDER, positive_price_ticks, valid_ticks
from tickbars.sources.tables import load


def build_volume_bars(ticks: DataFrame, lots_per_bar: int = 500) -> DataFrame:
    """Build bars of roughly equal volume, numbered from 0 across all days.

    A tick's bar number is the symbol's prior cumulative volume divided by ``lots_per_bar``. Ticks
    are not split, so a large tick leaves a gap in the numbering. Duplicate ticks are dropped.
    """
    order_by = (*TICK_ORDER, "volume")
    ticks = ticks.filter("volume > 0")
    unique_ticks = ticks.select("symbol", *order_by).distinct()
    unique_ticks = with_segments(unique_ticks, sample_segment_bounds(ticks, order_by))
    running_volume = RunningAggregate(F.sum, F.col("volume"))
    with_totals = with_running_aggregates(
        unique_ticks, SeriesSpec(["symbol"], order_by), so_far=running_volume
    )
    bar_no = F.expr(f"(so_far - volume) div {lots_per_bar} AS bar_no")
    partials = aggregate_ticks(with_totals, ["symbol", bar_no], volume=F.sum("volume"))
    time_bounds = (
        "first_tick.moment AS first_moment",
        "last_tick.moment AS last_moment",
    )
    return with_open_close(partials).selectExpr(
        "symbol", "bar_no", *time_bounds, *OHLC, "volume"
    )


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build volume bars of about 500 lots each."""
    return build_volume_bars(valid_ticks(load(spark, data_dir, "ticks")))


def range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars that close once their price range reaches 0.5% of the open."""
    return build_range_bars(positive_price_ticks(load(spark, data_dir, "ticks")))
