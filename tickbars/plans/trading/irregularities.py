"""Detect price spikes, trading halts and feed outages."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.functions.columns import evaluate_once
from tickbars.operators.series import (
    RunningAggregate,
    SeriesSpec,
    as_of_join,
    sample_segment_bounds,
    apply_bounded_window,
    with_segments,
)
from tickbars.operators.ticks import (
    TICK_ORDER,
    join_sessions,
    ticks_with_valid_moment,
    valid_ticks,
)
from tickbars.sources.scratch import materialize
from tickbars.sources.tables import load


def detect_price_spikes(
    ticks: DataFrame, radius: int = 5, min_neighbours: int = 4, tolerance: float = 0.02
) -> DataFrame:
    """Return ticks whose relative deviation from their neighbours' median exceeds ``tolerance``.

    Neighbours are up to ``radius`` same-day ticks on either side. Ticks are deduplicated first.
    """
    offsets = {
        f"_price{i}": offset
        for i, offset in enumerate(range(-radius, radius + 1))
        if offset
    }

    def with_neighbour_prices(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {name: F.lag("price", n).over(window) for name, n in offsets.items()}
        )

    deals = (
        ticks.select("symbol", *TICK_ORDER)
        .distinct()
        .withColumn("day", moments.day_of())
    )
    deals = with_segments(deals, sample_segment_bounds(ticks, TICK_ORDER))
    # Sort descending so that nulls from missing neighbours come last.
    neighbours = evaluate_once(
        near=F.sort_array(F.array(*offsets), asc=False),
        n_near=sum(F.isnotnull(name).cast("int") for name in offsets),
    )
    median = "(get(near, int((n_near - 1) div 2)) + get(near, int(n_near div 2))) / 2"
    return (
        apply_bounded_window(
            deals,
            SeriesSpec(["symbol", "day"], TICK_ORDER),
            with_neighbour_prices,
            radius,
            radius,
        )
        .select("symbol", *TICK_ORDER, neighbours)
        .filter(f"n_near >= {min_neighbours}")
        .selectExpr("symbol", *TICK_ORDER, f"{median} AS local_median")
        .filter(
            f"local_median > 0 AND abs(price - local_median) > {tolerance}D * local_median"
        )
    )


def detect_trading_gaps(
    ticks: DataFrame, sessions: DataFrame, threshold_minutes: int = 10
) -> DataFrame:
    """Find tick gaps longer than ``threshold_minutes`` for each symbol that traded in a session.

    ``other_ticks`` counts the ticks of all symbols strictly within the gap, so 0 suggests a feed
    outage rather than a halt. A qualifying gap cannot fit inside one minute, so ticks are
    pre-aggregated to the first and last timestamp per symbol and minute.
    """
    if threshold_minutes < 1:
        raise ValueError("A silence lasts at least a minute")
    minute_bounds = ticks.groupBy(
        "symbol", moments.bar_start(moments.MINUTE_MS).alias("moment")
    ).agg(
        F.min(moments.time_ms()).alias("first_ms"),
        F.max(moments.time_ms()).alias("last_ms"),
    )
    session_window = Window.partitionBy("session_id", "symbol").orderBy("moment")
    boundary_columns = {
        "quiet_since": F.coalesce(
            F.lag("last_ms").over(session_window), moments.hhmm_to_ms("time_from")
        ),
        "ends_at": F.when(
            F.lead("moment").over(session_window).isNull(),
            moments.hhmm_to_ms("time_to"),
        ),
        "day": moments.day_of(),
    }
    intervals = """inline(array(struct(quiet_since AS from_ms, first_ms AS to_ms),
                                struct(last_ms AS from_ms, ends_at AS to_ms)))"""
    gaps = (
        join_sessions(minute_bounds, sessions)
        .withColumns(boundary_columns)
        .selectExpr("session_id", "symbol", "day", intervals)
        .filter(f"to_ms - from_ms > {threshold_minutes * moments.MINUTE_MS}")
    )
    # A gap's tick count is the cumulative count just before its end minus that at its start.
    endpoints = "inline(array(struct(from_ms AS ms, -1 AS sign), struct(to_ms - 1 AS ms, 1 AS sign)))"
    time_columns = {"day": moments.day_of(), "ms": moments.time_ms()}
    cumulative_counts = as_of_join(
        probes=materialize(gaps).selectExpr("*", endpoints),
        facts=ticks.groupBy("moment").count().withColumns(time_columns),
        keys=["day"],
        time="ms",
        segment_length=10 * moments.MINUTE_MS,
        n_so_far=RunningAggregate(F.sum, F.col("count")),
    )
    return cumulative_counts.groupBy("session_id", "symbol", "from_ms", "to_ms").agg(
        F.expr("coalesce(sum(sign * n_so_far), 0) AS other_ticks")
    )


def price_spike_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the misprinted ticks that would distort candle highs and lows."""
    return detect_price_spikes(valid_ticks(load(spark, data_dir, "ticks")))


def trading_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find halts and feed outages: in-session gaps of over ten minutes in a symbol's ticks."""
    ticks = ticks_with_valid_moment(load(spark, data_dir, "ticks"))
    return detect_trading_gaps(ticks, load(spark, data_dir, "trading_sessions"))
