"""Build point-in-time candles from ticks that are each valid during ``[since, until)``.

A bar may hold any number of ticks, so time is split into segments of similar size. A sweep over
the segment numbers finds the OHLC ticks among those valid throughout each segment. A second sweep
within each segment adds the ticks whose validity starts or ends there.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.operators.series import (
    SEGMENTS_PER_TASK,
    sample_segment_bounds,
    with_segments,
)
from tickbars.operators.ticks import TICK_ORDER
from tickbars.session import get_shuffle_partitions
from tickbars.sources.scratch import materialize

ALWAYS, FOREVER = -(1 << 63), (1 << 63) - 1

_BAR_KEYS = ("symbol", "bar")
_PRICE_FIELDS = ("open", "close", "low", "high")


def candles_over_time(intervals: DataFrame) -> DataFrame:
    """Return each candle's prices as of every ``time`` one of its ticks becomes valid or expires.

    Takes ``symbol, bar, since, until, tick``, where a tick is a struct in ``TICK_ORDER``. Returns
    ``symbol, bar, time, prices`` and a ``segment`` that increases with time. The prices are null
    while no tick is valid.
    """
    intervals = materialize(_select_ohlc_ticks(intervals))
    bounds = sample_segment_bounds(
        intervals.selectExpr("explode(array(since, until)) AS time"), ["time"]
    )
    for endpoint in ("since", "until"):
        segmented = with_segments(intervals.withColumn("time", F.col(endpoint)), bounds)
        segment = F.when(F.col(endpoint) < FOREVER, F.col("segment")).otherwise(FOREVER)
        intervals = segmented.withColumn(f"{endpoint}_segment", segment).drop(
            "time", "segment"
        )

    segment_ranges = intervals.selectExpr(
        *_BAR_KEYS, "since_segment AS since", "until_segment AS until", "tick"
    )
    # The empty range ensures that the sweep also emits the segment in which the ticks become valid.
    ranges_sql = "inline(array(struct(since + 1 AS since, until), struct(since, since AS until)))"
    n_groups = SEGMENTS_PER_TASK * get_shuffle_partitions(intervals.sparkSession)
    covering_ranges = _select_ohlc_ticks(segment_ranges).selectExpr(
        *_BAR_KEYS, ranges_sql, "tick"
    )
    segment_ohlc = _sweep(
        covering_ranges, F.pmod(F.xxhash64(*_BAR_KEYS), F.lit(n_groups))
    )
    seed_ticks = segment_ohlc.filter("open IS NOT NULL").select(
        *_BAR_KEYS,
        "time",
        F.lit(ALWAYS),
        F.lit(FOREVER),
        F.explode(F.array_distinct(F.array(*_PRICE_FIELDS))),
    )

    subintervals = _split_at_end_segments(intervals).union(seed_ticks)
    prices = F.struct(
        *(F.col(f"{field}.price").alias(field) for field in _PRICE_FIELDS)
    )
    return _sweep(subintervals, F.col("segment")).select(
        *_BAR_KEYS,
        "time",
        F.when(F.col("open").isNotNull(), prices).alias("prices"),
        F.col("group").alias("segment"),
    )


def _select_ohlc_ticks(intervals: DataFrame) -> DataFrame:
    """Keep only the first, last, lowest and highest ticks per bar and validity interval."""
    ohlc_sql = "array(min(tick), max(tick), min_by(tick, tick.price), max_by(tick, tick.price))"
    grouped = intervals.groupBy(*_BAR_KEYS, "since", "until").agg(
        F.expr(f"{ohlc_sql} AS tick")
    )
    return grouped.withColumn("tick", F.explode(F.array_distinct("tick")))


def _split_at_end_segments(intervals: DataFrame) -> DataFrame:
    """Emit each tick for its start ``segment``, and again for its end segment if that is later.

    An endpoint outside the row's segment becomes unbounded.
    """
    segments = F.explode(
        F.array("since_segment", F.nullif("until_segment", "since_segment"))
    )
    subintervals = intervals.withColumn("segment", segments).filter(
        F.col("segment") < FOREVER
    )
    since = F.when(F.expr("segment = since_segment"), F.col("since")).otherwise(ALWAYS)
    until = F.when(F.expr("segment = until_segment"), F.col("until")).otherwise(FOREVER)
    return subintervals.select(
        *_BAR_KEYS, "segment", since.alias("since"), until.alias("until"), "tick"
    )


def _sweep(intervals: DataFrame, group_key: Column) -> DataFrame:
    """Find each bar's OHLC ticks at every finite interval endpoint, per ``group_key``."""
    tick_type = intervals.schema["tick"].dataType.simpleString()
    ohlc_schema = ", ".join(f"{field} {tick_type}" for field in _PRICE_FIELDS)
    schema = f"group bigint, symbol string, bar bigint, time bigint, {ohlc_schema}"
    grouped = intervals.withColumn("group", group_key).groupBy("group")
    return grouped.applyInArrow(_sweep_group, schema)


def _sweep_group(rows: pa.Table) -> pa.Table:
    rows = rows.combine_chunks()
    key_table = rows.select(["group", *_BAR_KEYS])
    endpoints = pa.concat_tables(
        [key_table.append_column("time", rows[name]) for name in ("since", "until")]
    )
    symbol_codes = (
        endpoints["symbol"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    sort_keys = np.stack(
        [endpoints["time"].to_numpy(), endpoints["bar"].to_numpy(), symbol_codes]
    )
    order = np.lexsort(sort_keys)
    is_new_event = np.append(
        True, (sort_keys[:, order[1:]] != sort_keys[:, order[:-1]]).any(axis=0)
    )
    event_indices = np.empty(len(order), np.int64)
    event_indices[order] = np.cumsum(is_new_event) - 1
    events, (starts, stops) = endpoints.take(
        order[is_new_event]
    ), event_indices.reshape(2, -1)

    ticks = rows["tick"].chunk(0)
    by_time = np.lexsort(
        [ticks.field(name).to_numpy() for name in reversed(TICK_ORDER)]
    )
    by_price = np.argsort(ticks.field("price").to_numpy())
    for field, ranking in zip(
        _PRICE_FIELDS, (by_time, by_time[::-1], by_price, by_price[::-1])
    ):
        best_ranks = _first_covering_range(starts[ranking], stops[ranking], len(events))
        tick_indices = pa.array(
            ranking.take(best_ranks, mode="clip"), mask=best_ranks == len(ranking)
        )
        events = events.append_column(field, ticks.take(tick_indices))
    return events.filter(~np.isin(events["time"].to_numpy(), [ALWAYS, FOREVER]))


def _first_covering_range(
    starts: np.ndarray, stops: np.ndarray, n_positions: int
) -> np.ndarray:
    """Return the index of the first range covering each position, or ``len(starts)`` if none does.

    Uses a reverse sparse table: each range is split into two overlapping blocks of power-of-two
    length, and each block propagates its minimum index down to its two halves.
    """
    first_range = np.full(n_positions, len(starts))
    levels = np.frexp(np.maximum(stops - starts, 0))[1] - 1
    for level in range(levels.max(), -1, -1):
        block_size = 1 << level
        range_indices = np.flatnonzero(levels == level)
        first_range[block_size:] = np.minimum(
            first_range[block_size:], first_range[:-block_size]
        )
        np.minimum.at(first_range, starts[range_indices], range_indices)
        np.minimum.at(first_range, stops[range_indices] - block_size, range_indices)
    return first_range
