"""Range bars, built in parallel even though each bar starts where the previous one ends.

High-volume days are split into segments. A segment's bars depend on the incomplete bar carried
into it, but that bar can only end on a tick that sets a new high or low for the segment. So:

1. each segment computes its end state for every such *candidate* tick, assuming a bar ends there;
2. a sequential scan of these small tables resolves each segment's start state within a day;
3. each segment builds its bars, and partial bars that span segments are merged.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.operators.series import sample_segment_bounds, with_segments
from tickbars.operators.ticks import TICK_ORDER

MIN_TICKS_PER_SEGMENT = 250_000

_DAY_KEYS = ["symbol", "day"]
_SEGMENT_KEYS = [*_DAY_KEYS, "segment"]
_SEGMENT_SCHEMA = "symbol string, day bigint, segment bigint"
_STATE_SCHEMA = "n_done bigint, open double, high double, low double"


class _BarState(NamedTuple):
    """The completed bar count and the bar in progress. ``open`` is NaN between bars."""

    n_done: int = 0
    open: float = math.nan
    high: float = -math.inf
    low: float = math.inf


def build_range_bars(
    ticks: DataFrame, threshold: float = 0.005, min_segment: int = MIN_TICKS_PER_SEGMENT
) -> DataFrame:
    """Build bars per symbol and day that close once ``high - low >= threshold * open``.

    Prices must be positive. Ticks are deduplicated first.
    """
    trades = (
        ticks.select("symbol", *TICK_ORDER)
        .distinct()
        .withColumn("day", moments.day_of())
    )
    bounds = sample_segment_bounds(ticks, TICK_ORDER, min_segment)
    trades = with_segments(trades, bounds)
    start_states = (
        (trades if bounds else trades.limit(0))
        .groupBy(*_SEGMENT_KEYS)
        .applyInArrow(
            lambda rows: _candidate_end_states(rows, threshold),
            f"{_SEGMENT_SCHEMA}, place bigint, price double, {_STATE_SCHEMA}",
        )
        .groupBy(*_DAY_KEYS)
        .applyInArrow(
            lambda rows: _resolve_start_states(rows, threshold),
            f"{_SEGMENT_SCHEMA}, {_STATE_SCHEMA}",
        )
    )
    partial_bars = (
        trades.groupBy(*_SEGMENT_KEYS)
        .cogroup(start_states.groupBy(*_SEGMENT_KEYS))
        .applyInArrow(
            lambda rows, states: _build_partial_bars(rows, states, threshold),
            f"""{_SEGMENT_SCHEMA}, bar_no bigint, first_moment bigint, last_moment bigint,
            open double, high double, low double, close double, n_ticks bigint, complete boolean""",
        )
    )
    trade_date = moments.date_of("first_moment").alias("trade_date")
    return partial_bars.groupBy("symbol", trade_date, "bar_no").agg(
        F.expr("min(first_moment) AS first_moment"),
        F.expr("max(last_moment) AS last_moment"),
        F.expr("min_by(open, segment) AS open"),
        F.expr("max(high) AS high"),
        F.expr("min(low) AS low"),
        F.expr("max_by(close, segment) AS close"),
        F.expr("sum(n_ticks) AS n_ticks"),
        F.expr("bool_or(complete) AS complete"),
    )


def _candidate_end_states(ticks: pa.Table, threshold: float) -> pa.Table:
    """Compute the segment's end state for each candidate tick, assuming a bar ends on that tick.

    The row with ``place`` -1 covers the case where the segment starts with no bar in progress.
    """
    prices = _sort_ticks(ticks)["price"].to_numpy()
    highs = np.maximum.accumulate(prices)
    lows = np.minimum.accumulate(prices)
    is_new_extreme = (np.diff(highs) > 0) | (np.diff(lows) < 0)
    # A bar still open after the first tick opened near that price, which bounds where it can end.
    is_reachable = (highs - lows)[:-1] * (1 - threshold) <= 2 * threshold * prices[0]
    candidates = [-1, 0, *(np.flatnonzero(is_new_extreme & is_reachable) + 1).tolist()]

    # Bar boundaries from different start ticks soon converge, so memoize to avoid rescanning.
    end_states = {len(prices): _BarState()}
    for candidate in candidates:
        starts = [candidate + 1]
        stops = _find_bar_ends(prices, candidate + 1, _BarState(), threshold)
        while starts[-1] not in end_states:
            if (stop := next(stops, None)) is None:
                tail = prices[starts[-1] :]
                end_states[starts[-1]] = _BarState(0, tail[0], tail.max(), tail.min())
            else:
                starts.append(stop)
        cached_state = end_states[starts[-1]]
        for n_extra_bars, start in enumerate(reversed(starts)):
            end_states[start] = cached_state._replace(
                n_done=cached_state.n_done + n_extra_bars
            )

    records = [
        {"place": i, "price": prices[i], **end_states[i + 1]._asdict()}
        for i in candidates
    ]
    return _with_group_keys(pa.Table.from_pylist(records), ticks, _SEGMENT_KEYS)


def _resolve_start_states(end_states: pa.Table, threshold: float) -> pa.Table:
    """Resolve the start state of each segment in a day from the candidate end states."""
    start_states = []
    state = _BarState()
    is_resolved = True
    for row in end_states.sort_by(
        [("segment", "ascending"), ("place", "ascending")]
    ).to_pylist():
        if row["place"] < 0:
            start_states.append({"segment": row["segment"], **state._asdict()})
            is_resolved = math.isnan(state.open)
        elif is_resolved:
            continue
        else:
            price = row["price"]
            state = state._replace(
                high=max(state.high, price), low=min(state.low, price)
            )
            is_resolved = state.high - state.low >= threshold * state.open
        if is_resolved:
            n_done = state.n_done + (row["place"] >= 0) + row["n_done"]
            state = _BarState(n_done, row["open"], row["high"], row["low"])
    return _with_group_keys(pa.Table.from_pylist(start_states), end_states, _DAY_KEYS)


def _build_partial_bars(
    ticks: pa.Table, states: pa.Table, threshold: float
) -> pa.Table:
    """Aggregate one segment's ticks into partial bars."""
    state = (
        _BarState(**states.select(_BarState._fields).to_pylist()[0])
        if len(states)
        else _BarState()
    )
    ticks = _sort_ticks(ticks)
    prices = ticks["price"].to_numpy()
    times = ticks["moment"].to_numpy()
    bar_ends = list(_find_bar_ends(prices, 0, state, threshold))
    stops = np.unique([*bar_ends, len(prices)])
    starts = np.append(0, stops[:-1])
    bar_idx = np.arange(len(starts))
    columns = {
        "bar_no": state.n_done + 1 + bar_idx,
        "first_moment": times[starts],
        "last_moment": times[stops - 1],
        "open": prices[starts],
        "high": np.maximum.reduceat(prices, starts),
        "low": np.minimum.reduceat(prices, starts),
        "close": prices[stops - 1],
        "n_ticks": stops - starts,
        "complete": bar_idx < len(bar_ends),
    }
    return _with_group_keys(pa.table(columns), ticks, _SEGMENT_KEYS)


def _find_bar_ends(
    prices: np.ndarray, start: int, state: _BarState, threshold: float
) -> Iterator[int]:
    """Yield each completed bar's exclusive end index, scanning in chunks that double in size."""
    _, open_price, high, low = state
    chunk_size = 64
    while start < len(prices):
        chunk = prices[start : start + chunk_size]
        open_price = chunk[0] if math.isnan(open_price) else open_price
        highs = np.maximum.accumulate(np.maximum(chunk, high))
        lows = np.minimum.accumulate(np.minimum(chunk, low))
        n_below_threshold = int((highs - lows).searchsorted(threshold * open_price))
        if n_below_threshold == len(chunk):
            start = start + chunk_size
            high = highs[-1]
            low = lows[-1]
            chunk_size = 2 * chunk_size
        else:
            start += n_below_threshold + 1
            yield start
            (_, open_price, high, low), chunk_size = _BarState(), 64


def _sort_ticks(ticks: pa.Table) -> pa.Table:
    return ticks.sort_by([(name, "ascending") for name in TICK_ORDER])


def _with_group_keys(result: pa.Table, group: pa.Table, keys: list[str]) -> pa.Table:
    for key in keys:
        result = result.append_column(key, pa.repeat(group[key][0], len(result)))
    return result
