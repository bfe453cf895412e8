"""Trend signals from moving average crossovers on the live candles."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickbars.operators.bars import FIVE_MINUTES_MS
from tickbars.sources.store import create_scratch_store
from tickbars.sources.tables import load
from tickbars.streaming.candles import FinalCandles
from tickbars.streaming.replay import (
    DEAL_COLUMNS,
    replay_feed,
    limit_shuffle_partitions,
)
from tickbars.streaming.runner import StreamJob

SIGNALS = "trend_signals"

_SIGNAL_SCHEMA = (
    "symbol string, moment bigint, trend string, close double, fast double, slow double"
)
_STATE_SCHEMA = "fast double, slow double, trend double"


@dataclass
class TrendSignals(StreamJob):
    """Appends a signal when a symbol's fast and slow exponential moving averages (EMAs) cross.

    The EMAs must differ by more than ``margin``, a fraction of the slow EMA, to avoid spurious
    signals on flat prices. Reads :meth:`FinalCandles.published`, so even a hot symbol has at most
    one row per interval. State is limited to three numbers per symbol.
    """

    spans: tuple[int, int] = (12, 26)
    margin: float = 1e-4

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        update_state = partial(
            _update_trend_state, spans=self.spans, margin=self.margin
        )
        signals = (
            stream.select("symbol", "moment", "close")
            .groupBy("symbol")
            .applyInPandasWithState(
                update_state,
                _SIGNAL_SCHEMA,
                _STATE_SCHEMA,
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )
        return {SIGNALS: self.append_to(SIGNALS, signals)}

    def result(self) -> DataFrame:
        return self.appended(SIGNALS)


def stream_trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return EMA crossover signals on five-minute closes."""
    ticks = load(spark, data_dir, "ticks").select(*DEAL_COLUMNS)
    feed = replay_feed(ticks, ends=True)
    candle_job = FinalCandles(create_scratch_store(spark), FIVE_MINUTES_MS)
    signal_job = TrendSignals(create_scratch_store(spark))
    with limit_shuffle_partitions(ticks):
        while feed.deliver():
            candle_job.catch_up(feed.stream)
            signal_job.catch_up(candle_job.published())
    return signal_job.result()


def _update_trend_state(
    key: tuple[str],
    batches: Iterator[pd.DataFrame],
    state: GroupState,
    spans: tuple[int, int],
    margin: float,
) -> Iterator[pd.DataFrame]:
    bars = pd.concat(batches).sort_values("moment", ignore_index=True)
    *prev_emas, prev_trend = (
        state.get if state.exists else (bars.close[0], bars.close[0], 0.0)
    )
    for name, span, prev_ema in zip(("fast", "slow"), spans, prev_emas, strict=True):
        seeded_closes = pd.Series(np.append(prev_ema, bars.close))
        bars[name] = seeded_closes.ewm(span=span, adjust=False).mean().to_numpy()[1:]

    ema_diff = bars.fast - bars.slow
    trends = (
        np.sign(ema_diff)
        .where(ema_diff.abs() > margin * bars.slow.abs())
        .ffill()
        .fillna(prev_trend)
    )
    state.update(
        tuple(float(values.iloc[-1]) for values in (bars.fast, bars.slow, trends))
    )
    bars["trend"] = np.where(trends > 0, "up", "down")
    yield bars[trends != trends.shift(fill_value=prev_trend)]
