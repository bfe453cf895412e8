"""Compare path-dependent calculations with sequential reference implementations per series."""

import math

import pandas as pd
import pytest

from tests.helpers import assert_same_table, plan_of, run_sql_to_pandas
from tickbars import queries
from tickbars.operators import archive, series
from tickbars.operators.range_bars import build_range_bars
from tickbars.operators.ticks import positive_price_ticks
from tickbars.sources.tables import load


@pytest.fixture(scope="module")
def looped_range_bars(odd_dir) -> pd.DataFrame:
    ticks = run_sql_to_pandas(
        odd_dir,
        """SELECT DISTINCT symbol, trade_date, moment, deal_id, price
           FROM ${positive_ticks} ORDER BY ALL""",
    )
    bars = []
    for (symbol, trade_date), day_ticks in ticks.groupby(["symbol", "trade_date"]):
        bar_no, times, prices = 1, [], []
        for row_number, (moment, price) in enumerate(
            zip(day_ticks.moment, day_ticks.price), start=1
        ):
            times.append(moment)
            prices.append(price)
            is_complete = max(prices) - min(prices) >= 0.005 * prices[0]
            if is_complete or row_number == len(day_ticks):
                candle = (prices[0], max(prices), min(prices), price, len(prices))
                bars.append(
                    (symbol, trade_date, bar_no, times[0], moment, *candle, is_complete)
                )
                bar_no, times, prices = bar_no + 1, [], []
    columns = "symbol trade_date bar_no first_moment last_moment open high low close n_ticks complete"
    return pd.DataFrame(bars, columns=columns.split())


def test_range_bars(spark, odd_dir, looped_range_bars):
    assert_same_table(queries.range_bars(spark, odd_dir), looped_range_bars)


def test_range_bars_with_segmented_days(spark, odd_dir, looped_range_bars, monkeypatch):
    monkeypatch.setattr(series, "SEGMENTS_PER_TASK", 40)
    ticks = positive_price_ticks(load(spark, odd_dir, "ticks"))
    assert_same_table(build_range_bars(ticks, min_segment=1), looped_range_bars)


@pytest.mark.parametrize(
    "name",
    ["candle_bands", "candle_rerun_diff", "exponential_indicators", "max_drawdown"],
)
def test_segmenting_skewed_symbol_preserves_results(spark, odd_dir, monkeypatch, name):
    unsegmented = getattr(queries, name)(spark, odd_dir)
    monkeypatch.setattr(archive, "SHORT_SERIES", 0)
    segmented = getattr(queries, name)(spark, odd_dir)
    assert "_segment" in plan_of(segmented) and "_segment" not in plan_of(unsegmented)
    assert_same_table(segmented, unsegmented)


def test_exponential_indicators(spark, odd_dir):
    closes = run_sql_to_pandas(
        odd_dir, "SELECT symbol, moment, close FROM ${current_closes} ORDER BY ALL"
    )
    rows = []
    for symbol, group in closes.groupby("symbol"):
        fast_ema = slow_ema = prev_close = group.close.iloc[0]
        gain = loss = 0.0
        for row_number, (moment, close) in enumerate(
            zip(group.moment, group.close), start=1
        ):
            fast_ema += 2 / 13 * (close - fast_ema)
            slow_ema += 2 / 27 * (close - slow_ema)
            alpha = 1 if row_number == 2 else 1 / 14
            gain += alpha * (max(close - prev_close, 0) - gain)
            loss += alpha * (max(prev_close - close, 0) - loss)
            rsi = (
                100 * gain / (gain + loss)
                if row_number > 14 and gain + loss >= 1e-9
                else None
            )
            rows.append((symbol, moment, fast_ema, slow_ema, rsi))
            prev_close = close
    expected = pd.DataFrame(
        rows, columns=["symbol", "moment", "ema_12", "ema_26", "rsi"]
    )
    assert closes.symbol.value_counts().max() > 2000
    assert_same_table(queries.exponential_indicators(spark, odd_dir), expected)


def test_heikin_ashi_candles(spark, odd_dir):
    candles = run_sql_to_pandas(
        odd_dir,
        """SELECT symbol, moment, open, high, low, close FROM ${newest_candles}
           WHERE ts IS NOT NULL AND isfinite(open + high + low + close) ORDER BY ALL""",
    )
    rows, next_open = [], {}
    for _, symbol, moment, open_, high, low, close in candles.itertuples():
        body = (
            next_open.get(symbol, (open_ + close) / 2),
            (open_ + high + low + close) / 4,
        )
        rows.append(
            (symbol, moment, body[0], max(high, *body), min(low, *body), body[1])
        )
        next_open[symbol] = sum(body) / 2
    expected = pd.DataFrame(rows, columns=candles.columns)
    assert_same_table(queries.heikin_ashi_candles(spark, odd_dir), expected)
