"""Property-based and query plan tests for candle aggregation."""

import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_df, plan_of, collect_sorted_rows, create_ticks_df
from tickbars.operators.bars import (
    OHLC,
    build_candles,
    close_bars,
    merge_candles,
    partial_candles,
    with_open_close,
)
from tickbars.operators.ticks import filter_feed_by_date, positive_price_ticks
from tickbars.plans.candles.runs import run_candle_settings
from tickbars.plans.correlation.runs import run_correlation_settings
from tickbars.sources.tables import SCHEMAS, load

# Use low-cardinality values to produce duplicate timestamps, deal IDs and entire ticks.
TICKS = st.lists(
    st.tuples(
        st.sampled_from(["A", "a"]),
        st.sampled_from([20191231, 20200101]),
        st.sampled_from(
            [0, 999, 1000, 6999, 7000, 59_999, 60_000, 3_600_000, 86_399_999]
        ),
        st.integers(-2, 2),
        st.sampled_from([-1.5, 0.0, 0.1, 7.0, 1e6]),
    ),
    min_size=20,
    max_size=80,
)
WIDTHS = st.lists(
    st.sampled_from([1000, 1500, 7000, 60_000, 10**9]), min_size=1, max_size=4
)

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def moment(day: int, ms: int) -> int:
    return int(f"{day}{ms // 3_600_000:02d}{ms // 60_000 % 60:02d}{ms % 60_000:05d}")


def ticks_to_df(spark, ticks):
    return create_ticks_df(
        spark, [(symbol, moment(day, ms), *rest) for symbol, day, ms, *rest in ticks]
    )


def brute_force_bars(ticks, widths_ms) -> list[tuple]:
    prices = defaultdict(list)
    for symbol, day, ms, _, price in sorted(ticks):
        for width in set(widths_ms):
            prices[symbol, width, moment(day, ms - ms % width)].append(price)
    return sorted(
        (*key, p[0], max(p), min(p), p[-1], len(p)) for key, p in prices.items()
    )


@few_examples
@given(TICKS, WIDTHS)
def test_multi_width_bars_match_brute_force(spark, ticks, widths_ms):
    expected = brute_force_bars(ticks, widths_ms)
    ticks_df = ticks_to_df(spark, ticks)
    key = ("symbol", "width_ms", "moment")
    assert (
        collect_sorted_rows(
            build_candles(ticks_df, widths_ms).select(*key, *OHLC, "n_ticks")
        )
        == expected
    )
    closes = close_bars(ticks_df, widths_ms).select(*key, "close")
    assert collect_sorted_rows(closes) == [(*row[:3], row[6]) for row in expected]


@few_examples
@given(TICKS, st.integers(0, 20))
def test_merged_partial_candles_match_single_batch(spark, ticks, split_index):
    first, second = (
        partial_candles(ticks_to_df(spark, t), 7000)
        for t in (ticks[:split_index], ticks[split_index:])
    )
    merged = with_open_close(merge_candles(second.unionByName(first)))
    result = merged.selectExpr("symbol", "7000", "moment", *OHLC, "n_ticks")
    assert collect_sorted_rows(result) == brute_force_bars(ticks, [7000])


def test_bars_use_single_pruned_scan_and_partial_aggregation(spark, sample_dir):
    feed = filter_feed_by_date(load(spark, sample_dir, "ticks"), 20191202, 20191203)
    plan = plan_of(close_bars(positive_price_ticks(feed), [1000, 5000]))
    assert plan.count("ReadSchema") == 1
    assert "struct<symbol:string,moment:string,deal_id:bigint,price:double>" in plan
    assert "GreaterThanOrEqual(moment,20191202)" in plan
    assert "GreaterThan(price,0.0)" in plan
    assert "partial_max" in plan


@pytest.mark.parametrize(
    ("job", "table", "options"),
    [
        (run_candle_settings, "candle_settings", [None]),
        (run_correlation_settings, "correlation_settings", [[60], [0]]),
    ],
)
def test_runs_push_down_date_filters(
    spark, odd_dir, tmp_path, written_frames, job, table, options
):
    days = (20191202, 20191216)
    settings = [(str(day), None, day, day + 1, None, None, *options) for day in days]
    job(
        load(spark, odd_dir, "ticks"),
        create_df(spark, settings, SCHEMAS[table]),
        str(tmp_path),
    )
    (pushed_filters,) = re.findall("PushedFilters.*", plan_of(written_frames[0]))
    for day in days:
        assert (
            f"And(GreaterThanOrEqual(moment,{day}),LessThan(moment,{day + 1}))"
            in pushed_filters
        )
