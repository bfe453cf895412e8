"""Analytics tests on small synthetic datasets with hand-calculated expected values."""

from datetime import date, datetime, timedelta
from math import log, sqrt

import pytest

from tests.helpers import create_df, collect_sorted_rows
from tickbars.operators.bars import FIVE_MINUTES_MS, close_bars
from tickbars.plans.archive.volatility import variance_ratios, volatility_from_ranges
from tickbars.plans.correlation.diagnostics import bar_coverage, semicorrelations
from tickbars.plans.correlation.jobs import lagged_correlations
from tickbars.plans.correlation.pair_trading import backtest_signals
from tickbars.plans.feed.lateness import compute_cutoff_losses
from tickbars.plans.trading.futures import (
    build_expiry_curves,
    compute_position_flows,
    compute_settlement_prices,
)
from tickbars.plans.trading.liquidity import compute_liquidity, detect_sweeps
from tickbars.plans.trading.negotiated import review_negotiated_deals
from tickbars.sources.tables import SCHEMAS

DAY = date(2019, 12, 2)
TEN = datetime(2019, 12, 2, 10)


def moment(offset_s: float) -> int:
    return int(f"{TEN + timedelta(seconds=offset_s):%Y%m%d%H%M%S%f}"[:17])


def make_deal(
    deal_id,
    offset_s,
    price,
    lots=1,
    side="B",
    symbol="A",
    delay=0,
    open_pos=0,
    system="F",
):
    received_at = TEN + timedelta(seconds=offset_s + delay)
    return (
        symbol,
        system,
        moment(offset_s),
        deal_id,
        float(price),
        lots,
        open_pos,
        side,
        received_at,
    )


def make_deal_series(symbol: str, prices: list, interval_s: int) -> list[tuple]:
    return [
        make_deal(n, n * interval_s, p, symbol=symbol)
        for n, p in enumerate(prices)
        if p is not None
    ]


def approx_rows(rows: list[tuple]) -> list[tuple]:
    return [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in rows
    ]


@pytest.fixture
def ticks(spark):
    schema = SCHEMAS["ticks"].replace("moment string", "moment bigint")
    return lambda *rows: create_df(spark, list(rows), schema)


def test_sweep_detection_ignores_deal_resent_at_different_price(ticks):
    fills = (
        make_deal(1, 0, 100, lots=3),
        make_deal(2, 0, 104),
        make_deal(2, 0, 104, delay=1),
    )
    sell_deal = make_deal(3, 0, 99, side="S")
    resent_deals = (make_deal(4, 5, 100), make_deal(4, 5, 101, delay=9))
    assert collect_sorted_rows(
        detect_sweeps(ticks(*fills, sell_deal, *resent_deals))
    ) == [("A", moment(0), "B", 2, 2, 4, 100.0, 104.0, 101.0, 100.0)]


@pytest.mark.parametrize(
    "planted",
    [
        [],
        [make_deal(9, 3590, 1040, lots=50)],
        [make_deal(9, 3000, 0), make_deal(10, 3599, -104)],
        [make_deal(3, 3300, 110, delay=-1), make_deal(3, 3300, 104, delay=5)],
    ],
)
def test_settlement_prices_ignore_bad_ticks_and_duplicates(spark, ticks, planted):
    sessions_df = create_df(
        spark, [(1, DAY, "morning", 1000, 1100)], SCHEMAS["trading_sessions"]
    )
    deals = (
        make_deal(1, 2699, 90),
        make_deal(2, 2700, 100, lots=3),
        make_deal(3, 3300, 104),
    )
    early_deal = make_deal(4, 0, 7, symbol="B")
    assert collect_sorted_rows(
        compute_settlement_prices(ticks(*deals, early_deal, *planted), sessions_df)
    ) == [
        (1, "A", DAY, "morning", 101.0, "closing_vwap", 4, 104.0),
        (1, "B", DAY, "morning", 7.0, "last_price", 0, 7.0),
    ]


def test_spread_is_estimated_from_bid_ask_bounce_unless_price_is_near_zero(ticks):
    bounce_deals = [make_deal(n, 60 * n, (100, 101)[n % 2], lots=2) for n in range(4)]
    near_zero_deals = [
        make_deal(10 + n, 60 * n, (1, 2, -1, 3)[n], symbol="SPREAD") for n in range(4)
    ]
    resent_deal = make_deal(0, 0, 100, lots=2, delay=30)
    return_bps = 10_000 * log(1.01)
    result_df = compute_liquidity(
        ticks(*bounce_deals, *near_zero_deals, resent_deal), min_returns=3
    )
    expected = [
        ("A", DAY, 3, 8, 2 * return_bps, return_bps / 2),
        ("SPREAD", DAY, 3, 4, None, None),
    ]
    assert collect_sorted_rows(result_df) == approx_rows(expected)


def test_expiry_curve_orders_unexpired_contracts_by_expiry(spark, ticks):
    days_to_expiry = {"FAR": 83, "NEAR": 10, "GONE": -1}
    instrument_rows = [
        (symbol, "OIL", None, DAY + timedelta(days=n), 1.0, 1)
        for symbol, n in days_to_expiry.items()
    ]
    deals = (
        make_deal(1, 0, price, symbol=symbol)
        for symbol, price in zip(days_to_expiry, (102, 100, 50))
    )
    closes_df = close_bars(ticks(*deals), [86_400_000])
    curve_df = build_expiry_curves(
        closes_df, create_df(spark, instrument_rows, SCHEMAS["instruments"])
    )
    assert collect_sorted_rows(curve_df) == approx_rows(
        [
            ("OIL", DAY, 1, "NEAR", 10, 100.0, None),
            ("OIL", DAY, 2, "FAR", 83, 102.0, 5 * log(1.02)),
        ]
    )


def test_position_flows_are_classified_by_price_and_open_interest_direction(ticks):
    bars = [(10, 100), (11, 105), (12, 107), (11, 110), (11, 120), (12, 116), (10, 115)]
    deals = (
        make_deal(n, 300 * n, price, open_pos=open_interest)
        for n, (price, open_interest) in enumerate(bars)
    )
    assert [
        row[2:] for row in collect_sorted_rows(compute_position_flows(ticks(*deals)))
    ] == [
        ("long_liquidation", 1, 1),
        ("new_longs", 2, 7),
        ("new_shorts", 1, 3),
        ("short_covering", 1, 4),
    ]


def test_late_tick_invalidates_candle_only_if_it_changes_ohlc(ticks):
    unaffected = (
        make_deal(1, 0, 10),
        make_deal(2, 30, 11, delay=35),
        make_deal(3, 50, 12),
    )
    affected = (make_deal(4, 60, 10), make_deal(5, 110, 9, delay=10))
    missing = make_deal(6, 170, 10, delay=40)
    assert collect_sorted_rows(
        compute_cutoff_losses(
            ticks(*unaffected, *affected, missing), graces_s=[0, 10, 60]
        )
    ) == [
        ("A", 0, 6, 3, 3, 1, 1),
        ("A", 10, 6, 1, 3, 1, 0),
        ("A", 60, 6, 0, 3, 0, 0),
    ]


def test_bar_coverage_reports_overlap_ratio_per_leg(ticks):
    pair_df = ticks(
        *make_deal_series("A", [1, 1, 1, 1], 10),
        *make_deal_series("B", [None, 1, None, None, 1], 10),
    )
    assert collect_sorted_rows(bar_coverage(close_bars(pair_df, [10_000, 60_000]))) == [
        ("A", "B", 10, 1, 0.25, 0.5),
        ("A", "B", 60, 1, 1.0, 1.0),
    ]


def test_semicorrelations_split_return_products_by_sign(ticks):
    # The returns are 1, -1/2, 1 for A and 1, -1/2, -1/2 for B.
    pair_df = ticks(
        *make_deal_series("A", [1, 2, 1, 2], 300),
        *make_deal_series("B", [2, 4, 2, 1], 300),
    )
    expected = (product_sum / sqrt(2.25 * 1.5) for product_sum in (1, 0.25, -0.5, 0.75))
    result_df = semicorrelations(close_bars(pair_df, [FIVE_MINUTES_MS]), min_returns=3)
    assert collect_sorted_rows(result_df) == approx_rows([("A", "B", 3, *expected)])


def test_positive_shift_means_second_symbol_leads(ticks):
    pair_df = ticks(
        *make_deal_series("A", [None, 1, 2, 1, 4, 2], 1),
        *make_deal_series("B", [1, 2, 1, 4, 2], 1),
    )
    # Without a shift, the aligned returns are 1, -1/2, 3 for A and -1/2, 3, -1/2 for B.
    assert collect_sorted_rows(
        lagged_correlations(pair_df, widths_s=[1], shifts=[0, 1])
    ) == approx_rows(
        [
            ("A", "B", 1, -1, 2, 1.0),
            ("A", "B", 1, 0, 3, -5 / sqrt(37)),
            ("A", "B", 1, 1, 4, 1.0),
        ]
    )


def test_backtest_holds_position_from_signal_until_ratio_reverts(spark):
    bars = [
        (1.0, 0.0),
        (1.2, 2.5),
        (1.3, 3.0),
        (1.1, 1.0),
        (1.0, 0.1),
        (0.8, -2.5),
        (0.9, None),
    ]
    signal_by_z_score = {2.5: "high", 3.0: "high", -2.5: "low"}
    rows = [
        ("A", "B", moment(n), r, z, signal_by_z_score.get(z, "none"))
        for n, (r, z) in enumerate(bars)
    ]
    schema = "sec1 string, sec2 string, moment long, ratio double, z_score double, signal string"
    pnl_bps = 10_000 * (log(1.2) + log(0.9 / 0.8))
    result_df = backtest_signals(create_df(spark, rows, schema))
    assert collect_sorted_rows(result_df) == approx_rows(
        [("A", "B", 2, 4, pnl_bps, pnl_bps / 2)]
    )


def test_range_volatility_estimators_use_only_valid_candles(spark):
    rows = [
        ("A", moment(0), 2.0, 4.0, 1.0, 4.0),
        ("A", moment(300), 2.0, 1.0, 4.0, 2.0),
    ]
    schema = (
        "symbol string, moment long, open double, high double, low double, close double"
    )
    expected = sqrt(log(2)), log(2) * sqrt(3 - 2 * log(2)), log(2) * sqrt(2)
    result_df = volatility_from_ranges(create_df(spark, rows, schema))
    assert collect_sorted_rows(result_df) == approx_rows([("A", DAY, 1, *expected)])


def test_variance_ratios_distinguish_trend_from_mean_reversion(ticks):
    ticks_df = ticks(
        *make_deal_series("BOUNCE", [1, 2] * 3, 300),
        *make_deal_series("TREND", [1, 2, 4, 8, 16, 32], 300),
    )
    result_df = variance_ratios(close_bars(ticks_df, [FIVE_MINUTES_MS]), spans=[2])
    assert collect_sorted_rows(result_df) == approx_rows(
        [("BOUNCE", 2, 4, 0.0, -2.0), ("TREND", 2, 4, 2.0, 2.0)]
    )


def test_negotiated_deal_window_spans_five_minutes_each_side_across_midnight(ticks):
    midnight_s = 14 * 3600
    market_deals = [
        make_deal(n, midnight_s + (-300, 300)[n % 2], n) for n in range(1, 22)
    ]
    excluded_deals = make_deal(30, midnight_s + 300.001, 999), make_deal(
        31, midnight_s, 999, system="M"
    )
    negotiated_deals = [
        make_deal(100 + price, midnight_s, price, system="N")
        for price in (1, 2, 20, 21)
    ]
    result_df = review_negotiated_deals(
        ticks(
            *market_deals,
            *excluded_deals,
            *negotiated_deals,
            make_deal(200, 0, 5, system="N"),
        )
    )
    assert [row[4:] for row in collect_sorted_rows(result_df)] == [
        *((21, 2.0, 20.0, status) for status in ("below", "inside", "inside", "above")),
        (0, None, None, "unchecked"),
    ]
