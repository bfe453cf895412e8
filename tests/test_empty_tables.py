"""Check that queries handle empty input tables, using one query per processing pattern."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tickbars import queries
from tickbars.sources.tables import SCHEMAS

REPRESENTATIVE_QUERIES = [
    "activity_shape_clusters",
    "candle_job",
    "candle_version_history",
    "candles_restated",
    "close_bars_export",
    "close_bars_job",
    "correlated_pairs_approx",
    "correlation_incremental_update",
    "correlation_ranking_job",
    "correlation_runs_from_settings",
    "correlation_significance",
    "correlation_spanning_tree",
    "frequent_words_approx",
    "lead_lag_leader_scores",
    "minimum_variance_portfolio",
    "momentum_portfolio_backtest",
    "negotiated_deal_review",
    "nightly_close_job",
    "pair_returns_table",
    "return_factors",
    "similar_day_search",
    "stream_candles_with_cutoff",
    "stream_last_prices",
    "stream_pair_correlation",
    "stream_tick_dedup",
    "trade_side_classifier",
    "unusual_trading_scores",
    "volatility_forecast",
    "volatility_regimes",
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, sample_dir) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for name in (f"{table}.parquet" for table in SCHEMAS):
        pq.write_table(
            pq.read_schema(Path(sample_dir, name)).empty_table(), output_dir / name
        )
    return str(output_dir)


@pytest.mark.parametrize("name", REPRESENTATIVE_QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).collect() == []
