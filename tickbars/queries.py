"""Re-exports all built-in queries, each with signature ``name(spark, data_dir) -> DataFrame``."""

from tickbars.plans.archive.indicators import (
    candle_bands,
    candle_pattern_outcomes,
    exponential_indicators,
    heikin_ashi_candles,
)
from tickbars.plans.archive.maintenance import (
    candle_archive_compact,
    candle_rerun_diff,
    candles_rollup,
)
from tickbars.plans.archive.portfolios import (
    minimum_variance_portfolio,
    momentum_portfolio_backtest,
)
from tickbars.plans.archive.risk import market_beta, max_drawdown, return_tails_approx
from tickbars.plans.archive.scans import correlated_pairs_approx, daily_top_movers
from tickbars.plans.archive.similar_days import similar_day_search
from tickbars.plans.archive.volatility import range_volatility, return_variance_ratios
from tickbars.plans.candles.activity_bars import range_bars, volume_bars
from tickbars.plans.candles.close_bars import close_bars_job
from tickbars.plans.candles.daily import continuous_contracts, daily_market_summary
from tickbars.plans.candles.jobs import candle_job, candle_job_pooled_days
from tickbars.plans.candles.runs import candle_runs_from_settings
from tickbars.plans.candles.sector_index import sector_index_bars
from tickbars.plans.candles.time_bars import (
    candles_gap_filled,
    candles_with_volume,
    close_bars_export,
    session_candles,
    shifted_bar_grid,
)
from tickbars.plans.candles.upkeep import candles_incremental_merge, candles_restated
from tickbars.plans.candles.versions import candle_version_history
from tickbars.plans.correlation.covariance import (
    covariance_matrix_filled,
    overlap_correlation,
)
from tickbars.plans.correlation.diagnostics import (
    pair_bar_coverage,
    pair_semicorrelations,
)
from tickbars.plans.correlation.history import (
    correlation_incremental_update,
    daily_correlation_changes,
)
from tickbars.plans.correlation.jobs import (
    correlation_ranking_job,
    lagged_correlation_job,
    lagged_correlation_keep_undefined,
    pair_returns_table,
    signed_lagged_correlation,
)
from tickbars.plans.correlation.lead_lag import (
    correlation_significance,
    lead_lag_best_shift,
    lead_lag_holdout,
)
from tickbars.plans.correlation.measures import (
    correlation_by_width,
    rank_correlation,
    return_autocorrelation,
)
from tickbars.plans.correlation.networks import (
    correlation_clusters,
    correlation_spanning_tree,
    lead_lag_leader_scores,
)
from tickbars.plans.correlation.pair_trading import (
    calendar_spread_signals,
    pair_mean_reversion,
    rolling_pair_correlation,
    spread_signal_backtest,
    top_correlated_partners,
)
from tickbars.plans.correlation.runs import correlation_runs_from_settings
from tickbars.plans.feed.deals import tick_corrections_merge, tick_store_upsert
from tickbars.plans.feed.ingest import tick_file_audit, tick_file_ingest
from tickbars.plans.feed.lateness import (
    candle_cutoff_tradeoff,
    feed_delay_quantiles_approx,
)
from tickbars.plans.feed.monitoring import distinct_deals_approx, tick_feed_quality
from tickbars.plans.feed.nightly_close import nightly_close_job
from tickbars.plans.feed.preview import tick_table_preview
from tickbars.plans.models.activity_shapes import activity_shape_clusters
from tickbars.plans.models.factors import return_factors
from tickbars.plans.models.next_return import lead_lag_return_model
from tickbars.plans.models.surveillance import unusual_trading_scores
from tickbars.plans.models.trade_side import trade_side_classifier
from tickbars.plans.models.volatility import volatility_forecast, volatility_regimes
from tickbars.plans.text.words import frequent_words_approx, word_count_job
from tickbars.plans.trading.futures import (
    futures_curve,
    open_position_flows,
    settlement_prices,
)
from tickbars.plans.trading.irregularities import price_spike_ticks, trading_silences
from tickbars.plans.trading.liquidity import daily_liquidity, sweep_orders
from tickbars.plans.trading.negotiated import negotiated_deal_review
from tickbars.plans.trading.price_moves import (
    order_flow_impact,
    realized_volatility,
    trade_markouts,
)
from tickbars.plans.trading.volume import intraday_volume_curve, volume_at_price
from tickbars.streaming.bursts import stream_trade_bursts
from tickbars.streaming.candles import stream_candles_with_cutoff, stream_file_candles
from tickbars.streaming.corrections import stream_correction_match
from tickbars.streaming.correlation import stream_pair_correlation
from tickbars.streaming.feed import stream_tick_dedup
from tickbars.streaming.prices import (
    stream_last_prices,
    stream_price_jump_alerts,
    stream_sliding_vwap,
)
from tickbars.streaming.trends import stream_trend_signals

__all__ = sorted(name for name in dir() if not name.startswith("_"))
