"""Pairwise Spearman correlation of returns.

Ranks cannot be merged across time partitions, so each tile covers the full history and blocks
shrink as it grows. The smallest tile holds two symbols, with a bar count bounded by elapsed time.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.operators.matching import Returns, match_tile, pack_days
from tickbars.operators.tiles import Columns, Tile, reduce_tiles
from tickbars.sources.scratch import materialize

CLOSES_PER_BLOCK = 2_000_000
MAX_SYMBOLS_PER_BLOCK = 16


def rank_correlations(
    bars: DataFrame, closes_per_block: int = CLOSES_PER_BLOCK
) -> DataFrame:
    """Compute ``n_returns, corr, rank_corr`` per width and pair whose returns vary in both legs.

    Tied returns are assigned their average rank.
    """
    packed_days = materialize(pack_days(bars))
    bar_counts = packed_days.groupBy("symbol").agg(
        F.sum(F.size("rows")).alias("n_bars")
    )
    n_symbols, max_bars = bar_counts.agg(F.count("*"), F.max("n_bars")).first()
    symbols_per_block = max(
        1, min(MAX_SYMBOLS_PER_BLOCK, closes_per_block // (max_bars or 1))
    )
    n_blocks = max(1, math.ceil(n_symbols / symbols_per_block))
    schema = "n_returns bigint, corr double, rank_corr double"
    return reduce_tiles(
        packed_days, ["width_ms"], n_blocks, _tile_rank_correlations, schema
    )


def _tile_rank_correlations(tile: Tile) -> Iterator[Columns]:
    for matches in match_tile(tile, [0]):
        returns = matches.returns()
        ranks = (_mean_ranks(leg, returns.sizes) for leg in (returns.r1, returns.r2))
        corr, rank_corr = _pearson(returns, returns.r1, returns.r2), _pearson(
            returns, *ranks
        )
        columns = matches.keys | {
            "n_returns": returns.sizes,
            "corr": corr,
            "rank_corr": rank_corr,
        }
        yield {name: values[~np.isnan(rank_corr)] for name, values in columns.items()}


def _mean_ranks(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute average ranks within consecutive series of the given sizes, each up to an offset."""
    series_ids = np.repeat(np.arange(len(sizes)), sizes)
    _, dense_rank = np.unique(values, return_inverse=True)
    keys = series_ids * len(values) + dense_rank
    _, tie_group, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return (np.cumsum(counts) - (counts - 1) / 2)[tie_group]


def _pearson(returns: Returns, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute each series' correlation; NaN for a constant leg, which centers to exactly zero."""

    def center(values: np.ndarray) -> np.ndarray:
        values = values - np.repeat(returns.firsts(values), returns.sizes)
        means = returns.totals(values) / np.maximum(returns.sizes, 1)
        return values - np.repeat(means, returns.sizes)

    x, y = center(x), center(y)
    denominator = np.sqrt(returns.totals(x * x) * returns.totals(y * y))
    return np.clip(
        returns.totals(x * y) / np.where(denominator > 0, denominator, np.nan), -1, 1
    )
