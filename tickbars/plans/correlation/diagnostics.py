"""Pair correlation diagnostics: bar coverage and semicorrelations."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators.bars import (
    FIVE_MINUTES_MS,
    close_bars,
    seconds_to_ms,
    width_in_seconds,
)
from tickbars.operators.matching import MatchBatch, SpannedBars
from tickbars.operators.ticks import positive_price_ticks, valid_ticks
from tickbars.operators.tiles import PAIR_KEYS, Columns
from tickbars.sources.tables import load

COVERAGE_WIDTHS_S = (10, 60, 300)

_COMPONENTS = ("both_up", "both_down", "opposed")
_SUM_COLUMNS = ("squares1", "squares2", *_COMPONENTS)


def bar_coverage(bars: DataFrame) -> DataFrame:
    """Count shared bars per pair and width, and the fraction of each symbol's bars they cover.

    Correlations use only shared bars, so low coverage indicates that the width is too narrow for
    the pair. Pairs with no shared bars are omitted.
    """
    spans = SpannedBars(bars)
    pairs = (
        spans.reduce([0], _count_matches, "n_shared bigint")
        .groupBy(*PAIR_KEYS, "width_ms")
        .agg(F.sum("n_shared").alias("n_shared"))
    )
    for leg in "12":
        bar_counts = spans.count_bars().toDF(f"sec{leg}", "width_ms", f"n_bars{leg}")
        pairs = pairs.join(bar_counts, [f"sec{leg}", "width_ms"])
    coverage_cols = (F.expr(f"n_shared / n_bars{leg} AS share{leg}") for leg in "12")
    return pairs.select(*PAIR_KEYS, width_in_seconds(), "n_shared", *coverage_cols)


def semicorrelations(bars: DataFrame, min_returns: int = 10) -> DataFrame:
    """Decompose each pair's realized correlation by return sign; bars must have a single width.

    Returns are computed between shared bars within a day and are not demeaned. ``both_up``,
    ``both_down`` and ``opposed`` sum to ``realized_corr``. A large ``both_down`` indicates poor
    downside diversification.
    """
    schema = "n_returns bigint, " + ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    daily_sums = SpannedBars(bars, by=["trade_date"]).reduce(
        [0], _signed_products, schema
    )
    return (
        daily_sums.groupBy(*PAIR_KEYS)
        .agg(*(F.sum(name).alias(name) for name in ("n_returns", *_SUM_COLUMNS)))
        .filter(f"n_returns >= {min_returns} AND squares1 > 0 AND squares2 > 0")
        .withColumns(
            {
                name: F.expr(f"{name} / sqrt(squares1 * squares2)")
                for name in _COMPONENTS
            }
        )
        .selectExpr(
            *PAIR_KEYS,
            "n_returns",
            *_COMPONENTS,
            f"{' + '.join(_COMPONENTS)} AS realized_corr",
        )
    )


def pair_bar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair's shared 10-, 60- and 300-second bars to assess correlation reliability."""
    ticks = valid_ticks(load(spark, data_dir, "ticks"))
    return bar_coverage(close_bars(ticks, seconds_to_ms(COVERAGE_WIDTHS_S)))


def pair_semicorrelations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each pair's five-minute correlation into upside, downside and mixed components."""
    ticks = positive_price_ticks(load(spark, data_dir, "ticks"))
    return semicorrelations(close_bars(ticks, [FIVE_MINUTES_MS]))


def _count_matches(matches: MatchBatch) -> Columns:
    return matches.keys | {"n_shared": matches.sizes}


def _signed_products(matches: MatchBatch) -> Columns:
    returns = matches.returns()
    r1, r2 = returns.r1, returns.r2
    return matches.keys | {
        "n_returns": returns.sizes,
        "squares1": returns.totals(r1 * r1),
        "squares2": returns.totals(r2 * r2),
        "both_up": returns.totals(np.maximum(r1, 0) * np.maximum(r2, 0)),
        "both_down": returns.totals(np.minimum(r1, 0) * np.minimum(r2, 0)),
        "opposed": returns.totals(np.minimum(r1 * r2, 0)),
    }
