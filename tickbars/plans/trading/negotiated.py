"""Check negotiated deals against order-book prices in the surrounding time window."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.operators.series import SEGMENTS_PER_TASK
from tickbars.operators.ticks import latest_deal_versions, valid_ticks
from tickbars.session import get_shuffle_partitions
from tickbars.sources.scratch import materialize
from tickbars.sources.tables import load

_BANDS_SCHEMA = (
    "symbol string, ms bigint, n_market bigint, band_low double, band_high double"
)


def review_negotiated_deals(
    ticks: DataFrame,
    radius_ms: int = 5 * moments.MINUTE_MS,
    percentiles: tuple[int, int] = (5, 95),
) -> DataFrame:
    """Return each negotiated deal with its market price band and a ``verdict``.

    The band is bounded by the two nearest-rank price ``percentiles`` of the symbol's order-book
    deals within ``radius_ms`` on either side. The verdict is ``below``, ``inside`` or ``above``,
    or ``unchecked`` if that window has no order-book deals. Deals are deduplicated to their
    latest version.

    To avoid a range join, order-book deals are counted per millisecond and price, then bucketed by
    time. All bands in a bucket are computed together, in logarithmic time per band.
    """
    deals = latest_deal_versions(ticks, "trade_system").filter(
        "trade_system IN ('F', 'N')"
    )
    deals = materialize(deals.withColumn("ms", moments.epoch_ms()))
    negotiated = deals.filter("trade_system = 'N'")

    def to_bucket(ms: str) -> str:
        return f"floor(({ms}) / {4 * radius_ms}D)"

    probes = negotiated.selectExpr(
        "symbol", "ms", f"{to_bucket('ms')} AS stretch"
    ).distinct()
    overlapping_buckets = (
        f"sequence({to_bucket(f'ms - {radius_ms}')}, {to_bucket(f'ms + {radius_ms}')})"
    )
    market_counts = (
        deals.filter("trade_system = 'F'").groupBy("symbol", "ms", "price").count()
    )
    bucketed_counts = market_counts.withColumn(
        "stretch", F.explode(F.expr(overlapping_buckets))
    )
    n_groups = SEGMENTS_PER_TASK * get_shuffle_partitions(ticks.sparkSession)
    bands = (
        bucketed_counts.unionByName(probes, allowMissingColumns=True)
        .groupBy(F.pmod(F.xxhash64("symbol", "stretch"), F.lit(n_groups)))
        .applyInArrow(
            lambda group: _compute_price_bands(group, radius_ms, percentiles),
            _BANDS_SCHEMA,
        )
    )
    verdict = """CASE WHEN n_market IS NULL THEN 'unchecked' WHEN price < band_low THEN 'below'
                      WHEN price > band_high THEN 'above' ELSE 'inside' END AS verdict"""
    return negotiated.join(bands, ["symbol", "ms"], "left").selectExpr(
        *("deal_id", "symbol", "moment", "price", "coalesce(n_market, 0) AS n_market"),
        *("band_low", "band_high", verdict),
    )


def negotiated_deal_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each negotiated deal with order-book prices within five minutes on either side."""
    return review_negotiated_deals(valid_ticks(load(spark, data_dir, "ticks")))


def _compute_price_bands(
    table: pa.Table, radius_ms: int, percentiles: tuple[int, int]
) -> pa.Table:
    """Compute price bands for the probe rows, which are marked by a null price.

    Each (symbol, bucket) pair is offset to a disjoint range on a shared time axis.
    """
    symbol_ids = table["symbol"].combine_chunks().dictionary_encode().indices.to_numpy()
    buckets = table["stretch"].to_numpy()
    ms = table["ms"].to_numpy()
    _, group_ids = np.unique(
        buckets * (symbol_ids.max() + 1) + symbol_ids, return_inverse=True
    )
    times = group_ids * 8 * radius_ms + ms - buckets * 4 * radius_ms

    is_probe = table["price"].is_null().to_numpy()
    probe_idx, market_idx = np.flatnonzero(is_probe), np.flatnonzero(~is_probe)
    market_idx = market_idx[np.argsort(times[market_idx])]
    starts = np.searchsorted(times[market_idx], times[probe_idx] - radius_ms)
    stops = np.searchsorted(times[market_idx], times[probe_idx] + radius_ms, "right")
    probe_idx, starts, stops = (
        values[starts < stops] for values in (probe_idx, starts, stops)
    )

    counts = table["count"].take(market_idx).to_numpy()
    prices, levels = np.unique(
        table["price"].take(market_idx).to_numpy(), return_inverse=True
    )
    window_counts = np.diff(_prefix_sums(counts)[[starts, stops]], axis=0)[0]
    bands = (
        table.select(["symbol", "ms"])
        .take(probe_idx)
        .append_column("n_market", [window_counts])
    )
    for name, percentile in zip(("band_low", "band_high"), percentiles, strict=True):
        ranks = np.maximum(-(-window_counts * percentile // 100), 1)
        bands = bands.append_column(
            name, [prices[_select_kth_in_ranges(levels, counts, starts, stops, ranks)]]
        )
    return bands


def _select_kth_in_ranges(
    levels: np.ndarray,
    counts: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    ranks: np.ndarray,
) -> np.ndarray:
    """Return the k-th smallest level in each range, weighted by count, using a wavelet matrix."""
    result = np.zeros(len(ranks), np.int64)
    bounds = np.stack([starts, stops])
    for bit in reversed(range(int(levels.max(initial=0)).bit_length())):
        is_low = levels >> bit & 1 == 0
        n_low = np.diff(_prefix_sums(counts * is_low)[bounds], axis=0)[0]
        select_high = ranks > n_low
        low_prefix_sums = _prefix_sums(is_low)
        result = result * 2 + select_high
        ranks = ranks - n_low * select_high
        high_bounds = low_prefix_sums[-1] + bounds - low_prefix_sums[bounds]
        bounds = np.where(select_high, high_bounds, low_prefix_sums[bounds])
        order = np.argsort(~is_low, kind="stable")
        levels, counts = levels[order], counts[order]
    return result


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(values))
