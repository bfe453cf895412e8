"""Compute the full covariance matrix of returns on a common grid of bars."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.functions.numbers import simple_return
from tickbars.operators.series import bar_series, with_previous
from tickbars.operators.tiles import (
    PAIR_KEYS,
    Columns,
    Tile,
    materialize_in_blocks,
    pack_rows,
    reduce_tiles,
)

SYMBOLS_PER_BLOCK = 128


def grid_covariances(
    bars: DataFrame, symbols_per_block: int = SYMBOLS_PER_BLOCK
) -> DataFrame:
    """Return ``sec1, sec2, n_bars, covariance, corr`` for ``sec1 <= sec2`` from equal-width bars.

    The grid is the union of all symbols' bars, and a symbol's return is 0 where it has no bar or
    no previous bar. All series therefore have the same length, and the matrix is positive
    semi-definite. Zeros for missing bars do not affect any sum and are never stored.
    """
    lagged = with_previous(bars, bar_series("symbol"), previous="close")
    bar_return = F.coalesce(simple_return("close", "previous"), F.lit(0.0))
    returns = lagged.select("symbol", "moment", bar_return.alias("r"))
    returns, n_blocks = materialize_in_blocks(returns, symbols_per_block)
    n_bars = returns.select("moment").distinct().count()
    symbol_sums = returns.groupBy("symbol").agg(
        F.expr("sum(r) AS total"), F.expr("sum(r * r) AS squares")
    )

    # Add a zero-return sentinel bar per symbol so pairs that never trade together still get a row.
    sentinel_bars = symbol_sums.selectExpr("symbol", "0L AS moment", "0D AS r")
    packed_by_month = pack_rows(
        returns.unionByName(sentinel_bars).withColumn("month", moments.month_of()),
        ["month"],
    )
    products = (
        reduce_tiles(
            packed_by_month, ["month"], n_blocks, _tile_products, "products double"
        )
        .groupBy(*PAIR_KEYS)
        .agg(F.sum("products").alias("products"))
        .unionByName(
            symbol_sums.selectExpr(
                "symbol AS sec1", "symbol AS sec2", "squares AS products"
            )
        )
    )
    for leg in "12":
        mean = f"total / {n_bars}"
        stddev = f"sqrt(squares / {n_bars} - pow({mean}, 2))"
        stats = symbol_sums.selectExpr(
            f"symbol sec{leg}", f"{mean} mean{leg}", f"{stddev} spread{leg}"
        )
        products = products.join(stats, f"sec{leg}")
    covariance = f"products / {n_bars} - mean1 * mean2"
    return products.selectExpr(
        *PAIR_KEYS,
        f"{n_bars}L AS n_bars",
        f"{covariance} AS covariance",
        f"try_divide({covariance}, spread1 * spread2) AS corr",
    )


def _tile_products(tile: Tile) -> Iterator[Columns]:
    bars, bar_indices = np.unique(tile.column("moment"), return_inverse=True)
    returns = np.zeros((tile.n_symbols, len(bars)))
    returns[tile.symbol, bar_indices] = tile.column("r")
    sec1, sec2 = np.nonzero(tile.owned_pairs())
    yield {"sec1": sec1, "sec2": sec2, "products": (returns @ returns.T)[sec1, sec2]}
