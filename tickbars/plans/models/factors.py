"""Principal component analysis (PCA) of the listed contracts' returns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.operators.bars import close_bars
from tickbars.operators.covariance import grid_covariances
from tickbars.operators.eigenpairs import leading_eigenpairs
from tickbars.operators.ordering import with_position
from tickbars.operators.ticks import positive_price_ticks
from tickbars.sources.scratch import materialize_with_count
from tickbars.sources.tables import load

_SCHEMA = "factor int, symbol string, loading double, eigenvalue double, explained_share double"


def compute_pca_factors(
    bars: DataFrame, instruments: DataFrame, n_factors: int = 3
) -> DataFrame:
    """Compute the leading eigenvectors of the listed symbols' return correlation matrix.

    Symbols with a constant price are excluded. Each factor's largest-magnitude loading is positive.
    The matrix stays in Spark regardless of its size.
    """
    listed_bars = bars.join(instruments, "symbol", "left_semi")
    corr_rows, n_symbols = materialize_with_count(
        _build_correlation_rows(grid_covariances(listed_bars))
    )
    if not n_symbols:
        return bars.sparkSession.createDataFrame([], _SCHEMA)
    corr_rows = with_position(corr_rows, ["symbol"])
    eigenvalues, loadings = leading_eigenpairs(corr_rows, n_symbols, n_factors)

    loadings = loadings * np.sign(
        np.take_along_axis(loadings, abs(loadings).argmax(0)[None], 0)
    )
    symbol_idx, factor_idx = np.indices(loadings.shape).reshape(2, -1)
    factor_columns = {
        "position": symbol_idx + 1,
        "factor": (factor_idx + 1).astype(np.int32),
        "loading": loadings.ravel(),
        "eigenvalue": eigenvalues[factor_idx],
    }
    factors = bars.sparkSession.createDataFrame(pa.table(factor_columns))
    return corr_rows.join(factors, "position").selectExpr(
        "factor",
        "symbol",
        "loading",
        "eigenvalue",
        f"eigenvalue / {n_symbols} AS explained_share",
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of the listed contracts' 30-minute returns."""
    bars = close_bars(
        positive_price_ticks(load(spark, data_dir, "ticks")), [30 * moments.MINUTE_MS]
    )
    return compute_pca_factors(bars, load(spark, data_dir, "instruments"))


def _build_correlation_rows(pairs: DataFrame) -> DataFrame:
    """Build the correlation matrix ``row`` for each ``symbol``, with entries ordered by symbol."""
    upper_triangle = pairs.select("sec1", "sec2", "corr").dropna()
    symmetric_pairs = "array(struct(sec1 AS symbol, sec2 AS other), struct(sec2 AS symbol, sec1 AS other))"
    entries = upper_triangle.selectExpr(
        f"inline(array_distinct({symmetric_pairs}))", "corr"
    )
    row = F.expr("sort_array(collect_list(struct(other, corr))).corr AS row")
    return entries.groupBy("symbol").agg(row)
