"""Market-wide scans for daily top movers and correlated symbol pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators.archive import current_closes, daily_returns
from tickbars.operators.ordering import top_per_group
from tickbars.operators.similarity import similar_pairs
from tickbars.operators.tiles import pack_rows
from tickbars.sources.store import materialize_with_dates
from tickbars.sources.tables import load


def top_movers(returns: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers (``up``) and losers (``down``), breaking ties by symbol."""
    side = F.expr("IF(day_return > 0, 'up', 'down')")
    movers = returns.filter("day_return != 0").withColumn("side", side)
    order_by = [F.abs("day_return").desc(), "symbol"]
    return top_per_group(movers, ["trade_date", "side"], order_by, top_n).select(
        "trade_date", "side", "position", "symbol", "close", "day_return"
    )


def standardized_series(returns: DataFrame, min_returns: int = 20) -> DataFrame:
    """Return ``symbol, vector`` rows of mean-centred, L2-normalized daily returns.

    Missing dates are filled with 0 before centring. The dot product of two vectors is their
    Pearson correlation. Constant series are dropped. Each vector has one element per day,
    regardless of the number of candles.
    """
    returns, dates = materialize_with_dates(
        returns.select("symbol", "trade_date", "day_return")
    )
    calendar = np.array(sorted(dates), dtype="datetime64[D]")

    def standardize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            days, values = batch["rows"].flatten().flatten()
            row_indices = np.repeat(
                np.arange(len(batch)), batch["rows"].value_lengths()
            )
            series = np.zeros((len(batch), len(calendar)))
            series[row_indices, calendar.searchsorted(np.asarray(days))] = values
            has_variance = np.ptp(series, axis=1) > 0
            centred = series[has_variance] - series[has_variance].mean(
                axis=1, keepdims=True
            )
            vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
            arrow_vectors = pa.array(list(vectors), pa.list_(pa.float64()))
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"].filter(has_variance),
                    "vector": arrow_vectors,
                }
            )

    eligible_series = pack_rows(returns, by=[]).filter(F.size("rows") >= min_returns)
    return eligible_series.mapInArrow(
        standardize, "symbol string, vector array<double>"
    )


def find_correlated_pairs(returns: DataFrame, min_corr: float = 0.85) -> DataFrame:
    """Find symbol pairs whose daily returns have a correlation of at least ``min_corr``.

    The search is approximate: it may miss a few pairs but returns no false positives.
    """
    pairs = similar_pairs(standardized_series(returns), min_corr)
    return pairs.withColumnRenamed("cosine", "corr")


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each day in the archive."""
    return top_movers(
        daily_returns(current_closes(load(spark, data_dir, "candle_archive")))
    )


def correlated_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated archived symbols, using hashing to avoid an all-pairs comparison."""
    closes = current_closes(load(spark, data_dir, "candle_archive"))
    return find_correlated_pairs(daily_returns(closes))
