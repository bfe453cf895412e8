"""Covariance estimates for risk analysis, from a gap-filled bar grid or directly from ticks."""

from pyspark.sql import DataFrame, SparkSession

from tickbars.operators.bars import FIVE_MINUTES_MS, close_bars
from tickbars.operators.covariance import grid_covariances
from tickbars.operators.overlap import overlap_covariances
from tickbars.operators.ticks import positive_price_ticks
from tickbars.sources.tables import load


def covariance_matrix_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full covariance matrix of five-minute returns on one grid, for portfolio risk."""
    ticks = positive_price_ticks(load(spark, data_dir, "ticks"))
    return grid_covariances(close_bars(ticks, [FIVE_MINUTES_MS]))


def overlap_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily intra-sector correlations from asynchronous ticks, avoiding bar sampling bias."""
    ticks = positive_price_ticks(load(spark, data_dir, "ticks"))
    return overlap_covariances(ticks, load(spark, data_dir, "instruments"))
