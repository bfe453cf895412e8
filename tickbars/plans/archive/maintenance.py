"""Compact the archive, diff reruns against the versions they replaced, and roll up candles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.functions.numbers import is_finite
from tickbars.operators.archive import (
    partition_by_symbol,
    latest_valid_candles,
    has_valid_moment,
    latest_candle_versions,
)
from tickbars.operators.bars import FIVE_MINUTES_MS, OHLC, roll_up
from tickbars.operators.series import (
    SeriesSpec,
    sample_segment_bounds,
    with_previous,
    with_segments,
)
from tickbars.sources.scratch import materialize
from tickbars.sources.store import Store, create_scratch_store
from tickbars.sources.tables import load

CANDLES = "candles"
QUARANTINE = "quarantine"
ROLLUP_WIDTHS_MS = (15 * moments.MINUTE_MS, moments.HOUR_MS, moments.DAY_MS)


def compact_archive(
    store: Store, archive: DataFrame, width_ms: int = FIVE_MINUTES_MS
) -> None:
    """Write each candle's latest version, partitioned by date, and quarantine invalid ones."""
    reject_reason = (
        F.when(~has_valid_moment(), "bad_moment")
        .when(F.col("moment") != moments.bar_start(width_ms), "off_grid")
        .when(~is_finite(*OHLC), "bad_price")
        .when(
            F.expr("least(open, close) < low OR greatest(open, close) > high"),
            "outside_range",
        )
    )
    archive, _ = partition_by_symbol(archive)
    latest = latest_candle_versions(
        archive, run_id=F.max("run_id"), n_versions=F.count_distinct("run_id")
    )
    validated = materialize(latest.withColumn("reason", reject_reason))
    valid = validated.filter("reason IS NULL").drop("reason")
    with store.commit() as txn:
        txn.replace(
            CANDLES, valid.withColumn("trade_date", moments.date_of()), by="trade_date"
        )
        txn.replace(QUARANTINE, validated.filter("reason IS NOT NULL"))


def compare_reruns(archive: DataFrame) -> DataFrame:
    """Summarize, per run and symbol, how candles differ from the versions they replaced.

    Exact duplicates count once. If the data is skewed by symbol, even the versions of a single
    candle are distributed across tasks.
    """
    archive, symbol_series = partition_by_symbol(archive)
    versions = archive.distinct().withColumn(
        "new", F.struct(*(f"{name}_price" for name in OHLC))
    )
    version_series = SeriesSpec(["symbol", "moment"], ["run_id"], segment=None)
    if symbol_series.segment is not None:
        versions = with_segments(
            versions, sample_segment_bounds(archive, version_series.order)
        )
        version_series = SeriesSpec(version_series.keys, version_series.order)
    close_difference = F.when(
        is_finite("new.close_price", "old.close_price"),
        F.expr("abs(new.close_price - old.close_price)"),
    )
    return (
        with_previous(versions, version_series, old="new")
        .filter("old IS NOT NULL")
        .groupBy("run_id", "symbol")
        .agg(
            F.expr("count(*) AS n_compared"),
            F.expr("count_if(new != old) AS n_changed"),
            F.expr("min(moment) FILTER (WHERE new != old) AS first_changed_moment"),
            F.max(close_difference).alias("max_close_diff"),
        )
    )


def roll_up_candles(
    candles: DataFrame, widths_ms: Sequence[int] = ROLLUP_WIDTHS_MS
) -> DataFrame:
    """Roll up completed candles into wider bars, assigning each by its start time."""
    return roll_up(
        candles.selectExpr("symbol", "moment", *OHLC, "1L AS n_candles"), widths_ms
    )


def candle_archive_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archive and compact it to one valid, current row per symbol and bar."""
    store = create_scratch_store(spark)
    compact_archive(store, load(spark, data_dir, "candle_archive"))
    return store.read(CANDLES).drop("trade_date")


def candle_rerun_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rerun of the candle job with the output it replaced."""
    return compare_reruns(load(spark, data_dir, "candle_archive"))


def candles_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the archived 5-minute candles into 15-minute, hourly and daily candles."""
    return roll_up_candles(
        latest_valid_candles(load(spark, data_dir, "candle_archive"))
    )
