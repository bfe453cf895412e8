"""Batch job that reads a folder of deal files and writes candle files per symbol."""

from pyspark.sql import DataFrame, SparkSession

from tickbars.functions.moments import TIME_OF_DAY_SQL
from tickbars.operators.bars import FIVE_MINUTES_MS, build_candles, pooled_candles
from tickbars.operators.ticks import MAIN_SESSION, Scope
from tickbars.sources.candle_files import write_candles
from tickbars.sources.deal_files import read_ticks
from tickbars.sources.exports import export_deal_files
from tickbars.sources.files import require_absent
from tickbars.sources.scratch import create_scratch_folder

STANDARD_SCOPE = Scope(
    date_from=19000101, date_to=20200101, time_from=1000, time_to=1800
)


def run_candle_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    width_ms: int = FIVE_MINUTES_MS,
    scope: Scope = MAIN_SESSION,
    pool_days: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Build and write candles from the deal files, and return the written rows.

    ``scope`` filters the ticks, so a bar at the edge of its time range can be partial. Its pattern
    must match the full symbol. ``pool_days`` aggregates each time-of-day bucket across all days.
    ``strict`` fails on a malformed line instead of skipping it. ``output_path`` must not exist.
    """
    require_absent(spark, output_path)
    ticks = read_ticks(spark, input_path, strict)
    ticks = ticks.filter(scope.dates() & scope.hours() & scope.whole_symbols())
    if pool_days:
        return write_candles(
            pooled_candles(ticks, width_ms), output_path, order=TIME_OF_DAY_SQL
        )
    return write_candles(build_candles(ticks, [width_ms]), output_path)


def candle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five-minute candle files per symbol from the landed deal files, 10:00 to 18:00."""
    output_path = f"{create_scratch_folder(spark)}/candles"
    return run_candle_job(
        spark, export_deal_files(spark, data_dir), output_path, scope=STANDARD_SCOPE
    )


def candle_job_pooled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write candle files that aggregate each five-minute time-of-day bucket across all days."""
    input_path = export_deal_files(spark, data_dir)
    output_path = f"{create_scratch_folder(spark)}/candles"
    return run_candle_job(
        spark, input_path, output_path, scope=STANDARD_SCOPE, pool_days=True
    )
