"""Point-in-time candle versions, so that backtests avoid look-ahead bias."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.operators.bars import FIVE_MINUTES_MS, OHLC
from tickbars.operators.corrections import apply_tick_corrections, latest_corrections
from tickbars.operators.lifetimes import ALWAYS, FOREVER, candles_over_time
from tickbars.operators.series import SeriesSpec, apply_bounded_window, with_previous
from tickbars.operators.ticks import TICK_ORDER, valid_ticks
from tickbars.sources.scratch import materialize, create_scratch_folder
from tickbars.sources.tables import load


def write_candle_versions(
    ticks: DataFrame, corrections: DataFrame, path: str, width_ms: int = FIVE_MINUTES_MS
) -> DataFrame:
    """Write and return a table with one row per candle and period of unchanged prices.

    Ticks take effect when received, and corrections when issued. Each version is valid from
    ``known_from`` (inclusive) to ``known_to`` (exclusive, null for the current version). A candle
    has no row for a period in which all of its deals are cancelled.
    """

    def with_end_time(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("until", F.lead("time").over(window))

    states = materialize(
        candles_over_time(_tick_lifetimes(ticks, corrections, width_ms))
    )
    series = SeriesSpec(["symbol", "bar"], ["time"])
    changes = with_previous(states, series, before="prices").filter(
        "NOT prices <=> before"
    )
    periods = apply_bounded_window(
        changes.drop("before"), series, with_end_time, before=0, after=1
    )
    versions = periods.filter("prices IS NOT NULL").select(
        "symbol",
        F.col("bar").alias("moment"),
        moments.timestamp_from_us("time").alias("known_from"),
        moments.timestamp_from_us("until").alias("known_to"),
        *(f"prices.{name}" for name in OHLC),
    )
    versions.write.parquet(path)
    return ticks.sparkSession.read.schema(versions.schema).parquet(path)


def candles_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the candle versions that were current at ``as_of``, given in exchange time."""
    as_of_sql = f"TIMESTAMP_NTZ '{as_of}'"
    current = versions.filter(
        f"known_from <= {as_of_sql} AND (known_to IS NULL OR known_to > {as_of_sql})"
    )
    return current.select("symbol", "moment", *OHLC)


def candle_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each five-minute candle with its validity period."""
    ticks = valid_ticks(load(spark, data_dir, "ticks"))
    corrections = load(spark, data_dir, "tick_corrections")
    return write_candle_versions(
        ticks, corrections, f"{create_scratch_folder(spark)}/versions"
    )


def _tick_lifetimes(
    ticks: DataFrame, corrections: DataFrame, width_ms: int
) -> DataFrame:
    """Return one row per tick and validity period of its original or corrected price."""
    first_arrival = F.min(moments.timestamp_us("received_at")).alias("arrived")
    deduplicated = ticks.groupBy("symbol", *TICK_ORDER).agg(first_arrival)
    lifetimes = apply_tick_corrections(
        deduplicated.join(_correction_periods(corrections), "deal_id", "left")
    ).select(
        "symbol",
        moments.bar_start(width_ms).alias("bar"),
        F.greatest("arrived", "since").alias("since"),
        F.coalesce("until", F.lit(FOREVER)).alias("until"),
        F.struct(*TICK_ORDER).alias("tick"),
    )
    return lifetimes.filter("since < until")


def _correction_periods(corrections: DataFrame) -> DataFrame:
    """Return ``deal_id, since, until`` and the active ``notice``, null in a deal's first period."""
    # Each correction also emits its deal's initial period, before any correction applies.
    start_times = F.explode(F.array(F.lit(ALWAYS), moments.timestamp_us("issued_at")))
    periods = latest_corrections(corrections.withColumn("since", start_times), "since")
    periods = periods.withColumn(
        "notice", F.expr(f"IF(since = {ALWAYS}, NULL, notice)")
    )
    window = Window.partitionBy("deal_id").orderBy("since")
    period_cols = {
        "notice": F.max("notice").over(window),
        "until": F.lead("since").over(window),
    }
    return periods.withColumns(period_cols)
