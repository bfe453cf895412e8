"""Monitor feed health with daily data quality metrics and distinct deal counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.functions.numbers import is_finite
from tickbars.operators.ticks import (
    validate_feed,
    delay_us,
    ticks_with_valid_moment,
    valid_ticks,
)
from tickbars.sources.scratch import create_scratch_folder
from tickbars.sources.tables import load

LATE_AFTER_US = 60_000_000

# 2^14 registers take at most 8 KB and estimate with a standard error of 0.8%.
SKETCH_LOG2_REGISTERS = 14


def compute_daily_quality(
    feed: DataFrame, instruments: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Count invalid, duplicate, late and implausible rows per arrival date.

    All issue counts except ``n_invalid`` cover valid rows only, and a row may fail several checks.
    """
    steps = "try_divide(price, price_step)"
    quality_checks = {
        "n_late": delay_us() > LATE_AFTER_US,
        "n_unlisted": F.isnull("underlying"),
        "n_expired": moments.day_of() > F.col("last_day"),
        "n_off_step": is_finite("price_step", steps)
        & F.expr(f"price_step > 0 AND abs({steps} - rint({steps})) > 0.001"),
    }
    is_valid = F.isnull("problem")
    received_date = F.col("received_at").cast("date").alias("received_date")
    minute = F.when(is_valid, moments.bar_start(moments.MINUTE_MS)).alias("moment")
    instrument_lookup = instruments.withColumn(
        "last_day", moments.day_number("expiry_date")
    )
    minute_counts = (
        validate_feed(feed)
        .join(instrument_lookup, "symbol", "left")
        .groupBy(received_date, minute)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(problem) AS n_invalid"),
            *(
                F.count_if(F.when(is_valid, condition)).alias(name)
                for name, condition in quality_checks.items()
            ),
        )
    )
    session_hours = sessions.groupBy(moments.day_number("trade_date").alias("day")).agg(
        F.expr("collect_set(struct(time_from, time_to)) AS hours")
    )
    in_session = "exists(hours, s -> s.time_from <= hhmm AND hhmm < s.time_to)"
    daily_counts = (
        minute_counts.withColumns({"day": moments.day_of(), "hhmm": moments.hhmm_of()})
        .join(session_hours, "day", "left")
        .withColumn("n_off_session", F.expr(f"IF({in_session}, 0, n_rows - n_invalid)"))
        .groupBy("received_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "n_invalid", *quality_checks, "n_off_session")
            )
        )
    )
    # Every valid row is a duplicate, except one per deal on the day that the deal first arrived.
    first_arrivals = (
        valid_ticks(feed)
        .select("deal_id", received_date)
        .groupBy("deal_id")
        .agg(F.expr("min(received_date) AS received_date"))
        .groupBy("received_date")
        .agg(F.expr("count(*) AS n_first"))
    )
    duplicate_count = "n_rows - n_invalid - coalesce(n_first, 0) AS n_repeats"
    return daily_counts.join(first_arrivals, "received_date", "left").selectExpr(
        "received_date",
        "n_rows",
        "n_invalid",
        duplicate_count,
        *quality_checks,
        "n_off_session",
    )


def build_deal_sketches(ticks: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of deal IDs per symbol and day."""
    return (
        ticks.filter("deal_id IS NOT NULL")
        .groupBy("symbol", moments.date_of().alias("trade_date"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.hll_sketch_agg("deal_id", SKETCH_LOG2_REGISTERS).alias("deals"),
        )
    )


def estimate_distinct_deals(sketches: DataFrame) -> DataFrame:
    """Estimate distinct deals per symbol and day, with subtotals and a grand total (null keys)."""
    return sketches.cube("symbol", "trade_date").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("hll_sketch_estimate(hll_union_agg(deals)) AS n_deals"),
    )


def tick_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each day's feed against the instrument list and the trading calendar."""
    tables = ("ticks", "instruments", "trading_sessions")
    return compute_daily_quality(*(load(spark, data_dir, table) for table in tables))


def distinct_deals_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct deals per symbol, per day and in total from small stored daily sketches."""
    path = f"{create_scratch_folder(spark)}/deal_sketches"
    build_deal_sketches(
        ticks_with_valid_moment(load(spark, data_dir, "ticks"))
    ).write.parquet(path)
    return estimate_distinct_deals(spark.read.parquet(path))
