"""Detect bursts of rapid trading in the live feed using session windows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickbars.functions import moments
from tickbars.operators.ticks import validate_feed, delay_us
from tickbars.streaming.clock import arrival_time, moment_time
from tickbars.streaming.replay import replay_ticks
from tickbars.streaming.runner import StreamJob

BURSTS = "bursts"

_MERGE_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


@dataclass
class TradeBursts(StreamJob):
    """Groups ticks at most ``gap_ms`` apart into session windows and appends each once it closes.

    Requires input in arrival order. Only ticks received within ``max_delay_ms`` of their event
    time are counted. Such a tick lags any earlier one by at most twice that delay, so the
    watermark never drops it.
    """

    gap_ms: int = 2_000
    min_ticks: int = 5
    max_delay_ms: int = moments.MINUTE_MS

    waits_for_clock = True

    def settings(self) -> dict[str, str]:
        # Merge sessions within each partition first to reduce the shuffle size for hot symbols.
        return {_MERGE_BEFORE_SHUFFLE: "true"}

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        is_on_time = F.abs(delay_us()) <= self.max_delay_ms * 1000
        flagged = validate_feed(stream).withColumn(
            "counts", F.when(F.isnull("problem"), is_on_time)
        )
        # Null out excluded rows instead of dropping them so they still advance the watermark.
        # Salt them by arrival second to spread them across partitions.
        salt = (
            F.when(F.col("counts"), 0)
            .otherwise(F.unix_seconds(arrival_time()))
            .alias("lane")
        )
        events = flagged.select(
            F.when(F.col("counts"), moment_time())
            .otherwise(arrival_time())
            .alias("time"),
            salt,
            *(
                F.expr(f"IF(counts, {name}, NULL) {name}")
                for name in ("symbol", "moment", "price")
            ),
        )
        bursts = (
            events.withWatermark("time", f"{2 * self.max_delay_ms + 1} milliseconds")
            .groupBy(
                "symbol",
                "lane",
                F.session_window("time", f"{self.gap_ms} milliseconds"),
            )
            .agg(
                F.min("moment").alias("first_moment"),
                F.max("moment").alias("last_moment"),
                F.count("moment").alias("n_ticks"),
                F.max("price").alias("high"),
                F.min("price").alias("low"),
            )
            .filter(F.col("n_ticks") >= max(1, self.min_ticks))
            .drop("lane", "session_window")
        )
        return {BURSTS: self.append_to(BURSTS, bursts)}

    def result(self) -> DataFrame:
        return self.appended(BURSTS)


def stream_trade_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return bursts of five or more ticks at most two seconds apart."""
    return replay_ticks(spark, data_dir, TradeBursts)
