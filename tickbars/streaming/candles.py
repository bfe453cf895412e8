"""Streaming candles, either upserted as late ticks arrive or finalized and appended once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickbars.functions import moments
from tickbars.functions.columns import evaluate_once
from tickbars.operators.bars import (
    FIVE_MINUTES_MS,
    OHLC,
    partial_candles,
    with_open_close,
)
from tickbars.operators.ticks import MAIN_SESSION, Scope, validate_feed
from tickbars.plans.candles.upkeep import CANDLES_TABLE, merge_ticks
from tickbars.session import get_shuffle_partitions
from tickbars.sources.deal_files import parse_lines
from tickbars.sources.store import Transaction, Store, create_scratch_store
from tickbars.sources.tables import load
from tickbars.streaming.clock import END_OF_TIME, arrival_time, moment_time
from tickbars.streaming.replay import run_replay, replay_lines, replay_ticks
from tickbars.streaming.runner import (
    BATCH_BYTES_PER_TASK,
    AVAILABLE_NOW_TRIGGER,
    IncrementalJob,
    StreamJob,
)

QUARANTINE = "quarantine"
LATE_TICKS = "late_ticks"


@dataclass
class FileCandles(IncrementalJob):
    """Upserts candles from a text stream of deal lines and quarantines invalid lines."""

    width_ms: int = FIVE_MINUTES_MS
    scope: Scope = MAIN_SESSION

    def fold(self, batch: DataFrame, txn: Transaction) -> None:
        lines = parse_lines(batch.withColumnRenamed("value", "line_text"))
        rejected = lines.filter("verdict != 'ok'").selectExpr(
            "line_text", "verdict AS reason"
        )
        txn.append(QUARANTINE, rejected)
        in_scope = self.scope.dates() & self.scope.hours() & self.scope.whole_symbols()
        merge_ticks(txn, lines.filter("verdict = 'ok'").filter(in_scope), self.width_ms)

    def result(self) -> DataFrame:
        return _finalize_candles(self.store.read(CANDLES_TABLE))


@dataclass
class FinalCandles(StreamJob):
    """Appends each candle once, ``grace_ms`` after it ends, and never updates it.

    Requires input in arrival order. Late ticks are written to a separate table.
    """

    width_ms: int = moments.MINUTE_MS
    grace_ms: int = moments.MINUTE_MS

    waits_for_clock = True

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        candles = _finalize_candles(
            build_final_bars(stream, self.width_ms, self.grace_ms)
        )
        rows = _with_deadline(stream, self.width_ms, self.grace_ms)
        late_ticks = rows.filter(arrival_time() >= F.col("deadline")).drop("deadline")
        return {
            CANDLES_TABLE: self.append_to(CANDLES_TABLE, candles),
            LATE_TICKS: self.append_to(LATE_TICKS, late_ticks),
        }

    def result(self) -> DataFrame:
        return self.appended(CANDLES_TABLE)

    def published(self) -> DataFrame:
        """Return the published candles as a stream for downstream jobs."""
        reader = self.store.spark.readStream.schema(self.result().schema)
        return reader.parquet(f"{self.store.path}/{CANDLES_TABLE}")


def build_final_bars(feed: DataFrame, width_ms: int, grace_ms: int) -> DataFrame:
    """Aggregate on-time ticks into a stream of partial candles, each emitted after its deadline.

    A tick is on time if it is received before its bar's deadline, ``grace_ms`` after the bar ends.
    Spark uses the minimum of the two watermarks, which here is always the feed clock, so a
    future-dated tick cannot close a bar early.
    """
    deadline = F.col("deadline")
    max_deadline = arrival_time(END_OF_TIME)
    # Give late and invalid rows a far-future deadline so this watermark cannot lag the feed clock.
    effective_deadline = F.when(arrival_time() < deadline, deadline).otherwise(
        max_deadline
    )
    on_time = (
        _with_deadline(feed, width_ms, grace_ms)
        .withColumn("deadline", effective_deadline)
        .withWatermark("deadline", "0 seconds")
        .filter(deadline < max_deadline)
    )
    clock = feed.select(arrival_time().alias("deadline")).withWatermark(
        "deadline", "0 seconds"
    )
    # The clock stream contributes its watermark but no rows, since arrival time is never null.
    combined = on_time.unionByName(
        clock.filter(deadline.isNull()), allowMissingColumns=True
    )
    return partial_candles(combined, width_ms, by=("symbol", "deadline")).drop(
        "deadline"
    )


def watch_deal_files(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    width_ms: int = FIVE_MINUTES_MS,
    scope: Scope = MAIN_SESSION,
    every_s: int | None = None,
) -> DataFrame:
    """Update the store's candle table from new files in a landing directory and return it.

    If ``every_s`` is set, poll for new files at that interval until the job is stopped.
    """
    job = FileCandles(Store(spark, store_path), width_ms, scope)
    batch_bytes = BATCH_BYTES_PER_TASK * get_shuffle_partitions(spark)
    lines = spark.readStream.option("maxBytesPerTrigger", batch_bytes).text(input_path)
    job.run(
        lines,
        **(
            {"processingTime": f"{every_s} seconds"}
            if every_s
            else AVAILABLE_NOW_TRIGGER
        ),
    )
    return job.result()


def stream_file_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all deal files through a landing directory and return the five-minute candles."""
    replay = replay_lines(load(spark, data_dir, "tick_lines"))
    return run_replay(FileCandles(create_scratch_store(spark)), replay.stream, replay)


def stream_candles_with_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed into one-minute candles, excluding ticks past a one-minute grace period."""
    return replay_ticks(spark, data_dir, FinalCandles, columns=["*"])


def _with_deadline(feed: DataFrame, width_ms: int, grace_ms: int) -> DataFrame:
    """Add the bar's ``deadline`` to each feed row, or null if the row is not a valid tick."""
    bar_start = F.when(F.isnull("problem"), moments.bar_start(width_ms))
    rows = validate_feed(feed).select(*feed.columns, evaluate_once(bar=bar_start))
    return rows.withColumn(
        "deadline", moment_time("bar", plus_ms=width_ms + grace_ms)
    ).drop("bar")


def _finalize_candles(partials: DataFrame) -> DataFrame:
    return with_open_close(partials).select("symbol", "moment", *OHLC, "n_ticks")
