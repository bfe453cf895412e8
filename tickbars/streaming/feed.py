"""Validate and deduplicate the live feed into a tick table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.functions.columns import any_of, covering_ranges
from tickbars.operators.ticks import validate_feed, valid_ticks
from tickbars.sources.scratch import materialize_with_aggregate
from tickbars.sources.store import Transaction
from tickbars.streaming.replay import replay_ticks
from tickbars.streaming.runner import IncrementalJob

TICKS = "ticks"
QUARANTINE = "quarantine"

_DEDUP_KEYS = ["deal_id", "symbol", "moment", "price"]

# Integer division by this truncates a moment to ``yyyyMMddHHmm``.
_MINUTE = 100_000


class TickDeduplicator(IncrementalJob):
    """Appends each distinct tick once, regardless of how late its duplicates arrive.

    The output table is the only state. Duplicates share an event time and the files are sorted by
    it, so each batch is checked only against stored ticks in the surrounding minutes.
    """

    def fold(self, batch: DataFrame, txn: Transaction) -> None:
        invalid = validate_feed(batch).filter("problem IS NOT NULL").drop("moment")
        txn.append(QUARANTINE, invalid.withColumnRenamed("problem", "reason"))

        ticks = valid_ticks(batch).select(*_DEDUP_KEYS).distinct()
        if txn.has(TICKS):
            ticks, minutes = materialize_with_aggregate(
                ticks, F.expr(f"collect_set(moment div {_MINUTE})")
            )
            # Semi-join first so a small batch can be broadcast without shuffling the stored table.
            existing = _read_ticks_near_minutes(txn, minutes).join(
                ticks, _DEDUP_KEYS, "left_semi"
            )
            ticks = ticks.join(existing, _DEDUP_KEYS, "left_anti")
        new_ticks = ticks.withColumns(
            {"ts": moments.timestamp_of(), "trade_date": moments.date_of()}
        )
        txn.append(TICKS, new_ticks, by="trade_date", order=["moment"])

    def result(self) -> DataFrame:
        return self.store.read(TICKS).select(
            "deal_id", "symbol", "ts", "price", "trade_date"
        )


def stream_tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the append-only table of valid, deduplicated ticks."""
    return replay_ticks(spark, data_dir, TickDeduplicator, columns=["*"])


def _read_ticks_near_minutes(txn: Transaction, minutes: list[int]) -> DataFrame:
    dates = {date(m // 10**8, m // 10**6 % 100, m // 10**4 % 100) for m in minutes}
    range_filters = (
        F.expr(f"moment >= {first * _MINUTE} AND moment < {(last + 1) * _MINUTE}")
        for first, last in covering_ranges(minutes)
    )
    return txn.read(TICKS, dates).filter(any_of(range_filters))
