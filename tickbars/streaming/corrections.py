"""Match the stream of correction notices to the stream of deals."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.operators.series import RunningAggregate, as_of_join
from tickbars.operators.ticks import valid_ticks
from tickbars.sources.scratch import materialize
from tickbars.sources.store import (
    Transaction,
    materialize_with_dates,
    create_scratch_store,
)
from tickbars.sources.tables import load
from tickbars.streaming.clock import START_OF_TIME_US, advance_clocks
from tickbars.streaming.replay import DEAL_COLUMNS, run_replay, replay_feed
from tickbars.streaming.runner import IncrementalJob

ARRIVALS = "deal_arrivals"
PENDING_NOTICES = "pending_notices"
MATCHES = "matched_notices"

_NOTICE_COLUMNS = ("correction_id", "deal_id", "kind", "issue_date")
_HOUR_US = moments.HOUR_MS * 1000
_DAY_US = moments.DAY_MS * 1000
_SEGMENT_US = 100_000
_EPOCH = date(1970, 1, 1)


@dataclass
class CorrectionMatches(IncrementalJob):
    """Matches each notice to ticks of the same deal received in a window around its issue time.

    Reads :func:`union_ticks_and_notices`, with ticks in arrival order. A notice stays pending until
    the feed clock passes the end of its window, then is written once, matched or not. Notices may
    lead or lag the feed. Ticks are buffered in a Parquet table rather than in stream-stream join
    state, since only about 1% are ever looked up.

    Tick partitions expire once no notice can match them, allowing for notices up to ``days_late``
    days out of order. A notice that arrives later than that is written with a null ``n_matches``.
    """

    hours_before: int = 24
    hours_after: int = 1
    days_late: int = 7

    waits_for_clock = True

    def fold(self, batch: DataFrame, txn: Transaction) -> None:
        arrivals = valid_ticks(batch).select(
            *("deal_id", "moment", "price", "symbol"),
            moments.timestamp_us("received_at").alias("at_us"),
            F.col("received_at").cast("date").alias("received_date"),
        )
        txn.append(ARRIVALS, arrivals, by="received_date", rebalance=False)

        issued_us = moments.timestamp_us("issued_at")
        notices = batch.filter("correction_id IS NOT NULL").select(
            *("correction_id", "deal_id", "kind"),
            (issued_us - self.hours_before * _HOUR_US).alias("from_us"),
            (issued_us + self.hours_after * _HOUR_US).alias("to_us"),
            F.col("issued_at").cast("date").alias("issue_date"),
        )
        notices = txn.plus_stored(PENDING_NOTICES, notices).distinct()
        notices, issue_dates = materialize_with_dates(notices, "issue_date")

        max_gap = timedelta(hours=max(self.hours_before, self.hours_after), days=1)
        scan_dates = [
            d
            for d in txn.dates(ARRIVALS)
            if any(abs(d - i) < max_gap for i in issue_dates)
        ]
        feed_clock_us, notice_clock_us = advance_clocks(
            txn, batch, "received_at", "issued_at"
        )
        is_due = F.col("to_us") < feed_clock_us
        is_within_retention = F.col("from_us") >= txn.marks.get(
            "kept_from_us", START_OF_TIME_US
        )
        due_notices = notices.filter(is_due).withColumn(
            "is_in_reach", is_within_retention
        )
        matched = _match_notices(due_notices, txn.read(ARRIVALS, scan_dates))
        if txn.has(MATCHES):
            matched = matched.join(
                txn.read(MATCHES, issue_dates), "correction_id", "left_anti"
            )
        txn.append(MATCHES, matched, by="issue_date")
        txn.replace(PENDING_NOTICES, notices.filter(~is_due))
        self._retire_arrivals(txn, min(feed_clock_us, notice_clock_us))

    def result(self) -> DataFrame:
        return self.store.read(MATCHES).drop("issue_date")

    def _retire_arrivals(self, txn: Transaction, clock_us: int) -> None:
        retention_hours = self.hours_before + self.hours_after + 24 * self.days_late
        cutoff_day = (clock_us - retention_hours * _HOUR_US) // _DAY_US
        if (date.min - _EPOCH).days <= cutoff_day <= (date.max - _EPOCH).days:
            txn.retire(ARRIVALS, before=_EPOCH + timedelta(days=cutoff_day))
            txn.marks["kept_from_us"] = cutoff_day * _DAY_US


def union_ticks_and_notices(feed: DataFrame, corrections: DataFrame) -> DataFrame:
    """Union ticks and notices into one stream, filling missing columns with nulls."""
    return feed.unionByName(corrections.drop("reason"), allowMissingColumns=True)


def stream_correction_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both streams and return each correction notice with its matching deal, if any."""
    feed = replay_feed(load(spark, data_dir, "ticks").select(*DEAL_COLUMNS), ends=True)
    notices = replay_feed(
        load(spark, data_dir, "tick_corrections"), ends=False, time="issued_at"
    )
    job = CorrectionMatches(create_scratch_store(spark))
    return run_replay(
        job, union_ticks_and_notices(feed.stream, notices.stream), feed, notices
    )


def _match_notices(notices: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the arrival count and latest tick within each notice's window.

    An as-of join on both window bounds stays linear, whereas a regular join would pair every
    notice for a deal with every duplicate of that deal.
    """
    arrival_stats = (
        arrivals.join(notices, "deal_id", "left_semi")
        .groupBy("deal_id", "at_us")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("max(struct(at_us, moment, price, symbol)) AS tick"),
        )
    )
    bounds_expr = """inline(array(struct(from_us - 1 AS at_us, -1 AS sign),
                           struct(to_us AS at_us, 1 AS sign)))"""
    joined = as_of_join(
        probes=notices.selectExpr(*_NOTICE_COLUMNS, "is_in_reach", bounds_expr),
        facts=materialize(arrival_stats),
        keys=["deal_id"],
        time="at_us",
        segment_length=_SEGMENT_US,
        n_so_far=RunningAggregate(F.sum, F.col("n")),
        latest=RunningAggregate(F.max, F.col("tick")),
    )
    return (
        joined.groupBy(*_NOTICE_COLUMNS, "is_in_reach")
        .agg(
            F.expr(
                "IF(is_in_reach, coalesce(sum(sign * n_so_far), 0), NULL) AS n_matches"
            ),
            F.expr("max(latest) AS tick"),
        )
        .withColumn("tick", F.expr("IF(n_matches > 0, tick, NULL)"))
        .select(
            *_NOTICE_COLUMNS, "n_matches", "tick.symbol", "tick.moment", "tick.price"
        )
    )
