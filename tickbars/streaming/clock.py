"""Track the feed clock: the maximum ``received_at`` seen so far.

A feed in arrival order never delivers rows older than the clock. Every row advances the clock,
whether or not it is a tick, so a row with only an arrival time acts as a *heartbeat* that flushes
due output while the market is idle.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.sources.store import Transaction

# Sentinel later than any deadline, since moments have four-digit years.
END_OF_TIME = "TIMESTAMP_NTZ '+20000-01-01 00:00:00'"

# Sentinel earlier than any timestamp, in microseconds.
START_OF_TIME_US = -(1 << 62)

# Watermarks start at the Unix epoch and drop older rows, so shift times forward by 2,000 years.
_EPOCH_OFFSET_MS = 730_485 * moments.DAY_MS


def with_end_of_feed(feed: DataFrame) -> DataFrame:
    """Append an end-of-feed heartbeat that flushes all buffered output."""
    heartbeat = feed.sparkSession.sql(f"SELECT {END_OF_TIME} AS received_at")
    return feed.unionByName(heartbeat, allowMissingColumns=True)


def observe_clocks(batch: DataFrame, *time_cols: str) -> tuple[DataFrame, Observation]:
    """Return the batch and an observation that records its maximum timestamps on the next write."""
    observation = Observation()
    return batch.observe(observation, *map(_max_timestamp_us, time_cols)), observation


def advance_clocks(
    txn: Transaction, batch: DataFrame | Observation, *time_cols: str
) -> list[int]:
    """Advance the stored clocks to each column's batch maximum and return them in microseconds.

    Pass the observation from :func:`observe_clocks` to avoid rescanning the batch.
    """
    is_observed = isinstance(batch, Observation)
    batch_max = (
        batch.get
        if is_observed
        else batch.agg(*map(_max_timestamp_us, time_cols)).first()
    )
    clocks = {
        f"{time}_us": max(
            batch_max[time], txn.marks.get(f"{time}_us", START_OF_TIME_US)
        )
        for time in time_cols
    }
    txn.marks.update(clocks)
    return list(clocks.values())


def arrival_time(timestamp: str = "received_at") -> Column:
    """Convert an arrival time to the shifted timestamp used for watermarks.

    Exchange local time is interpreted as UTC, so the session time zone has no effect.
    """
    return F.timestamp_micros(moments.timestamp_us(timestamp) + _EPOCH_OFFSET_MS * 1000)


def moment_time(moment: str = "moment", plus_ms: int = 0) -> Column:
    """Convert a moment to a shifted timestamp comparable with :func:`arrival_time`."""
    return F.timestamp_millis(moments.epoch_ms(moment) + (_EPOCH_OFFSET_MS + plus_ms))


def _max_timestamp_us(time: str) -> Column:
    return F.coalesce(
        moments.timestamp_us(f"max({time})"), F.lit(START_OF_TIME_US)
    ).alias(time)
