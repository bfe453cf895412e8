"""Replay stored tables through a streaming job, for backfills and testing on historical data."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.operators.deliveries import file_batch_number, part_number, quantile_cuts
from tickbars.session import SHUFFLE_PARTITIONS_KEY, configured, get_shuffle_partitions
from tickbars.sources.exports import write_lines
from tickbars.sources.files import FileSystemClient
from tickbars.sources.scratch import create_scratch_folder
from tickbars.sources.store import Store, create_scratch_store
from tickbars.sources.tables import load
from tickbars.streaming.clock import with_end_of_feed
from tickbars.streaming.runner import (
    BATCH_BYTES_PER_TASK,
    BATCH_ROWS_PER_TASK,
    StreamJob,
)

MIN_DELIVERIES = 3

# The only feed columns that most jobs need.
DEAL_COLUMNS = ("symbol", "moment", "deal_id", "price", "received_at")

# Small row groups keep read parallelism high even when a delivery has few files.
_WRITER_OPTIONS = {"parquet.block.size": 2 << 20}

_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 100_000


class Replay:
    """A file stream source with the schema of ``sample``, fed one delivery at a time.

    Deliveries are staged as ``delivery=<number>`` directories under ``waiting``, then moved to the
    landing directory that ``stream`` reads.
    """

    def __init__(self, sample: DataFrame, file_format: str, **options: int):
        spark = sample.sparkSession
        base_dir = create_scratch_folder(spark)
        self._files = FileSystemClient(spark, base_dir)
        self.waiting = f"{base_dir}/waiting"
        self._landing = f"{base_dir}/landing"
        self._files.make_folder(self._landing)
        reader = spark.readStream.schema(sample.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.load(self._landing, file_format, **options)

    def deliver(self) -> bool:
        """Move the next delivery to the landing directory. Return False if none is pending."""
        pending = self.pending()
        if pending:
            self._files.move(
                f"{self.waiting}/{pending[0]}", f"{self._landing}/{pending[0]}"
            )
        return bool(pending)

    def pending(self) -> list[str]:
        return [
            name
            for name in self._files.names(self.waiting)
            if name.startswith("delivery=")
        ]


def replay_rows(df: DataFrame, delivery_number: Column) -> Replay:
    """Stage rows for replay in ``delivery_number`` order, with one file per delivery and task."""
    replay = Replay(df, "parquet")
    numbered = df.withColumn("delivery", F.lpad(delivery_number, 6, "0"))
    numbered.write.options(**_WRITER_OPTIONS).partitionBy("delivery").parquet(
        replay.waiting
    )
    if not replay.pending():
        # Stage one delivery even for empty input so the job still creates its tables.
        df.write.parquet(f"{replay.waiting}/delivery=0")
    return replay


def replay_feed(
    feed: DataFrame,
    ends: bool,
    n_deliveries: int | None = None,
    time: str = "received_at",
) -> Replay:
    """Stage a stored feed in arrival order, with an end-of-feed heartbeat if ``ends`` is set."""
    arrival_us = moments.timestamp_us(time)
    delivery_number = part_number(
        arrival_us,
        quantile_cuts(feed, arrival_us, n_deliveries or _estimate_delivery_count(feed)),
    )
    return replay_rows(with_end_of_feed(feed) if ends else feed, delivery_number)


def replay_lines(lines: DataFrame) -> Replay:
    """Stage ``file_name, line_text`` rows as text, keeping each file's lines in one delivery."""
    batch_bytes = BATCH_BYTES_PER_TASK * get_shuffle_partitions(lines.sparkSession)
    replay = Replay(
        lines.selectExpr("line_text AS value"), "text", maxBytesPerTrigger=batch_bytes
    )
    for delivery_number in range(MIN_DELIVERIES):
        delivery_lines = lines.filter(
            file_batch_number(MIN_DELIVERIES) == delivery_number
        )
        write_lines(
            delivery_lines, "line_text", f"{replay.waiting}/delivery={delivery_number}"
        )
    return replay


def run_replay(job: StreamJob, stream: DataFrame, *sources: Replay) -> DataFrame:
    """Run the job after each delivery to simulate scheduled runs, and return its result."""
    while any([source.deliver() for source in sources]):
        job.catch_up(stream)
    return job.result()


def limit_shuffle_partitions(feed: DataFrame) -> AbstractContextManager:
    """Return a context manager that caps shuffle partitions based on the feed's row count.

    Streaming state has one partition per shuffle task. Spark never coalesces them, and each writes
    files in every batch. A live stream needs headroom for growth, but a replay's size is known.
    """
    target_partitions = max(_MIN_PARTITIONS, feed.count() // _ROWS_PER_PARTITION)
    n_partitions = min(target_partitions, get_shuffle_partitions(feed.sparkSession))
    return configured(feed.sparkSession, {SHUFFLE_PARTITIONS_KEY: str(n_partitions)})


def replay_ticks(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[[Store], StreamJob],
    columns: Sequence[str] = DEAL_COLUMNS,
) -> DataFrame:
    """Replay the stored feed through a new job in arrival order and return the job's result."""
    job = job_factory(create_scratch_store(spark))
    ticks = load(spark, data_dir, "ticks").select(*columns)
    feed = replay_feed(ticks, ends=job.waits_for_clock)
    with limit_shuffle_partitions(ticks):
        return run_replay(job, feed.stream, feed)


def _estimate_delivery_count(df: DataFrame) -> int:
    """Return the number of deliveries needed to bound the batch size.

    Splitting a delivery into batches by file would break arrival order.
    """
    batch_rows = BATCH_ROWS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    return max(MIN_DELIVERIES, -(-df.count() // batch_rows))
