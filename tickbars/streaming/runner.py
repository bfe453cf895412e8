"""Start, stop and resume streaming jobs with exactly-once semantics."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickbars.session import configured
from tickbars.sources.store import Transaction, Store

# Trigger that processes all available data and then stops.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

# Approximate micro-batch size limits per shuffle task.
BATCH_BYTES_PER_TASK = 256 << 20
BATCH_ROWS_PER_TASK = 4_000_000


@dataclass
class StreamJob(ABC):
    """One or more streaming queries that store their tables and checkpoints in one directory."""

    store: Store

    # True if the job buffers rows until the feed clock passes a deadline.
    waits_for_clock: ClassVar[bool] = False

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's configured stream writers, keyed by query name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def settings(self) -> dict[str, str]:
        """Return Spark config overrides that apply only to this job's queries."""
        return {}

    def start(self, stream: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start or resume the queries with a trigger such as ``processingTime="10 seconds"``."""
        queries = []
        for name, writer in self.writers(stream).items():
            writer = writer.option(
                "checkpointLocation", f"{self.store.path}/_checkpoints/{name}"
            )
            with configured(stream.sparkSession, self.settings()):
                queries.append(
                    (writer.trigger(**trigger) if trigger else writer).start()
                )
        return queries

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.run(stream, **AVAILABLE_NOW_TRIGGER)

    def run(self, stream: DataFrame, **trigger: Any) -> None:
        """Start or resume the queries and block until they terminate."""
        queries = self.start(stream, **trigger)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def append_to(self, table: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream to one of the job's Parquet tables."""
        return df.writeStream.format("parquet").option(
            "path", f"{self.store.path}/{table}"
        )

    def appended(self, table: str) -> DataFrame:
        """Read the rows committed by an :meth:`append_to` writer."""
        return self.store.spark.read.parquet(f"{self.store.path}/{table}")


class IncrementalJob(StreamJob):
    """A job that applies each micro-batch to its tables and commits them with the batch ID.

    Spark retries any batch it has not checkpointed as complete. Retries are idempotent: a batch
    already in the store is skipped, and writes from an uncommitted attempt are never visible.
    """

    @abstractmethod
    def fold(self, batch: DataFrame, txn: Transaction) -> None:
        """Apply one micro-batch to the job's tables."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"fold": stream.writeStream.foreachBatch(self._fold_once)}

    def _fold_once(self, batch: DataFrame, batch_id: int) -> None:
        with self.store.commit() as txn:
            if batch_id > txn.marks.get("batch", -1):
                self.fold(batch, txn)
                txn.marks["batch"] = batch_id
            else:
                # Upstream aggregations commit their state only if the batch is consumed.
                batch.write.format("noop").mode("append").save()
