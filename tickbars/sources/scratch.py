"""Scratch storage in the shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickbars.session import configured
from tickbars.sources.files import FileSystemClient

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_PREFIX = "tickbars-"

# Maximum row count to broadcast; tens of megabytes for narrow rows.
BROADCAST_ROWS = 1_000_000

# Allowing more concurrent writers than a task needs avoids the sort before a partitioned write.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder that is deleted when the Spark application exits."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    return FileSystemClient(spark, checkpoint_dir).make_temporary_folder(
        checkpoint_dir, _PREFIX
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to scratch storage and read it back.

    Use this when a small result of a large scan feeds several branches of a plan, or to
    truncate lineage in an iterative job.
    """
    return _read_materialized(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large DataFrame and delete its files when the context exits."""
    checkpoint_dir = _get_checkpoint_dir(rows.sparkSession)
    with FileSystemClient(rows.sparkSession, checkpoint_dir).working_folder(
        checkpoint_dir, _PREFIX
    ) as folder:
        yield _read_materialized(rows, folder)


def materialize_with_aggregate(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and compute one small aggregate in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, aggregate.alias("value")))
    return materialized_df, observation.get["value"]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    return materialize_with_aggregate(rows, F.count("*"))


def materialize_split(
    rows: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame, int]:
    """Materialize a DataFrame and return the matching rows, non-matching rows and total count.

    The data is partitioned by ``condition`` in a single pass, so reading one partition prunes
    the other.
    """
    spark = rows.sparkSession
    observation = Observation()
    flagged_df = rows.observe(observation, F.count("*").alias("n_rows"))
    flagged_df = flagged_df.withColumn("is_met", condition.eqNullSafe(True))
    path = f"{create_scratch_folder(spark)}/rows"
    with configured(spark, _CONCURRENT_WRITERS_CONF):
        flagged_df.write.partitionBy("is_met").parquet(path)
    materialized_df = spark.read.schema(flagged_df.schema).parquet(path)
    matched_df, unmatched_df = (
        materialized_df.filter(predicate).drop("is_met")
        for predicate in ("is_met", "NOT is_met")
    )
    return matched_df, unmatched_df, observation.get["n_rows"]


def materialize_for_join(
    rows: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow DataFrame for a join, adding a broadcast hint if it is small enough."""
    materialized_df, count = materialize_with_count(rows)
    return F.broadcast(materialized_df) if count <= broadcast_rows else materialized_df


def _read_materialized(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix=_PREFIX))
    return sc.getCheckpointDir()
