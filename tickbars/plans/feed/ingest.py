"""Audit landed deal files and load them into a typed tick table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.sources.deal_files import (
    TOLERATED_VERDICTS,
    list_files,
    parse_lines,
    read_numbered_lines,
)
from tickbars.sources.scratch import materialized
from tickbars.sources.store import Transaction, Store, create_scratch_store
from tickbars.sources.tables import load

TICKS = "ticks"
QUARANTINE = "quarantine"
LOADED_FILES = "loaded_files"


def ingest_lines(store: Store, lines: DataFrame, strict: bool = False) -> None:
    """Ingest ``file_name, line_no, line_text`` rows, skipping files that are already loaded.

    Ticks go to a table partitioned by trade date, and all other lines are quarantined with a
    reason. Both are committed atomically with the list of loaded files, so an interrupted run
    loads nothing and reruns are idempotent. ``strict`` fails the whole load on an invalid line,
    other than a header or a moment of the wrong length.
    """
    with store.commit() as txn:
        if txn.has(LOADED_FILES):
            lines = lines.join(txn.read(LOADED_FILES), "file_name", "left_anti")
        parsed = parse_lines(lines, strict)
        rejected_text = F.expr("IF(verdict = 'ok', NULL, line_text)")
        with materialized(parsed.withColumn("line_text", rejected_text)) as staged:
            _append_parsed(txn, staged)


def audit_lines(lines: DataFrame) -> DataFrame:
    """Count each file's lines by verdict, and flag whether a strict load would accept the file."""
    verdict_counts = (
        parse_lines(lines)
        .groupBy("file_name", "verdict")
        .agg(F.expr("count(*) AS n_lines"), F.expr("min(line_no) AS first_line_no"))
    )
    file_passes = F.bool_and(F.col("verdict").isin(*TOLERATED_VERDICTS)).over(
        Window.partitionBy("file_name")
    )
    return verdict_counts.withColumn("file_passes", file_passes)


def run_ingest(
    spark: SparkSession, input_path: str, store_path: str, strict: bool = False
) -> DataFrame:
    """Load a directory's new files into the store at ``store_path`` and return its tick table.

    Previously loaded files are listed but not opened.
    """
    store = Store(spark, store_path)
    paths = [input_path]
    if store.snapshot().has(LOADED_FILES):
        loaded_files = {row.file_name for row in store.read(LOADED_FILES).collect()}
        paths = [
            path
            for name, path in list_files(spark, input_path)
            if name not in loaded_files
        ]
    if paths:
        ingest_lines(store, read_numbered_lines(spark, paths), strict)
    return store.read(TICKS)


def run_audit(spark: SparkSession, input_path: str) -> DataFrame:
    """Audit a directory of deal files, listing first those that would fail a strict load."""
    audit = audit_lines(read_numbered_lines(spark, input_path))
    return audit.orderBy("file_passes", "file_name", "first_line_no")


def tick_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed deal files into a typed tick table, quarantining invalid lines."""
    store = create_scratch_store(spark)
    ingest_lines(store, load(spark, data_dir, "tick_lines"))
    return store.read(TICKS).drop("trade_date")


def tick_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the line validation results for each landed file."""
    return audit_lines(load(spark, data_dir, "tick_lines"))


def _append_parsed(txn: Transaction, parsed: DataFrame) -> None:
    rejected = parsed.filter("verdict != 'ok'").withColumnRenamed("verdict", "reason")
    ticks = parsed.filter("verdict = 'ok'").select(
        *("file_name", "line_no", "symbol", "trade_system"),
        moments.timestamp_of().alias("ts"),
        *("deal_id", "price", "volume", "open_pos", "direction"),
        moments.date_of().alias("trade_date"),
    )
    txn.append(
        QUARANTINE, rejected.select("file_name", "line_no", "line_text", "reason")
    )
    txn.append(TICKS, ticks, by="trade_date")
    txn.append(LOADED_FILES, parsed.select("file_name").distinct())
