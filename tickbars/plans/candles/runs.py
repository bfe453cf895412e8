"""Execute multiple candle runs in one scan, each with its own symbols, dates, hours and width."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.functions.columns import any_of
from tickbars.operators.bars import (
    FIVE_MINUTES_MS,
    OHLC,
    build_candles,
    resample_candles,
)
from tickbars.plans.candles.jobs import STANDARD_SCOPE
from tickbars.plans.runs import (
    RunConfig,
    RunsOutcome,
    validate_and_group_runs,
    read_ticks_for_runs,
)
from tickbars.sources.candle_files import write_candles
from tickbars.sources.files import FileSystemClient
from tickbars.sources.scratch import create_scratch_folder
from tickbars.sources.tables import load

DEFAULTS = {**asdict(STANDARD_SCOPE), "securities": ".*", "width_ms": FIVE_MINUTES_MS}

_SCHEMA = (
    "run_name string, symbol string, moment bigint,"
    " open double, high double, low double, close double"
)


def run_candle_settings(
    feed: DataFrame, settings: DataFrame, output_path: str
) -> RunsOutcome:
    """Write each run's candle files to ``<output_path>/run_name=<run>/symbol=<symbol>``."""
    spark = feed.sparkSession
    run_groups, rejected_runs = validate_and_group_runs(
        settings, DEFAULTS, output_path, _validation_error
    )
    all_candles = spark.createDataFrame([], _SCHEMA).limit(0)
    for runs in run_groups:
        bars = _candles_per_run(read_ticks_for_runs(runs, feed), runs)
        group_candles = write_candles(
            bars, output_path, by=("run_name", "symbol"), mode="append"
        )
        for run in runs:
            FileSystemClient(spark, output_path).make_folder(run.folder)
        all_candles = all_candles.unionByName(group_candles)
    return RunsOutcome(all_candles, rejected_runs)


def candle_runs_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run in ``candle_settings`` to its own folder and return the candles."""
    feed = load(spark, data_dir, "ticks")
    settings = load(spark, data_dir, "candle_settings")
    return run_candle_settings(feed, settings, create_scratch_folder(spark)).rows


def _validation_error(options: Mapping[str, Any]) -> str | None:
    return "the width is not positive" if options["width_ms"] <= 0 else None


def _candles_per_run(ticks: DataFrame, runs: Sequence[RunConfig]) -> DataFrame:
    """Build base bars once, aligned with every run's width and hours, then resample per run."""
    run_filters = [
        run.scope.dates() & run.scope.hours() & run.scope.whole_symbols()
        for run in runs
    ]
    run_tags = [
        F.when(
            in_scope,
            F.struct(
                F.lit(run.name).alias("run_name"),
                F.lit(run.options["width_ms"]).cast("bigint").alias("width_ms"),
            ),
        )
        for run, in_scope in zip(runs, run_filters, strict=True)
    ]
    base_width_ms = math.gcd(
        moments.MINUTE_MS, *(run.options["width_ms"] for run in runs)
    )
    base_bars = build_candles(ticks.filter(any_of(run_filters)), [base_width_ms])
    tagged_bars = base_bars.withColumn("run", F.explode(F.array(*run_tags))).filter(
        "run IS NOT NULL"
    )
    bars = resample_candles(
        tagged_bars.select("symbol", "moment", *OHLC, "run.*"),
        by=("run_name", "symbol"),
    )
    return bars.drop("width_ms")
