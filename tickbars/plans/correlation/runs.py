"""Execute multiple correlation runs, each with its own options, from a single scan of the ticks."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.columns import any_of
from tickbars.operators.bars import close_bars, seconds_to_ms, width_in_seconds
from tickbars.operators.pair_sums import correlate_pairs
from tickbars.operators.pairs import symmetric_shifts
from tickbars.operators.ticks import MAIN_SESSION
from tickbars.plans.correlation.jobs import SHIFTS, WIDTHS_S
from tickbars.plans.runs import (
    RunConfig,
    RunsOutcome,
    validate_and_group_runs,
    read_ticks_for_runs,
)
from tickbars.sources.candle_files import safe_folder_name
from tickbars.sources.files import FileSystemClient
from tickbars.sources.scratch import materialize, create_scratch_folder
from tickbars.sources.tables import load

DEFAULTS = {**asdict(MAIN_SESSION), "widths": WIDTHS_S, "shifts": SHIFTS}

_SCHEMA = "run_name string, sec1 string, sec2 string, width int, shift int, n_returns bigint, corr double"


def run_correlation_settings(
    feed: DataFrame, settings: DataFrame, output_path: str
) -> RunsOutcome:
    """Write each run's signed correlations as Parquet to ``<output_path>/run_name=<run>``."""
    spark = feed.sparkSession
    run_groups, rejected = validate_and_group_runs(
        settings, DEFAULTS, output_path, _validation_error
    )
    results = spark.createDataFrame([], _SCHEMA).limit(0)
    for runs in run_groups:
        correlations = materialize(
            _correlations_per_run(read_ticks_for_runs(runs, feed), runs)
        )
        output = correlations.withColumn("run_name", safe_folder_name("run_name"))
        output.write.mode("append").partitionBy("run_name").parquet(output_path)
        for run in runs:
            FileSystemClient(spark, output_path).make_folder(run.folder)
        results = results.unionByName(correlations)
    return RunsOutcome(results, rejected)


def correlation_runs_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlations with signed shift and sample size for each ``correlation_settings`` run."""
    feed = load(spark, data_dir, "ticks")
    settings = load(spark, data_dir, "correlation_settings")
    return run_correlation_settings(feed, settings, create_scratch_folder(spark)).rows


def _validation_error(options: Mapping[str, Any]) -> str | None:
    for name in ("widths", "shifts"):
        if not options[name]:
            return f"it lists no {name}"
        if None in options[name]:
            return f"one of its {name} is null"
    return "one of its widths is not positive" if min(options["widths"]) <= 0 else None


def _correlations_per_run(ticks: DataFrame, runs: Sequence[RunConfig]) -> DataFrame:
    widths_ms = {run.name: seconds_to_ms(run.options["widths"]) for run in runs}
    scope_filters = {
        run.name: run.scope.dates() & run.scope.symbol_starts() for run in runs
    }
    run_tags = [
        F.when(
            F.col("width_ms").isin(widths_ms[run.name]) & scope_filters[run.name],
            F.struct(
                F.lit(run.name).alias("run_name"), run.scope.hours().alias("in_hours")
            ),
        )
        for run in runs
    ]
    tick_filters = (
        run.scope.near_hours(widths_ms[run.name], run.options["shifts"])
        & scope_filters[run.name]
        for run in runs
    )
    bars = close_bars(
        ticks.filter(any_of(tick_filters)), sorted(set().union(*widths_ms.values()))
    )
    tagged_bars = bars.withColumn("run", F.explode(F.array(*run_tags))).filter(
        "run IS NOT NULL"
    )
    shifts = {run.name: symmetric_shifts(run.options["shifts"]) for run in runs}
    return (
        correlate_pairs(
            tagged_bars.select("*", "run.*"), shifts, F.col("in_hours"), by=["run_name"]
        )
        .dropna(subset="corr")
        .select(
            "run_name", "sec1", "sec2", width_in_seconds(), "shift", "n_returns", "corr"
        )
    )
