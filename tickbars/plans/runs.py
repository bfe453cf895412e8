"""Apply defaults to stored run settings and reject invalid runs without failing the others."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Any

from pyspark.sql import DataFrame

from tickbars.functions.columns import any_of
from tickbars.functions.patterns import get_pattern_error
from tickbars.operators.ticks import Scope, valid_ticks
from tickbars.sources.candle_files import safe_folder_name
from tickbars.sources.files import FileSystemClient

# Maximum number of runs batched into one pass over the data, to keep each query plan small.
RUNS_PER_PASS = 32

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunConfig:
    """A validated row of a settings table, with defaults applied."""

    name: str
    folder: str
    options: Mapping[str, Any]

    @property
    def scope(self) -> Scope:
        return Scope(
            **{field.name: self.options[field.name] for field in fields(Scope)}
        )


@dataclass(frozen=True)
class RunsOutcome:
    """The rows written by completed runs, and the reason for each rejected run."""

    rows: DataFrame
    refused: Mapping[str, str]


def validate_and_group_runs(
    settings: DataFrame,
    defaults: Mapping[str, Any],
    output_path: str,
    get_options_error: Callable[[Mapping[str, Any]], str | None],
) -> tuple[list[list[RunConfig]], dict[str, str]]:
    """Return the valid runs, batched into passes, and the rejection reasons by run name.

    A run is rejected if its symbol pattern is invalid, if ``get_options_error`` returns an error
    for its options, or if its folder ``<output_path>/run_name=<name>`` already exists.
    """
    existing_folders = set(
        FileSystemClient(settings.sparkSession, output_path).names(output_path)
    )
    accepted, rejected = [], {}
    for row in settings.withColumn(
        "folder", safe_folder_name("run_name")
    ).toLocalIterator():
        options = {
            key: value if row[key] is None else row[key]
            for key, value in defaults.items()
        }
        reason = _get_pattern_error(options["securities"]) or get_options_error(options)
        if reason is None and f"run_name={row.folder}" in existing_folders:
            reason = "its output folder exists already"
        if reason is None:
            accepted.append(
                RunConfig(row.run_name, f"{output_path}/run_name={row.folder}", options)
            )
        else:
            _log.warning("Refused run %r: %s", row.run_name, reason)
            rejected[row.run_name] = reason
    starts = range(0, len(accepted), RUNS_PER_PASS)
    return [accepted[start : start + RUNS_PER_PASS] for start in starts], rejected


def read_ticks_for_runs(runs: Sequence[RunConfig], feed: DataFrame) -> DataFrame:
    """Return valid ticks, reading only the dates covered by at least one run."""
    return valid_ticks(feed.filter(any_of(run.scope.feed_dates() for run in runs)))


def _get_pattern_error(pattern: str | None) -> str | None:
    error = None if pattern is None else get_pattern_error(pattern)
    return error and f"invalid symbol pattern ({error})"
