"""Ordered computations on series that are too large for a single task.

A window partitioned by symbol sends a symbol's entire history through one task. These operators
return the same results, but split each series into *segments* (a range of ticks, a month of
candles) that are processed in parallel. Only a few rows per segment go to a shared partition.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickbars.functions import moments
from tickbars.session import get_shuffle_partitions

SEGMENTS_PER_TASK = 8
MAX_SEGMENTS = 200_000


@dataclass(frozen=True)
class SeriesSpec:
    """Defines series as rows partitioned by ``keys`` and sorted by ``order``.

    ``segment`` must be non-decreasing in that order. It controls how the work is distributed and
    does not affect the result. It defaults to the column added by :func:`with_segments`. None
    disables segmentation, which is cheaper when all series are known to be short.
    """

    keys: Sequence[str]
    order: Sequence[str]
    segment: Column | str | None = "segment"

    @property
    def whole(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def segmented(self, rows: DataFrame) -> DataFrame:
        segment = F.col(self.segment) if isinstance(self.segment, str) else self.segment
        return rows.withColumn("_segment", segment)


class RunningAggregate(NamedTuple):
    """The running ``F.sum``, ``F.min`` or ``F.max`` of a value."""

    aggregate: Callable[[str], Column]
    value: Column


def bar_series(*keys: str) -> SeriesSpec:
    """Return a spec for bar series segmented by month, which bounds the bars per segment."""
    return SeriesSpec(keys, ("moment",), moments.month_of())


def sample_segment_bounds(
    rows: DataFrame, order: Sequence[str], min_rows: int = 1
) -> list[Row]:
    """Return ascending ``order`` values that split the rows into segments of similar size.

    Bounds are sampled uniformly from the distinct values in one narrow scan, so neither a hot
    symbol nor a hot timestamp skews a segment. There are several segments per shuffle partition,
    unless that would leave them with fewer than ``min_rows`` rows.
    """
    n_samples = (
        min(SEGMENTS_PER_TASK * get_shuffle_partitions(rows.sparkSession), MAX_SEGMENTS)
        - 1
    )
    min_hash_key = F.struct(*(F.min_by(name, "_lot").alias(name) for name in order))
    samples = sorted(
        rows.withColumn("_lot", F.xxhash64(*order))
        .groupBy(F.pmod("_lot", F.lit(n_samples)))
        .agg(min_hash_key.alias("cut"), F.count("*").alias("n_rows"))
        .select("cut", "n_rows")
        .collect()
    )
    n_segments = min(
        len(samples) + 1, sum(sample.n_rows for sample in samples) // min_rows
    )
    return [samples[len(samples) * i // n_segments].cut for i in range(1, n_segments)]


def with_segments(rows: DataFrame, bounds: Sequence[Row]) -> DataFrame:
    """Add ``segment``, the number of bounds less than or equal to each row's sort key."""
    rows = rows.withColumn("segment", F.lit(0).cast("bigint"))
    if not bounds:
        return rows
    rows = rows.withColumn("_key", F.struct(*bounds[0].asDict()))
    bounds_type = ArrayType(rows.schema["_key"].dataType)
    # Binary search with one projection per level, so it stays within whole-stage codegen.
    for bit in reversed(range(len(bounds).bit_length())):
        level_json = json.dumps(
            [bound.asDict() for bound in bounds[(1 << bit) - 1 :: 2 << bit]]
        )
        bound = F.get(
            F.from_json(F.lit(level_json), bounds_type), F.col("segment").cast("int")
        )
        in_upper_half = F.when(bound <= F.col("_key"), 1).otherwise(0)
        rows = rows.withColumn("segment", 2 * F.col("segment") + in_upper_half)
    return rows.drop("_key")


def apply_bounded_window(
    rows: DataFrame,
    series: SeriesSpec,
    compute: Callable[[DataFrame, WindowSpec], DataFrame],
    before: int,
    after: int = 0,
) -> DataFrame:
    """Apply window functions that read at most ``before`` preceding and ``after`` following rows.

    ``compute(rows, window)`` must add columns and keep all rows; the ordering must have no ties.
    Interior rows are computed within their own segment. Boundary rows are computed in a second,
    small window over only the first and last rows of every segment.
    """
    if series.segment is None:
        return compute(rows, series.whole)
    margin = before + after
    segment_window = Window.partitionBy(*series.keys, "_segment").orderBy(*series.order)

    def is_near_boundary(head: int, tail: int) -> Column:
        in_head = F.col("_place") <= head
        return (
            in_head | F.lead(F.lit(1), tail).over(segment_window).isNull()
            if tail
            else in_head
        )

    flagged = (
        series.segmented(rows)
        .withColumn("_place", F.row_number().over(segment_window))
        .withColumns(
            {
                "_at_seam": is_near_boundary(before, after),
                "_near_seam": is_near_boundary(margin, margin),
            }
        )
    )
    interior = compute(flagged, segment_window).filter("NOT _at_seam")
    boundary = compute(flagged.filter("_near_seam"), series.whole).filter("_at_seam")
    return interior.unionByName(boundary).drop(
        "_segment", "_place", "_at_seam", "_near_seam"
    )


def with_previous(rows: DataFrame, series: SeriesSpec, **sources: str) -> DataFrame:
    """For each ``name=column``, add that column's value from the previous row of the series."""

    def add_lags(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {name: F.lag(col).over(window) for name, col in sources.items()}
        )

    return apply_bounded_window(rows, series, add_lags, before=1)


def with_running_aggregates(
    rows: DataFrame,
    series: SeriesSpec,
    include_own: bool = True,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each series.

    Each segment is pre-aggregated to one row before any shuffle. The aggregate of all preceding
    segments is then prepended to each segment as a seed row for its window. The input is scanned
    twice, so materialize it first if it is expensive to compute.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {name: agg.aggregate(name).over(window) for name, agg in columns.items()}

    values = {name: agg.value for name, agg in columns.items()}
    frame = (Window.unboundedPreceding, 0 if include_own else -1)
    if series.segment is None:
        return rows.withColumns(values).withColumns(
            aggregate_over(series.whole.rowsBetween(*frame))
        )

    segmented = series.segmented(rows).withColumns({**values, "_real": F.lit(True)})
    totals = _segment_totals(rows, series, columns)
    preceding_window = Window.partitionBy(*series.keys).orderBy("_segment")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    seeds = totals.withColumns(
        {**aggregate_over(preceding_window), "_real": F.lit(False)}
    )

    running_window = Window.partitionBy("_segment", *series.keys).orderBy(
        "_real", *series.order
    )
    running_window = running_window.rowsBetween(*frame)
    seeded = segmented.unionByName(seeds, allowMissingColumns=True)
    return (
        seeded.withColumns(aggregate_over(running_window))
        .filter("_real")
        .drop("_segment", "_real")
    )


def series_totals(
    rows: DataFrame, series: SeriesSpec, **columns: RunningAggregate
) -> DataFrame:
    """Return one row per segmented series with the final values of its running aggregates.

    In the same plan as :func:`with_running_aggregates` with the same arguments, this needs no
    extra scan: Spark reuses the shuffle exchange of the segment totals.
    """
    return (
        _segment_totals(rows, series, columns)
        .groupBy(*series.keys)
        .agg(*_aggregates(columns))
    )


def with_row_number(rows: DataFrame, series: SeriesSpec, name: str) -> DataFrame:
    """Add a 1-based row number within each series."""
    return with_running_aggregates(
        rows, series, **{name: RunningAggregate(F.sum, F.lit(1).cast("bigint"))}
    )


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time: str,
    segment_length: int,
    **columns: RunningAggregate,
) -> DataFrame:
    """For each probe row, aggregate the facts with matching keys at or before its ``time``.

    ``time`` is an integer column on both sides. The inputs are unioned and ordered by time rather
    than joined, so the cost is linear in their sizes however many facts a probe matches.
    """
    merged = probes.withColumn("_is_probe", F.lit(True)).unionByName(
        facts.withColumn("_is_probe", F.lit(False)), allowMissingColumns=True
    )
    series = SeriesSpec(
        keys, (time, "_is_probe"), F.expr(f"{time} div {segment_length}")
    )
    enriched = with_running_aggregates(merged, series, **columns).filter("_is_probe")
    return enriched.select(*probes.columns, *columns)


def _segment_totals(
    rows: DataFrame, series: SeriesSpec, columns: dict[str, RunningAggregate]
) -> DataFrame:
    values = {name: agg.value for name, agg in columns.items()}
    segmented = series.segmented(rows).withColumns(values)
    return segmented.groupBy("_segment", *series.keys).agg(*_aggregates(columns))


def _aggregates(columns: dict[str, RunningAggregate]) -> list[Column]:
    return [agg.aggregate(name).alias(name) for name, agg in columns.items()]
