"""Segmented series operators match an unsegmented window and split up skewed series."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_table, create_df, collect_sorted_rows
from tickbars.operators.ordering import with_running_min, with_position
from tickbars.operators.series import (
    RunningAggregate,
    SeriesSpec,
    as_of_join,
    sample_segment_bounds,
    series_totals,
    apply_bounded_window,
    with_running_aggregates,
    with_segments,
)
from tickbars.session import configured


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    rng = random.Random(5)
    return [
        (key, time, rng.choice([None, *range(-5, 6)]))
        for key, size in (("busy", 400), ("thin", 12), ("single", 1), (None, 5))
        for time in rng.sample(range(-500, 500), size)
    ]


@pytest.fixture(scope="module")
def rows(spark, points):
    return create_df(spark, points, "key string, time bigint, value bigint")


@pytest.fixture(scope="module")
def whole(spark):
    return Window.partitionBy("key").orderBy("time")


@pytest.mark.parametrize("segment_length", [1, 9, 100])
@pytest.mark.parametrize(("before", "after"), [(1, 0), (3, 2)])
def test_bounded_window_spans_segment_boundaries(
    rows, whole, segment_length, before, after
):
    def with_window_times(df, window):
        frame = window.rowsBetween(-before, after)
        return df.withColumn("around", F.collect_list("time").over(frame))

    spec = SeriesSpec(["key"], ["time"], F.expr(f"time div {segment_length}"))
    actual = apply_bounded_window(rows, spec, with_window_times, before, after)
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        with_window_times(rows, whole)
    )


@pytest.mark.parametrize("include_own", [True, False])
def test_running_aggregates_carry_across_segments(rows, whole, include_own):
    agg_fns = {"total": F.sum, "peak": F.max}
    running_aggs = {
        name: RunningAggregate(fn, F.col("value")) for name, fn in agg_fns.items()
    }
    segmented = with_segments(rows, sample_segment_bounds(rows, ["time"]))
    actual = with_running_aggregates(
        segmented, SeriesSpec(["key"], ["time"]), include_own, **running_aggs
    )
    running_window = whole.rowsBetween(
        Window.unboundedPreceding, 0 if include_own else -1
    )
    expected = rows.withColumns(
        {name: fn("value").over(running_window) for name, fn in agg_fns.items()}
    )
    assert_same_table(actual.drop("segment"), expected)


def test_series_totals_match_group_by(rows):
    segmented = with_segments(rows, sample_segment_bounds(rows, ["time"]))
    actual = series_totals(
        segmented,
        SeriesSpec(["key"], ["time"]),
        sum=RunningAggregate(F.sum, F.col("value")),
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        rows.groupBy("key").sum("value")
    )


def test_segments_are_balanced_with_skewed_timestamps(spark):
    ticks = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 777, id * id) AS moment", "id"
    )
    sorted_rows = collect_sorted_rows(
        with_segments(ticks, sample_segment_bounds(ticks, ["moment", "id"]))
    )
    segments = [segment for _, _, segment in sorted_rows]
    assert segments == sorted(segments)
    assert max(map(segments.count, set(segments))) < 30_000 / 8


@pytest.mark.parametrize(("min_rows", "n_segments"), [(100, 4), (1000, 1)])
def test_min_rows_limits_segment_count(rows, min_rows, n_segments):
    segmented = with_segments(rows, sample_segment_bounds(rows, ["time"], min_rows))
    assert {row.segment for row in segmented.collect()} == set(range(n_segments))


def test_as_of_join_aggregates_rows_at_or_before_probe_time(spark, rows, points):
    probe_rows = [
        (key, time)
        for key in ("busy", "thin", "absent")
        for time in range(-510, 520, 7)
    ]
    probes = create_df(spark, probe_rows, "key string, time bigint")
    actual = as_of_join(
        probes, rows, ["key"], "time", 50, total=RunningAggregate(F.sum, F.col("value"))
    )
    assert collect_sorted_rows(actual.fillna(0)) == sorted(
        (key, time, sum(v or 0 for k, t, v in points if k == key and t <= time))
        for key, time in probe_rows
    )


def test_global_position_and_running_min_span_partitions(spark):
    values = random.Random(2).sample(range(1000), 1000)
    df = create_df(
        spark, list(enumerate(map(float, values))), "id bigint, value double"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = with_running_min(
            with_position(df, [F.desc("id")]), "value", "least", 30
        )
    assert collect_sorted_rows(actual) == [
        (i, v, 1000 - i, min(values[i:])) for i, v in enumerate(values)
    ]
