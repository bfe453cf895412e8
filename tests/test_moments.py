"""Compare arithmetic on moments (yyyyMMddHHmmssSSS timestamps) with Python's datetime."""

import random
from datetime import datetime, timedelta

import pytest

from tests.helpers import create_df, collect_sorted_rows
from tests.odd_market import INVALID_MOMENTS, EDGE_MOMENTS
from tickbars.functions import moments
from tickbars.operators.ticks import as_ticks, ticks_with_valid_moment
from tickbars.session import configured

EPOCH = datetime(1970, 1, 1)
MILLISECOND = timedelta(milliseconds=1)


def parsed(text: str) -> datetime:
    return datetime.strptime(text, "%Y%m%d%H%M%S%f")


def datetime_to_moment(time: datetime) -> int:
    return int(f"{time.year:04d}{time:%m%d%H%M%S%f}"[:17])


@pytest.fixture(scope="module")
def times() -> list[datetime]:
    rng = random.Random(1)
    random_times = [
        datetime.min + rng.randrange(315_537_897_600_000) * MILLISECOND
        for _ in range(300)
    ]
    return sorted(
        [*map(parsed, EDGE_MOMENTS), *random_times, parsed("99991231235959999")]
    )


@pytest.fixture(scope="module")
def rows(spark, times):
    return create_df(
        spark, [(datetime_to_moment(time),) for time in times], "moment bigint"
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_drops_ticks_with_invalid_moments(spark, ansi):
    raw_rows = [("A", text) for text in EDGE_MOMENTS + INVALID_MOMENTS]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        ticks_df = ticks_with_valid_moment(
            create_df(spark, raw_rows, "symbol string, moment string")
        )
        assert collect_sorted_rows(ticks_df.select("moment")) == sorted(
            (int(text),) for text in EDGE_MOMENTS
        )


def test_conversions_match_python_datetime(rows, times):
    converted_df = rows.select(
        moments.epoch_ms().alias("ms"),
        moments.date_of(),
        moments.timestamp_of().alias("ts"),
    )
    round_trip_df = converted_df.select(
        "*", moments.timestamp_us("ts"), moments.moment_from_epoch_ms("ms")
    )
    expected = [
        (
            ms := (time - EPOCH) // MILLISECOND,
            time.date(),
            time,
            ms * 1000,
            datetime_to_moment(time),
        )
        for time in times
    ]
    columns = round_trip_df.toArrow().columns
    assert sorted(zip(*(column.to_pylist() for column in columns))) == expected


@pytest.mark.parametrize(
    "width_ms", [1, 7, 500, 30_000, 300_000, 420_000, 86_400_000, 10**12]
)
def test_bars_are_aligned_to_midnight(rows, times, width_ms):
    def floor_to_bar_start(time: datetime) -> datetime:
        midnight = datetime.combine(time.date(), datetime.min.time())
        return time - (time - midnight) % (width_ms * MILLISECOND)

    widths_df = rows.selectExpr("*", f"{width_ms}L AS width")
    starts_df = widths_df.select(
        moments.bar_start(width_ms), moments.bar_start("width")
    )
    assert collect_sorted_rows(starts_df) == [
        (datetime_to_moment(floor_to_bar_start(time)),) * 2 for time in times
    ]


def test_bar_width_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        moments.bar_start(0)


def test_as_ticks_converts_timestamped_table_and_drops_invalid_rows(spark):
    dst_gap_time = datetime(2019, 3, 31, 2, 30, 0, 999_999)
    events_df = create_df(
        spark,
        [
            (7, dst_gap_time, 1, "2.5"),
            (7, datetime(1969, 12, 31, 23, 59, 59, 999_900), 2, "-1"),
            (7, EPOCH, 3, "NaN"),
            (7, EPOCH, 4, "dear"),
            (7, None, 5, "1"),
            (None, EPOCH, 6, "1"),
        ],
        "kind int, at timestamp_ntz, id int, value string",
    )
    assert collect_sorted_rows(as_ticks(events_df, "kind", "at", "id", "value")) == [
        ("7", 19691231235959999, 2, -1.0),
        ("7", 20190331023000999, 1, 2.5),
    ]
