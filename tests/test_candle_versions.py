"""Tests for point-in-time candle versions, using synthetic deals with repeated corrections."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from tests.helpers import (
    assert_same_table,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
    run_sql,
)
from tickbars.operators.ticks import valid_ticks
from tickbars.plans.candles.versions import (
    candle_version_history,
    candles_as_of,
    write_candle_versions,
)
from tickbars.sources.tables import SCHEMAS
from tickbars.specs import load_spec

BAR_MOMENT = 20191202100000000


def timestamp_at(seconds: int) -> datetime:
    return datetime(2019, 12, 2, 10) + timedelta(seconds=seconds)


def make_tick(deal_id: int, price: float, received_s: int) -> tuple:
    return (
        "A",
        "F",
        str(BAR_MOMENT + deal_id % 50),
        deal_id,
        float(price),
        1,
        1,
        "B",
        timestamp_at(received_s),
    )


def make_correction(
    correction_id: int, deal_id: int, price: float | None, issued_s: int
) -> tuple:
    return (
        correction_id,
        deal_id,
        "cancel" if price is None else "amend",
        price,
        None,
        timestamp_at(issued_s),
        None,
    )


def test_cancelled_candle_is_absent_until_restored(spark, tmp_path):
    ticks = create_df(
        spark,
        [make_tick(1, 5, 10), make_tick(1, 5, 15), make_tick(2, 9, 50)],
        SCHEMAS["ticks"],
    )
    corrections = [
        make_correction(2, 1, None, 20),
        make_correction(3, 1, 6.0, 30),
        make_correction(1, 1, 99.0, 40),
    ]
    corrections = create_df(spark, corrections, SCHEMAS["tick_corrections"])
    versions = write_candle_versions(
        valid_ticks(ticks), corrections, str(tmp_path / "versions")
    )
    assert [row[2:] for row in collect_sorted_rows(versions)] == [
        (timestamp_at(10), timestamp_at(20), 5.0, 5.0, 5.0, 5.0),
        (timestamp_at(30), timestamp_at(50), 6.0, 6.0, 6.0, 6.0),
        (timestamp_at(50), None, 6.0, 9.0, 6.0, 9.0),
    ]
    assert collect_sorted_rows(candles_as_of(versions, timestamp_at(20))) == []
    assert collect_sorted_rows(candles_as_of(versions, timestamp_at(50))) == [
        ("A", BAR_MOMENT, 6.0, 9.0, 6.0, 9.0)
    ]


def test_scans_each_input_once_and_materializes_ticks_once(
    spark, odd_dir, written_frames
):
    candle_version_history(spark, odd_dir)
    n_scans = [get_executed_plan(df).count("FileScan") for df in written_frames]
    # Lineage: ticks and corrections -> lifetimes -> states from the two sweeps -> versions.
    assert n_scans == [2, 2, 1]


def test_handles_duplicates_and_nulls_in_ticks_and_corrections(spark, tmp_path):
    # Synthetic rows: some are duplicates, others have a null deal ID, correction type or timestamp.
    ticks = [
        make_tick(1, 5, 10),
        make_tick(1, 5, 10),
        make_tick(2, 6, 20),
        (*make_tick(3, 9, 0)[:-1], None),
    ]
    corrections = [
        *[make_correction(1, 1, 7.0, 30)] * 2,
        make_correction(2, None, None, 30),
        (3, 1, None, 99.0, None, timestamp_at(40), None),
        (4, 2, "amend", 8.0, None, None, None),
    ]
    ticks = valid_ticks(create_df(spark, ticks, SCHEMAS["ticks"]))
    corrections = create_df(spark, corrections, SCHEMAS["tick_corrections"])
    versions = write_candle_versions(ticks, corrections, str(tmp_path / "versions"))
    assert [row[2:] for row in collect_sorted_rows(versions)] == [
        (timestamp_at(10), timestamp_at(20), 5.0, 5.0, 5.0, 5.0),
        (timestamp_at(20), timestamp_at(30), 5.0, 8.0, 5.0, 8.0),
        (timestamp_at(30), None, 7.0, 8.0, 7.0, 8.0),
    ]
    assert write_candle_versions(
        ticks.limit(0), corrections, str(tmp_path / "none")
    ).isEmpty()


def test_bar_spanning_many_segments_matches_sql_spec(spark, tmp_path):
    randrange = random.Random(11).randrange
    tables = {
        "ticks": [
            make_tick(randrange(80), randrange(40), randrange(300)) for _ in range(120)
        ],
        "tick_corrections": [
            make_correction(
                n,
                randrange(80),
                float(randrange(60)) if n % 3 else None,
                n + randrange(50),
            )
            for n in range(500)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            create_df(spark, rows, SCHEMAS[name]).toArrow(),
            tmp_path / f"{name}.parquet",
        )
    expected = run_sql(str(tmp_path), load_spec("candle_version_history"))
    assert expected.num_rows > 40
    assert_same_table(candle_version_history(spark, str(tmp_path)), expected)
