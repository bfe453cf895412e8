"""Tests for parsing deal files and ingesting them into a table. All input lines are synthetic."""

import gzip

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.helpers import create_df, plan_of, collect_sorted_rows
from tickbars.plans.feed.ingest import QUARANTINE, TICKS, run_audit, run_ingest
from tickbars.session import configured
from tickbars.sources.deal_files import (
    FIELDS,
    parse_lines,
    read_numbered_lines,
    read_ticks,
)
from tickbars.sources.exports import export_text

HEADER = "#SYMBOL,SYSTEM,MOMENT,ID_DEAL,PRICE_DEAL,VOLUME,OPEN_POS,DIRECTION"
VALID_LINE = "AAH1,F,20110111100000000,1,10.5,2,30,B"
INVALID_LINE = "AAH1,F,20110111100000000,2,dear,2,30,B"

EXPECTED_VERDICTS = {
    VALID_LINE: "ok",
    "#AA,,20110111100000000,-1,+1.25E+03": "ok",
    "": "blank",
    VALID_LINE.replace(",", ";"): "short",
    HEADER: "header",
    "AAH1,F,2011011110000000,1,1": "moment_length",
    'AAH1,F,"20110111100000000",1,1': "moment_length",
    ",F,20110229100000000,x,x": "bad_moment",
    ",F,20110111100000000,x,x": "no_symbol",
    "AAH1,F,20110111100000000,9223372036854775808,x": "bad_id",
    "AAH1,F,20110111100000000, 1,1": "bad_id",
    "AAH1,F,20110111100000000,1,1e999": "bad_price",
    "AAH1,F,20110111100000000,1,1d": "bad_price",
    INVALID_LINE: "bad_price",
}


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def test_first_matching_validation_rule_sets_verdict(spark):
    lines_df = create_df(
        spark, [(line,) for line in EXPECTED_VERDICTS], "line_text string"
    )
    assert (
        dict(collect_sorted_rows(parse_lines(lines_df).select("line_text", "verdict")))
        == EXPECTED_VERDICTS
    )


def test_optional_fields_never_fail_validation(spark, landing):
    (landing / "a.csv").write_text(
        f"{VALID_LINE},extra\r\nB,,20110111100000000,2,3,many\r\n"
    )
    (landing / "b.csv.gz").write_bytes(gzip.compress(b"C,F,20110111100000000,3,4,,,\n"))
    assert collect_sorted_rows(read_ticks(spark, str(landing)).select(*FIELDS)) == [
        ("AAH1", "F", 20110111100000000, 1, 10.5, 2, 30, "B"),
        ("B", None, 20110111100000000, 2, 3.0, None, None, None),
        ("C", "F", 20110111100000000, 3, 4.0, None, None, None),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, landing):
    line_counts = {"a b+c%.csv": 500, "small.csv": 3}
    for name, line_count in line_counts.items():
        (landing / name).write_text(
            "".join(f"line {n}\n" for n in range(1, line_count + 1))
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        numbered_lines = collect_sorted_rows(read_numbered_lines(spark, str(landing)))
    assert numbered_lines == [
        (f, n, f"line {n}") for f in line_counts for n in range(1, line_counts[f] + 1)
    ]


def test_strict_ingest_fails_on_files_that_fail_audit(spark, landing, store):
    (landing / "a.csv").write_text(f"{HEADER}\n{VALID_LINE}\nAAH1,F,2011,1,1\n")
    assert run_ingest(spark, str(landing), store.path, strict=True).count() == 1

    (landing / "b.csv").write_text(f"{VALID_LINE}\n{INVALID_LINE}\n")
    audit_df = (
        run_audit(spark, str(landing)).select("file_name", "file_passes").distinct()
    )
    assert collect_sorted_rows(audit_df) == [("a.csv", True), ("b.csv", False)]
    with pytest.raises((PySparkException, Py4JJavaError), match="bad_price"):
        run_ingest(spark, str(landing), store.path, strict=True)
    assert store.read(TICKS).count() == 1


def test_ingest_is_exactly_once_after_interrupted_commit(
    spark, landing, store, stop_next_commit
):
    (landing / "a.csv").write_text(f"{HEADER}\n{VALID_LINE}\n{VALID_LINE}\n")
    run_ingest(spark, str(landing), store.path)
    (landing / "b.csv").write_text(f"{INVALID_LINE}\n{VALID_LINE}\n")
    stop_next_commit()
    with pytest.raises(InterruptedError):
        run_ingest(spark, str(landing), store.path)

    ticks_df = run_ingest(spark, str(landing), store.path)
    source_locations = collect_sorted_rows(ticks_df.select("file_name", "line_no"))
    assert source_locations == [("a.csv", 2), ("a.csv", 3), ("b.csv", 2)]
    assert collect_sorted_rows(store.read(QUARANTINE)) == [
        ("a.csv", 1, HEADER, "header"),
        ("b.csv", 1, INVALID_LINE, "bad_price"),
    ]


def test_ingest_skips_loaded_files_and_parses_lines_once(
    spark, landing, store, written_frames
):
    (landing / "a.csv.gz").write_bytes(gzip.compress(VALID_LINE.encode()))
    run_ingest(spark, str(landing), store.path)
    (landing / "a.csv.gz").write_bytes(
        b"deliberately corrupted, so that opening it would fail"
    )
    (landing / "b [1]+{%}.csv").write_text(VALID_LINE)
    written_frames.clear()
    for _ in range(2):
        assert run_ingest(spark, str(landing), store.path).count() == 2
    assert sum("split(" in plan_of(df) for df in written_frames) == 1


@pytest.mark.parametrize(
    "lines", [["\ufeffA", "A"], ["A", "\ufeffA"], [None, "\ufeff\ufeff"]]
)
def test_text_export_round_trips_bom_on_any_line(spark, lines):
    lines_df = create_df(spark, [(line,) for line in lines], "line string").coalesce(1)
    assert collect_sorted_rows(
        spark.read.text(export_text(lines_df, "line"))
    ) == collect_sorted_rows(lines_df.dropna())
