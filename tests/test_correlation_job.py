"""End-to-end tests for the correlation jobs, using synthetic ticks with a known lead-lag."""

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    to_feed_format,
    list_data_files,
    create_df,
    read_data_lines,
    plan_of,
    collect_sorted_rows,
    create_ticks_df,
)
from tickbars.operators.ticks import Scope
from tickbars.plans.correlation.jobs import (
    lagged_correlations,
    run_correlation_job,
    run_ranking_job,
)
from tickbars.plans.correlation.runs import run_correlation_settings
from tickbars.session import configured
from tickbars.sources.reports import SortedFiles
from tickbars.sources.tables import SCHEMAS

# One price per second from 10:00. BBH1 lags AAH1 by one second, CCH1 is constant and DDH1 has gaps.
PRICES = {
    "AAH1": [100, 110, 99, 120, 108, 135],
    "BBH1": [None, 50, 55, 49.5, 60, 54, 67.5],
    "CCH1": [7] * 7,
    "DDH1": [20, None, 22, 21, None, 25],
}

# (sec1, sec2, signed shift, return count, correlation), in report order.
EXPECTED = [
    ("AAH1", "BBH1", 0, 4, -0.952149),
    ("AAH1", "BBH1", 1, 3, 0.965435),
    ("AAH1", "BBH1", -1, 5, 1.0),
    ("AAH1", "DDH1", 0, 3, -0.508569),
    ("AAH1", "DDH1", -1, 2, 1.0),
    ("AAH1", "DDH1", 1, 2, 1.0),
    ("BBH1", "DDH1", 0, 2, 1.0),
    ("BBH1", "DDH1", 1, 3, -0.508569),
    ("BBH1", "DDH1", -1, 2, -1.0),
]


def make_ticks(prices=PRICES) -> list[tuple]:
    return [
        (symbol, 20110111100000000 + 1000 * second, second, float(price))
        for symbol, series in prices.items()
        for second, price in enumerate(series)
        if price is not None
    ]


def compute_correlations(spark, ticks, shifts=(0, 1), scope=Scope()) -> list[tuple]:
    corr_df = lagged_correlations(
        create_ticks_df(spark, ticks), scope, [1], shifts
    ).dropna()
    return collect_sorted_rows(
        corr_df.selectExpr("sec1", "sec2", "shift", "n_returns", "round(corr, 6)")
    )


@pytest.fixture
def paths(tmp_path) -> list[str]:
    lines = ("{},F,{},{},{},1,1,B\n".format(*tick) for tick in make_ticks())
    (tmp_path / "deals.csv").write_text("".join(lines))
    return [str(tmp_path / name) for name in ("deals.csv", "text", "parquet")]


def test_returns_use_matched_bars_and_shifts_are_deduplicated(spark):
    assert compute_correlations(spark, make_ticks(), shifts=(0, 1, -1, 1)) == sorted(
        EXPECTED
    )


def test_earlier_bar_can_be_shifted_into_time_range(spark):
    actual = compute_correlations(
        spark, [*make_ticks(), ("BBH1", 20110111095959000, 0, 40.0)]
    )
    assert [row[:4] for row in actual if row not in EXPECTED] == [
        ("AAH1", "BBH1", 1, 4)
    ]


def test_last_bar_includes_ticks_after_time_range_ends(spark):
    # Seven-minute bars start at 10:02, 10:09 and 10:16; the last one runs until 10:23.
    closes = {
        "A": {1002: 1, 1009: 2, 1016: 8, 1022: 1},
        "B": {1002: 1, 1009: 2, 1016: 1},
    }
    ticks = [
        (symbol, 20110111000000000 + hhmm * 100_000, 1, float(price))
        for symbol, prices in closes.items()
        for hhmm, price in prices.items()
    ]
    corr_df = lagged_correlations(
        create_ticks_df(spark, ticks), Scope(time_to=1017), [420], [0]
    )
    assert collect_sorted_rows(corr_df) == [("A", "B", 420, 0, 2, pytest.approx(1.0))]


def test_zero_close_drops_next_return_for_both_legs(spark):
    actual = compute_correlations(
        spark, make_ticks(PRICES | {"AAH1": [100, 110, 0, 120, 108, 135]}), [0]
    )
    assert actual[0][:4] == ("AAH1", "BBH1", 0, 3)


def test_securities_pattern_matches_symbol_prefix(spark):
    actual = compute_correlations(
        spark, make_ticks(), scope=Scope(securities="A|DD|H1")
    )
    assert actual == sorted(row for row in EXPECTED if "BBH1" not in row)


def test_correlation_is_undefined_for_constant_returns(spark):
    prices = {"AAH1": [0.1, 0.2, 0.4, 0.8, 1.6], "BBH1": PRICES["AAH1"]}
    assert compute_correlations(spark, make_ticks(prices)) == []


def test_report_writes_one_sorted_file_per_format(spark, paths, tmp_path):
    run_correlation_job(spark, *paths, widths_s=[1, 2], shifts=[0, 1])
    (parquet_file,), (_,) = list_data_files(tmp_path / "parquet"), list_data_files(
        tmp_path / "text"
    )
    rows = [tuple(row.values()) for row in pq.read_table(parquet_file).to_pylist()]
    fields = (line.split(" ") for line in read_data_lines(tmp_path / "text"))
    assert [(a, b, int(w), int(s), float(corr)) for a, b, w, s, corr in fields] == rows

    assert rows == sorted(
        rows, key=lambda row: (*row[:2], -row[2], row[3], abs(row[4]))
    )
    assert rows[0][2] == 2
    one_second_rows = [
        (a, b, shift, round(corr, 6)) for a, b, width, shift, corr in rows if width == 1
    ]
    assert one_second_rows == [
        (a, b, abs(shift), corr) for a, b, shift, _, corr in EXPECTED
    ]


def test_keep_undefined_writes_undefined_correlations_as_none(spark, paths, tmp_path):
    options = {
        "widths_s": [1],
        "shifts": [0, 1],
        "keep_undefined": True,
        "single_file": False,
    }
    assert run_correlation_job(spark, *paths, **options).count() == len(EXPECTED) + 9
    undefined_lines = [
        line for line in read_data_lines(tmp_path / "text") if line.endswith(" None")
    ]
    pairs = ("AAH1 CCH1", "BBH1 CCH1", "CCH1 DDH1")
    assert undefined_lines == [
        f"{pair} 1 {shift} None" for pair in pairs for shift in (0, 1, 1)
    ]


@pytest.mark.parametrize("single_file", [True, False])
def test_ranking_lists_strongest_correlation_first(spark, paths, tmp_path, single_file):
    ranking_df = run_ranking_job(spark, *paths, widths_s=[1], single_file=single_file)
    pairs = [("BBH1", "DDH1"), ("AAH1", "BBH1"), ("AAH1", "DDH1")]
    assert collect_sorted_rows(ranking_df.drop("corr")) == [
        (n, *pair, 1000) for n, pair in enumerate(pairs, 1)
    ]
    assert [
        tuple(line.split(" ")[:2]) for line in read_data_lines(tmp_path / "text")
    ] == pairs


@pytest.mark.parametrize("job", [run_correlation_job, run_ranking_job])
def test_writes_nothing_if_any_output_exists(spark, paths, tmp_path, job):
    (tmp_path / "text").mkdir()
    with pytest.raises(FileExistsError):
        job(spark, *paths)
    assert not (tmp_path / "parquet").exists()


def test_output_is_partitioned_by_run_and_never_overwritten(spark, tmp_path):
    settings = [
        ("lags", None, None, None, None, None, [1, 1], [1]),
        ("same_bar", None, None, None, None, None, [1], [0]),
        ("null_width", None, None, None, None, None, [1, None], None),
    ]
    schema = SCHEMAS["correlation_settings"]
    input_dfs = to_feed_format(create_ticks_df(spark, make_ticks())), create_df(
        spark, settings, schema
    )
    assert list(run_correlation_settings(*input_dfs, str(tmp_path)).refused) == [
        "null_width"
    ]
    assert pq.read_table(tmp_path / "run_name=lags").num_rows == 6
    assert pq.read_table(tmp_path / "run_name=same_bar").num_rows == 3

    files = list_data_files(tmp_path)
    assert len(run_correlation_settings(*input_dfs, str(tmp_path)).refused) == 3
    assert list_data_files(tmp_path) == files


@pytest.mark.parametrize("single_file", [True, False])
def test_unevenly_sized_sorted_files_are_copied_in_order_without_sorting(
    spark, tmp_path, single_file
):
    df = spark.range(3000).selectExpr(
        "id * 7 % 3000 AS n", "repeat(sha1(string(id)), n div 300)"
    )
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "9000",
    }
    with configured(spark, settings):
        sorted_files = SortedFiles(df, ["n"], str(tmp_path / "sorted"))
        copy_df = sorted_files.in_order(single_file).selectExpr("string(n)")
        copy_df.write.text(str(tmp_path / "copy"))
    assert len(list_data_files(tmp_path / "sorted")) > 1 and "Sort" not in plan_of(
        copy_df
    )
    assert (len(list_data_files(tmp_path / "copy")) == 1) == single_file
    assert read_data_lines(tmp_path / "copy") == list(map(str, range(3000)))
    assert sorted_files.numbered().filter("position != n + 1").isEmpty()
