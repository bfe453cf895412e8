"""End-to-end tests for the candle job, using synthetic deals and hand-computed expected candles."""

from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import (
    to_feed_format,
    list_data_files,
    create_df,
    read_data_lines,
    collect_sorted_rows,
)
from tickbars.operators.bars import OHLC
from tickbars.plans.candles.jobs import STANDARD_SCOPE, run_candle_job
from tickbars.plans.candles.runs import run_candle_settings
from tickbars.session import configured
from tickbars.sources.candle_files import (
    price_text,
    read_candles,
    write_candles,
    write_close_bars,
)
from tickbars.sources.deal_files import read_ticks
from tickbars.sources.tables import SCHEMAS

DEALS = """\
#SYMBOL,SYSTEM,MOMENT,ID_DEAL,PRICE_DEAL,VOLUME,OPEN_POS,DIRECTION
AAH1,F,20110111095959999,1,99.0,1,10,B
AAH1,F,20110111100000000,3,10.5,1,10,S
AAH1,F,20110111100000000,2,10.0,1,10,B
AAH1,F,20110111100200000,4,12.25,1,10,B
AAH1,F,20110111100459999,6,11.0,1,10,B
AAH1,F,20110111100459999,5,9.0,1,10,S
AAH1,F,20110111100500000,7,0.15,1,10,B
AAH1,F,20110111175959999,8,13.0,1,10,S
AAH1,F,20110111180000000,9,98.0,1,10,B
AAH1,F,20110112100100000,10,20.0,1,10,B
AAH1X,F,20110111100000000,11,5.0,1,10,B
AAH1,F,2011011110000000,12,97.0,1,10,B
AAH1,F,20200101100000000,13,96.0,1,10,B
"""


@pytest.fixture
def deal_file(tmp_path):
    (tmp_path / "deals.csv").write_text(DEALS)
    return tmp_path / "deals.csv"


@pytest.fixture
def run(spark, deal_file, tmp_path):
    def run_and_read_output(**options) -> list[str]:
        options.setdefault("scope", STANDARD_SCOPE)
        result = run_candle_job(spark, str(deal_file), str(tmp_path / "out"), **options)
        assert collect_sorted_rows(result) == collect_sorted_rows(
            read_candles(spark, str(tmp_path / "out"))
        )
        return read_data_lines(tmp_path / "out")

    return run_and_read_output


def test_five_minute_candles(run, tmp_path):
    assert run() == [
        "AAH1,20110111100000000,10.0,12.3,9.0,11.0",
        "AAH1,20110111100500000,0.2,0.2,0.2,0.2",
        "AAH1,20110111175500000,13.0,13.0,13.0,13.0",
        "AAH1,20110112100000000,20.0,20.0,20.0,20.0",
        "AAH1X,20110111100000000,5.0,5.0,5.0,5.0",
    ]
    for path in list_data_files(tmp_path / "out"):
        symbols = {line.split(",")[0] for line in path.read_text().splitlines()}
        assert symbols == {path.parent.name.removeprefix("symbol=")}


def test_pool_days_merges_time_buckets_across_days(run):
    assert run(pool_days=True) == [
        "AAH1,20110111100000000,10.0,20.0,9.0,20.0",
        "AAH1,20110111100500000,0.2,0.2,0.2,0.2",
        "AAH1,20110111175500000,13.0,13.0,13.0,13.0",
        "AAH1X,20110111100000000,5.0,5.0,5.0,5.0",
    ]


def test_trading_hours_filter_applies_to_ticks_not_bar_starts(run):
    assert run(width_ms=420_000) == [
        "AAH1,20110111095500000,10.0,10.5,10.0,10.5",
        "AAH1,20110111100200000,12.3,12.3,0.2,0.2",
        "AAH1,20110111175800000,13.0,13.0,13.0,13.0",
        "AAH1,20110112095500000,20.0,20.0,20.0,20.0",
        "AAH1X,20110111095500000,5.0,5.0,5.0,5.0",
    ]


@pytest.mark.parametrize(
    ("pattern", "symbols"),
    [
        ("AAH1", {"AAH1"}),
        ("AAH1|AAH1X", {"AAH1", "AAH1X"}),
        (r"\QAAH1X", {"AAH1X"}),
        ("AH", set()),
    ],
)
def test_symbol_pattern_requires_full_match(run, pattern, symbols):
    lines = run(scope=replace(STANDARD_SCOPE, securities=pattern))
    assert {line.split(",")[0] for line in lines} == symbols


def test_rejects_invalid_settings_and_existing_output(run, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        run(scope=replace(STANDARD_SCOPE, securities="A)(B"))
    with pytest.raises(ValueError, match="width"):
        run(width_ms=0)
    (tmp_path / "out").mkdir()
    with pytest.raises(FileExistsError):
        run()


def test_strict_mode_fails_on_malformed_line(run, deal_file):
    deal_file.write_text(DEALS + "AAH1,F,201101111000000xx,14,1.0,1,10,B\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="bad_moment"):
        run(strict=True)


def test_price_text_matches_format_string(spark):
    prices = spark.range(-3000, 3000).selectExpr(
        "explode(array(id / 200, exp(id / 30))) AS price"
    )
    assert (
        prices.filter(price_text("price") != F.format_string("%.1f", "price")).collect()
        == []
    )


def test_skewed_symbol_is_split_across_sorted_files(spark, tmp_path):
    candles = spark.range(4000).selectExpr(
        "IF(id % 10 = 0, '../odd name', 'HOT') AS symbol",
        "20110111100000000 + id AS moment",
        *(f"1.5D AS {name}" for name in OHLC),
    )
    write_candles(candles, str(tmp_path / "out"))
    skewed_partition = tmp_path / "out" / "symbol=HOT"
    assert len(list_data_files(skewed_partition)) > 4
    assert read_data_lines(skewed_partition) == sorted(
        read_data_lines(skewed_partition)
    )
    assert collect_sorted_rows(
        read_candles(spark, str(tmp_path / "out"))
    ) == collect_sorted_rows(candles)


def test_close_bars_are_exported_in_time_order(spark, tmp_path):
    bars = spark.range(500).selectExpr(
        "string(id % 7) AS symbol",
        "1L AS width_ms",
        "id * 37 % 500 AS moment",
        "id / 3 AS close",
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_close_bars(bars, str(tmp_path / "out"))
    assert len(list_data_files(tmp_path / "out")) > 1
    assert [
        int(line.split(",")[2]) for line in read_data_lines(tmp_path / "out")
    ] == list(range(500))


def test_rejected_run_does_not_block_other_runs(spark, deal_file, tmp_path):
    output_dir = tmp_path / "runs"
    (output_dir / "run_name=done").mkdir(parents=True)
    settings = [
        ("daily", "AAH1X", None, None, None, None, 86_400_000),
        ("done", None, None, None, None, None, None),
        ("broken", "[", None, None, None, None, None),
        ("no_width", None, None, None, None, None, 0),
    ]
    result = run_candle_settings(
        to_feed_format(read_ticks(spark, str(deal_file))),
        create_df(spark, settings, SCHEMAS["candle_settings"]),
        str(output_dir),
    )
    assert "exists" in result.refused["done"]
    assert "pattern" in result.refused["broken"]
    assert "width" in result.refused["no_width"]
    expected = ["AAH1X,20110111000000000,5.0,5.0,5.0,5.0"]
    assert (
        read_data_lines(output_dir)
        == read_data_lines(output_dir / "run_name=daily" / "symbol=AAH1X")
        == expected
    )
