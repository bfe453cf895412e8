"""Tests that the CLI passes its options to the jobs. All input data is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import read_data_lines, collect_sorted_rows
from tickbars import queries
from tickbars.cli import main
from tickbars.plans.candles.upkeep import CANDLES_TABLE
from tickbars.streaming.candles import QUARANTINE

pytestmark = pytest.mark.usefixtures("spark")


def run(*args) -> None:
    main([str(arg) for arg in args])


@pytest.fixture
def deals(tmp_path):
    (tmp_path / "deals").mkdir()
    lines = [
        f"{symbol},F,2011011109300{second}000,{second},{price},1,1,B\n"
        for symbol, prices in (("A", [1, 2, 1, 4]), ("B", [3, 1, 2, 1]))
        for second, price in enumerate(prices)
    ]
    (tmp_path / "deals" / "first.csv").write_text("".join(lines))
    return tmp_path / "deals"


def test_candles(deals, tmp_path, capsys):
    options = ("--securities", "A", "--time-from", 930, "--width-ms", 60_000)
    run("candles", deals, tmp_path / "out", *options)
    assert read_data_lines(tmp_path / "out") == ["A,20110111093000000,1.0,4.0,1.0,4.0"]
    with pytest.raises(SystemExit):
        run("candles", deals, tmp_path / "out")
    assert "exists already" in capsys.readouterr().err


def test_correlate(deals, tmp_path):
    options = ("--time-from", 930, "--widths", 1, "--shifts", 1)
    run("correlate", deals, tmp_path / "text", tmp_path / "parquet", *options)
    assert [line[:7] for line in read_data_lines(tmp_path / "text")] == ["A B 1 1"] * 2


def test_closes(deals, tmp_path):
    options = ("--securities", "A", "--time-from", 930, "--widths", 2, "--shifts", 1)
    run("closes", deals, tmp_path / "csv", "--text", tmp_path / "text", *options)
    assert read_data_lines(tmp_path / "csv") == read_data_lines(tmp_path / "text")
    assert read_data_lines(tmp_path / "csv") == [
        "A,20110111092958000,2000,-1,2.0",
        "A,20110111093000000,2000,-1,4.0",
        "A,20110111093002000,2000,1,2.0",
        "A,20110111093004000,2000,1,4.0",
    ]
    with pytest.raises(SystemExit):
        run("closes", deals, tmp_path / "other", "--text", tmp_path / "text")


def test_watch_ingests_only_new_files(deals, store):
    run("watch", deals, store.path, "--time-from", 930)
    (deals / "second.csv").write_text("A,F,20110111093000000,-1,9\nnot a deal\n")
    run("watch", deals, store.path, "--time-from", 930)
    candles = store.read(CANDLES_TABLE).select("symbol", "high", "n_ticks")
    assert collect_sorted_rows(candles) == [("A", 9.0, 5), ("B", 3.0, 4)]
    assert collect_sorted_rows(store.read(QUARANTINE)) == [("not a deal", "short")]


def test_words_splits_on_single_spaces_only(tmp_path):
    (tmp_path / "text.txt").write_bytes(b"a b  a\r\n\rA b,\tc \n")
    run("words", tmp_path / "text.txt", tmp_path / "out")
    assert sorted(read_data_lines(tmp_path / "out")) == [
        ": 3",
        "A: 1",
        "a: 2",
        "b,\tc: 1",
        "b: 1",
    ]


def test_preview_reads_any_table(tmp_path, capsys):
    fruit = pa.table({"fruit": ["pear", "plum", "apple"], "position": [7, 8, 9]})
    pq.write_table(fruit, tmp_path / "fruit.parquet")
    run("preview", tmp_path / "fruit.parquet", "--rows", 2, "--order-by", "fruit")
    stdout = capsys.readouterr().out
    assert stdout.index("apple") < stdout.index("pear") and "plum" not in stdout


def test_list_describes_all_queries_and_query_writes_output(odd_dir, tmp_path, capsys):
    run("list")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == queries.__all__
    assert all(description.endswith(".") for description in descriptions.values())
    run("query", "tick_table_preview", odd_dir, tmp_path / "out")
    assert pq.read_table(tmp_path / "out").num_rows == 20
