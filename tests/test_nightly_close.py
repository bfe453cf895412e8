"""The nightly close is independent of delivery order and recovers from an interrupted commit."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_table,
    create_df,
    plan_of,
    collect_sorted_rows,
    run_sql,
)
from tickbars import session
from tickbars.plans.feed import nightly_close
from tickbars.plans.feed.nightly_close import (
    LEDGER,
    PRICES,
    QUARANTINE,
    PENDING_NOTICES,
    DealLedger,
    official_prices,
)
from tickbars.sources.deal_files import read_lines_with_position
from tickbars.sources.exports import export_deal_files
from tickbars.sources.scratch import materialize, materialize_split
from tickbars.sources.tables import SCHEMAS, load
from tickbars.specs import load_spec

MONDAY = date(2019, 12, 2)
TUESDAY = date(2019, 12, 3)
NIGHT = datetime(2019, 12, 4)


def make_single_symbol_books(spark, store) -> DealLedger:
    instruments = create_df(
        spark, [("A", "OIL", None, None, 1.0, 1)], SCHEMAS["instruments"]
    )
    sessions = create_df(
        spark, [(1, MONDAY, "day", 1000, 1800)], SCHEMAS["trading_sessions"]
    )
    return DealLedger(store, instruments, sessions)


def test_close_is_order_independent_and_idempotent(spark, odd_dir, store):
    tables = ("instruments", "trading_sessions", "ticks", "tick_corrections")
    instruments, sessions, feed, corrections = (
        load(spark, odd_dir, name) for name in tables
    )
    ledger = DealLedger(store, instruments, sessions)
    deal_files = export_deal_files(spark, odd_dir, True)
    ledger.close(input_path=deal_files)
    prices = ledger.close(feed, corrections=corrections)
    assert_same_table(prices, run_sql(odd_dir, load_spec("nightly_close_job")))

    def list_table_files() -> list[list[str]]:
        return [
            store.read(table).inputFiles()
            for table in (LEDGER, PRICES, QUARANTINE, PENDING_NOTICES)
        ]

    files_before = list_table_files()
    ledger.close(feed, deal_files, corrections)
    assert list_table_files() == files_before


def test_pending_notice_is_applied_when_deal_arrives(
    spark, store, tmp_path, stop_next_commit
):
    def make_table(name: str, *rows: tuple):
        return create_df(spark, list(rows), SCHEMAS[name])

    def make_tick(symbol: str, day_and_time: str, deal_id: int) -> tuple:
        return symbol, "F", f"201912{day_and_time}00000", deal_id, 5.0, 1, 1, "B", NIGHT

    instruments = make_table("instruments", ("A", "OIL", None, MONDAY, 1.0, 1))
    ledger = DealLedger(
        store,
        instruments,
        make_table("trading_sessions", (1, MONDAY, "day", 1000, 1800)),
    )
    deals = [
        ("A", "021000"),
        ("A", "021800"),
        ("A", "031000"),
        ("B", "021000"),
        ("", "021000"),
    ]
    feed = make_table(
        "ticks", *(make_tick(*deal, deal_id) for deal_id, deal in enumerate(deals))
    )
    notice = make_table("tick_corrections", (1, 9, "amend", 7.0, None, NIGHT, None))
    prices_before = ledger.close(feed, corrections=notice)
    assert collect_sorted_rows(
        store.read(LEDGER).select("deal_id", "status", "held_for")
    ) == [
        (0, "official", None),
        (1, "held", "outside_sessions"),
        (2, "held", "expired"),
        (3, "held", "unlisted"),
    ]

    (tmp_path / "deals.csv").write_text("A,F,20191202110000000,9,6.0\nnot a deal\n")
    stop_next_commit()
    with pytest.raises(InterruptedError):
        ledger.close(input_path=str(tmp_path / "deals.csv"))
    assert collect_sorted_rows(store.read(PRICES)) == collect_sorted_rows(prices_before)
    prices_after = ledger.close(input_path=str(tmp_path / "deals.csv"))
    assert collect_sorted_rows(prices_after)[0] == (
        "A",
        MONDAY,
        0,
        1,
        2,
        5.0,
        7.0,
        5.0,
        7.0,
    )
    (unchanged_file,) = set(prices_before.inputFiles()) & set(prices_after.inputFiles())
    assert str(TUESDAY) in unchanged_file and store.read(PENDING_NOTICES).isEmpty()
    quarantined = collect_sorted_rows(store.read(QUARANTINE).drop("record"))
    assert quarantined == [("deals.csv", "short"), ("feed", "no_symbol")]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_restates_edge_case_rows_with_and_without_broadcast(
    spark, store, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(nightly_close, "BROADCAST_ROWS", broadcast_rows)

    def make_feed(*deals: tuple):
        rows = [(symbol, "F", *deal, 1, 1, "B", NIGHT) for symbol, *deal in deals]
        return create_df(spark, rows, SCHEMAS["ticks"])

    def make_notices(*notices: tuple):
        rows = [(*notice, None, NIGHT, None) for notice in notices]
        return create_df(spark, rows, SCHEMAS["tick_corrections"])

    # Synthetic deals: one changes trade date and is duplicated, and others have a null field.
    monday = "20191202100000000"
    tuesday = "20191203100000000"
    redated_deal = ("A", tuesday, 1, 6.0)
    null_id_deal = ("A", monday, None, 5.0)
    ledger = make_single_symbol_books(spark, store)
    ledger.close(
        make_feed(("A", monday, 1, 5.0), null_id_deal),
        corrections=make_notices((1, 9, "cancel", None)),
    )
    prices = ledger.close(
        make_feed(
            redated_deal,
            redated_deal,
            null_id_deal,
            (None, monday, 2, 5.0),
            ("A", None, 3, 5.0),
        )
    )
    assert collect_sorted_rows(prices) == [
        ("A", TUESDAY, 0, 1, 0, None, None, None, None)
    ]

    ledger.close(
        make_feed(),
        corrections=make_notices((2, 9, "amend", 7.0), (3, None, "cancel", None)),
    )
    assert collect_sorted_rows(ledger.close(make_feed())) == [
        ("A", TUESDAY, 0, 1, 0, None, None, None, None)
    ]
    pending = store.read(PENDING_NOTICES).select("deal_id", "notice.correction_id")
    assert collect_sorted_rows(pending) == [(None, 3), (9, 2)]
    reasons = store.read(QUARANTINE).select("reason")
    assert collect_sorted_rows(reasons) == [
        ("bad_moment",),
        ("no_deal_id",),
        ("no_symbol",),
    ]


def test_large_delivery_merges_into_ledger_with_single_join(
    spark, store, tmp_path, monkeypatch, written_frames
):
    monkeypatch.setattr(nightly_close, "BROADCAST_ROWS", 0)
    ledger = make_single_symbol_books(spark, store)
    deal_file = tmp_path / "deals.csv"
    deal_file.write_text("A,F,20191202110000000,1,6.0\n")
    ledger.close(input_path=str(deal_file))

    counted_dfs, df_class = [], type(spark.range(0))
    original_count = df_class.count
    monkeypatch.setattr(
        df_class, "count", lambda df: counted_dfs.append(df) or original_count(df)
    )
    written_frames.clear()
    deal_file.write_text("A,F,20191202110000000,1,7.0\nA,F,20191202120000000,2,8.0\n")
    prices = ledger.close(input_path=str(deal_file))
    assert collect_sorted_rows(prices) == [("A", MONDAY, 0, 0, 2, 7.0, 8.0, 7.0, 8.0)]
    assert (
        sum("Scan text" in plan_of(df) for df in (*counted_dfs, *written_frames)) == 1
    )
    plans = [plan_of(df) for df in written_frames if "deal_id" in df.columns]
    assert not any("LeftSemi" in plan for plan in plans)


def test_consecutive_closes_avoid_redundant_scans(
    spark, odd_dir, store, monkeypatch, written_frames
):
    tables = ("instruments", "trading_sessions", "ticks", "tick_corrections")
    instruments, sessions, feed, corrections = (
        load(spark, odd_dir, name) for name in tables
    )
    ledger = DealLedger(store, instruments, sessions)
    deal_files = export_deal_files(spark, odd_dir, True)
    ledger.close(feed, corrections=corrections)
    (feed_deals,) = (
        df
        for df in written_frames
        if "deal_id" in df.columns and "ticks." in plan_of(df)
    )
    assert "status" in feed_deals.columns

    n_stored = store.read(LEDGER).count() + store.read(PENDING_NOTICES).count()
    with monkeypatch.context() as patch:
        patch.setattr(
            type(feed), "count", lambda df: pytest.fail("The rows were counted")
        )
        assert ledger._rows_with(5) == n_stored + 5

    ledger.close(input_path=deal_files)
    plans = list(map(plan_of, written_frames))
    for table in ("instruments", "trading_sessions"):
        assert sum(f"{table}.parquet" in plan for plan in plans) == 1


def test_initial_load_accepts_notices_without_deals(spark, store, tmp_path):
    # Synthetic notices: one is duplicated and one has a null deal_id.
    notice_values = [
        (1, 9, "amend", 7.0),
        (1, 9, "amend", 7.0),
        (2, None, "cancel", None),
    ]
    rows = [(*notice, None, NIGHT, None) for notice in notice_values]
    notices = create_df(spark, rows, SCHEMAS["tick_corrections"])
    ledger = make_single_symbol_books(spark, store)
    assert ledger.close(corrections=notices).isEmpty() and store.read(LEDGER).isEmpty()
    pending = store.read(PENDING_NOTICES).select(
        "deal_id", "version", "notice.correction_id"
    )
    assert collect_sorted_rows(pending) == [(None, None, 2), (9, None, 1)]

    deal_file = tmp_path / "deals.csv"
    deal_file.write_text("")
    assert ledger.close(input_path=str(deal_file)).isEmpty()
    deal_file.write_text("A,F,20191202110000000,9,6.0\n" * 2)
    assert collect_sorted_rows(ledger.close(input_path=str(deal_file))) == [
        ("A", MONDAY, 0, 0, 1, *[7.0] * 4)
    ]
    assert collect_sorted_rows(store.read(PENDING_NOTICES).select("deal_id")) == [
        (None,)
    ]


def test_materialize_split_writes_separate_partitions(spark):
    df = create_df(spark, [(1,), (None,), (2,), (2,)], "value bigint").coalesce(1)
    matched, unmatched, n_rows = materialize_split(df, F.expr("value > 1"))
    assert (collect_sorted_rows(matched), collect_sorted_rows(unmatched), n_rows) == (
        [(2,), (2,)],
        [(None,), (1,)],
        4,
    )
    matched_files, unmatched_files = (
        set(part.select(F.input_file_name()).collect()) for part in (matched, unmatched)
    )
    assert matched_files.isdisjoint(unmatched_files) and "PartitionFilters" in plan_of(
        unmatched
    )


def test_official_prices_use_moment_and_deal_id_order_without_sorting(spark):
    moment = 99991231235959997
    min_id = -(1 << 63)
    max_id = (1 << 63) - 1
    deals = [
        ("A", moment - 1, 0, 9.0, "held"),
        ("A", moment, max_id, 1.0, "official"),
        ("A", moment, max_id - 1, 2.0, "official"),
        ("A", moment + 1, min_id + 1, 3.0, "official"),
        ("A", moment + 1, min_id, 4.0, "official"),
        ("B", moment + 2, 1, 9.0, "cancelled"),
    ]
    schema = "symbol string, moment bigint, deal_id bigint, price double, status string"
    ledger_df = create_df(
        spark, [(*deal, date.max) for deal in deals], f"{schema}, trade_date date"
    )
    prices = official_prices(ledger_df)
    assert collect_sorted_rows(prices) == [
        ("A", date.max, 0, 1, 4, 2.0, 4.0, 1.0, 3.0),
        ("B", date.max, 1, 0, 0, None, None, None, None),
    ]
    assert "Sort" not in plan_of(prices)


def test_high_volume_day_is_sorted_across_small_tasks(spark, store, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(session, "TASK_BYTES", 16 << 10)
    feed = spark.range(20_000).selectExpr(
        "'A' AS symbol",
        "string(20191202100000000 + id) AS moment",
        "id AS deal_id",
        "double(id) AS price",
        f"TIMESTAMP_NTZ '{NIGHT}' AS received_at",
    )
    instruments = create_df(
        spark, [("A", "OIL", None, None, 1.0, 1)], SCHEMAS["instruments"]
    )
    sessions = create_df(
        spark, [(1, MONDAY, "day", 1000, 1800)], SCHEMAS["trading_sessions"]
    )
    n_partitions = session.get_shuffle_partitions(spark)
    with session.configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        prices = DealLedger(store, instruments, sessions).close(materialize(feed))
    assert collect_sorted_rows(prices) == [
        ("A", MONDAY, 0, 0, 20_000, 0.0, 19_999.0, 0.0, 19_999.0)
    ]
    rows_per_file = (
        store.read(LEDGER)
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
    )
    assert max(n_rows for _, n_rows in rows_per_file.collect()) < 2400
    assert session.get_shuffle_partitions(spark) == n_partitions


@pytest.mark.parametrize(
    ("own", "used"), [("700", 700), ("2m", 2 << 20), ("1GB", 16 << 20)]
)
def test_limit_partition_size_never_increases_configured_size(spark, own, used):
    conf_key = "spark.sql.files.maxPartitionBytes"
    n_partitions = session.get_shuffle_partitions(spark)
    with session.configured(spark, {conf_key: own}):
        with session.limit_partition_size(spark, 0):
            assert (
                int(spark.conf.get(conf_key)),
                session.get_shuffle_partitions(spark),
            ) == (used, n_partitions)
        assert spark.conf.get(conf_key) == own


def test_export_splits_lines_across_files_and_preserves_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    rows = [(f"{i // 50}.csv", i % 50 + 1, str(i)) for i in range(200)]
    df = create_df(spark, rows[::-1], SCHEMAS["tick_lines"])
    df.write.parquet(f"{tmp_path}/tick_lines.parquet")
    lines = read_lines_with_position(
        spark, export_deal_files(spark, str(tmp_path), in_order=True)
    )
    assert len(lines.inputFiles()) == 20
    assert [row[2] for row in sorted(lines.collect())] == [row[2] for row in rows]
