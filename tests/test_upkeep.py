"""Tests that table maintenance jobs are restartable, idempotent and independent of input order."""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    to_feed_format,
    assert_same_table,
    create_df,
    plan_of,
    collect_sorted_rows,
    run_sql,
    run_sql_to_pandas,
    create_ticks_df,
)
from tickbars.operators.bars import FIVE_MINUTES_MS, partial_candles
from tickbars.operators.corrections import apply_tick_corrections, latest_corrections
from tickbars.operators.joins import Lookup
from tickbars.operators.ticks import valid_ticks
from tickbars.plans.archive import maintenance
from tickbars.plans.candles import upkeep
from tickbars.plans.candles.daily import SUMMARY_TABLE, publish_summary
from tickbars.plans.candles.upkeep import (
    CANDLES_TABLE,
    merge_tick_batch,
    restate_candles,
)
from tickbars.plans.correlation.history import (
    HISTORY_TABLE,
    LATE_TICKS_TABLE,
    extend_history,
)
from tickbars.plans.feed import deals
from tickbars.session import configured
from tickbars.sources.exports import export_deal_files
from tickbars.sources.tables import SCHEMAS, load
from tickbars.specs import load_spec

NO_AQE_OR_AUTO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="module")
def feed(spark, odd_dir):
    return load(spark, odd_dir, "ticks")


@pytest.fixture(scope="module")
def ticks(feed):
    return valid_ticks(feed)


@pytest.fixture(scope="module")
def corrections(spark, odd_dir):
    return load(spark, odd_dir, "tick_corrections")


def test_batches_merge_exactly_once_after_interruption(store, ticks, stop_next_commit):
    batches = {f"part {n}": ticks.where(f"pmod(deal_id, 3) = {n}") for n in (2, 0, 1)}
    for (batch_id, batch_df), after_publishing in zip(batches.items(), (True, False)):
        stop_next_commit(after_publishing)
        with pytest.raises(InterruptedError):
            merge_tick_batch(store, batch_id, batch_df)
    for batch_id, batch_df in batches.items():
        merge_tick_batch(store, batch_id, batch_df)
    expected = partial_candles(ticks, FIVE_MINUTES_MS)
    assert collect_sorted_rows(
        store.read(CANDLES_TABLE).select(*expected.columns)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_restated_candles_match_full_rebuild(
    store, feed, ticks, corrections, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(
        upkeep, "Lookup", partial(Lookup, broadcast_rows=broadcast_rows)
    )
    merge_tick_batch(store, "all", ticks)
    restate_candles(store, feed, corrections.where("correction_id < -150"))
    restate_candles(store, feed, corrections)
    corrected_df = apply_tick_corrections(
        ticks.join(latest_corrections(corrections), "deal_id", "left")
    )
    expected = partial_candles(corrected_df, FIVE_MINUTES_MS)
    assert collect_sorted_rows(
        store.read(CANDLES_TABLE).select(*expected.columns)
    ) == collect_sorted_rows(expected)

    files_before = store.read(CANDLES_TABLE).inputFiles()
    assert restate_candles(store, feed, corrections).isEmpty()
    assert store.read(CANDLES_TABLE).inputFiles() == files_before


def test_deleted_candle_is_restored_when_cancellation_is_superseded(spark, store):
    deal_df = create_ticks_df(spark, [("A", 20191202100000000, 7, 1.0)])
    correction_rows = [(1, 7, "cancel", *[None] * 4), (2, 7, "amend", 2.0, *[None] * 3)]
    merge_tick_batch(store, "all", deal_df)
    changes = []
    for received_rows in (correction_rows[:1], correction_rows):
        corrections_df = create_df(spark, received_rows, SCHEMAS["tick_corrections"])
        restated_df = restate_candles(store, to_feed_format(deal_df), corrections_df)
        changes += collect_sorted_rows(
            restated_df.select("change", "old_close", "close")
        )
    assert changes == [("deleted", 1.0, None), ("restored", None, 2.0)]


def test_history_updates_incrementally_without_earlier_ticks(
    odd_dir, store, feed, stop_next_commit
):
    extend_history(store, feed, until_day=20191202)
    new_ticks_df = feed.where("moment >= '20191202'")
    stop_next_commit()
    with pytest.raises(InterruptedError):
        extend_history(store, new_ticks_df, until_day=20191216)
    extend_history(store, new_ticks_df, until_day=20191214)
    extend_history(store, new_ticks_df, until_day=20191214)
    extend_history(store, feed.where("moment >= '20191214'"))
    assert_same_table(
        store.read(HISTORY_TABLE),
        run_sql(odd_dir, load_spec("correlation_incremental_update")),
    )


def test_summary_rerun_overwrites_only_target_date_partition(
    spark, odd_dir, store, feed
):
    instruments_df = load(spark, odd_dir, "instruments")
    incomplete_df = feed.where("NOT (moment LIKE '2019121310%' AND symbol = 'HOT')")
    publish_summary(store, incomplete_df, instruments_df)
    files_before = set(store.read(SUMMARY_TABLE).inputFiles())
    publish_summary(store, feed, instruments_df, date(2019, 12, 13))

    changed_files = files_before ^ set(store.read(SUMMARY_TABLE).inputFiles())
    assert changed_files and all(
        "trade_date=2019-12-13" in path for path in changed_files
    )
    assert_same_table(
        store.read(SUMMARY_TABLE), run_sql(odd_dir, load_spec("daily_market_summary"))
    )


def test_upsert_is_restartable_and_idempotent(
    spark, odd_dir, store, ticks, stop_next_commit
):
    deals.overwrite_deals(store, ticks)
    deal_files = export_deal_files(spark, odd_dir, in_order=True)
    rows_before = collect_sorted_rows(deals.current_deals(store))
    stop_next_commit()
    with pytest.raises(InterruptedError):
        deals.upsert_deal_files(store, deal_files)
    assert collect_sorted_rows(deals.current_deals(store)) == rows_before

    merged_df = deals.upsert_deal_files(store, deal_files)
    files_before = store.read(deals.DEALS_TABLE).inputFiles()
    rerun_df = deals.upsert_deal_files(store, deal_files)
    assert store.read(deals.DEALS_TABLE).inputFiles() == files_before
    assert collect_sorted_rows(rerun_df.select("status").distinct()) == [
        ("confirmed",),
        ("kept",),
    ]
    assert_same_table(merged_df, run_sql(odd_dir, load_spec("tick_store_upsert")))


def test_corrections_are_order_independent_and_idempotent(
    odd_dir, store, ticks, corrections
):
    deals.overwrite_deals(store, ticks)
    for batch_filter in ("correction_id % 2 = 0", "correction_id % 2 != 0", "true"):
        deals.apply_corrections(store, corrections.where(batch_filter))
    assert_same_table(
        deals.current_deals(store),
        run_sql(odd_dir, load_spec("tick_corrections_merge")),
    )
    expected_quarantine = run_sql_to_pandas(
        odd_dir,
        """SELECT DISTINCT correction_id,
                  if(kind IN ('cancel', 'amend'), 'unknown_deal', 'unknown_kind') AS set_aside_for
           FROM tick_corrections
           WHERE set_aside_for = 'unknown_kind'
              OR deal_id NOT IN (SELECT deal_id FROM ${valid_ticks})""",
    )
    assert_same_table(
        store.read(deals.QUARANTINE_TABLE).select(*expected_quarantine.columns),
        expected_quarantine,
    )


def test_compaction_keeps_or_quarantines_every_candle_and_is_idempotent(
    spark, odd_dir, store
):
    for _ in range(2):
        maintenance.compact_archive(store, load(spark, odd_dir, "candle_archive"))
    valid_df = store.read(maintenance.CANDLES)
    quarantined_df = store.read(maintenance.QUARANTINE)
    keys_df = valid_df.select("symbol", "moment").union(
        quarantined_df.select("symbol", "moment")
    )
    assert_same_table(
        keys_df, run_sql(odd_dir, "SELECT DISTINCT symbol, moment FROM candle_archive")
    )
    reasons = {row.reason for row in quarantined_df.collect()}
    assert reasons == {"bad_moment", "off_grid", "bad_price", "outside_range"}


def make_feed_row(deal_id: int, moment: str, received_day: int) -> tuple:
    return (
        "A",
        "F",
        moment,
        deal_id,
        5.0,
        1,
        1,
        "B",
        datetime(2019, 12, received_day, 23),
    )


def test_late_arriving_tick_is_reported_once(spark, store):
    rows = [
        make_feed_row(1, "20191202100000000", 2),
        make_feed_row(2, "20191202110000000", 3),
    ]
    for received_rows in (rows[:1], rows, rows):
        extend_history(
            store,
            create_df(spark, [*received_rows, ("B", *rows[0][1:])], SCHEMAS["ticks"]),
        )
    assert collect_sorted_rows(store.read(LATE_TICKS_TABLE).select("deal_id")) == [(2,)]


def test_small_upsert_applies_quarantined_corrections_without_shuffling_table(
    spark, store, tmp_path, written_frames
):
    existing_df = create_df(
        spark, [make_feed_row(1, "20191202100000000", 2)], SCHEMAS["ticks"]
    )
    deals.overwrite_deals(store, valid_ticks(existing_df))
    correction_rows = [(1, 2, "amend", 7.0, *[None] * 3), (2, 3, "cancel", *[None] * 4)]
    deals.apply_corrections(
        store, create_df(spark, correction_rows, SCHEMAS["tick_corrections"])
    )
    (tmp_path / "deals.csv").write_text("A,F,20191203100000000,2,6.0\n")
    written_frames.clear()
    with configured(spark, NO_AQE_OR_AUTO_BROADCAST_CONF):
        deals.upsert_deal_files(store, str(tmp_path / "deals.csv"))
        deal_scan_plans = [
            plan for plan in map(plan_of, written_frames) if "store/deals/" in plan
        ]
    assert deal_scan_plans and not any(
        "hashpartitioning" in plan for plan in deal_scan_plans
    )
    assert collect_sorted_rows(
        deals.current_deals(store).select("deal_id", "price")
    ) == [(1, 5.0), (2, 7.0)]
    assert collect_sorted_rows(
        store.read(deals.QUARANTINE_TABLE).select("deal_id")
    ) == [(3,)]


def test_large_lookup_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(0, 800, numPartitions=16).selectExpr("id div 1000 AS key")
    lookup = Lookup(spark.range(3).toDF("key"), ["key"], broadcast_rows=0)
    with configured(spark, NO_AQE_OR_AUTO_BROADCAST_CONF):
        partition_ids = (
            lookup.join(skewed_df, "left_semi").select(F.spark_partition_id()).collect()
        )
    assert len(partition_ids) == 800 and len(set(partition_ids)) > 4
