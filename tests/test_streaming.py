"""Streaming jobs emit results on time, unaffected by micro-batch boundaries or restarts.

The predefined streaming queries, which restart after every delivery, are compared with SQL elsewhere.
"""

from datetime import datetime, timedelta

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_table,
    get_executed_plan,
    create_df,
    plan_of,
    collect_sorted_rows,
    run_sql,
    run_sql_to_pandas,
)
from tickbars.queries import stream_trend_signals
from tickbars.sources.store import Store
from tickbars.sources.tables import SCHEMAS, load
from tickbars.specs import load_spec
from tickbars.streaming import candles
from tickbars.streaming.bursts import TradeBursts
from tickbars.streaming.clock import START_OF_TIME_US, with_end_of_feed
from tickbars.streaming.corrections import (
    ARRIVALS,
    CorrectionMatches,
    union_ticks_and_notices,
)
from tickbars.streaming.correlation import PairCorrelations
from tickbars.streaming.feed import QUARANTINE, TickDeduplicator
from tickbars.streaming.prices import (
    BOARD,
    CARRIED,
    JumpAlerts,
    PriceBoard,
    SlidingVwap,
)
from tickbars.streaming.replay import run_replay, replay_feed, replay_rows

BASE_TIME = datetime(2019, 12, 2, 10)


class FileStreamSource:
    """A Parquet file stream source to which tests append synthetic rows."""

    def __init__(self, spark, folder, table="ticks"):
        folder.mkdir()
        self._spark = spark
        self._folder = str(folder)
        self._schema = SCHEMAS[table]
        self.stream = spark.readStream.schema(self._schema).parquet(self._folder)

    def add(self, *rows: tuple) -> None:
        df = create_df(self._spark, list(rows), self._schema)
        df.coalesce(1).write.mode("append").parquet(self._folder)


@pytest.fixture
def feed(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "feed")


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def moment(seconds: float) -> int:
    return int(f"{timestamp_at(seconds):%Y%m%d%H%M%S%f}"[:17])


def make_tick(
    event_sec: float, arrival_sec: float, price: float = 1.0, deal_id: int = 1
) -> tuple:
    return (
        "A",
        "F",
        str(moment(event_sec)),
        deal_id,
        price,
        1,
        1,
        "B",
        timestamp_at(arrival_sec),
    )


def make_heartbeat(arrival_sec: float) -> tuple:
    return (*[None] * 8, timestamp_at(arrival_sec))


@pytest.mark.parametrize(
    ("job_type", "name"),
    [
        (JumpAlerts, "stream_price_jump_alerts"),
        (PairCorrelations, "stream_pair_correlation"),
        (SlidingVwap, "stream_sliding_vwap"),
    ],
)
def test_recovers_from_failure_before_or_after_commit(
    spark, odd_dir, store, stop_next_commit, job_type, name
):
    replay = replay_feed(
        load(spark, odd_dir, "ticks"), job_type.waits_for_clock, n_deliveries=2
    )
    for after_publishing in (True, False):
        assert replay.deliver()
        stop_next_commit(after_publishing)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job_type(store).catch_up(replay.stream)
        job_type(store).catch_up(replay.stream)
    assert_same_table(job_type(store).result(), run_sql(odd_dir, load_spec(name)))


def test_candle_is_emitted_at_cutoff_and_not_before(store, feed):
    job = candles.FinalCandles(store)
    future_dated_tick = make_tick(86_400, 20)
    feed.add(make_tick(10, 10, 5.0), future_dated_tick, make_heartbeat(119.999))
    job.catch_up(feed.stream)
    assert collect_sorted_rows(job.result()) == []

    feed.add(make_tick(5, 119.999999, 4.0), make_tick(6, 120, 9.0))
    job.catch_up(feed.stream)
    assert collect_sorted_rows(job.result()) == [
        ("A", moment(0), 4.0, 5.0, 4.0, 5.0, 2)
    ]
    assert collect_sorted_rows(
        job.appended(candles.LATE_TICKS).select("moment", "price")
    ) == [(moment(6), 9.0)]


def test_out_of_order_tick_merges_two_runs_into_one_burst(store, feed):
    job = TradeBursts(store)
    earliest_allowed_tick = make_tick(124, 64)
    feed.add(
        *(make_tick(second, second) for second in (0, 2, 6, 8, 10.001)),
        earliest_allowed_tick,
    )
    job.catch_up(feed.stream)
    assert collect_sorted_rows(job.result()) == []

    latest_allowed_tick = make_tick(4, 64, 3.0)
    too_late_tick = make_tick(9, 69.000001)
    feed.add(latest_allowed_tick, too_late_tick, make_heartbeat(200))
    job.catch_up(feed.stream)
    assert collect_sorted_rows(job.result()) == [
        ("A", moment(0), moment(8), 5, 3.0, 1.0)
    ]


def test_late_tick_updates_price_board_but_not_last_deal(store, feed):
    job = PriceBoard(store)
    feed.add(make_tick(10, 10, 5.0))
    job.catch_up(feed.stream)
    feed.add(
        make_tick(5, 20, 6.0), make_tick(-86_400, 21, 7.0), make_tick(-172_800, 22, 8.0)
    )
    job.catch_up(feed.stream)
    assert collect_sorted_rows(job.result()) == [
        ("A", moment(10), 1, 5.0, 6.0, 6.0, 5.0, 7.0)
    ]


def test_price_board_upserts_only_symbols_in_batch(store, feed):
    job = PriceBoard(store)
    feed.add(make_tick(10, 10, 5.0), ("B", *make_tick(10, 10, 7.0)[1:]))
    job.catch_up(feed.stream)
    feed.add(make_tick(20, 20, 6.0))
    job.catch_up(feed.stream)
    board = store.read(BOARD).select("symbol", "price", "version")
    assert collect_sorted_rows(board) == [("A", 6.0, 2), ("B", 7.0, 1)]


def test_drops_late_duplicates_and_quarantines_invalid_rows(store, feed):
    job = TickDeduplicator(store)
    feed.add(make_tick(0, 0), make_tick(0, 0), make_tick(1, 1, float("nan")))
    job.catch_up(feed.stream)
    feed.add(make_tick(0, 1e8), make_tick(0, 1e8, 2.0))
    job.catch_up(feed.stream)
    assert collect_sorted_rows(job.result().select("ts", "price")) == [
        (BASE_TIME, 1.0),
        (BASE_TIME, 2.0),
    ]
    assert collect_sorted_rows(store.read(QUARANTINE).select("reason")) == [
        ("bad_price",)
    ]


def test_early_notice_is_buffered_and_emitted_once(spark, tmp_path, store, feed):
    notices = FileStreamSource(spark, tmp_path / "notices", "tick_corrections")
    job = CorrectionMatches(store)
    stream = union_ticks_and_notices(feed.stream, notices.stream)
    early_notice = (1, 1, "amend", None, None, timestamp_at(0), None)
    notices.add(early_notice, (2, 99, None, None, None, timestamp_at(0), None))
    feed.add(make_heartbeat(3600))
    job.catch_up(stream)
    assert collect_sorted_rows(job.result()) == []

    feed.add(
        make_tick(0, 3600, 5.0), make_tick(0, 3600.000001, 6.0), make_heartbeat(1e6)
    )
    job.catch_up(stream)
    notices.add(early_notice, (3, 1, "cancel", None, None, timestamp_at(4000), None))
    job.catch_up(stream)
    assert collect_sorted_rows(job.result()) == [
        (1, 1, "amend", 1, "A", moment(0), 5.0),
        (2, 99, None, 0, None, None, None),
        (3, 1, "cancel", 2, "A", moment(0), 6.0),
    ]


@pytest.mark.parametrize("cut", [2, 3])
def test_deal_alerts_once_regardless_of_batch_boundaries(store, feed, cut):
    rows = [
        make_tick(1, 1, 100.0, 10),
        make_tick(3, 5, 105.0, 30),
        make_tick(2, 5, 100.5, 20),
        make_heartbeat(6),
    ]
    for batch in (
        rows[:cut],
        rows[cut:],
        [make_tick(3, 7, 105.0, 30), make_heartbeat(8)],
    ):
        feed.add(*batch)
        JumpAlerts(store).catch_up(feed.stream)
    assert collect_sorted_rows(JumpAlerts(store).result().drop("move")) == [
        ("A", moment(3), 30, 105.0, 100.5)
    ]


def test_alerts_and_state_are_computed_in_single_pass(spark, store, written_frames):
    rows = [
        make_tick(second, second, 100.0 + 2 * second, second) for second in range(5)
    ]
    batch = create_df(spark, rows, SCHEMAS["ticks"])
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_batch = batch.rdd.map(lambda row: rows_read.add(1) or row).toDF(
        batch.schema
    )
    with store.commit() as txn:
        JumpAlerts(store).fold(instrumented_batch, txn)
    assert rows_read.value == len(rows) and store.read(CARRIED).count() == 2

    _, intermediate_df, *output_dfs = written_frames
    assert get_executed_plan(intermediate_df).count("FileScan") == 1
    assert all(
        set(df.inputFiles()).isdisjoint(intermediate_df.inputFiles())
        for df in output_dfs
    )


def test_edge_case_batches_advance_clock_and_alert_once(store, feed):
    def read_state() -> list[tuple]:
        is_seed = F.col("at_us") == START_OF_TIME_US
        return collect_sorted_rows(
            store.read(CARRIED).select("symbol", "deal_id", is_seed)
        )

    # Synthetic rows: duplicates, a symbol with only a pending tick, and a null symbol or arrival time.
    job = JumpAlerts(store)
    jump_tick = make_tick(2, 2, 110.0, 2)
    null_arrival_tick = (*make_tick(9, 9)[:-1], None)
    feed.add()
    job.catch_up(feed.stream)
    feed.add(null_arrival_tick)
    job.catch_up(feed.stream)
    assert read_state() == []

    feed.add(
        make_tick(1, 1, 100.0),
        jump_tick,
        jump_tick,
        ("B", *jump_tick[1:]),
        (None, *jump_tick[1:]),
        null_arrival_tick,
    )
    job.catch_up(feed.stream)
    assert collect_sorted_rows(job.result()) == []
    assert read_state() == [("A", 1, True), ("A", 2, False), ("B", 2, False)]

    feed.add(make_heartbeat(3))
    job.catch_up(feed.stream)
    assert collect_sorted_rows(job.result()) == [("A", moment(2), 2, 110.0, 100.0, 0.1)]
    assert read_state() == [("A", 2, True), ("B", 2, True)]


@pytest.mark.parametrize(
    ("job_type", "name"),
    [
        (candles.FinalCandles, "stream_candles_with_cutoff"),
        (JumpAlerts, "stream_price_jump_alerts"),
        (PairCorrelations, "stream_pair_correlation"),
        (TradeBursts, "stream_trade_bursts"),
    ],
)
def test_ticks_with_same_arrival_time_can_span_batches(
    spark, tmp_path, store, job_type, name
):
    rows = [
        ("AB"[i % 2], *make_tick(i, i // 60 * 60 + 60, 50.0 + i * i % 7, i)[1:])
        for i in range(300)
    ]
    pq.write_table(
        create_df(spark, rows, SCHEMAS["ticks"]).toArrow(), tmp_path / "ticks.parquet"
    )
    # Deals 120 to 179 share an arrival time; deliver the later half in the first batch.
    batch_number = F.expr("IF(deal_id < 120 OR deal_id BETWEEN 150 AND 179, 0, 1)")
    replay = replay_rows(
        with_end_of_feed(load(spark, str(tmp_path), "ticks")), batch_number
    )
    expected = run_sql(str(tmp_path), load_spec(name))
    assert expected.num_rows > 0
    assert_same_table(run_replay(job_type(store), replay.stream, replay), expected)


def test_batch_avoids_full_scan_of_date_partition(
    spark, tmp_path, feed, written_frames
):
    dedup_job = TickDeduplicator(Store(spark, f"{tmp_path}/unique"))
    vwap_job = SlidingVwap(Store(spark, f"{tmp_path}/vwap"))
    for seconds in (0, 3600):
        feed.add(make_tick(seconds, seconds))
        dedup_job.catch_up(feed.stream)
        vwap_job.catch_up(feed.stream)
    plans = "".join(map(plan_of, written_frames))
    assert (
        f"GreaterThanOrEqual(moment,{moment(3600)}), LessThan(moment,{moment(3660)})"
        in plans
    )
    assert vwap_job.store.path not in plans


def test_ticks_are_evicted_once_no_notice_can_match(spark, tmp_path, store, feed):
    notices = FileStreamSource(spark, tmp_path / "notices", "tick_corrections")
    later_sec = 20 * 86_400
    job = CorrectionMatches(store)
    stream = union_ticks_and_notices(feed.stream, notices.stream)
    feed.add(
        make_tick(0, 0),
        make_tick(later_sec, later_sec, deal_id=2),
        make_heartbeat(2 * later_sec),
    )
    job.catch_up(stream)
    assert store.snapshot().dates(ARRIVALS) == [
        BASE_TIME.date(),
        timestamp_at(later_sec).date(),
    ]

    for correction_id, deal_id, issued_sec in ((1, 2, later_sec), (2, 1, 0)):
        notices.add(
            (
                correction_id,
                deal_id,
                "cancel",
                None,
                None,
                timestamp_at(issued_sec),
                None,
            )
        )
        job.catch_up(stream)
    assert store.snapshot().dates(ARRIVALS) == [timestamp_at(later_sec).date()]
    assert collect_sorted_rows(job.result().select("correction_id", "n_matches")) == [
        (1, 1),
        (2, None),
    ]


def test_trend_signals_match_sequential_reference(spark, odd_dir):
    bars = run_sql_to_pandas(
        odd_dir,
        """WITH used AS (
               SELECT * FROM ${valid_ticks}
               WHERE received_at < time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 6 MINUTE
           ), widths(width_ms) AS (VALUES (300000))
           SELECT symbol, moment, close FROM ${bars} ORDER BY ALL""",
    )
    signals, states = [], {}
    for _, symbol, bar_start, close in bars.itertuples():
        fast_ema, slow_ema, trend = states.get(symbol, (close, close, None))
        fast_ema = fast_ema + 2 / 13 * (close - fast_ema)
        slow_ema = slow_ema + 2 / 27 * (close - slow_ema)
        direction = "up" if fast_ema > slow_ema else "down"
        if abs(fast_ema - slow_ema) > 1e-4 * abs(slow_ema) and direction != trend:
            trend = direction
            signals.append((symbol, bar_start, trend, close, fast_ema, slow_ema))
        states[symbol] = (fast_ema, slow_ema, trend)
    expected = pd.DataFrame(
        signals, columns=["symbol", "moment", "trend", "close", "fast", "slow"]
    )
    assert len(expected) > 100
    assert_same_table(stream_trend_signals(spark, odd_dir), expected)
