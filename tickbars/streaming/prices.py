"""Streaming jobs for the price board, sliding-window VWAP and price jump alerts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.functions.columns import explode_distinct_values
from tickbars.functions.numbers import is_finite, simple_return
from tickbars.operators.bars import FIVE_MINUTES_MS, merge_candles, partial_candles
from tickbars.operators.ordering import top_per_group
from tickbars.operators.series import (
    RunningAggregate,
    SeriesSpec,
    sample_segment_bounds,
    series_totals,
    with_running_aggregates,
    with_segments,
)
from tickbars.operators.ticks import (
    TICK_ORDER,
    positive_price_ticks,
    ticks_with_valid_moment,
    valid_ticks,
)
from tickbars.plans.candles.upkeep import upsert_candles
from tickbars.sources.scratch import materialize
from tickbars.sources.store import Transaction
from tickbars.streaming.clock import START_OF_TIME_US, advance_clocks, observe_clocks
from tickbars.streaming.replay import DEAL_COLUMNS, replay_ticks
from tickbars.streaming.runner import IncrementalJob

BOARD = "price_board"
PERIODS = "vwap_periods"
ALERTS = "jump_alerts"
CARRIED = "carried_ticks"

# A window may start minutes before the minimum date; clamp its partition date to this value.
_FIRST_DATE = "DATE '0001-01-01'"


class PriceBoard(IncrementalJob):
    """Maintains each symbol's latest deal by event time, that day's range and the previous close.

    Each symbol's row also stores partial candles for its two most recent days, the only ones a
    late tick can still affect. Each batch upserts only the symbols it contains.
    """

    def fold(self, batch: DataFrame, txn: Transaction) -> None:
        daily_bars = materialize(partial_candles(valid_ticks(batch), moments.DAY_MS))
        if txn.has(BOARD):
            existing = txn.read(BOARD).join(daily_bars, "symbol", "semi")
            daily_bars = merge_candles(
                daily_bars.unionByName(existing.selectExpr("symbol", "inline(days)"))
            )
        bar_struct = F.struct(*daily_bars.drop("symbol").columns)
        board = (
            top_per_group(daily_bars, ["symbol"], [F.desc("moment")], 2)
            .groupBy("symbol")
            .agg(F.sort_array(F.collect_list(bar_struct), asc=False).alias("days"))
            .selectExpr(
                "symbol",
                *(f"days[0].last_tick.{name} AS {name}" for name in TICK_ORDER),
                "days[0].first_tick.price AS day_open",
                "days[0].high AS day_high",
                "days[0].low AS day_low",
                "get(days, 1).last_tick.price AS previous_close",
                "days",
            )
        )
        txn.supersede(BOARD, board, ["symbol"])

    def result(self) -> DataFrame:
        return self.store.read(BOARD).drop("days", "version")


@dataclass
class SlidingVwap(IncrementalJob):
    """Upserts the volume-weighted average price (VWAP) over sliding windows of ``n_steps`` steps.

    Ticks are pre-aggregated per step, then exploded into their windows. The step must divide a
    day evenly. Late ticks always update their windows.
    """

    step_ms: int = FIVE_MINUTES_MS
    n_steps: int = 3

    def fold(self, batch: DataFrame, txn: Transaction) -> None:
        ticks = ticks_with_valid_moment(
            batch.filter("price > 0 AND volume > 0").filter(is_finite("price"))
        )
        step_totals = ticks.groupBy(
            "symbol", moments.bar_start(self.step_ms).alias("moment")
        ).agg(
            F.expr("count(*) AS n_ticks"),
            F.expr("sum(volume) AS volume"),
            F.expr("sum(price * volume) AS value"),
        )
        updates = (
            step_totals.withColumn(
                "back", explode_distinct_values(range(self.n_steps), "BIGINT")
            )
            .withColumn("start", moments.epoch_ms() - F.col("back") * self.step_ms)
            .withColumn("moment", moments.moment_from_epoch_ms("start"))
            .withColumn(
                "trade_date", F.greatest(moments.date_of(), F.expr(_FIRST_DATE))
            )
            .drop("back", "start")
        )
        upsert_candles(
            txn, PERIODS, merge_candles(updates, ["symbol", "moment", "trade_date"])
        )

    def result(self) -> DataFrame:
        windows = self.store.read(PERIODS)
        return windows.selectExpr(
            "symbol", "moment", "n_ticks", "volume", "value / volume AS vwap"
        )


@dataclass
class JumpAlerts(IncrementalJob):
    """Emits an alert when an in-order tick moves the price by more than ``threshold``.

    Requires input in arrival order. A tick is in order if its ``(moment, deal_id)`` exceeds that of
    all earlier arrivals. The previous in-order tick is therefore a running maximum, which is
    computed in parallel.

    Two kinds of ticks carry over to the next batch. Ticks with the latest arrival time stay
    pending, since more may follow that sort before them. Each symbol's last in-order tick is
    backdated to ``START_OF_TIME_US``, so it has no predecessor and cannot trigger another alert.
    """

    threshold: float = 0.01

    waits_for_clock = True

    def fold(self, batch: DataFrame, txn: Transaction) -> None:
        batch, observation = observe_clocks(batch, "received_at")
        ticks = positive_price_ticks(batch).withColumn(
            "at_us", moments.timestamp_us("received_at")
        )
        ticks = ticks.filter("at_us IS NOT NULL").select("symbol", "at_us", *TICK_ORDER)
        all_ticks = materialize(txn.plus_stored(CARRIED, ticks))
        (clock_us,) = advance_clocks(txn, observation, "received_at")
        # The maximum key is the latest deal; among duplicates, the earliest arrival breaks the tie.
        sort_key = F.expr(
            "struct(moment, deal_id, -at_us AS earliness, -price AS lowness, price)"
        )
        running_max = RunningAggregate(F.max, F.when(F.col("is_due"), sort_key))
        by_arrival = SeriesSpec(["symbol"], ["at_us", *TICK_ORDER])
        arrivals = with_segments(
            all_ticks.distinct(), sample_segment_bounds(all_ticks, by_arrival.order)
        )
        arrivals = arrivals.withColumn("is_due", F.col("at_us") < clock_us)

        is_in_order = F.expr(
            "is_due AND (moment, deal_id) > (before.moment, before.deal_id)"
        )
        alerts_and_pending = (
            with_running_aggregates(
                arrivals, by_arrival, include_own=False, before=running_max
            )
            .withColumn("previous_price", F.when(is_in_order, F.col("before.price")))
            .withColumn("move", simple_return("price", "previous_price"))
            .filter((F.abs("move") > self.threshold) | ~F.col("is_due"))
            .select(*all_ticks.columns, "previous_price", "move")
        )
        latest = series_totals(arrivals, by_arrival, tick=running_max).filter(
            "tick IS NOT NULL"
        )
        seeds = latest.select(
            "symbol", F.lit(START_OF_TIME_US).alias("at_us"), "tick.*"
        )
        seeds = seeds.select(*all_ticks.columns)
        # Materialize the rows for both tables together so they take a single pass over the ticks.
        combined = materialize(
            alerts_and_pending.unionByName(seeds, allowMissingColumns=True)
        )
        txn.append(ALERTS, combined.filter("move IS NOT NULL").drop("at_us"))
        txn.replace(CARRIED, combined.filter("move IS NULL").select(*all_ticks.columns))

    def result(self) -> DataFrame:
        return self.store.read(ALERTS)


def stream_last_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return each symbol's last deal, daily range and previous close."""
    return replay_ticks(spark, data_dir, PriceBoard)


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return each symbol's 15-minute VWAP, sliding every five minutes."""
    return replay_ticks(spark, data_dir, SlidingVwap, columns=[*DEAL_COLUMNS, "volume"])


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return alerts for deals that moved the price by more than 1%."""
    return replay_ticks(spark, data_dir, JumpAlerts)
