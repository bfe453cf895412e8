"""Daily and cumulative correlation history for each pair."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.operators.bars import FIVE_MINUTES_MS, close_bars
from tickbars.operators.deliveries import quantile_cuts
from tickbars.operators.pair_sums import running_sums, span_sums, with_correlation
from tickbars.operators.ticks import (
    LONG_SESSION,
    filter_feed_by_date,
    positive_price_ticks,
    valid_ticks,
)
from tickbars.operators.tiles import PAIR_KEYS
from tickbars.sources.scratch import materialize
from tickbars.sources.store import Transaction, Store, create_scratch_store
from tickbars.sources.tables import load

HISTORY_TABLE = "correlation_history"
STATE_TABLE = "pair_sums"
LATE_TICKS_TABLE = "late_ticks"


def extend_history(
    store: Store, feed: DataFrame, until_day: int | None = None, width_ms: int = 30_000
) -> None:
    """Incrementally append each pair's cumulative correlation for unprocessed days.

    Processes the feed up to ``until_day`` (exclusive, ``yyyyMMdd``); those days must be complete.
    Previously processed days contribute only through the stored pair sums. History, sums and
    progress are committed atomically, so an interrupted or repeated call never counts a day twice.
    Late ticks for processed days cannot be added to the sums and go to ``LATE_TICKS_TABLE``.
    """
    with store.commit() as txn:
        next_day = txn.marks.get("next_day", 0)
        _report_late_ticks(txn, feed, next_day)
        ticks = valid_ticks(filter_feed_by_date(feed, next_day, until_day)).filter(
            LONG_SESSION.hours()
        )
        pair_sums = txn.plus_stored(
            STATE_TABLE, _daily_sums(close_bars(ticks, [width_ms]))
        )
        flags = {
            "has_grown": F.col("n_returns")
            > F.lag("n_returns", default=0).over(_pair_window()),
            "is_latest": F.lead("trade_date").over(_pair_window()).isNull(),
        }
        cumulative = materialize(
            running_sums(pair_sums, PAIR_KEYS, "trade_date").withColumns(flags)
        )

        new_days = cumulative.filter(moments.day_number("trade_date") >= next_day)
        correlations = with_correlation(new_days.filter("has_grown"))
        txn.append(
            HISTORY_TABLE,
            correlations.select(*PAIR_KEYS, "trade_date", "n_returns", "corr"),
        )
        last_day = new_days.agg(F.max(moments.day_number("trade_date"))).first()[0]
        if last_day is not None:
            txn.replace(STATE_TABLE, cumulative.filter("is_latest").drop(*flags))
            txn.marks["next_day"] = last_day + 1


def daily_correlations(
    bars: DataFrame, threshold: float = 0.5, min_returns: int = 10
) -> DataFrame:
    """Return each pair's daily correlation alongside its previous defined daily correlation.

    ``is_break`` flags a change greater than ``threshold`` between two days that both have at least
    ``min_returns`` returns.
    """
    correlations = with_correlation(_daily_sums(bars)).dropna(subset="corr")
    previous = F.lag(F.struct("trade_date", "n_returns", "corr")).over(_pair_window())
    return correlations.withColumn("before", previous).selectExpr(
        *PAIR_KEYS,
        "trade_date",
        "n_returns",
        "corr",
        "before.trade_date AS previous_date",
        "before.corr AS previous_corr",
        f"""before IS NOT NULL AND least(n_returns, before.n_returns) >= {min_returns}
            AND abs(corr - before.corr) > {threshold} AS is_break""",
    )


def correlation_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each pair's cumulative correlation by day in two incremental, stateful batches."""
    store = create_scratch_store(spark)
    feed = load(spark, data_dir, "ticks")
    for until_day in (*quantile_cuts(valid_ticks(feed), moments.day_of(), 2), None):
        extend_history(store, feed, until_day)
    return store.read(HISTORY_TABLE)


def daily_correlation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's daily correlation of five-minute returns and flag correlation breaks."""
    ticks = positive_price_ticks(load(spark, data_dir, "ticks"))
    return daily_correlations(close_bars(ticks, [FIVE_MINUTES_MS]))


def _report_late_ticks(txn: Transaction, feed: DataFrame, next_day: int) -> None:
    """Record ticks for processed days that arrived after the watermark, then advance it."""
    if watermark := txn.marks.get("received_until"):
        feed = feed.filter(f"received_at > TIMESTAMP_NTZ '{watermark}'")
    late_ticks = valid_ticks(filter_feed_by_date(feed, None, next_day)).filter(
        LONG_SESSION.hours()
    )
    txn.append(LATE_TICKS_TABLE, late_ticks)
    txn.marks["received_until"] = (
        feed.selectExpr("string(max(received_at))").first()[0] or watermark
    )


def _daily_sums(bars: DataFrame) -> DataFrame:
    """Compute pair sums per day. Spans consist of whole days, so each day is in exactly one."""
    return span_sums(bars, by=["trade_date"])


def _pair_window() -> WindowSpec:
    return Window.partitionBy(*PAIR_KEYS).orderBy("trade_date")
