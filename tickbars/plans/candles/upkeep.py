"""Incrementally maintain a stored candle table from tick batches and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.operators.bars import (
    FIVE_MINUTES_MS,
    OHLC,
    merge_sql_exprs,
    partial_candles,
    with_open_close,
)
from tickbars.operators.corrections import apply_tick_corrections, latest_corrections
from tickbars.operators.deliveries import file_batch_number
from tickbars.operators.joins import Lookup
from tickbars.operators.ticks import filter_feed_covering_dates, valid_ticks
from tickbars.sources.deal_files import parse_ticks
from tickbars.sources.store import (
    Transaction,
    Store,
    collect_distinct_dates,
    materialize_with_dates,
    create_scratch_store,
)
from tickbars.sources.tables import load

CANDLES_TABLE = "candles"
N_FILE_BATCHES = 2

_MERGE_KEYS = ["symbol", "moment", "trade_date"]


def upsert_candles(txn: Transaction, table: str, partials: DataFrame) -> None:
    """Upsert partial candles by ``trade_date``. Cost scales with batch size, not table size."""
    txn.upsert(
        table,
        partials,
        "trade_date",
        _MERGE_KEYS,
        merge_sql_exprs(partials.drop(*_MERGE_KEYS).columns),
    )


def merge_ticks(
    txn: Transaction, ticks: DataFrame, width_ms: int = FIVE_MINUTES_MS
) -> None:
    """Aggregate ticks into partial candles and upsert them into the candle table."""
    upsert_candles(txn, CANDLES_TABLE, _partial_candles_with_date(ticks, width_ms))


def merge_tick_batch(
    store: Store, name: str, ticks: DataFrame, width_ms: int = FIVE_MINUTES_MS
) -> None:
    """Idempotently merge a tick batch into the candle table, using ``name`` as the batch ID."""
    with store.commit() as txn:
        merged_batches = txn.marks.get("deliveries", [])
        if name not in merged_batches:
            merge_ticks(txn, ticks, width_ms)
            txn.marks["deliveries"] = [*merged_batches, name]


def restate_candles(
    store: Store,
    feed: DataFrame,
    corrections: DataFrame,
    width_ms: int = FIVE_MINUTES_MS,
) -> DataFrame:
    """Rebuild the stored candles affected by corrections and return those whose prices changed.

    ``feed`` holds the table's uncorrected source ticks and ``corrections`` the full correction
    history. The resulting table matches a full rebuild, so a rerun is a no-op. A candle is
    ``updated``, ``deleted``, or ``restored`` if a correction supersedes the one that deleted it.

    One column-pruned scan finds the affected bars. Only their dates are then reread from the feed
    and the table.
    """
    correction_lookup = Lookup(latest_corrections(corrections), ["deal_id"])
    bar = moments.bar_start(width_ms).alias("bar")
    ticks_to_correct = correction_lookup.join(valid_ticks(feed), "left_semi")
    affected_bars = Lookup(
        ticks_to_correct.select("symbol", bar).distinct(), ["symbol", "bar"]
    )
    dates = collect_distinct_dates(
        affected_bars.rows.select(moments.date_of("bar").alias("trade_date"))
    )
    bar_ticks = affected_bars.join(
        valid_ticks(filter_feed_covering_dates(feed, dates)).select("*", bar),
        "left_semi",
    )
    rebuilt = _partial_candles_with_date(
        apply_tick_corrections(correction_lookup.join(bar_ticks, "left")), width_ms
    )

    with store.commit() as txn:
        stored = affected_bars.join(
            txn.read(CANDLES_TABLE, dates).select("*", bar), "left_semi"
        )
        comparison = _packed(stored, "old").join(
            _packed(rebuilt, "new"), _MERGE_KEYS, "full"
        )
        changed, changed_dates = materialize_with_dates(
            comparison.filter("NOT old <=> new")
        )
        if changed_dates:
            unchanged = txn.read(CANDLES_TABLE, changed_dates).join(
                changed, _MERGE_KEYS, "left_anti"
            )
            updated = changed.filter("new IS NOT NULL").select(*_MERGE_KEYS, "new.*")
            txn.replace(
                CANDLES_TABLE,
                unchanged.unionByName(updated),
                by="trade_date",
                dates=changed_dates,
            )

    price_fields = ("first_tick.price", "high", "low", "last_tick.price")
    return changed.filter(
        " OR ".join(f"NOT old.{field} <=> new.{field}" for field in price_fields)
    ).selectExpr(
        "symbol",
        "moment",
        "IF(new IS NULL, 'deleted', IF(old IS NULL, 'restored', 'updated')) AS change",
        *(
            f"new.{field} AS {name}"
            for field, name in zip(price_fields, OHLC, strict=True)
        ),
        "old.last_tick.price AS old_close",
    )


def candles_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute candle table after merging stored ticks and two deal file batches."""
    store = create_scratch_store(spark)
    merge_tick_batch(store, "stored ticks", valid_ticks(load(spark, data_dir, "ticks")))
    lines = load(spark, data_dir, "tick_lines")
    for batch_number in range(N_FILE_BATCHES):
        batch_lines = lines.filter(file_batch_number(N_FILE_BATCHES) == batch_number)
        merge_tick_batch(store, f"deal files {batch_number}", parse_ticks(batch_lines))
    return with_open_close(store.read(CANDLES_TABLE)).selectExpr(
        "symbol",
        "moment",
        *OHLC,
        "first_tick.moment AS open_moment",
        "first_tick.deal_id AS open_deal_id",
        "last_tick.moment AS close_moment",
        "last_tick.deal_id AS close_deal_id",
        "n_ticks",
    )


def candles_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published five-minute candles changed or deleted by cancellations and amendments."""
    store = create_scratch_store(spark)
    feed = load(spark, data_dir, "ticks")
    merge_tick_batch(store, "stored ticks", valid_ticks(feed))
    return restate_candles(store, feed, load(spark, data_dir, "tick_corrections"))


def _partial_candles_with_date(ticks: DataFrame, width_ms: int) -> DataFrame:
    return partial_candles(ticks, width_ms).withColumn("trade_date", moments.date_of())


def _packed(partials: DataFrame, name: str) -> DataFrame:
    value_struct = F.struct("first_tick", "last_tick", "high", "low", "n_ticks")
    return partials.select(*_MERGE_KEYS, value_struct.alias(name))
