"""Maintain a table with one current row per deal, upserted from deal files and corrections.

The table is partitioned by trade date, and a merge rewrites only partitions with changed deals.
Each row stores the deal as reported alongside its latest correction (the ``notice`` column), so a
later correction can supersede an earlier one, even a cancellation. :func:`current_deals` returns
the deals with their corrections applied.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.operators.corrections import (
    CORRECTION_KINDS,
    CORRECTION_STRUCT_TYPE,
    apply_tick_corrections,
    latest_corrections,
)
from tickbars.operators.ticks import latest_deal_versions, valid_ticks
from tickbars.sources.deal_files import parse_ticks, read_lines_with_position
from tickbars.sources.exports import export_deal_files
from tickbars.sources.scratch import materialize_for_join, materialize
from tickbars.sources.store import (
    Transaction,
    Store,
    collect_distinct_dates,
    create_scratch_store,
)
from tickbars.sources.tables import load

DEALS_TABLE = "deals"
QUARANTINE_TABLE = "notices_set_aside"


def overwrite_deals(store: Store, ticks: DataFrame) -> None:
    """Overwrite the table with the most recently received version of each deal in the feed."""
    with store.commit() as txn:
        txn.replace(
            DEALS_TABLE, _get_latest_versions(ticks, "received_at"), by="trade_date"
        )


def current_deals(store: Store) -> DataFrame:
    """Return non-cancelled deals with amendments applied, and each amendment's ``correction_id``."""
    deals = apply_tick_corrections(store.read(DEALS_TABLE))
    return deals.select(
        "deal_id", "symbol", "moment", "price", "volume", "notice.correction_id"
    )


def upsert_deal_files(store: Store, input_path: str) -> DataFrame:
    """Upsert a directory of deal files, keeping each deal's last record by file name and position.

    Returns every deal with its ``status``: ``kept``, ``inserted``, ``confirmed`` (the files match
    the stored symbol, moment and price) or ``updated``. The upsert is idempotent.
    Corrections quarantined for an unknown deal are applied when that deal is inserted.
    """
    lines = read_lines_with_position(store.spark, input_path)
    incoming = materialize(
        _get_latest_versions(parse_ticks(lines), "file_name", "place")
    )
    status = """CASE WHEN old IS NULL THEN 'inserted'
                     WHEN old.symbol = symbol AND old.moment = moment AND old.price = price
                     THEN 'confirmed' ELSE 'updated' END"""
    with store.commit() as txn:
        existing = txn.read(DEALS_TABLE)
        # Semi-join on the incoming IDs first, so a small batch does not shuffle the whole table.
        matched = materialize(
            existing.join(
                materialize_for_join(incoming.select("deal_id")), "deal_id", "semi"
            )
        )
        old_rows = matched.select("deal_id", F.struct("*").alias("old"))
        merged = incoming.join(old_rows, "deal_id", "left").withColumns(
            {"status": F.expr(status), "notice": F.col("old.notice")}
        )
        merged = _apply_pending_notices(txn, merged)
        outdated = merged.filter("status = 'updated'").select(
            "deal_id", "old.trade_date"
        )
        current = merged.filter("status != 'confirmed'").select(*incoming.columns)
        _replace_rows(txn, materialize_for_join(outdated), current)

    unmatched = existing.join(
        materialize_for_join(matched.select("deal_id")), "deal_id", "left_anti"
    )
    unmatched = unmatched.withColumn("status", F.lit("kept"))
    columns = ("deal_id", "symbol", "moment", "price", "status")
    return merged.select(*columns).union(unmatched.select(*columns))


def apply_corrections(store: Store, corrections: DataFrame) -> None:
    """Apply corrections idempotently, regardless of delivery order.

    Corrections of an unknown kind or for an unknown deal are deduplicated and quarantined with
    the reason.
    """
    with store.commit() as txn:
        incoming = latest_corrections(corrections).withColumnRenamed(
            "notice", "arrived"
        )
        matched = materialize(txn.read(DEALS_TABLE).join(incoming, "deal_id"))
        to_update = matched.filter(
            "notice IS NULL OR notice.correction_id < arrived.correction_id"
        )
        updated = to_update.withColumn("notice", F.col("arrived")).drop("arrived")
        _replace_rows(txn, outdated=updated, current=updated)

        has_known_kind = F.coalesce(F.col("kind").isin(*CORRECTION_KINDS), F.lit(False))
        reason = F.when(~has_known_kind, "unknown_kind").when(
            F.isnull("found"), "unknown_deal"
        )
        rejected = (
            corrections.join(
                matched.selectExpr("deal_id", "true AS found"), "deal_id", "left"
            )
            .select(*corrections.columns, reason.alias("set_aside_for"))
            .dropna(subset="set_aside_for")
            .distinct()
        )
        if txn.has(QUARANTINE_TABLE):
            rejected = rejected.join(
                txn.read(QUARANTINE_TABLE), "correction_id", "left_anti"
            )
        txn.append(QUARANTINE_TABLE, rejected)


def tick_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed files into the stored ticks and return one current row per deal."""
    store = _stored_feed(spark, data_dir)
    return upsert_deal_files(store, export_deal_files(spark, data_dir, in_order=True))


def tick_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored deals after applying the exchange's cancellations and amendments."""
    store = _stored_feed(spark, data_dir)
    apply_corrections(store, load(spark, data_dir, "tick_corrections"))
    return current_deals(store)


def _stored_feed(spark: SparkSession, data_dir: str) -> Store:
    store = create_scratch_store(spark)
    overwrite_deals(store, valid_ticks(load(spark, data_dir, "ticks")))
    return store


def _get_latest_versions(ticks: DataFrame, *recency: str) -> DataFrame:
    """Return the latest version of each deal in the table's schema, with a null ``notice``."""
    return latest_deal_versions(ticks, "volume", recency=recency).withColumns(
        {
            "notice": F.lit(None).cast(CORRECTION_STRUCT_TYPE),
            "trade_date": moments.date_of(),
        }
    )


def _apply_pending_notices(txn: Transaction, deals: DataFrame) -> DataFrame:
    """Attach pending corrections to their deals and remove them from the quarantine table."""
    if not txn.has(QUARANTINE_TABLE):
        return deals
    quarantined = txn.read(QUARANTINE_TABLE)
    pending = quarantined.filter("set_aside_for = 'unknown_deal'")
    invalid = quarantined.filter("set_aside_for != 'unknown_deal'")
    txn.replace(
        QUARANTINE_TABLE,
        invalid.unionByName(pending.join(deals, "deal_id", "left_anti")),
    )
    joined = deals.join(
        latest_corrections(pending).toDF("deal_id", "waited"), "deal_id", "left"
    )
    return joined.withColumn("notice", F.coalesce("notice", "waited")).drop("waited")


def _replace_rows(txn: Transaction, outdated: DataFrame, current: DataFrame) -> None:
    """Delete outdated rows and insert current ones, reading only partitions with deletions."""
    dates = collect_distinct_dates(outdated)
    unchanged = txn.read(DEALS_TABLE, dates).join(outdated, "deal_id", "left_anti")
    txn.replace(
        DEALS_TABLE, unchanged.unionByName(current), by="trade_date", dates=dates
    )
