"""Nightly close: maintain a validated deal ledger and derive official daily prices from it.

For every deal the store keeps the maximum ``version`` and the maximum ``notice``, which makes
ingestion idempotent and independent of batch order. Deals with a version are stored in
``LEDGER``; deals that so far have only a correction notice are stored in ``PENDING_NOTICES``.
"""

from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.functions.numbers import is_finite
from tickbars.operators.corrections import CORRECTION_STRUCT_TYPE, latest_corrections
from tickbars.operators.joins import Lookup
from tickbars.operators.ticks import validate_feed
from tickbars.session import limit_partition_size
from tickbars.sources.deal_files import parse_lines, read_lines_with_position
from tickbars.sources.exports import export_deal_files
from tickbars.sources.scratch import (
    BROADCAST_ROWS,
    materialize_for_join,
    materialize,
    materialize_with_count,
    materialize_split,
)
from tickbars.sources.store import (
    Transaction,
    Store,
    collect_distinct_dates,
    materialize_with_dates,
    create_scratch_store,
)
from tickbars.sources.tables import load

LEDGER = "ledger"
PRICES = "official_prices"
PENDING_NOTICES = "waiting_notices"
QUARANTINE = "quarantine"

# Feed rows have a null file name, so a deal's file records always take precedence over them.
_VERSION_TYPE = (
    "struct<file_name: string, received_at: timestamp_ntz, moment: bigint, price: double,"
    " symbol: string>"
)
_FACT_COLUMNS = ("deal_id", "version", "notice")
_QUARANTINE_COLUMNS = ("origin", "record", "reason")

# Every version has a moment, and Parquet predicate pushdown works on fields, not whole structs.
_IS_PENDING = "version.moment IS NULL"

# Numeric sort key for (moment, deal_id). A struct key would force a sort-based aggregation.
_DEAL_SORT_KEY = f"CAST(moment AS DECIMAL(17, 0)) * {1 << 64} + deal_id"


class _ParsedBatch(NamedTuple):
    """The deal facts and invalid records parsed from a batch of ``n_rows`` input rows."""

    facts: DataFrame
    n_rows: int
    invalid: DataFrame | None = None


@dataclass(frozen=True)
class DealLedger:
    """A persistent ledger of deals validated against the instrument list and trading calendar.

    Both reference tables are read once, when the first deals are validated.
    """

    store: Store
    instruments: DataFrame
    sessions: DataFrame

    def close(
        self,
        feed: DataFrame | None = None,
        input_path: str | None = None,
        corrections: DataFrame | None = None,
    ) -> DataFrame:
        """Ingest a night's feed rows, deal files and corrections; return prices for all dates.

        Only trade dates with changed deals are recomputed. The ledger, prices and quarantined
        records are committed atomically.
        """
        spark = self.store.spark
        batches = []
        # Validation needs no shuffle and provides the row counts used to size the shuffles below.
        with limit_partition_size(spark, 0):
            if feed is not None:
                batches.append(_extract_feed_facts(feed))
            if input_path is not None:
                batches.append(
                    _extract_file_facts(read_lines_with_position(spark, input_path))
                )
        if corrections is not None:
            correction_facts = _select_facts(
                latest_corrections(corrections), notice="notice"
            )
            batches.append(_ParsedBatch(correction_facts, corrections.count()))
        if not batches:
            raise ValueError("Give a feed, a folder of deal files or notices")

        n_incoming = sum(batch.n_rows for batch in batches)
        with limit_partition_size(
            spark, self._rows_with(n_incoming)
        ), self.store.commit() as txn:
            for batch in batches:
                if batch.invalid is not None:
                    _quarantine_records(txn, batch.invalid)
            incoming = _get_latest_facts(
                reduce(lambda a, b: a.union(b), (batch.facts for batch in batches))
            )
            if txn.has(LEDGER):
                self._restate(txn, incoming, n_incoming)
            else:
                self._open(txn, incoming)
        return self.store.read(PRICES)

    def _rows_with(self, n_incoming: int) -> int:
        """Return the combined count of stored fact rows and incoming rows."""
        snapshot = self.store.snapshot()
        if not snapshot.has(LEDGER):
            return n_incoming
        # Reuse the counts in the daily prices, which cover every deal in the ledger.
        deal_counts = snapshot.read(PRICES).selectExpr(
            "n_cancelled + n_held + n_official AS n_rows"
        )
        stored_counts = deal_counts.union(
            snapshot.read(PENDING_NOTICES).select(F.lit(1))
        )
        return n_incoming + (stored_counts.agg(F.sum("n_rows")).first()[0] or 0)

    def _open(self, txn: Transaction, incoming: DataFrame) -> None:
        # Deals with only a correction notice have a null trade date.
        pending = txn.create(LEDGER, self._checked(incoming), by="trade_date")
        txn.append(PENDING_NOTICES, pending.select(*_FACT_COLUMNS))
        txn.append(PRICES, official_prices(txn.read(LEDGER)), by="trade_date")

    def _restate(self, txn: Transaction, incoming: DataFrame, n_incoming: int) -> None:
        stored = (
            txn.read(LEDGER).select(*_FACT_COLUMNS).union(txn.read(PENDING_NOTICES))
        )
        if n_incoming <= BROADCAST_ROWS:
            # Prefilter with a broadcast semi join to avoid shuffling the whole ledger.
            incoming = materialize(incoming)
            incoming_ids = F.broadcast(incoming.select("deal_id"))
            stored = materialize(stored.join(incoming_ids, "deal_id", "semi"))
        changed, affected_dates = materialize_with_dates(
            _get_changed_facts(incoming, stored)
        )
        if not affected_dates and changed.isEmpty():
            return
        # Only previously stored deals have a row to delete, possibly in another date partition.
        superseded = materialize(
            changed.filter("was_stored").select("deal_id", "old_date")
        )
        affected_dates |= collect_distinct_dates(superseded.dropna(), "old_date")
        superseded_ids = materialize_for_join(superseded.select("deal_id"))
        changed = changed.select(*_FACT_COLUMNS)

        pending = txn.read(PENDING_NOTICES).join(superseded_ids, "deal_id", "anti")
        txn.replace(PENDING_NOTICES, pending.union(changed.filter(_IS_PENDING)))
        unchanged = txn.read(LEDGER, affected_dates).join(
            superseded_ids, "deal_id", "anti"
        )
        restated = self._checked(changed.filter("version IS NOT NULL"))
        txn.replace(
            LEDGER, unchanged.unionByName(restated), "trade_date", affected_dates
        )
        txn.replace(
            PRICES,
            official_prices(txn.read(LEDGER, affected_dates)),
            "trade_date",
            affected_dates,
        )

    @cached_property
    def _listed(self) -> Lookup:
        listed = self.instruments.selectExpr(
            "symbol", "expiry_date", "true AS is_listed"
        )
        return Lookup(listed, ["symbol"])

    @cached_property
    def _calendar(self) -> Lookup:
        # Spark uses far less memory for a lookup with an integer join key than with a date key.
        sessions_by_day = self.sessions.groupBy(
            moments.day_number("trade_date").alias("day")
        )
        hours = F.collect_list(F.struct("time_from", "time_to")).alias("hours")
        return Lookup(sessions_by_day.agg(hours), ["day"])

    def _checked(self, facts: DataFrame) -> DataFrame:
        """Build ledger rows by applying corrections and adding the ``status`` and hold reason."""
        is_amended = F.expr("notice.kind = 'amend'") & is_finite("notice.new_price")
        price = F.when(is_amended, F.col("notice.new_price")).otherwise(
            F.col("version.price")
        )
        deals = facts.select(
            *_FACT_COLUMNS, "version.symbol", "version.moment", price.alias("price")
        )
        deals = deals.withColumns(
            {
                "trade_date": moments.date_of(),
                "day": moments.day_of(),
                "hhmm": moments.hhmm_of(),
            }
        )
        deals = self._calendar.join(self._listed.join(deals, "left"), "left")
        hold_reason = """CASE WHEN notice.kind = 'cancel' THEN NULL
                           WHEN is_listed IS NULL THEN 'unlisted'
                           WHEN trade_date > expiry_date THEN 'expired'
                           WHEN exists(hours, h -> hhmm >= h.time_from AND hhmm < h.time_to)
                           THEN NULL ELSE 'outside_sessions' END"""
        status = "IF(notice.kind = 'cancel', 'cancelled', nvl2(held_for, 'held', 'official'))"
        return deals.withColumn("held_for", F.expr(hold_reason)).selectExpr(
            *_FACT_COLUMNS,
            "symbol",
            "moment",
            "price",
            f"{status} AS status",
            "held_for",
            "trade_date",
        )


def official_prices(ledger: DataFrame) -> DataFrame:
    """Compute deal counts by status and OHLC prices of official deals per symbol and trade date."""
    counts = (
        f"count_if(status = '{s}') AS n_{s}" for s in ("cancelled", "held", "official")
    )
    official_filter = "FILTER (WHERE status = 'official')"
    prices = (
        f"min_by(price, deal_order) {official_filter} AS open",
        f"max(price) {official_filter} AS high",
        f"min(price) {official_filter} AS low",
        f"max_by(price, deal_order) {official_filter} AS close",
    )
    deals = ledger.withColumn("deal_order", F.expr(_DEAL_SORT_KEY))
    return deals.groupBy("symbol", "trade_date").agg(*map(F.expr, (*counts, *prices)))


def nightly_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the close on the feed and corrections, then on deal files; return official daily prices."""
    instruments, sessions = (
        load(spark, data_dir, t) for t in ("instruments", "trading_sessions")
    )
    ledger = DealLedger(create_scratch_store(spark), instruments, sessions)
    feed, corrections = (
        load(spark, data_dir, t) for t in ("ticks", "tick_corrections")
    )
    ledger.close(feed, corrections=corrections)
    return ledger.close(input_path=export_deal_files(spark, data_dir, in_order=True))


def _extract_feed_facts(feed: DataFrame) -> _ParsedBatch:
    reject_reason = F.expr("IF(symbol = '', 'no_symbol', problem)")
    rows = validate_feed(feed).withColumn("problem", reject_reason)
    record = F.to_json(F.struct(*rows.drop("moment", "problem").columns))
    observation = Observation()
    invalid = rows.observe(observation, F.count("*").alias("n_rows")).filter(
        "problem IS NOT NULL"
    )
    invalid = materialize(
        invalid.select(F.lit("feed"), record, "problem").toDF(*_QUARANTINE_COLUMNS)
    )
    version = "struct(NULL, received_at, moment, price, symbol)"
    facts = _select_facts(rows.filter("problem IS NULL"), version=version)
    return _ParsedBatch(facts, observation.get["n_rows"], invalid)


def _extract_file_facts(lines: DataFrame) -> _ParsedBatch:
    rejected_text = F.expr("IF(verdict = 'ok', NULL, line_text) AS record")
    required_columns = (
        "file_name",
        "place",
        "deal_id",
        "moment",
        "price",
        "symbol",
        "verdict",
    )
    parsed = parse_lines(lines).select(*required_columns, rejected_text)
    valid, rejected, n_lines = materialize_split(parsed, F.expr("verdict = 'ok'"))
    invalid = rejected.select("file_name", "record", "verdict")
    last_line = F.expr("max(struct(file_name, place, moment, price, symbol)) AS line")
    deals = valid.groupBy("deal_id").agg(last_line)
    version = "struct(line.file_name, NULL, line.moment, line.price, line.symbol)"
    return _ParsedBatch(
        _select_facts(deals, version=version),
        n_lines,
        invalid.toDF(*_QUARANTINE_COLUMNS),
    )


def _select_facts(
    rows: DataFrame, version: str = "NULL", notice: str = "NULL"
) -> DataFrame:
    typed_columns = F.expr(version).cast(_VERSION_TYPE), F.expr(notice).cast(
        CORRECTION_STRUCT_TYPE
    )
    return rows.select("deal_id", *typed_columns).toDF(*_FACT_COLUMNS)


def _get_latest_facts(facts: DataFrame) -> DataFrame:
    return (
        facts.groupBy("deal_id")
        .agg(F.max("version"), F.max("notice"))
        .toDF(*_FACT_COLUMNS)
    )


def _get_changed_facts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest facts for new or changed deals. Both inputs must have one row per deal.

    Adds ``trade_date``, a ``was_stored`` flag and ``old_date``, the deal's previous ledger date.
    """
    old = stored.toDF("deal_id", "old_version", "old_notice").withColumn(
        "was_stored", F.lit(True)
    )
    joined = incoming.join(old, "deal_id", "left")
    latest_columns = {
        name: F.greatest(name, f"old_{name}") for name in ("version", "notice")
    }
    is_unchanged = F.expr("version <=> old_version AND notice <=> old_notice")
    changed = joined.withColumns(latest_columns).filter(~is_unchanged)
    return changed.select(
        *_FACT_COLUMNS,
        moments.date_of("version.moment").alias("trade_date"),
        "was_stored",
        moments.date_of("old_version.moment").alias("old_date"),
    )


def _quarantine_records(txn: Transaction, invalid: DataFrame) -> None:
    """Append invalid records to the quarantine table, deduplicated on ``origin, record, reason``."""
    invalid = invalid.distinct()
    if txn.has(QUARANTINE):
        invalid = materialize(invalid)
        existing = txn.read(QUARANTINE).join(invalid, invalid.columns, "semi")
        invalid, n_new = materialize_with_count(
            invalid.join(existing, invalid.columns, "anti")
        )
        if not n_new:
            return
    txn.append(QUARANTINE, invalid)
