"""Parse, validate and filter ticks from the raw feed.

The feed stores ``moment`` as a string. Ticks store it as a number and keep the feed's other
columns. Within a symbol, ticks are ordered by :data:`TICK_ORDER`.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.functions.columns import any_of, covering_ranges, evaluate_once
from tickbars.functions.numbers import is_finite
from tickbars.functions.patterns import matches_start, matches_whole

TICK_ORDER = ("moment", "deal_id", "price")


@dataclass(frozen=True)
class Scope:
    """The symbols, dates (``yyyyMMdd``) and trading hours (``hhmm``) that a job covers.

    Ranges are start-inclusive and end-exclusive. None means no restriction.
    """

    securities: str | None = None
    date_from: int | None = None
    date_to: int | None = None
    time_from: int = 1000
    time_to: int = 1800

    def whole_symbols(self) -> Column:
        """True for symbols that fully match the ``securities`` pattern."""
        return (
            F.lit(True) if self.securities is None else matches_whole(self.securities)
        )

    def symbol_starts(self) -> Column:
        """True for symbols with a prefix that matches the ``securities`` pattern."""
        return (
            F.lit(True) if self.securities is None else matches_start(self.securities)
        )

    def dates(self) -> Column:
        return moments.in_date_range(self.date_from, self.date_to)

    def feed_dates(self) -> Column:
        """Like :meth:`dates`, but on the feed's raw moment strings to allow predicate pushdown."""
        return is_dated(self.date_from, self.date_to)

    def hours(self) -> Column:
        return moments.in_time_range(self.time_from, self.time_to)

    def near_hours(self, widths_ms: Iterable[int], shifts: Iterable[int]) -> Column:
        """True for every tick whose bar could fall within the trading hours after any shift."""
        margin_ms = max(widths_ms, default=0) * (max(map(abs, shifts), default=0) + 1)
        margin_minutes = math.ceil(margin_ms / moments.MINUTE_MS)
        return moments.in_time_range(
            _add_minutes_clamped(self.time_from, -margin_minutes),
            _add_minutes_clamped(self.time_to, margin_minutes),
        )


MAIN_SESSION = Scope(time_from=1000, time_to=1800)
LONG_SESSION = Scope(time_from=1000, time_to=2000)


def is_valid_moment_text(text_col: str, numeric_col: str) -> Column:
    """True if ``text_col`` is 17 ASCII digits and its cast, ``numeric_col``, is a valid moment."""
    # A 17-byte string that parses to >= 10^16 is all digits; only years < 1000 need the regex.
    is_all_digits = F.expr(
        f"""{numeric_col} IS NOT NULL AND octet_length({text_col}) = 17
        AND ({numeric_col} >= 10000000000000000 OR {text_col} RLIKE '[0-9]{{17}}')"""
    )
    return is_all_digits & moments.is_valid_moment(numeric_col)


def validate_feed(feed: DataFrame) -> DataFrame:
    """Add ``problem`` to every feed row: the reason it fails validation, or null if it is valid.

    The original moment is kept as ``moment_text``.
    """
    reject_reason = (
        F.when(F.isnull("symbol"), "no_symbol")
        .when(F.isnull("deal_id"), "no_deal_id")
        .when(~is_valid_moment_text("moment_text", "moment"), "bad_moment")
        .when(~is_finite("price"), "bad_price")
    )
    return _with_numeric_moment(feed).withColumn("problem", reject_reason)


def ticks_with_valid_moment(feed: DataFrame) -> DataFrame:
    """Return the rows with a non-null symbol and a valid moment."""
    parsed = _with_numeric_moment(feed.filter("symbol IS NOT NULL"))
    return parsed.filter(is_valid_moment_text("moment_text", "moment")).drop(
        "moment_text"
    )


def valid_ticks(feed: DataFrame) -> DataFrame:
    """Return the rows with a non-null symbol and deal ID, a valid moment and a finite price."""
    return ticks_with_valid_moment(
        feed.filter("deal_id IS NOT NULL").filter(is_finite("price"))
    )


def positive_price_ticks(feed: DataFrame) -> DataFrame:
    """Return the valid ticks with a positive price, as required for ratios and logarithms."""
    return valid_ticks(feed.filter("price > 0"))


def as_ticks(
    df: DataFrame,
    symbol: str = "symbol",
    ts: str = "ts",
    deal_id: str = "deal_id",
    price: str = "price",
) -> DataFrame:
    """Convert any table with a timestamp, such as the ingest job's output, to valid ticks.

    The arguments name the source columns. Timestamps are truncated to milliseconds, and
    timezone-aware ones are converted to local time in the session time zone.
    """
    typed = df.select(
        F.col(symbol).cast("string").alias("symbol"),
        F.col(ts).try_cast("timestamp_ntz").alias("ts"),
        F.col(deal_id).try_cast("bigint").alias("deal_id"),
        F.col(price).try_cast("double").alias("price"),
    )
    return (
        typed.dropna()
        .filter(is_finite("price") & F.year("ts").between(1, 9999))
        .withColumn("us", moments.timestamp_us("ts"))
        .withColumn("ms", F.expr("(us - pmod(us, 1000)) div 1000"))
        .withColumn("moment", moments.moment_from_epoch_ms("ms"))
        .select("symbol", *TICK_ORDER)
    )


def is_dated(date_from: int | None, date_to: int | None) -> Column:
    """True for feed rows dated in ``[date_from, date_to)``; None means unbounded.

    Comparing the raw string lets Parquet skip the files and row groups of other days.
    """
    predicates = [
        f"moment {comparison} '{min(max(day, 0), 99_999_999):08d}'"
        for comparison, day in ((">=", date_from), ("<", date_to))
        if day is not None
    ]
    return F.expr(" AND ".join(predicates) or "true")


def filter_feed_by_date(
    feed: DataFrame, date_from: int | None, date_to: int | None
) -> DataFrame:
    """Filter the feed to rows dated in ``[date_from, date_to)``."""
    return feed.filter(is_dated(date_from, date_to))


def filter_feed_covering_dates(feed: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Filter the feed to a few date ranges that together cover the given dates."""
    date_keys = (day.year * 10_000 + day.month * 100 + day.day for day in dates)
    return feed.filter(
        any_of(is_dated(first, last + 1) for first, last in covering_ranges(date_keys))
    )


def delay_us() -> Column:
    """Return the microseconds from a tick's moment to its arrival; negative if it arrived early."""
    return moments.timestamp_us("received_at") - moments.epoch_ms() * 1000


def signed_volume() -> Column:
    """Return volume, negated if seller-initiated; 0 for an unknown side or non-positive volume."""
    return F.expr(
        "CASE WHEN volume > 0 AND direction = 'B' THEN volume"
        " WHEN volume > 0 AND direction = 'S' THEN -volume ELSE 0 END"
    )


def last_open_positions() -> Column:
    """Return an aggregate expression for a group's last non-null ``open_pos``."""
    return F.expr(
        "max(IF(open_pos IS NULL, NULL, struct(moment, deal_id, open_pos))).open_pos"
    )


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Drop ``received_at`` and deduplicate on the remaining columns."""
    return ticks.drop("received_at").distinct()


def latest_deal_versions(
    ticks: DataFrame, *extra_cols: str, recency: Sequence[str] = ("received_at",)
) -> DataFrame:
    """Return ``deal_id, moment, price, symbol`` and ``extra_cols`` from each deal's latest row.

    A resent deal may have a different price, time or symbol. Ties on ``recency`` are broken by
    the value columns, in the order listed.
    """
    value_cols = ("moment", "price", "symbol", *extra_cols)
    latest = ticks.groupBy("deal_id").agg(
        F.max(F.struct(*recency, *value_cols)).alias("latest")
    )
    return latest.select("deal_id", *(f"latest.{name}" for name in value_cols))


def join_sessions(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join each row to every calendar session that contains its moment."""
    hhmm = moments.hhmm_of()
    same_day = moments.day_of() == moments.day_number("trade_date")
    return df.join(
        sessions, same_day & (hhmm >= sessions.time_from) & (hhmm < sessions.time_to)
    )


def _add_minutes_clamped(hhmm: int, minutes: int) -> int:
    """Add minutes to an ``hhmm`` time, clamping the result to 00:00-24:00."""
    since_midnight = hhmm // 100 * 60 + min(hhmm % 100, 60) + minutes
    hour, minute = divmod(max(0, min(since_midnight, 24 * 60)), 60)
    return 100 * hour + minute


def _with_numeric_moment(feed: DataFrame) -> DataFrame:
    renamed = feed.withColumnRenamed("moment", "moment_text")
    return renamed.select(
        "*", evaluate_once(moment=F.expr("try_cast(moment_text AS BIGINT)"))
    )
