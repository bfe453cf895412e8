"""Date and time functions for moments: exchange-local times encoded as ``yyyyMMddHHmmssSSS``.

Moments are integers that sort chronologically and have no time zone. These functions use integer
arithmetic, so results do not depend on the session time zone or ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Extracts the ``HHmmssSSS`` digits from the ``moment`` column.
TIME_OF_DAY_SQL = "moment % 1000000000"

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def is_valid_moment(moment: str = "moment") -> Column:
    """Return true if the value encodes a valid date (years 1 to 9999) and time of day."""
    year, month, day = _calendar_fields_sql(moment)
    is_leap_year = f"{year} % 4 = 0 AND ({year} % 100 != 0 OR {year} % 400 = 0)"
    return F.expr(f"""{year} BETWEEN 1 AND 9999 AND {month} BETWEEN 1 AND 12
        AND {day} BETWEEN 1 AND CASE WHEN {month} = 2 THEN IF({is_leap_year}, 29, 28)
                                     WHEN {month} IN (4, 6, 9, 11) THEN 30 ELSE 31 END
        AND ({moment}) % 1000000000 < 240000000
        AND ({moment}) % 10000000 < 6000000
        AND ({moment}) % 100000 < 60000""")


def month_of(moment: str = "moment") -> Column:
    """Extract the month as a ``yyyyMM`` integer."""
    return F.expr(f"({moment}) div 100000000000")


def day_of(moment: str = "moment") -> Column:
    """Extract the day as a ``yyyyMMdd`` integer, a cheaper grouping key than a date."""
    return F.expr(f"({moment}) div 1000000000")


def hhmm_of(moment: str = "moment") -> Column:
    """Extract the time of day as an ``hhmm`` integer, e.g. 930 for 09:30."""
    return F.expr(f"int(({moment}) div 100000 % 10000)")


def date_of(moment: str = "moment") -> Column:
    """Extract the calendar date."""
    return F.expr(_date_sql(moment))


def time_ms(moment: str = "moment") -> Column:
    """Return the time of day in milliseconds since midnight."""
    return F.expr(_time_ms_sql(moment))


def hhmm_to_ms(hhmm: str) -> Column:
    """Convert an ``hhmm`` time of day to milliseconds since midnight."""
    return F.expr(f"({hhmm}) div 100 * {HOUR_MS} + ({hhmm}) % 100 * {MINUTE_MS}")


def epoch_ms(moment: str = "moment") -> Column:
    """Convert a moment to wall-clock epoch milliseconds, for intervals that may span midnight."""
    return F.expr(_epoch_ms_sql(moment))


def timestamp_of(moment: str = "moment") -> Column:
    """Convert a moment to a ``TIMESTAMP_NTZ``."""
    return F.expr(f"{_EPOCH_SQL} + INTERVAL '0.001' SECOND * {_epoch_ms_sql(moment)}")


def timestamp_us(timestamp: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to wall-clock epoch microseconds."""
    return F.expr(f"(({timestamp}) - {_EPOCH_SQL}) div INTERVAL '0.000001' SECOND")


def timestamp_from_us(us: str) -> Column:
    """Convert epoch microseconds to a ``TIMESTAMP_NTZ``. Inverse of :func:`timestamp_us`."""
    return F.expr(f"{_EPOCH_SQL} + INTERVAL '0.000001' SECOND * ({us})")


def day_number(date: str) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer."""
    return F.expr(_day_number_sql(date))


def moment_from_epoch_ms(ms: str) -> Column:
    """Convert epoch milliseconds to a moment. Inverse of :func:`epoch_ms`."""
    ms_since_midnight = f"pmod({ms}, {DAY_MS})"
    date = f"date_from_unix_date(int((({ms}) - {ms_since_midnight}) div {DAY_MS}))"
    return F.expr(
        f"{_day_number_sql(date)} * 1000000000 + {_time_of_day_sql(ms_since_midnight)}"
    )


def moment_at_time(ms: str, moment: str = "moment") -> Column:
    """Return the moment ``ms`` milliseconds after the start of ``moment``'s day."""
    return F.expr(f"({moment}) div 1000000000 * 1000000000 + {_time_of_day_sql(ms)}")


def bar_start(width_ms: int | str, moment: str = "moment") -> Column:
    """Truncate a moment to the start of its bar. Bars are aligned to midnight each day.

    ``width_ms`` is an integer or a column name.
    """
    if isinstance(width_ms, int):
        if width_ms <= 0:
            raise ValueError(f"A bar's width must be positive, not {width_ms}")
        # Fast path: truncate the digits directly if the width evenly divides a minute or an hour.
        if MINUTE_MS % width_ms == 0:
            return F.expr(f"({moment}) - ({moment}) % 100000 % {width_ms}")
        if HOUR_MS % width_ms == 0 and width_ms % MINUTE_MS == 0:
            encoded_width = width_ms // MINUTE_MS * 100_000
            return F.expr(f"({moment}) - ({moment}) % 10000000 % {encoded_width}")
    return moment_at_time(
        f"{_time_ms_sql(moment)} div ({width_ms}) * ({width_ms})", moment
    )


def in_time_range(time_from: int, time_to: int, moment: str = "moment") -> Column:
    """Return true if the time of day is in ``[time_from, time_to)``, given as ``hhmm``.

    The range does not wrap around midnight, so reversed bounds match no rows.
    """
    time_of_day = f"({moment}) % 1000000000"
    return F.expr(
        f"{time_of_day} >= {time_from * 100_000} AND {time_of_day} < {time_to * 100_000}"
    )


def in_date_range(
    date_from: int | None, date_to: int | None, moment: str = "moment"
) -> Column:
    """Return true if the ``yyyyMMdd`` day is in ``[date_from, date_to)``. None means unbounded."""
    predicates = [
        f"({moment}) {comparison} {day * 1_000_000_000}"
        for comparison, day in ((">=", date_from), ("<", date_to))
        if day is not None
    ]
    return F.expr(" AND ".join(predicates) or "true")


def _calendar_fields_sql(moment: str) -> tuple[str, str, str]:
    return (
        f"(({moment}) div 10000000000000)",
        f"(({moment}) div 100000000000 % 100)",
        f"(({moment}) div 1000000000 % 100)",
    )


def _date_sql(moment: str) -> str:
    # Adding offsets to 1 January cannot raise, even if evaluated before a validity filter.
    year, month, day = _calendar_fields_sql(moment)
    return f"date_add(add_months(make_date(int{year}, 1, 1), int{month} - 1), int{day} - 1)"


def _day_number_sql(date: str) -> str:
    return f"(year({date}) * 10000L + month({date}) * 100 + day({date}))"


def _time_ms_sql(moment: str) -> str:
    return (
        f"(({moment}) div 10000000 % 100 * {HOUR_MS}"
        f" + ({moment}) div 100000 % 100 * {MINUTE_MS} + ({moment}) % 100000)"
    )


def _epoch_ms_sql(moment: str) -> str:
    return f"(unix_date({_date_sql(moment)}) * {DAY_MS}L + {_time_ms_sql(moment)})"


def _time_of_day_sql(ms: str) -> str:
    return (
        f"(({ms}) div {HOUR_MS} * 10000000"
        f" + ({ms}) div {MINUTE_MS} % 60 * 100000 + ({ms}) % {MINUTE_MS})"
    )
