"""Millisecond time arithmetic that does not depend on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000

#: 2^63 microseconds, the reach of a TIMESTAMP, in whole milliseconds.
LAST_TIMESTAMP_MS = 9_223_372_036_854_775

#: Rendering used by the window summaries.
SUMMARY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_to(ms: Column | str, size_ms: int) -> Column:
    """Epoch-aligned start of the ``size_ms`` bucket holding ``ms``.

    ``ms - pmod(ms, size)`` is exact integer arithmetic and floors for
    negative times too.
    """
    if size_ms < 1:
        raise ValueError("size_ms must be at least 1")
    m = _c(ms)
    return m - F.pmod(m, F.lit(size_ms))


def bucket_of(ms: Column | str, size_ms: int) -> Column:
    """Index of the ``size_ms`` bucket holding ``ms`` (floor division)."""
    return (floor_to(ms, size_ms) / F.lit(size_ms)).cast("long")


def within_timestamps(ms: Column | str) -> Column:
    """``ms``, or null where no TIMESTAMP can hold that time (about 290,000
    years from the epoch, as when a sender gives nanoseconds)."""
    m = _c(ms)
    return F.when(m.between(-LAST_TIMESTAMP_MS, LAST_TIMESTAMP_MS), m)


def event_timestamp(ms: Column | str) -> Column:
    """The UTC instant ``ms`` milliseconds after the epoch (a TIMESTAMP), null
    beyond the range of that type."""
    return F.timestamp_millis(within_timestamps(ms))


def utc_day(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond time, null beyond the range of
    timestamps."""
    return F.date_from_unix_date(bucket_of(within_timestamps(ms), DAY_MS).cast("int"))


def format_utc(ms: Column | str, pattern: str = SUMMARY_TIME_FORMAT) -> Column:
    """Render epoch milliseconds in UTC, whatever the session zone.

    Adding the milliseconds to a zone-less epoch keeps the arithmetic free of
    any zone rule. A time that no timestamp can hold gives null.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.date_format(F.timestamp_add("MILLISECOND", within_timestamps(ms), epoch), pattern)


def to_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a TIMESTAMP (truncating microseconds)."""
    return F.unix_millis(_c(ts))
