"""Parsing of ``key,time_ms`` socket lines.

A line is split at every run of characters other than ASCII letters, digits
and underscore (the JVM's ``\\W+``). Token 1 is the key, which may be empty
when the line starts with a delimiter; token 2 must be ASCII digits whose value
fits a signed 64-bit integer and becomes the time; further tokens are ignored.
Minus signs, dots, hyphens and non-ASCII letters are delimiters, so
``a,-5`` parses as ``(a, 5)`` and ``sensor-1,7`` as ``(sensor, 1)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The delimiter class: anything but ASCII letters, digits and underscore.
DELIMITER_PATTERN = "[^A-Za-z0-9_]+"

#: Reasons given to lines that do not parse.
MISSING_TIME = "missing_time"
BAD_TIME = "bad_time"


def _tokens(line: Column) -> Column:
    return F.split(line, DELIMITER_PATTERN)


def parse_line(line: Column | str) -> Column:
    """A struct ``(key, ts_ms, reason)``; ``reason`` is null for a good line.

    Spark's ``split`` keeps a trailing empty token where the JVM's drops it,
    so an empty second token means the line has no second token.
    """
    ln = F.col(line) if isinstance(line, str) else line
    toks = _tokens(ln)
    key = F.get(toks, 0)
    second = F.get(toks, 1)
    as_long = second.try_cast("long")
    missing = second.isNull() | (second == F.lit(""))
    good_digits = second.rlike("^[0-9]+$") & as_long.isNotNull()
    reason = (F.when(missing, F.lit(MISSING_TIME))
              .when(~good_digits, F.lit(BAD_TIME)))
    ok = reason.isNull()
    return F.struct(
        F.when(ok, key).alias("key"),
        F.when(ok, as_long).alias("ts_ms"),
        reason.alias("reason"),
    )


#: What senders put between key and time.
SEPARATORS = ",; \t\r\n"


def meant_line(line: Column | str) -> Column:
    """A struct ``(key, ts_ms)`` of what a line's sender meant: its first two pieces between
    runs of separators, with everything else kept in the key. Both are null unless the
    second piece is a whole number of 64 bits."""
    ln = F.col(line) if isinstance(line, str) else line
    pieces = F.split(F.ltrim(ln, F.lit(SEPARATORS)), f"[{SEPARATORS}]+")
    second = F.get(pieces, 1)
    time = F.when(second.rlike("\\A[0-9]+\\z"), second.try_cast("long"))
    return F.struct(F.when(time.isNotNull(), F.get(pieces, 0)).alias("key"), time.alias("ts_ms"))


def is_plain(line: Column | str) -> Column:
    """Whether a line is a key of ASCII letters, digits and underscores, separators and a whole
    number that ends there. ``parse_line`` reads exactly these lines as they were meant: any
    other line with a meaning has more in its key or something before it."""
    ln = F.col(line) if isinstance(line, str) else line
    return ln.rlike(f"\\A[A-Za-z0-9_]+[{SEPARATORS}]+[0-9]+([{SEPARATORS}]|\\z)")
