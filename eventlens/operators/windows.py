"""Tumbling time windows and window aggregates.

Windows are epoch-aligned ``[start, start + size)`` in milliseconds; empty
windows produce nothing. In batch the window start is plain integer
arithmetic on the millisecond column, so the aggregate is one partial
``HashAggregate`` per task and one exchange on ``(keys, window)``. On a
stream the grouping uses ``F.window`` on the watermarked event-time column,
which lets the watermark close windows and evict their state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import floor_to, to_millis

START, END = "window_start_ms", "window_end_ms"


def assign_tumbling_window(df: DataFrame, time_ms: str, size_ms: int,
                           start: str = START, end: str = END) -> DataFrame:
    """Add the window bounds of each row; rows with a null time get nulls."""
    s = floor_to(time_ms, size_ms)
    return df.withColumns({start: s, end: s + F.lit(size_ms)})


def window_aggregate(df: DataFrame, keys: Sequence[str], time_ms: str,
                     size_ms: int, aggs: Sequence[Column],
                     event_time: str | None = None) -> DataFrame:
    """Aggregate ``aggs`` per key and tumbling window.

    Returns ``keys..., window_start_ms, window_end_ms, aggs...``. Rows with a
    null time are skipped. On a stream, ``event_time`` names the watermarked
    TIMESTAMP column to window on.
    """
    keys = list(keys)
    if df.isStreaming:
        if event_time is None:
            raise ValueError("a streaming window aggregate needs event_time")
        g = (df.groupBy(*keys, F.window(event_time, f"{size_ms} milliseconds").alias("_w"))
             .agg(*aggs))
        names = [c for c in g.columns if c not in (*keys, "_w")]
        return g.select(*keys, to_millis("_w.start").alias(START),
                        to_millis("_w.end").alias(END), *names)
    g = (df.where(F.col(time_ms).isNotNull())
         .withColumn(START, floor_to(time_ms, size_ms))
         .groupBy(*keys, START).agg(*aggs))
    names = [c for c in g.columns if c not in (*keys, START)]
    return g.select(*keys, START, F.try_add(F.col(START), F.lit(size_ms)).alias(END), *names)
