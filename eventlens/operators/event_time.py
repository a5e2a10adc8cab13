"""Event time, watermarks and late rows.

A watermark here is the rule of a bounded-disorder assigner: the highest event
time seen so far minus a tolerated delay, floored at zero before the delay is
subtracted, shared by all keys. In batch the watermark in force when a row
arrives is computed exactly from the arrival order: the running maximum of the
event times of all rows that arrived strictly earlier. A row is late when the
window it belongs to already ended at or before that watermark; a row behind
the watermark whose window is still open is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import event_timestamp, floor_to
from eventlens.operators.ordered import ROWS_PER_GLOBAL_BUCKET, Scan, order_buckets, ordered_scan


def assign_event_time(df: DataFrame, ms_col: str = "ts_ms", name: str = "event_time",
                      delay: str = "5 seconds") -> DataFrame:
    """Add a TIMESTAMP event-time column from epoch milliseconds and declare
    ``delay`` of tolerated disorder on it for downstream windows. In batch the
    declaration is a no-op; on a stream it drives window closing."""
    return df.withColumn(name, event_timestamp(ms_col)).withWatermark(name, delay)


def watermark_in_force(df: DataFrame, arrival_order: str, ts_col: str, delay_ms: int,
                       name: str = "watermark_ms", bucket: Column | None = None,
                       distinct: bool = False, highest: int = 0, rows: int | None = None) -> DataFrame:
    """Add the watermark in force when each row arrived.

    ``watermark = max(0, M) - delay_ms`` where ``M`` is the largest non-null
    ``ts_col`` among rows whose ``arrival_order`` is strictly smaller (0 when
    there is none), or ``highest``, the largest time before these rows, if that is more. Rows sharing an ``arrival_order`` value do not see each
    other, so redelivered copies get their original's watermark.

    The arrival order is cut into slices of about equally many rows; each slice computes its own
    running maximum in parallel and the maxima of earlier slices are carried
    in from a one-row-per-slice summary. With ``distinct=True`` only one row
    per ``arrival_order`` value is kept (redelivered copies collapse); the
    copies share a slice, so this needs no further shuffle. ``rows`` is about how many
    rows ``df`` has, if that is known.
    """
    d = df.withColumn("_wm_slice", order_buckets(df, arrival_order, ROWS_PER_GLOBAL_BUCKET) if bucket is None else bucket)
    scanned = ordered_scan(d, [], [arrival_order], "_wm_slice",
                           [Scan("_max_before", "max", F.col(ts_col))],
                           exclusive=True, frame="range", rows=rows)
    if distinct:
        scanned = scanned.dropDuplicates(["_wm_slice", arrival_order])
    wm = F.greatest(F.coalesce(F.col("_max_before"), F.lit(0)), F.lit(max(0, highest))) - F.lit(delay_ms)
    return scanned.withColumn(name, wm.cast("long")).drop("_max_before", "_wm_slice")


def mark_late(df: DataFrame, ts_col: str, window_ms: int, watermark_col: str = "watermark_ms",
              end: str = "window_end_ms", flag: str = "dropped") -> DataFrame:
    """Add the row's window end and whether the watermark had closed it. A window
    that ends beyond the largest 64-bit time has a null end and is never closed."""
    window_end = F.try_add(floor_to(ts_col, window_ms), F.lit(window_ms))
    closed = F.coalesce(F.col(end) <= F.col(watermark_col), F.lit(False))
    return df.withColumn(end, window_end).withColumn(flag, closed)
