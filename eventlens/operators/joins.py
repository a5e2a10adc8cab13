"""Interval join: pairs of rows with equal keys whose times lie within a
bounded distance, both bounds inclusive.

An equi-join on a low-cardinality key (such as value parity) would put each
key's rows into one task and compare all pairs. The batch join therefore adds
a time bucket of width ``upper - lower`` to the join key: each left row
falls in exactly one bucket and each right row is expanded to the one or two
buckets its range ``[t - upper, t - lower]`` touches (put the larger side left), so every matching pair
meets in exactly one bucket and is found once. The exact bounds are then a
residual filter.

A burst can put half of all rows into one bucket. Time is therefore also cut where
the left rows lie dense, into ranges of about equally many of them. A right row goes to
the ranges of its bucket that its time can reach, so a burst is joined by many tasks, and
right rows are copied only to ranges full of left rows near them.

On streams the same bucketed condition runs as Spark's stream-stream join with
watermarks on both sides, which expires buffered rows once no future match is
possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import bucket_of
from eventlens.operators.ordered import order_cuts

_B, _R = "_join_bucket", "_join_range"


def _bucket_width(lower_ms: int, upper_ms: int) -> int:
    if upper_ms < lower_ms:
        raise ValueError("upper bound must not be below the lower bound")
    return max(1, upper_ms - lower_ms)


def _reachable_buckets(right_ms: str, lower_ms: int, upper_ms: int) -> Column:
    """One row per bucket in which a left row could match this right row."""
    width, t = _bucket_width(lower_ms, upper_ms), F.col(right_ms)
    return F.explode(F.sequence(bucket_of(t - F.lit(upper_ms), width), bucket_of(t - F.lit(lower_ms), width)))


def interval_join(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
                  left_ms: str, right_ms: str, lower_ms: int, upper_ms: int, rows_per_range: int = 100_000) -> DataFrame:
    """Inner join where keys are equal and
    ``left_ms + lower_ms <= right_ms <= left_ms + upper_ms``.

    ``left`` and ``right`` must not share column names. ``left_key`` and
    ``right_key`` are expressions over their own side. Rows with a null key
    or time match nothing. Returns all columns of both sides.
    """
    width = _bucket_width(lower_ms, upper_ms)
    timed = left.where(F.col(left_ms).isNotNull())
    range_of = order_cuts(timed, left_ms, rows_per_range)
    lb = (timed.withColumn("_jk_l", left_key)
               .withColumns({_B: bucket_of(left_ms, width), _R: range_of(F.col(left_ms))}))
    start = F.col(_B + "_r") * F.lit(width)
    first = F.greatest(start, F.col(right_ms) - F.lit(upper_ms))
    last = F.least(start + F.lit(width - 1), F.col(right_ms) - F.lit(lower_ms))
    rb = (right.where(F.col(right_ms).isNotNull())
               .withColumn("_jk_r", right_key)
               .withColumn(_B + "_r", _reachable_buckets(right_ms, lower_ms, upper_ms))
               .withColumns({"_first": first, "_last": last})
               .withColumn(_R + "_r", F.explode(F.sequence(range_of(F.col("_first")), range_of(F.col("_last")))))
               .drop("_first", "_last"))
    cond = ((lb["_jk_l"] == rb["_jk_r"]) & (lb[_B] == rb[_B + "_r"]) & (lb[_R] == rb[_R + "_r"])
            & (rb[right_ms] >= lb[left_ms] + F.lit(lower_ms))
            & (rb[right_ms] <= lb[left_ms] + F.lit(upper_ms)))
    joined = lb.join(rb, cond, "inner")
    return joined.drop("_jk_l", "_jk_r", _B, _B + "_r", _R, _R + "_r")


def stream_interval_join(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
                         left_ts: str, right_ts: str, left_ms: str, right_ms: str,
                         lower_ms: int, upper_ms: int) -> DataFrame:
    """The interval join for two streams.

    Both sides must carry a watermark on their TIMESTAMP event-time columns
    ``left_ts`` / ``right_ts``. The time-range condition is stated on those
    columns so Spark can derive when buffered rows expire; the bucket key
    spreads each key's state over many partitions.
    """
    width = _bucket_width(lower_ms, upper_ms)
    lb = left.withColumn("_jk_l", left_key).withColumn(_B, bucket_of(left_ms, width))
    rb = (right.withColumn("_jk_r", right_key)
               .withColumn(_B + "_r", _reachable_buckets(right_ms, lower_ms, upper_ms)))
    lo = F.expr(f"INTERVAL {int(lower_ms)} MILLISECONDS") if lower_ms else None
    hi = F.expr(f"INTERVAL {int(upper_ms)} MILLISECONDS") if upper_ms else None
    low_bound = lb[left_ts] + lo if lo is not None else lb[left_ts]
    high_bound = lb[left_ts] + hi if hi is not None else lb[left_ts]
    cond = ((lb["_jk_l"] == rb["_jk_r"]) & (lb[_B] == rb[_B + "_r"])
            & (rb[right_ts] >= low_bound) & (rb[right_ts] <= high_bound)
            & (rb[right_ms] >= lb[left_ms] + F.lit(lower_ms))
            & (rb[right_ms] <= lb[left_ms] + F.lit(upper_ms)))
    return lb.join(rb, cond, "inner").drop("_jk_l", "_jk_r", _B, _B + "_r")
