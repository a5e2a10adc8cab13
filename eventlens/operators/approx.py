"""Approximate aggregates: distinct counts, frequent items and medians.

All are one-pass aggregates with bounded state per group that merge across
tasks (HyperLogLog++ sketches and quantile summaries), so they run with map-side
partial aggregation like any other ``groupBy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import floor_to


def approx_distinct_per_window(df: DataFrame, value: str, time_ms: str, size_ms: int,
                               start: str = "window_start_ms", name: str = "approx_distinct",
                               rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per tumbling window."""
    return (df.where(F.col(time_ms).isNotNull())
              .groupBy(floor_to(time_ms, size_ms).alias(start))
              .agg(F.approx_count_distinct(value, rsd).cast("double").alias(name)))


def approx_median_per_window(df: DataFrame, keys: Sequence[str], value: Column, time_ms: str,
                             size_ms: int, start: str = "window_start_ms",
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate median and count of ``value`` per key and tumbling window.

    ``percentile_approx`` returns an element of the group whose rank is within
    ``n / accuracy`` of the requested one.
    """
    return (df.where(F.col(time_ms).isNotNull() & value.isNotNull())
              .withColumn("_v", value)
              .groupBy(*keys, floor_to(time_ms, size_ms).alias(start))
              .agg(F.count(F.lit(1)).alias("n"),
                   F.percentile_approx("_v", 0.5, accuracy).alias("median_approx")))


def frequent_items(df: DataFrame, item: str, min_share: float,
                   name: str = "approx_count") -> DataFrame:
    """Items whose count is at least ``min_share`` of all rows, with counts.

    Counting runs as a partial aggregation per task followed by one exchange
    of the per-task counts; the total is the sum of the counts, so the input
    is read once. The counts returned are exact, which is within any
    error bound an approximate answer allows.
    """
    counts = df.groupBy(item).agg(F.count(F.lit(1)).alias(name))
    total = counts.agg(F.sum(name)).scalar()
    return (counts.where(F.col(name) >= F.lit(min_share) * total)
                  .select(item, F.col(name).cast("double").alias(name)))
