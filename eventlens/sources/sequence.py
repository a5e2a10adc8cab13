"""The counter sequence: 1, 2, 3, ... with one value per fixed period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def counter_sequence(spark: SparkSession, n: int, t0_ms: int, period_ms: int = 500,
                     num_partitions: int | None = None) -> DataFrame:
    """Rows ``value = v, ts_ms = t0 + (v - 1) * period`` for ``v`` in 1..n.

    ``spark.range`` splits the range over partitions without gaps or repeats.
    """
    return (spark.range(1, n + 1, numPartitions=num_partitions)
                 .select(F.col("id").alias("value"),
                         (F.lit(t0_ms) + (F.col("id") - 1) * F.lit(period_ms)).alias("ts_ms")))


def counter_sequence_stream(spark: SparkSession, rows_per_second: int = 2,
                            period_ms: int = 500) -> DataFrame:
    """The same sequence as an unbounded stream from the rate source.

    The rate source counts from 0, so ``value = id + 1``; the time is the
    source's own timestamp.
    """
    return (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
                 .select((F.col("value") + 1).alias("value"),
                         F.unix_millis("timestamp").alias("ts_ms")))


def resumable_sequence_stream(spark: SparkSession, t0_ms: int, period_ms: int = 500, rows_per_batch: int = 1_000) -> DataFrame:
    """The sequence of ``counter_sequence`` as a stream that a stopped query continues without a
    gap or a repeat: every micro-batch holds the next ``rows_per_batch`` values, and
    the query's checkpoint says which came last, whatever the clock did meanwhile."""
    values = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch)
              .option("advanceMillisPerBatch", rows_per_batch * period_ms).option("startTimestamp", t0_ms).load())
    return values.select((F.col("value") + 1).alias("value"), (F.lit(t0_ms) + F.col("value") * F.lit(period_ms)).alias("ts_ms"))
