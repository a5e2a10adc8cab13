"""Each key's latest known state, right after every batch however late its rows land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.keys import unified_name
from eventlens.sinks.current import CurrentTable
from eventlens.streaming.runner import run_foreach_batch


def run_sensor_states(readings: DataFrame, base: str, parts: int = 32) -> DataFrame:
    """One row per sensor: its latest time, and the temperature and time of its newest reading
    that has one. At equal times the larger ``ingest_seq`` is newer.

    The states are the current records of ``base/states``, in ``parts`` parts by sensor. A
    batch is reduced to one row per sensor and merged with the states of those sensors. The
    merge takes the larger of two states, so order, copies and replays change nothing.
    """
    spark = readings.sparkSession
    measured = F.when(F.col("temperature").isNotNull(), F.struct("ts_ms", "ingest_seq", "temperature"))
    rows = readings.where("ts_ms IS NOT NULL").select(
        unified_name("sensor_id").alias("sensor_id"), F.col("ts_ms").alias("last_ts_ms"), measured.alias("newest"))
    states = CurrentTable(f"{base}/states", T.StructType.fromDDL(
        "sensor_id string, last_ts_ms long, temperature double, measured_ms long, measured_seq long, part long"), "part")
    latest = lambda some: some.groupBy("sensor_id").agg(F.max("last_ts_ms").alias("last_ts_ms"), F.max("newest").alias("newest"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        landed = latest(batch).persist()
        old = states.read(spark, batch_id).join(landed.select("sensor_id"), "sensor_id", "left_semi")
        known = F.when(F.col("measured_ms").isNotNull(), F.struct(
            F.col("measured_ms").alias("ts_ms"), F.col("measured_seq").alias("ingest_seq"), "temperature"))
        merged = latest(landed.unionByName(old.select("sensor_id", "last_ts_ms", known.alias("newest"))))
        states.revise(batch_id, old, merged.select(
            "sensor_id", "last_ts_ms", "newest.temperature", F.col("newest.ts_ms").alias("measured_ms"),
            F.col("newest.ingest_seq").alias("measured_seq"), F.pmod(F.xxhash64("sensor_id"), F.lit(parts)).alias("part")))
        landed.unpersist()

    run_foreach_batch(rows, per_batch, f"{base}/checkpoint")
    return states.read(spark).select("sensor_id", "last_ts_ms", "temperature", "measured_ms")
