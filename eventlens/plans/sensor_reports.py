"""Reports that sensor readings feed: even series of averages, spikes, how many sensors
are active at once, and how long a job must wait for late readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.keys import unified_name
from eventlens.functions.time import HOUR_MS, bucket_of, floor_to
from eventlens.operators.event_time import mark_late, watermark_in_force
from eventlens.operators.ordered import Scan, order_buckets, ordered_scan
from eventlens.operators.sequential import with_neighbours
from eventlens.plans.sensors import WINDOW_MS, readings, sensor_average
from eventlens.session import new_work_dir
from eventlens.sinks.tables import write_and_read

_LARGEST = 2 ** 63 - 1


def sensor_series(spark: SparkSession, root: str, longest_gap_ms: int = 600_000, slice_ms: int = 6 * HOUR_MS) -> DataFrame:
    """The 5 s sensor averages as an even series. Windows missing between two averages at most
    ``longest_gap_ms`` apart get the value on the straight line between them and are
    marked ``filled``; longer gaps stay empty.

    An average only needs the one before it if that is no further away than the longest
    gap. So time is cut into slices, and averages near a slice's end stand in the next one
    too; no task holds a sensor's whole history.
    """
    end, value = F.col("window_end_ms"), F.col("avg_temperature")
    averages = sensor_average(spark, root).where("avg_temperature IS NOT NULL AND window_end_ms IS NOT NULL")
    reached = bucket_of(F.try_add(end, F.lit(longest_gap_ms)), slice_ms)
    placed = (averages.withColumn("_own", bucket_of(end, slice_ms))
              .withColumn("_slice", F.explode(F.sequence("_own", F.coalesce(reached, "_own")))))
    before = F.lag(F.struct("window_end_ms", "avg_temperature")).over(Window.partitionBy("sensor_id", "_slice").orderBy("window_end_ms"))
    steps = placed.withColumn("_before", before).where("_slice = _own")
    start, start_value = F.col("_before.window_end_ms"), F.col("_before.avg_temperature")
    first = F.when(F.try_subtract(end, start) <= longest_gap_ms, start + WINDOW_MS).otherwise(end)
    at = steps.withColumn("_at", F.explode(F.sequence(first, end, F.lit(WINDOW_MS).cast("long"))))
    between = start_value + (value - start_value) * ((F.col("_at") - start) / (end - start))
    filled = F.col("_at") < end
    return at.select("sensor_id", F.col("_at").alias("window_end_ms"),
                     F.when(filled, between).otherwise(value).alias("avg_temperature"), filled.alias("filled"))


def sensor_spikes(spark: SparkSession, root: str, work_dir: str | None = None, jump: float = 10.0, reach: int = 2) -> DataFrame:
    """Readings that lie more than ``jump`` degrees from the median of themselves and their
    ``reach`` neighbours on either side. A sensor's first and last ``reach`` readings are
    never spikes, and a spike still counts as a neighbour.

    All readings with a time and a temperature are written to one table, parted by
    whether they are spikes: later jobs read ``readings/spike=false``. Returns the spikes.
    """
    base = work_dir or new_work_dir(spark, "sensor-spikes")
    known = readings(spark, root).where("ts_ms IS NOT NULL AND temperature IS NOT NULL")
    once = known.select("ingest_seq", "sensor_id", "ts_ms", "temperature").distinct()
    judged = with_neighbours(once, ["sensor_id"], ["ts_ms", "ingest_seq"], order_buckets(known, "ts_ms"), "temperature", reach, "_around",
                             rows=known.count())
    whole = ~F.exists("_around", lambda t: t.isNull())
    median = F.when(whole, F.get(F.sort_array("_around"), F.lit(reach)))
    rows = (judged.withColumn("median_temperature", median).drop("_around")
            .withColumn("spike", F.coalesce(F.abs(F.col("temperature") - F.col("median_temperature")) > jump, F.lit(False))))
    rows.write.mode("overwrite").partitionBy("spike").parquet(f"{base}/readings")
    return spark.read.schema(rows.schema).parquet(f"{base}/readings").where("spike").drop("spike")


def peak_active_sensors(spark: SparkSession, root: str, pause_ms: int = 60_000) -> DataFrame:
    """Per UTC hour, the most sensors active at one millisecond and the first such millisecond.
    A sensor is active from the first to the last reading of a session, in which no pause
    is longer than ``pause_ms``.

    Readings are first reduced to one row per sensor and ``pause_ms`` of time, which never
    splits a session. Sessions are then cut at full hours, and each hour is counted by itself
    over at most one row per millisecond, however many sensors there are.
    """
    slots = (readings(spark, root).where("ts_ms IS NOT NULL")
             .groupBy(unified_name("sensor_id").alias("sensor_id"), bucket_of("ts_ms", pause_ms).alias("slot"))
             .agg(F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last")))
    along = Window.partitionBy("sensor_id").orderBy("slot")
    joined = F.try_subtract(F.col("first"), F.lag("last").over(along)) <= pause_ms
    sessions = (slots.withColumn("start", F.when(~F.coalesce(joined, F.lit(False)), F.col("first")))
                .withColumn("start", F.max("start").over(along)).groupBy("sensor_id", "start").agg(F.max("last").alias("end")))
    hours = F.sequence(floor_to("start", HOUR_MS), floor_to("end", HOUR_MS), F.lit(HOUR_MS).cast("long"))
    parts = sessions.withColumn("hour_start_ms", F.explode(hours))
    left = F.try_add(F.least("end", F.try_add("hour_start_ms", F.lit(HOUR_MS - 1))), F.lit(1))
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).alias("by"))
    changes = (parts.select("hour_start_ms", F.inline(F.array(change(F.greatest("start", "hour_start_ms"), 1), change(left, -1))))
               .where("at IS NOT NULL").groupBy("hour_start_ms", "at").agg(F.sum("by").alias("by")))
    active = changes.withColumn("peak_sensors", F.sum("by").over(Window.partitionBy("hour_start_ms").orderBy("at")))
    best = active.groupBy("hour_start_ms").agg(F.max(F.struct("peak_sensors", (-F.col("at")).alias("at"))).alias("best"))
    return best.select("hour_start_ms", "best.peak_sensors", (-F.col("best.at")).alias("peak_ms"))


def watermark_delays(spark: SparkSession, root: str, keep_per_10000: Sequence[int] = (9000, 9900, 9990, 9999, 10000),
                     window_ms: int = WINDOW_MS, work_dir: str | None = None) -> DataFrame:
    """For each wanted share of readings, the shortest watermark delay with which the sensor
    average job keeps that many, and how many it then keeps and drops. Copies count once.

    Every reading has a delay from which on it is kept. These are counted per millisecond,
    and the counts, not the readings, are added up in order.
    """
    landed = readings(spark, root).select("ingest_seq", "ts_ms").where("ts_ms IS NOT NULL")
    seen = mark_late(watermark_in_force(landed, "ingest_seq", "ts_ms", 0, distinct=True), "ts_ms", window_ms)
    behind = F.try_add(F.try_subtract("watermark_ms", "window_end_ms"), F.lit(1))
    needed = F.when(F.col("dropped"), F.coalesce(behind, F.lit(_LARGEST))).otherwise(F.lit(0).cast("long"))
    counts = write_and_read(seen.groupBy(needed.alias("delay_ms")).agg(F.count(F.lit(1)).alias("n")),
                            work_dir or new_work_dir(spark, "watermark-delays"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    added = ordered_scan(counts, [], ["delay_ms"], bucket_of("delay_ms", HOUR_MS), [Scan("kept", "sum", F.col("n"))])
    enough = lambda share: F.when(F.col("kept") * 10_000 >= share * total, F.struct("delay_ms", "kept"))
    picks = added.agg(F.array(*[F.struct(F.lit(share).cast(T.IntegerType()).alias("keep_per_10000"), F.min(enough(share)).alias("at"))
                                for share in keep_per_10000]).alias("picks"))
    return (picks.select(F.inline("picks")).where("at IS NOT NULL")
            .select("keep_per_10000", "at.delay_ms", "at.kept", (F.lit(total) - F.col("at.kept")).alias("dropped")))
