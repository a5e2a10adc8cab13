"""Jobs over sensor readings: windowed averages and summaries, conversions,
event time, watermarks and late readings, rising alerts, count windows and
approximate per-hour statistics.

Defaults follow the sensor job: 5 s event-time windows, 5 s tolerated
disorder, the job's temperature conversion and a 1 s alert hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.keys import unified_name
from eventlens.functions.means import exact_mean
from eventlens.functions.temperature import CONVERSIONS, job_conversion
from eventlens.functions.time import DAY_MS, HOUR_MS, bucket_of, format_utc, utc_day
from eventlens.operators.alerts import rising_alerts
from eventlens.operators.approx import approx_distinct_per_window, approx_median_per_window
from eventlens.operators.event_time import assign_event_time, mark_late, watermark_in_force
from eventlens.operators.ordered import Scan, order_buckets, ordered_scan
from eventlens.operators.sequential import count_windows
from eventlens.operators.transforms import convert_temperature
from eventlens.operators.windows import assign_tumbling_window, window_aggregate
from eventlens.sinks.console import preview
from eventlens.sinks.current import CurrentTable
from eventlens.session import new_work_dir
from eventlens.sinks.tables import write_and_read
from eventlens.sources.tables import read_table

WINDOW_MS = 5_000
DISORDER_MS = 5_000
TRACE_DELAY_MS = 10_000
ALERT_HOLD_MS = 1_000


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings")


def sensor_average(spark: SparkSession, root: str, rule: str = "job",
                   name: str = "avg_temperature", window_ms: int = WINDOW_MS, exact: bool = False) -> DataFrame:
    """Mean converted temperature per sensor and event-time window, stamped
    with the window end. Rows with a null time are ignored; a window whose
    temperatures are all null averages to null; every reading counts, however
    late it arrived. An ``exact`` mean is the same to the last bit however rows are
    partitioned."""
    r = readings(spark, root).select("sensor_id", "ts_ms", "temperature")
    conv = CONVERSIONS[rule](F.col("temperature"))
    agg = window_aggregate(r, ["sensor_id"], "ts_ms", window_ms,
                           [(exact_mean(conv) if exact else F.avg(conv)).alias(name)])
    return agg.select("sensor_id", "window_end_ms", name)


def sensor_average_celsius(spark: SparkSession, root: str) -> DataFrame:
    """The sensor average with a true Fahrenheit-to-Celsius conversion."""
    return sensor_average(spark, root, rule="celsius", name="avg_celsius")


def sensor_window_summary(spark: SparkSession, root: str, window_ms: int = WINDOW_MS) -> DataFrame:
    """Per sensor and window: reading count, earliest and latest time, and the
    window bounds, times rendered in UTC as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    r = readings(spark, root).select("sensor_id", "ts_ms")
    agg = window_aggregate(r, ["sensor_id"], "ts_ms", window_ms,
                           [F.count(F.lit(1)).alias("n"), F.min("ts_ms").alias("_first"),
                            F.max("ts_ms").alias("_last")])
    return agg.select("sensor_id", "n",
                      format_utc("_first").alias("first_ts"), format_utc("_last").alias("last_ts"),
                      format_utc("window_start_ms").alias("window_start"),
                      format_utc("window_end_ms").alias("window_end"))


def converted_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its temperature replaced by the job's conversion."""
    r = readings(spark, root).select("sensor_id", "ts_ms", "ingest_seq", "temperature")
    return convert_temperature(r).select("sensor_id", "ts_ms", "ingest_seq", "converted")


def readings_with_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its event time as a TIMESTAMP, 5 s disorder declared."""
    r = readings(spark, root).select("ingest_seq", "sensor_id", "ts_ms")
    return assign_event_time(r, "ts_ms", "event_time", f"{DISORDER_MS // 1000} seconds") \
        .select("ingest_seq", "sensor_id", "event_time")


def readings_windows(spark: SparkSession, root: str, window_ms: int = WINDOW_MS) -> DataFrame:
    """Each reading with a time, placed in its epoch-aligned window."""
    r = readings(spark, root).select("ingest_seq", "sensor_id", "ts_ms").where(F.col("ts_ms").isNotNull())
    return assign_tumbling_window(r, "ts_ms", window_ms).select(
        "ingest_seq", "sensor_id", "window_start_ms", "window_end_ms")


def sensor_average_preview(spark: SparkSession, root: str, n: int = 20, show: bool = True) -> DataFrame:
    """The first ``n`` rows of the sensor average by window end, then sensor,
    printed to the console."""
    return preview(sensor_average(spark, root), ["window_end_ms", "sensor_id"], n, show)


def arrival_window_sum(spark: SparkSession, root: str, window_ms: int = 3_000) -> DataFrame:
    """Temperatures added up per sensor and window of arrival time (the stand-in
    for processing time); event time plays no part."""
    r = readings(spark, root).select("sensor_id", "arrival_ms", "temperature")
    agg = window_aggregate(r, ["sensor_id"], "arrival_ms", window_ms,
                           [F.sum("temperature").alias("total")])
    return agg.select("sensor_id", "window_start_ms", "window_end_ms", "total")


def sensor_alerts(spark: SparkSession, root: str, hold_ms: int = ALERT_HOLD_MS) -> DataFrame:
    """Rising-temperature alerts: one row per firing, ``(sensor_id, alert_ms,
    message)``. Converted and raw temperatures give the same alerts, since
    the conversion is increasing, so raw values are compared."""
    r = readings(spark, root).select("sensor_id", "ts_ms", "ingest_seq", "temperature")
    return rising_alerts(r, "sensor_id", "ts_ms", "ingest_seq", "temperature", hold_ms)


def alert_count_per_sensor_day(spark: SparkSession, root: str) -> DataFrame:
    """Rising-temperature alerts counted per sensor and UTC day of the alert."""
    a = sensor_alerts(spark, root)
    return (a.groupBy("sensor_id", utc_day("alert_ms").alias("day"))
             .agg(F.count(F.lit(1)).alias("alerts")))


def _distinct_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return readings(spark, root).select("ingest_seq", "sensor_id", "ts_ms")


def watermark_trace(spark: SparkSession, root: str, delay_ms: int = TRACE_DELAY_MS) -> DataFrame:
    """The watermark in force when each reading landed: ``delay_ms`` behind the
    highest event time among earlier arrivals. One row per ``ingest_seq``."""
    r = _distinct_arrivals(spark, root)
    w = watermark_in_force(r, "ingest_seq", "ts_ms", delay_ms, distinct=True)
    return w.select("ingest_seq", "watermark_ms")


def late_readings(spark: SparkSession, root: str, delay_ms: int = DISORDER_MS,
                  window_ms: int = WINDOW_MS) -> DataFrame:
    """For each distinct reading with a time: its window end, the watermark on
    arrival and whether that watermark had already closed its window."""
    r = _distinct_arrivals(spark, root)
    w = watermark_in_force(r, "ingest_seq", "ts_ms", delay_ms, distinct=True)
    marked = mark_late(w.where(F.col("ts_ms").isNotNull()), "ts_ms", window_ms)
    return marked.select("ingest_seq", "sensor_id", "ts_ms", "window_end_ms", "watermark_ms", "dropped")


def sensor_average_revisions(spark: SparkSession, root: str, delay_ms: int = DISORDER_MS,
                             window_ms: int = WINDOW_MS) -> DataFrame:
    """Per sensor and window: how many readings landed after the watermark had closed
    it, the average without them and the average of all. Copies count as readings."""
    r = readings(spark, root).where("ts_ms IS NOT NULL").select("sensor_id", "ingest_seq", "ts_ms", "temperature")
    marked = mark_late(watermark_in_force(r, "ingest_seq", "ts_ms", delay_ms), "ts_ms", window_ms, flag="late")
    converted = job_conversion(F.col("temperature"))
    return marked.groupBy("sensor_id", "window_end_ms").agg(
        F.count_if("late").alias("late_readings"), F.avg(F.when(~F.col("late"), converted)).alias("first_average"),
        F.avg(converted).alias("revised_average"))


def sensor_average_revision_job(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Report every window's first average, then write the revised ones over it. The current
    records of ``averages`` are every window's latest average. Returns the windows that
    late readings touched."""
    base = work_dir or new_work_dir(spark, "average-revisions")
    windows = write_and_read(sensor_average_revisions(spark, root), f"{base}/windows")
    late = windows.where("late_readings > 0")
    averages = CurrentTable(f"{base}/averages", T.StructType.fromDDL(
        "sensor_id string, window_end_ms long, avg_temperature double, day long"), "day")
    report = lambda rows, average: rows.select("sensor_id", "window_end_ms", F.col(average).alias("avg_temperature"),
                                               bucket_of("window_end_ms", DAY_MS).alias("day"))
    averages.revise(0, averages.read(spark, 0), report(windows, "first_average"))
    averages.revise(1, report(late, "first_average"), report(late, "revised_average"))
    return late


def late_readings_per_sensor_day(spark: SparkSession, root: str) -> DataFrame:
    """Readings and late readings per sensor and UTC day of the event time."""
    marked = late_readings(spark, root)
    return (marked.groupBy("sensor_id", utc_day("ts_ms").alias("day"))
                  .agg(F.count(F.lit(1)).alias("readings"),
                       F.count_if(F.col("dropped")).alias("dropped")))


def sensor_count_windows(spark: SparkSession, root: str, size: int = 3) -> DataFrame:
    """Every ``size`` consecutive readings of a sensor in landing order; copies
    count as their own rows. One row per complete group with its
    temperatures and the value 1000 delivered to the sink."""
    r = readings(spark, root).select("sensor_id", "ingest_seq", "temperature")
    w = count_windows(r, ["sensor_id"], ["ingest_seq"], size,
                      order_buckets(r, "ingest_seq"), "temperature", "temperatures")
    return w.withColumn("sink_value", F.lit(1000).cast("int"))


def approx_distinct_sensors_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct sensors per UTC hour of event time."""
    r = readings(spark, root).select("sensor_id", "ts_ms")
    return approx_distinct_per_window(r, "sensor_id", "ts_ms", HOUR_MS,
                                      "hour_start_ms", "approx_sensors")


def approx_window_median_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median converted temperature per sensor and UTC hour."""
    r = readings(spark, root).select("sensor_id", "ts_ms", "temperature")
    m = approx_median_per_window(r, ["sensor_id"], job_conversion(F.col("temperature")),
                                 "ts_ms", HOUR_MS, "hour_start_ms")
    return m.select("sensor_id", "hour_start_ms", "n", "median_approx")


def sensor_sessions(spark: SparkSession, root: str, pause_ms: int = 60_000) -> DataFrame:
    """Each sensor's readings in sessions without a pause above ``pause_ms``, with the
    silence until the sensor's next session (null for its last)."""
    r = readings(spark, root).where("ts_ms IS NOT NULL").select("sensor_id", "ts_ms", "ingest_seq")
    r = r.withColumn("_bucket", order_buckets(r, "ts_ms"))
    order, n = ["ts_ms", "ingest_seq"], r.count()
    before = ordered_scan(r, ["sensor_id"], order, "_bucket", [Scan("_before", "last", F.col("ts_ms"))], exclusive=True, rows=n)
    starts = F.when(F.col("_before").isNull() | (F.col("ts_ms") - F.col("_before") > pause_ms), F.col("ts_ms"))
    placed = ordered_scan(before, ["sensor_id"], order, "_bucket", [Scan("session_start_ms", "max", starts)], rows=n)
    sessions = placed.groupBy("sensor_id", "session_start_ms").agg(
        F.max("ts_ms").alias("session_end_ms"), F.count(F.lit(1)).alias("readings"))
    following = F.lead("session_start_ms").over(Window.partitionBy("sensor_id").orderBy("session_start_ms"))
    return sessions.withColumn("silence_ms", following - F.col("session_end_ms"))


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each landed reading once, with its number of copies, the sensor's name without
    outer spaces and in lower case, and what is missing from it."""
    once = readings(spark, root).groupBy("ingest_seq").agg(
        F.max(unified_name("sensor_id")).alias("sensor_id"), F.max("ts_ms").alias("ts_ms"), F.max("temperature").alias("temperature"),
        F.max("arrival_ms").alias("arrival_ms"), F.count(F.lit(1)).alias("copies"))
    problem = F.when(F.col("ts_ms").isNull(), "missing_time").when(F.col("temperature").isNull(), "missing_temperature")
    return once.withColumn("problem", problem)


def clean_readings_job(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Write the clean readings to one table and those with a problem to another;
    a repeated run replaces both. Returns all of them, read back."""
    base = work_dir or new_work_dir(spark, "clean-readings")
    rows = clean_readings(spark, root)
    good = write_and_read(rows.where("problem IS NULL"), f"{base}/clean")
    return good.unionByName(write_and_read(rows.where("problem IS NOT NULL"), f"{base}/quarantine"))


def count_window_average(spark: SparkSession, root: str, size: int = 3) -> DataFrame:
    """Mean temperature of every complete count window of ``size`` readings per
    sensor in landing order (copies count as rows; null temperatures are left
    out of the mean, which is null when all three are null)."""
    windows = sensor_count_windows(spark, root, size)
    present = F.filter("temperatures", lambda t: t.isNotNull())
    mean = F.aggregate(present, F.lit(0.0), lambda acc, t: acc + t) / F.size(present)
    return windows.select("sensor_id", "window_index",
                          F.when(F.size(present) > 0, mean).alias("mean_temperature"))
