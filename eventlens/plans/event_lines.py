"""Jobs over raw socket lines ``key,time_ms``: parsing, quarantine of bad
lines, 3 s windows per key (largest time, or a text summary), the watermark
trace and the on-time variant that drops late lines.

The watermark here follows the line job's assigner: 10 s behind the highest
time seen, starting from 0, refreshed after every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.lines import is_plain, meant_line
from eventlens.functions.time import HOUR_MS, floor_to, format_utc
from eventlens.operators.event_time import mark_late, watermark_in_force
from eventlens.operators.ordered import ROWS_PER_GLOBAL_BUCKET, order_buckets
from eventlens.operators.transforms import good_events, parse_event_lines, quarantine
from eventlens.operators.windows import window_aggregate
from eventlens.sources.tables import read_table

WINDOW_MS = 3_000
WATERMARK_DELAY_MS = 10_000


def parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line with ``key``, ``ts_ms``, ``bad`` and ``reason``."""
    lines = read_table(spark, root, "event_lines").select("line_no", "line")
    return parse_event_lines(lines)


def parse_event_lines_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per line: ``line_no, key, ts_ms, bad``."""
    return parsed_lines(spark, root).select("line_no", "key", "ts_ms", "bad")


def bad_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines that cannot be parsed, unchanged, with the reason."""
    return quarantine(parsed_lines(spark, root))


def events_max_per_window(events: DataFrame, window_ms: int = WINDOW_MS,
                          event_time: str | None = None) -> DataFrame:
    """Largest time per key and window over parsed events."""
    return window_aggregate(events, ["key"], "ts_ms", window_ms,
                            [F.max("ts_ms").alias("max_ts_ms")], event_time)


def events_summary_per_window(events: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Per key and window: line count, earliest and latest time and the window
    bounds, times rendered in UTC."""
    agg = window_aggregate(events, ["key"], "ts_ms", window_ms,
                           [F.count(F.lit(1)).alias("n"), F.min("ts_ms").alias("_first"),
                            F.max("ts_ms").alias("_last")])
    return render_summary(agg)


def render_summary(agg: DataFrame) -> DataFrame:
    return agg.select("key", "n", format_utc("_first").alias("first_ts"),
                      format_utc("_last").alias("last_ts"),
                      format_utc("window_start_ms").alias("window_start"),
                      format_utc("window_end_ms").alias("window_end"))


def event_line_max(spark: SparkSession, root: str) -> DataFrame:
    """Largest time per key and 3 s window over all parsed lines, however late."""
    return events_max_per_window(good_events(parsed_lines(spark, root)).select("key", "ts_ms"))


def event_line_summary(spark: SparkSession, root: str) -> DataFrame:
    """Text summary per key and 3 s window over all parsed lines."""
    return events_summary_per_window(good_events(parsed_lines(spark, root)).select("key", "ts_ms"))


def _traced(spark: SparkSession, root: str, delay_ms: int) -> DataFrame:
    lines = read_table(spark, root, "event_lines").select("line_no", "line")
    bucket = order_buckets(lines, "line_no", ROWS_PER_GLOBAL_BUCKET)
    events = good_events(parse_event_lines(lines)).select("line_no", "key", "ts_ms")
    return watermark_in_force(events, "line_no", "ts_ms", delay_ms, bucket=bucket, rows=lines.count())


def event_line_watermark_trace(spark: SparkSession, root: str,
                               delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """For each parsed line, the watermark in force when it arrived."""
    return _traced(spark, root, delay_ms).select("line_no", "key", "ts_ms", "watermark_ms")


def event_line_max_on_time(spark: SparkSession, root: str, delay_ms: int = WATERMARK_DELAY_MS,
                           window_ms: int = WINDOW_MS) -> DataFrame:
    """3 s largest time per key with late lines dropped by the watermark; each
    window also reports how many of its lines were kept and dropped."""
    marked = mark_late(_traced(spark, root, delay_ms), "ts_ms", window_ms)
    kept = ~F.col("dropped")
    agg = window_aggregate(marked, ["key"], "ts_ms", window_ms, [
        F.max(F.when(kept, F.col("ts_ms"))).alias("max_ts_ms"),
        F.count_if(kept).alias("kept"),
        F.count_if(F.col("dropped")).alias("dropped"),
    ])
    return agg.select("key", "window_start_ms", "window_end_ms", "max_ts_ms", "kept", "dropped")


def late_event_lines_per_key_hour(spark: SparkSession, root: str, delay_ms: int = WATERMARK_DELAY_MS,
                                  window_ms: int = WINDOW_MS) -> DataFrame:
    """Parsed lines and the lines the 10 s watermark drops from their 3 s
    window, per key and UTC hour of the line's time."""
    marked = mark_late(_traced(spark, root, delay_ms), "ts_ms", window_ms)
    return (marked.groupBy("key", floor_to("ts_ms", HOUR_MS).alias("hour_start_ms"))
                  .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("dropped")).alias("dropped")))


def quarantine_bad_event_lines(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Write the lines that cannot be parsed, with their reason, to a
    quarantine table apart from any results, and return a reader of it."""
    from eventlens.session import new_work_dir
    from eventlens.sinks.tables import write_and_read
    return write_and_read(bad_event_lines(spark, root), work_dir or new_work_dir(spark, "quarantine"))


def rescued_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that hold a key and a time, but that the line job calls bad or reads
    otherwise, as with hyphens or accents in keys: what was meant and what was read."""
    # Plain lines are read as they were meant, all others are not; comparing both readings would split each line many times.
    lines = parsed_lines(spark, root).where(~is_plain("line")).withColumn("meant", meant_line("line"))
    return lines.where(F.col("meant.ts_ms").isNotNull()).select(
        "line_no", "meant.key", "meant.ts_ms", F.col("key").alias("read_key"), F.col("ts_ms").alias("read_ts_ms"))
