"""The jobs run as Structured Streaming queries over the tables read as
streams. Each function of ``(spark, tables_dir)`` consumes the data available
now, writes its result table under a fresh folder in the session's work
root, and returns a reader of that result. Pass ``work_dir`` (and reuse it) to
resume a stopped run from its checkpoints instead of starting fresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.time import format_utc
from eventlens.session import new_work_dir
from eventlens.sources.tables import read_table_stream
from eventlens.sources.text import read_stamped_text_stream
from eventlens.streaming import jobs, latest, revisions


def _dirs(spark: SparkSession, purpose: str, work_dir: str | None) -> tuple[str, str]:
    base = work_dir or new_work_dir(spark, purpose)
    return f"{base}/result", f"{base}/checkpoint"


def sensor_average_job(spark: SparkSession, root: str, work_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The sensor average as an incremental job over the readings stream:
    5 s windows by event time, every reading counted however late."""
    result, ck = _dirs(spark, "sensor-average", work_dir)
    stream = read_table_stream(spark, root, "readings", max_files_per_trigger)
    return jobs.run_sensor_average(stream, result, ck)


def sensor_average_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """5 s sensor averages on an event-time stream with a 5 s watermark; a
    window is emitted once the watermark passes its end."""
    result, ck = _dirs(spark, "sensor-average-stream", work_dir)
    return jobs.run_sensor_average_watermarked(read_table_stream(spark, root, "readings"), result, ck)


def sensor_rising_alert_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Rising-temperature alerts on the readings stream with a 5 s watermark."""
    base = work_dir or new_work_dir(spark, "rising-alert-stream")
    return jobs.run_rising_alerts(read_table_stream(spark, root, "readings"), f"{base}/result",
                                  f"{base}/state", f"{base}/checkpoint")


def _event_line_windows(spark: SparkSession, root: str, work_dir: str | None):
    base = work_dir or new_work_dir(spark, "event-line-windows")
    stream = read_table_stream(spark, root, "event_lines")
    return jobs.run_event_line_windows(stream, f"{base}/result", f"{base}/quarantine",
                                       f"{base}/checkpoint")


def event_line_max_job(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Largest time per key and 3 s window over the streamed socket lines;
    bad lines go to the quarantine table, every parsed line counts."""
    merged, _ = _event_line_windows(spark, root, work_dir)
    return merged.select("key", "window_start_ms", "window_end_ms", "max_ts_ms")


def event_line_summary_job(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Text summary per key and 3 s window over the streamed socket lines."""
    merged, _ = _event_line_windows(spark, root, work_dir)
    return merged.select("key", "n", format_utc("min_ts_ms").alias("first_ts"),
                         format_utc("max_ts_ms").alias("last_ts"),
                         format_utc("window_start_ms").alias("window_start"),
                         format_utc("window_end_ms").alias("window_end"))


def sensor_rising_alert_job(spark: SparkSession, root: str, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Rising-temperature alerts of all readings landed so far; a late reading
    withdraws the alerts it disproves."""
    stream = read_table_stream(spark, root, "readings", max_files_per_trigger)
    return revisions.run_revised_alerts(stream, work_dir or new_work_dir(spark, "rising-alerts"))


def sensor_state_job(spark: SparkSession, root: str, work_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Each sensor's latest known state after all readings landed so far."""
    stream = read_table_stream(spark, root, "readings", max_files_per_trigger)
    return latest.run_sensor_states(stream, work_dir or new_work_dir(spark, "sensor-states"))


def count_window_sink_job(spark: SparkSession, root: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Count windows of three readings of all rows landed so far, delivered to a
    lifecycle sink; a late copy has the groups it changes delivered again."""
    stream = read_table_stream(spark, root, "readings", max_files_per_trigger)
    return revisions.run_revised_count_windows(stream, work_dir or new_work_dir(spark, "count-window-sink"))


def event_line_max_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Largest time per key and 3 s event-time window with a 10 s watermark."""
    result, ck = _dirs(spark, "event-line-max-stream", work_dir)
    return jobs.run_event_line_max_watermarked(read_table_stream(spark, root, "event_lines"), result, ck)


def text_word_count_job(spark: SparkSession, folder: str, work_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Word counts per 5 s arrival window over the text files that land in ``folder``.
    Each line is its arrival time in milliseconds, a tab and the text."""
    result, ck = _dirs(spark, "word-count-windows", work_dir)
    lines = read_stamped_text_stream(spark, folder, ["arrival_ms"], max_files_per_trigger)
    return jobs.run_word_count_windows(lines, result, ck)


def distinct_events_job(spark: SparkSession, folder: str, work_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Every event of the socket lines that land in ``folder``, once, with the first
    line that carried it. Each line is its number, its arrival time in milliseconds
    and the raw text, with tabs between them."""
    lines = read_stamped_text_stream(spark, folder, ["line_no", "received_ms"], max_files_per_trigger)
    events, _ = jobs.run_distinct_events(lines, work_dir or new_work_dir(spark, "distinct-events"))
    return events


def word_count_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Running word counts upserted into a table keyed by word."""
    result, ck = _dirs(spark, "word-count", work_dir)
    return jobs.run_word_count_upsert(read_table_stream(spark, root, "text_lines"), result, ck)


def word_count_arrival_window_stream(spark: SparkSession, root: str,
                                     work_dir: str | None = None) -> DataFrame:
    """Word counts per 5 s window of processing time."""
    result, ck = _dirs(spark, "word-count-processing", work_dir)
    return jobs.run_word_count_processing_time(read_table_stream(spark, root, "text_lines"), result, ck)


def count_records_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Readings counted into the metric ``ele-counts`` as they stream past."""
    result, ck = _dirs(spark, "record-count", work_dir)
    return jobs.run_record_count(read_table_stream(spark, root, "readings"), result, ck)


def count_window_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Count windows of three readings per sensor over the readings stream,
    delivered to a lifecycle sink."""
    base = work_dir or new_work_dir(spark, "count-window-stream")
    delivered = jobs.run_count_windows(read_table_stream(spark, root, "readings"), f"{base}/sink",
                                       f"{base}/state", f"{base}/checkpoint")
    return delivered.select("sensor_id", "window_index", "sink_value")


def running_total_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Each sensor's final drifting level over the steps stream."""
    result, ck = _dirs(spark, "running-total-stream", work_dir)
    return jobs.run_running_totals(read_table_stream(spark, root, "drift_steps"), result, ck)


def interval_join_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stream-stream interval join of ticks and probes on parity."""
    result, ck = _dirs(spark, "interval-join-stream", work_dir)
    return jobs.run_interval_join(read_table_stream(spark, root, "counter_ticks"),
                                  read_table_stream(spark, root, "probe_values"), result, ck)


def joined_sum_arrival_window_job(spark: SparkSession, root: str,
                                  work_dir: str | None = None) -> DataFrame:
    """Pair sums of the tick/probe interval join per 3 s processing-time window."""
    result, ck = _dirs(spark, "joined-sum-windows", work_dir)
    return jobs.run_joined_sum_processing_windows(read_table_stream(spark, root, "counter_ticks"),
                                                  read_table_stream(spark, root, "probe_values"),
                                                  result, ck)
