"""Each job against its expected-result SQL, run by DuckDB on the same tables."""

import pytest

from eventlens.plans import counter, drift, event_lines, sensor_reports, sensors, streams, text
from eventlens.plans.expected import expected_names, expected_sql
from tests.sql_check import compare, duck_answer

CASES = [
    (sensors.sensor_average, "sensor_average"),
    (sensors.sensor_average_celsius, "sensor_average_celsius"),
    (sensors.sensor_window_summary, "sensor_window_summary"),
    (sensors.converted_readings, "converted_readings"),
    (sensors.readings_with_event_time, "readings_event_time"),
    (sensors.readings_windows, "readings_windows"),
    (lambda s, r: sensors.sensor_average_preview(s, r, show=False), "sensor_average_preview"),
    (sensors.arrival_window_sum, "arrival_window_sum"),
    (sensors.watermark_trace, "watermark_trace"),
    (sensors.late_readings, "late_readings"),
    (sensors.late_readings_per_sensor_day, "late_readings_per_sensor_day"),
    (sensors.sensor_count_windows, "sensor_count_windows"),
    (event_lines.parse_event_lines_table, "parsed_event_lines"),
    (event_lines.bad_event_lines, "bad_event_lines"),
    (event_lines.event_line_max, "event_line_max"),
    (event_lines.event_line_summary, "event_line_summary"),
    (event_lines.event_line_watermark_trace, "event_line_watermark_trace"),
    (event_lines.event_line_max_on_time, "event_line_max_on_time"),
    (counter.counter_interval_join, "tick_probe_pairs"),
    (counter.ticks_by_parity, "ticks_by_parity"),
    (counter.sequence_like_ticks, "tick_sequence"),
    (counter.probe_value_collection, "probe_value_collection"),
    (counter.ticks_with_side_lines, "ticks_with_side_lines"),
    (counter.global_count_windows, "global_count_windows"),
    (text.tokenized_lines, "tokenized_lines"),
    (text.word_count_total, "word_count_total"),
    (text.text_word_count, "word_count_per_arrival_window"),
    (drift.running_levels, "running_levels"),
    (sensors.count_window_average, "count_window_average"),
    (event_lines.late_event_lines_per_key_hour, "late_event_lines_per_key_hour"),
    (counter.probe_match_summary, "probe_match_summary"),
    (sensors.sensor_sessions, "sensor_sessions"),
    (sensors.clean_readings_job, "clean_readings"),
    (text.trending_words, "trending_words"),
    (sensors.sensor_average_revision_job, "sensor_average_revisions"),
    (sensor_reports.sensor_series, "sensor_series"),
    (sensor_reports.sensor_spikes, "sensor_spikes"),
    (sensor_reports.peak_active_sensors, "peak_active_sensors"),
    (sensor_reports.watermark_delays, "watermark_delays"),
    (counter.readings_with_counter, "readings_with_counter"),
    (event_lines.rescued_event_lines, "rescued_event_lines"),
    (text.word_pairs, "word_pairs"),
]

STREAM_CASES = [
    (streams.sensor_average_job, "sensor_average"),
    (streams.event_line_max_job, "event_line_max"),
    (streams.event_line_summary_job, "event_line_summary"),
    (streams.word_count_stream, "word_count_total"),
    (streams.count_records_stream, "record_count"),
    (streams.count_window_sink_job, "sensor_count_windows"),
    (streams.count_window_stream, "stream_count_windows"),
    (streams.running_total_stream, "final_levels"),
    (streams.interval_join_stream, "tick_probe_pairs"),
    (streams.sensor_state_job, "sensor_states"),
]


def test_every_expected_sql_is_used():
    used = {name for _, name in CASES + STREAM_CASES} | {"tick_lines", "distinct_events"}
    assert set(expected_names()) <= used


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,name", CASES, ids=[n for _, n in CASES])
def test_batch_job_matches_expected_sql(spark, data_root, sub, fn, name):
    root = f"{data_root}/{sub}"
    err = compare(fn(spark, root), duck_answer(expected_sql(name), root))
    assert err is None, err


@pytest.mark.parametrize("fn,name", STREAM_CASES, ids=[n for _, n in STREAM_CASES])
def test_stream_job_matches_expected_sql(spark, data_root, fn, name):
    root = f"{data_root}/odd"
    err = compare(fn(spark, root), duck_answer(expected_sql(name), root))
    assert err is None, err


def test_record_count_job_lines(spark, data_root):
    root = f"{data_root}/odd"
    err = compare(counter.counter_record_count_lines(spark, root),
                  duck_answer(expected_sql("tick_lines"), root))
    assert err is None, err
