"""Jobs on tables small enough to answer by hand."""

import datetime as dt
import random

from pyspark.sql import functions as F

from eventlens.functions.lines import DELIMITER_PATTERN, meant_line, parse_line
from eventlens.functions.time import HOUR_MS
from eventlens.plans import counter, event_lines, sensor_reports, sensors, streams, text
from eventlens.sources.tables import SCHEMAS


def tables(spark, folder, **rows):
    for name, own in rows.items():
        spark.createDataFrame(own, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def answer(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_clean_readings(spark, tmp_path):
    twice = (" S1 ", 5, 1.0, 7, 1)
    root = tables(spark, tmp_path, readings=[twice, twice, ("a", None, 2.0, 8, 2), ("a", 3, None, 9, 3)])
    got = sensors.clean_readings_job(spark, root, f"{root}/job").select("ingest_seq", "sensor_id", "copies", "problem")
    assert answer(got) == [(1, "s1", 2, None), (2, "a", 1, "missing_time"), (3, "a", 1, "missing_temperature")]


def test_sensor_sessions(spark, tmp_path):
    times = [0, 1000, 61_000, 200_000]
    root = tables(spark, tmp_path, readings=[("s", t, 1.0, t, i) for i, t in enumerate(times)])
    got = sensors.sensor_sessions(spark, root).select("session_start_ms", "session_end_ms", "readings", "silence_ms")
    assert answer(got) == [(0, 61_000, 3, 139_000), (200_000, 200_000, 1, None)]


def test_alerts_per_day_and_window_averages(spark, tmp_path):
    root = tables(spark, tmp_path, readings=[("s", 0, 10.0, 0, 1), ("s", 100, 11.0, 1, 2), ("s", 1200, 12.0, 2, 3), ("s", 1300, None, 3, 4)])
    assert answer(sensors.alert_count_per_sensor_day(spark, root)) == [("s", dt.date(1970, 1, 1), 2)]
    assert answer(sensors.count_window_average(spark, root)) == [("s", 0, 11.0)]


def test_late_lines_per_hour_with_the_largest_time(spark, tmp_path):
    lines = ["a,20000000", "a,1000", "broken", "b,9223372036854775807", "b,20000000"]
    root = tables(spark, tmp_path, event_lines=[(i, line, i) for i, line in enumerate(lines)])
    last = 2 ** 63 - 1
    hour = last - last % HOUR_MS
    assert answer(event_lines.late_event_lines_per_key_hour(spark, root)) == [
        ("a", 0, 1, 1), ("a", 5 * HOUR_MS, 1, 0), ("b", 5 * HOUR_MS, 1, 1), ("b", hour, 1, 0)]
    got = {(r.key, r.max_ts_ms, r.kept, r.dropped) for r in event_lines.event_line_max_on_time(spark, root).collect()}
    assert got == {("a", 20_000_000, 1, 0), ("a", None, 0, 1), ("b", last, 1, 0), ("b", None, 0, 1)}


def test_trending_words(spark, tmp_path):
    root = tables(spark, tmp_path, text_lines=[(1, "a " * 6 + "b c", 5), (2, "a " * 9 + "b " * 5 + "c", HOUR_MS + 5)])
    assert answer(text.trending_words(spark, root)) == [
        (0, 1, "a", 6, 0), (0, 2, "b", 1, 0), (0, 3, "c", 1, 0), (HOUR_MS, 1, "b", 5, 1), (HOUR_MS, 2, "a", 9, 6)]


def test_probe_matches(spark, tmp_path):
    ticks = [(1, 2, 0), (2, 4, 60_000), (3, 3, 0), (4, 6, 120_001)]
    root = tables(spark, tmp_path, counter_ticks=ticks, probe_values=[(7, 10, 60_000), (8, 5, 500_000), (9, None, 0)])
    assert answer(counter.probe_match_summary(spark, root)) == [(7, 2, 26, 1, 2), (8, 0, None, None, None)]


def series(*values, sensor="s", step=1000):
    """Readings of one sensor, ``step`` ms apart, in landing order."""
    return [(sensor, i * step, v, i, i) for i, v in enumerate(values)]


def test_series_fills_short_gaps_on_a_line(spark, tmp_path):
    fahrenheit = lambda converted: 32 + converted * 5 / 9
    rows = [("s", 0, fahrenheit(10), 0, 1), ("s", 15_000, fahrenheit(40), 0, 2), ("s", 700_000, 32.0, 0, 3), ("s", 720_000, None, 0, 4)]
    root = tables(spark, tmp_path, readings=rows)
    got = [(r.window_end_ms, round(r.avg_temperature, 6), r.filled) for r in sensor_reports.sensor_series(spark, root, slice_ms=7_000).collect()]
    assert sorted(got) == [(5000, 10, False), (10_000, 20, True), (15_000, 30, True), (20_000, 40, False), (705_000, 0, False)]


def test_spikes_but_not_lasting_changes(spark, tmp_path):
    lasting = series(70.0, 70.0, 70.0, 90.0, 90.0, 90.0, sensor="b")
    rows = series(70.0, 71.0, 110.0, 72.0, 71.0) + [(s, t, v, a, 10 + i) for s, t, v, a, i in lasting]
    root = tables(spark, tmp_path, readings=rows + rows[:3])
    assert answer(sensor_reports.sensor_spikes(spark, root, f"{root}/job")) == [(2, "s", 2000, 110.0, 71.0)]
    assert spark.read.parquet(f"{root}/job/readings/spike=false").count() == 10
    none = tables(spark, tmp_path / "none", readings=[])
    assert answer(sensor_reports.sensor_spikes(spark, none, f"{none}/job")) == []


def test_peak_of_active_sensors(spark, tmp_path):
    rows = [("A ", 0, 1.0, 0, 1), ("a", 50, 1.0, 0, 2), ("b", 50, 1.0, 0, 3), ("b", 90, 1.0, 0, 4), ("c", 2 ** 63 - 1, 1.0, 0, 5)]
    through = [("d", HOUR_MS - 1 + i * 60_000, 1.0, 0, 10 + i) for i in range(122)]
    last = 2 ** 63 - 1
    root = tables(spark, tmp_path, readings=rows + through)
    assert sorted(answer(sensor_reports.peak_active_sensors(spark, root))) == [
        (0, 2, 50), (HOUR_MS, 1, HOUR_MS), (2 * HOUR_MS, 1, 2 * HOUR_MS), (3 * HOUR_MS, 1, 3 * HOUR_MS), (last - last % HOUR_MS, 1, last)]


def test_watermark_delay_that_keeps_a_share(spark, tmp_path):
    root = tables(spark, tmp_path, readings=[("s", t, 1.0, i, i) for i, t in enumerate([1000, 12_000, 12_001, 2000, 6000])])
    delays = lambda r: answer(sensor_reports.watermark_delays(spark, r, [6000, 8000, 10_000]))
    assert sorted(delays(root)) == [(6000, 0, 3, 2), (8000, 2002, 4, 1), (10_000, 7002, 5, 0)]
    assert delays(tables(spark, tmp_path / "none", readings=[])) == []


def test_counter_value_in_force(spark, tmp_path):
    times = [1500, 1700, 999, 61_501, None]
    root = tables(spark, tmp_path, counter_ticks=[(1, 7, 1000), (2, 8, 1500), (3, 9, 1500)],
                  readings=[("s", t, 1.0, i, i) for i, t in enumerate(times)] + [("s", 1500, 1.0, 9, 0)])
    assert answer(counter.readings_with_counter(spark, root)) == [
        (0, "s", 1500, 3, 9, 0), (1, "s", 1700, 3, 9, 200), (2, "s", 999, None, None, None), (3, "s", 61_501, None, None, None),
        (4, "s", None, None, None, None)]


def test_rescued_lines(spark, tmp_path):
    lines = ["pump-7,5", " a,5", "a,5", "a;5 ok", "a,-5", "a,1.5", "", "a", "é,9223372036854775808"]
    root = tables(spark, tmp_path, event_lines=[(i, line, i) for i, line in enumerate(lines)])
    assert answer(event_lines.rescued_event_lines(spark, root)) == [(0, "pump-7", 5, "pump", 7), (1, "a", 5, None, None)]


def test_rescued_lines_are_those_whose_two_readings_differ(spark, tmp_path):
    pick = random.Random(5)
    # Made up for the test: lines of a few telling characters, some twice, one missing.
    lines = ["".join(pick.choices("aZ_05,; \t\r\n-.é", k=pick.randrange(9))) for _ in range(4000)]
    lines += [*lines[:50], None, "a,9223372036854775807", "a,9223372036854775808", "a-b,9223372036854775807", "a-b,9223372036854775808"]
    root = tables(spark, tmp_path, event_lines=[(i // 2, line, i) for i, line in enumerate(lines)])
    both = spark.read.parquet(f"{root}/event_lines.parquet").select("line_no", meant_line("line").alias("m"), parse_line("line").alias("p"))
    differs = F.col("p.reason").isNotNull() | (F.col("m.key") != F.col("p.key")) | (F.col("m.ts_ms") != F.col("p.ts_ms"))
    want = both.where(F.col("m.ts_ms").isNotNull() & differs).select("line_no", "m.*", "p.key", "p.ts_ms")
    got = event_lines.rescued_event_lines(spark, root)
    assert answer(got) == answer(want) and 50 < got.count() < 2000
    # Which lines these are is known without splitting each of them as the line job does.
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert DELIMITER_PATTERN not in plan[plan.index("Filter"):]


def test_word_pairs(spark, tmp_path):
    root = tables(spark, tmp_path, text_lines=[(i, "new york", i) for i in range(10)] + [(10, "a " * 11, 10), (11, " ", 11)])
    assert answer(text.word_pairs(spark, root)) == [("a", "a", 10, 10 * 31 / 121), ("new", "york", 10, 10 * 31 / 100)]


def test_sensor_states_after_every_batch_and_a_restart(spark, tmp_path):
    state = lambda: answer(streams.sensor_state_job(spark, root, f"{tmp_path}/job", max_files_per_trigger=1))
    land = lambda *rows: spark.createDataFrame(rows, SCHEMAS["readings"]).coalesce(1).write.mode("append").parquet(f"{root}/readings.parquet")
    root = tables(spark, tmp_path, readings=[("S", 5, 70.0, 0, 1)])
    land(("s ", 9, None, 0, 2), ("t", 3, None, 0, 3), ("t", None, 1.0, 0, 4))
    assert state() == [("s", 9, 70.0, 5), ("t", 3, None, None)]
    land(("s", 7, 72.0, 0, 5), ("s", 5, 99.0, 0, 6))
    assert state() == [("s", 9, 72.0, 7), ("t", 3, None, None)]
