import os
import time

from pyspark.sql import functions as F

from eventlens.operators.alerts import rising_alerts
from eventlens.operators.sequential import count_windows
from eventlens.plans import counter, event_lines, sensors, streams, text
from eventlens.sources.tables import SCHEMAS, read_folder_stream, read_table
from eventlens.sources.text import read_text_stream
from eventlens.streaming import jobs, revisions
from tests.conftest import rows_of


def land(df, folder, parts, order):
    """Write ``df`` into ``folder`` as ``parts`` parquet files, one per slice
    of ``order``, each landing after the previous one."""
    df = df.withColumn("_slice", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"])
                                                     .Window.orderBy(order)))
    for i in range(1, parts + 1):
        df.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def test_count_windows_stream_restart(spark, data_root, scratch):
    r = read_table(spark, f"{data_root}/sf0.001", "readings")
    first, rest = r.where("ingest_seq <= 4000"), r.where("ingest_seq > 4000")
    landing = os.path.join(scratch, "landing")
    land(first, landing, 2, "ingest_seq")
    sink, st, ck = (os.path.join(scratch, p) for p in ("sink", "state", "ck"))
    jobs.run_count_windows(read_folder_stream(spark, landing, SCHEMAS["readings"], 1), sink, st, ck)
    land(rest, landing, 2, "ingest_seq")
    got = jobs.run_count_windows(read_folder_stream(spark, landing, SCHEMAS["readings"], 1), sink, st, ck)
    expected = count_windows(r, ["sensor_id"], ["ingest_seq"], 3, F.floor(F.col("ingest_seq") / 500),
                             "temperature", "temperatures")
    cols = ["sensor_id", "window_index", "temperatures"]
    assert rows_of(got, cols) == rows_of(expected, cols)
    assert {x.sink_value for x in got.collect()} == {1000}


def test_running_totals_stream_restart(spark, data_root, scratch):
    steps = read_table(spark, f"{data_root}/odd", "drift_steps")
    landing, res, ck = (os.path.join(scratch, p) for p in ("landing", "res", "ck"))
    land(steps.where("step_seq % 2 = 0"), landing, 2, "step_seq")
    jobs.run_running_totals(read_folder_stream(spark, landing, SCHEMAS["drift_steps"], 1), res, ck)
    land(steps.where("step_seq % 2 = 1"), landing, 2, "step_seq")
    got = jobs.run_running_totals(read_folder_stream(spark, landing, SCHEMAS["drift_steps"], 1), res, ck)
    exp = steps.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("steps"),
                                         (F.lit(65.0) + F.coalesce(F.sum("step"), F.lit(0.0))).alias("final_level"))
    assert rows_of(got, ["sensor_id", "steps", "final_level"]) == rows_of(exp, ["sensor_id", "steps", "final_level"])


def test_word_counts_stream_equals_batch(spark, data_root, scratch):
    root = f"{data_root}/odd"
    lines = read_table(spark, root, "text_lines")
    landing, res, ck = (os.path.join(scratch, p) for p in ("landing", "res", "ck"))
    land(lines, landing, 3, "line_id")
    got = jobs.run_word_count_upsert(read_folder_stream(spark, landing, SCHEMAS["text_lines"], 1), res, ck)
    assert rows_of(got, ["word", "count"]) == rows_of(text.word_count_total(spark, root), ["word", "count"])
    res2, ck2 = os.path.join(scratch, "res2"), os.path.join(scratch, "ck2")
    windows = jobs.run_word_count_windows(read_folder_stream(spark, landing, SCHEMAS["text_lines"], 1), res2, ck2)
    cols = ["word", "window_start_ms", "window_end_ms", "count"]
    assert rows_of(windows, cols) == rows_of(text.text_word_count(spark, root), cols)


def test_interval_join_stream_equals_batch(spark, data_root, scratch):
    root = f"{data_root}/sf0.01"
    t_land, p_land = os.path.join(scratch, "t"), os.path.join(scratch, "p")
    land(read_table(spark, root, "counter_ticks"), t_land, 3, "tick_id")
    land(read_table(spark, root, "probe_values"), p_land, 1, "probe_id")
    got = jobs.run_interval_join(read_folder_stream(spark, t_land, SCHEMAS["counter_ticks"], 1),
                                 read_folder_stream(spark, p_land, SCHEMAS["probe_values"], 1),
                                 os.path.join(scratch, "res"), os.path.join(scratch, "ck"))
    cols = ["tick_id", "probe_id", "value_sum"]
    assert rows_of(got, cols) == rows_of(counter.counter_interval_join(spark, root), cols)


def test_event_line_job_with_restart(spark, data_root, scratch):
    root = f"{data_root}/odd"
    lines = read_table(spark, root, "event_lines")
    landing, res, bad, ck = (os.path.join(scratch, p) for p in ("landing", "res", "bad", "ck"))
    land(lines.where("line_no <= 5000"), landing, 2, "line_no")
    jobs.run_event_line_windows(read_folder_stream(spark, landing, SCHEMAS["event_lines"], 1), res, bad, ck)
    land(lines.where("line_no > 5000"), landing, 2, "line_no")
    merged, quarantined = jobs.run_event_line_windows(
        read_folder_stream(spark, landing, SCHEMAS["event_lines"], 1), res, bad, ck)
    cols = ["key", "window_start_ms", "window_end_ms", "max_ts_ms"]
    assert rows_of(merged, cols) == rows_of(event_lines.event_line_max(spark, root), cols)
    assert rows_of(quarantined, ["line_no", "line", "reason"]) == rows_of(
        event_lines.bad_event_lines(spark, root), ["line_no", "line", "reason"])


def test_sensor_average_job_counts_late_rows(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    r = read_table(spark, root, "readings")
    landing, res, ck = (os.path.join(scratch, p) for p in ("landing", "res", "ck"))
    land(r, landing, 3, "ingest_seq")
    got = jobs.run_sensor_average(read_folder_stream(spark, landing, SCHEMAS["readings"], 1), res, ck)
    cols = ["sensor_id", "window_end_ms", "avg_temperature"]
    assert rows_of(got, cols) == rows_of(sensors.sensor_average(spark, root), cols)


def test_record_count_stream_counts_each_batch_once(spark, data_root, scratch):
    r = read_table(spark, f"{data_root}/sf0.001", "readings")
    landing, res, ck = (os.path.join(scratch, p) for p in ("landing", "res", "ck"))
    land(r.where("ingest_seq <= 3000"), landing, 2, "ingest_seq")
    jobs.run_record_count(read_folder_stream(spark, landing, SCHEMAS["readings"], 1), res, ck)
    land(r.where("ingest_seq > 3000"), landing, 1, "ingest_seq")
    got = jobs.run_record_count(read_folder_stream(spark, landing, SCHEMAS["readings"], 1), res, ck)
    assert got.first().n == r.count()


def test_line_ingest_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # Made-up socket lines, including a trailing carriage return.
    batches = [["a,1\r", "", "  b 2"], ["c,3", "tail\r"]]
    res, ck = os.path.join(scratch, "res"), os.path.join(scratch, "ck")
    for i, batch in enumerate(batches):
        with open(os.path.join(landing, f"lines-{i}.txt"), "w", newline="") as fh:
            fh.write("".join(x + "\n" for x in batch))
        got = jobs.run_line_ingest(read_text_stream(spark, landing, 1), res, ck)
    assert sorted(r.value for r in got.collect()) == sorted(["a,1", "", "  b 2", "c,3", "tail"])


def test_alert_stream_matches_batch_on_ordered_input(spark, scratch):
    rows = []
    seq = 0
    for k, vals in {"a": [10, 11, 12, 12, 9, 10, 11, 11, 11, 8], "b": [5, 6, 6, 6, 6, 7, 7, 7, 2, 3]}.items():
        for i, v in enumerate(vals):
            seq += 1
            rows.append((k, 1000 + i * 700, float(v), 0, seq))
    rows.append(("z", 10 ** 6, 0.0, 0, seq + 1))
    df = spark.createDataFrame(rows, "sensor_id string, ts_ms bigint, temperature double, arrival_ms bigint, ingest_seq bigint")
    landing = os.path.join(scratch, "landing")
    land(df, landing, 3, "ingest_seq")
    got = jobs.run_rising_alerts(read_folder_stream(spark, landing, SCHEMAS["readings"], 1),
                                 os.path.join(scratch, "res"), os.path.join(scratch, "st"),
                                 os.path.join(scratch, "ck"))
    assert rows_of(got, ["sensor_id", "alert_ms"]) == rows_of(rising_alerts(df), ["sensor_id", "alert_ms"])


def test_rate_sequence_stream(spark, scratch):
    from eventlens.sources.sequence import counter_sequence_stream
    q = (counter_sequence_stream(spark).writeStream.format("memory").queryName("sequence_probe")
         .option("checkpointLocation", os.path.join(scratch, "ck")).start())
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.sql("select count(*) from sequence_probe").first()[0] < 4:
            time.sleep(0.5)
    finally:
        q.stop()
    rows = spark.sql("select value, ts_ms from sequence_probe order by value").collect()
    assert len(rows) >= 4
    assert [r.value for r in rows] == list(range(1, len(rows) + 1))
    assert all(b.ts_ms - a.ts_ms == 500 for a, b in zip(rows, rows[1:]))


def test_alert_stream_restart_keeps_state(spark, scratch):
    seq = 0
    rows = []
    for k, vals in {"a": [10, 11, 11, 12, 9, 10, 13, 13, 7, 8, 9], "b": [1, 2, 3, 4, 5, 4, 6, 6, 6, 6, 7]}.items():
        for i, v in enumerate(vals):
            seq += 1
            rows.append((k, 2000 + i * 600, float(v), 0, seq))
    schema = "sensor_id string, ts_ms bigint, temperature double, arrival_ms bigint, ingest_seq bigint"
    df = spark.createDataFrame(rows, schema)
    closing = spark.createDataFrame([("z", 10 ** 6, 0.0, 0, seq + 1)], schema)
    landing, res, st, ck = (os.path.join(scratch, p) for p in ("landing", "res", "st", "ck"))
    land(df.where("ts_ms < 5000"), landing, 2, "ingest_seq")
    jobs.run_rising_alerts(read_folder_stream(spark, landing, SCHEMAS["readings"], 1), res, st, ck)
    land(df.where("ts_ms >= 5000").unionByName(closing), landing, 2, "ingest_seq")
    got = jobs.run_rising_alerts(read_folder_stream(spark, landing, SCHEMAS["readings"], 1), res, st, ck)
    assert rows_of(got, ["sensor_id", "alert_ms"]) == rows_of(rising_alerts(df), ["sensor_id", "alert_ms"])


def test_text_and_console_stream_sinks(spark, scratch):
    from eventlens.sinks.console import console_stream
    from eventlens.sinks.text import write_text_stream
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for i, batch in enumerate([["x 1", "y 2"], ["z 3"]]):
        with open(os.path.join(landing, f"part-{i}.txt"), "w") as fh:
            fh.write("".join(line + "\n" for line in batch))
    out = os.path.join(scratch, "out")
    q = write_text_stream(read_text_stream(spark, landing, 1), out, os.path.join(scratch, "ck1"))
    q.processAllAvailable()
    q.stop()
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["x 1", "y 2", "z 3"]
    q = console_stream(read_text_stream(spark, landing, 1), os.path.join(scratch, "ck2"))
    q.processAllAvailable()
    q.stop()
    assert q.exception() is None


def test_interval_join_stream_restart(spark, data_root, scratch):
    root = f"{data_root}/sf0.01"
    ticks = read_table(spark, root, "counter_ticks")
    t_land, p_land = os.path.join(scratch, "t"), os.path.join(scratch, "p")
    res, ck = os.path.join(scratch, "res"), os.path.join(scratch, "ck")
    land(read_table(spark, root, "probe_values"), p_land, 1, "probe_id")
    land(ticks.where("tick_id <= 3000"), t_land, 2, "tick_id")
    jobs.run_interval_join(read_folder_stream(spark, t_land, SCHEMAS["counter_ticks"], 1),
                           read_folder_stream(spark, p_land, SCHEMAS["probe_values"], 1), res, ck)
    land(ticks.where("tick_id > 3000"), t_land, 2, "tick_id")
    got = jobs.run_interval_join(read_folder_stream(spark, t_land, SCHEMAS["counter_ticks"], 1),
                                 read_folder_stream(spark, p_land, SCHEMAS["probe_values"], 1), res, ck)
    cols = ["tick_id", "probe_id", "value_sum"]
    assert rows_of(got, cols) == rows_of(counter.counter_interval_join(spark, root), cols)


def test_word_count_upsert_restart(spark, data_root, scratch):
    root = f"{data_root}/odd"
    lines = read_table(spark, root, "text_lines")
    landing, res, ck = (os.path.join(scratch, p) for p in ("landing", "res", "ck"))
    land(lines.where("line_id <= 3000"), landing, 2, "line_id")
    jobs.run_word_count_upsert(read_folder_stream(spark, landing, SCHEMAS["text_lines"], 1), res, ck)
    land(lines.where("line_id > 3000"), landing, 2, "line_id")
    got = jobs.run_word_count_upsert(read_folder_stream(spark, landing, SCHEMAS["text_lines"], 1), res, ck)
    assert rows_of(got, ["word", "count"]) == rows_of(text.word_count_total(spark, root), ["word", "count"])


def test_lifecycle_writer_on_a_stream(spark, data_root, scratch):
    import json
    from eventlens.sinks.lifecycle import JsonLinesWriter
    from eventlens.streaming.runner import run_foreach
    probes = read_table(spark, f"{data_root}/sf0.001", "probe_values")
    landing = os.path.join(scratch, "landing")
    land(probes, landing, 2, "probe_id")
    sink = os.path.join(scratch, "sink")
    run_foreach(read_folder_stream(spark, landing, SCHEMAS["probe_values"], 1), JsonLinesWriter(sink),
                os.path.join(scratch, "ck"))
    records = []
    for name in os.listdir(sink):
        with open(os.path.join(sink, name)) as fh:
            records += [json.loads(x) for x in fh]
    assert sorted(r["probe_id"] for r in records) == sorted(r.probe_id for r in probes.collect())


def test_sensor_average_job_restart_with_late_rows(spark, data_root, scratch):
    root = f"{data_root}/odd"
    r = read_table(spark, root, "readings")
    landing, res, ck = (os.path.join(scratch, p) for p in ("landing", "res", "ck"))
    # Newer event times land first; the older half arrives after a restart.
    median = r.approxQuantile("ts_ms", [0.5], 0.0)[0]
    land(r.where(F.col("ts_ms") >= median), landing, 2, "ingest_seq")
    jobs.run_sensor_average(read_folder_stream(spark, landing, SCHEMAS["readings"], 1), res, ck)
    land(r.where((F.col("ts_ms") < median) | F.col("ts_ms").isNull()), landing, 2, "ingest_seq")
    got = jobs.run_sensor_average(read_folder_stream(spark, landing, SCHEMAS["readings"], 1), res, ck)
    cols = ["sensor_id", "window_end_ms", "avg_temperature"]
    assert rows_of(got, cols) == rows_of(sensors.sensor_average(spark, root), cols)


def _stream_of(spark, folder, name, batches):
    """A stream of ``name`` that takes one of ``batches`` at a time, in order."""
    for n, rows in enumerate(batches):
        part = os.path.join(folder, f"{n}-tmp")
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(part)
        os.makedirs(os.path.join(folder, "landing"), exist_ok=True)
        file = next(x for x in os.listdir(part) if x.endswith(".parquet"))
        target = os.path.join(folder, "landing", f"{n}.parquet")
        os.rename(os.path.join(part, file), target)
        os.utime(target, (1_000_000 + n, 1_000_000 + n))
    return read_folder_stream(spark, os.path.join(folder, "landing"), SCHEMAS[name], 1)


def test_a_nanosecond_time_does_not_stop_the_max_stream(spark, scratch):
    lines = [[(1, "a,1000", 1), (2, "a,1777852800000000000", 2), (3, "a,2000", 3)], [(4, "b,60000", 4)], [(5, "b,61000", 5)]]
    got = jobs.run_event_line_max_watermarked(_stream_of(spark, scratch, "event_lines", lines),
                                              os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    assert ("a", 0, 2000) in {(r.key, r.window_start_ms, r.max_ts_ms) for r in got.collect()}


def test_readings_behind_the_watermark_raise_no_alert(spark, scratch):
    reading = lambda ts, value, seq: ("s", ts, value, seq, seq)
    batches = [[reading(0, 1.0, 1), reading(100, 2.0, 2), reading(20_000, 1.0, 3)],
               [reading(500, 1.5, 4), reading(600, 3.0, 5)], [reading(60_000, 0.5, 6)]]
    got = jobs.run_rising_alerts(_stream_of(spark, scratch, "readings", batches), os.path.join(scratch, "out"),
                                 os.path.join(scratch, "state"), os.path.join(scratch, "ck"))
    assert [r.alert_ms for r in got.collect()] == [1100]


def test_late_rows_revise_alerts_and_count_windows(spark, scratch):
    reading = lambda ts, value, seq: ("s", ts, value, seq, seq)
    batches = [[reading(0, 1.0, 1), reading(100, 2.0, 3), reading(3000, 3.0, 4)], [reading(500, 1.5, 2), ("t", 0, 1.0, 9, 9)]]
    stream = _stream_of(spark, scratch, "readings", batches)
    everything = spark.createDataFrame(batches[0] + batches[1], SCHEMAS["readings"])
    for _ in range(2):  # a restart finds nothing new and changes nothing
        alerts = revisions.run_revised_alerts(stream, os.path.join(scratch, "alerts"))
        assert rows_of(alerts, ["sensor_id", "alert_ms"]) == rows_of(rising_alerts(everything), ["sensor_id", "alert_ms"])
        windows = revisions.run_revised_count_windows(stream, os.path.join(scratch, "windows"))
        assert rows_of(windows, ["sensor_id", "window_index", "temperatures"]) == [("s", 0, (1.0, 1.5, 2.0))]


def test_text_file_jobs_resume_and_keep_each_event_once(spark, data_root, scratch):
    folder, base = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    spark.createDataFrame([("1000\thello world hello",), ("4999\thello\twelcome",), ("7000\thello",)], "value string").coalesce(1).write.text(folder)
    streams.text_word_count_job(spark, folder, base)
    spark.createDataFrame([("2000\tworld",), ("no stamp",)], "value string").coalesce(1).write.mode("append").text(folder)
    got = streams.text_word_count_job(spark, folder, base)
    assert rows_of(got.where("window_end_ms = 5000"), ["word", "count"]) == [("hello", 3), ("welcome", 1), ("world", 2)]

    folder, base = os.path.join(scratch, "lines"), os.path.join(scratch, "events")
    spark.createDataFrame([("3\t30\ta,5",), ("4\t40\tb\t7",), ("5\t50\tbroken",)], "value string").coalesce(1).write.text(folder)
    streams.distinct_events_job(spark, folder, base)
    spark.createDataFrame([("6\t60\ta 5 ok",), ("2\t20\tb 7",), ("7\t70\tA,5",)], "value string").coalesce(1).write.mode("append").text(folder)
    got = streams.distinct_events_job(spark, folder, base)
    assert rows_of(got) == [("A", 5, 7, 70), ("a", 5, 3, 30), ("b", 7, 2, 20)]
    assert [r.line_no for r in spark.read.parquet(f"{base}/quarantine").collect()] == [5]


def test_single_file_table_streams(spark, data_root, scratch):
    spark.range(3).selectExpr("'s' AS sensor_id", "id AS step_seq", "1.0D AS step").coalesce(1).write.parquet(f"{scratch}/parts")
    part = next(f for f in os.listdir(f"{scratch}/parts") if f.endswith(".parquet"))
    os.makedirs(f"{scratch}/one")
    os.link(f"{scratch}/parts/{part}", f"{scratch}/one/drift_steps.parquet")
    got = streams.running_total_stream(spark, f"{scratch}/one", f"{scratch}/job")
    assert rows_of(got, ["steps", "final_level"]) == [(3, 68.0)]


def test_sequence_continues_after_a_stop(spark, scratch):
    from eventlens.sources.sequence import resumable_sequence_stream

    def run(batches):
        numbers = resumable_sequence_stream(spark, 1_000, 500, rows_per_batch=7)
        query = numbers.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck").start(f"{scratch}/out")
        try:
            while query.lastProgress is None or query.lastProgress["batchId"] < batches:
                assert query.isActive
                time.sleep(0.1)
        finally:
            query.stop()
        return sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect()))

    first = run(2)
    both = run(len(first) // 7 + 3)
    assert len(both) > len(first)
    assert both == [(v, 1_000 + (v - 1) * 500) for v in range(1, len(both) + 1)]
