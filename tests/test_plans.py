"""Physical-plan checks: batch jobs stay on the JVM, never form Cartesian
products, prune columns at the scan and keep windows partitioned."""

import pytest

from eventlens.plans import counter, drift, event_lines, sensors, text

BATCH_JOBS = [
    sensors.sensor_average, sensors.sensor_window_summary, sensors.arrival_window_sum,
    sensors.watermark_trace, sensors.late_readings,
    sensors.sensor_count_windows, sensors.approx_window_median_temperature,
    event_lines.event_line_max, event_lines.event_line_watermark_trace, event_lines.event_line_max_on_time,
    counter.counter_interval_join, counter.ticks_with_side_lines, counter.global_count_windows,
    counter.probe_value_collection, text.word_count_total, text.frequent_words, drift.running_levels,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", BATCH_JOBS, ids=[f.__name__ for f in BATCH_JOBS])
def test_batch_plan_is_jvm_only(spark, data_root, fn):
    plan = plan_text(fn(spark, f"{data_root}/sf0.001"))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                   "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow"):
        assert banned not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_text(sensors.sensor_average(spark, f"{data_root}/sf0.001"))
    assert "arrival_ms" not in plan and "ingest_seq" not in plan
    assert "IsNotNull(ts_ms)" in plan


def test_window_scans_partition_by_slice(spark, data_root):
    plan = plan_text(sensors.watermark_trace(spark, f"{data_root}/sf0.001"))
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]
    assert "_wm_slice" in plan


def test_late_readings_revise_an_average(spark, tmp_path):
    rows = [("s", t, 32.0 + 5 * i, 0, i) for i, t in enumerate([1000, 12000, 12001, 2000, 6000])]
    spark.createDataFrame(rows, "sensor_id string, ts_ms long, temperature double, arrival_ms long, ingest_seq long").write.parquet(f"{tmp_path}/readings.parquet")
    got = sensors.sensor_average_revision_job(spark, str(tmp_path), f"{tmp_path}/job").collect()
    assert [(r.window_end_ms, r.late_readings, r.first_average, round(r.revised_average, 9)) for r in got] == [(5000, 1, 0.0, 13.5)]


def test_alerts_deal_a_sensor_over_tasks_by_time(spark, data_root):
    plan = plan_text(sensors.sensor_alerts(spark, f"{data_root}/sf0.001"))
    assert "hashpartitioning(sensor_id" in plan and "_slice" in plan
    assert "CartesianProduct" not in plan and "SinglePartition" not in plan
