from pyspark.sql import functions as F

from eventlens.functions.temperature import job_conversion
from eventlens.operators.windows import assign_tumbling_window, window_aggregate
from eventlens.plans.event_lines import events_max_per_window, events_summary_per_window
from tests.conftest import rows_of


def test_window_edges(spark):
    df = spark.createDataFrame([(4999,), (5000,), (0,), (None,)], "ts bigint")
    got = rows_of(assign_tumbling_window(df, "ts", 5000), ["ts", "window_start_ms", "window_end_ms"])
    assert (4999, 0, 5000) in got and (5000, 5000, 10000) in got and (None, None, None) in got


def test_sensor_average_fixture(spark):
    df = spark.createDataFrame(
        [("sensor_1", 1000, 32.0), ("sensor_1", 4999, 42.0), ("sensor_1", 5000, 212.0),
         ("sensor_2", 1000, 65.0), ("sensor_2", None, 80.0)],
        "sensor_id string, ts_ms bigint, temperature double")
    agg = window_aggregate(df, ["sensor_id"], "ts_ms", 5000,
                           [F.avg(job_conversion("temperature")).alias("avg")])
    assert rows_of(agg, ["sensor_id", "window_end_ms", "avg"]) == sorted(
        [("sensor_1", 5000, 9.0), ("sensor_1", 10000, 324.0), ("sensor_2", 5000, 59.4)], key=repr)


def test_event_line_windows_fixture(spark):
    ev = spark.createDataFrame([("a", 1000), ("a", 2999), ("a", 3000), ("b", 1500), ("a", 2000)],
                               "key string, ts_ms bigint")
    assert rows_of(events_max_per_window(ev), ["key", "window_start_ms", "window_end_ms", "max_ts_ms"]) == [
        ("a", 0, 3000, 2999), ("a", 3000, 6000, 3000), ("b", 0, 3000, 1500)]
    summary = rows_of(events_summary_per_window(ev))
    assert ("a", 3, "1970-01-01 00:00:01.000", "1970-01-01 00:00:02.999",
            "1970-01-01 00:00:00.000", "1970-01-01 00:00:03.000") in summary
    assert len(summary) == 3
