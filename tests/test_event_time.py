from pyspark.sql import functions as F

from eventlens.functions.time import utc_day
from eventlens.operators import ordered
from eventlens.operators.event_time import assign_event_time, mark_late, watermark_in_force
from eventlens.plans.sensor_reports import watermark_delays
from eventlens.sources.tables import SCHEMAS


def test_watermark_and_late_rows_fixture(spark):
    df = spark.createDataFrame([(1, 1000), (2, 12000), (3, 12001), (4, 2000), (5, 6000)],
                               "seq bigint, ts_ms bigint")
    marked = mark_late(watermark_in_force(df, "seq", "ts_ms", 5000, bucket=F.floor(F.col("seq") / 2)), "ts_ms", 5000)
    got = sorted((r.seq, r.watermark_ms, r.window_end_ms, r.dropped) for r in marked.collect())
    assert got == [(1, -5000, 5000, False), (2, -4000, 15000, False), (3, 7000, 15000, False),
                   (4, 7001, 5000, True), (5, 7001, 10000, False)]


def test_trace_example_and_copies(spark):
    df = spark.createDataFrame([(1, 1000), (2, 12000), (2, 12000), (3, 12001), (4, None), (5, 1)],
                               "seq bigint, ts_ms bigint")
    got = sorted({(r.seq, r.watermark_ms) for r in watermark_in_force(df, "seq", "ts_ms", 10000).collect()})
    assert got == [(1, -10000), (2, -9000), (3, 2000), (4, 2001), (5, 2001)]


def test_event_time_is_an_instant(spark):
    df = spark.createDataFrame([(1777852800123,), (None,)], "ts_ms bigint")
    out = assign_event_time(df).select(F.unix_millis("event_time").alias("back"))
    assert [r.back for r in out.collect()] == [1777852800123, None]


def test_the_largest_time_is_kept(spark):
    last = 2 ** 63 - 1
    rows = spark.createDataFrame([(5, 100), (last, 100), (None, 100)], "ts_ms long, watermark_ms long")
    got = {r.ts_ms: (r.window_end_ms, r.dropped) for r in mark_late(rows, "ts_ms", 10).collect()}
    assert got == {5: (10, True), last: (None, False), None: (None, False)}


def test_a_time_in_nanoseconds_has_no_day(spark):
    rows = spark.createDataFrame([(0,), (1_778_000_000_000_000_000,)], "ts_ms long")
    assert [str(r.day) for r in rows.select(utc_day("ts_ms").alias("day")).collect()] == ["1970-01-01", "None"]


def test_watermarks_of_a_large_table_are_traced_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 1000)
    df = spark.range(40_000).select("id", (F.col("id") * 10).alias("ts_ms"))
    traced = watermark_in_force(df, "id", "ts_ms", 0, distinct=True)
    assert traced.where(F.col("watermark_ms") != F.greatest(F.lit(0), F.col("ts_ms") - 10)).count() == 0
    assert max(r["count"] for r in traced.groupBy(F.spark_partition_id()).count().collect()) < 5000


def test_watermark_delays_with_a_task_for_every_few_readings(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 1)
    rows = [("s", t, 1.0, 0, i) for i, t in enumerate([1000, 12000, 12001, 2000, 6000])]
    spark.createDataFrame(rows, SCHEMAS["readings"]).write.parquet(f"{tmp_path}/readings.parquet")
    got = watermark_delays(spark, str(tmp_path), work_dir=f"{tmp_path}/counts").where("keep_per_10000 = 10000").collect()
    assert [tuple(r) for r in got] == [(10000, 7002, 5, 0)]
