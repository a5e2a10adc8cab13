"""Streams whose exact output depends on timing still obey laws that tie
them to the batch answers."""

from pyspark.sql import functions as F

from eventlens.plans import counter, sensors, streams, text
from tests.conftest import rows_of


def test_processing_time_word_counts_add_up(spark, data_root):
    root = f"{data_root}/odd"
    got = streams.word_count_arrival_window_stream(spark, root)
    totals = got.groupBy("word").agg(F.sum("count").alias("count"))
    assert rows_of(totals, ["word", "count"]) == rows_of(text.word_count_total(spark, root), ["word", "count"])
    assert got.where("window_end_ms - window_start_ms != 5000").count() == 0


def test_joined_sums_add_up(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = streams.joined_sum_arrival_window_job(spark, root).agg(F.sum("pair_sum"), F.sum("pairs")).first()
    pairs = counter.counter_interval_join(spark, root).agg(F.sum("value_sum"), F.count(F.lit(1))).first()
    assert (got[0], got[1]) == (pairs[0], pairs[1])


def test_watermarked_average_emits_closed_windows_only(spark, data_root):
    root = f"{data_root}/sf0.001"
    got = streams.sensor_average_stream(spark, root)
    batch = {(r.sensor_id, r.window_end_ms): r.avg_temperature for r in sensors.sensor_average(spark, root).collect()}
    rows = got.collect()
    assert rows and len({(r.sensor_id, r.window_end_ms) for r in rows}) == len(rows)
    max_ts = spark.read.parquet(f"{root}/readings.parquet").agg(F.max("ts_ms")).first()[0]
    for r in rows:
        assert (r.sensor_id, r.window_end_ms) in batch
        assert r.window_end_ms <= max_ts - 5000


def test_event_line_stream_windows_within_batch(spark, data_root):
    root = f"{data_root}/odd"
    got = rows_of(streams.event_line_max_stream(spark, root), ["key", "window_start_ms", "window_end_ms", "max_ts_ms"])
    from eventlens.plans import event_lines
    batch = {(k, s): m for k, s, e, m in rows_of(event_lines.event_line_max(spark, root),
                                                 ["key", "window_start_ms", "window_end_ms", "max_ts_ms"])}
    assert got
    for k, s, e, m in got:
        assert e - s == 3000 and (k, s) in batch and m <= batch[(k, s)]
