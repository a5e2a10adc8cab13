from eventlens.operators import ordered
from eventlens.plans import streams
from eventlens.sources.tables import SCHEMAS, read_folder_stream
from eventlens.streaming import jobs


def test_count_windows_with_a_task_for_every_few_readings(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 2)
    rows = [("ab"[i % 4 == 0], i, 1.0, i, i) for i in range(40)]
    spark.createDataFrame(rows, SCHEMAS["readings"]).write.parquet(f"{tmp_path}/readings.parquet")
    got = streams.count_window_stream(spark, str(tmp_path), f"{tmp_path}/job").collect()
    assert sorted(map(tuple, got)) == [("a", i, 1000) for i in range(10)] + [("b", i, 1000) for i in range(3)]


def test_count_windows_read_a_batch_three_times(spark, tmp_path):
    rows = [("ab"[i % 4 == 0], i, 1.0, i, i) for i in range(400)]
    spark.createDataFrame(rows, SCHEMAS["readings"]).write.parquet(f"{tmp_path}/landing")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    stream = read_folder_stream(spark, f"{tmp_path}/landing", SCHEMAS["readings"])
    stream = stream.mapInArrow(counted, stream.schema)
    got = jobs.run_count_windows(stream, *(f"{tmp_path}/{name}" for name in ("sink", "state", "checkpoint")))
    assert got.count() == 133
    assert read.value <= 3 * len(rows)


def test_count_windows_over_batches_with_copies_and_readings_without_values(spark, tmp_path):
    batches = [[("a", 5, 1.0), ("a", None, 2.0), ("b", 1, 3.0)], [("a", 9, None), ("a", 9, None), ("b", 1, 3.0)],
               [("c", 7, 4.0)], [("a", None, 6.0), ("a", 8, 7.0), ("b", 2, 8.0), ("c", 8, 9.0)]]
    for batch in batches:
        rows = [(key, None, value, 0, seq) for key, seq, value in batch]
        spark.createDataFrame(rows, SCHEMAS["readings"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        stream = read_folder_stream(spark, f"{tmp_path}/landing", SCHEMAS["readings"])
        got = jobs.run_count_windows(stream, *(f"{tmp_path}/{name}" for name in ("sink", "state", "checkpoint")))
    assert sorted((r.sensor_id, r.window_index, r.temperatures) for r in got.collect()) == [
        ("a", 0, [2.0, 1.0, None]), ("a", 1, [None, 6.0, 7.0]), ("b", 0, [3.0, 3.0, 8.0])]
