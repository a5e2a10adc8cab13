from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.operators.sequential import count_windows, running_total


def test_count_windows_fixture(spark):
    df = spark.createDataFrame([(i, 1, v) for i, v in enumerate([1, 2, 3, 4, 5, 6, 7])],
                               "seq bigint, key bigint, value bigint")
    w = count_windows(df, ["key"], ["seq"], 3, F.floor(F.col("seq") / 2), "value", "values")
    assert sorted((r.window_index, r.values) for r in w.collect()) == [(0, [1, 2, 3]), (1, [4, 5, 6])]


def test_count_windows_keep_copies_and_nulls(spark):
    rows = [("s", 1, 1.0), ("s", 2, None), ("s", 2, None), ("s", 3, 3.0), ("t", 1, 9.0), ("s", 4, 4.0),
            ("s", 5, 5.0)]
    df = spark.createDataFrame(rows, "k string, seq bigint, v double")
    w = count_windows(df, ["k"], ["seq"], 3, F.col("seq"), "v", "values")
    assert sorted((r.k, r.window_index, r.values) for r in w.collect()) == [
        ("s", 0, [1.0, None, None]), ("s", 1, [3.0, 4.0, 5.0])]


def test_running_total_fixture(spark):
    df = spark.createDataFrame([("s", 3, 1.0), ("s", 1, 0.5), ("s", 2, -0.25), ("s", 4, None), ("u", 9, 2.0)],
                               "sensor_id string, seq bigint, step double")
    got = running_total(df, ["sensor_id"], ["seq"], "step", 65.0, F.floor(F.col("seq") / 2))
    assert sorted((r.sensor_id, r.seq, r.level) for r in got.collect()) == [
        ("s", 1, 65.5), ("s", 2, 65.25), ("s", 3, 66.25), ("s", 4, 66.25), ("u", 9, 67.0)]



@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 3)), min_size=0, max_size=40),
       st.integers(1, 4), st.integers(1, 9))
def test_count_windows_match_sequential_model(spark, raw, size, width):
    rows = [(k, i, float(v)) for i, (k, v) in enumerate(raw)]
    df = spark.createDataFrame(rows, "k string, seq bigint, v double")
    got = sorted((r.k, r.window_index, tuple(r.values)) for r in
                 count_windows(df, ["k"], ["seq"], size, F.floor(F.col("seq") / width), "v", "values").collect())
    expected = []
    for key in sorted({k for k, _, _ in rows}):
        vals = [v for k, _, v in rows if k == key]
        expected += [(key, i, tuple(vals[i * size:(i + 1) * size])) for i in range(len(vals) // size)]
    assert got == sorted(expected)
