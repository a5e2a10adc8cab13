"""Results that must not depend on partitioning or on where batches end."""

import math
from functools import reduce

from pyspark.sql import functions as F

from eventlens.functions.means import exact_mean
from eventlens.operators import reduce as folding
from eventlens.plans import sensors
from eventlens.sources.tables import SCHEMAS, read_folder_stream, read_table
from eventlens.streaming import jobs
from tests.conftest import rows_of
from tests.test_streams import land


def test_means_are_the_same_to_the_last_bit(spark, data_root):
    readings = read_table(spark, f"{data_root}/sf0.01", "readings").where("temperature IS NOT NULL")
    of = lambda df: {r[0]: r[1] for r in df.groupBy((F.col("ts_ms") % 7).alias("k")).agg(exact_mean(F.col("temperature"))).collect()}
    once = of(readings)
    assert all(of(readings.repartition(n)) == once for n in (3, 11))


def test_exact_averages_do_not_depend_on_how_readings_land(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    landing = str(tmp_path / "landing")
    land(read_table(spark, root, "readings"), landing, 3, "temperature")
    got = jobs.run_sensor_average(read_folder_stream(spark, landing, SCHEMAS["readings"], 1), str(tmp_path / "r"), str(tmp_path / "ck"), exact=True)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, sensors.sensor_average(spark, root, exact=True).collect()), key=repr)


def test_means_of_odd_values(spark):
    rows = [("a", 1.1), ("a", 2.2), ("a", None), ("b", None), ("c", float("nan")), ("c", 1.0), ("d", 1e300), ("d", 3e300), ("e", float("inf"))]
    got = {r[0]: r[1] for r in spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(exact_mean(F.col("v"))).collect()}
    assert got["a"] == 1.65 and got["b"] is None and math.isnan(got["c"]) and got["d"] == 2e300 and got["e"] == math.inf


def test_any_function_folds_like_a_loop(spark, monkeypatch):
    monkeypatch.setattr(folding, "HELD_KEYS", 2)  # tasks send values on early
    rows = [(("a", "b", "c", None)[i % 4], 1000 * (i % 3), (i * 37) % 90 + 6 if i % 5 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, at long, v long").repartition(5)
    got = {(r.k, r.window_start_ms): r.v for r in folding.reduce_per_window(df, ["k"], "at", 2000, "v", math.gcd).collect()}
    groups = {}
    for k, at, v in rows:
        groups.setdefault((k, at // 2000 * 2000), []).extend([v] if v is not None else [])
    assert got == {k: reduce(math.gcd, v) if v else None for k, v in groups.items()}


def test_late_readings_on_a_stream_match_the_batch_query(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    readings = read_table(spark, root, "readings")
    landing = str(tmp_path / "landing")
    # Copies of a reading land together, as the watermark treats them.
    for low, high in ((0, 2500), (2500, 5000), (5000, 10 ** 9)):
        land(readings.where(f"ingest_seq >= {low} AND ingest_seq < {high}"), landing, 1, "ingest_seq")
        kept, late = jobs.run_drop_late(read_folder_stream(spark, landing, SCHEMAS["readings"], 1), str(tmp_path / "job"))
    want = sensors.late_readings(spark, root)
    cols = ["ingest_seq", "window_end_ms", "watermark_ms"]
    assert rows_of(late.distinct(), cols) == rows_of(want.where("dropped"), cols)
    assert rows_of(kept.distinct(), cols) == rows_of(want.where("NOT dropped"), cols)
    assert kept.count() + late.count() == readings.where("ts_ms IS NOT NULL").count()
