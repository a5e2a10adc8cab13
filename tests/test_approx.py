import math

from pyspark.sql import functions as F

from eventlens.plans import sensors, text
from eventlens.functions.temperature import job_conversion
from eventlens.operators.transforms import tokenize_lines
from eventlens.sources.tables import read_table


def test_distinct_sensors_within_bounds(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = {r.hour_start_ms: r.approx_sensors for r in sensors.approx_distinct_sensors_per_hour(spark, root).collect()}
    r = read_table(spark, root, "readings").where("ts_ms is not null")
    exact = {x.h: x.n for x in r.groupBy((F.col("ts_ms") - F.pmod("ts_ms", F.lit(3600000))).alias("h"))
             .agg(F.countDistinct("sensor_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    errs = [abs(got[h] - exact[h]) / exact[h] for h in exact]
    assert max(errs) <= 0.15 and sum(errs) / len(errs) <= 0.05


def test_median_rank_within_bounds(spark, data_root):
    root = f"{data_root}/odd"
    got = sensors.approx_window_median_temperature(spark, root).collect()
    r = read_table(spark, root, "readings").where("ts_ms is not null and temperature is not null")
    vals = (r.withColumn("h", F.col("ts_ms") - F.pmod("ts_ms", F.lit(3600000)))
             .groupBy("sensor_id", "h").agg(F.collect_list(job_conversion("temperature")).alias("v")).collect())
    exact = {(x.sensor_id, x.h): sorted(x.v) for x in vals}
    assert len(got) == len(exact)
    for g in got:
        v = exact[(g.sensor_id, g.hour_start_ms)]
        n = len(v)
        assert g.n == n
        target, slack = math.ceil(n / 2), math.ceil(0.01 * n)
        ranks = [i + 1 for i, x in enumerate(v) if x == g.median_approx]
        assert ranks and any(abs(rk - target) <= slack for rk in ranks)


def test_frequent_words_thresholds(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = {r.word: r.approx_count for r in text.frequent_words(spark, root).collect()}
    words = tokenize_lines(read_table(spark, root, "text_lines").select("line"), keep=(), position=None)
    exact = {r.word: r["count"] for r in words.groupBy("word").count().collect()}
    n = sum(exact.values())
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0005 * n:
            assert w not in got
    for w, c in got.items():
        assert abs(c - exact[w]) <= 0.01 * exact[w]
