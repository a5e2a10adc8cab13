from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.functions.keys import is_even
from eventlens.operators.joins import interval_join
from eventlens.plans.counter import tick_probe_pairs


def _ticks(spark, rows):
    return spark.createDataFrame(rows, "tick_id bigint, value bigint, ts_ms bigint")


def _probes(spark, rows):
    return spark.createDataFrame(rows, "probe_id bigint, value bigint, ts_ms bigint")


def test_pair_sums_fixture(spark):
    t = _ticks(spark, [(1, 1, 100000), (2, 2, 100500), (3, 3, 101000), (4, 4, 101500)])
    p = _probes(spark, [(1, 1, 100000), (2, 2, 100000), (3, 3, 100000)])
    assert sorted(r.value_sum for r in tick_probe_pairs(t, p).collect()) == [2, 4, 4, 4, 6, 6]


def test_inclusive_bounds_and_nulls(spark):
    t = _ticks(spark, [(1, 2, 100000)])
    p = _probes(spark, [(1, 4, 39999), (2, 4, 40000), (3, 4, 160000), (4, 4, 160001),
                        (5, None, 100000), (6, 4, None), (7, -6, 100000), (8, 3, 100000)])
    assert sorted(r.probe_id for r in tick_probe_pairs(t, p).collect()) == [2, 3, 7]


def test_values_beyond_int_range(spark):
    t = _ticks(spark, [(1, 2**31 - 1, 0)])
    p = _probes(spark, [(1, 1, 0)])
    assert [r.value_sum for r in tick_probe_pairs(t, p).collect()] == [2**31]


@settings(max_examples=10, deadline=None)
@given(st.integers(1, 5000), st.integers(0, 5000), st.randoms(use_true_random=False))
def test_bucketed_join_equals_plain_join(spark, upper, lower_neg, rnd):
    lower = -lower_neg
    left = spark.createDataFrame([(i, rnd.randint(-3, 3), rnd.randint(0, 20000)) for i in range(60)],
                                 "lid bigint, lk bigint, lt bigint")
    right = spark.createDataFrame([(i, rnd.randint(-3, 3), rnd.randint(0, 20000)) for i in range(40)],
                                  "rid bigint, rk bigint, rt bigint")
    got = interval_join(left, right, is_even("lk"), is_even("rk"), "lt", "rt", lower, upper)
    plain = left.join(right, (is_even("lk") == is_even("rk"))
                      & (F.col("rt") >= F.col("lt") + lower) & (F.col("rt") <= F.col("lt") + upper))
    assert sorted((r.lid, r.rid) for r in got.collect()) == sorted((r.lid, r.rid) for r in plain.collect())


def test_burst_is_joined_by_many_tasks(spark):
    # Half of all rows lie within one second.
    left = spark.range(4000).select(F.col("id").alias("lid"), F.when(F.col("id") < 2000, F.col("id") % 1000).otherwise(F.col("id") * 100_000).alias("lt"))
    right = spark.createDataFrame([(i, i * 100) for i in range(10)], "rid bigint, rt bigint")
    held = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        pairs = interval_join(left, right, F.lit(1), F.lit(1), "lt", "rt", -60_000, 60_000).select("lid", "rid", F.spark_partition_id().alias("task"))
        tasks = [r["count"] for r in pairs.groupBy("task").count().collect()]
        assert pairs.distinct().count() == sum(tasks) == 2000 * 10
        assert max(tasks) < 2000 * 10 / 2
    finally:
        for k, v in held.items():
            spark.conf.set(k, v)
