import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.functions.time import HOUR_MS, bucket_of
from eventlens.operators import ordered
from eventlens.operators.alerts import SLICE, Effect, all_alerts, pending_after, rising_alerts, trace_alerts
from eventlens.sources.tables import read_table


def sequential_alerts(rows, hold=1000):
    """Reading-by-reading model of the alert rule: ``rows`` are
    ``(key, ts, seq, value)``; returns ``(key, alert_ms)`` pairs."""
    out = []
    by_key = {}
    for k, ts, seq, v in rows:
        if ts is None or v is None:
            continue
        by_key.setdefault(k, []).append((ts, seq, v))
    for k, rs in by_key.items():
        prev, deadline = None, None
        for ts, seq, v in sorted(rs):
            if deadline is not None and ts >= deadline:
                out.append((k, deadline))
                deadline = None
            if prev is not None:
                if v > prev and deadline is None:
                    deadline = ts + hold
                elif v < prev:
                    deadline = None
            prev = v
        if deadline is not None:
            out.append((k, deadline))
    return sorted(out)


def _alerts(spark, rows, **kw):
    df = spark.createDataFrame(rows, "sensor_id string, ts_ms bigint, ingest_seq bigint, temperature double")
    return sorted((r.sensor_id, r.alert_ms) for r in rising_alerts(df, **kw).collect())


@pytest.mark.parametrize("readings,expected", [
    ([(0, 10), (100, 11), (600, 12)], [1100]),
    ([(0, 10), (100, 11), (500, 11)], [1100]),
    ([(0, 10), (100, 10)], []),
    ([(0, 10), (100, 11), (500, 9)], []),
    ([(0, 10), (100, 11), (1200, 12)], [1100, 2200]),
    ([(0, 10), (100, 11), (1100, 9)], [1100]),
    ([(0, 10), (100, 11), (500, 9), (600, 12)], [1600]),
    ([(0, 0), (100, 1)], [1100]),
])
def test_alert_cases(spark, readings, expected):
    rows = [("s", t, i, float(v)) for i, (t, v) in enumerate(readings)]
    assert _alerts(spark, rows) == [("s", d) for d in expected]


def test_alert_message(spark):
    df = spark.createDataFrame([("pump 7", 0, 1, 1.0), ("pump 7", 5, 2, 2.0)],
                               "sensor_id string, ts_ms bigint, ingest_seq bigint, temperature double")
    msg = rising_alerts(df).first().message
    assert msg == "Temperature of sensor 'pump 7' monotonically increased for 1 second"


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 6000),
                          st.one_of(st.none(), st.integers(0, 4))), min_size=1, max_size=50))
def test_alerts_match_sequential_model(spark, raw):
    rows = [(k, t, i, None if v is None else float(v)) for i, (k, t, v) in enumerate(raw)]
    assert _alerts(spark, rows, slice_ms=700) == sequential_alerts(rows)


def test_alerts_on_readings_match_model(spark, data_root):
    for sub in ("sf0.001", "odd"):
        df = read_table(spark, f"{data_root}/{sub}", "readings")
        rows = [(r.sensor_id, r.ts_ms, r.ingest_seq, r.temperature) for r in df.collect()]
        got = sorted((r.sensor_id, r.alert_ms) for r in rising_alerts(df).collect())
        assert got == sequential_alerts(rows)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 8000),
                          st.one_of(st.none(), st.integers(0, 6))), min_size=1, max_size=60))
def test_slices_shorter_than_the_hold_match_sequential_model(spark, raw):
    rows = [(k, t, i, None if v is None else float(v)) for i, (k, t, v) in enumerate(raw)]
    assert _alerts(spark, rows, slice_ms=450) == sequential_alerts(rows)


def test_long_rising_run(spark):
    rows = [("s", i * 150, i, float(i)) for i in range(400)] + [("s", 400 * 150, 400, -1.0)]
    assert _alerts(spark, rows) == sequential_alerts(rows)


def test_a_sensor_that_never_falls_is_read_in_slices(spark):
    rows = [("s", i * 37, i, float(i)) for i in range(6000)]
    df = spark.createDataFrame(rows, "sensor_id string, ts_ms bigint, ingest_seq bigint, temperature double")
    trace = trace_alerts(df, "sensor_id", "ts_ms", "ingest_seq", "temperature", 1000, 10_000)
    assert trace.slices.count() == 23
    assert sorted(map(tuple, all_alerts(trace, "sensor_id").collect())) == sequential_alerts(rows)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 60), min_size=1, max_size=40), st.integers(1, 20))
def test_effect_of_a_slice_tells_every_incoming_deadline(times, hold):
    times = sorted(times)
    effect = Effect(hold)
    for t in times:
        effect.rise(t)
    for incoming in [None, *range(times[0] + hold + 1)]:
        pending = incoming
        for t in times:
            if pending is None or t >= pending:
                pending = t + hold
        assert pending_after(incoming, effect.after, effect.resets, effect.steps()) == pending


def _zigzag(spark, n):
    rows = [("s", i * 400, i, float(i % 3)) for i in range(n)]
    return rows, spark.createDataFrame(rows, "sensor_id string, ts_ms bigint, ingest_seq bigint, temperature double")


def test_only_readings_up_to_the_first_fall_of_a_slice_are_read_twice(spark):
    rows, df = _zigzag(spark, 3000)
    trace = trace_alerts(df, "sensor_id", "ts_ms", "ingest_seq", "temperature", 1000, 100_000)
    assert trace.found.where("_rise IS NOT NULL").count() <= 3 * trace.slices.count() == 36
    assert sorted(map(tuple, all_alerts(trace, "sensor_id").collect())) == sequential_alerts(rows)


def test_more_readings_are_traced_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 100)
    rows, df = _zigzag(spark, 3000)
    trace = trace_alerts(df, "sensor_id", "ts_ms", "ingest_seq", "temperature", 1000, 20_000)
    assert trace.found.rdd.getNumPartitions() == 30
    assert sorted(map(tuple, all_alerts(trace, "sensor_id").collect())) == sequential_alerts(rows)


def test_readings_that_are_dealt_by_slice_are_not_shuffled_again(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 100)
    df = spark.range(4000).select(F.concat(F.lit("s"), F.col("id") % 3).alias("k"), (F.col("id") * 700).alias("t"), "id",
                                  (F.col("id") * 7 % 11).cast("double").alias("v"))
    dealt = ordered.deal(df.withColumn(SLICE, bucket_of("t", HOUR_MS)), 4000, "k", SLICE).sortWithinPartitions("k", SLICE, "t", "id").persist()
    dealt.count()
    trace = trace_alerts(dealt, "k", "t", "id", "v", 1000, HOUR_MS, rows=4000)
    plan = trace.found._jdf.queryExecution().executedPlan().toString()
    # Every shuffle in the plan is one of those by which the stored readings were dealt.
    stored = dealt.select("*")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY") == plan.count("InMemoryRelation") * stored.count("REPARTITION_BY") > 0
    want = all_alerts(trace_alerts(df, "k", "t", "id", "v", 1000, HOUR_MS), "k")
    assert sorted(map(tuple, all_alerts(trace, "k").collect())) == sorted(map(tuple, want.collect()))
    dealt.unpersist()


def test_known_ends_of_slices_save_a_pass_over_the_readings(spark):
    df = spark.range(3000).select((F.col("id") % 3).cast("string").alias("k"), (F.col("id") * 7000).alias("t"), "id",
                                  (F.col("id") * 7 % 11).cast("double").alias("v")).withColumn(SLICE, bucket_of("t", HOUR_MS))
    ends = df.groupBy("k", SLICE).agg(F.max_by("v", "t").alias("v")).collect()
    ends = spark.createDataFrame([*map(tuple, ends)], f"k string, {SLICE} long, v double")
    trace = trace_alerts(df, "k", "t", "id", "v", 15_000, HOUR_MS, rows=3000, ends=ends)
    assert trace.found._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 3000") == 1
    want = all_alerts(trace_alerts(df, "k", "t", "id", "v", 15_000, HOUR_MS), "k")
    assert 0 < want.count() and sorted(map(tuple, all_alerts(trace, "k").collect())) == sorted(map(tuple, want.collect()))
