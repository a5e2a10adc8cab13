import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.operators import ordered
from eventlens.operators.ordered import Scan, keyed_row_number, order_buckets, ordered_scan


def _model(rows):
    """Plain sequential running aggregates per key, in (t, s) order."""
    out = {}
    by_key = {}
    for k, t, s, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        st_ = by_key.setdefault(k, {"sum": None, "max": None, "n": 0, "prev": None, "seen": False})
        prev = st_["prev"] if st_["seen"] else None
        out[(k, t, s)] = (prev, st_["max"])
        if v is not None:
            st_["sum"] = (st_["sum"] or 0) + v
            st_["max"] = v if st_["max"] is None else max(st_["max"], v)
        st_["n"] += 1
        st_["prev"], st_["seen"] = v, True
    return out


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 200), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.integers(1, 40))
def test_exclusive_scan_matches_sequential_model(spark, raw, width):
    rows = [(k, t, i, v) for i, (k, t, v) in enumerate(raw)]
    df = spark.createDataFrame(rows, "k string, t bigint, s bigint, v bigint")
    got = ordered_scan(df, ["k"], ["t", "s"], F.floor(F.col("t") / width),
                       [Scan("prev", "last", F.col("v")), Scan("mx", "max", F.col("v"))],
                       exclusive=True).collect()
    model = _model(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.prev, r.mx) == model[(r.k, r.t, r.s)]


def test_row_numbers_and_sums_match_window(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("xyz"), rnd.randint(0, 10_000), i, rnd.choice([None, 1.5, -2.0, 3.25]))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, t bigint, s bigint, v double")
    w = Window.partitionBy("k").orderBy("t", "s")
    expected = df.select("s", F.row_number().over(w).alias("rn"),
                         F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("tot"))
    got = ordered_scan(keyed_row_number(df, ["k"], ["t", "s"], F.floor(F.col("t") / 97), "rn"),
                       ["k"], ["t", "s"], F.floor(F.col("t") / 97), [Scan("tot", "sum", F.col("v"))])
    e = {r.s: (r.rn, r.tot) for r in expected.collect()}
    g = {r.s: (r.rn, r.tot) for r in got.collect()}
    assert e.keys() == g.keys()
    for s in e:
        assert e[s][0] == g[s][0]
        assert (e[s][1] is None and g[s][1] is None) or abs(e[s][1] - g[s][1]) < 1e-9


def test_global_range_scan_excludes_ties(spark):
    df = spark.createDataFrame([(1, 10), (2, 30), (2, 30), (3, 5), (4, None), (5, 40)], "seq bigint, ts bigint")
    got = ordered_scan(df, [], ["seq"], F.floor(F.col("seq") / 2),
                       [Scan("m", "max", F.col("ts"))], exclusive=True, frame="range")
    assert sorted((r.seq, r.m) for r in got.collect()) == [
        (1, None), (2, 10), (2, 10), (3, 30), (4, 30), (5, 30)]


def test_one_outlier_does_not_fill_a_bucket(spark):
    values = spark.range(20_000).union(spark.range(10 ** 15, 10 ** 15 + 1))
    for rows_per_bucket in (1_000_000, 100):
        sizes = values.groupBy(order_buckets(values, "id", rows_per_bucket).alias("b")).agg(F.count("*").alias("n"), F.min("id").alias("low"))
        got = sizes.orderBy("b").collect()
        assert len(got) >= 60 and max(r.n for r in got) < 1000
        assert [r.low for r in got] == sorted(r.low for r in got)
    assert values.limit(0).select(order_buckets(values.limit(0), "id")).count() == 0


def test_rows_are_shuffled_once(spark, capsys):
    rows = spark.createDataFrame([("a", 1, 2), ("b", 2, 3)], "k string, t bigint, v bigint")
    for kind in ("sum", "last"):
        ordered_scan(rows, ["k"], ["t"], F.col("t"), [Scan("s", kind, F.col("v"))], exclusive=True).explain()
        plan = capsys.readouterr().out.splitlines()
        below = [after for line, after in zip(plan, plan[1:]) if "Exchange hashpartitioning(" in line]
        # The other exchanges carry one row per bucket: partial aggregates and their running totals.
        assert len([line for line in below if "Aggregate(" not in line and "_ck_" not in line]) == 1, below


def test_more_rows_make_more_tasks(spark, monkeypatch):
    rows = spark.range(40_000).select("id", (F.col("id") % 7).alias("v"))
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 1000)
    scanned = ordered_scan(rows, [], ["id"], order_buckets(rows, "id", 200), [Scan("top", "max", F.col("v"))])
    sizes = scanned.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 25 and max(r["count"] for r in sizes) < 5000


def test_known_totals_save_a_pass_and_carry_earlier_buckets_in(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("k"), "id", F.floor(F.col("id") / 100).alias("b"))
    counts = df.groupBy("k", "b").agg(F.count(F.lit(1)).alias("pos")).collect()
    totals = spark.createDataFrame([*map(tuple, counts), (0, -1, 50)], "k long, b long, pos long")
    got = ordered_scan(df, ["k"], ["id"], "b", [Scan("pos", "count", F.lit(1))], rows=1000, totals=totals)
    assert {r.id: r.pos for r in got.collect()} == {i: i // 3 + 1 + 50 * (i % 3 == 0) for i in range(1000)}
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 1000") == 1
