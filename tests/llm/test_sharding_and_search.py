import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import topk
from eventlens.llm.sharding import shard_of, with_slots


def placed(spark, weights, n=4000):
    return {r.id: r.shard for r in spark.range(n).select("id", shard_of(F.col("id"), weights).alias("shard")).collect()}


def test_a_new_shard_takes_records_only_into_itself(spark):
    before, after = placed(spark, [1.0] * 8), placed(spark, [1.0] * 9)
    moved = [k for k in before if before[k] != after[k]]
    assert {after[k] for k in moved} == {8}
    assert 0.07 < len(moved) / len(before) < 0.15


def test_weights_give_proportionate_shares(spark):
    shards = list(placed(spark, [1.0, 3.0, 0.0]).values())
    assert shards.count(2) == 0 and 0.7 < shards.count(1) / len(shards) < 0.8


def test_bad_weights_are_refused():
    for weights in ([], [0.0], [-1.0, 2.0], [float("nan")]):
        with pytest.raises(ValueError):
            shard_of(F.lit(1) if weights else None, weights)


def test_slots_are_gapless_with_null_and_repeated_keys(spark):
    rows = spark.createDataFrame([(i % 50 if i % 7 else None, "old") for i in range(300)], "id long, slot string")
    got = with_slots(rows.withColumn("shard", shard_of(F.col("id"), [1.0] * 3)), "id").collect()
    assert len(got) == 300
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_empty_table(spark):
    rows = spark.range(0).withColumn("shard", shard_of(F.col("id"), [1.0]))
    assert with_slots(rows, "id").collect() == []


def brute_force(rows, asked, k):
    out = []
    for q, v in asked:
        best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)[:k]
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return sorted(out)


def test_top_k_equals_brute_force_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 60)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 5)
    random = np.random.default_rng(3)
    rows = [(i, [int(x) for x in random.integers(-4, 5, 3)]) for i in range(300)]  # small numbers, so many ties
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = topk.top_k(df, df.where("vec_id % 20 = 0"), 4)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, rows[::20], 4)


def test_search_prunes_and_stays_exact():
    random = np.random.default_rng(5)
    centres = random.integers(-500, 500, (8, 6))
    points = (centres[random.integers(0, 8, 3000)] + random.integers(-9, 10, (3000, 6))).astype(np.int64)
    ids = np.arange(3000)
    scores, found = topk.search(points, ids, points[:40], ids[:40], np.full(40, np.iinfo(np.int64).min), 3)
    rows = [(int(i), [int(x) for x in p]) for i, p in zip(ids, points)]
    want = brute_force(rows, rows[:40], 3)
    assert [(q, r + 1, int(found[q, r]), int(scores[q, r])) for q in range(40) for r in range(3)] == want


def test_odd_vectors(spark):
    rows = [(0, [0.5, -0.5]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [1.0, 1.0]), (6, [2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = df.select("vec_id", topk.whole_numbers(F.col("embedding"), 256).alias("vector"))
    assert {r.vec_id: r.vector for r in whole.collect()} == {
        0: [128, -128], 1: None, 2: None, 3: None, 4: None, 5: [256, 256], 6: [512]}
    got = sorted(map(tuple, topk.top_k(whole, whole.where("vec_id = 0"), 5).collect()))
    assert got == [(0, 1, 6, 65536), (0, 2, 5, 0)]
    assert topk.top_k(whole.limit(0), whole.limit(0), 5).collect() == []
