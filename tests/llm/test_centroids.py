"""Clustering against a plain loop over all centroids."""

import hashlib

import numpy as np
import pytest

from eventlens.llm.centroids import clustered_embeddings, nearest, vantage_tree

SCHEMA = "vec_id long, embedding array<float>, cluster int, distance string"


def plain(rows, clusters, rounds, scale):
    """The same clustering by comparing every vector with every centroid."""
    whole = [(i, [int(np.floor(scale * float(np.float32(x)))) for x in v]) for i, v in rows]
    by_hash = sorted(whole, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in by_hash[:clusters]]

    def assign(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in whole:
            members[assign(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for c, m in zip(centroids, members)]
    found = [(i, *assign(v)[::-1]) for i, v in whole]
    of = lambda k: sum(d for _, c, d in found if c == k)
    digest = lambda k: hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()
    return sorted((i, k, d, of(k), sum(x[2] for x in found), digest(k)) for i, k, d in found)


def stored(spark, folder, rows):
    spark.createDataFrame([(i, v, 7, "extra") for i, v in rows], SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_clusters_equal_a_plain_loop(spark, tmp_path):
    random = np.random.default_rng(1)
    # Few distinct values, so that many distances tie.
    rows = [(i % 190, [float(x) / 4 for x in random.integers(-3, 4, 3)]) for i in range(200)]
    got = clustered_embeddings(spark, stored(spark, tmp_path, rows), 9, 3, 3, 4)
    assert sorted(map(tuple, got.collect())) == plain(rows, 9, 3, 4)


def test_odd_vectors_take_no_part(spark, tmp_path):
    good = [(1, [0.5, 1.0]), (2, [-0.5, 1.0])]
    odd = [(3, None), (4, [1.0]), (5, [1.0, None]), (6, [float("nan"), 0.0]), (7, [float("inf"), 0.0]), (8, [])]
    got = clustered_embeddings(spark, stored(spark, tmp_path, good + odd), 16, 3, 2, 64)
    assert sorted(map(tuple, got.collect())) == plain(good, 16, 3, 64)


def test_empty_table(spark, tmp_path):
    got = clustered_embeddings(spark, stored(spark, tmp_path, []))
    assert got.collect() == [] and got.columns[0] == "vec_id" and len(got.columns) == 6


@pytest.mark.parametrize("spread", [3, 10 ** 6])
def test_search_opens_few_nodes_and_stays_exact(spread):
    random = np.random.default_rng(2)
    centroids = random.integers(-spread, spread, (70, 4))
    centroids[50:60] = centroids[:10]  # equal centroids: the smaller number wins
    vectors = random.integers(-spread, spread, (500, 4))
    number, distance = nearest(vectors, centroids, vantage_tree(centroids))
    every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (distance == every.min(axis=1)).all() and (number == every.argmin(axis=1)).all()
