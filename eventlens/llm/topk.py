"""Exact top-k search by inner product with ball trees.

Vectors are dealt into shards of bounded size, each with a ball tree. No vector in a
ball scores more with a query than ``q . centre + |q| * radius``, so a search visits
the more promising child first and leaves out balls that cannot reach the query's
current k-th score. That score is found in the query's own shard first and then
shared with all others, which prune by it from the start.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read

SHARD_ROWS, QUERY_BLOCK, LEAF = 8192, 4096, 256
_NONE = np.iinfo(np.int64).min

FOUND_SCHEMA = "query_id long, vec_id long, score long"


class Ball(NamedTuple):
    centre: np.ndarray
    radius: float
    rows: np.ndarray | None
    children: tuple[Ball, Ball] | None


def ball_tree(points: np.ndarray, rows: np.ndarray) -> Ball:
    """Split at the median along the line between two far points, down to ``LEAF`` rows."""
    own = points[rows]
    centre = own.mean(axis=0)
    distance = np.linalg.norm(own - centre, axis=1)
    radius = float(distance.max())
    if len(rows) <= LEAF or radius == 0:
        return Ball(centre, radius, rows, None)
    far = own[distance.argmax()]
    opposite = own[np.linalg.norm(own - far, axis=1).argmax()]
    order = np.argpartition(own @ (far - opposite), len(rows) // 2)
    halves = rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]
    return Ball(centre, radius, None, (ball_tree(points, halves[0]), ball_tree(points, halves[1])))


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per query the ``k`` best scores of at least ``least``, and their ids; ties go to the
    smaller id and a query's own id is left out. Unused places hold the least long."""
    scores = np.full((len(queries), k), _NONE)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    bound = least.copy()
    points, wanted = vectors.astype(np.float64), queries.astype(np.float64)
    norms = np.linalg.norm(wanted, axis=1)
    # Sums of products below 2^53 are exact in floating point, where they are fastest.
    exact = norms.max() * np.linalg.norm(points, axis=1).max() < 2 ** 52
    left, right = (wanted, points) if exact else (queries, vectors)

    def upper(ball: Ball, q: np.ndarray) -> np.ndarray:
        reach = norms[q] * (np.linalg.norm(ball.centre) + ball.radius)
        return wanted[q] @ ball.centre + norms[q] * ball.radius + 1e-9 * reach + 1e-6

    def visit(ball: Ball, q: np.ndarray, top: np.ndarray) -> None:
        live = top >= bound[q]
        q = q[live]
        if not len(q):
            return
        if ball.children:
            a, b = ball.children
            of_a, of_b = upper(a, q), upper(b, q)
            first = of_a >= of_b
            visit(a, q[first], of_a[first])
            visit(b, q[~first], of_b[~first])
            visit(b, q[first], of_b[first])
            visit(a, q[~first], of_a[~first])
            return
        new = (left[q] @ right[ball.rows].T).astype(np.int64)
        new[query_ids[q][:, None] == ids[ball.rows]] = _NONE
        some = (new >= bound[q][:, None]).any(axis=1)
        q, new = q[some], new[some]
        both = np.concatenate((scores[q], new), axis=1)
        names = np.concatenate((found[q], np.broadcast_to(ids[ball.rows], new.shape)), axis=1)
        best = np.lexsort((names, ~both), axis=1)[:, :k]
        scores[q], found[q] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
        bound[q] = np.maximum(bound[q], scores[q, -1])

    root = ball_tree(points, np.arange(len(points)))
    every = np.arange(len(queries))
    visit(root, every, upper(root, every))
    return scores, found


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null for a vector that is null or has a
    null or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), np.int64)
    for i, row in enumerate(column):
        out[i, :len(row)] = row
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): the ``k`` best vectors of each query.

    Both tables have ``vec_id long`` and ``vector array<long>``; null vectors take no
    part, and a shorter vector counts as followed by zeros. A query never finds its own
    id. Scores are exact and must fit in a long. Queries meet vectors block by block, so
    a task holds one shard and one block of queries.
    """
    vectors, queries = vectors.where("vector IS NOT NULL"), queries.where("vector IS NOT NULL")
    shards = -(-vectors.count() // SHARD_ROWS) or 1
    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    shard_of = lambda key: F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")

    def search_shard(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(left["vector"].map(len).max(), right["query"].map(len).max(), 1)
        asked = right["query_id"].to_numpy()
        scores, found = search(_matrix(left["vector"], width), left["vec_id"].to_numpy(), _matrix(right["query"], width),
                               asked, right["least"].to_numpy(), k)
        real = scores > _NONE
        return pd.DataFrame({"query_id": np.repeat(asked, real.sum(axis=1)), "vec_id": found[real], "score": scores[real]})

    queries = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))

    def found_in(rows: DataFrame, asked: DataFrame) -> DataFrame:
        return rows.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(search_shard, FOUND_SCHEMA)

    placed = vectors.select("vec_id", "vector", shard_of("vec_id").alias("shard"))
    at_home = found_in(placed.withColumn("block", F.lit(0)),
                       queries.select("query_id", "query", shard_of("query_id").alias("shard"), F.lit(0).alias("block"), F.lit(_NONE).alias("least")))
    reached = at_home.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    elsewhere = (queries.join(reached, "query_id", "left")
                 .select("query_id", "query", F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(shards - 1)), shard_of("query_id"))).alias("shard"),
                         F.pmod(F.xxhash64(F.lit("block"), "query_id"), F.lit(blocks)).cast("int").alias("block"),
                         F.coalesce("least", F.lit(_NONE)).alias("least")))
    everywhere = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (at_home.union(found_in(everywhere, elsewhere)).distinct().withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The 5 best matches of each embedding whose id is divisible by 50, among all others."""
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding"), 256).alias("vector"))
    return top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)
