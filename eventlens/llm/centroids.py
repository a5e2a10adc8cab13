"""Centroid clustering of integer vectors, exact to the last unit.

Each round builds a vantage-point tree over the centroids and sends it to every
task. A node holds one centroid and, for each of its two subtrees, the nearest and
farthest centroid seen from there, which bounds a vector's distance to all of them
from below. A vector opens the node of least bound first and stops when no open
node can come as near as its best centroid so far. The bound is inclusive, so a
centroid at the same distance with a smaller number is still found. Distances that
decide are computed in integers.

What the driver sees is the centroids and their sums: as many rows as there are
clusters times components, however many vectors there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import new_work_dir

from .tables import read
from .topk import whole_numbers

#: Room left for rounding when distances are compared in floating point.
_SLACK = 1e-9
#: Vectors that search together; their bounds take 8 bytes per vector and centroid.
_BLOCK = 8192


class Node(NamedTuple):
    centroid: int
    #: Nearest and farthest centroid below, seen from this one, and the subtree's node.
    below: tuple[tuple[float, float, int], ...]


def vantage_tree(centroids: np.ndarray) -> list[Node]:
    """The nodes of a tree over the rows of ``centroids``; the root comes first."""
    nodes: list[Node | None] = []

    def grow(members: np.ndarray) -> int:
        at = len(nodes)
        nodes.append(None)
        own, rest = members[0], members[1:]
        distance = np.linalg.norm((centroids[rest] - centroids[own]).astype(np.float64), axis=1)
        order = np.argsort(distance, kind="stable")
        halves = (h for h in np.array_split(order, 2) if len(h))
        nodes[at] = Node(int(own), tuple((float(distance[h[0]]), float(distance[h[-1]]), grow(rest[h])) for h in halves))
        return at

    grow(np.arange(len(centroids)))
    return nodes


def nearest(vectors: np.ndarray, centroids: np.ndarray, tree: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and the squared distance to it; among equally
    near ones the smallest number."""
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    number = np.full(len(vectors), len(centroids))
    bound = np.full((len(vectors), len(tree)), np.inf)
    bound[:, 0] = 0
    live = np.arange(len(vectors))
    while len(live):
        node = bound[live].argmin(axis=1)
        lowest = bound[live, node]
        reachable = lowest <= np.sqrt(best[live].astype(np.float64)) * (1 + _SLACK)
        live, node, lowest = live[reachable], node[reachable], lowest[reachable]
        for opened in np.unique(node):
            here = node == opened
            rows, (own, below) = live[here], tree[opened]
            squared = ((vectors[rows] - centroids[own]) ** 2).sum(axis=1)
            better = (squared < best[rows]) | ((squared == best[rows]) & (own < number[rows]))
            best[rows[better]], number[rows[better]] = squared[better], own
            distance = np.sqrt(squared.astype(np.float64))
            bound[rows, opened] = np.inf
            for near, far, child in below:
                gap = np.maximum(near - distance, distance - far) - _SLACK * (distance + far)
                bound[rows, child] = np.maximum(lowest[here], gap)
    return number, best


def _in_blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch, at most ``_BLOCK`` rows long, and the matrix of its column ``vector``."""
    for batch in batches:
        for at in range(0, batch.num_rows, _BLOCK):
            part = batch.slice(at, _BLOCK)
            yield part, part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the mean of its vectors, rounded down; one without
    vectors stays."""
    k, width = centroids.shape
    sent = vectors.sparkSession.sparkContext.broadcast((centroids, vantage_tree(centroids)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, width + 1), np.int64)
        for _, block in _in_blocks(batches, width):
            number, _ = nearest(block, *sent.value)
            np.add.at(sums[:, :width], number, block)
            sums[:, width] += np.bincount(number, minlength=k)
        used = np.flatnonzero(sums[:, width])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(sums[used]), pa.list_(pa.int64()))], names=["cluster", "sums"])

    totals = (vectors.select("vector").mapInArrow(add_up, "cluster long, sums array<long>")
              .select("cluster", F.posexplode("sums").alias("at", "part"))
              .groupBy("cluster", "at").agg(F.sum("part").alias("total")).collect())
    sums = np.zeros((k, width + 1), np.int64)
    for row in totals:
        sums[row.cluster, row.at] = row.total
    count = sums[:, width:]
    sent.unpersist()
    return np.where(count > 0, sums[:, :width] // np.maximum(count, 1), centroids)


def cluster(vectors: DataFrame, start: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Move the centroids ``start`` for some ``rounds``, then assign every vector.

    ``vectors`` has ``vec_id`` and ``vector array<long>``, none null and all as long as
    a centroid; rows that repeat an id are vectors of their own. Squared distances and
    the components' sums must fit in a long. Returns ``vec_id, cluster, distance`` and
    the final centroids.
    """
    centroids = start
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    sent = vectors.sparkSession.sparkContext.broadcast((centroids, vantage_tree(centroids)))
    width = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in _in_blocks(batches, width):
            number, distance = nearest(block, *sent.value)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(number, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "vector").mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), centroids


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    folder = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def clustered_embeddings(spark: SparkSession, tables_dir: str, clusters: int = 16, rounds: int = 3, width: int = 64,
                         scale: int = 64) -> DataFrame:
    """Cluster all embeddings of ``width`` finite components, in steps of 1 / ``scale``.

    Other embeddings take no part. The first centroids are the vectors whose ids have
    the smallest hashes (no id counts as an empty one); with fewer vectors than
    ``clusters`` there are fewer clusters. One row per vector: its cluster, its squared
    distance, the sums of these over the cluster and over all, and a digest of the
    cluster's centroid.
    """
    kept = _stored(read(spark, tables_dir, "embeddings").where(F.size("embedding") == width)
                   .select("vec_id", whole_numbers(F.col("embedding"), scale).alias("vector")).where("vector IS NOT NULL"), "vectors")
    rank = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(rank, "vector").limit(clusters).collect()
    if not first:
        return kept.select("vec_id", F.lit(0).alias("cluster"), *[F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")],
                           F.lit("").alias("centroid_sha256"))
    assigned, centroids = cluster(kept, np.array([r.vector for r in first], np.int64), rounds)
    assigned = _stored(assigned, "clusters")
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest: Callable[[np.ndarray], str] = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    summary = spark.createDataFrame([(k, total, sum(sums.values()), digest(centroids[k])) for k, total in sums.items()],
                                    "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
