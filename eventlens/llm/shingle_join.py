"""Joining near-duplicate documents by the Jaccard similarity of their word shingles.

Overlap counts are the entries of A x A', where A has a row per document and a column
per shingle. The product is built in blocks of documents that can reach the
similarity at all; nothing is sampled, and no link between different texts is lost:

1. Two similar sets share a shingle among the first few of each in any fixed order
   (prefix filter). The order is rarest first, so common passages rarely count.
2. Documents that share such a shingle meet in the group of the shingle's least
   document. Sizes, and a bitmap whose differing bits never outnumber the differing
   shingles, rule out most of them before any text is moved.
3. The rest is multiplied block by block, row by row. Links within a block are
   reduced to those that hold its components together, so a family of copies
   never becomes a list of all its pairs.
4. The least document of a group is in each of its blocks. Documents of different blocks
   that both hang together with it are in one component already; only the others meet
   the rest of the group in further blocks. So the work for a family of near copies
   grows with its size, not with the square of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .byte_hash import mix
from .components import components
from .shingles import shingle_sets
from .tables import read, select_rows

#: Counters for how common shingles are; a fixed number, whatever the corpus.
_SLOTS, _SLOT_ROW = 1 << 20, 1 << 10
#: Documents in one block of the product, and shingles in all of them (but for a longer text).
BLOCK, BLOCK_SHINGLES = 1024, 4 << 20
_BITS = 2048


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def shingle_frequencies(documents: DataFrame, text: str, width: int) -> np.ndarray:
    """How many documents hold the shingles of each hash slot, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SLOTS, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch.column(0).to_pylist(), width):
                np.add.at(total, _slot(shingles), 1)
        rows = total.astype("<u4").reshape(-1, _SLOT_ROW)
        yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(rows)), pa.int32()), "counts": [r.tobytes() for r in rows]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, counts in zip(*(c.to_pylist() for c in batch.columns)):
                sums[row] = sums.get(row, 0) + np.frombuffer(counts, "<u4").astype(np.int64)
        yield pa.RecordBatch.from_pydict({"row": pa.array(sums, pa.int32()), "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    schema = "row int, counts binary"
    rows = documents.select(text).mapInArrow(count, schema).repartition("row").mapInArrow(add, schema).collect()
    out = np.zeros((_SLOTS // _SLOT_ROW, _SLOT_ROW), np.int64)
    for row in rows:
        out[row["row"]] = np.frombuffer(row["counts"], np.int64)
    return np.minimum(out.ravel(), 2 ** 32 - 1).astype(np.uint32)


def _described(documents: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """Per document its set's digest and size, the rare shingles that lead to partners, and the bitmap."""
    common = documents.sparkSession.sparkContext.broadcast(shingle_frequencies(documents, text, width))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high, low, size, prefix, bitmap = [], [], [], [], []
            for shingles in shingle_sets(batch.column(1).to_pylist(), width):
                n = len(shingles)
                high.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)))
                low.append(int(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)))
                size.append(n)
                order = np.lexsort((shingles, common.value[_slot(shingles)]))
                prefix.append(shingles[order[:n + 1 + (-percent * n // 100)]].view(np.int64) if n else [])
                odd = np.bincount((shingles & np.uint64(_BITS - 1)).astype(np.int64), minlength=_BITS) & 1
                bitmap.append(np.packbits(odd.astype(bool)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(size, pa.int64()),
                 pa.array(prefix, pa.list_(pa.int64())), pa.array(bitmap, pa.binary())],
                names=["key", "high", "low", "size", "prefix", "bitmap"])

    return documents.select(F.col(key).cast("long").alias("key"), text).mapInArrow(
        describe, "key long, high long, low long, size long, prefix array<long>, bitmap binary")


def _by_group(names: list[str], work: Callable[[dict[str, np.ndarray]], pa.RecordBatch]):
    """For rows sorted by their first column: call ``work`` with whole groups, many at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            group = held.column(0).to_numpy()
            whole = int(np.searchsorted(group, group[-1])) if len(group) else 0
            if whole:
                yield work({n: held.column(i).slice(0, whole).to_numpy() for i, n in enumerate(names)})
                held = held.slice(whole)
        if held is not None and len(held):
            yield work({n: held.column(i).to_numpy() for i, n in enumerate(names)})
    return run


def _near_pairs(group: np.ndarray, size: np.ndarray, bits: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs within a group that sizes and bitmaps allow, by their distance in the order of size."""
    left = np.arange(len(group))
    for apart in range(1, len(group)):
        left = left[left < len(group) - apart]
        right = left + apart
        # Sizes rise within a group: once a partner is too large, later ones are too.
        left = left[(group[left] == group[right]) & (100 * size[left] >= percent * size[right])]
        if not len(left):
            return
        right = left + apart
        differ = np.bitwise_count(bits[left] ^ bits[right]).sum(axis=1, dtype=np.int64)
        near = (100 + percent) * differ <= (100 - percent) * (size[left] + size[right])
        yield left[near], right[near]


def _block_links(sets: list[np.ndarray], nodes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links of each document of a block to the least of its component, from the sparse product row by row."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    holders = owner[np.argsort(column, kind="stable")]
    end = np.cumsum(np.bincount(column))
    begin = end - np.bincount(column)
    label = np.arange(len(sets))
    upto = np.concatenate(([0], np.cumsum(size)))
    for i in range(len(sets) - 1):
        if (label[i + 1:] == label[i]).all():
            continue
        own = column[upto[i]:upto[i + 1]]
        count = end[own] - begin[own]
        at = np.repeat(begin[own] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        overlap = np.bincount(holders[at], minlength=len(sets))
        for j in np.flatnonzero(100 * overlap >= percent * (size[i] + size - overlap)):
            if label[i] != label[j]:
                label[label == label[j]] = label[i]
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, label, nodes)
    return [(int(node), int(to)) for node, to in zip(nodes, least[label]) if node != to]


def similar_components(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 4,
                       percent: int = 85) -> DataFrame:
    """(``key``, ``n_shingles``, ``component_id``) of every document.

    Documents link when their shingle sets share ``percent`` per cent of their union or
    more; a component's id is the least key in it. Texts without words link with
    nothing. Rows that repeat a key count as one document.
    """
    described = _described(documents, key, text, width, percent).checkpoint()
    filled = described.where("size > 0")
    # Equal sets are one node, named by its least key.
    classes = filled.groupBy("high", "low").agg(F.min("key").alias("node"))
    # Joined by key as well, so that a text with many copies does not gather in one task.
    nodes = filled.withColumnRenamed("key", "node").join(classes, ["node", "high", "low"], "left_semi")

    # Of the documents with a shingle, those next in size are the likeliest partners: if
    # they are out of bounds, all are, and the visit is dropped before anything is sent.
    by_size = Window.partitionBy("shingle").orderBy("size")
    pivot = F.min("node").over(by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    smaller, larger = F.lag("size").over(by_size), F.lead("size").over(by_size)
    visits = (nodes.select("node", "size", F.explode("prefix").alias("shingle"))
              .select("node", "size", pivot.alias("pivot"), smaller.alias("smaller"), larger.alias("larger"))
              .where(f"100 * smaller >= {percent} * size OR 100 * size >= {percent} * larger")
              .select("pivot", "node", "size").distinct().checkpoint())

    def partners(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
        keep = np.zeros(len(rows["group"]), bool)
        bits = np.frombuffer(b"".join(rows["bitmap"]), np.uint64).reshape(len(keep), -1)
        for left, right in _near_pairs(rows["group"], rows["size"], bits, percent):
            keep[left] = keep[right] = True
        return pa.RecordBatch.from_pydict({"group": rows["group"][keep], "node": rows["node"][keep]})

    def multiply(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
        links = []
        edge = np.flatnonzero(np.diff(rows["group"], prepend=~rows["group"][0], append=~rows["group"][-1]))
        for a, b in zip(edge[:-1], edge[1:]):
            links += _block_links(list(shingle_sets(rows["text"][a:b], width)), rows["node"][a:b], percent)
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    texts = documents.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))

    def product(cells: DataFrame) -> DataFrame:
        """Links between the documents (``node``) of each block (``group``)."""
        near = (cells.join(nodes.select("node", "size", "bitmap"), "node")
                .select("group", "node", "size", "bitmap").repartition("group").sortWithinPartitions("group", "size")
                .mapInArrow(_by_group(["group", "node", "size", "bitmap"], partners), "group long, node long").checkpoint())
        if near.isEmpty():
            return documents.sparkSession.createDataFrame([], "a long, b long")
        return (near.join(select_rows(texts, "node", near.select("node")), "node")
                .select("group", "node", "text").repartition("group").sortWithinPartitions("group")
                .mapInArrow(_by_group(["group", "node", "text"], multiply), "a long, b long").checkpoint())

    def blocks_for(some: Column) -> Column:
        """How many blocks those of a group's documents need."""
        return F.ceil(F.greatest(F.count_if(some) / BLOCK, F.sum(F.when(some, F.col("size")).otherwise(0)) / BLOCK_SHINGLES)).cast("int")

    def numbers(n: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), n), lambda i: i < n)

    # Every document in one block of its group, and the group's least document in each.
    dealt = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    groups = visits.groupBy("pivot").agg(F.min("node").alias("least"), blocks_for(F.lit(True)).alias("g"))
    members = visits.join(groups, "pivot")
    places = F.when(F.col("node") == F.col("least"), numbers(F.col("g"))).otherwise(F.array(dealt(F.col("g"))))
    links = product(members.select("pivot", "node", F.explode(places).alias("i")).select(F.xxhash64("pivot", "i").alias("group"), "node"))

    # In groups of several blocks, those that don't hang together with the least document meet all others.
    hanging = links.select(F.col("a").alias("node"), F.col("b").alias("least"), F.lit(True).alias("hangs"))
    split = (members.where("g > 1").join(hanging.distinct(), ["node", "least"], "left")
             .withColumn("hangs", F.col("hangs").isNotNull() | (F.col("node") == F.col("least"))))
    shares = split.groupBy("pivot").agg(blocks_for(~F.col("hangs")).alias("loose"), blocks_for(F.col("hangs")).alias("fast")).where("loose > 0")
    cell = lambda kind, i, j: F.struct(F.lit(kind).alias("kind"), i.alias("i"), j.alias("j"))
    own_loose, own_fast = dealt(F.col("loose")), dealt(F.col("fast"))
    met = F.when(F.col("hangs"), F.transform(numbers(F.col("loose")), lambda i: cell(1, i, own_fast))).otherwise(F.concat(
        F.transform(numbers(F.col("loose")), lambda i: cell(0, F.least(i, own_loose), F.greatest(i, own_loose))),
        F.transform(numbers(F.col("fast")), lambda j: cell(1, own_loose, j))))
    links = links.union(product(split.join(shares, "pivot").select("pivot", "node", F.explode(met).alias("cell"))
                                .select(F.xxhash64("pivot", "cell").alias("group"), "node")))

    # Components are found per class first: documents then need one join, which Spark can split for a class of many copies.
    placed = (classes.join(components(links), "node", "left")
              .select("high", "low", F.coalesce("component", "node").alias("component")))
    return (described.select("key", "high", "low", "size").join(placed, ["high", "low"], "left")
            .select(F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "key").alias("component_id")))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: four-word shingles, 85 % similarity."""
    return similar_components(read(spark, tables_dir, "documents"))
