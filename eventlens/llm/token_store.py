"""Token ids of a corpus in searchable shards.

Documents are tokenized in the order of their ids and cut into shards of whole
documents. A shard is one row of a Parquet table: its documents, where each one
ends, and a wavelet matrix of all its ids. Any reader can decode a document, count
a token, or find its occurrences from that row alone (``wavelet.WaveletMatrix``).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_dir
from .chunk_table import blocks, id_table, tokenizer_file
from .tables import read
from .wavelet import WaveletMatrix

#: A shard is closed at the end of the block of documents that reaches so many ids
#: (about 2 MB); its planes are then built within the processor's cache.
SHARD_TOKENS = 1 << 20

SHARD_SCHEMA = "part int, shard int, docs array<long>, ends array<long>, n_tokens long, ids binary"


def write_tokens(documents: DataFrame, key: str, text: str, folder: str, tokenizer: str, end_id: int) -> None:
    """Tokenize all texts and write their shards to ``folder``, which must not exist.

    Every document gets ``end_id`` after its ids, so null and empty texts hold that
    id alone. Rows are ordered by ``key``; (``part``, ``shard``) orders the shards.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = id_table(tokenizer)
        part, shard = TaskContext.get().partitionId(), 0
        docs, sizes, ids, held = [], [], [], 0

        def closed() -> pa.RecordBatch:
            row = {"part": part, "shard": shard, "docs": docs, "ends": np.cumsum(sizes).tolist(),
                   "n_tokens": held, "ids": WaveletMatrix.build(np.concatenate(ids)).to_bytes()}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for some in blocks(texts, 2 * SHARD_TOKENS):
                values, counts = table.lookup(texts[some])
                ids.append(np.insert(values, np.cumsum(counts), end_id))
                docs += keys[some]
                sizes += (counts + 1).tolist()
                held += len(ids[-1])
                if held >= SHARD_TOKENS:
                    yield closed()
                    docs, sizes, ids, held, shard = [], [], [], 0, shard + 1
        if docs:
            yield closed()

    schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("docs", pa.list_(pa.int64())),
                        ("ends", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("ids", pa.binary())])
    (documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
     .repartitionByRange("key").sortWithinPartitions("key")
     .mapInArrow(encode, SHARD_SCHEMA).write.parquet(folder))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document, decoded from its shard: ``doc_id``, ``start`` (ids of
    all documents before it), ``n_tokens``, and the checksum of its ids as
    little-endian unsigned 32-bit integers."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(folder)
    earlier = lambda order: F.coalesce(F.sum("n_tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Ids before a shard: those of earlier parts (one row each) and of earlier shards of its part.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).select(
        "part", earlier(Window.orderBy("part")).alias("parts"))
    offsets = shards.select("part", "shard", earlier(Window.partitionBy("part").orderBy("shard")).alias("shards")).join(
        parts, "part").select("part", "shard", (F.col("parts") + F.col("shards")).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, shard, docs, ends, data in zip(*(c.to_pylist() for c in batch.columns)):
                ids = WaveletMatrix.from_bytes(data).values().astype("<u4")
                starts = [0, *ends[:-1]]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part] * len(docs), pa.int32()), "shard": pa.array([shard] * len(docs), pa.int32()),
                    "doc_id": pa.array(docs, pa.int64()), "within": starts,
                    "n_tokens": [b - a for a, b in zip(starts, ends)],
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]})

    rows = shards.select("part", "shard", "docs", "ends", "ids").mapInArrow(
        decode, "part int, shard int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return rows.join(offsets, ["part", "shard"]).select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents, each followed by id 2, and read them back."""
    folder = new_work_dir(spark, "token-shards")
    write_tokens(read(spark, tables_dir, "documents"), "doc_id", "text", folder, tokenizer_file("word_bpe_49k.json"), 2)
    return read_tokens(spark, folder)
