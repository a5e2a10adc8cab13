"""Weighted rendezvous hashing of record keys over shards.

Every shard draws a score from the record's key, and the highest score takes
the record. A new shard therefore takes records only into itself, and removing
one moves only its own records; weights give a shard a proportionate share.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read

#: Hash buckets per shard in which slots are numbered independently. A shard
#: of 10^10 records then has 10^7 in each bucket, and the table of bucket
#: offsets never exceeds shards x buckets rows.
SLOT_BUCKETS = 1024


def _score(key: Column, shard: int, weight: float) -> Column:
    """(-weight / ln u, -shard) with u uniform in (0, 1); ties go to the lower shard."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) * F.lit(2.0 ** -53)
    return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("score"), F.lit(-shard).alias("minus"))


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a record key.

    Only the key and the weights decide. A weight of 0 closes a shard. Null is a
    key like any other, so all records without a key share one shard.
    """
    if any(w < 0 or not math.isfinite(w) for w in weights) or not any(weights):
        raise ValueError("weights must be finite, not negative, and not all zero")
    scores = [_score(key, i, w) for i, w in enumerate(weights) if w]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return (-best["minus"]).cast("int")


def with_slots(placed: DataFrame, key: str, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add ``slot``, numbering each shard's records 0, 1, 2, ... without gaps.

    The order is that of the key's hash bucket, then the key; records that repeat
    a key are neighbours. No shard passes through one task: rows are numbered
    within a bucket and shifted by the counts of the buckets before it. An input
    column named like ``slot`` is replaced.
    """
    bucket, before = "__slot_bucket", "__slot_before"
    rows = placed.withColumn(bucket, F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(SLOT_BUCKETS)))
    counts = rows.groupBy(shard, bucket).count()
    earlier = F.sum("count").over(Window.partitionBy(shard).orderBy(bucket)) - F.col("count")
    offsets = counts.select(shard, bucket, earlier.alias(before))
    row = F.row_number().over(Window.partitionBy(shard, bucket).orderBy(key))
    return (rows.withColumn(slot, row - F.lit(1))
            .join(F.broadcast(offsets), [shard, bucket])
            .withColumn(slot, F.col(slot) + F.col(before)).drop(bucket, before))


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Place all documents on equal shards by their id.

    One row per document with its size (UTF-8 bytes of the text plus 1; no text
    counts 0 bytes), the text's checksum, its shard and slot there, and the shard
    it would have with one shard more.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    placed = read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), [1.0] * shards).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
    return with_slots(placed, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
