"""Phrases whose words meet far more often than they would by chance.

Every block of text becomes weighted automata of its word sequences, one per range of
beginnings; those of a range are united and their counts added. What a phrase's parts
count is read from the automata of the parts' ranges, by composing these with an
automaton of all parts asked for. Only automata and frequent phrases are shuffled.

A range covers the first two words, so a word that opens a large share of all
sequences is still spread over many ranges.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.session import new_work_dir

from .count_machines import Grams, build, compose, cut, in_order, packed, prefix_ranges, select, spelled, union, unpacked
from .tables import read

#: Bytes of text counted at once, and the most automata that are united at once.
BLOCK_BYTES, FAN = 1 << 23, 128
#: Parts in which a language's phrases are ranked before the best of all are.
SLICES = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_ENDS = b".,;:!?\n\x0b\x0c\r"
#: 0 for a letter of a word, 1 for a space, 2 for the end of a piece.
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[list(_ENDS)] = 2


def counted(text: bytes, longest: int) -> Grams:
    """The counts of all runs of 1 to ``longest`` words within pieces of ``text``."""
    raw = _LOWER[np.frombuffer(text, np.uint8)]
    kind = _KIND[raw]
    edge = np.flatnonzero(np.diff(kind == 0, prepend=False, append=False))
    start, end = edge[0::2], edge[1::2]
    lengths = pa.py_buffer(np.concatenate(([0], np.cumsum(end - start))).astype(np.int32))
    every = pa.BinaryArray.from_buffers(pa.binary(), len(start), [None, lengths, pa.py_buffer(raw[kind == 0])]).dictionary_encode()
    order = pc.sort_indices(every.dictionary).to_numpy()
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    word, piece = rank[every.indices.to_numpy()], np.searchsorted(np.flatnonzero(kind == 2), start)
    rows = []
    for size in range(1, min(longest, len(word)) + 1):
        last = len(word) - size + 1
        inside = np.flatnonzero(piece[:last] == piece[size - 1:])
        codes = np.full((len(inside), longest), -1, np.int32)
        for k in range(size):
            codes[:, k] = word[inside + k]
        rows.append(codes)
    codes = np.concatenate(rows) if rows else np.empty((0, longest), np.int32)
    return in_order(every.dictionary.take(pa.array(order)), codes, np.ones(len(codes), np.int64))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """The texts of each language in blocks of about ``BLOCK_BYTES``, cut between pieces. Only
    a piece longer than that makes a longer block."""
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            while text:
                room = BLOCK_BYTES - sizes.get(lang, 0)
                at = len(text)
                if at > room:
                    at = 1 + max(text.rfind(bytes([e]), 0, room) for e in _ENDS) or 1 + min(
                        (p for e in _ENDS if (p := text.find(bytes([e]), room)) >= 0), default=len(text) - 1)
                waiting.setdefault(lang, []).append(text[:at])
                sizes[lang] = sizes.get(lang, 0) + at + 1
                text = text[at:]
                if text or sizes[lang] >= BLOCK_BYTES:
                    yield lang, b"\n".join(waiting.pop(lang))
                    del sizes[lang]
        if sum(sizes.values()) > 4 * BLOCK_BYTES:
            yield from ((k, b"\n".join(v)) for k, v in waiting.items())
            waiting, sizes = {}, {}
    yield from ((k, b"\n".join(v)) for k, v in waiting.items())


def phrase_counts(docs: DataFrame, lang: str, text: str, longest: int, least: int) -> tuple[DataFrame, int]:
    """``lang, range, machine, words``: per prefix range the automaton of all runs of 1 to
    ``longest`` words that occur ``least`` times or more, and how many words start there. Also
    returns the number of ranges.

    Blocks are united in rounds, each of at most ``FAN`` automata of a range; a round's
    results are cut into finer ranges for the next, so no task holds more than about a block's worth
    of sequences, however large the input.
    """
    source = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text")).where("text IS NOT NULL")
    blocks = -(-(source.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1) // BLOCK_BYTES)
    rounds = next(r for r in range(1, 64) if FAN ** r >= blocks)
    fan = next(f for f in range(1, FAN + 1) if f ** rounds >= blocks)
    names = ["lang", "group", "range", "machine"]
    schema = "lang string, group long, range long, machine binary"

    def parts(lang: str, group: int, grams: Grams, ranges: int) -> pa.RecordBatch:
        found = [(lang, group, at, packed(machine)) for at, machine in cut(grams, ranges)]
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate(
            [pa.string(), pa.int64(), pa.int64(), pa.binary()])], names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, (lang, block) in enumerate(_blocks(batches)):
            # The same group when the task runs again.
            group = zlib.crc32(f"{TaskContext.get().partitionId()} {n}".encode()) % fan ** (rounds - 1)
            yield parts(lang, group, counted(block, longest), fan)

    def united(table: pa.Table) -> Grams:
        return union([unpacked(m.as_py()) for m in table.column("machine")])

    def refine(depth: int):
        def run(table: pa.Table) -> pa.Table:
            lang, group = table.column("lang")[0].as_py(), table.column("group")[0].as_py()
            return pa.Table.from_batches([parts(lang, group // fan, united(table), fan ** (depth + 1))])
        return run

    def finish(table: pa.Table) -> pa.Table:
        grams = united(table)
        single = grams.codes[:, 1] < 0 if longest > 1 else np.ones(len(grams.codes), bool)
        frequent = build(select(grams, np.flatnonzero(grams.counts >= least)))
        return pa.table({"lang": table.column("lang").slice(0, 1), "range": table.column("range").slice(0, 1),
                         "machine": pa.array([packed(frequent)], pa.binary()), "words": pa.array([int(grams.counts[single].sum())])})

    machines = source.mapInArrow(count, schema)
    for depth in range(1, rounds):
        machines = machines.groupBy("lang", "group", "range").applyInArrow(refine(depth), schema)
    machines = machines.groupBy("lang", "range").applyInArrow(finish, "lang string, range long, machine binary, words long")
    return machines, fan ** rounds


def _cuts(machines: DataFrame, ranges: int) -> DataFrame:
    """Every phrase of two words or more, once for each place where it can be cut in two, with both
    parts and their ranges."""
    names = ["lang", "phrase", "size", "a", "cut", "first", "first_range", "rest", "rest_range"]
    kinds = [pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams = spelled(unpacked(data.as_py()))
                words, sizes = grams.words.to_pylist(), (grams.codes >= 0).sum(axis=1)
                for at in range(1, grams.codes.shape[1]):
                    rows = np.flatnonzero(sizes > at)
                    codes = grams.codes[rows]
                    if not len(rows):
                        continue
                    ends = prefix_ranges(grams.words, codes[:, at:], ranges)
                    begins = prefix_ranges(grams.words, np.where(np.arange(codes.shape[1]) < at, codes, -1), ranges)
                    spoken = [[words[c] for c in row if c >= 0] for row in codes.tolist()]
                    columns = [[lang] * len(rows), [b" ".join(s) for s in spoken], sizes[rows], grams.counts[rows], [at] * len(rows),
                               [b" ".join(s[:at]) for s in spoken], begins, [b" ".join(s[at:]) for s in spoken], ends]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return machines.select("lang", "machine").mapInArrow(run, "lang string, phrase binary, size long, a long, cut long, first binary, "
                                                              "first_range long, rest binary, rest_range long")


def _answers(machines: DataFrame, asked: DataFrame, longest: int) -> DataFrame:
    """``lang, part, n``: the counts of the phrases ``asked`` for (``lang, range, part``)."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = [p.split(b" ") for p in right.column("part").to_pylist()] if left.num_rows else []
        if not parts:
            return pa.table({"lang": pa.array([], pa.string()), "part": pa.array([], pa.binary()), "n": pa.array([], pa.int64())})
        words = sorted({w for p in parts for w in p})
        number = {w: i for i, w in enumerate(words)}
        codes = np.array([[number[w] for w in p] + [-1] * (longest - len(p)) for p in parts], np.int32)
        questions = build(in_order(pa.array(words, pa.binary()), codes, np.ones(len(codes), np.int64)))
        found = compose(questions, unpacked(left.column("machine")[0].as_py()))
        spoken = [b" ".join(words[c] for c in row if c >= 0) for row in found.codes.tolist()]
        lang = left.column("lang")[0].as_py()
        return pa.table({"lang": pa.array([lang] * len(spoken), pa.string()), "part": pa.array(spoken, pa.binary()), "n": pa.array(found.counts)})

    return (machines.select("lang", "range", "machine").groupBy("lang", "range").cogroup(asked.groupBy("lang", "range"))
            .applyInArrow(run, "lang string, part binary, n long"))


def collocations(docs: DataFrame, lang: str, text: str, longest: int = 3, least: int = 10, covered_percent: int = 50,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A-Z count as a-z. Texts end in pieces at ``.,;:!?`` and line breaks, pieces in words at
    spaces and tabs, and a phrase is a run of 2 to ``longest`` words in a piece that occurs
    ``least`` times or more (``a``). It scores ``floor(1000000 * a * a / (l * r))`` for the cut
    into parts, occurring ``l`` and ``r`` times, that scores lowest, the first of equals. A
    phrase goes if a longer one around it occurs at least ``covered_percent`` % as often. ``n``
    is the language's number of words. Equal scores rank by ``a``, then by phrase.

    Null texts have no words, texts without a language share ``und``, and repeated rows
    count each time. Memory grows with the longest single piece, not with texts.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "collocations")
    machines, ranges = phrase_counts(docs, lang, text, longest, least)
    machines.write.parquet(f"{folder}/machines")
    machines = spark.read.parquet(f"{folder}/machines")
    _cuts(machines, ranges).write.parquet(f"{folder}/cuts")
    cuts = spark.read.parquet(f"{folder}/cuts")
    asked = (cuts.select("lang", F.col("first_range").alias("range"), F.col("first").alias("part"))
             .union(cuts.select("lang", "rest_range", "rest")).distinct())
    _answers(machines, asked, longest).write.parquet(f"{folder}/parts")
    counts = spark.read.parquet(f"{folder}/parts")

    # Exact for counts up to 10^15: a * a * 1000000 then has at most 37 digits.
    score = F.expr("(CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0)) * 1000000BD) DIV (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))")
    scored = (cuts.join(counts.select("lang", F.col("part").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(counts.select("lang", F.col("part").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]).withColumn("score", score))
    lowest = F.min(F.struct("score", "cut", "l", "r")).alias("lowest")
    phrases = scored.groupBy("lang", "phrase").agg(F.first("a").alias("a"), lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")
    # The longer a phrase, the rarer, so those of one word more decide.
    longer = cuts.where("size > 2").select("lang", "a", F.explode(F.array(
        F.when(F.col("cut") == F.col("size") - 1, F.col("first")), F.when(F.col("cut") == 1, F.col("rest")))).alias("phrase"))
    longer = longer.where("phrase IS NOT NULL").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * covered_percent))
    totals = machines.groupBy("lang").agg(F.sum("words").alias("n"))
    place = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase"))
    # The best of every slice first, so that no task ranks all phrases of a language.
    sliced = kept.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(SLICES)))
    best = sliced.withColumn("rank", place("lang", "slice")).where(F.col("rank") <= top)
    return (best.withColumn("rank", place("lang")).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", F.col("phrase").cast("string").alias("phrase"), "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language of the documents."""
    return collocations(read(spark, tables_dir, "documents"), "lang", "text")
