"""Packing documents into training sequences without reordering them.

The token stream is cut into windows of at most ``length`` ids. A cut costs
nothing at a document's end, a little at a sentence's end and more elsewhere;
padding costs one per id. The cheapest cuts come from dynamic programming over the
possible places, where a monotone queue keeps the best earlier cut within reach, so
a place costs constant time.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .chunk_table import blocks, id_table, tokenizer_file
from .tables import read

SENTENCE_CUT, OTHER_CUT = 4, 16  # in padding ids
_SPACING = 32  # places offered where no sentence ends

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")


def best_cuts(places: np.ndarray, costs: np.ndarray, length: int, goes_on: bool = False) -> list[int]:
    """Ends of the cheapest windows that cover 0 to ``places[-1]``.

    ``places`` are the ascending ends allowed, no more than ``length`` apart;
    ``costs`` is what cutting there costs beside the padding. If the stream
    ``goes_on``, the last cut is the cheapest one within reach of the end, and the
    rest is left for later.
    """
    spots, price = [0, *places.tolist()], [0, *costs.tolist()]
    value, back = [0] * len(spots), [0] * len(spots)  # value: cheapest total so far, plus the place
    queue = deque([0])
    for j in range(1, len(spots)):
        at = spots[j]
        while spots[queue[0]] < at - length:
            queue.popleft()
        back[j] = i = queue[0]
        value[j] = new = value[i] + length + price[j]
        while queue and value[queue[-1]] >= new:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(spots) - 1
    if goes_on:
        # Costs differ between places by padding alone, so compare within one window's reach.
        reach = range(bisect_right(spots, spots[-1] - length), len(spots))
        j = min(reach, key=lambda i: (value[i], -i))
    while j:
        cuts.append(spots[j])
        j = back[j]
    return cuts[::-1]


def _places(ids: np.ndarray, ends: np.ndarray, closing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, and at what cost."""
    cost = np.full(len(ids) + 1, -1, np.int16)
    cost[_SPACING::_SPACING] = OTHER_CUT
    cost[1:][closing[ids]] = SENTENCE_CUT
    cost[ends] = 0
    places = np.flatnonzero(cost[1:] >= 0) + 1
    return places, cost[places]


def sentence_ends(tokenizer: str) -> np.ndarray:
    """By token id: whether its text ends a sentence or a line."""
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(tokenizer)
    out = np.zeros(loaded.get_vocab_size(), dtype=bool)
    for token, i in loaded.get_vocab().items():
        out[i] = token.endswith((".", "!", "?", "Ċ"))  # U+010A stands for a line feed
    return out


def pack(documents: DataFrame, key: str, text: str, tokenizer: str, end_id: int, length: int = 1024,
         block_tokens: int = 1 << 18) -> DataFrame:
    """One row per piece of a document in a sequence (``PIECE_SCHEMA``).

    Each document is its ids followed by ``end_id``; null and empty texts are that id
    alone. Every id lies in exactly one piece. The order of the input rows is kept
    within its partitions, which are packed side by side without a shuffle; only the
    last sequence of a partition can be short for want of documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, closing = id_table(tokenizer), sentence_ends(tokenizer)
        sequence = TaskContext.get().partitionId() << 40
        # The stream not yet packed: its ids, and (key, first id's place in the document, ids here, ids in all).
        ids, parts = np.empty(0, np.uint32), []

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal ids, parts, sequence
            cuts = best_cuts(*_places(ids, np.cumsum([n for _, _, n, _ in parts]), closing), length, goes_on=not last)
            rows, data = [], ids.astype("<u4")
            at = begin = used = taken = 0  # taken: ids of parts[used] in earlier sequences
            for end in cuts:
                while at < end:
                    doc, start, n, total = parts[used]
                    size = min(n - taken, end - at)
                    rows.append((doc, start + taken, size, zlib.crc32(data[at:at + size]), total, sequence, at - begin))
                    at, taken = at + size, taken + size
                    if taken == n:
                        used, taken = used + 1, 0
                begin, sequence = end, sequence + 1
            ids, parts = ids[at:], parts[used:]
            if taken:
                doc, start, n, total = parts[0]
                parts[0] = doc, start + taken, n - taken, total
            columns = list(zip(*rows)) or [[]] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for some in blocks(texts, block_tokens * 2):
                values, counts = table.lookup(texts[some])
                ids = np.concatenate((ids, np.insert(values, np.cumsum(counts), end_id)))
                parts += [(k, 0, n, n) for k, n in zip(keys[some], (counts + 1).tolist())]
                if len(ids) >= block_tokens:
                    yield packed(last=False)
        if len(ids):
            yield packed(last=True)

    names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
    return documents.select(F.col(key).cast("long"), text).mapInArrow(run, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 ids, each document ended by id 0."""
    return pack(read(spark, tables_dir, "documents"), "doc_id", "text", tokenizer_file("byte_bpe_50k.json"), 0)
