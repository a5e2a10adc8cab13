"""Counting byte-pair tokens without producing them.

A word starts as one symbol per byte. The adjacent pair of lowest rank is merged
until no known pair is left; each merge removes one symbol, so the count is the
number of bytes less the merges. A heap holds the pairs and a linked list the
symbols, which makes a word of n bytes cost n log n.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Mapping
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .chunk_table import ChunkTable, tokenizer_file
from .tables import read
from .text_map import map_texts


def merged_count(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """How many symbols are left after all merges; equal ranks merge leftmost first."""
    symbols = list(symbols)
    left, right = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
    heap = [(ranks[p], i, *p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
    heapq.heapify(heap)
    count = len(symbols)
    while heap:
        _, i, a, b = heapq.heappop(heap)
        j = right[i]
        if symbols[i] != a or j >= len(symbols) or symbols[j] != b:
            continue  # one of the two has been merged meanwhile
        symbols[i], symbols[j] = a + b, ""
        right[i] = k = right[j]
        count -= 1
        if k < len(symbols):
            left[k] = i
            if (p := (a + b, symbols[k])) in ranks:
                heapq.heappush(heap, (ranks[p], i, *p))
        if (h := left[i]) >= 0 and (p := (symbols[h], a + b)) in ranks:
            heapq.heappush(heap, (ranks[p], h, *p))
    return count


@cache
def count_table(path: str) -> ChunkTable:
    """Token counts for a tokenizers file with a byte-pair model. Normalising and
    splitting into words are the file's own; only merging is done here."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    model = json.loads(tokenizer.to_str())["model"]
    ranks = {tuple(m): i for i, m in enumerate(model["merges"])}
    suffix = model["end_of_word_suffix"] or ""
    special = [x.content for x in tokenizer.get_added_tokens_decoder().values()]
    specials = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
    normalise: Callable[[str], str] = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    known: dict[str, int] = {}

    def count(chunk: str) -> list[int]:
        parts = specials.split(chunk)
        total = len(parts) - 1
        for part in parts:
            for word, _ in split(normalise(part)):
                if (n := known.get(word)) is None:
                    if len(known) >= 1_000_000:
                        known.clear()
                    n = known[word] = merged_count([*word[:-1], word[-1] + suffix], ranks)
                total += n
        return [total]

    return ChunkTable(lambda chunks: [count(c) for c in chunks], special)


def with_token_counts(rows: DataFrame, keep: list, text: str, tokenizer: str) -> DataFrame:
    """``keep`` columns and ``n_tokens``, the tokens of the whole text: no begin, end or
    padding tokens, nothing cut off, 0 for null and empty texts."""

    def prepare():
        table = count_table(tokenizer)

        def counts(texts):
            values, chunks = table.lookup(texts)
            upto = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
            end = np.cumsum(chunks)
            return [upto[end] - upto[end - chunks]]

        return counts

    return map_texts(rows, keep, text, "n_tokens long", prepare)


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 2048) -> DataFrame:
    """Size and token count of every document, and whether it exceeds ``limit`` tokens."""
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")
    counted = with_token_counts(read(spark, tables_dir, "documents"), ["doc_id", size], "text",
                                tokenizer_file("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
