"""Token counts, the token store and packing against the tokenizers library."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventlens.llm.chunk_table import id_table, tokenizer_file
from eventlens.llm.packing import best_cuts, pack
from eventlens.llm.token_counts import merged_count, with_token_counts
from eventlens.llm.token_store import read_tokens, write_tokens
from eventlens.llm.wavelet import WaveletMatrix

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXTS = [None, "", " ", "  a  b \n\n c\n", "can't 'tis DON'T a's", "é, »,x! a b c", "x<|endoftext|> y  <|endoftext|>z",
         "ΑΣ İstanbul é 二三 4,567.89 ½", "\x1c\x1f x\t\tfoo\tbar", "word " * 3000, "a \nb\n c \n",
         "Price: \u00a0 \u00a0 10", "a \u00a0 b", *(f"x{c} {c} {c}y {c}z{c} w" for c in "\u0085\u00a0\u1680\u2003\u2028\u202f\u205f\u3000")]


def library_ids(name, texts):
    encoded = Tokenizer.from_file(tokenizer_file(name)).encode_batch([x or "" for x in texts], add_special_tokens=False)
    return [e.ids for e in encoded]


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=60, deadline=None)
@given(texts=st.lists(st.text(alphabet=st.sampled_from("aB'st.,! \n\t é9<|>"), max_size=30), max_size=5))
def test_ids_equal_the_library(name, texts):
    values, counts = id_table(tokenizer_file(name)).lookup(texts + TEXTS)
    parts = np.split(values, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == library_ids(name, texts + TEXTS)


def test_merging_takes_the_lowest_rank_first():
    assert merged_count(list("aaab"), {("a", "a"): 0, ("aa", "a"): 2, ("a", "b"): 1}) == 2  # aa, ab
    assert merged_count(list("abc"), {}) == 3


@pytest.mark.parametrize("name", FILES)
def test_counts_equal_the_library(spark, name):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = with_token_counts(df, ["doc_id", "text"], "text", tokenizer_file(name)).collect()
    assert {r.doc_id: r.n_tokens for r in got} == dict(enumerate(map(len, library_ids(name, TEXTS))))
    assert with_token_counts(df.limit(0), ["doc_id"], "text", tokenizer_file(name)).collect() == []


@given(st.lists(st.integers(0, 70000), max_size=700))
@settings(max_examples=30, deadline=None)
def test_wavelet_matrix(values):
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(np.array(values, np.uint32)).to_bytes())
    assert matrix.values().tolist() == values
    for i in range(0, len(values), 50):
        places = [k for k, v in enumerate(values) if v == values[i]]
        assert matrix[i] == values[i] and matrix.count(values[i]) == len(places) and matrix.count(values[i], i) == places.index(i)
        assert matrix.find(values[i], len(places) - 1) == places[-1] and matrix.find(values[i], len(places)) == -1
    assert matrix.count(1 << 20) == 0 and matrix.find(1 << 20, 0) == -1


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_store_round_trip(spark, scratch):
    df = spark.createDataFrame([(9 - i, x) for i, x in enumerate(TEXTS)], "doc_id long, text string")
    write_tokens(df, "doc_id", "text", f"{scratch}/tokens", tokenizer_file(FILES[0]), 2)
    want, start = [], 0
    for key, ids in sorted((9 - i, ids) for i, ids in enumerate(library_ids(FILES[0], TEXTS))):
        want.append((key, start, len(ids) + 1, checksum([*ids, 2])))
        start += len(ids) + 1
    assert sorted(map(tuple, read_tokens(spark, f"{scratch}/tokens").collect())) == want


def test_best_cuts_equal_trying_all():
    random = np.random.default_rng(1)
    for _ in range(30):
        places = np.cumsum(random.integers(1, 6, 12))
        costs = random.integers(0, 5, 12)
        price = dict(zip(places.tolist(), costs.tolist()))
        cheapest = {0: 0}
        for p in places.tolist():
            cheapest[p] = price[p] + min(c + 8 - (p - q) for q, c in cheapest.items() if p - q <= 8)
        cuts = best_cuts(places, costs, 8)
        assert sum(price[b] + 8 - (b - a) for a, b in zip([0, *cuts], cuts)) == cheapest[int(places[-1])]


def test_packing_places_every_id_once(spark):
    texts = [*TEXTS, "One sentence. " * 900, None, "tail"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = pack(df, "doc_id", "text", tokenizer_file(FILES[1]), 0, length=256, block_tokens=500).collect()
    ids = [[*x, 0] for x in library_ids(FILES[1], texts)]
    for doc, own in enumerate(ids):
        pieces = sorted((r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows if r.doc_id == doc)
        assert [p[0] for p in pieces] == [0, *np.cumsum([p[1] for p in pieces])[:-1]] and sum(p[1] for p in pieces) == len(own)
        assert all(checksum(own[a:a + n]) == c and total == len(own) for a, n, c, total in pieces)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256 and len(sequences) <= sum(sequences.values()) / 256 + 2
