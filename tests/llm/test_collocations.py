"""Phrase mining and its automata against plain counting."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eventlens.llm import collocations as C
from eventlens.llm import count_machines as M


def plain(rows, longest=3, least=10, covered=50, top=2000):
    counts, total = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                own.update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        found = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= covered * a and inside(p, q) for q, b in frequent.items()):
                continue
            score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, n + 1, p.decode(), -a, l, r, total[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def made_up_texts(n, seed=4):
    pick = random.Random(seed)
    words = ["the", "The", "a", "new", "york", "é", "É", "x", "y-z", " ", "of"]
    return [(pick.choice(["en", "de", None]), "".join(pick.choice(words) + pick.choice(["", " ", " ", "  ", "\t", ", ", ".", "\n"])
                                                      for _ in range(pick.randrange(60)))) for _ in range(n)]


@pytest.mark.parametrize("block,fan,longest", [(1 << 23, 128, 3), (700, 3, 3), (900, 2, 4)])
def test_equals_plain_counting(spark, monkeypatch, block, fan, longest):
    monkeypatch.setattr(C, "BLOCK_BYTES", block)
    monkeypatch.setattr(C, "FAN", fan)
    rows = made_up_texts(150) + [("en", None), (None, ""), ("fr", "once only")] + [("de", "new york " * 400)] * 2
    df = spark.createDataFrame([(*r, "extra", 1) for r in rows], "lang string, text string, phrase string, a long").repartition(3)
    got = C.collocations(df, "lang", "text", longest, 10, 50, 40)
    assert sorted(map(tuple, got.collect())) == plain(rows, longest, 10, 50, 40)


def test_nothing_to_find(spark):
    df = spark.createDataFrame([], "lang string, text string")
    assert C.collocations(df, "lang", "text").collect() == []
    assert C.collocations(spark.createDataFrame([("en", "one two")], "lang string, text string"), "lang", "text").collect() == []


def table(rows, longest=3):
    words = sorted({w for r in rows for w in r})
    codes = np.array([[words.index(w) for w in r] + [-1] * (longest - len(r)) for r in rows], np.int32).reshape(-1, longest)
    return M.in_order(pa.array([w.encode() for w in words], pa.binary()), codes, np.ones(len(codes), np.int64))


def as_counter(grams):
    words = grams.words.to_pylist()
    return Counter({tuple(words[c].decode() for c in row if c >= 0): n for row, n in zip(grams.codes.tolist(), grams.counts.tolist())})


def test_machines_keep_add_and_compose_counts():
    pick = random.Random(1)
    draw = lambda n, letters: [tuple(pick.choice(letters) for _ in range(pick.randrange(1, 4))) for _ in range(n)]
    one, two = draw(900, "abcdefg"), draw(700, "defghij")
    machines = [M.unpacked(M.packed(M.build(table(rows)))) for rows in (one, two)]
    assert as_counter(M.spelled(machines[0])) == Counter(one)
    assert as_counter(M.union(machines)) == Counter(one) + Counter(two)
    both = M.compose(*machines)
    assert as_counter(both) == Counter({g: n for g, n in Counter(two).items() if g in set(one)})
    parts = [as_counter(M.spelled(m)) for _, m in M.cut(table(one), 5)]
    assert len(parts) == 5 and sum(parts, Counter()) == Counter(one)


def test_equal_endings_share_states():
    rows = [(a, b, "end") for a in "abcdefgh" for b in "stuvwxyz"]
    machine = M.build(table(rows))
    assert [len(level.label) for level in machine.levels] == [8, 8, 1]


def test_blocks_hold_whole_pieces(monkeypatch):
    monkeypatch.setattr(C, "BLOCK_BYTES", 20)
    text = b"aa bb. cc dd ee, a piece longer than any block; ff"
    batch = pa.RecordBatch.from_arrays([pa.array(["en", "en"]), pa.array([text, b"gg hh"], pa.binary())], names=["lang", "text"])
    blocks = [b for _, b in C._blocks(iter([batch]))]
    pieces = lambda x: [p.strip() for p in re.split(b"[.,;\n]", x) if p.strip()]
    assert [p for b in blocks for p in pieces(b)] == pieces(text) + [b"gg hh"] and len(blocks) > 2
