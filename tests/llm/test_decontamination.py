"""The whole result per document against plain comparison of word lists."""

import hashlib
import random
import re

from eventlens.llm.decontamination import contaminated_documents


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(docs, items, width=10):
    windows = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - width + 1) if words else 0):
            windows.setdefault(tuple(words[i:i + width]), set()).add(str(item))
    out = []
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for i in range(len(words)):
            for window, names in windows.items():
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= names
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc, len(words), len(hit), len(found), digest, bool(hit)))
    return sorted(out)


def check(spark, folder, docs, items):
    spark.createDataFrame([(*d, "extra", 1) for d in docs], "doc_id long, text string, items string, hash int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert sorted(map(tuple, contaminated_documents(spark, str(folder)).collect())) == plain(docs, items)


def test_equals_plain_comparison(spark, tmp_path):
    pick = random.Random(3)
    text = lambda n: "".join(pick.choice(["a", "B", "b", "é", "É", "x1"]) + pick.choice([" ", ", ", "-", "\n"]) for _ in range(n))
    items = [(i, text(pick.choice([2, 5, 11, 14, 30]))) for i in range(12)] + [(20, None), (21, "--"), (22, "a b"), (3, "b a B")]
    docs = [(i, text(pick.randrange(40)) + (pick.choice(items)[1] or "")) for i in range(80)] + [(90, None), (91, ""), (92, "a"), (93, "A b")]
    check(spark, tmp_path, docs, items)


def test_without_benchmark_or_documents(spark, tmp_path):
    check(spark, tmp_path / "1", [(1, "a b c")], [])
    check(spark, tmp_path / "2", [], [(1, "a b c")])
