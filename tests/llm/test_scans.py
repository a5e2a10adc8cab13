"""Secrets, benchmark passages and near duplicates against plain Python."""

import random
import re

from pyspark.sql import functions as F

from eventlens.llm import decontamination, shingle_join
from eventlens.llm.decontamination import contamination, without_spans
from eventlens.llm.secret_scan import RULES, Rule, addressed, findings_by_path, redacted, scan_unseen

# Credentials made up for the test.
KEY = "AKIA" + "ABCD1234EFGH56"
TEXTS = {
    1: f"é token: abcdefghij12 and {KEY}x", 2: None, 3: "", 4: "PassWord='short' secret = \"0123456789abcdef01\"",
    5: f"é token: abcdefghij12 and {KEY}x", 6: "token=secret\":abcdefghijklmnop 0123456789abcdef", 7: "api-key x",
    8: f"{KEY}0123456789abcdefabcdef tail",
}


def plain(text):
    found = []
    for rank, r in enumerate(RULES):
        for m in re.finditer(r.pattern, text or ""):
            if len(m[r.group]) >= r.least:
                found.append((m.start(), rank, m.end(), r.kind))
    return [(kind, a, b) for a, _, b, kind in sorted(found)]


def versions(spark, texts):
    return addressed(spark.createDataFrame(list(texts.items()), "doc long, text string"), "doc", "text")


def test_findings_reach_every_path_of_a_blob(spark):
    rows = versions(spark, TEXTS)
    ledger = scan_unseen(rows)
    assert ledger.count() == 6  # 1 and 5 share a blob, and so do null and empty
    got = {r.path: [tuple(f) for f in r.findings] for r in findings_by_path(rows, ledger).collect()}
    assert got == {k: plain(x) for k, x in TEXTS.items()}
    assert got[1] and got[1] == got[5] and got[8]


def test_only_unseen_pairs_of_blob_and_rule_are_scanned(spark):
    rows = versions(spark, TEXTS)
    ledger = scan_unseen(rows).checkpoint()
    assert scan_unseen(rows, ledger).count() == 0
    more = versions(spark, TEXTS | {9: "new deadbeefdeadbeef00"})
    assert [r.rules for r in scan_unseen(more, ledger).collect()] == [[r.key for r in RULES]]
    newer = [*RULES[:2], Rule("hex", r"[0-9a-f]{20,}", version=2)]
    again = scan_unseen(rows, ledger, newer)
    assert {tuple(r.rules) for r in again.collect()} == {("hex@2",)} and again.count() == 6
    found = findings_by_path(rows, ledger.union(again), newer).collect()
    assert {r.path: sum(f.kind == "hex" for f in r.findings) for r in found}[6] == 0


def test_redaction_replaces_each_secret_once(spark):
    rows = versions(spark, TEXTS)
    found = findings_by_path(rows, scan_unseen(rows)).join(rows, "path")
    got = {r.path: r.clean for r in found.select("path", redacted(F.col("text"), F.col("findings")).alias("clean")).collect()}
    assert got[1] == "é [SECRET] and [SECRET]x" and got[7] == "api-key x" and got[8] == "[SECRET] tail" and got[3] == ""


def test_contamination(spark):
    words = [f"w{i}" for i in range(30)]
    items = spark.createDataFrame([(1, " ".join(words[:12])), (2, "Tiny item"), (3, None), (4, "--")], "item_id long, text string")
    docs = {1: "x " + ", ".join(words[:11]).upper() + " y", 2: " ".join(words[1:10]), 3: "a tiny-ITEM, tiny item", 4: None, 5: "",
            6: " ".join(words[:12] * 2)}
    df = spark.createDataFrame([(k, x, "clash") for k, x in docs.items()], "doc_id long, text string, items string")
    got = {r.doc_id: (r.n_hit, r["items"], [tuple(s) for s in r.spans]) for r in contamination(df, items).collect()}
    assert {k: v[:2] for k, v in got.items()} == {1: (11, ["1"]), 3: (4, ["2"]), 6: (24, ["1"])}
    clean = df.join(contamination(df, items).select("doc_id", "spans"), "doc_id")
    left = {r.doc_id: r.t for r in clean.select("doc_id", without_spans(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert left == {1: "x y", 3: "a", 6: ""}
    assert contamination(df.limit(0), items).count() == 0
    assert contamination(df, items.limit(0)).count() == 0


def test_a_large_benchmark_is_sent_in_parts(spark, monkeypatch):
    words = [f"w{i}" for i in range(40)]
    items = spark.createDataFrame([(1, " ".join(words[:25])), (2, " ".join(words[10:]))], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[5:16])), (3, "w1 w2")], "doc_id long, text string")
    whole = contamination(docs, items).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_hit, r["items"]) for r in whole] == [(1, 40, ["1", "2"]), (2, 11, ["1"])]
    monkeypatch.setattr(decontamination, "SENT_CHARS", 300)
    in_parts = contamination(docs, items).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_hit, r["items"]) for r in in_parts] == [(r.doc_id, r.n_hit, r["items"]) for r in whole]


def sets(text, width):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain_components(texts, width, percent):
    found = {k: sets(x, width) for k, x in texts.items()}
    label = {k: k for k in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            both = len(found[a] & found[b])
            if a < b and both and 100 * both >= percent * len(found[a] | found[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    return {k: (len(found[k]), label[k]) for k in texts}


def test_components_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 8)  # families span several blocks
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(3))
    common = [word() for _ in range(40)]
    texts = {1: None, 2: "", 3: " \n", 4: "one two", 5: "One  two", 6: "one two three"}
    for family in range(4):
        base = [word() for _ in range(60)] + (common if family % 2 else [])
        for copy in range(25):
            own = list(base)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = word()
            texts[100 * (family + 1) + copy] = " ".join(own)
    df = spark.createDataFrame([(k, x, "clash") for k, x in texts.items()], "doc_id long, text string, node string")
    for width, percent in ((4, 85), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_components(df, width=width, percent=percent).collect()}
        assert got == plain_components(texts, width, percent)


def test_components_of_an_empty_table(spark):
    assert shingle_join.similar_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []
