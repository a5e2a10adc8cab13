"""Secret scanning over a content-addressed ledger.

Every version of every file is addressed by the SHA-256 of its text, its blob.
A ledger records which rules have scanned which blobs and what they found. A run
scans only the pairs of blob and rule that the ledger lacks, then joins findings
back to every path that holds the blob. Raising a rule's version makes its old
entries count as unseen.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    Matches are the leftmost non-overlapping ones; too short ones are dropped
    after matching, so they still use up their text.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    # A run of these characters is matched whole or not at all, so the least
    # length may stand in the pattern, which spares the engine short matches.
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

LEDGER_SCHEMA = "blob string, rules array<string>, findings array<struct<kind:string,start:long,end:long>>"


def addressed(versions: DataFrame, path: str, text: str) -> DataFrame:
    """(``path``, ``blob``, ``text``) of every version; a null text is an empty one."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return versions.select(F.col(path).alias("path"), F.sha2(whole.cast("binary"), 256).alias("blob"), whole.alias("text"))


def _pieces(rule: Rule) -> Column:
    """Per match: characters since the match before, of the match, and of its judged group."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    lengths = lambda parts: F.transform(parts, F.length)
    return F.arrays_zip(
        lengths(F.split(text, rule.pattern, -1)).alias("gap"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("size"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("judged"))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """New ledger rows: one per blob for which some rule has not run.

    ``versions`` comes from ``addressed``. ``rules`` of a row names the rules run
    now, ``findings`` what they found, by start and then rule order, in code
    points with an exclusive end. A blob without findings is recorded too, with
    an empty list. Append the result to the ledger's table.
    """
    blobs = versions.groupBy("blob").agg(F.first("text").alias("text"))
    due = [F.lit(True)] * len(rules)
    if ledger is not None:
        seen = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        blobs = blobs.join(seen, "blob", "left")
        due = [~F.coalesce(F.array_contains("seen", r.key), F.lit(False)) for r in rules]
        blobs = blobs.where(F.greatest(*[d.cast("int") for d in due], F.lit(0)) == 1)
    ran = F.filter(F.array(*[F.when(d, F.lit(r.key)) for d, r in zip(due, rules)]), lambda x: x.isNotNull())
    found = [F.struct(F.lit(i).alias("rule"), F.when(d & F.col("text").rlike(r.pattern), _pieces(r)).alias("pieces"))
             for i, (d, r) in enumerate(zip(due, rules))]
    # Positions are running sums over a blob's matches. The rows already lie
    # together by blob, so the window needs no further shuffle.
    scans = (blobs.select("blob", ran.alias("rules"), F.explode(F.array(*found)).alias("found"))
             .select("blob", "rules", "found.rule", F.posexplode_outer("found.pieces").alias("at", "piece"))
             .where(F.col("piece.size").isNotNull() | (F.col("rule") == 0) & F.coalesce(F.col("at") == 0, F.lit(True))))
    order = Window.partitionBy("blob", "rule").orderBy("at")
    end = F.sum(F.col("piece.gap") + F.col("piece.size")).over(order).cast("long")
    kind = F.element_at(F.array(*[F.lit(r.kind) for r in rules]), F.col("rule") + 1)
    least = F.element_at(F.array(*[F.lit(r.least) for r in rules]), F.col("rule") + 1)
    spans = scans.select("blob", "rules", F.when(F.col("piece.judged") >= least, F.struct(
        (end - F.col("piece.size")).alias("start"), "rule", end.alias("end"), kind.alias("kind"))).alias("span"))
    ordered = F.array_sort(F.collect_list("span"))
    return spans.groupBy("blob").agg(F.first("rules").alias("rules"), F.transform(
        ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("findings"))


def findings_by_path(versions: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(``path``, ``findings``) of every version, from the ledger's entries for ``rules``.

    Paths that share a blob share its findings. A path whose blob has none gets an
    empty list.
    """
    # Read back from storage, so that Spark can split the paths of a much copied blob among tasks.
    keys = F.array(*[F.lit(r.key) for r in rules])
    kinds = F.transform(F.filter("rules", lambda r: F.array_contains(keys, r)), lambda r: F.substring_index(r, "@", 1))
    known = (ledger.where(F.size("findings") > 0)
             .select("blob", F.explode(F.filter("findings", lambda f: F.array_contains(kinds, f["kind"]))).alias("f"))
             .groupBy("blob").agg(F.collect_list("f").alias("findings"))).checkpoint()
    rank = {r.kind: i for i, r in enumerate(rules)}
    order = F.create_map(*[x for k, i in rank.items() for x in (F.lit(k), F.lit(i))])
    listed = F.transform(F.array_sort(F.transform("findings", lambda f: F.struct(
        f["start"].alias("start"), F.element_at(order, f["kind"]).alias("rank"), f.alias("f")))), lambda s: s["f"])
    empty = F.array().cast("array<struct<kind:string,start:long,end:long>>")
    return (versions.select("path", "blob").join(known, "blob", "left")
            .select("path", F.coalesce(listed, empty).alias("findings")))


def spans_text(findings: Column) -> Column:
    """``kind:start:end`` of each finding, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every whole text of the documents: counts by kind, the spans, and
    their digest. Starts from an empty ledger, so every blob is scanned once."""
    versions = addressed(read(spark, tables_dir, "documents"), "doc_id", "text")
    found = findings_by_path(versions, scan_unseen(versions))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    spans = spans_text(F.col("findings"))
    return found.select(F.col("path").alias("doc_id"), *[count(r.kind).alias(f"n_{r.kind}") for r in RULES],
                        F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans"))


def redacted(text: Column, findings: Column, mark: str = "[SECRET]") -> Column:
    """The text with every finding replaced by ``mark``; findings that overlap get one mark."""
    reached = lambda i: F.coalesce(F.array_max(F.transform(F.slice(findings, F.lit(1), i), lambda f: f["end"])), F.lit(0).cast("long"))
    between = lambda start, end: F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))
    parts = F.transform(findings, lambda f, i: F.when(
        f["start"] >= reached(i), F.concat(between(reached(i), f["start"]), F.lit(mark))).otherwise(F.lit("")))
    return F.concat(F.array_join(parts, ""), between(reached(F.size(findings)), F.length(text)))
