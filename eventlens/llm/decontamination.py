"""Finding and removing benchmark passages in training documents.

Benchmark texts are cut into windows of ten words, whose hashes are sent to every task.
At each place of a document the window that starts there is looked up by its hash, once
for every length that benchmark windows have, and the words are compared where a
hash is known. The cost does not depend on how many windows share a word, and
nothing but hits is shuffled. A benchmark too large to be sent at once is sent in
parts, each for its own pass over the documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read

WINDOW = 10
#: Most characters of windows and item names that are sent to every task at once.
SENT_CHARS = 100_000_000
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _SEPARATORS), "")


def benchmark_windows(items: DataFrame, item: str, text: str, width: int = WINDOW) -> DataFrame:
    """Distinct windows (``window``), their ``hash`` and the ``items`` they come from.

    An item of fewer than ``width`` words, but not none, is one window. The result
    grows with the benchmark alone, never with the corpus.
    """
    words = items.select(F.col(item).cast("string").alias("item"), words_of(F.col(text)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    windows = words.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, width))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items")).withColumn("hash", F.xxhash64("window"))


def window_hits(documents: DataFrame, key: str, text: str, windows: DataFrame) -> DataFrame:
    """(``key``, ``start``, ``end``, ``items``) for each place, in words, where a window
    occurs in a document; ``end`` is exclusive."""
    windows = windows.checkpoint()
    size = windows.agg(F.sum(F.length(F.concat_ws(" ", "window", "items")))).first()[0] or 0
    parts = size // SENT_CHARS + 1
    dealt = [windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part) for part in range(parts)] if parts > 1 else [windows]
    # At most as many lengths as a window has words.
    lengths = sorted(r[0] for r in windows.select(F.size("window")).distinct().collect()) or [WINDOW]
    words, place = F.col("words"), F.col("start")
    places = documents.select(key, words_of(F.col(text)).alias("words")).where(F.size("words") >= lengths[0]).select(
        key, "words", F.explode(F.sequence(F.lit(0), F.size("words") - lengths[0])).alias("start"))
    here = lambda length: F.slice(words, place + 1, length)
    hashes = [F.when(place + n <= F.size(words), F.xxhash64(here(n))) for n in lengths]
    probed = places.select(key, "words", "start", (F.explode(F.array(*hashes)) if len(hashes) > 1 else hashes[0]).alias("hash"))
    return reduce(DataFrame.union, [
        probed.join(F.broadcast(part), "hash").where(here(F.size("window")) == F.col("window"))
        .select(key, "start", (place + F.size("window")).alias("end"), "items") for part in dealt])


def contamination(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per contaminated document: ``n_hit`` words inside any occurring window, the
    sorted ``items`` with occurring windows, and the merged ``spans`` in words."""
    hits = window_hits(documents, key, text, benchmark_windows(benchmark, item, item_text))
    in_order = Window.partitionBy(key).orderBy("start", "end")
    reached = F.coalesce(F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    fresh = hits.withColumn("reached", reached).select(
        key, "items", F.when(F.col("end") > F.col("reached"), F.struct(
            F.greatest("start", "reached").alias("start"), F.col("end").alias("end"))).alias("span"))
    return fresh.groupBy(key).agg(
        F.sum(F.col("span.end") - F.col("span.start")).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        F.array_sort(F.collect_list("span")).alias("spans"))


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words of ``spans`` and the separators before them."""
    word = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    parts = F.regexp_extract_all(text, F.lit(word), F.lit(0))
    kept = F.filter(parts, lambda _, i: ~F.exists(spans, lambda s: (i >= s["start"]) & (i < s["end"])))
    return F.concat(F.array_join(kept, ""), F.regexp_extract(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]*\z", 0))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark table: its words, those inside a
    benchmark window, and the items concerned."""
    documents = read(spark, tables_dir, "documents")
    found = contamination(documents, read(spark, tables_dir, "benchmark"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (documents.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
            .join(found, "doc_id", "left")
            .select("doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
                    (hit > 0).alias("contaminated")))
