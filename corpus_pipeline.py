"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and is written before the next
one reads it, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.chunk_table import tokenizer_file
from eventlens.llm.decontamination import benchmark_windows, window_hits
from eventlens.llm.packing import pack
from eventlens.llm.quality import fit_on, with_quality
from eventlens.llm.secret_scan import addressed, redacted, scan_unseen
from eventlens.llm.shingle_join import similar_components
from eventlens.llm.tables import read, select_rows
from eventlens.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network scores below one half."""
    network = fit_on(docs, read(spark, sf_dir, "labels"))
    return with_quality(docs, docs.columns, "text", network, "__score").where("__score >= 0.5").drop("__score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, keep the one of least id.
    One without an id stays only if none in its group has any. Every row is a document
    of its own, also where ids repeat."""
    # Written, so that a row has the same number whenever it is read.
    folder = new_work_dir(spark, "numbered-documents")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(folder, compression="zstd")
    rows = spark.read.parquet(folder)
    joined = similar_components(rows, "__row", width=5, percent=80).where("__row <> component_id").select("__row", "component_id").checkpoint()
    members = joined.union(joined.select(F.col("component_id").alias("__row"), "component_id").distinct())
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row"))
    kept = members.join(rows.select("__row", "doc_id"), "__row").groupBy("component_id").agg(least.alias("least")).select("least.__row")
    return select_rows(rows, "__row", members.select("__row").join(kept, "__row", "left_anti"), kept=False).select(docs.columns)


def _with_blob(docs: DataFrame) -> DataFrame:
    """Adds the SHA-256 of the text, by which findings return to their documents: ids may
    be missing or stand for several texts."""
    return docs.withColumn("__blob", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten or more consecutive words of a benchmark item, or all of a shorter one."""
    rows = _with_blob(docs)
    found = window_hits(rows, "__blob", "text", benchmark_windows(read(spark, sf_dir, "benchmark"), "item_id", "text"))
    return select_rows(rows, "__blob", found.select("__blob"), kept=False).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and long hexadecimal strings; the documents stay."""
    # Read back from storage, so that Spark can split the copies of one text among tasks.
    found = (scan_unseen(addressed(docs, "doc_id", "text")).where(F.size("findings") > 0)
             .select(F.col("blob").alias("__blob"), "findings").checkpoint())
    clean = F.when(F.col("findings").isNull(), F.col("text")).otherwise(redacted(F.col("text"), F.col("findings")))
    rows = _with_blob(docs).join(found, "__blob", "left").withColumn("text", clean)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 ids."""
    return pack(docs, "doc_id", "text", tokenizer_file("byte_bpe_50k.json"), 0)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus-pipeline")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
