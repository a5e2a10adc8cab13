"""Text sources: files read as one record per line, batch or stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.tables import rate_limit


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of text files, one ``value`` row per line.

    Only a line feed ends a line; carriage returns stay part of it.
    """
    return spark.read.text(path, lineSep="\n")


def read_text_stream(spark: SparkSession, folder: str,
                     max_files_per_trigger: int | None = None,
                     max_bytes_per_trigger: int | None = None, delimiter: str = "\n") -> DataFrame:
    """Stream a landing folder of text files whose records end in ``delimiter``.

    New files are picked up as they land; the stream's checkpoint records
    which files were consumed, so a restart neither re-reads nor skips one.
    Micro-batches are bounded as for table streams.
    """
    reader = rate_limit(spark.readStream.format("text").option("lineSep", delimiter), max_files_per_trigger,
                        max_bytes_per_trigger)
    return reader.load(folder)


def read_stamped_text_stream(spark: SparkSession, folder: str, stamps: Sequence[str],
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream text files whose lines begin with whole numbers, a tab after each: one
    column per name in ``stamps``, and the rest as ``line``. What is missing is null."""
    fields = F.split("value", "\t", len(stamps) + 1)
    numbers = [F.get(fields, F.lit(i)).try_cast("long").alias(name) for i, name in enumerate(stamps)]
    return read_text_stream(spark, folder, max_files_per_trigger).select(
        *numbers, F.get(fields, F.lit(len(stamps))).alias("line"))
