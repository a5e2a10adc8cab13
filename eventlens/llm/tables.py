"""Reading the corpus tables, ``<dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most keys that are sent to every task, about 8 MB of numbers or 100 MB of digests.
SENT_KEYS = 1_000_000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder; only Spark's readers open it."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def select_rows(rows: DataFrame, key: str, keys: DataFrame, kept: bool = True) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``keys`` (one column of that name), or, without
    ``kept``, those whose key is not.

    Few keys are sent to all tasks, so that ``rows`` need no shuffle; more than
    ``SENT_KEYS`` are joined by shuffling both sides.
    """
    keys = keys.distinct().checkpoint()
    few = keys.count() <= SENT_KEYS
    return rows.join(F.broadcast(keys) if few else keys, key, "left_semi" if kept else "left_anti")
