"""Result tables written as parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path``, replacing an earlier result."""
    df.write.mode("overwrite").parquet(path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Materialise ``df`` as a result table and return a reader of it; the
    returned DataFrame's lineage starts at the written files."""
    write_table(df, path)
    spark: SparkSession = df.sparkSession
    return spark.read.parquet(path)
