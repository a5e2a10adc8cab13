"""Text sink: one line per record, replacing earlier output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_text_lines(df: DataFrame, path: str, column: str | None = None) -> None:
    """Write one line per row to a folder of part files, replacing whatever a
    previous run wrote there. Values are rendered with Spark's string cast
    (plain decimal for integers, no grouping)."""
    col = F.col(column or df.columns[0]).cast("string").alias("value")
    df.select(col).write.mode("overwrite").text(path)


def write_text_stream(df: DataFrame, path: str, checkpoint: str, column: str | None = None):
    """Streaming text sink (append only); returns the started query."""
    col = F.col(column or df.columns[0]).cast("string").alias("value")
    return (df.select(col).writeStream.format("text")
              .option("checkpointLocation", checkpoint).start(path))
