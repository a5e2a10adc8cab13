"""Console sink: a bounded preview in a fixed order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def preview(df: DataFrame, order: Sequence[str], n: int = 20, show: bool = True) -> DataFrame:
    """The first ``n`` rows along ``order``, printed to the console.

    ``orderBy(...).limit(n)`` plans as a per-task top-``n`` followed by a
    merge of ``n`` rows per task, never a full sort.
    """
    head = df.orderBy(*order).limit(n)
    if show:
        head.show(n, truncate=False)
    return head


def console_stream(df: DataFrame, checkpoint: str, mode: str = "append", rows: int = 20):
    """Print each micro-batch to the console; returns the started query."""
    return (df.writeStream.format("console").outputMode(mode).option("numRows", rows)
              .option("truncate", "false").option("checkpointLocation", checkpoint).start())
