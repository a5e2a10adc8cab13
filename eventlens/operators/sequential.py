"""Order-dependent operators: count windows and running totals.

Both need an explicit order that breaks ties, because DataFrames have no row
order. Positions and running sums come from ``ordered_scan``, so a key with a
large share of the rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.ordered import Scan, keyed_row_number, ordered_scan


def count_windows(df: DataFrame, keys: Sequence[str], order: Sequence[str], size: int,
                  bucket: Column | str, elements: str, elements_name: str = "elements",
                  index: str = "window_index", earlier: str | None = None, extra: Sequence[Column] = ()) -> DataFrame:
    """Group every ``size`` consecutive rows of a key along ``order``.

    Returns one row per complete window: ``keys..., window_index`` (from 0)
    and ``elements_name``, the window's ``elements`` values in order. An
    incomplete last window emits nothing. Each group holds ``size`` rows, so
    the final aggregation never gathers more than that per group. ``earlier`` names
    a column with the number of the key's rows that come before those of ``df``;
    ``extra`` are further aggregates of a window's rows.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    keys = list(keys)
    numbered = keyed_row_number(df, keys, order, bucket, "_pos")
    position = F.col("_pos") + F.col(earlier) if earlier else F.col("_pos")
    win = numbered.withColumn(index, F.floor((position - 1) / F.lit(size)).cast("long"))
    grouped = (win.groupBy(*keys, index)
                  .agg(F.count(F.lit(1)).alias("_n"),
                       F.sort_array(F.collect_list(F.struct(F.col("_pos"), F.col(elements).alias("v"))))
                        .alias("_items"), *extra))
    names = [c for c in grouped.columns if c not in (*keys, index, "_n", "_items")]
    return (grouped.where(F.col("_n") == F.lit(size))
                   .select(*keys, index, F.transform("_items", lambda x: x["v"]).alias(elements_name), *names))


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], step: str,
                  start: float, bucket: Column, name: str = "level") -> DataFrame:
    """Add ``start`` plus the sum of the key's non-null steps up to and
    including the current row; a null step adds nothing."""
    scanned = ordered_scan(df, keys, order, bucket, [Scan("_sum", "sum", F.col(step))])
    return (scanned.withColumn(name, F.lit(float(start)) + F.coalesce(F.col("_sum"), F.lit(0.0)))
                   .drop("_sum"))


def with_neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column | str, value: str,
                    reach: int, name: str = "neighbours", block: int = 100_000, rows: int | None = None) -> DataFrame:
    """Add ``name``: the ``value`` of the ``reach`` rows before, of the row itself and of the
    ``reach`` rows after it along its key's order, with nulls beyond either end.

    Each key's rows are dealt into blocks of ``block`` positions, and rows near a border
    go to both blocks, so a key of any size is spread over many tasks. ``rows`` is about
    how many rows ``df`` has, if that is known.
    """
    numbered = keyed_row_number(df, keys, order, bucket, "_pos", rows)
    block_of = lambda shift: F.floor((F.col("_pos") - 1 + shift) / F.lit(block)).cast("long")
    placed = (numbered.withColumn("_own", block_of(0))
              .withColumn("_block", F.explode(F.array_distinct(F.array(block_of(-reach), "_own", block_of(reach))))))
    along = Window.partitionBy(*keys, "_block").orderBy("_pos")
    around = F.array(*[F.lag(value, -shift).over(along) for shift in range(-reach, reach + 1)])
    return placed.withColumn(name, around).where("_block = _own").drop("_pos", "_own", "_block")
