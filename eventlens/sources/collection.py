"""Bounded, ordered collections.

A list of values becomes rows ``(seq, value)`` where ``seq`` is the 1-based
list position: DataFrames have no row order, so the order travels as data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators.ordered import ROWS_PER_GLOBAL_BUCKET, keyed_row_number, order_buckets


def from_values(spark: SparkSession, values: Iterable, value_type: T.DataType = T.LongType()) -> DataFrame:
    """A literal list as ``(seq, value)`` rows; for small driver-side lists."""
    schema = T.StructType([T.StructField("seq", T.LongType(), False),
                           T.StructField("value", value_type, True)])
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], schema)


def ordered_collection(df: DataFrame, order: Sequence[str], value: str,
                       bucket: Column | None = None) -> DataFrame:
    """Number ``df``'s rows along ``order`` (which must break all ties) and
    return ``(seq, value)``.

    Positions are computed in parallel slices of the first order column plus a
    carried count of earlier slices, never on a single task.
    """
    first = order[0]
    numbered = keyed_row_number(df, [], order, order_buckets(df, first, ROWS_PER_GLOBAL_BUCKET) if bucket is None else bucket, "seq")
    return numbered.select(F.col("seq").cast("long"), F.col(value).alias("value"))
