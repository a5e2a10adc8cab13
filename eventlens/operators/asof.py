"""As-of join: to every row, the latest row of another table at or before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.ordered import ROWS_PER_GLOBAL_BUCKET, Scan, order_buckets, ordered_scan


def asof_join(left: DataFrame, right: DataFrame, left_ms: str, right_ms: str, tolerance_ms: int,
              ties: Sequence[str] = (), name: str = "latest") -> DataFrame:
    """Add ``name``, a struct of the latest ``right`` row with
    ``left_ms - tolerance_ms <= right_ms <= left_ms``.

    Of rows with equal times the one with the largest ``ties`` counts. A left row without
    such a row, or without a time, stays with a null. Both sides are read once along
    their common order in buckets of about equally many rows, so neither a burst nor a
    long silence gathers work in one task, and no pairs are formed.
    """
    order = [right_ms, *ties]
    latest = F.struct(*order, *[c for c in right.columns if c not in order])
    row = F.struct(*left.columns)
    rows = (right.where(F.col(right_ms).isNotNull()).select(F.col(right_ms).alias("_ms"), F.lit(0).alias("_side"), latest.alias("_latest"))
            .unionByName(left.select(F.col(left_ms).alias("_ms"), F.lit(1).alias("_side"), row.alias("_row")), allowMissingColumns=True))
    # Rows without a time match nothing; they are spread over buckets before all others.
    untimed = F.lit(-1) - F.pmod(F.xxhash64("_row"), F.lit(1024))
    seen = ordered_scan(rows, [], ["_ms", "_side"], F.coalesce(order_buckets(rows, "_ms", ROWS_PER_GLOBAL_BUCKET), untimed),
                        [Scan("_seen", "max", F.col("_latest"))]).where("_side = 1")
    recent = F.try_subtract(F.col("_ms"), F.col("_seen")[right_ms]) <= tolerance_ms
    return seen.select("_row.*", F.when(recent, F.col("_seen")).alias(name))
