"""Record counting into a named metric while passing rows through.

Batch: an ``Observation`` filled when the passed-through DataFrame is first
acted on. Streams: ``observe`` under the metric name reports once per
micro-batch in the query progress; the stream runner persists the per-batch
values so a restart never counts a batch twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

#: The counter's metric name.
RECORD_COUNT_METRIC = "ele-counts"


def count_records(df: DataFrame, name: str = RECORD_COUNT_METRIC, *more: Column) -> tuple[DataFrame, Observation]:
    """Return ``(df', observation)``: ``df'`` has the same rows; after an
    action on it, ``observation.get[name]`` is its row count. ``more`` are
    further aggregates to observe, under their own names."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias(name), *more), obs
