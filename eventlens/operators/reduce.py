"""Folding each key's values with any function of two values.

For functions that Spark has no aggregate for. Values are combined within every task
before they are shuffled, so a key with most of the rows sends one value a task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.windows import assign_tumbling_window

#: Keys whose values a task holds at once; more are sent on and met again after the shuffle.
HELD_KEYS = 100_000


def reduce_values(df: DataFrame, keys: Sequence[str], value: str, combine: Callable[[Any, Any], Any]) -> DataFrame:
    """``keys..., value``: each key's non-null values folded with ``combine``, which must be
    associative and must not mind their order. A key without any keeps null."""
    keys = list(keys)
    rows = df.select(*keys, value)

    def fold(batches):
        import pyarrow as pa

        held, schema = {}, None

        def sent():
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*[(*k, v) for k, v in held.items()]), schema)], schema=schema)

        for batch in batches:
            schema = batch.schema
            for *key, new in zip(*(c.to_pylist() for c in batch.columns)):
                key = tuple(key)
                old = held.get(key)
                held[key] = old if new is None else new if old is None else combine(old, new)
            if len(held) >= HELD_KEYS:
                yield sent()
                held = {}
        if held:
            yield sent()

    def finish(batches):
        import pyarrow as pa

        current, total, schema = None, None, None
        for batch in batches:
            schema, found = batch.schema, []
            for *key, new in zip(*(c.to_pylist() for c in batch.columns)):
                if key != current:
                    if current is not None:
                        found.append((*current, total))
                    current, total = key, new
                elif new is not None:
                    total = new if total is None else combine(total, new)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip((*current, total), schema)], schema=schema)

    partial = rows.mapInArrow(fold, rows.schema)
    return partial.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(finish, rows.schema)


def reduce_per_window(df: DataFrame, keys: Sequence[str], time_ms: str, size_ms: int, value: str,
                      combine: Callable[[Any, Any], Any]) -> DataFrame:
    """Fold each key's values per tumbling window of ``time_ms``, such as an arrival time."""
    placed = assign_tumbling_window(df.where(F.col(time_ms).isNotNull()), time_ms, size_ms)
    return reduce_values(placed, [*keys, "window_start_ms", "window_end_ms"], value, combine)
