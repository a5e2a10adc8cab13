"""Running streams to completion over the data available now.

``trigger(availableNow=True)`` consumes everything present at start in
micro-batches bounded by the source's rate options, then stops; the
checkpoint records offsets and state, so the next run resumes exactly where
this one stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

_PARTITIONS = "spark.sql.shuffle.partitions"


def _start(stream: DataFrame, start: Callable[[], StreamingQuery],
           state_partitions: int | None) -> StreamingQuery:
    """Start a query with ``state_partitions`` shuffle partitions.

    Adaptive execution does not resize stateful streaming operators, so the
    partition count a query starts with fixes its number of state stores; it
    is recorded in the checkpoint and kept on restart. The default is the
    cluster's parallelism. The session setting is restored once the query
    has started with its own copy of the session.
    """
    spark = stream.sparkSession
    n = state_partitions or spark.sparkContext.defaultParallelism
    old = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, str(n))
    try:
        return start()
    finally:
        spark.conf.set(_PARTITIONS, old)


def _finish(q: StreamingQuery, timeout_s: float | None) -> StreamingQuery:
    if timeout_s is None:
        q.awaitTermination()
    elif not q.awaitTermination(timeout_s):
        q.stop()
        raise TimeoutError(f"stream {q.name or q.id} did not finish in {timeout_s} s")
    err = q.exception()
    if err is not None:
        raise RuntimeError(f"stream {q.name or q.id} failed: {err}")
    return q


def run_foreach_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                      output_mode: str = "append", name: str | None = None,
                      timeout_s: float | None = None,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Run ``fn(batch_df, batch_id)`` for every micro-batch until the data
    available now is consumed."""
    w = (stream.writeStream.foreachBatch(fn).outputMode(output_mode)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        w = w.queryName(name)
    return _finish(_start(stream, w.start, state_partitions), timeout_s)


def run_to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 name: str | None = None, timeout_s: float | None = None,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Append the stream's rows to a file sink (exactly once through the
    sink's own log) until the data available now is consumed."""
    w = (stream.writeStream.format(fmt).outputMode("append")
               .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        w = w.queryName(name)
    return _finish(_start(stream, lambda: w.start(path), state_partitions), timeout_s)


def run_foreach(stream: DataFrame, writer, checkpoint: str, output_mode: str = "append",
                name: str | None = None, timeout_s: float | None = None,
                state_partitions: int | None = None) -> StreamingQuery:
    """Deliver every row to a lifecycle writer (``open`` / ``process`` /
    ``close``) until the data available now is consumed."""
    w = (stream.writeStream.foreach(writer).outputMode(output_mode)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        w = w.queryName(name)
    return _finish(_start(stream, w.start, state_partitions), timeout_s)
