"""User sinks with an open / per-record / close life cycle.

``JsonLinesWriter`` is such a sink: each task opens it once per partition and
epoch, hands it every record, and closes it. Records go to a temporary file
that is moved to ``part-<epoch>-<partition>.jsonl`` on a clean close, so a
retried task overwrites its own earlier attempt instead of adding to it.
The same object serves ``writeStream.foreach`` and, through
``deliver_batch``, ``DataFrame.foreachPartition``.

``JsonLines`` has the same life cycle but returns each record's line, and
``deliver_epoch`` lets Spark write the lines. An epoch delivered again replaces
its own folder whole, however its rows are partitioned then, and any file system
that Spark can open will do.
"""

from __future__ import annotations

import json
import sys
import uuid

from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# The writer travels to Python workers by value, so executors need no copy of
# this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class JsonLinesWriter:
    """Writes rows as JSON lines under ``folder`` (any filesystem pyarrow
    understands: local, HDFS, S3, ...)."""

    def __init__(self, folder: str, columns: list[str] | None = None):
        self.folder = folder.rstrip("/")
        self.columns = columns
        self._fs = None
        self._out = None
        self._tmp = None
        self._final = None
        self._pending = []
        self.opened = 0
        self.records = 0

    def open(self, partition_id: int, epoch_id: int) -> bool:
        from pyarrow import fs as pafs
        self._fs, base = pafs.FileSystem.from_uri(self.folder)
        self._fs.create_dir(base, recursive=True)
        self._final = f"{base}/part-{int(epoch_id):08d}-{int(partition_id):06d}.jsonl"
        self._tmp = f"{base}/.tmp-{uuid.uuid4().hex}"
        self._out = self._fs.open_output_stream(self._tmp)
        self.opened += 1
        return True

    def process(self, row) -> None:
        record = row if isinstance(row, dict) else row.asDict(recursive=True)
        if self.columns:
            record = {c: record[c] for c in self.columns}
        self._pending.append(json.dumps(record, ensure_ascii=False, default=str))
        self.records += 1
        if len(self._pending) >= 4096:
            self._flush()

    def _flush(self) -> None:
        if self._pending:
            self._out.write(("\n".join(self._pending) + "\n").encode("utf-8"))
            self._pending = []

    def close(self, error) -> None:
        if self._out is None:
            return
        if error is None:
            self._flush()
        self._pending = []
        self._out.close()
        if error is None:
            self._fs.move(self._tmp, self._final)
        else:
            self._fs.delete_file(self._tmp)
        self._out = None


def deliver_batch(df: DataFrame, writer, epoch_id: int = 0) -> None:
    """Run ``writer`` over a batch DataFrame: one ``open`` / ``close`` per
    partition and one ``process`` call per record. Records reach Python as
    Arrow batches, which avoids per-row object serialization."""

    def run(batches):
        ctx = TaskContext.get()
        w = writer
        if not w.open(ctx.partitionId(), epoch_id):
            return
        try:
            for batch in batches:
                for record in batch.to_pylist():
                    w.process(record)
        except Exception as exc:
            w.close(exc)
            raise
        w.close(None)
        yield from ()

    df.mapInArrow(run, "delivered int").write.format("noop").mode("overwrite").save()


class JsonLines:
    """Turns each record into a line of JSON."""

    def open(self, partition_id: int, epoch_id: int) -> bool:
        return True

    def process(self, row: dict) -> str:
        return json.dumps(row, ensure_ascii=False, default=str)

    def close(self, error) -> None:
        pass


class KeepRecords:
    """Receives records and returns them as they are."""

    def open(self, partition_id: int, epoch_id: int) -> bool:
        return True

    def process(self, row: dict) -> dict:
        return row

    def close(self, error) -> None:
        pass


def deliver_epoch(df: DataFrame, sink, folder: str, epoch_id: int = 0) -> None:
    """Run ``sink`` over the rows and write the lines it returns to the epoch's own
    folder under ``folder``, replacing an earlier delivery of the same epoch."""
    def run(batches):
        import pyarrow as pa

        if not sink.open(TaskContext.get().partitionId(), epoch_id):
            return
        try:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array([sink.process(r) for r in batch.to_pylist()], pa.string())], names=["value"])
        except Exception as exc:
            sink.close(exc)
            raise
        sink.close(None)

    df.mapInArrow(run, "value string").write.mode("overwrite").text(f"{folder}/epoch-{int(epoch_id):08d}")


def deliver_records(df: DataFrame, sink, epoch_id: int = 0) -> DataFrame:
    """The records that ``sink`` returns for the rows, in the same columns. It is opened and
    closed once per partition, whenever Spark computes the result."""
    names = df.columns

    def run(batches):
        import pyarrow as pa

        if not sink.open(TaskContext.get().partitionId(), epoch_id):
            return
        try:
            for batch in batches:
                yield pa.RecordBatch.from_pylist([sink.process(r) for r in batch.to_pylist()], schema=batch.schema)
        except Exception as exc:
            sink.close(exc)
            raise
        sink.close(None)

    return df.mapInArrow(run, df.schema).select(names)


def delivered(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The records of all epochs delivered to ``folder``."""
    return spark.read.schema(schema).json(f"{folder}/epoch-*")


def deliver_windows(windows: DataFrame, folder: str) -> DataFrame:
    """Deliver each window to a ``JsonLines`` sink and return what it received."""
    deliver_epoch(windows, JsonLines(), folder)
    return delivered(windows.sparkSession, folder, windows.schema)
