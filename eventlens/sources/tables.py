"""Declared schemas and loaders for the event tables.

Every job reads its input with an explicit schema, so no inference pass runs
and a schema drift in the files fails loudly. A table lives at
``<root>/<name>.parquet``, either one file or a folder of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D = T.LongType(), T.StringType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


#: Sensor readings in landing order: event time ``ts_ms``, arrival time
#: ``arrival_ms`` and landing position ``ingest_seq`` (copies share it).
READINGS = _schema(("sensor_id", _S), ("ts_ms", _L), ("temperature", _D),
                   ("arrival_ms", _L), ("ingest_seq", _L))
#: Per-sensor steps of a drifting level, ordered by ``step_seq``.
DRIFT_STEPS = _schema(("sensor_id", _S), ("step_seq", _L), ("step", _D))
#: Raw socket lines meant as ``key,time_ms``.
EVENT_LINES = _schema(("line_no", _L), ("line", _S), ("received_ms", _L))
#: Free text, one row per line.
TEXT_LINES = _schema(("line_id", _L), ("line", _S), ("arrival_ms", _L))
#: A counter ticking every 500 ms.
COUNTER_TICKS = _schema(("tick_id", _L), ("value", _L), ("ts_ms", _L))
#: Values the counter is joined with.
PROBE_VALUES = _schema(("probe_id", _L), ("value", _L), ("ts_ms", _L))
#: A small side file handed to every task.
SIDE_FILE_LINES = _schema(("line_no", _L), ("line", _S))

SCHEMAS: dict[str, T.StructType] = {
    "readings": READINGS,
    "drift_steps": DRIFT_STEPS,
    "event_lines": EVENT_LINES,
    "text_lines": TEXT_LINES,
    "counter_ticks": COUNTER_TICKS,
    "probe_values": PROBE_VALUES,
    "side_file_lines": SIDE_FILE_LINES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


#: Default micro-batch size, in bytes of input files. Which rows a watermark drops depends
#: on where one batch ends and the next begins, so the size is the same on every cluster.
BYTES_PER_TRIGGER = 16 * 1024 ** 3


def rate_limit(reader, max_files_per_trigger: int | None, max_bytes_per_trigger: int | None):
    """Bound each micro-batch: by file count when asked, else by bytes (by
    default ``BYTES_PER_TRIGGER``), so a first run over a large table proceeds
    in batches the cluster can hold instead of one batch."""
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("maxBytesPerTrigger", max_bytes_per_trigger or BYTES_PER_TRIGGER)


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table with its declared schema.

    A folder table picks up part files as they land. The path is given as a
    pattern (``x.parque[t]``), because the file source accepts a single file,
    in any store, only as the match of a pattern.
    """
    path = table_path(root, name)
    reader = rate_limit(spark.readStream.schema(SCHEMAS[name]), max_files_per_trigger,
                        max_bytes_per_trigger)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def read_folder_stream(spark: SparkSession, folder: str, schema: T.StructType,
                       max_files_per_trigger: int | None = None,
                       max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream a landing folder of parquet files with a declared schema."""
    reader = rate_limit(spark.readStream.schema(schema), max_files_per_trigger,
                        max_bytes_per_trigger)
    return reader.parquet(folder)
