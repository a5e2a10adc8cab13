"""Results that follow from all rows of a key in order, kept right as rows land late.

A row that lands late or twice can disprove what was delivered before. The rows are
stored in slices of their order, with a small index that says in what state each slice
left each key. A batch finds the first slice it touches of every key, takes the key's
state there from the index, and reads only the rows from that slice on. What comes out
replaces the delivered records of the same stretch in a ``CurrentTable``, so after
every batch the table holds exactly what one run over everything landed would
give. A replayed batch starts from the same index and replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.time import HOUR_MS, bucket_of
from eventlens.operators.alerts import SLICE, all_alerts, trace_alerts, with_message
from eventlens.operators.ordered import deal
from eventlens.operators.sequential import count_windows
from eventlens.sinks.current import CurrentTable
from eventlens.sinks.lifecycle import KeepRecords, deliver_records
from eventlens.streaming.result_tables import BATCH_COL, BatchTable
from eventlens.streaming.runner import run_foreach_batch


class LandedRows:
    """All rows of a stream, by micro-batch and slice; a slice is read without the others."""

    def __init__(self, path: str, schema: T.StructType):
        self.path, self.schema = path, schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.hint("rebalance", SLICE).write.mode("overwrite").partitionBy(SLICE).parquet(f"{self.path}/{BATCH_COL}={int(batch_id)}")

    def read(self, spark: SparkSession, batch_id: int, since: int | None = None) -> DataFrame:
        """The rows of one batch, or with ``since`` those that all batches up to it landed from that slice on."""
        full = T.StructType([*self.schema.fields, T.StructField(BATCH_COL, T.LongType()), T.StructField(SLICE, T.LongType())])
        rows = spark.read.schema(full).option("basePath", self.path).parquet(self.path)
        chosen = F.col(BATCH_COL) == batch_id if since is None else (F.col(BATCH_COL) <= batch_id) & (F.col(SLICE) >= since)
        return rows.where(chosen).drop(BATCH_COL)


def run_revised_alerts(readings: DataFrame, base: str, hold_ms: int = 1_000, slice_ms: int = 6 * HOUR_MS) -> DataFrame:
    """Rising-temperature alerts that always follow from all readings landed so far:
    ``sensor_id, alert_ms, message``. Everything lies under ``base``; the alerts are the
    current records of ``base/result``."""
    spark = readings.sparkSession
    key, ts, tie, value = "sensor_id", "ts_ms", "ingest_seq", "temperature"
    rows = readings.where(F.col(ts).isNotNull() & F.col(value).isNotNull()).select(key, ts, tie, value)
    landed = LandedRows(f"{base}/landed", rows.schema)
    alerts = CurrentTable(f"{base}/result", T.StructType.fromDDL(f"{key} string, alert_ms long, message string, slice long"), "slice")
    # Per slice: the last reading, the number of readings, and the deadline left pending by the last rise or fall, if there was one.
    index = BatchTable(f"{base}/index", T.StructType.fromDDL(
        f"{key} string, {SLICE} long, {ts} long, {tie} long, {value} double, n long, moved boolean, deadline long"), [key, SLICE])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        landed.write(batch.withColumn(SLICE, bucket_of(ts, slice_ms)), batch_id)
        touched = landed.read(spark, batch_id).groupBy(key).agg(F.min(SLICE).alias("first"), F.count(F.lit(1)).alias("come")).persist()
        reading, earlier = F.struct(ts, tie, value), F.col(SLICE) < F.col("first")
        prior = (index.current(spark, batch_id).join(touched, key).groupBy(key)
                 .agg(F.max_by(reading, F.when(earlier, F.col(SLICE))).alias("last"),
                      F.max_by("deadline", F.when(earlier & F.col("moved"), F.col(SLICE))).alias("deadline"),
                      F.sum(F.when(~earlier, F.col("n"))).alias("again")))
        # An alert still pending before the first slice may be due earlier than that slice begins.
        scope = touched.join(prior, key, "left").withColumn("due", F.least(F.col("first") * slice_ms, "deadline")).persist()
        first, due, n = scope.agg(F.min("first"), F.min("due"), F.sum(F.col("come") + F.coalesce("again", F.lit(0)))).first()
        n = n or 0
        stored = landed.read(spark, batch_id, since=first or 0)
        known = stored.join(scope.select(key, "first"), key).where(F.col(SLICE) >= F.col("first"))
        # The reading before the first slice has no ``first``.
        before = scope.where("last IS NOT NULL").select(key, "last.*").withColumn(SLICE, bucket_of(ts, slice_ms))
        # Dealt and sorted once, as the trace and the index below need them.
        continued = (deal(known.unionByName(before, allowMissingColumns=True), n, key, SLICE)
                     .sortWithinPartitions(key, SLICE, ts, tie).persist())
        ends = (continued.groupBy(key, SLICE).agg(F.max_by(reading, F.struct(ts, tie)).alias("last"), F.count("first").alias("n"))
                .select(key, SLICE, "last.*", "n").persist())
        trace = trace_alerts(continued, key, ts, tie, value, hold_ms, slice_ms, scope.where("deadline IS NOT NULL").select(key, "deadline"), n, ends)
        trace.found.persist()
        trace.slices.persist()
        old = (alerts.read(spark, batch_id, since=None if due is None else due // slice_ms).join(scope.select(key, "due"), key)
               .where(F.col("alert_ms") >= F.col("due")).drop("due"))
        new = deal(all_alerts(trace, key), n, key, "alert_ms").distinct().withColumn("slice", bucket_of("alert_ms", slice_ms))
        alerts.revise(batch_id, old, with_message(new, key))
        moved = trace.slices.select(key, SLICE, F.lit(True).alias("moved"), F.col("after").alias("deadline"))
        index.write(ends.where("n > 0").join(moved, [key, SLICE], "left"), batch_id)
        for used in (trace.slices, trace.found, ends, continued, scope, touched):
            used.unpersist()

    run_foreach_batch(rows, per_batch, f"{base}/checkpoint")
    return alerts.read(spark).drop("slice")


def run_revised_count_windows(readings: DataFrame, base: str, size: int = 3, slice_rows: int = 1 << 18, receiver=None) -> DataFrame:
    """Count windows of all readings landed so far, by ``ingest_seq``, delivered with the value
    1000 to ``receiver`` (``open``, ``process``, ``close``) and kept as the current records of ``base/sink``. A copy that lands late has the windows
    from its position on delivered again; ``slice_rows`` positions of the order share a slice."""
    spark = readings.sparkSession
    key, order, value = "sensor_id", "ingest_seq", "temperature"
    rows = readings.select(key, order, value)
    landed = LandedRows(f"{base}/landed", rows.schema)
    sink = CurrentTable(f"{base}/sink", T.StructType.fromDDL(
        f"{key} string, window_index long, temperatures array<double>, sink_value int, slice long"), "slice", "json")
    counts = BatchTable(f"{base}/index", T.StructType.fromDDL(f"{key} string, {SLICE} long, n long"), [key, SLICE], {"n": "sum"})

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        landed.write(batch.withColumn(SLICE, bucket_of(order, slice_rows)), batch_id)
        new = landed.read(spark, batch_id).groupBy(key, SLICE).agg(F.count(F.lit(1)).alias("n")).persist()
        touched = new.groupBy(key).agg(F.min(SLICE).alias("first"))
        slices = Window.partitionBy(key)
        earlier = (counts.current(spark, batch_id).join(touched, key).where(F.col(SLICE) < F.col("first"))
                   .withColumns({"upto": F.sum("n").over(slices.orderBy(SLICE)), "total": F.sum("n").over(slices)}))
        # Rows of a window that was still open belong to the first one to form; they begin in the slice ``start``.
        whole = F.col("total") - F.col("total") % size
        opened = earlier.groupBy(key).agg(F.max(whole / size).cast("long").alias("window"), F.max("total").alias("total"), F.min(
            F.when(F.col("upto") > whole, F.struct(F.col(SLICE).alias("start"), (F.col("upto") - F.col("n")).alias("before")))).alias("open"))
        scope = touched.join(opened, key, "left").select(
            key, F.coalesce("window", F.lit(0)).alias("window"), F.coalesce("open.start", "first").alias("start"),
            F.coalesce("open.before", "total", F.lit(0)).alias("before")).persist()
        start = scope.agg(F.min("start")).first()[0]
        known = landed.read(spark, batch_id, since=start or 0).join(scope, key).where(F.col(SLICE) >= F.col("start"))
        windows = count_windows(known, [key], [order], size, SLICE, value, "temperatures", earlier="before",
                                extra=[F.max(SLICE).alias("slice"), F.first("window").alias("window")]).where("window_index >= window")
        old = (sink.read(spark, batch_id, since=start).join(scope.select(key, "window"), key)
               .where("window_index >= window").drop("window"))
        sink.revise(batch_id, old, windows.withColumn("sink_value", F.lit(1000)), lambda come: deliver_records(come, receiver or KeepRecords(), batch_id))
        counts.write(new, batch_id)
        scope.unpersist()
        new.unpersist()

    run_foreach_batch(rows, per_batch, f"{base}/checkpoint")
    return sink.read(spark).drop("slice")
