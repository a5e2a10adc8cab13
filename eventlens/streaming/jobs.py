"""Streaming forms of the jobs.

Each ``run_*`` function takes a streaming DataFrame (or two), a result
location and a checkpoint location, consumes the data available now and
returns a reader of the result. Rerunning with the same checkpoint resumes
from where the previous run stopped, without reprocessing or losing rows.

Three styles are used:

* jobs where every row counts however late it arrives keep no stream state:
  each micro-batch writes its partial aggregates to a ``BatchTable`` and the
  reader merges them;
* jobs defined by event-time windows, joins or running aggregates use Spark's
  stateful operators with watermarks, so state is evicted once windows close;
* jobs with custom per-key state (count windows, the rising alert) keep it in
  tables versioned by micro-batch and run the batch operators' skew-safe
  scans on each batch, so no key is ever processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.means import mean_of_parts, mean_parts
from eventlens.functions.temperature import job_conversion
from eventlens.operators.alerts import trace_alerts, with_message
from eventlens.operators.event_time import assign_event_time, mark_late, watermark_in_force
from eventlens.operators.joins import stream_interval_join
from eventlens.operators.metrics import RECORD_COUNT_METRIC
from eventlens.operators.ordered import Scan, deal, order_buckets, ordered_scan
from eventlens.operators.transforms import (good_events, parse_event_lines, quarantine,
                                            tokenize_lines)
from eventlens.operators.windows import window_aggregate
from eventlens.functions.keys import is_even
from eventlens.sinks.tables import write_and_read
from eventlens.streaming.result_tables import BatchTable
from eventlens.streaming.runner import run_foreach_batch, run_to_files

_L, _S, _D = T.LongType(), T.StringType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------- sensor average

def run_sensor_average(readings: DataFrame, result: str, checkpoint: str,
                       window_ms: int = 5_000, exact: bool = False) -> DataFrame:
    """Incremental 5 s sensor averages in which every reading counts, however
    late: each batch adds its per-window sums and counts to the result. An ``exact``
    average is the same to the last bit however the readings land."""
    spark = readings.sparkSession
    names = ["total", "units", "exact", "n"]
    table = BatchTable(result, _schema(("sensor_id", _S), ("window_end_ms", _L), *zip(names, [_D, _L, _L, _L])),
                       ["sensor_id", "window_end_ms"], dict.fromkeys(names, "sum"))
    src = assign_event_time(readings.where(F.col("ts_ms").isNotNull()), "ts_ms", "event_time")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parts = [part.alias(name) for part, name in zip(mean_parts(job_conversion(F.col("temperature"))), names)]
        table.write(window_aggregate(batch, ["sensor_id"], "ts_ms", window_ms, parts), batch_id)

    run_foreach_batch(src, per_batch, checkpoint)
    average = mean_of_parts(*map(F.col, names)) if exact else F.when(F.col("n") > 0, F.col("total") / F.col("n"))
    return table.current(spark).select("sensor_id", "window_end_ms", average.alias("avg_temperature"))


def run_sensor_average_watermarked(readings: DataFrame, result: str, checkpoint: str,
                                   window_ms: int = 5_000, delay: str = "5 seconds") -> DataFrame:
    """5 s sensor averages as an event-time stream: windows are emitted once
    the watermark (5 s behind the highest time) passes their end, and readings
    behind the watermark for a closed window are dropped."""
    src = assign_event_time(readings.where(F.col("ts_ms").isNotNull()), "ts_ms", "event_time", delay)
    conv = job_conversion(F.col("temperature"))
    agg = window_aggregate(src, ["sensor_id"], "ts_ms", window_ms,
                           [F.avg(conv).alias("avg_temperature")], event_time="event_time")
    run_to_files(agg.select("sensor_id", "window_end_ms", "avg_temperature"), result, checkpoint)
    return readings.sparkSession.read.parquet(result)


# ---------------------------------------------------------------- event lines

def run_event_line_windows(lines: DataFrame, result: str, quarantine_path: str, checkpoint: str,
                           window_ms: int = 3_000) -> tuple[DataFrame, DataFrame]:
    """Parse streamed socket lines, set bad lines aside in a quarantine table
    with their line numbers, and keep per-key 3 s window partials (count,
    earliest, latest) in the result table. Returns the merged per-window
    result ``key, window_start_ms, window_end_ms, n, min_ts_ms, max_ts_ms``
    and the quarantine reader."""
    spark = lines.sparkSession
    table = BatchTable(result, _schema(("key", _S), ("window_start_ms", _L), ("window_end_ms", _L),
                                       ("n", _L), ("min_ts_ms", _L), ("max_ts_ms", _L)),
                       ["key", "window_start_ms", "window_end_ms"], {"n": "sum", "min_ts_ms": "min", "max_ts_ms": "max"})
    bad = BatchTable(quarantine_path, _schema(("line_no", _L), ("line", _S), ("reason", _S)))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_event_lines(batch.select("line_no", "line")).persist()
        bad.write(quarantine(parsed), batch_id)
        partial = window_aggregate(good_events(parsed).select("key", "ts_ms"), ["key"], "ts_ms",
                                   window_ms, [F.count(F.lit(1)).alias("n"),
                                               F.min("ts_ms").alias("min_ts_ms"),
                                               F.max("ts_ms").alias("max_ts_ms")])
        table.write(partial, batch_id)
        parsed.unpersist()

    run_foreach_batch(lines, per_batch, checkpoint)
    return table.current(spark), bad.read(spark).drop("batch_id")


def run_event_line_max_watermarked(lines: DataFrame, result: str, checkpoint: str,
                                   window_ms: int = 3_000, delay: str = "10 seconds") -> DataFrame:
    """Largest time per key and 3 s event-time window over streamed lines,
    emitted when the 10 s watermark passes the window end."""
    events = good_events(parse_event_lines(lines.select("line"))).select("key", "ts_ms")
    src = assign_event_time(events, "ts_ms", "event_time", delay)
    agg = window_aggregate(src, ["key"], "ts_ms", window_ms, [F.max("ts_ms").alias("max_ts_ms")],
                           event_time="event_time")
    run_to_files(agg, result, checkpoint)
    return lines.sparkSession.read.parquet(result)


def run_distinct_events(lines: DataFrame, base: str) -> tuple[DataFrame, DataFrame]:
    """Keep each event, a pair of key and time, once however often its line is sent again.

    Every micro-batch stores the first line of each of its events, and bad lines in a
    quarantine table; the run ends by writing the table of events. Returns
    ``key, ts_ms, first_line_no, first_received_ms`` and the quarantine reader.
    """
    spark = lines.sparkSession
    seen = BatchTable(f"{base}/seen", _schema(("key", _S), ("ts_ms", _L), ("first_line_no", _L), ("first_received_ms", _L)))
    bad = BatchTable(f"{base}/quarantine", _schema(("line_no", _L), ("line", _S), ("reason", _S)))

    def first(number: str, received: str) -> list[Column]:
        return [F.min(number).alias("first_line_no"), F.min_by(received, number).alias("first_received_ms")]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_event_lines(batch).persist()
        bad.write(quarantine(parsed), batch_id)
        seen.write(good_events(parsed).groupBy("key", "ts_ms").agg(*first("line_no", "received_ms")), batch_id)
        parsed.unpersist()

    run_foreach_batch(lines, per_batch, f"{base}/checkpoint")
    events = seen.merged(spark, ["key", "ts_ms"], first("first_line_no", "first_received_ms"))
    return write_and_read(events, f"{base}/events"), bad.read(spark).drop("batch_id")


# ---------------------------------------------------------------- words

def run_word_count_windows(lines: DataFrame, result: str, checkpoint: str,
                           window_ms: int = 5_000) -> DataFrame:
    """Word counts per arrival window, upserted batch by batch: each batch
    adds its counts per ``(word, window)`` and the reader sums them."""
    spark = lines.sparkSession
    table = BatchTable(result, _schema(("word", _S), ("window_start_ms", _L), ("window_end_ms", _L), ("count", _L)),
                       ["word", "window_start_ms", "window_end_ms"], {"count": "sum"})

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        words = tokenize_lines(batch.select("line", "arrival_ms"), keep=("arrival_ms",), position=None)
        partial = window_aggregate(words, ["word"], "arrival_ms", window_ms,
                                   [F.count(F.lit(1)).alias("count")])
        table.write(partial, batch_id)

    run_foreach_batch(lines, per_batch, checkpoint)
    return table.current(spark)


def run_word_count_upsert(lines: DataFrame, result: str, checkpoint: str) -> DataFrame:
    """Running word counts: an update-mode aggregation keeps each word's count
    in state, and after every batch the changed counts are upserted into the
    result table keyed by word."""
    spark = lines.sparkSession
    table = BatchTable(result, _schema(("word", _S), ("count", _L)), ["word"])
    words = tokenize_lines(lines.select("line"), keep=(), position=None)
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    run_foreach_batch(counts, lambda b, i: table.write(b, i), checkpoint, output_mode="update")
    return table.current(spark)


def run_word_count_processing_time(lines: DataFrame, result: str, checkpoint: str,
                                   window: str = "5 seconds") -> DataFrame:
    """Word counts per 5 s window of processing time: rows are stamped with
    the micro-batch's current time; the counts of changed windows are
    upserted after each batch and windows older than one window length are
    evicted from state."""
    spark = lines.sparkSession
    table = BatchTable(result, _schema(("word", _S), ("window_start_ms", _L), ("window_end_ms", _L), ("count", _L)),
                       ["word", "window_start_ms", "window_end_ms"])
    words = (tokenize_lines(lines.select("line"), keep=(), position=None)
             .withColumn("processing_time", F.current_timestamp())
             .withWatermark("processing_time", window))
    counts = (words.groupBy("word", F.window("processing_time", window).alias("w"))
                   .agg(F.count(F.lit(1)).alias("count"))
                   .select("word", F.unix_millis("w.start").alias("window_start_ms"),
                           F.unix_millis("w.end").alias("window_end_ms"), "count"))
    run_foreach_batch(counts, lambda b, i: table.write(b, i), checkpoint, output_mode="update")
    return table.current(spark)


# ---------------------------------------------------------------- counting

def run_record_count(stream: DataFrame, metrics_path: str, checkpoint: str,
                     next_step=None, name: str = RECORD_COUNT_METRIC) -> DataFrame:
    """Count the rows passing through a stream into the metric ``name``.

    Rows are handed on unchanged to ``next_step`` (a ``(batch_df, batch_id)``
    callable; by default they are consumed by a no-op sink) and counted in that same
    pass. A batch's count is recorded under its id in a metrics table, so a replayed
    batch replaces its own count. Returns the metrics table's total as one row ``n``.
    """
    spark = stream.sparkSession
    table = BatchTable(metrics_path, _schema(("n", _L)))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        metric = Observation(f"{name}-{batch_id}")
        counted = batch.observe(metric, F.count(F.lit(1)).alias(name))
        if next_step is None:
            counted.write.format("noop").mode("overwrite").save()
        else:
            next_step(counted, batch_id)
        table.write(spark.createDataFrame([(int(metric.get[name]),)], "n bigint"), batch_id)

    run_foreach_batch(stream, per_batch, checkpoint)
    return table.read(spark).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"))


# ---------------------------------------------------------------- late rows

def run_drop_late(readings: DataFrame, base: str, delay_ms: int = 5_000, window_ms: int = 5_000) -> tuple[DataFrame, DataFrame]:
    """Part the readings that the watermark drops from those it keeps.

    The watermark is refreshed after every reading, in ``ingest_seq`` order, and carried
    from batch to batch, so where one batch ends changes nothing as long as they land in
    that order. Returns the kept and the late readings, each with its window end and the
    watermark in force; together they are the readings with a time, copies included.
    """
    spark = readings.sparkSession
    columns = T.StructType([*readings.schema.fields, *_schema(("watermark_ms", _L), ("window_end_ms", _L)).fields])
    kept, late = BatchTable(f"{base}/kept", columns), BatchTable(f"{base}/late", columns)
    highest = BatchTable(f"{base}/highest", _schema(("max_ts", _L)))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        before = highest.of_batch(spark, batch_id - 1).first()
        seen = before.max_ts if before else 0
        traced = watermark_in_force(batch, "ingest_seq", "ts_ms", delay_ms, highest=seen)
        marked = mark_late(traced.where(F.col("ts_ms").isNotNull()), "ts_ms", window_ms).persist()
        kept.write(marked.where(~F.col("dropped")), batch_id)
        late.write(marked.where("dropped"), batch_id)
        top = marked.agg(F.max("ts_ms")).first()[0]
        highest.write(spark.createDataFrame([(max(seen, top or 0),)], "max_ts bigint"), batch_id)
        marked.unpersist()

    run_foreach_batch(readings, per_batch, f"{base}/checkpoint")
    return kept.read(spark).drop("batch_id"), late.read(spark).drop("batch_id")


# ---------------------------------------------------------------- stateful operators

def run_count_windows(readings: DataFrame, sink_folder: str, state_path: str, checkpoint: str,
                      size: int = 3) -> DataFrame:
    """Count windows of ``size`` readings per sensor over a stream.

    Rows are taken batch by batch, and by ``ingest_seq`` within a batch. Each
    sensor's state (rows seen so far and the rows of its incomplete window,
    never more than ``size - 1``) lives in a state table versioned by batch
    id. A micro-batch counts its rows per sensor and stretch of the order, reads the
    newest state of these sensors from earlier batches, and numbers its rows with
    ``ordered_scan`` (the carried count enters as the total of an earlier stretch, so a
    sensor with most of the rows is still spread over many tasks). It delivers the
    complete windows to a lifecycle sink (one ``open`` / ``close`` per partition and
    epoch, idempotent per epoch) and writes the new state of the sensors it touched.
    Replaying a batch reads the same earlier state and overwrites its own output, so
    restarts neither lose nor repeat a window. Returns the delivered windows.
    """
    from eventlens.sinks.lifecycle import JsonLines, deliver_epoch, delivered
    spark = readings.sparkSession
    pending_t = T.ArrayType(T.StructType([T.StructField("seq", _L), T.StructField("v", _D)]))
    state = BatchTable(state_path, _schema(("sensor_id", _S), ("rows_seen", _L), ("pending", pending_t)), ["sensor_id"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("sensor_id", F.col("ingest_seq").alias("seq"), F.col("temperature").alias("v"))
        # Rows without a sequence number sort first.
        rows = rows.withColumn("bucket", F.coalesce(order_buckets(rows, "seq"), F.lit(0)))
        landed = rows.groupBy("sensor_id", "bucket").agg(F.count(F.lit(1)).alias("pos")).persist()
        n = landed.agg(F.sum("pos")).first()[0] or 0
        prior = state.current(spark, batch_id).join(landed.select("sensor_id").distinct(), "sensor_id", "left_semi").persist()
        seen = prior.select("sensor_id", F.lit(-1).cast("long").alias("bucket"), F.col("rows_seen").alias("pos"))
        numbered = ordered_scan(rows, ["sensor_id"], ["seq"], "bucket", [Scan("pos", "count", F.lit(1))],
                                rows=n, totals=landed.unionByName(seen))
        before = F.col("rows_seen") - F.size("pending")
        pending = (prior.select("sensor_id", before.alias("before"), F.posexplode(F.sort_array("pending")).alias("i", "row"))
                        .select("sensor_id", "row.*", (F.col("before") + F.col("i") + 1).alias("pos")))
        real = (numbered.drop("bucket").unionByName(pending)
                        .withColumn("window_index", F.floor((F.col("pos") - 1) / F.lit(size)).cast("long")))
        groups = (deal(real, n, "sensor_id", "window_index").groupBy("sensor_id", "window_index")
                      .agg(F.count(F.lit(1)).alias("n"), F.max("pos").alias("last_pos"),
                           F.sort_array(F.collect_list(F.struct("pos", "seq", "v"))).alias("items"))
                      .persist())
        complete = groups.where(F.col("n") == F.lit(size)).select(
            "sensor_id", "window_index", F.transform("items", lambda x: x["v"]).alias("temperatures"),
            F.lit(1000).cast("int").alias("sink_value"))
        deliver_epoch(complete, JsonLines(), sink_folder, batch_id)
        new_state = groups.groupBy("sensor_id").agg(
            F.max("last_pos").alias("rows_seen"),
            F.max_by(F.when(F.col("n") < F.lit(size),
                            F.transform("items", lambda x: F.struct(x["seq"].alias("seq"), x["v"].alias("v")))),
                     "window_index").alias("pending"))
        state.write(new_state.withColumn("pending", F.coalesce("pending", F.array().cast(pending_t))),
                    batch_id)
        for stored in (groups, prior, landed):
            stored.unpersist()

    run_foreach_batch(readings, per_batch, checkpoint)
    schema = _schema(("sensor_id", _S), ("window_index", _L), ("temperatures", T.ArrayType(_D)),
                     ("sink_value", T.IntegerType()))
    return delivered(spark, sink_folder, schema)


def run_running_totals(steps: DataFrame, result: str, checkpoint: str, start: float = 65.0) -> DataFrame:
    """Each sensor's level over a stream of steps: an update-mode aggregation
    keeps the step count and sum per sensor in state; changed sensors are
    upserted after each batch. Returns ``sensor_id, steps, final_level``."""
    spark = steps.sparkSession
    table = BatchTable(result, _schema(("sensor_id", _S), ("steps", _L), ("step_sum", _D)), ["sensor_id"])
    agg = steps.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("steps"),
                                         F.sum("step").alias("step_sum"))
    run_foreach_batch(agg, lambda b, i: table.write(b, i), checkpoint, output_mode="update")
    return table.current(spark).select("sensor_id", "steps",
        (F.lit(float(start)) + F.coalesce(F.col("step_sum"), F.lit(0.0))).alias("final_level"))


def run_rising_alerts(readings: DataFrame, result: str, state_path: str, checkpoint: str,
                      hold_ms: int = 1_000, delay_ms: int = 5_000) -> DataFrame:
    """Rising-temperature alerts over a stream, with event time and a
    watermark ``delay_ms`` behind the highest time seen so far.

    Each micro-batch follows the deadlines through the rows the watermark has
    passed, continuing from every sensor's state: its last reading and its pending
    deadline. A deadline fires before the first later row at or after it, or once the
    watermark reaches it; the last one of a sensor may stay pending. Rows beyond the
    watermark wait in a buffer for the next batch; rows at or behind the watermark of
    the batch before are late and dropped, so none can belong before a row already
    handled. State, buffer and alerts are tables by batch id, so a replayed batch reads
    the same earlier state and overwrites its own output. No sensor is read by a single
    task (see ``operators.alerts``).
    """
    spark = readings.sparkSession
    key, ts, tie, value = "sensor_id", "ts_ms", "ingest_seq", "temperature"
    alerts = BatchTable(result, _schema((key, _S), ("alert_ms", _L)))
    state = BatchTable(f"{state_path}/sensors", _schema((key, _S), (value, _D), (ts, _L), (tie, _L), ("deadline", _L)), [key])
    buffer = BatchTable(f"{state_path}/buffer", _schema((key, _S), (ts, _L), (tie, _L), (value, _D)))
    highest = BatchTable(f"{state_path}/highest", _schema(("max_ts", _L),))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col(ts).isNotNull() & F.col(value).isNotNull()).select(key, ts, tie, value)
        seen = highest.of_batch(spark, batch_id - 1).first()
        if seen is not None:
            new = new.where(F.col(ts) > F.lit(seen.max_ts - delay_ms))
        new = new.persist()
        waiting = buffer.of_batch(spark, batch_id - 1)
        latest, n = new.agg(F.max(ts), F.count(F.lit(1))).first()
        n += waiting.count()
        top = max(0, seen.max_ts if seen else 0, latest or 0)
        horizon = F.lit(top - delay_ms)
        pool = new.unionByName(waiting)
        ready = pool.where(F.col(ts) <= horizon)
        prior = state.current(spark, batch_id)
        active = ready.select(key).union(prior.where(F.col("deadline") <= horizon).select(key)).distinct()
        before = prior.join(active, key, "left_semi").persist()
        rows = deal(ready.unionByName(before.select(key, ts, tie, value)), n, key, tie).persist()
        trace = trace_alerts(rows, key, ts, tie, value, hold_ms, start=before.where("deadline IS NOT NULL").select(key, "deadline"), rows=n)
        trace.found.persist()
        pending = trace.slices.where("last AND after IS NOT NULL").select(key, F.col("after").alias("deadline")).persist()
        alerts.write(trace.fired.unionByName(pending.where(F.col("deadline") <= horizon).withColumnRenamed("deadline", "alert_ms")), batch_id)
        last = rows.groupBy(key).agg(F.max_by(F.struct(value, ts, tie), F.struct(ts, tie)).alias("_last")).select(key, "_last.*")
        state.write(last.join(pending.where(F.col("deadline") > horizon), key, "left"), batch_id)
        buffer.write(pool.where(F.col(ts) > horizon), batch_id)
        highest.write(spark.createDataFrame([(int(top),)], "max_ts bigint"), batch_id)
        for stored in (pending, trace.found, rows, before, new):
            stored.unpersist()

    run_foreach_batch(readings, per_batch, checkpoint)
    return with_message(alerts.read(spark).drop("batch_id"), key)


# ---------------------------------------------------------------- joins

def _tick_probe_stream_pairs(ticks: DataFrame, probes: DataFrame, delay: str,
                             lower_ms: int, upper_ms: int) -> DataFrame:
    t = (ticks.select("tick_id", F.col("value").alias("t_value"), F.col("ts_ms").alias("t_ms"))
              .withColumn("t_time", F.timestamp_millis("t_ms")).withWatermark("t_time", delay))
    p = (probes.where(F.col("value").isNotNull() & F.col("ts_ms").isNotNull())
               .select("probe_id", F.col("value").alias("p_value"), F.col("ts_ms").alias("p_ms"))
               .withColumn("p_time", F.timestamp_millis("p_ms")).withWatermark("p_time", delay))
    pairs = stream_interval_join(t, p, is_even("t_value"), is_even("p_value"), "t_time", "p_time",
                                 "t_ms", "p_ms", lower_ms, upper_ms)
    return pairs.select("tick_id", "probe_id", (F.col("t_value") + F.col("p_value")).alias("value_sum"))


def run_interval_join(ticks: DataFrame, probes: DataFrame, result: str, checkpoint: str,
                      lower_ms: int = -60_000, upper_ms: int = 60_000,
                      delay: str = "2 minutes") -> DataFrame:
    """Stream-stream interval join of ticks and probes on parity, each pair
    written once to the result files."""
    pairs = _tick_probe_stream_pairs(ticks, probes, delay, lower_ms, upper_ms)
    run_to_files(pairs, result, checkpoint)
    return ticks.sparkSession.read.parquet(result)


def run_joined_sum_processing_windows(ticks: DataFrame, probes: DataFrame, result: str,
                                      checkpoint: str, window_ms: int = 3_000,
                                      lower_ms: int = -60_000, upper_ms: int = 60_000,
                                      delay: str = "2 minutes") -> DataFrame:
    """Interval-join the streams, then add up the pair sums per 3 s window of
    processing time: each micro-batch stamps its pairs with the batch's
    current time and adds its partial sums to the result table."""
    spark = ticks.sparkSession
    table = BatchTable(result, _schema(("window_start_ms", _L), ("window_end_ms", _L), ("pair_sum", _L), ("pairs", _L)),
                       ["window_start_ms", "window_end_ms"], {"pair_sum": "sum", "pairs": "sum"})
    pairs = _tick_probe_stream_pairs(ticks, probes, delay, lower_ms, upper_ms)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("processing_ms", F.unix_millis(F.current_timestamp()))
        partial = window_aggregate(stamped, [], "processing_ms", window_ms,
                                   [F.sum("value_sum").alias("pair_sum"),
                                    F.count(F.lit(1)).alias("pairs")])
        table.write(partial, batch_id)

    run_foreach_batch(pairs, per_batch, checkpoint)
    return table.current(spark)


# ---------------------------------------------------------------- lines

def run_line_ingest(lines: DataFrame, result: str, checkpoint: str, strip_return: bool = True) -> DataFrame:
    """Land a stream of text lines in a parquet result, with ``strip_return`` without
    the carriage return that may end a line; the file sink's log makes each line
    appear exactly once across restarts."""
    cleaned = F.regexp_replace("value", r"\r\z", "") if strip_return else F.col("value")
    run_to_files(lines.select(cleaned.alias("value")), result, checkpoint)
    return lines.sparkSession.read.schema("value string").parquet(result)

