"""Jobs over the ticking counter and the probe values: the parity interval
join, parity keys, the counter sequence, ordered collections, the side input,
record counting with a text sink, and the constant-key count window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.keys import is_even
from eventlens.operators.asof import asof_join
from eventlens.operators.joins import interval_join
from eventlens.operators.metrics import RECORD_COUNT_METRIC, count_records
from eventlens.operators.ordered import ROWS_PER_GLOBAL_BUCKET, order_buckets
from eventlens.operators.sequential import count_windows
from eventlens.operators.transforms import key_by_parity
from eventlens.sinks.lifecycle import deliver_windows
from eventlens.sinks.text import write_text_lines
from eventlens.sources.collection import ordered_collection
from eventlens.sources.sequence import counter_sequence
from eventlens.sources.side_input import with_side_lines
from eventlens.sources.tables import read_table

JOIN_LOWER_MS = -60_000
JOIN_UPPER_MS = 60_000
TICK_PERIOD_MS = 500


def ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "counter_ticks")


def probes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "probe_values")


def tick_probe_pairs(tick_df: DataFrame, probe_df: DataFrame,
                     lower_ms: int = JOIN_LOWER_MS, upper_ms: int = JOIN_UPPER_MS) -> DataFrame:
    """Pairs of same-parity tick and probe with the probe time within
    ``[tick + lower, tick + upper]``; ``value_sum`` is a 64-bit sum."""
    t = tick_df.select("tick_id", F.col("value").alias("t_value"), F.col("ts_ms").alias("t_ms"))
    p = (probe_df.where(F.col("value").isNotNull() & F.col("ts_ms").isNotNull())
                 .select("probe_id", F.col("value").alias("p_value"), F.col("ts_ms").alias("p_ms")))
    pairs = interval_join(t, p, is_even("t_value"), is_even("p_value"), "t_ms", "p_ms",
                          lower_ms, upper_ms)
    return pairs.select("tick_id", "probe_id",
                        (F.col("t_value") + F.col("p_value")).alias("value_sum"))


def counter_interval_join(spark: SparkSession, root: str) -> DataFrame:
    """Each matching tick/probe pair within one minute either way, with the
    pair's sum."""
    return tick_probe_pairs(ticks(spark, root), probes(spark, root))


def ticks_by_parity(spark: SparkSession, root: str) -> DataFrame:
    """Each tick keyed by whether its value is even."""
    return key_by_parity(ticks(spark, root).select("tick_id", "value"))


def sequence_like_ticks(spark: SparkSession, root: str, period_ms: int = TICK_PERIOD_MS) -> DataFrame:
    """The sequence 1..n, one value per ``period_ms`` from the first tick's
    time, where n is the number of ticks."""
    stats = ticks(spark, root).agg(F.count(F.lit(1)).alias("n"), F.min("ts_ms").alias("t0")).first()
    n, t0 = int(stats["n"]), stats["t0"]
    return counter_sequence(spark, n, int(t0 or 0), period_ms)


def probe_value_collection(spark: SparkSession, root: str) -> DataFrame:
    """The probe values as an ordered collection, in ``probe_id`` order."""
    return ordered_collection(probes(spark, root), ["probe_id"], "value")


def ticks_with_side_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every tick with the side file's lines, in line order."""
    side = read_table(spark, root, "side_file_lines")
    return with_side_lines(ticks(spark, root).select("tick_id", "value"), side)


def record_count_job(spark: SparkSession, root: str, out_dir: str) -> tuple[DataFrame, int, int]:
    """The counting job: pass the counter values through, count them into the
    metric ``ele-counts`` with the side file at hand in every task, and write
    one text line per value to ``out_dir``, replacing earlier output.

    The write is the only action over the counted rows, so the metric is the
    full record count. Returns the written lines read back, the metric value
    and how many side lines the counting tasks saw.
    """
    values = with_side_lines(ticks(spark, root).select("value"), read_table(spark, root, "side_file_lines"))
    seen = F.max(F.size("side_lines")).alias("side_lines")
    counted, obs = count_records(values, RECORD_COUNT_METRIC, seen)
    write_text_lines(counted, out_dir, "value")
    lines = spark.read.text(out_dir).select(F.col("value").alias("line"))
    return lines, int(obs.get[RECORD_COUNT_METRIC]), int(obs.get["side_lines"] or 0)


def global_count_windows(spark: SparkSession, root: str, size: int = 3) -> DataFrame:
    """Every ``size`` consecutive ticks in ``tick_id`` order under one constant
    key; one row per complete group with its values and the sink value 1000."""
    t = ticks(spark, root).select("tick_id", "value")
    w = count_windows(t, [], ["tick_id"], size, order_buckets(t, "tick_id", ROWS_PER_GLOBAL_BUCKET),
                      "value", "tick_values")
    return w.withColumn("sink_value", F.lit(1000).cast("int"))


def counter_interval_join_job(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The interval join job: pairs written to a result table and read back."""
    from eventlens.session import new_work_dir
    from eventlens.sinks.tables import write_and_read
    return write_and_read(counter_interval_join(spark, root),
                          work_dir or new_work_dir(spark, "interval-join"))


def counter_record_count_lines(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Run the counting job and return the text lines it wrote. The metric and
    the number of side lines are printed, as the job reports them."""
    from eventlens.session import new_work_dir
    lines, n, side = record_count_job(spark, root, work_dir or new_work_dir(spark, "counter-out"))
    print(f"{RECORD_COUNT_METRIC} = {n}; side file lines: {side}")
    return lines


def count_window_global_job(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Constant-key count windows of three ticks delivered to a lifecycle sink."""
    from eventlens.session import new_work_dir
    return deliver_windows(global_count_windows(spark, root),
                           work_dir or new_work_dir(spark, "count-window-global"))


def probe_match_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per probe with a value and a time: how many same-parity ticks lay within
    one minute either way, the sum of those pair sums (null when none) and the
    earliest and latest matching tick ids. Probes that matched nothing keep a
    row with zero matches."""
    pairs = counter_interval_join(spark, root)
    per_probe = pairs.groupBy("probe_id").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("value_sum").alias("pair_sum"),
        F.min("tick_id").alias("first_tick_id"), F.max("tick_id").alias("last_tick_id"))
    usable = probes(spark, root).where(F.col("value").isNotNull() & F.col("ts_ms").isNotNull()).select("probe_id")
    return (usable.join(per_probe, "probe_id", "left")
                  .select("probe_id", F.coalesce("matches", F.lit(0)).alias("matches"), "pair_sum",
                          "first_tick_id", "last_tick_id"))


def readings_with_counter(spark: SparkSession, root: str, tolerance_ms: int = 60_000) -> DataFrame:
    """Each distinct sensor reading with the latest tick at or before it and the tick's age;
    nulls if there was none within ``tolerance_ms``."""
    taken = read_table(spark, root, "readings").select("ingest_seq", "sensor_id", "ts_ms")
    tick = ticks(spark, root).select(F.col("ts_ms").alias("tick_ms"), "tick_id", "value")
    stamped = asof_join(taken, tick, "ts_ms", "tick_ms", tolerance_ms, ["tick_id"], "tick")
    return stamped.select("ingest_seq", "sensor_id", "ts_ms", "tick.tick_id", F.col("tick.value").alias("counter_value"),
                          (F.col("ts_ms") - F.col("tick.tick_ms")).alias("tick_age_ms")).distinct()
