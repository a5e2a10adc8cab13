import json
import os

import pytest
from pyspark.sql import functions as F

from eventlens.operators.metrics import count_records
from eventlens.sinks.console import preview
from eventlens.sinks.lifecycle import JsonLines, JsonLinesWriter, deliver_batch, deliver_epoch, delivered
from eventlens.sinks.text import write_text_lines
from eventlens.sources.collection import from_values, ordered_collection
from eventlens.sources.sequence import counter_sequence
from eventlens.sources.side_input import with_side_lines
from eventlens.sources.text import read_text, read_text_stream
from eventlens.streaming.jobs import run_line_ingest


def test_collection_keeps_order(spark):
    assert [(r.seq, r.value) for r in from_values(spark, [1, 2, 3, 4, 5]).orderBy("seq").collect()] == [
        (1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]
    df = spark.createDataFrame([(30, 7), (10, None), (20, 7), (40, -1)], "id bigint, value bigint")
    got = ordered_collection(df, ["id"], "value", bucket=F.floor(F.col("id") / 15)).orderBy("seq").collect()
    assert [(r.seq, r.value) for r in got] == [(1, None), (2, 7), (3, 7), (4, -1)]


def test_sequence_has_no_gaps(spark):
    rows = counter_sequence(spark, 1001, 5000, 500, num_partitions=7).collect()
    assert sorted(r.value for r in rows) == list(range(1, 1002))
    assert all(r.ts_ms == 5000 + (r.value - 1) * 500 for r in rows)


def test_side_lines_exact_and_empty(spark):
    recs = spark.createDataFrame([(1,), (2,)], "tick_id bigint")
    # Made-up side file lines with tabs, trailing spaces and accents.
    side = spark.createDataFrame([(2, "b\t "), (1, "ä"), (3, "")], "line_no bigint, line string")
    got = with_side_lines(recs, side).collect()
    assert [r.side_lines for r in got] == [["ä", "b\t ", ""]] * 2
    empty = spark.createDataFrame([], "line_no bigint, line string")
    got = with_side_lines(recs, empty).collect()
    assert len(got) == 2 and all(r.side_lines == [] for r in got)
    with pytest.raises(ValueError):
        with_side_lines(recs, side, max_chars=2)


def test_text_sink_replaces_and_round_trips(spark, scratch):
    out = os.path.join(scratch, "counter-out")
    write_text_lines(spark.createDataFrame([(9,)], "value bigint"), out)
    values = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 5, 2**33]], "value bigint")
    counted, obs = count_records(values)
    write_text_lines(counted, out)
    assert obs.get["ele-counts"] == 6
    assert sorted(r.value for r in read_text(spark, out).collect()) == sorted(
        ["1", "2", "3", "4", "5", str(2**33)])


def test_text_round_trip_keeps_lines(spark, scratch):
    lines = ["", "  lead", "trail  ", "a\tb", "ünï cödé", " "]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    write_text_lines(df, os.path.join(scratch, "t"), "line")
    assert sorted(r.value for r in read_text(spark, os.path.join(scratch, "t")).collect()) == sorted(lines)


def test_lifecycle_writer_is_idempotent(spark, scratch):
    folder = os.path.join(scratch, "sink")
    df = spark.createDataFrame([(i, 1000) for i in range(10)], "window_index bigint, sink_value int").repartition(3)
    deliver_batch(df, JsonLinesWriter(folder))
    deliver_batch(df, JsonLinesWriter(folder))
    records = []
    for name in os.listdir(folder):
        assert not name.startswith(".tmp")
        with open(os.path.join(folder, name)) as fh:
            records += [json.loads(x) for x in fh]
    assert sorted(r["window_index"] for r in records) == list(range(10))
    assert {r["sink_value"] for r in records} == {1000}


def test_an_epoch_delivered_again_replaces_itself(spark, scratch):
    df = spark.createDataFrame([(i, [1.5, None]) for i in range(12)], "window_index bigint, temperatures array<double>")
    deliver_epoch(df.repartition(6), JsonLines(), scratch, 4)
    deliver_epoch(df.repartition(3), JsonLines(), scratch, 4)
    deliver_epoch(df.limit(0), JsonLines(), scratch, 5)
    got = delivered(spark, scratch, df.schema).collect()
    assert sorted(map(tuple, got)) == [(i, [1.5, None]) for i in range(12)]


def test_only_line_feeds_end_lines(spark, scratch):
    folder = os.path.join(scratch, "lines")
    os.mkdir(folder)
    with open(os.path.join(folder, "a.txt"), "wb") as out:
        out.write(b"b\rc\na\r\r\nlast\r\n")
    assert sorted(r.value for r in read_text(spark, folder).collect()) == ["a\r\r", "b\rc", "last\r"]
    got = run_line_ingest(read_text_stream(spark, folder), os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    assert sorted(r.value for r in got.collect()) == ["a\r", "b\rc", "last"]


def test_preview_order(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1)] + [("z", 9)] * 30, "k string, t bigint")
    head = preview(df, ["t", "k"], n=3, show=False).collect()
    assert [(r.k, r.t) for r in head] == [("c", 1), ("a", 2), ("b", 2)]


def test_record_count_job_reports_full_count(spark, data_root, scratch):
    from eventlens.plans.counter import record_count_job
    from eventlens.sources.tables import read_table
    root = f"{data_root}/odd"
    lines, n, side = record_count_job(spark, root, os.path.join(scratch, "out"))
    ticks = read_table(spark, root, "counter_ticks")
    assert n == ticks.count() == lines.count()
    assert side == read_table(spark, root, "side_file_lines").count()
    lines2, n2, _ = record_count_job(spark, root, os.path.join(scratch, "out"))
    assert n2 == n and lines2.count() == n
