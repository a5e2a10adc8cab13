"""Stored results stay right batch by batch, in any order of landing, and cheap to read."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators.alerts import rising_alerts
from eventlens.operators.sequential import count_windows
from eventlens.sinks.current import CurrentTable
from eventlens.sources.tables import SCHEMAS, read_folder_stream
from eventlens.streaming import result_tables, revisions
from eventlens.streaming.result_tables import BatchTable
from tests.conftest import rows_of
from tests.test_streams import _stream_of

RECORDS = T.StructType().add("name", "string").add("n", "long").add("part", "long")


def made_up_readings(seed, batches=5, rows=25):
    """Readings of three sensors that land out of order, some of them twice."""
    pick = random.Random(seed)
    every = [(pick.choice("aab"), pick.choice([None, *[pick.randrange(9000)] * 9]), float(pick.randrange(5)), i, i) for i in range(batches * rows)]
    order = sorted(every, key=lambda r: r[4] + pick.choice([0, 0, 0, 60]))
    order += pick.sample(every, 6)
    return [order[len(order) * i // batches:len(order) * (i + 1) // batches] for i in range(batches)]


def test_every_batch_leaves_what_one_run_over_all_rows_gives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(result_tables, "SNAPSHOT_EVERY", 2)
    batches = made_up_readings(1)
    for upto in (3, 5):
        _stream_of(spark, str(tmp_path / f"in-{upto}"), "readings", batches[:upto])
        # The same landing folder for all runs, so that each resumes where the last one stopped.
        folder = tmp_path / "landing"
        folder.mkdir(exist_ok=True)
        for file in sorted((tmp_path / f"in-{upto}" / "landing").iterdir()):
            if not (folder / file.name).exists():
                file.rename(folder / file.name)
        stream = read_folder_stream(spark, str(folder), SCHEMAS["readings"], 1)
        everything = spark.createDataFrame([r for b in batches[:upto] for r in b], SCHEMAS["readings"])
        alerts = revisions.run_revised_alerts(stream, str(tmp_path / "alerts"), slice_ms=1500)
        assert rows_of(alerts, ["sensor_id", "alert_ms"]) == sorted(set(rows_of(rising_alerts(everything), ["sensor_id", "alert_ms"])))
        windows = revisions.run_revised_count_windows(stream, str(tmp_path / "windows"), slice_rows=10)
        want = count_windows(everything, ["sensor_id"], ["ingest_seq"], 3, F.lit(0), "temperature", "temperatures")
        cols = ["sensor_id", "window_index", "temperatures"]
        assert rows_of(windows, cols) == rows_of(want, cols) and {r.sink_value for r in windows.collect()} == {1000}


def test_current_table_rewrites_only_touched_parts(spark, tmp_path):
    table = CurrentTable(str(tmp_path / "t"), RECORDS, "part", "json")
    rows = lambda *r: spark.createDataFrame(list(r), RECORDS)
    table.revise(0, rows(), rows(("a", 1, 1), ("b", 1, 2), ("c", 1, 3)))
    first = table.folders(spark)
    for _ in range(2):  # a batch that runs again changes nothing
        table.revise(1, rows(("a", 1, 1), ("b", 1, 2)), rows(("b", 5, 2), ("d", 1, 2)))
        now = table.folders(spark)
        assert set(now) == {2, 3} and now[3] == first[3] and now[2] != first[2]
        assert rows_of(table.read(spark)) == [("b", 5, 2), ("c", 1, 3), ("d", 1, 2)]
    assert rows_of(table.read(spark, since=3)) == [("c", 1, 3)]
    # Any tool that follows the manifest sees the same records.
    seen = [json.loads(line) for folder in now.values() for file in (tmp_path / "t" / folder).glob("part-*") for line in open(file)]
    assert sorted(r["name"] for r in seen) == ["b", "c", "d"]
    table.revise(2, table.read(spark), rows())
    assert table.read(spark).collect() == [] and table.folders(spark) == {}


@pytest.mark.parametrize("totals", [None, {"n": "sum", "part": "max"}])
def test_reads_stay_flat_over_many_batches(spark, tmp_path, monkeypatch, totals):
    monkeypatch.setattr(result_tables, "SNAPSHOT_EVERY", 4)
    table = BatchTable(str(tmp_path / "t"), RECORDS, ["name"], totals)
    want, folders = {}, []
    for batch in range(13):
        new = {"x": batch, f"y{batch % 3}": 1}
        for name, n in new.items():
            old = want.get(name, (0, 0))
            want[name] = (old[0] + n, max(old[1], batch)) if totals else (n, batch)
        for _ in range(1 + batch % 2):  # some batches run twice
            table.write(spark.createDataFrame([(k, n, batch) for k, n in new.items()], RECORDS), batch)
        got = table.current(spark, batch + 1)
        assert {r.name: (r.n, r.part) for r in got.collect()} == want
        folders.append(len({f.rsplit("/", 2)[1] for f in got.inputFiles()}))
    assert max(folders) <= 5
    assert {r.name: (r.n, r.part) for r in table.current(spark).collect()} == want


def test_alerts_read_landed_readings_twice_a_batch(spark, tmp_path, monkeypatch):
    read, plain = spark.sparkContext.accumulator(0), revisions.LandedRows.read

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def read_counted(*args, **options):
        rows = plain(*args, **options)
        return rows.mapInArrow(counted, rows.schema)

    monkeypatch.setattr(revisions.LandedRows, "read", read_counted)
    rows = [("ab"[i % 2], i * 700, float(i * 7 % 5), i, i) for i in range(300)]
    spark.createDataFrame(rows, SCHEMAS["readings"]).write.parquet(str(tmp_path / "landing"))
    stream = read_folder_stream(spark, str(tmp_path / "landing"), SCHEMAS["readings"])
    alerts = revisions.run_revised_alerts(stream, str(tmp_path / "alerts"), slice_ms=20_000)
    want = rising_alerts(spark.createDataFrame(rows, SCHEMAS["readings"]))
    assert rows_of(alerts, ["sensor_id", "alert_ms"]) == rows_of(want, ["sensor_id", "alert_ms"])
    assert read.value <= 2 * len(rows)
