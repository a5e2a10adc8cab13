import pytest

from eventlens.functions.keys import is_even
from eventlens.functions.lines import parse_line
from eventlens.functions.temperature import job_conversion, to_celsius
from eventlens.functions.time import event_timestamp, floor_to, format_utc, utc_day
from eventlens.functions.tokens import tokens


@pytest.mark.parametrize("line,expected", [
    ("a,1000", ("a", 1000, None)),
    ("a 1000 x", ("a", 1000, None)),
    ("sensor_1,7", ("sensor_1", 7, None)),
    ("sensor-1,7", ("sensor", 1, None)),
    ("a,-5", ("a", 5, None)),
    ("a,1.5", ("a", 1, None)),
    ("é,1", ("", 1, None)),
    ("a,0007", ("a", 7, None)),
    ("a,1000\r", ("a", 1000, None)),
    ("a", (None, None, "missing_time")),
    ("a,", (None, None, "missing_time")),
    ("", (None, None, "missing_time")),
    (",", (None, None, "missing_time")),
    ("a,b", (None, None, "bad_time")),
    ("a,99999999999999999999", (None, None, "bad_time")),
    (" a,1", (None, None, "bad_time")),
])
def test_parse_line(spark, line, expected):
    r = spark.createDataFrame([(line,)], "line string").select(parse_line("line").alias("p")).first().p
    assert (r.key, r.ts_ms, r.reason) == expected


@pytest.mark.parametrize("line,expected", [
    ("hello world hello", ["hello", "world", "hello"]),
    (" a b", ["a", "b"]),
    ("a b ", ["a", "b"]),
    ("", []),
    ("   \t ", []),
    ("x y z　w", ["x y", "z　w"]),
    ("Hi, there!\x0bnext\x0cpage\rend", ["Hi,", "there!", "next", "page", "end"]),
])
def test_tokens(spark, line, expected):
    got = spark.createDataFrame([(line,)], "line string").select(tokens("line").alias("t")).first().t
    assert got == expected


def test_conversions(spark):
    df = spark.createDataFrame([(32.0,), (42.0,), (212.0,), (65.0,), (None,)], "t double")
    got = [(r.j, r.c) for r in df.select(job_conversion("t").alias("j"), to_celsius("t").alias("c")).collect()]
    assert got[0] == (0.0, 0.0)
    assert got[1][0] == pytest.approx(18.0)
    assert got[2] == (pytest.approx(324.0), pytest.approx(100.0))
    assert got[3][0] == pytest.approx(59.4)
    assert got[4] == (None, None)


def test_time_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(2999,), (1777852800000,), (-1,)], "ms bigint")
        got = df.select(format_utc("ms").alias("f"), floor_to("ms", 5000).alias("s"),
                        utc_day("ms").cast("string").alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.f for r in got] == ["1970-01-01 00:00:02.999", "2026-05-04 00:00:00.000",
                                  "1969-12-31 23:59:59.999"]
    assert [r.s for r in got] == [0, 1777852800000, -5000]
    assert [r.d for r in got] == ["1970-01-01", "2026-05-04", "1969-12-31"]


def test_parity(spark):
    df = spark.createDataFrame([(-4,), (-3,), (0,), (2**31 + 1,), (2**40,)], "v bigint")
    assert [r.e for r in df.select(is_even("v").alias("e")).collect()] == [True, False, True, False, True]


def test_times_beyond_timestamps(spark):
    nanoseconds = 1777852800000000000
    row = spark.createDataFrame([(0, nanoseconds)], "ms bigint, ns bigint").select(
        format_utc("ms"), format_utc("ns"), event_timestamp("ns")).first()
    assert tuple(row) == ("1970-01-01 00:00:00.000", None, None)
