"""Multiset comparison of a Spark result with DuckDB's answer to the expected-result SQL
run over views named after the tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("readings", "drift_steps", "event_lines", "text_lines", "counter_ticks",
          "probe_values", "side_file_lines")


def duck_answer(sql: str, sf_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _canon(v):
    if v is np.ma.masked:
        return None
    if isinstance(v, np.ma.MaskedArray):
        v = v.tolist()
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        if float(v).is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return float(f"{float(v):.9g}") + 0.0
    if isinstance(v, np.integer | bool | np.bool_):
        return int(v)
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_canon(x) for x in v)
    if isinstance(v, pd.Timestamp | dt.datetime | np.datetime64):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if ts == ts.normalize():
            return ts.date().isoformat()
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_canon(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def compare(spark_df, duck_df: pd.DataFrame) -> str | None:
    """None when equal as multisets, else a short description."""
    got = spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df
    cols = list(got.columns)
    if sorted(cols) != sorted(duck_df.columns):
        return f"columns differ: {cols} vs {list(duck_df.columns)}"
    if len(got) != len(duck_df):
        return f"row counts differ: {len(got)} vs {len(duck_df)}"
    a, b = _rows(got, cols), _rows(duck_df, cols)
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[:3]}"
    return None
