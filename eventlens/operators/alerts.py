"""Rising-value alerts.

Per key, readings are taken in ``(ts, tie)`` order; readings with a null time
or value are ignored. The first reading only sets the previous value. A
reading above the previous value arms a deadline ``ts + hold`` if none is
pending; a reading below it clears any pending deadline; an equal one changes
nothing. A pending deadline ``D`` fires, and is cleared, before any reading
with ``ts >= D`` is handled, and deadlines still pending at the end fire too.
Zero is an ordinary value.

What a reading does depends on the deadline pending by then, so a key's readings
look as if they had to be read one after another. They are read in slices of time
instead, all at once:

* each slice is summarised by its effect: for every deadline that may be pending
  when it begins, the one pending when it ends. A fall makes that the same for
  all. Without one, only the rises in the slice's first ``hold`` can tell two
  incoming deadlines apart, and most of them soon arm at the same later rise;
* the effects of a key's slices are applied in turn, a few numbers a slice, which
  gives the deadline that enters each;
* what fires after a slice's first fall does not depend on that deadline, so it is known from
  the first reading; only the rises before the fall are read again with it.

A key that holds most of the rows, and one that never falls, is thus spread over as
many tasks as it has slices.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from eventlens.functions.time import HOUR_MS, bucket_of
from eventlens.operators.ordered import Scan, deal, ordered_scan

#: The alert text; ``%s`` is the key.
DEFAULT_MESSAGE = "Temperature of sensor '%s' monotonically increased for 1 second"

#: Column that numbers a key's slices of time.
SLICE = "_slice"
_BEFORE_ALL = -(2 ** 63)
_EFFECT = "after long, resets boolean, steps array<struct<entry:long,deadline:long>>"


class Effect:
    """What a slice does to the deadline that is pending when it begins.

    An incoming deadline fires at the first rise that reaches it, the ``entry``, which
    arms the next one. ``_chains`` holds the deadlines pending now, in order, each with
    the entries that lead to it.
    """

    def __init__(self, hold_ms: int):
        self.resets, self.after = False, None
        self._hold, self._chains = hold_ms, deque()
        self._latest, self._open = None, True

    def rise(self, at: int) -> None:
        if self.resets:
            if self.after is None or at >= self.after:
                self.after = at + self._hold
            return
        entries = []
        while self._chains and self._chains[0][0] <= at:
            fired = self._chains.popleft()[1]
            entries = fired + entries if entries else fired
        if self._latest is None:
            self._latest = at + self._hold  # what came before this rise armed no later deadline
        if self._open:
            entries.append(at)
            self._open = at < self._latest
        if entries:
            self._chains.append((at + self._hold, entries))

    def fall(self) -> None:
        self.resets, self.after = True, None
        self._chains.clear()

    def steps(self) -> list[tuple[int, int]]:
        """(``entry``, deadline at the end), ascending; neighbours of equal outcome are one."""
        pairs = sorted((entry, deadline) for deadline, entries in self._chains for entry in entries)
        return [p for p, following in zip(pairs, [*pairs[1:], (None, None)]) if p[1] != following[1]]


def pending_after(deadline: int | None, after: int | None, resets: bool, steps: list[tuple[int, int]]) -> int | None:
    """The deadline pending after a slice that began with ``deadline``."""
    if resets:
        return after
    return next((end for entry, end in steps if deadline is None or entry >= deadline), deadline)


class Trace(NamedTuple):
    """``fired``: ``key, alert_ms``. ``slices``: for each slice with a rise or fall the deadline
    pending ``before`` and ``after`` it, and whether it is the key's ``last``. Both follow from
    ``found``, which is worth persisting if they are used more than once."""

    fired: DataFrame
    slices: DataFrame
    found: DataFrame


def _moves(df: DataFrame, key: str, ts: str, tie: str, value: str, slice_ms: int, rows: int, ends: DataFrame | None) -> DataFrame:
    """The readings that rise or fall: ``key, _slice, ts, tie, _rise``."""
    own = F.col(SLICE) if SLICE in df.columns else bucket_of(ts, slice_ms).alias(SLICE)
    known = df.where(F.col(ts).isNotNull() & F.col(value).isNotNull()).select(key, ts, tie, value, own)
    totals = None if ends is None else ends.select(key, SLICE, F.col(value).alias("_prev"))
    before = ordered_scan(known, [key], [ts, tie], SLICE, [Scan("_prev", "last", F.col(value))], exclusive=True, rows=rows, totals=totals)
    return before.where(F.col(value) != F.col("_prev")).select(key, SLICE, ts, tie, (F.col(value) > F.col("_prev")).alias("_rise"))


def trace_alerts(df: DataFrame, key: str, ts: str, tie: str, value: str, hold_ms: int, slice_ms: int = HOUR_MS,
                 start: DataFrame | None = None, rows: int | None = None, ends: DataFrame | None = None) -> Trace:
    """Follow every key's deadline through its readings. ``start`` (``key, deadline``) gives
    deadlines that are pending before the first one; ``rows`` is about how many readings
    there are, if that is known. If ``df`` has the column ``SLICE``, it must hold the slices of
    ``slice_ms``; readings dealt and sorted by key and slice are then not shuffled again, and
    ``ends`` (``key, SLICE, value``) may give the last reading of each slice, if that is known."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    name, kind = df.schema[key].dataType.simpleString(), to_arrow_type(df.schema[key].dataType)
    long, steps_type = pa.int64(), pa.list_(pa.struct([("entry", pa.int64()), ("deadline", pa.int64())]))

    def table(columns, kinds, names) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of three sorts: deadlines that fire after a slice's first fall, whatever was pending
        before it (only ``at``); rises up to that fall and the fall itself (with ``_rise``), which
        wait for the entering deadline; each slice's effect (with ``resets``)."""
        kinds = [kind, long, long, long, pa.bool_(), long, pa.bool_(), steps_type]

        def done(fired, heads, effects):
            rows = [(*own, None, None, None, e.after, e.resets, [{"entry": a, "deadline": b} for a, b in e.steps()]) for own, e in effects]
            rows += [(*own, at, nth, rise, None, None, None) for own, at, nth, rise in heads]
            columns = [list(c) for c in zip(*rows)] if rows else [[] for _ in kinds]
            for own, times in fired:
                for column, values in zip(columns, ([own[0]] * len(times), [own[1]] * len(times), times)):
                    column.extend(values)
            for column in columns[3:]:
                column.extend([None] * (len(columns[0]) - len(column)))
            return table(columns, kinds, [key, SLICE, "at", "nth", "_rise", "after", "resets", "steps"])

        current, effect, nth = None, None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            fired, heads, effects = [], [], []
            codes = pc.fill_null(batch.column(0).dictionary_encode().indices, -1).to_numpy()
            slices = batch.column(1).to_numpy()
            starts = [0, *(np.flatnonzero((codes[1:] != codes[:-1]) | (slices[1:] != slices[:-1])) + 1).tolist()]
            times, rises = (c.to_numpy(zero_copy_only=False).tolist() for c in batch.columns[2:])
            for first, end in zip(starts, [*starts[1:], batch.num_rows]):
                own = (batch.column(0)[first].as_py(), int(slices[first]))
                if own != current:
                    if current:
                        effects.append((current, effect))
                    current, effect, nth = own, Effect(hold_ms), 0
                while first < end and not effect.resets:
                    heads.append((own, times[first], nth, rises[first]))
                    effect.rise(times[first]) if rises[first] else effect.fall()
                    first, nth = first + 1, nth + 1
                deadline, alerts = effect.after, []
                for at, rise in zip(times[first:end], rises[first:end]):
                    if deadline is not None and at >= deadline:
                        alerts.append(deadline)
                        deadline = None
                    if not rise:
                        deadline = None
                    elif deadline is None:
                        deadline = at + hold_ms
                effect.after = deadline
                if alerts:
                    fired.append((own, alerts))
            yield done(fired, heads, effects)
        if current:
            yield done([], [], [(current, effect)])

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(found):
            return table(zip(*found) if found else [[]] * 5, [kind, long, long, long, pa.bool_()], [key, SLICE, "before", "after", "last"])

        waiting = None
        for batch in batches:
            found = []
            for own, at, after, resets, steps in zip(*(c.to_pylist() for c in batch.columns)):
                same = waiting is not None and waiting[0] == own
                if waiting is not None:
                    found.append((*waiting, not same))
                before = waiting[3] if same else None
                waiting = (own, at, before, pending_after(before, after, resets, [(s["entry"], s["deadline"]) for s in steps or []]))
            yield done(found)
        if waiting is not None:
            yield done([(*waiting, True)])

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, deadline = None, None
        for batch in batches:
            keys, alerts = [], []
            for *own, at, rise in zip(*(c.to_pylist() for c in batch.columns)):
                if own != current:
                    current, deadline = own, None
                if rise is None:
                    deadline = at
                    continue
                if deadline is not None and at >= deadline:
                    keys.append(own[0])
                    alerts.append(deadline)
                    deadline = None
                if not rise:
                    deadline = None
                elif deadline is None:
                    deadline = at + hold_ms
            yield table([keys, alerts], [kind, long], [key, "alert_ms"])

    rows = df.count() if rows is None else rows
    moves = _moves(df, key, ts, tie, value, slice_ms, rows, ends)
    in_order = deal(moves, rows, key, SLICE).sortWithinPartitions(key, SLICE, ts, tie).select(key, SLICE, ts, "_rise")
    found = in_order.mapInArrow(read, f"`{key}` {name}, {SLICE} long, at long, nth long, _rise boolean, {_EFFECT}")
    effects = found.where("resets IS NOT NULL").select(key, SLICE, "after", "resets", "steps")
    if start is not None:
        none = F.array().cast("array<struct<entry:long,deadline:long>>")
        effects = effects.unionByName(start.select(key, F.lit(_BEFORE_ALL).alias(SLICE), F.col("deadline").alias("after"),
                                                   F.lit(True).alias("resets"), none.alias("steps")))
    slices = (effects.repartition(key).sortWithinPartitions(key, SLICE)
              .mapInArrow(carry, f"`{key}` {name}, {SLICE} long, before long, after long, last boolean"))
    entering = slices.where("before IS NOT NULL").select(
        key, SLICE, F.col("before").alias("at"), F.lit(-1).cast("long").alias("nth"), F.lit(None).cast("boolean").alias("_rise"))
    heads = found.where("_rise IS NOT NULL").select(key, SLICE, "at", "nth", "_rise")
    again = deal(heads.unionByName(entering), rows, key, SLICE).sortWithinPartitions(key, SLICE, "nth").select(key, SLICE, "at", "_rise")
    settled = found.where("at IS NOT NULL AND _rise IS NULL").select(key, F.col("at").alias("alert_ms"))
    return Trace(settled.unionByName(again.mapInArrow(replay, f"`{key}` {name}, alert_ms long")), slices, found)


def all_alerts(trace: Trace, key: str) -> DataFrame:
    """``key, alert_ms`` of every deadline that fired or is left pending at the end."""
    return trace.fired.unionByName(trace.slices.where("last AND after IS NOT NULL").select(key, F.col("after").alias("alert_ms")))


def with_message(alerts: DataFrame, key: str, message: str = DEFAULT_MESSAGE) -> DataFrame:
    return alerts.withColumn("message", F.format_string(message, F.col(key)))


def rising_alerts(df: DataFrame, key: str = "sensor_id", ts: str = "ts_ms",
                  tie: str = "ingest_seq", value: str = "temperature", hold_ms: int = 1000,
                  slice_ms: int = HOUR_MS, message: str = DEFAULT_MESSAGE) -> DataFrame:
    """One row per firing: ``key, alert_ms, message``."""
    return with_message(all_alerts(trace_alerts(df, key, ts, tie, value, hold_ms, slice_ms), key), key, message)
