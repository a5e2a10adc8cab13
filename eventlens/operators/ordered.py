"""Running aggregates along an order, without sending a hot key to one task.

A plain ``Window.partitionBy(key).orderBy(t)`` puts every row of a key into
one task; a key holding a third of all rows would then be processed by a
single core. ``ordered_scan`` splits each key's order into buckets (a column
that does not decrease along the order, such as a time bucket or a slice of a
sequence number) and works in three steps:

1. a window over ``(key, bucket)`` computes the aggregate within the bucket;
2. a per-``(key, bucket)`` summary (one row per bucket), aggregated from the
   input, is turned into the carry of all earlier buckets of the key, with a
   window over the summary, which is far smaller than the data;
3. the carry is joined back on ``(key, bucket)`` and combined.

The summary combines rows before it shuffles, and the join keeps step 1's
partitioning, so the data is shuffled once. The global case (no key) runs the
same way; only the small summary window is unpartitioned. The number of tasks
follows the number of rows, so the memory of a task does not grow with the table.

Supported kinds: ``sum`` and ``count`` (running totals), ``max`` and ``min``
(running extremes) and ``last`` (the previous row's value, exclusive frames
only). Order columns may be descending (``F.col(c).desc()``) for every kind
but ``last``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_scan_bucket"


@dataclass(frozen=True)
class Scan:
    """One running aggregate: output ``name``, ``kind`` and input ``expr``."""

    name: str
    kind: str
    expr: Column


#: Quantile segments of an order column; each is cut into equal slices.
SEGMENTS = 64

#: Rows that a task sorts at a time, some 100 MB.
ROWS_PER_TASK = 250_000

#: Rows in a bucket of a scan without keys. A task gets several buckets, which evens out their number.
ROWS_PER_GLOBAL_BUCKET = 50_000


def _exceeds_cores(df: DataFrame, rows: int) -> bool:
    return rows > ROWS_PER_TASK * df.sparkSession.sparkContext.defaultParallelism


def deal(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """Partition ``df``, which has about ``rows`` rows, by ``columns``. Beyond what the
    cluster's cores hold at ``ROWS_PER_TASK`` each, more rows make more partitions; by itself
    Spark would make the partitions larger."""
    return df.repartition(-(-rows // ROWS_PER_TASK), *columns) if _exceeds_cores(df, rows) else df.repartition(*columns)


def order_buckets(df: DataFrame, order_col: str, rows_per_bucket: int = 1_000_000) -> Column:
    """A bucket number for an integer order column that never falls along it and
    spreads the rows evenly."""
    return order_cuts(df, order_col, rows_per_bucket)(F.col(order_col))


def order_cuts(df: DataFrame, order_col: str, rows_per_bucket: int = 1_000_000) -> Callable[[Column], Column]:
    """A function from a value of an integer order column to the number of its bucket, which
    never falls along the order. The buckets hold about equally many rows of ``df``.

    Approximate quantiles cut the column into segments of equally many rows, so one
    outlying value cannot gather all rows in a bucket. Larger tables get more
    buckets: each segment is cut into slices of about ``rows_per_bucket`` rows. Runs
    one aggregate over that column.
    """
    shares = [i / SEGMENTS for i in range(1, SEGMENTS)]
    n, low, inner, high = df.agg(F.count(order_col), F.min(order_col), F.percentile_approx(order_col, shares, 10_000),
                                 F.max(order_col)).first()
    if not n:
        return lambda column: F.lit(0).cast("long")
    ends = sorted({*inner, high})
    lows = [low, *(e + 1 for e in ends[:-1])]
    slices = max(1, -(-n // (SEGMENTS * rows_per_bucket)))
    widths = [max(1, -(-(e - l + 1) // slices)) for l, e in zip(lows, ends)]

    def bucket(column: Column) -> Column:
        def segment(first: int, last: int) -> Column:
            if first == last:
                return F.lit(first)
            middle = (first + last) // 2
            return F.when(column <= F.lit(ends[middle]), segment(first, middle)).otherwise(segment(middle + 1, last))

        own = F.when(column.isNotNull(), segment(0, len(ends) - 1))
        if slices == 1:
            return own.cast("long")
        of = lambda values: F.get(F.array(*[F.lit(v).cast("long") for v in values]), own)
        # Rows beyond the range seen (a table still growing) join the outer slices.
        within = F.floor((column - of(lows)) / of(widths))
        return (own * slices + F.least(F.lit(slices - 1), F.greatest(F.lit(0), within))).cast("long")

    return bucket


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 bucket: Column | str, scans: Sequence[Scan], exclusive: bool = False,
                 frame: str = "rows", rows: int | None = None, totals: DataFrame | None = None) -> DataFrame:
    """Add one column per ``Scan``: the aggregate over the key's rows up to
    and including the current one (``exclusive=False``) or strictly before it.

    Key and bucket values must not be null (filter or fill them first).
    ``bucket`` (an expression, or the name of an existing column) must not
    decrease along ``order`` within a key. An existing bucket column is kept
    in the output, so a second scan over the same column reuses this scan's
    partitioning and sort. With ``frame="range"`` (one integer order column)
    rows that tie on the order value are excluded together from an exclusive
    frame. ``rows`` is about how many rows ``df`` has; they are counted if it is not given.
    ``totals`` saves a pass over ``df`` if its aggregates per key and bucket are known: one
    row each, with a column per ``Scan``. Buckets that only ``totals`` has count as well, so
    rows handled before can be carried in without being read again.
    """
    keys, order = list(keys), list(order)
    for s in scans:
        if s.kind not in ("sum", "count", "max", "min", "last"):
            raise ValueError(f"unknown scan kind {s.kind!r}")
        if s.kind == "last" and not exclusive:
            raise ValueError("'last' needs an exclusive frame")
    if isinstance(bucket, str):
        b_name, d = bucket, df
    else:
        b_name, d = _BUCKET, df.withColumn(_BUCKET, bucket)
    part = [*keys, b_name]
    upper = -1 if exclusive else 0
    w = Window.partitionBy(*part).orderBy(*order)
    if frame == "range":
        if len(order) != 1:
            raise ValueError("a range frame needs exactly one order column")
        fw = w.rangeBetween(Window.unboundedPreceding, upper)
    else:
        fw = w.rowsBetween(Window.unboundedPreceding, upper)

    fns = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min, "last": F.last}
    local_cols = {f"_l_{s.name}": fns[s.kind](s.expr).over(fw) for s in scans}
    local_cols["_l_rows"] = F.count(F.lit(1)).over(fw)
    rows = df.count() if rows is None else rows
    dealt = deal(d, rows, *part)
    local = dealt.withColumns(local_cols)

    if totals is None:
        aggs = [F.max_by(s.expr, F.struct(*order)) if s.kind == "last" else fns[s.kind](s.expr) for s in scans]
        # Finding a last row takes a sort, for which the tasks that read a large table hold too many rows.
        sorts = any(s.kind == "last" for s in scans) and _exceeds_cores(df, rows)
        summary = (dealt if sorts else d).groupBy(*part).agg(*[agg.alias(f"_t_{s.name}") for s, agg in zip(scans, aggs)])
    else:
        summary = totals.select(*part, *[F.col(s.name).alias(f"_t_{s.name}") for s in scans])
    wc = Window.partitionBy(*keys).orderBy(b_name)
    wcf = wc.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for s in scans:
        src = F.col(f"_t_{s.name}")
        if s.kind in ("sum", "count"):
            carry_cols.append(F.sum(src).over(wcf).alias(f"_c_{s.name}"))
        elif s.kind == "max":
            carry_cols.append(F.max(src).over(wcf).alias(f"_c_{s.name}"))
        elif s.kind == "min":
            carry_cols.append(F.min(src).over(wcf).alias(f"_c_{s.name}"))
        else:
            carry_cols.append(F.lag(src).over(wc).alias(f"_c_{s.name}"))
    carry = summary.select(*[F.col(c).alias(f"_ck_{c}") for c in part], *carry_cols)

    # Plain equality on the scan's own partition columns: the join then needs
    # no new exchange of the data side.
    cond = None
    for c in part:
        eq = local[c] == carry[f"_ck_{c}"]
        cond = eq if cond is None else cond & eq
    joined = local.join(carry, cond, "left")
    result = joined.select(*[local[c] for c in local.columns],
                           *[carry[f"_c_{s.name}"] for s in scans])

    finals = {}
    for s in scans:
        lc, cc = F.col(f"_l_{s.name}"), F.col(f"_c_{s.name}")
        if s.kind == "sum":
            finals[s.name] = F.when(lc.isNull() & cc.isNull(), F.lit(None)).otherwise(
                F.coalesce(cc, F.lit(0)) + F.coalesce(lc, F.lit(0)))
        elif s.kind == "count":
            finals[s.name] = F.coalesce(cc, F.lit(0)) + F.coalesce(lc, F.lit(0))
        elif s.kind == "max":
            finals[s.name] = F.greatest(cc, lc)
        elif s.kind == "min":
            finals[s.name] = F.least(cc, lc)
        else:
            finals[s.name] = F.when(F.col("_l_rows") > 0, lc).otherwise(cc)
    drop = ["_l_rows", *[f"_{p}_{s.name}" for s in scans for p in "lc"]]
    if b_name == _BUCKET:
        drop.append(_BUCKET)
    return result.withColumns(finals).drop(*drop)


def keyed_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     bucket: Column, name: str = "row_number", rows: int | None = None) -> DataFrame:
    """1-based position of each row within its key along ``order``; rows that
    tie on ``order`` get distinct, consecutive numbers."""
    return ordered_scan(df, keys, order, bucket, [Scan(name, "count", F.lit(1))], rows=rows)
