"""Means that don't depend on the order in which rows are added.

A sum of doubles changes in its last bits when rows are partitioned anew. Values are
therefore added as whole numbers of ``10^-PLACES``, which is exact. A group with a value
that is not finite, or with a sum beyond 64 bits, gets the plain mean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACES = 9


def mean_parts(value: Column) -> tuple[Column, Column, Column, Column]:
    """Aggregates that add up over parts of a group: the plain sum, the exact sum, how many
    values that one holds, and how many there are."""
    units = F.when(F.abs(value) < 2 ** 62 / 10 ** PLACES, F.round(value * 10 ** PLACES).cast("long"))
    return F.sum(value), F.try_sum(units), F.count(units), F.count(value)


def mean_of_parts(total: Column, units: Column, exact: Column, n: Column) -> Column:
    """The mean from the parts' sums; null without values."""
    fixed = units.cast("double") / (n * F.lit(float(10 ** PLACES)))
    return F.when(n > 0, F.when((exact == n) & units.isNotNull(), fixed).otherwise(total / n))


def exact_mean(value: Column) -> Column:
    return mean_of_parts(*mean_parts(value))
