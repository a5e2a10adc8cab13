"""Key selectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_even(value: Column | str) -> Column:
    """True when ``value mod 2`` is zero; negative values follow the same rule
    and 64-bit values keep their parity."""
    v = F.col(value) if isinstance(value, str) else value
    return F.pmod(v, F.lit(2)) == F.lit(0)


def unified_name(name: Column | str) -> Column:
    """A sensor's name without outer spaces and with A to Z in lower case; every other
    character stays."""
    return F.translate(F.trim(name), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
