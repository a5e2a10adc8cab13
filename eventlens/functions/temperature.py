"""Temperature conversions.

The sensor job's conversion divides by 5/9 where the textbook
Fahrenheit-to-Celsius rule multiplies: 212 becomes 324, 32 becomes 0. It is
kept as the job's behaviour; ``to_celsius`` is the true conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def job_conversion(temperature: Column | str) -> Column:
    """``(t - 32) / (5/9)`` in double arithmetic, as the sensor job writes it."""
    t = F.col(temperature) if isinstance(temperature, str) else temperature
    return (t - F.lit(32.0)) / F.lit(5.0 / 9.0)


def to_celsius(temperature: Column | str) -> Column:
    """True Fahrenheit to Celsius: ``(t - 32) * 5 / 9``."""
    t = F.col(temperature) if isinstance(temperature, str) else temperature
    return (t - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


CONVERSIONS = {"job": job_conversion, "celsius": to_celsius}
