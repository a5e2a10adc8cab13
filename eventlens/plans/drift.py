"""The drifting level per sensor: a start value plus all steps so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators.ordered import order_buckets
from eventlens.operators.sequential import running_total
from eventlens.sources.tables import read_table

START_LEVEL = 65.0


def running_levels(spark: SparkSession, root: str, start: float = START_LEVEL) -> DataFrame:
    """One row per step: the sensor's level after it, in ``step_seq`` order."""
    steps = read_table(spark, root, "drift_steps")
    lv = running_total(steps, ["sensor_id"], ["step_seq"], "step", start,
                       order_buckets(steps, "step_seq"))
    return lv.select("sensor_id", "step_seq", "level")
