"""Result tables fed by micro-batches.

``BatchTable`` stores each micro-batch's output under its own
``batch_id=<n>`` partition. Writing a batch replaces that partition, so a
batch replayed after a failure or restart overwrites its earlier attempt and
is never counted twice.

A table with ``keys`` has one current row per key. Its rows are folded: columns named in
``totals`` combine what all batches report (sums, minima, maxima), for jobs where
every row counts however late it arrives; without ``totals`` the newest row of
a key counts, which turns the changed rows that an update-mode aggregation
emits into an upsert table. Every ``SNAPSHOT_EVERY`` batches the folded rows are
stored, so a reader opens one snapshot and the few batches after it, however many
there have been.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"
SNAPSHOT_EVERY = 16
_FOLDS = {"sum": F.sum, "min": F.min, "max": F.max}


class BatchTable:
    """A parquet table partitioned by micro-batch id. The batches of a stream are numbered
    0, 1, 2, ..., and each must write to a table with ``keys``, if only no rows."""

    def __init__(self, path: str, schema: T.StructType, keys: Sequence[str] = (), totals: Mapping[str, str] | None = None):
        self.path, self.schema = path.rstrip("/"), schema
        self.keys, self.totals = list(keys), dict(totals or {})

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
           .write.mode("overwrite").parquet(f"{self.path}/{BATCH_COL}={int(batch_id)}"))
        if self.keys and (batch_id + 1) % SNAPSHOT_EVERY == 0:
            folded = self._fold(self._versions(df.sparkSession, batch_id + 1))
            folded.write.mode("overwrite").parquet(f"{self.path}-snapshots/upto={int(batch_id)}")

    def _load(self, spark: SparkSession, path: str | list[str], base: str, *extra: str) -> DataFrame:
        full = T.StructType([*self.schema.fields, *(T.StructField(name, T.LongType(), True) for name in (BATCH_COL, *extra))])
        try:
            return spark.read.schema(full).option("basePath", base).parquet(*([path] if isinstance(path, str) else path))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return spark.createDataFrame([], full)
            raise

    def read(self, spark: SparkSession) -> DataFrame:
        """All batches' rows as they were written."""
        return self._load(spark, self.path, self.path)

    def of_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What one batch wrote; nothing for a batch before the first."""
        if batch_id < 0:
            return spark.createDataFrame([], self.schema)
        return self._load(spark, f"{self.path}/{BATCH_COL}={int(batch_id)}", self.path).drop(BATCH_COL)

    def _versions(self, spark: SparkSession, before: int | None) -> DataFrame:
        """The newest snapshot and the rows of later batches, all with their batch id."""
        stored = f"{self.path}-snapshots"
        if before is None:
            snapshots = self._load(spark, stored, stored, "upto")
            upto = snapshots.agg(F.max("upto")).first()[0]
            later = self.read(spark)
            return later if upto is None else (snapshots.where(F.col("upto") == upto).drop("upto")
                                               .unionByName(later.where(F.col(BATCH_COL) > upto)))
        # A snapshot is made after this batch wrote, so the one it would make itself is not there yet.
        upto = (before - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY - 1
        batches = [f"{self.path}/{BATCH_COL}={i}" for i in range(upto + 1, before)]
        later = self._load(spark, batches, self.path) if batches else self.read(spark).limit(0)
        if upto < 0:
            return later
        return self._load(spark, f"{stored}/upto={upto}", f"{stored}/upto={upto}").unionByName(later)

    def _fold(self, versions: DataFrame) -> DataFrame:
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        if self.totals:
            own = [_FOLDS[self.totals[v]](v).alias(v) for v in values]
            return versions.groupBy(*self.keys).agg(*own, F.max(BATCH_COL).alias(BATCH_COL))
        newest = F.max_by(F.struct(*values, BATCH_COL), BATCH_COL).alias("_v")
        return versions.groupBy(*self.keys).agg(newest).select(*self.keys, "_v.*")

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """One row per key, after all batches or those before ``before``."""
        return self._fold(self._versions(spark, before)).drop(BATCH_COL)

    def merged(self, spark: SparkSession, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
        return self.read(spark).groupBy(*keys).agg(*aggs)
