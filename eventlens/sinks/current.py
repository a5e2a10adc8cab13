"""Tables that hold exactly the current records, whatever later batches revise.

A table is cut into numbered parts, such as hours of event time. A batch that changes
records writes the parts they lie in anew, in a folder of its own, and then a manifest
that names the valid folder of every part. The other parts stay as they are, so a
batch costs what the parts it touches hold.

Whoever reads the folders of the newest manifest, with this class or any other tool,
sees the current records and nothing else. Folders of earlier batches stay for
readers that still follow an older manifest. A batch that runs again starts from the
manifest before it and replaces its own folder, so it changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FOLDER = "__part"
#: One line of JSON: the folder of every part that has records.
_MANIFEST = "folders map<string,string>"


class CurrentTable:
    """Records of one ``schema`` under ``path``; ``part``, one of its columns, is the number of
    the part that a record lies in. ``form`` is a format of Spark's, such as parquet or
    json. Rows must not repeat."""

    def __init__(self, path: str, schema: T.StructType, part: str, form: str = "parquet"):
        self.path, self.schema, self.part, self.form = path.rstrip("/"), schema, part, form

    def folders(self, spark: SparkSession, before: int | None = None) -> dict[int, str]:
        """The valid folder of every part, after the newest batch or the one before ``before``.
        Batches are numbered 0, 1, 2, ..., and each writes a manifest."""
        if before == 0:
            return {}
        root = f"{self.path}/manifest"
        if before is None:
            names = spark.read.format("binaryFile").load(f"{root}/*/part-*").select(F.element_at(F.split("path", "/"), -2).alias("name"))
            newest = names.agg(F.max("name")).first()[0]
        else:
            newest = f"batch-{before - 1:012d}"
        valid = spark.read.schema(_MANIFEST).json(f"{root}/{newest}").first().folders
        return {int(part): folder for part, folder in valid.items()}

    def read(self, spark: SparkSession, before: int | None = None, since: int | None = None, only: set[int] | None = None) -> DataFrame:
        """The current records, or those before a batch; of all parts, of those from ``since``
        on, or ``only`` of some."""
        valid = self.folders(spark, before)
        paths = [f"{self.path}/{folder}" for part, folder in sorted(valid.items())
                 if (since is None or part >= since) and (only is None or part in only)]
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).format(self.form).load(paths)

    def _without(self, rows: DataFrame, others: DataFrame) -> DataFrame:
        """The ``rows`` that ``others`` don't hold."""
        others = others.select(*[F.col(f.name).alias(f"_{f.name}") for f in self.schema])
        same = [F.col(f.name).eqNullSafe(F.col(f"_{f.name}")) for f in self.schema]
        return rows.select(self.schema.names).join(others, same, "left_anti")

    def revise(self, batch_id: int, old: DataFrame, new: DataFrame, deliver: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Put the records ``new`` in the place of ``old``, which the table holds. Records in both
        stay untouched; those that come in pass through ``deliver`` first."""
        spark, home = new.sparkSession, f"data/batch-{batch_id:012d}"
        # Stored, because finding out what changes reads them more than once.
        (new.select(*[F.col(f.name).cast(f.dataType) for f in self.schema]).write.mode("overwrite").parquet(f"{self.path}/revised/{home}"))
        new = spark.read.schema(self.schema).parquet(f"{self.path}/revised/{home}")
        valid = self.folders(spark, batch_id)
        gone, come = (self._without(old, new).persist(), self._without(new, old).persist()) if valid else (old.limit(0), new)
        parts = lambda rows: {r[0] for r in rows.select(self.part).distinct().collect()}
        arriving = parts(come)
        touched = arriving | (parts(gone) if valid else set())
        if touched:
            rows = deliver(come) if deliver else come
            if touched & set(valid):
                kept = self._without(self.read(spark, batch_id, only=touched), gone)
                rows = rows.unionByName(kept)
                emptied = touched - arriving
                arriving |= parts(kept.where(F.col(self.part).isin(list(emptied)))) if emptied else set()
            (rows.withColumn(_FOLDER, F.col(self.part)).hint("rebalance", _FOLDER).write.mode("overwrite").partitionBy(_FOLDER)
             .format(self.form).save(f"{self.path}/{home}"))
            valid = {p: f for p, f in valid.items() if p not in touched} | {p: f"{home}/{_FOLDER}={p}" for p in arriving}
        gone.unpersist()
        come.unpersist()
        (spark.createDataFrame([({str(p): f for p, f in sorted(valid.items())},)], _MANIFEST).coalesce(1)
         .write.mode("overwrite").json(f"{self.path}/manifest/batch-{batch_id:012d}"))
