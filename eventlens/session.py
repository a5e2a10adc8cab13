"""Session helpers: a recommended configuration and the shared work folder.

Jobs that write intermediate tables, stream checkpoints, landing folders or
sink output put them under the folder the session names in
``spark.checkpoint.dir``. On a cluster that setting points at shared storage
reachable by every executor; the library never falls back to a local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are tuned for. ``build_session`` applies them; callers
#: with their own session can apply them with ``spark.conf.set``.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # State lives in RocksDB (off the JVM heap) so large keyed state does not
    # pressure the executors' garbage collector.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "eventlens",
                  extra: dict | None = None) -> SparkSession:
    """Return a session configured with ``RECOMMENDED_CONF`` plus ``extra``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint folder when only that was set
    (``sc.setCheckpointDir``). Raises when neither is set, because a
    machine-local folder would break on a multi-node cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example hdfs:///tmp/eventlens or s3a://bucket/eventlens)")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the work root for one run's output."""
    return f"{work_root(spark)}/eventlens/{purpose}-{uuid.uuid4().hex[:12]}"
