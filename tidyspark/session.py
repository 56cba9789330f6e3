"""Session settings and the shared work folder.

Jobs that persist stages, publish table versions or keep streaming
checkpoints write under the folder the cluster names in
``spark.checkpoint.dir``; on a cluster that folder is shared storage, never a
machine-local temporary directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Streaming state on disk instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs are written for (UTC, ANSI, adaptive
    execution with skew-join splitting)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage for stages and checkpoints")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A path under the shared folder: ``<root>/tidyspark/<parts>[/<run id>]``."""
    suffix = [uuid.uuid4().hex[:12]] if unique else []
    return "/".join([checkpoint_root(spark), "tidyspark", *parts, *suffix])
