"""Session settings and the shared work folder used for lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the operators rely on: UTC instants and adaptive execution, which
# coalesces small shuffles, splits skewed join partitions and turns joins
# with a small runtime side into broadcasts.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library expects to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads `spark.checkpoint.dir` or the directory set on the SparkContext.
    Only a local-mode session (one machine, as in tests) without either gets
    a fresh temporary folder; on a cluster a missing setting is an error,
    because lineage cuts must land on storage every executor can reach.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found and sc.master.startswith("local"):
            found = tempfile.mkdtemp(prefix="marketdq-checkpoints-")
        if not found:
            raise RuntimeError(
                "No checkpoint folder: set spark.checkpoint.dir to shared storage")
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/marketdq/{purpose}-{uuid.uuid4().hex[:12]}"
