"""Where jobs keep stores and intermediate tables when the caller names no folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder from `spark.checkpoint.dir`.

    When it is unset and Spark runs in local mode, a fresh local folder is
    taken and recorded as the checkpoint folder; on a cluster the setting is
    required, since a machine-local folder is not visible to the executors.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a folder shared by the cluster (HDFS, object store)"
            )
        path = tempfile.mkdtemp(prefix="salescast-")
        spark.conf.set(CHECKPOINT_KEY, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_store_root(spark: SparkSession, name: str) -> str:
    """A new, unique store folder under the shared folder."""
    return f"{shared_dir(spark)}/salescast/{name}-{uuid.uuid4().hex[:12]}"
