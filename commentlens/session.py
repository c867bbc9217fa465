"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# broadcast conversion, partition coalescing, skew-join splitting) and no UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "commentlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def shared_dir(spark: SparkSession, name: str = "run") -> str:
    """A fresh folder for this run's outputs, under the cluster's checkpoint folder.

    The root is ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the session runs in local mode, a folder under the
    system temp directory is taken and registered as the checkpoint folder, since
    on one machine that folder is shared by every task.  On a cluster the setting
    must be given; a machine-local folder would not be visible to other executors.
    """
    root = _checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="commentlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    Used where several branches of a plan read the same costly input.  The
    written table cuts the lineage and survives the loss of the executors that
    computed it.  Unlike a reliable ``checkpoint()``, which runs the plan once
    for the action and again to write the checkpoint files unless it is also
    cached, the write computes the input exactly once.
    """
    path = os.path.join(shared_dir(df.sparkSession, name), "data")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
