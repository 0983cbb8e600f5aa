"""Spark session helpers and the shared scratch area.

Jobs that cut lineage (checkpoints) or publish tables need a folder every
executor can reach. On a cluster that folder is the one named by
``spark.checkpoint.dir``; it is read from the session, never invented. Only a
local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every encore session uses: UTC wall-clock output, adaptive
# execution (runtime coalescing and skew splitting), Arrow transfer, no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(app_name: str = "encore", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with encore's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``). A local-mode session without one gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, object store) that every executor can reach")
        root = tempfile.mkdtemp(prefix="encore-checkpoint-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str, unique: bool = True) -> str:
    """A folder under the shared checkpoint root for ``purpose``.

    With ``unique`` a fresh sub-folder name is returned for every call, so
    concurrent or repeated runs never share intermediate files.
    """
    base = f"{checkpoint_root(spark)}/encore/{purpose}"
    return f"{base}/{uuid.uuid4().hex[:16]}" if unique else base
