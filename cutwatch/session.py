"""Session helpers: a local session for development, and the shared work folder.

Jobs that write tables (ingest, exports, the run ledger, stream sinks and
their checkpoints) put them under the shared folder the cluster names in
``spark.checkpoint.dir`` unless the caller passes an explicit location. On a
cluster that setting must point at shared storage; only a local session gets
a folder of its own when it is unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cutwatch") -> SparkSession:
    """A local session configured as the library expects (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir`` or the context's checkpoint dir.

    When neither is set and the session is local, a new local folder is made
    and registered as the checkpoint dir; on a cluster that is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        path = tempfile.mkdtemp(prefix="cutwatch-")
        spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A new folder for one run of ``job``: ``<base or shared>/cutwatch/<job>/<run id>``."""
    root = base or shared_dir(spark)
    return os.path.join(root, "cutwatch", job, uuid.uuid4().hex)
