"""Where jobs write their tables.

Jobs write dictionaries, scored rows, reports and fitted models under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), so that the
results survive executor loss and can be read by other jobs. Every run
takes a fresh sub-folder and never deletes anything it did not create.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    The folder comes from ``SparkContext.getCheckpointDir()`` or the
    ``spark.checkpoint.dir`` setting. When neither is set and Spark runs in
    local mode (tests, a laptop), a fresh local folder is created and
    registered as the checkpoint folder. On a cluster an unset folder is an
    error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example on HDFS or object storage)"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabulary-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark).rstrip('/')}/runs/{name}-{stamp}-{uuid.uuid4().hex[:8]}"
