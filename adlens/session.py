"""Session helpers: where jobs put the tables they write.

Jobs that cut lineage or write intermediate tables use the shared folder the
cluster names in ``spark.checkpoint.dir``.  It is read from the session; only
a local session without that setting gets a private folder, so tests run
without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, making sure Spark uses it.

    Raises when the setting is absent on a non-local master, because a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_KEY} to a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="adlens-ckpt-")
        spark.conf.set(_CHECKPOINT_KEY, configured)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared folder for one run."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/adlens/{name}-{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")
