"""Session helpers: a tuned local session and a shared scratch folder.

Jobs that must write intermediate tables (sinks, model stores, stream state)
write them under the folder the cluster names in ``spark.checkpoint.dir``.
Only when that setting is absent on a local master do we create one ourselves.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def get_spark(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "hookline") -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE, UTC, Arrow)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set for local runs if absent."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a shared folder before running on a cluster")
        root = tempfile.mkdtemp(prefix="hookline-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared checkpoint folder for one run's table."""
    root = checkpoint_root(spark)
    base = root if "://" in root else os.path.abspath(root.replace("file:", "", 1) if root.startswith("file:") else root)
    return f"{base}/hookline/{name}-{uuid.uuid4().hex[:12]}"
