"""Session helpers: building a session and locating the shared work folder.

Jobs that persist intermediate or final tables (the clean-trip store, stream
checkpoints, lineage cuts) write under one *store root*.  On a cluster that
root lives inside the shared folder named by ``spark.checkpoint.dir``; the
setting is only filled in here when the session has none (local runs and
tests), never overridden.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

from fareflow.sources import fs

STORE_CONF = "fareflow.store.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "fareflow", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings these jobs assume.

    Session time zone UTC (trip times are zone-less wall-clock values), adaptive
    execution with skew-join handling on, and the web UI off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Only a local-mode session without one gets a fresh local folder; any other
    session must name a shared folder in ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    current = sc.getCheckpointDir()
    if current:
        return configured or current
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster; "
                         "a machine-local folder would be lost with its executor")
    local = tempfile.mkdtemp(prefix="fareflow-checkpoint-")
    sc.setCheckpointDir(local)
    return local


def store_root(spark: SparkSession) -> str:
    """Root folder for stored job outputs (``fareflow.store.dir`` or under the checkpoint folder)."""
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/fareflow-store"


def dataset_store(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Store folder for outputs derived from one input folder.

    Outputs are keyed by the input folder and by the present files of ``tables``,
    so a stored table is reused only for the very input it was built from.  Without
    ``tables`` the folder stays the same when data arrives, as streams need it.
    """
    key = os.path.normpath(data_dir)
    name = os.path.basename(key) or "data"
    for table in tables:
        key += "\n" + fs.folder_version(spark, f"{data_dir.rstrip('/')}/{table}.parquet")
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return f"{store_root(spark)}/{name}-{digest}"
