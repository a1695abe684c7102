"""Session helpers: building a local session and locating shared storage.

Library code never picks a machine-local folder on its own. Persistent output goes
to the store root, which is read from the session: ``vigil.store.dir`` when set,
otherwise a ``vigil`` folder under ``spark.checkpoint.dir`` (the shared folder the
cluster names for reliable checkpoints).
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "vigil.store.dir"


def local_session(app: str = "vigil", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the engine expects (UTC, AQE, no UI).

    When no checkpoint folder is configured, a fresh one is made under the system
    temporary folder; this only suits local runs and tests.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder. If none is set, a local session gets one of its own.

    On a cluster each machine would write to its own disk, so there the setting is required.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="vigil-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def store_root(spark: SparkSession) -> str:
    """Root folder of the engine's persistent tables (history, baselines, logs)."""
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = ensure_checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), "vigil")


def store_for(spark: SparkSession, data_root: str | None, explicit: str | None = None) -> str:
    """Store folder for one data set: the engine's store root plus a key of the data set.

    Runs over different data sets therefore never read or replace each other's tables.
    """
    if explicit:
        return explicit.rstrip("/")
    if not data_root:
        return store_root(spark)
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(data_root.rstrip("/")) or "data")
    digest = hashlib.sha1(data_root.rstrip("/").encode()).hexdigest()[:8]
    return f"{store_root(spark)}/{name}-{digest}"
