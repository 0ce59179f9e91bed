"""Session settings and the shared work folder.

Jobs that stage tables, write sinks or keep streaming checkpoints put them under
the folder named by ``spark.checkpoint.dir``. On a cluster that setting must name
a shared, durable folder (HDFS, object store); it is read from the session and
never overridden. Only when it is unset -- a local run or a test -- is a fresh
local folder chosen and recorded in the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings that suit every job here: adaptive execution re-plans joins from
# runtime sizes (broadcast conversion, partition coalescing, skew splitting).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming de-duplication state never expires; RocksDB keeps it on local
    # disk (snapshotted to the checkpoint) instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "trellis",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing a local one only if none is set.

    Looks at the session setting, then the context's configuration, then a
    folder already given to ``SparkContext.setCheckpointDir``.
    """
    sc = spark.sparkContext
    current = (spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
               or _LOCAL_FALLBACK.get(sc.applicationId))
    if not current and sc.getCheckpointDir():
        current = sc.getCheckpointDir()
    if not current:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
        current = tempfile.mkdtemp(prefix="trellis-ckpt-")
        _LOCAL_FALLBACK[sc.applicationId] = current
        try:
            spark.conf.set(CHECKPOINT_CONF, current)
        except Exception:
            pass
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return current


# Folders chosen for sessions that had no checkpoint setting, by application.
_LOCAL_FALLBACK: dict[str, str] = {}


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared work folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/trellis-runs/{job}-{uuid.uuid4().hex[:12]}"


def table_folder(spark: SparkSession, name: str) -> str:
    """The folder of a table that every run of a job brings up to date (see ``sources.versions``)."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/trellis-tables/{name}"


def join_path(folder: str, *parts: str) -> str:
    """Join path parts with '/', which also suits URIs such as hdfs:// or s3a://."""
    return "/".join([folder.rstrip("/"), *parts]) if "://" in folder else os.path.join(folder, *parts)
