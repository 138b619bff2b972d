"""Spark session settings and the shared work folder that jobs write to.

Jobs never pick a machine-local folder on their own: every intermediate or
published table goes under the folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is missing (a laptop or a
test run) is a fresh folder made and registered as the checkpoint folder.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every job relies on: ANSI casts stay on (bad text goes through
# try_* functions explicitly), AQE re-plans joins and coalesces small shuffle
# partitions, skewed joins are split at run time, and streaming state lives in
# RocksDB (off the JVM heap, spilling to local disk, checkpointed incrementally)
# so that large window state does not exhaust executor memory.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ridelake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


_fallback_dir: str | None = None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediates.

    Read from ``spark.checkpoint.dir`` (or the checkpoint folder set on the
    SparkContext).  Only when neither exists and Spark runs on this machine alone, is a
    fresh folder made and registered as the checkpoint folder.  On a cluster, executors
    wouldn't see it, so there the setting is required.
    """
    global _fallback_dir
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if base:
        return base.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:
        # Spark Connect sessions have no SparkContext.
        context = None
    if context is not None and context.getCheckpointDir():
        return context.getCheckpointDir().rstrip("/")
    master = spark.conf.get("spark.master", "local")
    if not master.split("[")[0] == "local":
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors of {master} share")
    if _fallback_dir is None:
        _fallback_dir = tempfile.mkdtemp(prefix="ridelake-")
        log.info("no checkpoint folder configured; using %s", _fallback_dir)
    if context is not None:
        context.setCheckpointDir(os.path.join(_fallback_dir, "checkpoints"))
        return context.getCheckpointDir().rstrip("/")
    return _fallback_dir


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder under the shared one and read it back.

    What follows then starts from files that every executor sees: nothing is computed
    twice, and a lost executor costs only its own running tasks.
    """
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
