"""Session settings and shared work folders.

Jobs that write intermediate tables, checkpoints, models or stream state put
them under the cluster's shared checkpoint folder (`spark.checkpoint.dir`),
never on a machine-local path, so a lost executor or a restarted driver finds
them again.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings that suit these jobs at any scale: adaptive execution re-plans joins
# and coalesces or splits shuffle partitions from runtime sizes, and skewed
# join partitions are split. Stream state (one key per request message) lives in
# RocksDB on executor disk rather than the JVM heap, and each micro-batch
# uploads only its changelog to the checkpoint folder.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "parcelflow",
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; the web UI stays off."""
    b = (SparkSession.builder.master(master).appName(app_name)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false"))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate results.

    It is the one that the session's checkpoint setting names, or else
    `/tmp/checkpoints` on Hadoop's default filesystem. A cluster whose default
    filesystem is each machine's own disk has to name one.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        root = spark.conf.get(CHECKPOINT_CONF, None)
        if not root:
            default_fs = context._jvm.org.apache.hadoop.fs.FileSystem.get(context._jsc.hadoopConfiguration())
            if default_fs.getUri().getScheme() == "file" and not context.master.startswith("local"):
                raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
            root = default_fs.getUri().toString().rstrip("/") + "/tmp/checkpoints"
        context.setCheckpointDir(root)
    return context.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = os.path.join(root.rstrip("/"), "parcelflow", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def lasting_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder that one job keeps between its runs over `tables_dir` in this application."""
    source = hashlib.sha256(tables_dir.encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark).rstrip("/"), "parcelflow", f"{name}-{source}")
