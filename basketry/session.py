"""Session settings and shared locations.

`build_session` is a convenience for command-line runs and tests; library
functions never create or reconfigure a session themselves.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  Adaptive execution re-plans joins from
# measured shuffle sizes (a side becomes a broadcast only once it is known to
# be small) and splits skewed join partitions, such as the house account that
# holds a large share of every fact table.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (one row per customer or transaction id) lives in RocksDB
    # on local disk with incremental checkpoints, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "basketry",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and checkpoints.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without
    one gets a private temporary folder (created and registered here); on a
    cluster the setting is required, since executors cannot share a folder
    on the driver's disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        master = spark.conf.get("spark.master", "") or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="basketry-")
        spark.conf.set("spark.checkpoint.dir", path)
        try:
            spark.sparkContext.setCheckpointDir(path)
        except Exception:
            pass
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/basketry-runs/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, if it is a local one."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return the copy.

    Used before overwriting a table that ``df`` was read from; a lost
    executor then re-reads the checkpoint instead of the overwritten table.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
