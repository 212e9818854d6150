"""Session settings and per-run working folders.

Jobs that stream or cut lineage write into the shared folder named by the
cluster's ``spark.checkpoint.dir``.  The library reads that setting from the
session and never picks a machine-local folder itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings the jobs are tuned for.  AQE re-plans joins and coalesces or splits
# shuffle partitions at run time; RocksDB keeps large streaming state off-heap.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    STATE_STORE: ROCKSDB,
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "sensorflow",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``, or from the folder given to
    ``SparkContext.setCheckpointDir``.  Raises when neither is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job_name: str) -> str:
    """A new, unique folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/sensorflow/{job_name}/{uuid.uuid4().hex}"
