"""Session helpers: a tuned local session for tests and benchmarks, and the
shared folder jobs write to.

Jobs never pick a machine-local folder on a cluster.  They write below the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only when that
setting is absent and the session runs in local mode (tests, a laptop) do they
create a private temporary folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings that suit the workload at any size: adaptive execution re-plans
#: joins from real shuffle sizes, coalesces small partitions and splits skewed
#: ones (one account may carry a large share of all rows); checkpoints that
#: are no longer referenced are removed by Spark's cleaner; streaming state
#: (one entry per distinct raw row or id) lives in RocksDB on local disk with
#: incremental checkpoints instead of executor memory.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "ledgerlens", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir``; when it is unset in a local session a
    private temporary folder is created and registered.  A cluster session
    without the setting is an error, because a local folder would not be
    visible to every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="ledgerlens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    base = shared_dir(spark)
    path = f"{base}/ledgerlens-runs/{job}-{uuid.uuid4().hex[:12]}"
    return path
