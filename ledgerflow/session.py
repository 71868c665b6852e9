"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job pins before it plans anything.  UTC makes calendar
# dates and month starts independent of the cluster's zone; AQE re-plans
# joins from measured sizes and splits skewed shuffle partitions (one
# wallet account can hold a large share of all transactions).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a join partition once it is 5x the median and over 256 MB, even
    # when splitting needs an extra shuffle: one account or customer may
    # carry a large share of all transactions.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256MB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Landed lines are text that takes about twenty times its Parquet size in
    # memory, so a task reads less of a file than Spark's 128 MB.
    "spark.sql.files.maxPartitionBytes": "32MB",
    # Versions of one record arrive in different loads and files, so a
    # map-side top-1 per key (WindowGroupLimit before the shuffle) almost
    # never drops a row but always costs a full sort of the map output.
    "spark.sql.optimizer.windowGroupLimitThreshold": "-1",
    # Jobs write many tables in turn; without this, the shuffle files of all of
    # them stay on the executors' disks until the driver happens to collect garbage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Payloads repeat what the columns say; zstd stores them far smaller than snappy.
    "spark.sql.parquet.compression.codec": "zstd",
    # A higher level makes a table of transactions smaller still, for little more time.
    "parquet.compression.codec.zstd.level": "6",
    # Streams keep a row per transaction for good: on disk, not in the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Shuffles start with this many partitions at least, and AQE merges those that
# turn out small; it can't cut large ones below a window or an aggregation.  Up
# to 200, Spark writes shuffle files without holding a task's rows in memory.
LEAST_PARTITIONS = 200


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings of ``JOB_CONF`` to an existing session."""
    partitions = max(LEAST_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    for key, value in {**JOB_CONF, "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions)}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(app: str = "ledgerflow", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session for development and tests (UI off, UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="ledgerflow-catalog-"))
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write their stored tables and streaming checkpoints below it, so
    lineage is cut on storage every executor can reach.  On a local master
    with no folder configured, one is created once per session; on a
    cluster the setting is required.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="ledgerflow-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared folder for one job run."""
    base = shared_dir(spark)
    path = f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Spark then knows its size when it plans a join, and AQE can split a hot
    key of the other side, which it does not next to a window's own shuffle.
    The copy is deleted when the session's process ends.
    """
    folder = fresh_dir(df.sparkSession, name)
    path = f"{folder}/{name}"
    df.write.parquet(path)
    made = df.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
    made.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).deleteOnExit(made)
    return df.sparkSession.read.schema(df.schema).parquet(path)
