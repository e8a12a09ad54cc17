"""Session settings and the shared work folder.

Jobs that write intermediate tables put them under the folder the cluster
names in ``spark.checkpoint.dir``, which must be shared storage on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates from timestamps, adaptive execution
# (partition coalescing and skew splitting), and rebalanced writes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # What a task sorts or aggregates at once, compressed; in memory rows take many
    # times that.  Rebalanced writes aim at files of about this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # A task that writes into at most so many partition folders keeps a file open
    # for each instead of sorting its rows by folder first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.parquet.filterPushdown": "true",
    # A union of two children hash-partitioned alike may otherwise zip their
    # partitions, which fails when adaptive execution coalesced the two
    # sides to different partition counts.
    "spark.sql.unionOutputPartitioning": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs expect to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is the folder the cluster names in ``spark.checkpoint.dir``.  When
    the setting is absent, a ``_checkpoints`` folder inside the session's
    warehouse directory (the shared home of managed tables) is used and
    registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            root = warehouse.rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    checkpoint_root(spark)


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/caretrail-{label}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    """A path and its file system (local, HDFS or an object store), through
    Spark's Hadoop configuration."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    hadoop_path, fs = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path exists and is a folder."""
    hadoop_path, fs = _file_system(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())
