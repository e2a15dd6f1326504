"""Session settings and the shared folder that jobs write their tables into.

Every job in this package is a plain DataFrame program. The settings here
are the runtime SQL options the jobs rely on: UTC as the session zone (all
event and commit times are UTC), adaptive execution so that shuffle sizes,
broadcast choices and skewed partitions are decided from runtime statistics,
and a shuffle partition count that callers can still override.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime SQL options; static and core options belong to the cluster launcher.
RUNTIME_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Datetime text that the pattern parser cannot read becomes null instead
    # of raising an error that asks which parser to use.
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime options every job here expects, and return the session."""
    for key, value in RUNTIME_OPTIONS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, marks and checkpoints below it. A session
    without that setting cannot run a writing job: a folder on one machine
    would not survive the loss of an executor on a cluster.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/orderlake/{purpose}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def unique_name(prefix: str) -> str:
    """A catalog-safe unique name, for databases and views a run creates."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
