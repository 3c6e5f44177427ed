"""Session helpers: checkpoint folder and partition counts.

The library never changes session settings.  It reads the shared checkpoint
folder the cluster names in ``spark.checkpoint.dir`` and fails loudly when it
is missing, because reliable checkpoints on a machine-local folder would not
survive the loss of that machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count (the unit of parallel work)."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written, on any file system Spark reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
