"""Session-level helpers: the shared work folder, path checks and versions."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and write their layers below it, so it must be a folder
    every executor sees (HDFS, object store, shared mount).  The SparkContext
    checkpoint directory is pointed at it when it is not set yet.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        raise ValueError(f"{CHECKPOINT_CONF} is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/chargeyard/{name}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hadoop_path = _hadoop_path(spark, path)
    return bool(fs.exists(hadoop_path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to the end; a missing or interrupted one was not."""
    return path_exists(spark, f"{path}/_SUCCESS")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a completed Parquet table is stored at ``path``.

    Only a missing table counts as absent. A folder without the commit marker is an interrupted write of a table that is
    not versioned, and is reported as an error, not as a first load.
    """
    if is_complete(spark, path):
        return True
    if path_exists(spark, path):
        raise RuntimeError(f"table at {path} has no commit marker; an earlier write did not finish")
    return False


def same_path(spark: SparkSession, a: str, b: str) -> bool:
    """Whether two locations name the same folder once qualified."""
    fs_a, pa = _hadoop_path(spark, a)
    fs_b, pb = _hadoop_path(spark, b)
    return str(fs_a.makeQualified(pa)) == str(fs_b.makeQualified(pb))


def list_versions(spark: SparkSession, path: str, prefix: str = "v=") -> list[int]:
    """Sorted numbers of the ``v=<n>`` sub-folders of ``path`` (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    fs, hadoop_path = _hadoop_path(spark, path)
    out = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            out.append(int(name[len(prefix):]))
    return sorted(out)
