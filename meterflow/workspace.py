"""Shared scratch space for jobs: checkpoints, side outputs and stream state.

Everything lives under the folder the cluster names in ``spark.checkpoint.dir`` so
that it is visible to every executor and survives the loss of any one of them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Reads ``spark.checkpoint.dir``. When it is unset and Spark runs in local mode,
    a fresh temporary folder is configured; on a cluster an unset folder is an error,
    because a machine-local folder would not be shared by the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder"
            )
        root = tempfile.mkdtemp(prefix="meterflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run of ``name``.

    The path does not exist yet; writers create it.
    """
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_dir(spark: SparkSession, name: str, table: str) -> str:
    """The folder under the checkpoint folder where ``name`` is kept for the present
    content of ``table``, so that one job finds what another wrote."""
    return f"{checkpoint_root(spark)}/{name}/{fingerprint(spark, table)}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (not a folder)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile())


def fingerprint(spark: SparkSession, path: str) -> str:
    """A short hash of a table's identity: path, total size, file count, and time of
    last change. It changes when the table is rewritten."""
    import hashlib

    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    newest = status.getModificationTime()
    if status.isDirectory():
        for child in fs.listStatus(hadoop_path):
            newest = max(newest, child.getModificationTime())
    key = f"{fs.makeQualified(hadoop_path).toString()}|{summary.getLength()}|{summary.getFileCount()}|{newest}"
    return hashlib.sha1(key.encode()).hexdigest()[:16]


def mark_done(spark: SparkSession, folder: str, name: str = "_REGISTERED") -> None:
    """Create an empty marker file in ``folder``."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(marker, True).close()
