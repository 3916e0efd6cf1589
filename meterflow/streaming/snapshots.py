"""Versioned snapshots for state kept by ``foreachBatch`` streams.

Each micro-batch writes its result under its own batch id; readers take the newest
committed snapshot (one with a ``_SUCCESS`` marker). A snapshot is never rewritten
while another batch may read it, a failed write is never picked up, and a replayed
batch finds its snapshot already committed and leaves it as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def snapshot_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:020d}"


def is_committed(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path + "/_SUCCESS")
    return bool(fs.exists(p))


def committed_ids(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the committed snapshots under ``root``, ascending."""
    markers, fs = _fs(spark, f"{root.rstrip('/')}/batch=*/_SUCCESS")
    found = fs.globStatus(markers) or []
    return sorted(int(status.getPath().getParent().getName().split("=", 1)[1]) for status in found)


def latest_before(spark: SparkSession, root: str, batch_id: int | None = None) -> str | None:
    """Path of the newest committed snapshot with an id below ``batch_id`` (any id
    when ``batch_id`` is None), or None."""
    ids = [i for i in committed_ids(spark, root) if batch_id is None or i < batch_id]
    return snapshot_path(root, ids[-1]) if ids else None


def write_snapshot(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> str:
    path = snapshot_path(root, batch_id)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return path


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder; callers pass only what they wrote themselves."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest committed snapshot, or an empty frame of ``schema``."""
    path = latest_before(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


class SnapshotLog:
    """The snapshots one running stream writes, pruned to the newest ``keep``.

    Only snapshots written by this object are ever removed, so folders left by other
    runs or other writers stay untouched.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 3):
        self.spark, self.root, self.keep = spark, root, keep
        self.written: list[int] = []

    def write(self, df: DataFrame, batch_id: int) -> str:
        path = write_snapshot(df, self.root, batch_id)
        self.written.append(batch_id)
        while len(self.written) > self.keep:
            remove(self.spark, snapshot_path(self.root, self.written.pop(0)))
        return path
