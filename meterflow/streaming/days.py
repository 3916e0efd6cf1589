"""Tables kept by day of reading, which streams update a day at a time.

A micro-batch writes new versions of the days it touches, under its batch id; readers take
the newest version of each day. A failed write is never picked up and a replayed batch
finds its versions written. Versions that newer ones have long replaced are removed by the
run that wrote them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType

from meterflow.streaming import snapshots

#: Versions of a day that stay for readers that have begun.
KEEP = 3


class DayTable:
    """The table under ``root``; ``schema`` are its columns besides ``day`` and ``batch``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root = spark, root
        self.schema = StructType([*schema.fields]).add("batch", LongType()).add("day", DateType())
        self._written: dict = {}

    def is_written(self, batch_id: int) -> bool:
        return snapshots.is_committed(self.spark, snapshots.snapshot_path(self.root, batch_id))

    def read(self, before: int | None = None, days: list | None = None) -> DataFrame:
        """The newest version of every day (or of ``days``) written by a batch before ``before``."""
        empty = self.spark.createDataFrame([], self.schema)
        last = snapshots.latest_before(self.spark, self.root, before)
        if last is None:
            return empty
        versions = self.spark.read.schema(self.schema).parquet(self.root)
        versions = versions.where(F.col("batch") <= int(last.rsplit("=", 1)[1]))
        if days is not None:
            versions = versions.where(F.col("day").isin(days))
        # One row per calendar day; as literals they choose the folders to read.
        newest: dict[int, list] = {}
        for row in versions.groupBy("day").agg(F.max("batch").alias("batch")).collect():
            newest.setdefault(row["batch"], []).append(row["day"])
        chosen = [(F.col("batch") == batch) & F.col("day").isin(found) for batch, found in newest.items()]
        return versions.where(reduce(lambda a, b: a | b, chosen)) if chosen else empty

    def write(self, rows: DataFrame, batch_id: int, days: list) -> None:
        """Write ``rows``, which have a ``day``, as the new versions of ``days``."""
        rows = rows.hint("rebalance", F.col("day"))
        snapshots.write_snapshot(rows, self.root, batch_id, partition_by=["day"])
        for day in days:
            versions = self._written.setdefault(day, [])
            versions.append(batch_id)
            while len(versions) > KEEP:
                snapshots.remove(self.spark, f"{snapshots.snapshot_path(self.root, versions.pop(0))}/day={day}")
