"""Alert onsets over a stream, whatever order its rows arrive in.

Rows are kept by day (see :mod:`meterflow.streaming.days`). A micro-batch is merged with the
days it touches, and only for those the summary is made anew: per series and hour its first
row, its last row and the rises in between. Onsets follow from the summaries alone. So a row
that comes late, by hours or by months, adds, moves or takes back just the onsets around it,
and a row with a wrong time, even one far ahead, changes nothing for other rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.operators import series
from meterflow.schema import ALERT_THRESHOLD_KW
from meterflow.streaming import snapshots
from meterflow.streaming.days import DayTable


class AlertLog:
    """The rows and the hour summaries of one stream of loads, kept under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, ts: str, load: str, keys: Sequence[str], tiebreak: Sequence[str], threshold: float
    ):
        self.spark, self.root, self.ts, self.load, self.threshold = spark, root, ts, load, threshold
        self.keys, self.order = list(keys), [ts, *tiebreak]
        self._rows: DayTable | None = None
        self._edges: DayTable | None = None

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch. Of rows equal in key, time and ``tiebreak`` the one that
        arrived last counts; rows without a time are ignored."""
        place = [*self.keys, *self.order]
        new = batch.where(F.col(self.ts).isNotNull()).select(*place, self.load, F.lit(batch_id).cast("long").alias("_seen"))
        self._rows = self._rows or DayTable(self.spark, f"{self.root}/rows", new.schema)
        if self._rows.is_written(batch_id):
            return
        new = new.persist()
        day = F.to_date(self.ts)
        days = [r["day"] for r in new.select(day.alias("day")).distinct().collect()]
        known = self._rows.read(batch_id, days).select(*new.columns)
        merged = series.latest_per_key(new.unionByName(known), place, ["_seen"], [self.load, "_seen"]).persist()
        active = series.active_flag(self.load, self.threshold).alias("_active")
        hour = F.date_trunc("hour", F.col(self.ts))
        edges = series.bucket_edges(merged.select(*place, self.load, active), "_active", self.keys, self.order, hour)
        if self._edges is None:
            edges.limit(0).write.mode("ignore").parquet(f"{self.root}/columns")
            self._edges = DayTable(self.spark, f"{self.root}/edges", edges.schema)
        # The rows are written last: until then, a replayed batch does all of this again.
        self._edges.write(edges.withColumn("day", day), batch_id, days)
        self._rows.write(merged.withColumn("day", day), batch_id, days)
        merged.unpersist()
        new.unpersist()


def alert_stream(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    ts: str,
    load: str,
    keys: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    threshold: float = ALERT_THRESHOLD_KW,
    trigger: dict | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start the alert stream; ``prepare`` optionally turns each batch into rows of
    (keys, ts, load, tiebreak) first."""
    log = AlertLog(stream.sparkSession, root, ts, load, keys, tiebreak, threshold)

    def step(batch: DataFrame, batch_id: int) -> None:
        log.merge(prepare(batch) if prepare else batch, batch_id)

    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_onsets(spark: SparkSession, root: str) -> DataFrame | None:
    """All onsets as of the last batch; None before the first one."""
    if snapshots.latest_before(spark, f"{root}/edges") is None:
        return None
    schema = spark.read.parquet(f"{root}/columns").schema
    edges = DayTable(spark, f"{root}/edges", schema).read().drop("day", "batch")
    return series.join_edges(edges, "_active").drop("_active")
