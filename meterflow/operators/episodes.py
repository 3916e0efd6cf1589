"""Overload episodes: unbroken runs of readings above a threshold, from start to end.

Rows are grouped by series and hour. Runs inside an hour are finished there; only the first
and the last run of each hour can go on in another one, so at most two per hour are ordered
per series, however busy it is. A running count of the runs that begin anew numbers the
episodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.values import valid
from meterflow.operators.series import active_flag
from meterflow.schema import ALERT_THRESHOLD_KW

MAX_HOLD_SECONDS = 3600


def overload_episodes(
    df: DataFrame,
    ts: str,
    load: str,
    row_id: str,
    keys: Sequence[str],
    threshold: float = ALERT_THRESHOLD_KW,
    max_hold_s: int = MAX_HOLD_SECONDS,
) -> DataFrame:
    """One row per longest run of rows whose load is above ``threshold``.

    Columns: ``keys``, start_id, start_ts, end_ts, readings, peak_kw and energy_kwh. A load
    is held until the series' next row, for ``max_hold_s`` seconds at most and after the last
    row. Series are ordered by time, then ``row_id``; rows that repeat an id count once, and
    rows without a time not at all. Missing loads count as 0.
    """
    keys = list(keys)
    rows = df.where(F.col(ts).isNotNull()).select(
        *keys,
        F.struct(F.col(ts).alias("ts"), F.col(row_id).alias("id")).alias("at"),
        valid(load).alias("load"),
        active_flag(load, threshold).alias("active"),
        F.date_trunc("hour", F.col(ts)).alias("hour"),
    )
    within = Window.partitionBy(*keys, "hour").orderBy("at")
    rows = rows.withColumn("copy", F.coalesce(F.lag("at").over(within) == F.col("at"), F.lit(False))).where("NOT copy")
    rows = rows.withColumns({"before": F.lag("active").over(within), "next": F.lead("at").over(within)["ts"]})
    turns = F.when(F.col("before") == F.col("active"), 0).otherwise(1)
    rows = rows.withColumn("run", F.sum(turns).over(within))

    def energy(last_ts, next_ts, load_kw):
        gap_us = F.timestamp_diff("MICROSECOND", last_ts, next_ts)
        return load_kw * F.least(F.coalesce(gap_us, F.lit(max_hold_s * 1_000_000)), F.lit(max_hold_s * 1_000_000)) / 3.6e9

    runs = rows.groupBy(*keys, "hour", "run", "active").agg(
        F.min("at").alias("start"),
        F.max("at").alias("end"),
        F.count(F.lit(1)).alias("readings"),
        F.max("load").alias("peak_kw"),
        F.sum(F.when(F.col("next").isNotNull(), energy(F.col("at.ts"), F.col("next"), F.col("load")))).alias("energy"),
        F.max_by("load", "at").alias("last_load"),
        F.max(F.col("before").isNull()).alias("opens"),
        F.max(F.col("next").isNull()).alias("closes"),
    )
    figures = ["start", "end", "readings", "peak_kw", "energy"]
    inside = runs.where("active AND NOT opens AND NOT closes").select(*keys, *figures)

    in_order = Window.partitionBy(*keys).orderBy("hour", "run")
    ends = runs.where("opens OR closes").withColumns(
        {
            "goes_on": F.col("opens") & F.lag(F.col("active") & F.col("closes")).over(in_order),
            "next": F.lead("start").over(in_order)["ts"],
        }
    )
    tail = F.when(F.col("closes"), energy(F.col("end.ts"), F.col("next"), F.col("last_load"))).otherwise(0.0)
    ends = ends.withColumn("energy", F.coalesce("energy", F.lit(0.0)) + tail)
    begins = F.when(F.col("active") & ~F.coalesce("goes_on", F.lit(False)), 1).otherwise(0)
    crossing = ends.withColumn("episode", F.sum(begins).over(in_order)).where("active").groupBy(*keys, "episode").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("readings").alias("readings"),
        F.max("peak_kw").alias("peak_kw"),
        F.sum("energy").alias("energy"),
    )
    return inside.unionByName(crossing.drop("episode")).select(
        *keys,
        F.col("start.id").alias("start_id"),
        F.col("start.ts").alias("start_ts"),
        F.col("end.ts").alias("end_ts"),
        "readings",
        "peak_kw",
        F.col("energy").alias("energy_kwh"),
    )
