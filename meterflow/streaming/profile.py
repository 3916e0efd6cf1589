"""A live load profile: mean reported power per hour of day over the message stream.

The running totals per hour (message count, sum and count of valid power values) are a
stateful aggregate, kept by Spark in the stream's checkpoint. After each micro-batch the
whole profile, at most 25 rows, is written under the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.messages import decode_topic
from meterflow.functions.values import valid
from meterflow.streaming import snapshots

PROFILE_SCHEMA = "hour_of_day int, messages bigint, power_sum double, power_count bigint"


def hourly_power_totals(topic: DataFrame) -> DataFrame:
    """Per-hour totals of topic records (non-corrupt, with a parsed time)."""
    readings = decode_topic(topic).where(~F.col("corrupt") & F.col("ts").isNotNull())
    power = valid("power_kw")
    return readings.groupBy(F.hour("ts").cast("int").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(power).alias("power_sum"),
        F.count(power).alias("power_count"),
    )


def stream_hourly_load(
    topic_stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the live profile over a topic stream; its versions go under ``out_dir``."""
    log = snapshots.SnapshotLog(topic_stream.sparkSession, out_dir)

    def publish(totals: DataFrame, batch_id: int) -> None:
        log.write(totals.coalesce(1), batch_id)

    writer = hourly_power_totals(topic_stream).writeStream.outputMode("complete").foreachBatch(publish)
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_profile(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current profile: hour_of_day, messages, avg_power_kw."""
    state = snapshots.read_latest(spark, out_dir, PROFILE_SCHEMA)
    return state.select(
        "hour_of_day",
        "messages",
        F.when(F.col("power_count") > 0, F.col("power_sum") / F.col("power_count")).alias("avg_power_kw"),
    )
