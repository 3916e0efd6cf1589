"""A typed table of live readings, one row per meter and time.

The table is kept by day of reading (see :mod:`meterflow.streaming.days`): each micro-batch
is merged with the days it touches. A row keeps its arrival (receive time and offset), so
the table does not depend on how records fall into batches, and late records count however
late they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.messages import decode_readings, encode_flags, meter_of_key
from meterflow.functions.timestamps import parse_timestamp
from meterflow.operators import series
from meterflow.schema import FEATURES
from meterflow.streaming import snapshots
from meterflow.streaming.days import DayTable

ARRIVAL = ("received_at", "kafka_offset")
COLUMNS = ("meter_id", "ts", "kafka_offset", *FEATURES)
_SCHEMA = (
    T.StructType()
    .add("meter_id", T.LongType())
    .add("ts", T.TimestampNTZType())
    .add("received_at", T.TimestampType())
    .add("kafka_offset", T.LongType())
)
for _feature in FEATURES:
    _SCHEMA.add(_feature, T.DoubleType())


def typed_readings(topic: DataFrame) -> DataFrame:
    """Topic records as typed readings with ``reason``: null, or why a record is set aside."""
    staged = topic.withColumn("meter_key", F.col("msg_key").cast("string"))
    decoded = encode_flags(decode_readings(staged, "value", keep=(*ARRIVAL, "meter_key", "value")))
    typed = decoded.withColumns({"meter_id": meter_of_key("meter_key"), "ts": parse_timestamp("ts_text")})
    reason = (
        F.when(F.col("corrupt"), "corrupt")
        .when(F.col("meter_id").isNull(), "no meter")
        .when(F.col("ts").isNull(), "no time")
    )
    return typed.withColumn("reason", reason)


def merge_batch(topic: DataFrame, table: DayTable, quarantine_dir: str, batch_id: int) -> None:
    """Merge one batch of records into the table and write those set aside to quarantine."""
    if table.is_written(batch_id):
        return
    rows = typed_readings(topic).persist()
    try:
        aside = rows.where("reason IS NOT NULL").select("kafka_offset", "value", "reason")
        snapshots.write_snapshot(aside, quarantine_dir, batch_id)
        new = rows.where("reason IS NULL").select("meter_id", "ts", *ARRIVAL, *FEATURES)
        days = [r["day"] for r in new.select(F.to_date("ts").alias("day")).distinct().collect()]
        known = table.read(batch_id, days).select(*new.columns)
        kept = series.latest_per_key(new.unionByName(known), ["meter_id", "ts"], ARRIVAL, [*ARRIVAL, *FEATURES])
        table.write(kept.withColumn("day", F.to_date("ts")), batch_id, days)
    finally:
        rows.unpersist()


def maintain_readings(
    topic: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the table up to date with a stream of topic records; merges every minute."""
    table = DayTable(topic.sparkSession, table_dir, _SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, table, quarantine_dir, batch_id)

    writer = topic.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def read_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as it is now."""
    return DayTable(spark, table_dir, _SCHEMA).read().select(*COLUMNS)
