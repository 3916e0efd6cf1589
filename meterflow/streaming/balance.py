"""Live supply and demand per clock hour, every redelivered message counted once.

Copies of a message have the same bytes, so they have the same time of reading and fall on
the same day. Each micro-batch is merged with the days it touches, kept by day of reading
(see :mod:`meterflow.streaming.days`), and drops copies there, however late they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.messages import decode_readings
from meterflow.functions.timestamps import parse_timestamp
from meterflow.functions.values import valid
from meterflow.streaming.days import DayTable

SUPPLY = ("power_kw", "solar_kw", "wind_kw", "grid_kw")
_SCHEMA = T.StructType().add("kafka_partition", T.IntegerType()).add("digest", T.BinaryType()).add("hour_start", T.TimestampNTZType())
for _name in SUPPLY:
    _SCHEMA.add(_name, T.DoubleType())


def supply_readings(topic: DataFrame) -> DataFrame:
    """Readable records with a time, as (partition, digest of key and bytes, hour, supply)."""
    key = F.coalesce(F.concat(F.lit("key "), F.hex("msg_key"), F.lit(" ")), F.lit("none ")).cast("binary")
    digest = F.unhex(F.sha2(F.concat(key, F.col("value")), 256)).alias("digest")
    decoded = decode_readings(topic.select("kafka_partition", digest, "value"), keep=("kafka_partition", "digest"))
    timed = decoded.where("NOT corrupt").withColumn("ts", parse_timestamp("ts_text")).where("ts IS NOT NULL")
    hour = F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz").alias("hour_start")
    return timed.select("kafka_partition", "digest", hour, *[valid(c).alias(c) for c in SUPPLY])


def follow_supply(topic: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the readings under ``table_dir`` up to date with a stream of topic records."""
    table = DayTable(topic.sparkSession, table_dir, _SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if table.is_written(batch_id):
            return
        new = supply_readings(batch).persist()
        days = [r["day"] for r in new.select(F.to_date("hour_start").alias("day")).distinct().collect()]
        rows = new.unionByName(table.read(batch_id, days).select(*new.columns))
        once = rows.dropDuplicates(["kafka_partition", "digest"])
        table.write(once.withColumn("day", F.to_date("hour_start")), batch_id, days)
        new.unpersist()

    writer = topic.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def read_balance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Readings and mean power, solar, wind and grid supply of every clock hour so far."""
    rows = DayTable(spark, table_dir, _SCHEMA).read()
    means = [F.avg(c).alias(f"avg_{c}") for c in SUPPLY]
    return rows.groupBy("hour_start").agg(F.count(F.lit(1)).alias("readings"), *means)
