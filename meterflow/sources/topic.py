"""The live reading topic: subscribing, landing and publishing messages.

Every topic source is normalised to the landed-topic columns ``kafka_offset``,
``kafka_partition``, ``received_at``, ``msg_key`` and ``value`` (bytes), so the same
transforms run on a Kafka subscription, a landed table, or a stream of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.schema import TOPIC_SCHEMA
from meterflow.workspace import is_file

TOPIC_COLUMNS = tuple(f.name for f in TOPIC_SCHEMA.fields)


def kafka_options(
    bootstrap: str, topic: str, starting: str = "latest", fail_on_data_loss: bool = False
) -> dict[str, str]:
    """Options of a Kafka subscription to one topic."""
    return {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": topic,
        "startingOffsets": starting,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("offset").alias("kafka_offset"),
        F.col("partition").alias("kafka_partition"),
        F.col("timestamp").alias("received_at"),
        F.col("key").alias("msg_key"),
        F.col("value"),
    )


def read_topic(spark: SparkSession, source: dict[str, str] | str) -> DataFrame:
    """The topic as a batch: Kafka options (a dict) or the path of a landed table."""
    if isinstance(source, dict):
        return _from_kafka(spark.read.format("kafka").options(**source).load())
    return spark.read.schema(TOPIC_SCHEMA).parquet(source).select(*TOPIC_COLUMNS)


def read_topic_stream(
    spark: SparkSession, source: dict[str, str] | str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The topic as a stream: a Kafka subscription, or new files of a landed table."""
    if isinstance(source, dict):
        return _from_kafka(spark.readStream.format("kafka").options(**source).load())
    return stream_table(spark, source, TOPIC_SCHEMA, max_files_per_trigger).select(*TOPIC_COLUMNS)


def stream_table(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New Parquet files of a table as a stream.

    A table stored as a folder is watched as it is; a table stored as one file is
    watched through its folder with a name filter, since a file stream needs a folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def publish(messages: DataFrame, sink: dict[str, str] | str) -> None:
    """Send messages (``key``, ``value`` columns) to a Kafka topic, or write them
    as JSON Lines, each an object with the text of ``key`` and ``value``, to a folder.

    Kafka sink options need ``kafka.bootstrap.servers`` and ``topic``.
    """
    if isinstance(sink, dict):
        messages.select("key", "value").write.format("kafka").options(**sink).save()
    else:
        messages.select(F.col("key").cast("string"), F.col("value").cast("string")).write.json(sink)
