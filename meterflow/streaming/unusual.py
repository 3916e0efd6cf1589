"""Live readings whose power lies far outside what their meter normally uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.messages import decode_topic, meter_of_key
from meterflow.functions.values import valid

COLUMNS = ("kafka_offset", "meter_id", "ts", "power_kw", "usual_kw", "deviations")
_SCHEMA = (
    "kafka_offset bigint, meter_id bigint, ts timestamp_ntz, power_kw double, "
    "usual_kw double, deviations double, verdict string"
)


def usual_power(history: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of each meter's power: meter_id, usual_kw, spread_kw.

    Repeated readings count once. Meters with fewer than two different values are left out.
    """
    once = history.groupBy("reading_id", "meter_id").agg(F.max(valid("power_kw")).alias("power_kw"))
    meters = once.groupBy("meter_id").agg(
        F.avg("power_kw").alias("usual_kw"),
        F.stddev_samp("power_kw").alias("spread_kw"),
        (F.min("power_kw") < F.max("power_kw")).alias("varies"),
    )
    return meters.where("varies").drop("varies")


def judge_power(topic: DataFrame, usual: DataFrame, k: float = 3.0) -> DataFrame:
    """Readings more than ``k`` deviations off, and those that cannot be judged.

    ``verdict`` is 'unusual' or 'unjudged'; the latter have no power, no meter, or a meter
    without usual power. Corrupt messages and normal readings give no row.
    """
    readings = decode_topic(topic).where(~F.col("corrupt"))
    rows = readings.select("kafka_offset", meter_of_key("meter_key").alias("meter_id"), "ts", "power_kw")
    known = rows.join(usual, "meter_id", "left")
    power, mean, spread = F.col("power_kw"), F.col("usual_kw"), F.col("spread_kw")
    verdict = F.when(power.isNull() | mean.isNull(), "unjudged").when(
        (power < mean - k * spread) | (power > mean + k * spread), "unusual"
    )
    judged = known.withColumns({"deviations": (power - mean) / spread, "verdict": verdict})
    return judged.where("verdict IS NOT NULL").select(*COLUMNS, "verdict")


def write_verdicts(judged: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append judged readings as Parquet; a restart neither loses nor repeats rows."""
    writer = judged.writeStream.format("parquet").partitionBy("verdict")
    writer = writer.option("path", path).option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger).start() if trigger else writer.start()


def read_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """All judged readings written to ``path`` so far."""
    return spark.read.schema(_SCHEMA).parquet(path)
