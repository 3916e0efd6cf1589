"""Scoring live readings with the load model, in batch or as a stream.

The same transform serves both: decode the message, turn the flags into 1.0/0.0,
and apply the model, whose cleaning stage fills missing features with the training
means. Corrupt messages are left out of the predictions.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.messages import decode_topic, encode_flags, fill_zero
from meterflow.operators import model as lm
from meterflow.schema import FEATURES, wire
from meterflow.streaming.archive import TIME_FORMAT

SCORED_COLUMNS: tuple[str, ...] = ("kafka_offset", "meter_key", "ts", *FEATURES, "predicted_load_kw")


def score_messages(topic: DataFrame, model: PipelineModel, fill: str = "mean") -> DataFrame:
    """Predicted load of every non-corrupt message of a topic (batch or stream).

    ``fill="mean"`` lets the model's cleaning fill missing features with training
    means; ``fill="zero"`` first replaces them by 0.0, as the original scorer did.
    Feature columns hold the decoded values before filling; ``ts`` is the parsed
    timestamp (null when unparseable), ``ts_text`` the text as sent and ``received_at``
    the time of receipt.
    """
    decoded = encode_flags(decode_topic(topic).where(~F.col("corrupt")))
    if fill == "zero":
        decoded = fill_zero(decoded)
    elif fill != "mean":
        raise ValueError("fill must be 'mean' or 'zero'")
    scored = lm.predict_load(decoded, model)
    return scored.select("ts_text", "received_at", *SCORED_COLUMNS)


def prediction_records(scored: DataFrame) -> DataFrame:
    """Scored rows in the prediction-file layout: wire names, the timestamp as sent,
    plus the record's offset, time of receipt and key."""
    return scored.select(
        F.col("kafka_offset"),
        F.col("received_at"),
        F.col("meter_key"),
        F.col("ts_text").alias(wire("ts")),
        *[F.col(c).alias(wire(c)) for c in FEATURES],
        F.col("predicted_load_kw").alias(wire("predicted_load_kw")),
    )


def write_predictions(scored: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append scored stream rows as JSON Lines files with a checkpoint.

    The file sink commits each micro-batch with the checkpoint, so a restart neither
    loses nor repeats rows. ``trigger`` is passed to ``DataStreamWriter.trigger``;
    the default is Spark's (a new batch as soon as the previous one ends).
    """
    writer = (
        prediction_records(scored)
        .writeStream.outputMode("append")
        .format("json")
        .option("timestampFormat", TIME_FORMAT)
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
