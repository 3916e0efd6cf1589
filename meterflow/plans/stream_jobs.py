"""Streaming jobs: score, archive, monitor and alert on live data.

Each job reads its input as a stream, runs it with a checkpoint until all available
input is processed (``availableNow``), and returns the resulting output read back as
a batch DataFrame. With a Kafka source and another trigger the same functions run
continuously. Landed tables stand in for the topic and the prediction folder here:
a file stream over them gives the same columns as the live sources.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.timestamps import parse_timestamp
from meterflow.operators import monitor, series
from meterflow.plans.model_jobs import registered_model
from meterflow.schema import FEATURES, HISTORY_SCHEMA, PREDICTION_LINES_SCHEMA, table_path, wire
from meterflow.sources.history import read_table, write_parquet, write_report
from meterflow.sources.topic import read_topic_stream, stream_table
from meterflow.streaming import alerts, archive, monitor_view, profile, readings, snapshots, unusual
from meterflow.streaming.scoring import score_messages, write_predictions
from meterflow.workspace import path_exists, work_dir

log = logging.getLogger(__name__)

ONCE = {"availableNow": True}

PREDICTION_FILE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("meter_key", T.StringType()),
    ]
    + [T.StructField(wire("ts"), T.StringType())]
    + [T.StructField(wire(c), T.DoubleType()) for c in FEATURES]
    + [T.StructField(wire("predicted_load_kw"), T.DoubleType())]
)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; raise its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def _topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic as a stream."""
    return read_topic_stream(spark, table_path(data_dir, "meter_topic"))


def _lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, "prediction_lines"), PREDICTION_LINES_SCHEMA)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Prediction files written by :func:`score_stream`, in our column names."""
    return _predictions(spark.read.schema(PREDICTION_FILE_SCHEMA).json(path)).drop("received_at")


def _predictions(files: DataFrame) -> DataFrame:
    return files.select(
        "received_at",
        "kafka_offset",
        "meter_key",
        parse_timestamp(F.col(wire("ts"))).alias("ts"),
        *[F.col(wire(c)).alias(c) for c in FEATURES],
        F.col(wire("predicted_load_kw")).alias("predicted_load_kw"),
    )


def score_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every live message with the trained model; append JSON predictions.

    Loads the registered model for this history (training and registering it as
    ``train_load_model`` does when there is none), checking its feature names;
    scores the topic stream and appends the predictions under ``out_dir/predictions``
    with a checkpoint. Returns the predictions written.
    """
    out_dir = out_dir or work_dir(spark, "score_stream")
    model = registered_model(spark, data_dir)
    scored = score_messages(_topic_stream(spark, data_dir), model)
    run_to_end(write_predictions(scored, f"{out_dir}/predictions", f"{out_dir}/checkpoint", ONCE))
    return read_predictions(spark, f"{out_dir}/predictions")


def archive_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land every live message unchanged as JSON Lines, at most 20 per file."""
    out_dir = out_dir or work_dir(spark, "archive_stream")
    query = archive.archive_stream(
        _topic_stream(spark, data_dir), f"{out_dir}/archive", f"{out_dir}/checkpoint", 20, ONCE
    )
    run_to_end(query)
    return archive.read_archive(spark, f"{out_dir}/archive").select("kafka_offset", "value")


def compact_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land every live message, then merge the archive's small files into large ones.

    Each record comes with the name of the file that now holds it. Replaced files are removed
    only from a folder made for this run, which has no other readers; in a given ``out_dir``
    they stay for readers that have begun.
    """
    folder = out_dir or work_dir(spark, "compact_archive")
    path = f"{folder}/archive"
    archive_stream(spark, data_dir, folder)
    replaced = archive.merge(spark, path)
    if out_dir is None and replaced is not None:
        archive.remove_files(replaced, path)
    return archive.read_archive(spark, path, "archive_file").select("kafka_offset", "value", "archive_file")


def recent_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The streaming view of the newest 1,000 predictions, after all files."""
    out_dir = out_dir or work_dir(spark, "recent_predictions")
    query = monitor_view.recent_predictions(
        _lines_stream(spark, data_dir), f"{out_dir}/view", f"{out_dir}/checkpoint", 1000, "predictions", ONCE
    )
    run_to_end(query)
    return monitor_view.read_view(spark, f"{out_dir}/view")


def _prediction_series(batch: DataFrame) -> DataFrame:
    rows = monitor.read_prediction_lines(batch, "predictions")
    return monitor.dedup_predictions(rows, ("predicted_load_kw", "file_path", "line_no", "item"))


def alert_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Onsets of predicted load above 10 kW over the prediction stream."""
    out_dir = out_dir or work_dir(spark, "alert_stream")
    query = alerts.alert_stream(
        _lines_stream(spark, data_dir),
        f"{out_dir}/alerts",
        f"{out_dir}/checkpoint",
        ts="ts",
        load="predicted_load_kw",
        trigger=ONCE,
        prepare=_prediction_series,
    )
    run_to_end(query)
    onsets = alerts.read_onsets(spark, f"{out_dir}/alerts")
    if onsets is None:
        return spark.createDataFrame([], "ts timestamp_ntz, predicted_load_kw double")
    return onsets.select("ts", "predicted_load_kw")


def meter_alert_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-meter onsets of measured load above 10 kW over the history as a stream."""
    out_dir = out_dir or work_dir(spark, "meter_alert_stream")
    stream = stream_table(spark, table_path(data_dir, "grid_history"), HISTORY_SCHEMA)
    query = alerts.alert_stream(
        stream.select("meter_id", "reading_id", "ts", "load_kw"),
        f"{out_dir}/alerts",
        f"{out_dir}/checkpoint",
        ts="ts",
        load="load_kw",
        keys=["meter_id"],
        tiebreak=["reading_id"],
        trigger=ONCE,
    )
    run_to_end(query)
    onsets = alerts.read_onsets(spark, f"{out_dir}/alerts")
    if onsets is None:
        return spark.createDataFrame([], "meter_id bigint, reading_id bigint, ts timestamp_ntz, load_kw double")
    return onsets.select("meter_id", "reading_id", "ts", "load_kw")


def stream_hourly_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live hourly power profile over the message stream, after all records."""
    out_dir = out_dir or work_dir(spark, "stream_hourly_load")
    query = profile.stream_hourly_load(
        _topic_stream(spark, data_dir), f"{out_dir}/profile", f"{out_dir}/checkpoint", ONCE
    )
    run_to_end(query)
    return profile.read_profile(spark, f"{out_dir}/profile")


def monitor_scored_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """From live messages to the monitor: score the stream into its output folder, and keep
    the newest 1,000 predictions of that folder with their alert status.

    Both stages keep their own checkpoint under ``out_dir``, so either can restart alone.
    The alert status of the newest prediction is written to ``out_dir/alert``.
    """
    out_dir = out_dir or work_dir(spark, "monitor_scored_stream")
    score_stream(spark, data_dir, f"{out_dir}/scorer")
    reader = spark.readStream.schema(PREDICTION_FILE_SCHEMA).option("timestampFormat", archive.TIME_FORMAT)
    files = reader.json(f"{out_dir}/scorer/predictions")
    run_to_end(monitor_view.recent_scored(_predictions(files), f"{out_dir}/view", f"{out_dir}/checkpoint", 1000, ONCE))
    columns = ("ts", "kafka_offset", "predicted_load_kw")
    view = monitor_view.read_view(spark, f"{out_dir}/view", monitor_view.SCORED_VIEW_SCHEMA, columns)
    write_report(series.alert_status(view, "ts", "predicted_load_kw"), f"{out_dir}/alert", header=True)
    return view


def live_readings_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed table of live readings, one row per meter and time, after all records.

    Records without a readable message, meter or time are in ``out_dir/quarantine``.
    """
    out_dir = out_dir or work_dir(spark, "live_readings")
    table, quarantine = f"{out_dir}/table", f"{out_dir}/quarantine"
    stream = _topic_stream(spark, data_dir)
    run_to_end(readings.maintain_readings(stream, table, quarantine, f"{out_dir}/checkpoint", ONCE))
    return readings.read_readings(spark, table)


def unusual_live_power(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live readings whose power is over three deviations off their meter's past power.

    The meters' usual power is taken from the history once, at the first start. The number
    of readings that could not be judged is logged and written to ``out_dir/unjudged``.
    """
    out_dir = out_dir or work_dir(spark, "unusual_live_power")
    if not path_exists(spark, f"{out_dir}/usual/_SUCCESS"):
        past = read_table(spark, table_path(data_dir, "grid_history"), HISTORY_SCHEMA)
        write_parquet(unusual.usual_power(past), f"{out_dir}/usual", replace=True)
    judged = unusual.judge_power(_topic_stream(spark, data_dir), spark.read.parquet(f"{out_dir}/usual"))
    run_to_end(unusual.write_verdicts(judged, f"{out_dir}/judged", f"{out_dir}/checkpoint", ONCE))
    found = unusual.read_verdicts(spark, f"{out_dir}/judged")
    unjudged = found.where("verdict = 'unjudged'").count()
    log.info("%d live readings could not be judged", unjudged)
    write_report(spark.createDataFrame([(unjudged,)], "unjudged bigint"), f"{out_dir}/unjudged", header=True)
    return found.where("verdict = 'unusual'").drop("verdict")


# The archive holds every record once, with its bytes as received.
ARCHIVE_STREAM_SQL = "SELECT kafka_offset, value FROM meter_topic"
