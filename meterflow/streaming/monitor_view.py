"""A streaming view of the newest predictions, unique by timestamp.

Each micro-batch of predictions, read from lines of prediction files or from the
scorer's output folder, is merged with the previous snapshot (upsert by timestamp, the later arrival winning) and cut to the newest
``n`` timestamps. The snapshot keeps each row's arrival key, so merging is
associative: the view does not depend on how files fall into batches, and a replayed
batch finds its snapshot committed and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.operators import monitor, series
from meterflow.streaming import snapshots

VIEW_SCHEMA = (
    "ts timestamp_ntz, predicted_load_kw double, modified_at timestamp, "
    "file_path string, line_no int, item int"
)
SCORED_VIEW_SCHEMA = "ts timestamp_ntz, predicted_load_kw double, received_at timestamp, kafka_offset bigint"


def merge_into_view(
    rows: DataFrame, view_dir: str, batch_id: int, n: int, arrival: Sequence[str], log: snapshots.SnapshotLog
) -> None:
    """Merge one batch of predictions into the view snapshot of ``batch_id``.

    ``rows`` has ts, predicted_load_kw and the ``arrival`` columns; rows without a time
    are ignored.
    """
    spark, columns = log.spark, ["ts", "predicted_load_kw", *arrival]
    if snapshots.is_committed(spark, snapshots.snapshot_path(view_dir, batch_id)):
        return
    # An empty batch rewrites the previous view as it was; the batch is parsed once.
    new = rows.where(F.col("ts").isNotNull()).select(*columns)
    previous = snapshots.latest_before(spark, view_dir, batch_id)
    if previous is not None:
        new = new.unionByName(spark.read.parquet(previous).select(*columns))
    merged = series.latest_per_key(new, ["ts"], arrival, columns[1:])
    log.write(merged.orderBy(F.col("ts").desc()).limit(n).coalesce(1), batch_id)


def _keep_newest(
    stream: DataFrame,
    view_dir: str,
    checkpoint: str,
    n: int,
    arrival: Sequence[str],
    rows_of: Callable[[DataFrame], DataFrame],
    trigger: dict | None,
) -> StreamingQuery:
    log = snapshots.SnapshotLog(stream.sparkSession, view_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_view(rows_of(batch), view_dir, batch_id, n, arrival, log)

    return (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


def recent_predictions(
    lines_stream: DataFrame,
    view_dir: str,
    checkpoint: str,
    n: int = 1000,
    folder: str = "predictions",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the newest ``n`` predictions of a stream of prediction-file lines.

    ``trigger`` defaults to a poll every 5 seconds.
    """
    read = lambda lines: monitor.read_prediction_lines(lines, folder)
    return _keep_newest(lines_stream, view_dir, checkpoint, n, monitor.ARRIVAL, read, trigger)


def recent_scored(
    scored_stream: DataFrame, view_dir: str, checkpoint: str, n: int = 1000, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the newest ``n`` predictions of a stream over the scorer's output folder.

    Of several predictions for one time, over all meters, that received last is kept.
    """
    arrival = ("received_at", "kafka_offset")
    return _keep_newest(scored_stream, view_dir, checkpoint, n, arrival, lambda rows: rows, trigger)


def read_view(
    spark: SparkSession, view_dir: str, schema: str = VIEW_SCHEMA, columns: Sequence[str] = ("ts", "predicted_load_kw")
) -> DataFrame:
    """The current view: position 1 (oldest kept) to n (newest) and ``columns``.

    ``schema`` is that of an empty view, before the first batch.
    """
    view = snapshots.read_latest(spark, view_dir, schema)
    w = Window.orderBy("ts")
    return view.select(F.row_number().over(w).cast("int").alias("position"), *columns)
