"""Prediction files on a file system: listing them and reading their lines.

Both give the same columns as a landed table of prediction lines
(``file_path``, ``modified_at``, ``line_no``, ``line``), with ``file_path`` relative
to the given root, so the monitor's operators run unchanged on either.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import monitor
from meterflow.workspace import path_exists

JSON_GLOB = "*.[jJ][sS][oO][nN]"


def relative_path(path: Column, root: str) -> Column:
    """``path`` relative to ``root``, whatever URI scheme either carries."""
    root_plain = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/", root).rstrip("/")
    return F.regexp_extract(path, re.escape(root_plain) + "/(.*)$", 1)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """(file_path, modified_at) of every JSON file under ``root``, at any depth.

    Uses the ``binaryFile`` source with only path and time selected, so file contents
    are never read. A missing folder gives no files.
    """
    if not path_exists(spark, root):
        return spark.createDataFrame([], "file_path string, modified_at timestamp")
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", JSON_GLOB)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return listing.select(
        relative_path(F.col("path"), root).alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
    )


def lines_of_files(files: DataFrame, root: str) -> DataFrame:
    """Split whole-file text rows into numbered lines (a final line break ends the
    last line, it does not start another)."""
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    numbered = files.select(
        relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.posexplode(F.split(body, "\n")).alias("pos", "line"),
    )
    return numbered.select(
        "file_path",
        "modified_at",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("line", "\r$", "").alias("line"),
    )


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every JSON file under ``root`` with its file, time and number."""
    files = (
        spark.read.format("text")
        .option("wholetext", "true")
        .option("pathGlobFilter", JSON_GLOB)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return lines_of_files(files, root)


def read_lines_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New JSON files directly under ``root`` as a stream of their lines."""
    reader = spark.readStream.format("text").option("wholetext", "true").option("pathGlobFilter", JSON_GLOB)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return lines_of_files(reader.load(root), root)


def read_newest_predictions(spark: SparkSession, root: str, folder: str = "predictions", n: int = 200) -> DataFrame:
    """Typed prediction rows of the ``n`` newest prediction files under ``root``.

    Lists the folder (file times only), chooses the newest files, drops any that
    vanished since the listing, and reads them as JSON Lines; a bad line is skipped,
    not its whole file.
    """
    chosen = [r["file_path"] for r in monitor.latest_files(list_files(spark, root), folder, n).collect()]
    paths = [p for p in (f"{root.rstrip('/')}/{f}" for f in chosen) if path_exists(spark, p)]
    if not paths:
        return monitor.parse_prediction_lines(
            spark.createDataFrame([], "file_path string, modified_at timestamp, line_no int, line string")
        )
    files = spark.read.format("text").option("wholetext", "true").load(paths)
    return monitor.parse_prediction_lines(lines_of_files(files, root))
