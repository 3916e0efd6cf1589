"""Importing CSV exports of the reading history by their header names.

Exports come as many files whose columns stand in differing order, under the names that
messages use. Every value goes to the column that its own file's header names.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.timestamps import parse_timestamp
from meterflow.schema import HISTORY_SCHEMA, WIRE_NAMES
from meterflow.sources.history import write_parquet

log = logging.getLogger(__name__)

#: Columns that every export must have.
REQUIRED = ("ts", "reading_id", "meter_id")
#: Put after the last field of a line, so that a line's number of fields can be told.
_END = "<end>"


def export_name(column: str) -> str:
    """The header name of one of our columns: its wire name, or its own if it has none."""
    return WIRE_NAMES.get(column, column)


def _lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    lines = spark.read.text(path if isinstance(path, str) else list(path))
    return lines.where("value <> ''").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def _headers(lines: DataFrame) -> DataFrame:
    """The first line of every file."""
    begins = lines.where("block = 0").withColumn("place", F.monotonically_increasing_id())
    return begins.groupBy("file").agg(F.min_by("line", "place").alias("header"))


def _fields(line: str, width: int) -> Column:
    """The fields of a CSV line and the end mark after them, null up to ``width`` + 1."""
    schema = ", ".join(f"c{i} string" for i in range(width + 1))
    parsed = F.from_csv(F.concat(F.col(line), F.lit("," + _END)), schema)
    return F.array(*[parsed[f"c{i}"] for i in range(width + 1)])


def _typed(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.TimestampNTZType):
        return parse_timestamp(text)
    return text.try_cast(kind)


def _check_layouts(layouts: DataFrame, schema: T.StructType) -> None:
    """Raise if a file lacks a required column; warn of other columns that some file lacks."""
    lacking = [F.when(F.col("at")[c] == 0, F.col("file")) for c in schema.names]
    files = layouts.agg(*[F.min(file).alias(c) for c, file in zip(schema.names, lacking)]).first()
    for c in REQUIRED:
        if files[c] is not None:
            raise ValueError(f"export {files[c]} has no column {export_name(c)!r}")
    for c in schema.names:
        if files[c] is not None:
            log.warning("column %r is missing in some exports, first in %s: filled with null", export_name(c), files[c])


def import_exports(
    spark: SparkSession, path: str | Sequence[str], out_dir: str, schema: T.StructType = HISTORY_SCHEMA
) -> tuple[DataFrame, DataFrame]:
    """Load CSV exports into a typed table; return it and the lines set aside.

    ``path`` is one or several files or folders. A file without one of the required
    columns is an error that names the column; other absent columns are null, with a
    warning; unknown columns are ignored. An empty field is null and ``NaN`` is NaN.
    Lines with too few or too many fields, or with a value that does not fit its column's
    type, are set aside as (file, line). Blank lines and repeated headers are skipped.

    The first lines of the files are read ahead; then all lines are parsed once and
    written as Parquet under ``out_dir``, which must not exist yet. A field cannot hold a
    line break.
    """
    lines = _lines(spark, path)
    write_parquet(_headers(lines), f"{out_dir}/headers")
    # Stored, so that its size is known and decides how it is joined: one row per file.
    headers = spark.read.parquet(f"{out_dir}/headers")
    width = headers.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    names = headers.withColumn("names", _fields("header", width))
    places = [F.coalesce(F.array_position("names", export_name(c)), F.lit(0)).cast("int").alias(c) for c in schema.names]
    end = F.array_position("names", _END).cast("int").alias("end")
    layouts = names.select("file", "header", end, F.struct(*places).alias("at"))
    _check_layouts(layouts, schema)

    split = lines.join(layouts, "file").where("line <> header").withColumn("fields", _fields("line", width))
    field = {c: F.when(F.col("at")[c] > 0, F.get("fields", F.col("at")[c] - 1)) for c in schema.names}
    texts = split.select("file", "line", "fields", "end", F.struct(*[x.alias(c) for c, x in field.items()]).alias("text"))
    typed = texts.select("*", *[_typed(F.col("text")[f.name], f.dataType).alias(f.name) for f in schema.fields])
    fits = F.coalesce(F.get("fields", F.col("end") - 1) == _END, F.lit(False))
    for c in schema.names:
        fits = fits & (F.col("text")[c].isNull() | F.col(c).isNotNull())
    marked = typed.withColumn("fits", fits)
    aside = [F.when(~F.col("fits"), F.col(c)).alias(c) for c in ("file", "line")]
    marked.select(*schema.names, *aside, "fits").write.partitionBy("fits").parquet(f"{out_dir}/lines")
    stored = T.StructType([*schema.fields, *T._parse_datatype_string("file string, line string, fits boolean").fields])
    written = spark.read.schema(stored).parquet(f"{out_dir}/lines")
    return written.where("fits").select(*schema.names), written.where("NOT fits").select("file", "line")
