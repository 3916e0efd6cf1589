"""Reading and writing the reading history and its reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meterflow.schema import HISTORY_SCHEMA
from meterflow.workspace import path_exists

log = logging.getLogger(__name__)

# CSV layout of a history export: header line, empty field for null, microsecond
# timestamps, NaN spelled NaN.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": "",
    "nanValue": "NaN",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "mode": "FAILFAST",
}


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet table, with a declared schema when one is given (else the files').

    Filters and column choices are pushed into the scan.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = HISTORY_SCHEMA) -> DataFrame:
    """A CSV export with a header, read with a declared schema.

    With ``schema=None`` types are inferred, which costs an extra pass over the data.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def _mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def write_csv(df: DataFrame, path: str, header: bool = True, replace: bool = False) -> None:
    """Write a CSV folder in the export layout.

    Timestamps keep their microseconds and null is written as an empty field. An
    existing folder is an error unless ``replace`` is set.
    """
    opts = dict(CSV_OPTIONS, header=str(header).lower(), timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    opts.pop("mode")
    df.write.mode(_mode(replace)).options(**opts).csv(path)


def write_parquet(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write a Parquet table; an existing one is an error unless ``replace`` is set."""
    df.write.mode(_mode(replace)).parquet(path)


def write_report(df: DataFrame, path: str, header: bool = False, replace: bool = True) -> None:
    """Write a small report as one CSV folder (no header by default), replacing an
    earlier report at ``path`` unless ``replace`` is false."""
    df.coalesce(1).write.mode(_mode(replace)).option("header", str(header).lower()).csv(path)


def read_with_fallback(
    spark: SparkSession, primary: str, fallback: str, fallback_format: str = "parquet"
) -> tuple[DataFrame, str]:
    """Read the Parquet table at ``primary``, or the raw history at ``fallback`` when
    ``primary`` does not exist.

    Only a missing path triggers the fallback; an existing but unreadable table is an
    error. The raw history is a Parquet table or, with ``fallback_format="csv"``, a
    CSV export read with the declared history schema. Returns the DataFrame and which
    source was used ('cleaned' or 'raw').
    """
    if path_exists(spark, primary):
        df = spark.read.parquet(primary)
        log.info("loaded cleaned history from %s", primary)
        return df, "cleaned"
    log.warning("no cleaned history at %s; reading raw history %s", primary, fallback)
    if fallback_format == "csv":
        return read_csv(spark, fallback), "raw"
    return read_table(spark, fallback), "raw"
