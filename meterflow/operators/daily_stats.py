"""Statistics over the days up to each day, from stored summaries of single days.

A day's summary holds, per column, the count, mean, sum of squared deviations, bounds and a
quantile sketch. Summaries merge, so the readings of a day are read once, when it is added.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.values import valid
from meterflow.operators.cleaning import select_columns
from meterflow.workspace import path_exists

log = logging.getLogger(__name__)

#: Size of a sketch: ranks are off by about 0.4 % of the values.
SKETCH_SIZE = 800


def summarize_days(df: DataFrame, cols: Sequence[str], ts: str = "ts") -> DataFrame:
    """One row per calendar day and column: day, column_name, n, mean, m2, low, high, sketch.

    A day without ``ts`` column is an error; other missing columns are left out with a
    warning. Missing values are null and NaN.
    """
    missing = [c for c in cols if c not in df.columns]
    if missing:
        log.warning("columns not summarized, for they are missing: %s", missing)
    present = [c for c in cols if c not in missing]
    rows = select_columns(df, [ts], cols).where(F.col(ts).isNotNull())
    one = lambda c: F.struct(
        F.lit(c).alias("column_name"),
        F.count(valid(c)).alias("n"),
        F.avg(valid(c)).alias("mean"),
        (F.var_pop(valid(c)) * F.count(valid(c))).alias("m2"),
        F.min(valid(c)).alias("low"),
        F.max(valid(c)).alias("high"),
        F.kll_sketch_agg_double(valid(c), SKETCH_SIZE).alias("sketch"),
    )
    days = rows.groupBy(F.to_date(ts).alias("day")).agg(F.array(*map(one, present)).alias("s"))
    return days.select("day", F.inline("s"))


def add_days(df: DataFrame, store: str, cols: Sequence[str], ts: str = "ts") -> None:
    """Add the days of ``df`` that ``store`` does not hold yet, reading only their readings."""
    if ts not in df.columns:
        raise ValueError(f"missing required columns: ['{ts}']")
    spark = df.sparkSession
    if path_exists(spark, store):
        newest = spark.read.parquet(store).agg(F.max("day")).first()[0]
        if newest is not None:
            df = df.where(F.col(ts) >= F.date_add(F.lit(newest), 1).cast("timestamp_ntz"))
    summarize_days(df, cols, ts).write.mode("append").parquet(store)


def rolling_stats(spark: SparkSession, store: str, days: int = 30) -> DataFrame:
    """Statistics of every column over each stored day and the ``days`` - 1 before it.

    Columns: day, column_name, count, mean, stddev (of a sample), min, max and median, which
    is approximate. At most ``days`` summaries meet in one group.
    """
    stored = spark.read.parquet(store)
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    windows = stored.select("*", ahead).withColumn("day", F.date_add("day", F.col("ahead")))
    present = stored.select("day").distinct()
    windows = windows.join(F.broadcast(present), "day", "left_semi")  # one row per calendar day
    used = F.when(F.col("n") > 0, F.struct("n", "mean", "m2"))
    merged = windows.groupBy("day", "column_name").agg(
        F.sum("n").alias("count"),
        F.array_sort(F.collect_list(used)).alias("parts"),
        F.min("low").alias("min"),
        F.max("high").alias("max"),
        F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("sketch")), SKETCH_SIZE).alias("sketch"),
    )
    total = F.col("count")
    # Means are averaged around the lowest value, so that equal values have exactly that mean.
    shift = F.aggregate("parts", F.lit(0.0), lambda s, p: s + p["n"] * (p["mean"] - F.col("min"))) / total
    merged = merged.withColumn("mean", F.when(total > 0, F.col("min") + shift))
    spread = F.aggregate("parts", F.lit(0.0), lambda s, p: s + p["m2"] + p["n"] * F.pow(p["mean"] - F.col("mean"), 2))
    return merged.select(
        "day",
        "column_name",
        "count",
        "mean",
        F.when(total > 1, F.sqrt(spread / (total - 1))).alias("stddev"),
        "min",
        "max",
        F.when(total > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5))).alias("median"),
    )
