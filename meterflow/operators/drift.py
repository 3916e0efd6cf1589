"""Comparing the distributions of the same columns in two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.values import valid
from meterflow.workspace import work_dir


def _values(df: DataFrame, cols: Sequence[str], history: int) -> DataFrame:
    """One row per row and column of ``df``: the feature's name, its value, and its side."""
    pairs = [F.struct(F.lit(c).alias("feature"), valid(c).alias("value")) for c in cols]
    return df.select(F.inline(F.array(*pairs)), F.lit(history).alias("h"), F.lit(1 - history).alias("l"))


def compare_distributions(history: DataFrame, live: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: missing shares, means, and the largest distribution gap.

    The gap is the two-sample Kolmogorov-Smirnov statistic: the largest difference, over
    all x, between the shares of values up to x. It is exact. Both tables are reduced to
    counts per distinct value inside each task; these counts are then dealt out by ranges
    of values, and a range's running counts start from the sums of the ranges before it,
    so no column is sorted in one task. Null and NaN are missing; a figure without the
    values it needs is null.
    """
    spark = history.sparkSession
    values = _values(history, cols, 1).unionAll(_values(live, cols, 0))
    counts = values.groupBy("feature", "value").agg(F.sum("h").alias("h"), F.sum("l").alias("l"))
    ranges = counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id())
    # Written, so that sums and running counts see the same ranges.
    path = work_dir(spark, "value-counts")
    ranges.write.parquet(path)
    counts = spark.read.parquet(path)

    present = F.col("value").isNotNull()
    figures = []
    for side, name in (("h", "history"), ("l", "live")):
        known = F.sum(F.when(present, F.col(side)))
        figures += [
            F.try_divide(F.coalesce(F.sum(F.when(~present, F.col(side))), F.lit(0)), F.sum(side)).alias(f"{name}_missing"),
            F.try_divide(F.sum(F.when(F.col(side) > 0, F.col("value") * F.col(side))), known).alias(f"{name}_mean"),
            F.when(known > 0, known).alias(f"{side}_all"),
        ]
    totals = counts.groupBy("feature").agg(*figures)

    before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.where(present).groupBy("feature", "part").agg(F.sum("h").alias("h"), F.sum("l").alias("l"))
    starts = sums.select("feature", "part", *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_start") for s in "hl"])
    upto = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = counts.where(present).select("feature", "part", *[F.sum(s).over(upto).alias(s) for s in "hl"])
    share = {s: (F.col(s) + F.col(f"{s}_start")) / F.col(f"{s}_all") for s in "hl"}
    gaps = (
        running.join(starts, ["feature", "part"])
        .join(totals.select("feature", "h_all", "l_all"), "feature")
        .groupBy("feature")
        .agg(F.max(F.abs(share["h"] - share["l"])).alias("distribution_gap"))
    )
    named = spark.createDataFrame([(c,) for c in cols], "feature string")
    return named.join(totals, "feature", "left").join(gaps, "feature", "left").select(
        "feature", "history_missing", "live_missing", "history_mean", "live_mean", "distribution_gap"
    )
