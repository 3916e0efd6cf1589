"""Groups of meters whose use of power over the day has a similar shape."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.values import valid

log = logging.getLogger(__name__)

#: Profiles are compared to this many decimals, so that equal shapes of different height are equal.
DECIMALS = 9


def day_profiles(df: DataFrame, keys: Sequence[str], ts: str, load: str) -> DataFrame:
    """One row per key with its ``profile``: the mean load of each hour of the day over the
    mean of all its rows, 1.0 for hours without rows.

    Rows without time or load are ignored, and keys whose mean is not positive and finite
    left out.
    """
    rows = df.select(*keys, F.hour(ts).alias("hour"), valid(load).alias("load")).dropna(subset=["hour", "load"])
    hours = [F.avg(F.when(F.col("hour") == h, F.col("load"))) for h in range(24)]
    means = rows.groupBy(*keys).agg(F.avg("load").alias("mean"), F.array(*hours).alias("hours"))
    means = means.where((F.col("mean") > 0) & (F.col("mean") < float("inf")))
    share = lambda hour: F.coalesce(F.round(hour / F.col("mean"), DECIMALS), F.lit(1.0))
    return means.select(*keys, F.transform("hours", share).alias("profile"))


def group_profiles(profiles: DataFrame, k: int = 4, seed: int = 1, attempts: int = 10) -> DataFrame:
    """``profiles`` with ``group_id``, from 1 to ``k``, and ``distance`` to the group's centre.

    k-means; the centre is the mean of the members' profiles. There are fewer groups only
    when there are fewer different profiles. A start that leaves a group empty is given up
    for another, of at most ``attempts``.
    """
    rows = profiles.withColumn("features", array_to_vector("profile")).persist()
    wanted = rows.select("profile").distinct().limit(k).count()
    if wanted < 2:
        return rows.select(*profiles.columns, F.lit(1).alias("group_id"), F.lit(0.0).alias("distance"))
    for attempt in range(attempts):
        means = KMeans(k=wanted, seed=seed + attempt, initSteps=10, maxIter=300, tol=1e-9, predictionCol="group")
        grouped = means.fit(rows).transform(rows)
        centres = grouped.groupBy("group").agg(vector_to_array(Summarizer.mean(F.col("features"))).alias("centre"))
        found = centres.collect()  # at most k rows
        if len(found) == wanted:
            break
        log.warning("%d of %d groups have members; starting again", len(found), wanted)
    numbered = [(r["group"], i, r["centre"]) for i, r in enumerate(found, 1)]
    centres = profiles.sparkSession.createDataFrame(numbered, "group int, group_id int, centre array<double>")
    squares = F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))
    return grouped.join(F.broadcast(centres), "group").select(*profiles.columns, "group_id", distance.alias("distance"))
