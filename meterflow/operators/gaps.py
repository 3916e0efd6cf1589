"""Filling missing measurements from the same meter's readings before and after them.

A meter's readings are sorted together. Only those of a meter with very many are looked up
day by day: what a day does not know itself comes from the days before and after it, through
one row per meter and day. So no task sorts a very long series, a gap may be longer than a
day, and the many meters with few readings a day need no rows but their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.values import valid
from meterflow.operators.cleaning import column_moments


#: Readings of a meter above which its days are sorted separately.
LONG_SERIES = 100_000
#: Rows that a task sorts on average, at most.
ROWS_PER_TASK = 100_000


def fill_gaps(
    df: DataFrame, cols: Sequence[str], ts: str, row_id: str, keys: Sequence[str], long_series: int = LONG_SERIES
) -> DataFrame:
    """Replace null and NaN in ``cols`` (as double) by values between their neighbours in time.

    A missing value takes the one known at its own time (of several, that with the highest
    ``row_id``); else it lies on the line between the nearest known values before and after
    it, however far away; else it takes the only one there is. Values still missing, and
    those of rows without a time, take the column's mean. All rows and other columns stay.
    Series of more than ``long_series`` rows are sorted by the day.
    """
    keys, names = list(keys), range(len(cols))
    moments = column_moments(df, cols)
    means = {c: F.lit(moments[c]["mean"]).cast("double") for c in cols}
    known = lambda c, sign: F.when(
        valid(c).isNotNull(), F.struct(F.col(ts).alias("ts"), (sign * F.col(row_id)).alias("id"), valid(c).alias("v"))
    )
    timed = df.where(F.col(ts).isNotNull())
    # Few, as each stands for more than long_series rows. The other series have no days.
    long = timed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > long_series)
    timed = timed.join(F.broadcast(long), keys, "left")
    timed = timed.withColumn("_day", F.when(F.col("_rows").isNotNull(), F.to_date(ts))).drop("_rows")

    days = timed.where("_day IS NOT NULL").groupBy(*keys, "_day").agg(
        *[F.max(known(c, 1)).alias(f"_last{i}") for i, c in enumerate(cols)],
        *[F.min(known(c, -1)).alias(f"_first{i}") for i, c in enumerate(cols)],
    )
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*keys).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        *keys,
        "_day",
        *[F.max(f"_last{i}").over(earlier).alias(f"_earlier{i}") for i in names],
        *[F.min(f"_first{i}").over(later).alias(f"_later{i}") for i in names],
    )

    # The default frame takes in all rows of the same time.
    up_to = Window.partitionBy(*keys, "_day").orderBy(ts)
    from_on = Window.partitionBy(*keys, "_day").orderBy(F.desc(ts))
    # Dealt out here, so that rows move without the points that the windows compare. These make
    # rows several times wider, so tasks are counted by rows, not by the bytes that move.
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), moments[cols[0]]["n"] // ROWS_PER_TASK)
    near = timed.repartition(tasks, *keys, "_day").select(
        "*",
        *[F.max(known(c, 1)).over(up_to).alias(f"_before{i}") for i, c in enumerate(cols)],
        *[F.min(known(c, -1)).over(from_on).alias(f"_after{i}") for i, c in enumerate(cols)],
    )
    joined = near.join(days, [*keys, "_day"], "left")

    def filled(i: int, c: str):
        a, b = F.coalesce(f"_before{i}", f"_earlier{i}"), F.coalesce(f"_after{i}", f"_later{i}")
        passed = F.timestamp_diff("MICROSECOND", a["ts"], F.col(ts))
        whole = F.timestamp_diff("MICROSECOND", a["ts"], b["ts"])
        between = F.when(passed == 0, a["v"]).otherwise(a["v"] + (b["v"] - a["v"]) * (passed / whole))
        return F.coalesce(valid(c), between, a["v"], b["v"], means[c])

    columns = lambda value: [value[c].alias(c) if c in value else F.col(c) for c in df.columns]
    untimed = df.where(F.col(ts).isNull()).select(*columns({c: F.coalesce(valid(c), means[c]) for c in cols}))
    return joined.select(*columns({c: filled(i, c) for i, c in enumerate(cols)})).unionByName(untimed)
