"""Ordered operations on reading and prediction series.

A series is the rows of one key (a meter, or the whole table when ``keys`` is
empty) in time order. Nothing here sorts a whole series in one task: ordered work is
split into time buckets per key, and what crosses a bucket edge is settled from the
first and last row of each bucket only. Latest-row and top-n operators reduce inside
each task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.values import zero_if_missing
from meterflow.schema import ALERT_THRESHOLD_KW
from meterflow.workspace import checkpoint_root


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    arrival: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """One row per key: the ``values`` of the row that arrived last.

    Arrival is ordered by the ``arrival`` columns, compared left to right. Built as a
    ``max_by`` aggregate, which combines partially inside each task before the
    shuffle, so a key holding a third of the rows is reduced where it lies.
    """
    picked = F.max_by(F.struct(*values), F.struct(*arrival)).alias("_w")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def active_flag(load: str | Column, threshold: float = ALERT_THRESHOLD_KW) -> Column:
    """Whether a load is above the threshold; a null or NaN load counts as 0.0."""
    return zero_if_missing(load) > F.lit(threshold)


def bucket_edges(df: DataFrame, flag: str, keys: Sequence[str], order: Sequence[str], bucket: Column) -> DataFrame:
    """The rows that tell where ``flag`` rises: of each series and bucket the first row, the
    last row and those that are on after a row that is off.

    Adds ``_series``, ``_bucket`` and ``_at`` (what rows are grouped and ordered by),
    ``_prev`` (the flag of the row before in the bucket, null for the first) and
    ``_is_last``. Buckets are independent: when rows are added to one, only its own result
    changes.
    """
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    marked = df.withColumn("_bucket", bucket).select(
        "*",
        F.lag(flag).over(within).alias("_prev"),
        F.lead(F.lit(True)).over(within).isNull().alias("_is_last"),
    )
    edges = marked.where(F.col("_prev").isNull() | F.col("_is_last") | (F.col(flag) & ~F.col("_prev")))
    # Named only here, after the shuffle: all uses of the result then share that shuffle.
    return edges.withColumns({"_series": F.struct(*keys) if keys else F.lit(0), "_at": F.struct(*order)})


def join_edges(edges: DataFrame, flag: str) -> DataFrame:
    """The rises of every series from its :func:`bucket_edges`, buckets in order.

    A rise inside a bucket is known there. The first row of a bucket looks at the last row
    of the series' bucket before it; a series starts with the flag off.
    """
    first_row = F.col("_prev").isNull()
    inner = edges.where(~first_row & F.col(flag) & ~F.col("_prev"))
    # Equal rows may be the first and the last of a bucket: the first comes first.
    per_series = Window.partitionBy("_series").orderBy("_bucket", "_at", F.col("_prev").isNotNull())
    ends = edges.where(first_row | F.col("_is_last")).withColumn("_before", F.lag(flag).over(per_series))
    at_edge = ends.where(first_row & F.col(flag) & ~F.coalesce(F.col("_before"), F.lit(False)))
    return inner.unionByName(at_edge.drop("_before")).drop("_series", "_bucket", "_at", "_prev", "_is_last")


def rising_edges(
    df: DataFrame,
    flag: str,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Rows where ``flag`` is true and the previous row of the same series is not.

    The series of each key is ordered by ``order`` (which must be a total order within
    the key, led by time). ``bucket`` must not decrease along that order (for example
    the hour of the time).

    The rows are shuffled once, by (key, bucket), and ordered within each bucket, so
    a busy key is spread over many tasks. Only the first and last row of every bucket are
    then ordered per key, to look across bucket edges. Both parts read the same shuffle
    output; there is no join. Null keys form their own series.
    """
    return join_edges(bucket_edges(df, flag, keys, order, bucket), flag)


def next_in_series(
    df: DataFrame,
    ts: str,
    keys: Sequence[str],
    tiebreak: Sequence[str],
    bucket: Column,
    output: str = "next_ts",
) -> DataFrame:
    """Add the time of the next row of the same series (null for the series' last row).

    Rows are shuffled once, by (key, bucket), and ordered within each bucket; only
    the last row of each bucket looks across the bucket edge, through the first and
    last rows of every bucket ordered per key (two rows per bucket). Both parts read
    the same shuffle output. ``bucket`` must not decrease along (ts, tiebreak).
    """
    order = [ts, *tiebreak]
    staged = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    marked = staged.select(
        "*",
        F.lead(ts).over(within).alias("_next"),
        F.lag(F.lit(True)).over(within).isNull().alias("_is_first"),
    )
    last_row = F.col("_next").isNull() & F.lit(True)
    inner = marked.where(F.col("_next").isNotNull()).withColumn(output, F.col("_next"))
    edges = marked.where(F.col("_is_first") | F.col("_next").isNull())
    per_key = Window.partitionBy(*keys).orderBy("_bucket", *order, F.col("_is_first").desc())
    crossing = edges.withColumn(output, F.lead(ts).over(per_key)).where(last_row)
    helpers = ["_bucket", "_next", "_is_first"]
    return inner.drop(*helpers).unionByName(crossing.drop(*helpers))


def alert_onsets(
    df: DataFrame,
    ts: str,
    load: str,
    keys: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    threshold: float = ALERT_THRESHOLD_KW,
    bucket: str = "hour",
) -> DataFrame:
    """Rows where the load rises above ``threshold`` after being at or below it.

    A series starts inactive, so a first row above the threshold is an onset; a
    sustained overload is one onset and a load at or below the threshold re-arms.
    Rows with a null time are ignored. ``tiebreak`` columns order rows of equal time.
    """
    rows = df.where(F.col(ts).isNotNull()).withColumn("_active", active_flag(load, threshold))
    edges = rising_edges(rows, "_active", keys, [ts, *tiebreak], F.date_trunc(bucket, F.col(ts)))
    return edges.drop("_active")


def alert_status(
    df: DataFrame,
    ts: str,
    load: str,
    keys: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    threshold: float = ALERT_THRESHOLD_KW,
) -> DataFrame:
    """Alert state from the newest row: active, last_value, threshold, updated_at.

    ``last_value`` is the newest load, 0.0 when null or NaN; ``active`` is
    ``last_value > threshold``. Without keys the result is always one row, the
    initial inactive state when there is no row. Rows with a null time are ignored.
    """
    rows = df.where(F.col(ts).isNotNull())
    newest = F.max_by(F.struct(zero_if_missing(load).alias("v"), F.col(ts).alias("t")), F.struct(ts, *tiebreak))
    agg = rows.groupBy(*keys).agg(newest.alias("_n"))
    last_value = F.coalesce(F.col("_n.v"), F.lit(0.0))
    return agg.select(
        *keys,
        (last_value > F.lit(threshold)).alias("active"),
        last_value.alias("last_value"),
        F.lit(float(threshold)).alias("threshold"),
        F.col("_n.t").alias("updated_at"),
    )


def time_order(ts: str, text: str, tiebreak: Sequence[str] = ()) -> list[Column]:
    """Sort order by parsed time, unparseable (null) times last, then by the original
    text (null last), then by ``tiebreak`` columns."""
    return [F.col(ts).asc_nulls_last(), F.col(text).asc_nulls_last(), *[F.col(c).asc() for c in tiebreak]]


def sort_by_time(df: DataFrame, ts: str, text: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Rows in :func:`time_order`, keeping the original text (a range-partitioned sort)."""
    return df.orderBy(*time_order(ts, text, tiebreak))


def latest_n(
    df: DataFrame, order: Sequence[str], n: int, position: str = "position", keys: Sequence[str] = ()
) -> DataFrame:
    """The newest ``n`` rows by ``order``, numbered 1 (oldest kept) to n (newest); with
    ``keys``, those of each key.

    Every task keeps its own newest n rows (of each key) before anything is merged, so the
    busiest key sends at most n rows per task. ``order`` should be a total order.
    """
    newest_first = [F.col(c).desc() for c in order]
    if not keys:
        newest = df.orderBy(*newest_first).limit(n)
        w = Window.orderBy(*[F.col(c).asc() for c in order])
        return newest.withColumn(position, F.row_number().over(w)).orderBy(position)
    per_key = Window.partitionBy(*keys)
    kept = df.withColumn(position, F.row_number().over(per_key.orderBy(*newest_first))).where(F.col(position) <= n)
    return kept.withColumn(position, (F.count(F.lit(1)).over(per_key) - F.col(position) + 1).cast("int"))


def number_rows(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Number all rows 1, 2, … in ``order`` (which must be a total order).

    The rows are range-partitioned and sorted; each row's number is the count of rows
    in earlier partitions plus its place in its own partition. The sorted rows are
    checkpointed first so the counts and the numbering see the same partitions; only
    one count per partition reaches the driver-side plan, as a broadcast of bounded
    size.
    """
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    checkpoint_root(df.sparkSession)
    pinned = sorted_rows.checkpoint(eager=True)
    counts = pinned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        pinned.join(F.broadcast(offsets), "_pid")
        .withColumn(position, F.col("_off") + local + F.lit(1))
        .drop("_pid", "_mid", "_off")
    )
