"""Aggregations over readings: counts, summaries, calendar load profiles, correlations.

All are partial-plus-final aggregates: each task combines its rows before the
shuffle, so a hot meter or a busy hour costs no more than any other key.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.values import clamp, valid

CALENDAR_BUCKETS = {
    "hour": F.hour,
    "weekday": F.dayofweek,  # 1 = Sunday … 7 = Saturday
    "month": F.month,
}

LOAD_FACTORS: tuple[str, ...] = (
    "temperature_c",
    "solar_kw",
    "wind_kw",
    "humidity_pct",
    "price_usd_kwh",
)


def record_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows, every repeated row counted."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def _summary_struct(c: str) -> Column:
    v = valid(c)
    return F.struct(
        F.lit(c).alias("column_name"),
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def summary_array(cols: Sequence[str]) -> Column:
    """Aggregate expression: an array of per-column summary structs."""
    return F.array(*[_summary_struct(c) for c in cols])


def summary_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Typed summary per column: count, mean, sample stddev, min and max of valid values.

    One aggregate pass, reshaped to one row per column with ``inline``.
    """
    return df.agg(summary_array(cols).alias("s")).select(F.inline("s"))


def calendar_load(
    df: DataFrame,
    ts: str,
    load: str,
    bucket: str,
    bucket_name: str | None = None,
    value_name: str = "avg_load_kw",
) -> DataFrame:
    """Mean of ``load`` per calendar bucket of ``ts`` ('hour', 'weekday' or 'month').

    All dates are pooled; null and NaN loads are ignored; rows with a null ``ts`` form
    one bucket with a null key; empty buckets give no row. Ordered by bucket.
    """
    key = CALENDAR_BUCKETS[bucket](F.col(ts)).cast("int").alias(bucket_name or bucket)
    return (
        df.groupBy(key)
        .agg(F.avg(valid(load)).alias(value_name))
        .orderBy(F.col(bucket_name or bucket).asc_nulls_last())
    )


def hourly_load(df: DataFrame, ts: str = "ts", load: str = "power_kw") -> DataFrame:
    return calendar_load(df, ts, load, "hour", "hour_of_day")


def weekday_load(df: DataFrame, ts: str = "ts", load: str = "power_kw") -> DataFrame:
    return calendar_load(df, ts, load, "weekday", "day_of_week")


def monthly_load(df: DataFrame, ts: str = "ts", load: str = "power_kw") -> DataFrame:
    return calendar_load(df, ts, load, "month", "month")


def load_profiles(df: DataFrame, ts: str = "ts", load: str = "power_kw") -> DataFrame:
    """Hour, weekday and month profiles in one pass, as (profile, bucket, avg_load_kw).

    The three groupings run as grouping sets over a single scan; ``grouping_id``
    tells which profile a row belongs to, so a null-time bucket stays distinct from
    the rolled-up columns.
    """
    staged = df.select(
        F.hour(ts).cast("int").alias("b_hour"),
        F.dayofweek(ts).cast("int").alias("b_weekday"),
        F.month(ts).cast("int").alias("b_month"),
        valid(load).alias("x"),
    )
    agg = staged.groupingSets(
        [["b_hour"], ["b_weekday"], ["b_month"]], "b_hour", "b_weekday", "b_month"
    ).agg(F.avg("x").alias("avg_load_kw"), F.grouping_id().alias("gid"))
    # grouping_id bit order follows the grouping columns: hour, weekday, month.
    profile = (
        F.when(F.col("gid") == 3, "hour").when(F.col("gid") == 5, "weekday").otherwise("month")
    )
    bucket = F.when(F.col("gid") == 3, F.col("b_hour")).when(
        F.col("gid") == 5, F.col("b_weekday")
    ).otherwise(F.col("b_month"))
    return agg.select(
        profile.alias("profile"), bucket.alias("bucket"), "avg_load_kw"
    )


def _pair_corr(x: Column, y: Column) -> tuple[Column, Column]:
    """Pearson r and pair count over rows where both are present.

    Built from ``covar_samp`` and ``stddev_samp`` with ``try_divide`` so a constant
    side or fewer than two pairs give null instead of an error.
    """
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    r = F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
    # Clamp rounding excess into [-1, 1]; a null r stays null.
    r = F.when(F.count(xs) >= 2, clamp(r, -1.0, 1.0))
    return r, F.count(xs)


def load_correlations(
    df: DataFrame,
    load: str = "power_kw",
    factors: Sequence[str] = LOAD_FACTORS,
    nulls: str = "pairwise",
) -> DataFrame:
    """Pearson r of ``load`` with each factor, one row per factor, in one pass.

    ``nulls="pairwise"`` uses complete pairs only (null and NaN are missing);
    ``nulls="zero"`` counts a missing value as 0.0 over all rows. A factor whose
    column is absent is skipped with a warning.
    """
    return df.agg(correlation_array(df, load, factors, nulls).alias("s")).select(F.inline("s"))


def correlation_array(
    df: DataFrame,
    load: str = "power_kw",
    factors: Sequence[str] = LOAD_FACTORS,
    nulls: str = "pairwise",
) -> Column:
    """Aggregate expression: an array of (factor, pairs, correlation) structs."""
    present = [f for f in factors if f in df.columns]
    for f in factors:
        if f not in df.columns:
            warnings.warn(f"correlation skipped: column {f!r} is absent", stacklevel=3)
    if nulls not in ("pairwise", "zero"):
        raise ValueError("nulls must be 'pairwise' or 'zero'")

    def side(c: str) -> Column:
        return valid(c) if nulls == "pairwise" else F.coalesce(valid(c), F.lit(0.0))

    parts = []
    for f in present:
        r, n = _pair_corr(side(load), side(f))
        parts.append(F.struct(F.lit(f).alias("factor"), n.alias("pairs"), r.alias("correlation")))
    return F.array(*parts)


def approx_quantiles(
    df: DataFrame,
    group: Column,
    value: str,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of ``value`` per group with a mergeable sketch.

    Rank error is at most n / ``accuracy``; the sketch merges across tasks, so a hot
    group is summarised without ever being gathered in one place.
    """
    v = valid(value)
    return (
        df.where(v.isNotNull())
        .groupBy(group)
        .agg(
            F.count(F.lit(1)).alias("values"),
            F.percentile_approx(v, list(quantiles), accuracy).alias("q"),
        )
    )
