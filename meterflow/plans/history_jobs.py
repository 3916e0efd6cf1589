"""Batch jobs over the reading history (the ``grid_history`` table).

Each job takes a SparkSession and the folder that holds the tables, and returns a
DataFrame. Jobs that also write (cleaned tables, CSV profiles) take an output folder;
without one they write to a fresh folder under the session's checkpoint folder.

Where a job's result can be stated in plain SQL, the statement sits beside it as a
constant named for what it computes; the tests run it in DuckDB over the same tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.electrical import derive_grid_supply, derive_power, derive_reactive_power
from meterflow.functions.values import valid
from meterflow.operators import cleaning, profiles, series
from meterflow.operators.cleaning import Cleaner, CleanerModel
from meterflow.schema import HISTORY_SCHEMA, MEASURED, table_path
from meterflow.sources.history import read_table, read_with_fallback, write_parquet, write_report
from meterflow.workspace import path_exists, table_dir, work_dir

log = logging.getLogger(__name__)

HISTORY = "grid_history"


def history(spark: SparkSession, data_dir: str, declared: bool = True) -> DataFrame:
    """The reading history, read with its declared schema (or the files' own)."""
    return read_table(spark, table_path(data_dir, HISTORY), HISTORY_SCHEMA if declared else None)


def _measured(df: DataFrame) -> DataFrame:
    """reading_id and the 15 measured columns as double."""
    return df.select("reading_id", *[F.col(c).cast("double").alias(c) for c in MEASURED])


def _v(c: str) -> str:
    """SQL for a measured value with NaN as missing."""
    return f"(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END)"


def _round(expr: str, digits: int) -> str:
    """SQL rounding of a double's shortest decimal form, halves away from zero."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 20)), {digits}) AS DOUBLE)"


def _cols(template: str, sep: str = ",\n       ") -> str:
    return sep.join(template.format(c=c, v=_v(c), i=i) for i, c in enumerate(MEASURED))


# --- schema-driven choices -------------------------------------------------


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured numeric columns of the history in schema order, identifiers excluded."""
    cols = cleaning.numeric_columns(history(spark, data_dir, declared=False))
    return spark.createDataFrame(
        [(i + 1, c) for i, c in enumerate(cols)], "position int, column_name string"
    )


# --- cleaning steps --------------------------------------------------------


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measured column with null and NaN replaced by the column's mean."""
    return cleaning.impute_mean(_measured(history(spark, data_dir)), MEASURED)


IMPUTE_MEAN_SQL = f"""
WITH s AS (SELECT {_cols("avg({v}) AS a{i}")} FROM grid_history)
SELECT reading_id,
       {_cols("coalesce({v}, s.a{i}) AS {c}")}
FROM grid_history, s
"""


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measured column clamped to mean ± 3 sample standard deviations."""
    return cleaning.cap_outliers(_measured(history(spark, data_dir)), MEASURED, k=3.0)


CAP_OUTLIERS_SQL = f"""
WITH s AS (SELECT {_cols("avg({v}) AS a{i}, stddev_samp({v}) AS s{i}")} FROM grid_history)
SELECT reading_id,
       {_cols("CASE WHEN s.s{i} IS NULL OR s.s{i} = 0 THEN {v} WHEN {v} < s.a{i} - 3 * s.s{i} THEN s.a{i} - 3 * s.s{i} WHEN {v} > s.a{i} + 3 * s.s{i} THEN s.a{i} + 3 * s.s{i} ELSE {v} END AS {c}")}
FROM grid_history, s
"""


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measured column as z-scores of its mean and sample standard deviation."""
    return cleaning.standardize(_measured(history(spark, data_dir)), MEASURED)


STANDARDIZE_SQL = f"""
WITH s AS (SELECT {_cols("avg({v}) AS a{i}, stddev_samp({v}) AS s{i}")} FROM grid_history)
SELECT reading_id,
       {_cols("({v} - s.a{i}) / CASE WHEN s.s{i} IS NULL OR s.s{i} = 0 THEN 1 ELSE s.s{i} END AS {c}")}
FROM grid_history, s
"""


def fit_cleaner(df: DataFrame, scale: bool = True) -> CleanerModel:
    return Cleaner(inputCols=list(MEASURED), k=3.0, scale=scale).fit(df)


def cleaner_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted fill value, caps and standardizing mean and spread of each column."""
    model = fit_cleaner(history(spark, data_dir))
    return spark.createDataFrame(
        model.statistics(),
        "column_name string, fill_value double, cap_low double, cap_high double, "
        "scale_mean double, scale_stddev double",
    ).select("column_name", "fill_value", "cap_low", "cap_high", "scale_mean", "scale_stddev")


def _cleaner_stats_sql() -> str:
    per_col = []
    for i, c in enumerate(MEASURED):
        per_col.append(
            f"""SELECT '{c}' AS column_name, f.m AS fill_value,
       CASE WHEN f.sd > 0 THEN f.m - 3 * f.sd END AS cap_low,
       CASE WHEN f.sd > 0 THEN f.m + 3 * f.sd END AS cap_high,
       avg(CASE WHEN f.sd > 0 THEN least(greatest(x.v, f.m - 3 * f.sd), f.m + 3 * f.sd) ELSE x.v END) AS scale_mean,
       coalesce(nullif(stddev_samp(CASE WHEN f.sd > 0 THEN least(greatest(x.v, f.m - 3 * f.sd), f.m + 3 * f.sd) ELSE x.v END), 0), 1.0) AS scale_stddev
FROM (SELECT coalesce({_v(c)}, (SELECT avg({_v(c)}) FROM grid_history)) AS v FROM grid_history) x,
     (SELECT avg(v) AS m, stddev_samp(v) AS sd FROM (SELECT coalesce({_v(c)}, (SELECT avg({_v(c)}) FROM grid_history)) AS v FROM grid_history)) f
GROUP BY f.m, f.sd"""
        )
    return "\nUNION ALL\n".join(per_col)


CLEANER_STATISTICS_SQL = _cleaner_stats_sql()


def drop_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows whose load label is present (neither null nor NaN)."""
    return cleaning.drop_unlabelled(history(spark, data_dir), "load_kw")


DROP_UNLABELLED_SQL = "SELECT * FROM grid_history WHERE load_kw IS NOT NULL AND NOT isnan(load_kw)"


def clean_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill, cap and standardize every measured column; write the cleaned table.

    Writes ``table`` (Parquet, replacing earlier output) and ``cleaner`` (the fitted
    statistics, so later jobs can undo the scaling) under ``out_dir``; logs the
    column list and row count; returns the cleaned table as written.
    """
    out_dir = out_dir or table_dir(spark, "cleaned_history", table_path(data_dir, HISTORY))
    raw = history(spark, data_dir)
    log.info("history columns: %s", raw.columns)
    model = fit_cleaner(raw)
    cleaned = model.transform(raw).select(
        "reading_id", "meter_id", "ts", *[F.col(c).cast("double").alias(c) for c in MEASURED]
    )
    write_parquet(cleaned, f"{out_dir}/table", replace=True)
    model.write().overwrite().save(f"{out_dir}/cleaner")
    result = spark.read.parquet(f"{out_dir}/table")
    log.info("cleaned %d rows", result.count())
    return result


def load_with_fallback(spark: SparkSession, cleaned_path: str, raw_path: str) -> DataFrame:
    """One row: which history was read (the cleaned table at ``cleaned_path`` when it
    exists, else the raw table at ``raw_path``) and its row count."""
    df, source = read_with_fallback(spark, cleaned_path, raw_path)
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(source).alias("source"), "rows")


# --- profiles and summaries ------------------------------------------------


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of history rows, every repeated row counted."""
    return profiles.record_count(history(spark, data_dir))


RECORD_COUNT_SQL = "SELECT count(*) AS rows FROM grid_history"


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of every measured column."""
    return cleaning.column_stats(history(spark, data_dir), MEASURED)


COLUMN_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, avg({_v(c)}) AS mean, stddev_samp({_v(c)}) AS stddev FROM grid_history"
    for c in MEASURED
)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed count, mean, sample stddev, min and max of every measured column."""
    return profiles.summary_stats(history(spark, data_dir), MEASURED)


SUMMARY_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({_v(c)}) AS count, avg({_v(c)}) AS mean, "
    f"stddev_samp({_v(c)}) AS stddev, min({_v(c)}) AS min, max({_v(c)}) AS max FROM grid_history"
    for c in MEASURED
)


def _profile_job(spark, data_dir, fn, name, out_dir):
    """Compute a profile once, write it as a headerless CSV, return what was written."""
    result = fn(history(spark, data_dir))
    path = f"{out_dir or work_dir(spark, name)}"
    write_report(result, path)
    return spark.read.schema(result.schema).csv(path)


def hourly_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean power per hour of day over all dates; written as a headerless CSV."""
    return _profile_job(spark, data_dir, profiles.hourly_load, "hourly_load", out_dir)


HOURLY_LOAD_SQL = f"""
SELECT CAST(hour(ts) AS INTEGER) AS hour_of_day, avg({_v('power_kw')}) AS avg_load_kw
FROM grid_history GROUP BY 1
"""


def weekday_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean power per day of week (1 = Sunday); written as a headerless CSV."""
    return _profile_job(spark, data_dir, profiles.weekday_load, "weekday_load", out_dir)


WEEKDAY_LOAD_SQL = f"""
SELECT CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week, avg({_v('power_kw')}) AS avg_load_kw
FROM grid_history GROUP BY 1
"""


def monthly_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean power per calendar month over all years; written as a headerless CSV."""
    return _profile_job(spark, data_dir, profiles.monthly_load, "monthly_load", out_dir)


MONTHLY_LOAD_SQL = f"""
SELECT CAST(month(ts) AS INTEGER) AS month, avg({_v('power_kw')}) AS avg_load_kw
FROM grid_history GROUP BY 1
"""


def _power_cleaner(df: DataFrame) -> CleanerModel:
    return Cleaner(inputCols=["power_kw"], k=3.0, scale=False).fit(df)


def flagship_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average load per hour after filling gaps and capping outliers in power.

    One statistics pass (the caps follow from it), then one grouped pass.
    """
    raw = history(spark, data_dir).select("ts", "power_kw")
    capped = _power_cleaner(raw).transform(raw)
    return capped.groupBy(F.hour("ts").cast("int").alias("hour_of_day")).agg(
        F.round(F.avg("power_kw"), 6).alias("avg_load_kw")
    )


FLAGSHIP_HOURLY_LOAD_SQL = f"""
WITH f AS (SELECT ts, coalesce({_v('power_kw')}, (SELECT avg({_v('power_kw')}) FROM grid_history)) AS x FROM grid_history),
     s AS (SELECT avg(x) AS m, stddev_samp(x) AS sd FROM f),
     c AS (SELECT ts, CASE WHEN s.sd > 0 THEN least(greatest(x, m - 3 * sd), m + 3 * sd) ELSE x END AS x FROM f, s)
SELECT CAST(hour(ts) AS INTEGER) AS hour_of_day, round(avg(x), 6) AS avg_load_kw
FROM c GROUP BY 1
"""


def explore_history(
    spark: SparkSession,
    data_dir: str,
    cleaned_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Load profiles by hour, weekday and month of filled and capped power, in kW.

    Uses the cleaned table written by :func:`clean_history` under ``cleaned_dir``
    when it exists (undoing its standardizing with the saved statistics), and the raw
    history otherwise; logs which was used. Side outputs under ``out_dir``: the
    summary of every measured column, the correlations of power with five factors,
    and each profile as a headerless CSV folder (``profiles/profile=hour`` and so on).
    """
    out_dir = out_dir or work_dir(spark, "explore_history")
    cleaned_dir = cleaned_dir or table_dir(spark, "cleaned_history", table_path(data_dir, HISTORY))
    # The statistics are written last, so a table without them is not finished.
    cleaned = f"{cleaned_dir}/table" if path_exists(spark, f"{cleaned_dir}/cleaner/metadata/_SUCCESS") else f"{cleaned_dir}/none"
    df, source = read_with_fallback(spark, cleaned, table_path(data_dir, HISTORY))
    log.info("exploring %s history", source)
    if source == "cleaned":
        stats = {s["column_name"]: s for s in CleanerModel.load(f"{cleaned_dir}/cleaner").statistics()}
        unscale = {
            c: F.col(c) * F.lit(stats[c]["scale_stddev"]) + F.lit(stats[c]["scale_mean"])
            for c in MEASURED
            if stats[c]["scale_mean"] is not None
        }
        df = df.withColumns(unscale)
    else:
        df = fit_cleaner(df, scale=False).transform(df)
    # Summary and correlations come from one aggregate pass (a single row).
    side = df.agg(
        profiles.summary_array(MEASURED).alias("summary"),
        profiles.correlation_array(df).alias("correlations"),
    ).persist()
    write_report(side.select(F.inline("summary")), f"{out_dir}/summary", header=True)
    write_report(side.select(F.inline("correlations")), f"{out_dir}/correlations", header=True)
    side.unpersist()
    result = profiles.load_profiles(df).persist()
    # One write: a headerless CSV folder per profile (profile=hour, =weekday, =month).
    result.repartition("profile").sortWithinPartitions("bucket").write.mode("overwrite").partitionBy(
        "profile"
    ).csv(f"{out_dir}/profiles")
    return result


EXPLORE_HISTORY_SQL = f"""
WITH f AS (SELECT ts, coalesce({_v('power_kw')}, (SELECT avg({_v('power_kw')}) FROM grid_history)) AS x FROM grid_history),
     s AS (SELECT avg(x) AS m, stddev_samp(x) AS sd FROM f),
     c AS (SELECT ts, CASE WHEN s.sd > 0 THEN least(greatest(x, m - 3 * sd), m + 3 * sd) ELSE x END AS x FROM f, s)
SELECT 'hour' AS profile, CAST(hour(ts) AS INTEGER) AS bucket, avg(x) AS avg_load_kw FROM c GROUP BY 2
UNION ALL
SELECT 'weekday', CAST(dayofweek(ts) + 1 AS INTEGER), avg(x) FROM c GROUP BY 2
UNION ALL
SELECT 'month', CAST(month(ts) AS INTEGER), avg(x) FROM c GROUP BY 2
"""


def load_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of power with temperature, solar, wind, humidity and price."""
    return profiles.load_correlations(history(spark, data_dir), nulls="pairwise")


def _corr_sql(zero: bool) -> str:
    parts = []
    for f in profiles.LOAD_FACTORS:
        if zero:
            x, y = f"coalesce({_v('power_kw')}, 0)", f"coalesce({_v(f)}, 0)"
            parts.append(
                f"SELECT '{f}' AS factor, count(*) AS pairs, "
                f"CASE WHEN stddev_samp({x}) > 0 AND stddev_samp({y}) > 0 THEN corr({x}, {y}) END AS correlation FROM grid_history"
            )
        else:
            x, y = _v("power_kw"), _v(f)
            parts.append(
                f"SELECT '{f}' AS factor, count(*) AS pairs, "
                f"CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN corr(x, y) END AS correlation "
                f"FROM (SELECT {x} AS x, {y} AS y FROM grid_history) WHERE x IS NOT NULL AND y IS NOT NULL"
            )
    return "\nUNION ALL\n".join(parts)


LOAD_CORRELATIONS_SQL = _corr_sql(zero=False)


def load_correlations_zero_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of power with the five factors, a missing value counting as 0.0."""
    return profiles.load_correlations(history(spark, data_dir), nulls="zero")


LOAD_CORRELATIONS_ZERO_NULLS_SQL = _corr_sql(zero=True)


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of power per hour of day."""
    df = history(spark, data_dir).where(F.col("ts").isNotNull())
    q = profiles.approx_quantiles(df, F.hour("ts").cast("int").alias("hour_of_day"), "power_kw")
    return q.select(
        "hour_of_day",
        "values",
        F.col("q")[0].alias("p50_kw"),
        F.col("q")[1].alias("p90_kw"),
        F.col("q")[2].alias("p99_kw"),
    )


def meter_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and mean power per meter and hour of day."""
    df = history(spark, data_dir).where(F.col("ts").isNotNull())
    return df.groupBy("meter_id", F.hour("ts").cast("int").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(valid("power_kw")).alias("avg_load_kw")
    )


METER_HOURLY_LOAD_SQL = f"""
SELECT meter_id, CAST(hour(ts) AS INTEGER) AS hour_of_day, count(*) AS readings,
       avg({_v('power_kw')}) AS avg_load_kw
FROM grid_history WHERE ts IS NOT NULL GROUP BY 1, 2
"""


# --- per-meter state -------------------------------------------------------


def meter_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest reading of each meter (latest time, then highest reading id)."""
    df = history(spark, data_dir).where(F.col("ts").isNotNull())
    return series.latest_per_key(df, ["meter_id"], ["ts", "reading_id"], ["reading_id", "ts", "load_kw"])


METER_LATEST_READING_SQL = """
SELECT meter_id, reading_id, ts, load_kw FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC, reading_id DESC) AS rn
  FROM grid_history WHERE ts IS NOT NULL) WHERE rn = 1
"""


def meter_alert_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert state of each meter from its newest reading."""
    df = history(spark, data_dir)
    return series.alert_status(df, "ts", "load_kw", keys=["meter_id"], tiebreak=["reading_id"])


METER_ALERT_STATUS_SQL = f"""
SELECT meter_id, coalesce({_v('load_kw')}, 0) > 10.0 AS active, coalesce({_v('load_kw')}, 0) AS last_value,
       10.0::DOUBLE AS threshold, ts AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC, reading_id DESC) AS rn
  FROM grid_history WHERE ts IS NOT NULL) WHERE rn = 1
"""


def meter_alert_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings where a meter's load rises above 10 kW after being at or below it."""
    df = history(spark, data_dir).select("meter_id", "reading_id", "ts", "load_kw")
    return series.alert_onsets(df, "ts", "load_kw", keys=["meter_id"], tiebreak=["reading_id"])


METER_ALERT_ONSETS_SQL = f"""
WITH d AS (SELECT DISTINCT meter_id, reading_id, ts, load_kw FROM grid_history WHERE ts IS NOT NULL),
     a AS (SELECT *, coalesce({_v('load_kw')}, 0) > 10.0 AS act FROM d),
     l AS (SELECT *, lag(act) OVER (PARTITION BY meter_id ORDER BY ts, reading_id) AS prev FROM a)
SELECT meter_id, reading_id, ts, load_kw FROM l WHERE act AND NOT coalesce(prev, false)
"""


# Longest interval a reading's power is held for when integrating energy, seconds.
MAX_GAP_SECONDS = 3600


def meter_daily_energy(spark: SparkSession, data_dir: str, max_gap_s: int = MAX_GAP_SECONDS) -> DataFrame:
    """Energy per meter and calendar day, in kWh: the billing view of the history.

    Each reading's power is held until the meter's next reading, for at most
    ``max_gap_s`` seconds (a longer silence is not billed at the last power); the
    energy is counted on the day of the reading. Readings without a usable power
    value, and each meter's last reading, add nothing. Rows with a null time are
    ignored. The next reading is found with one shuffle by (meter, hour), so a busy
    meter is spread over its hours.
    """
    df = history(spark, data_dir).where(F.col("ts").isNotNull()).select("meter_id", "reading_id", "ts", "power_kw")
    paired = series.next_in_series(df, "ts", ["meter_id"], ["reading_id"], F.date_trunc("hour", F.col("ts")))
    gap_us = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("next_ts"))
    # least() skips nulls, so a last reading (no next time) is guarded explicitly.
    held_h = F.when(gap_us.isNotNull(), F.least(gap_us, F.lit(max_gap_s * 1_000_000)) / 3.6e9)
    energy = F.coalesce(valid("power_kw") * held_h, F.lit(0.0))
    return paired.groupBy("meter_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum(energy).alias("energy_kwh")
    )


METER_DAILY_ENERGY_SQL = f"""
WITH r AS (SELECT meter_id, ts, {_v('power_kw')} AS p,
                  lead(ts) OVER (PARTITION BY meter_id ORDER BY ts, reading_id) AS nts
           FROM grid_history WHERE ts IS NOT NULL)
SELECT meter_id, CAST(ts AS DATE) AS day, count(*) AS readings,
       sum(CASE WHEN nts IS NULL OR p IS NULL THEN 0.0
                ELSE p * least(epoch_us(nts) - epoch_us(ts), CAST({MAX_GAP_SECONDS} AS BIGINT) * 1000000) / 3.6e9 END) AS energy_kwh
FROM r GROUP BY 1, 2
"""


# --- derived quantities ----------------------------------------------------


def derive_power_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power in kW from voltage and current, per reading."""
    df = history(spark, data_dir)
    return df.select("reading_id", derive_power("voltage_v", "current_a").alias("derived_power_kw"))


DERIVE_POWER_SQL = f"""
SELECT reading_id, {_round(f"{_v('voltage_v')} * {_v('current_a')} / 1000", 3)} AS derived_power_kw FROM grid_history
"""


def derive_reactive_power_job(spark: SparkSession, data_dir: str, ratio: float = 0.2) -> DataFrame:
    """Reactive power as power times a ratio, per reading."""
    df = history(spark, data_dir)
    return df.select("reading_id", derive_reactive_power("power_kw", ratio).alias("derived_reactive_kvar"))


DERIVE_REACTIVE_POWER_SQL = f"""
SELECT reading_id, {_round(f"{_v('power_kw')} * 0.2", 3)} AS derived_reactive_kvar FROM grid_history
"""


def derive_grid_supply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand left for the grid after solar and wind, never below zero, per reading."""
    df = history(spark, data_dir)
    return df.select(
        "reading_id", derive_grid_supply("power_kw", "solar_kw", "wind_kw").alias("derived_grid_kw")
    )


DERIVE_GRID_SUPPLY_SQL = f"""
SELECT reading_id,
       {_round(f"CASE WHEN {_v('power_kw')} - {_v('solar_kw')} - {_v('wind_kw')} < 0 THEN 0.0 ELSE {_v('power_kw')} - {_v('solar_kw')} - {_v('wind_kw')} END", 2)} AS derived_grid_kw
FROM grid_history
"""


NUMERIC_COLUMNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ordinal_position) AS INTEGER) AS position, column_name
FROM information_schema.columns
WHERE table_name = 'grid_history'
  AND data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'FLOAT', 'DOUBLE')
  AND column_name NOT IN ('reading_id', 'meter_id')
"""


def _clean_history_sql() -> str:
    cols = []
    for c in MEASURED:
        st = f"(SELECT {{f}} FROM st WHERE column_name = '{c}')"
        fill = f"coalesce({_v(c)}, {st.format(f='fill_value')})"
        capped = (
            f"CASE WHEN {st.format(f='cap_low')} IS NULL THEN {fill} "
            f"ELSE least(greatest({fill}, {st.format(f='cap_low')}), {st.format(f='cap_high')}) END"
        )
        cols.append(f"({capped} - {st.format(f='scale_mean')}) / {st.format(f='scale_stddev')} AS {c}")
    return f"""WITH st AS ({CLEANER_STATISTICS_SQL})
SELECT reading_id, meter_id, ts,
       {", ".join(cols)}
FROM grid_history"""


CLEAN_HISTORY_SQL = _clean_history_sql()
