"""Jobs about single meters and about how the history changes over time."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.messages import meter_of_key
from meterflow.functions.values import zero_if_missing
from meterflow.operators import daily_stats, model, monitor, series
from meterflow.operators.episodes import overload_episodes as episodes
from meterflow.operators.gaps import fill_gaps
from meterflow.operators.load_groups import day_profiles, group_profiles
from meterflow.operators.monthly_models import fit_monthly_models
from meterflow.plans.history_jobs import history
from meterflow.plans.message_jobs import DECODED_CTE, topic
from meterflow.plans.model_jobs import registered_model
from meterflow.plans.prediction_jobs import prediction_rows
from meterflow.plans.stream_jobs import ONCE, run_to_end
from meterflow.schema import ALERT_THRESHOLD_KW, FEATURES, MEASURED, table_path
from meterflow.sources.history import write_report
from meterflow.sources.topic import read_topic_stream
from meterflow.streaming import balance
from meterflow.workspace import work_dir

log = logging.getLogger(__name__)


def meter_recent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 200 readings of each meter, numbered from the oldest to the newest."""
    rows = history(spark, data_dir).where("ts IS NOT NULL").select("meter_id", "reading_id", "ts", "load_kw")
    once = rows.dropDuplicates(["meter_id", "reading_id"])
    newest = series.latest_n(once, ["ts", "reading_id"], 200, keys=["meter_id"])
    return newest.select("meter_id", "position", "reading_id", "ts", "load_kw")


METER_RECENT_READINGS_SQL = """
WITH d AS (SELECT DISTINCT meter_id, reading_id, ts, load_kw FROM grid_history WHERE ts IS NOT NULL),
     r AS (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC, reading_id DESC) AS rn FROM d)
SELECT meter_id, CAST(row_number() OVER (PARTITION BY meter_id ORDER BY ts, reading_id) AS INTEGER) AS position,
       reading_id, ts, load_kw FROM r WHERE rn <= 200
"""


def overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every overload of every meter from start to end, with its peak load and energy."""
    return episodes(history(spark, data_dir), "ts", "load_kw", "reading_id", ["meter_id"])


OVERLOAD_EPISODES_SQL = """
WITH d AS (SELECT DISTINCT meter_id, reading_id, ts, CASE WHEN NOT isnan(load_kw) THEN load_kw END AS load_kw
           FROM grid_history WHERE ts IS NOT NULL),
a AS (SELECT *, coalesce(load_kw, 0) > 10.0 AS act,
             least(coalesce(epoch_us(lead(ts) OVER w) - epoch_us(ts), 3600000000), 3600000000) / 3.6e9 AS held,
             row_number() OVER w AS n
      FROM d WINDOW w AS (PARTITION BY meter_id ORDER BY ts, reading_id)),
g AS (SELECT *, n - row_number() OVER (PARTITION BY meter_id ORDER BY ts, reading_id) AS run FROM a WHERE act)
SELECT meter_id, arg_min(reading_id, n) AS start_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings,
       max(load_kw) AS peak_kw, sum(load_kw * held) AS energy_kwh
FROM g GROUP BY meter_id, run
"""


def fill_gaps_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measured column with its gaps filled from the meter's readings around them."""
    rows = history(spark, data_dir).select("meter_id", "reading_id", "ts", *MEASURED)
    return fill_gaps(rows, MEASURED, "ts", "reading_id", ["meter_id"]).select("reading_id", *MEASURED)


def monthly_load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load model fitted on each month separately."""
    return fit_monthly_models(history(spark, data_dir))


def rolling_column_stats(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every measured column over the 30 days up to each day.

    The summaries of single days are kept in ``store``; days that are there already are not
    read again.
    """
    store = store or work_dir(spark, "day_summaries")
    daily_stats.add_days(history(spark, data_dir), store, MEASURED)
    return daily_stats.rolling_stats(spark, store)


def meter_load_groups(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The meters in ``k`` groups by the shape of their day, for tariffs and load planning."""
    rows = history(spark, data_dir).select("meter_id", "reading_id", "ts", "power_kw")
    rows = rows.where("ts IS NOT NULL AND power_kw IS NOT NULL AND NOT isnan(power_kw)")
    once = rows.dropDuplicates(["meter_id", "reading_id"])
    return group_profiles(day_profiles(once, ["meter_id"], "ts", "power_kw"), k).drop("profile")


def silent_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known meters that have sent nothing in the 24 hours before the newest message."""
    known = history(spark, data_dir).groupBy("meter_id").agg(F.max("ts").alias("last_reading"))
    received = topic(spark, data_dir).groupBy(meter_of_key(F.col("msg_key").cast("string")).alias("meter_id"))
    received = received.agg(F.max("received_at").alias("last_received"))
    now = topic(spark, data_dir).agg(F.unix_micros(F.max("received_at"))).first()[0]
    a_day_ago = F.timestamp_micros(F.lit(now).cast("long") - 24 * 3600 * 1_000_000)
    silent = F.col("last_received").isNull() | (F.col("last_received") <= a_day_ago)
    return known.join(received, "meter_id", "left").where(silent).select("meter_id", "last_received", "last_reading")


SILENT_METERS_SQL = """
WITH k AS (SELECT meter_id, max(ts) AS last_reading FROM grid_history GROUP BY 1),
     r AS (SELECT try(decode(msg_key)) AS key, max(received_at) AS last_received FROM meter_topic GROUP BY 1)
SELECT meter_id, last_received, last_reading FROM k LEFT JOIN r ON key = 'MTR-' || CAST(meter_id AS VARCHAR)
WHERE last_received IS NULL OR last_received <= (SELECT max(received_at) FROM meter_topic) - INTERVAL 24 HOURS
"""


def rescore_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All stored predictions scored again by the present model, and the alerts that changes.

    The stored files are only read. The number of alerts raised and cleared is logged and
    written to ``out_dir/changes``.
    """
    out_dir = out_dir or work_dir(spark, "rescored")
    kept = monitor.dedup_predictions(prediction_rows(spark, data_dir), (*FEATURES, "predicted_load_kw"))
    kept = kept.withColumnRenamed("predicted_load_kw", "old_load_kw")
    scored = model.predict_load(kept, registered_model(spark, data_dir), "new_load_kw")
    old, new = (zero_if_missing(c) > ALERT_THRESHOLD_KW for c in ("old_load_kw", "new_load_kw"))
    change = F.when(new & ~old, "raised").when(old & ~new, "cleared").otherwise("none")
    scored.select("ts", "old_load_kw", "new_load_kw", change.alias("alert_change")).write.parquet(f"{out_dir}/rows")
    result = spark.read.parquet(f"{out_dir}/rows")
    changes = {r["alert_change"]: r["count"] for r in result.groupBy("alert_change").count().collect()}
    log.info("alerts raised: %d, cleared: %d", changes.get("raised", 0), changes.get("cleared", 0))
    counts = [(name, changes.get(name, 0)) for name in ("raised", "cleared", "none")]
    write_report(spark.createDataFrame(counts, "alert_change string, predictions bigint"), f"{out_dir}/changes", header=True)
    return result


def live_supply_balance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean power, solar, wind and grid supply per clock hour of the message stream."""
    out_dir = out_dir or work_dir(spark, "supply_balance")
    stream = read_topic_stream(spark, table_path(data_dir, "meter_topic"))
    run_to_end(balance.follow_supply(stream, f"{out_dir}/readings", f"{out_dir}/checkpoint", ONCE))
    return balance.read_balance(spark, f"{out_dir}/readings")


LIVE_SUPPLY_BALANCE_SQL = f"""WITH {DECODED_CTE},
f AS (SELECT *, kafka_offset = min(kafka_offset) OVER (PARTITION BY kafka_partition, msg_key, value) AS first FROM d)
SELECT CAST(date_trunc('hour', ts) AS TIMESTAMP) AS hour_start, count(*) AS readings,
       {", ".join(f"avg(CASE WHEN NOT isnan({c}) THEN {c} END) AS avg_{c}" for c in balance.SUPPLY)}
FROM f WHERE first AND NOT corrupt AND ts IS NOT NULL GROUP BY 1"""
