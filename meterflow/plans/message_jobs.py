"""Batch jobs over the landed live topic (the ``meter_topic`` table)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.messages import decode_topic, encode_flags, encode_readings, fill_zero, meter_key
from meterflow.functions.messages import decode_readings
from meterflow.functions.timestamps import parse_timestamp
from meterflow.operators import series
from meterflow.operators.batches import union_batches as stack
from meterflow.operators.drift import compare_distributions
from meterflow.plans.history_jobs import history
from meterflow.plans.model_jobs import registered_model
from meterflow.functions.timestamps import ISO_TIMESTAMP_PATTERN
from meterflow.schema import FEATURES, FLAGS, LABEL, table_path, wire
from meterflow.sources.history import write_parquet, write_report
from meterflow.sources.topic import publish, read_topic
from meterflow.streaming.scoring import SCORED_COLUMNS, score_messages
from meterflow.workspace import work_dir

log = logging.getLogger(__name__)

TOPIC = "meter_topic"


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic."""
    return read_topic(spark, table_path(data_dir, TOPIC))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record decoded into typed reading fields, corrupt ones marked."""
    decoded = decode_topic(topic(spark, data_dir))
    return decoded.select("kafka_offset", "meter_key", "corrupt", "ts_text", *FEATURES)


def parse_message_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's text timestamp and its parsed value (null when unparseable)."""
    return decode_topic(topic(spark, data_dir)).select("kafka_offset", "ts_text", "ts")


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-corrupt decoded records with flags as 1.0 / 0.0."""
    return encode_flags(decode_topic(topic(spark, data_dir)).where(~F.col("corrupt")))


def encode_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two condition flags of each non-corrupt record as 1.0 or 0.0."""
    return _readings(spark, data_dir).select("kafka_offset", *FLAGS)


def fill_zero_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14 features of each non-corrupt record, missing ones replaced by 0.0."""
    return fill_zero(_readings(spark, data_dir)).select("kafka_offset", *FEATURES)


def validate_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify each record as 'ok', 'no_time' or 'corrupt' and mark redeliveries.

    A redelivery is a record whose partition, key and bytes equal those of an earlier
    offset. Messages are decoded once, into one narrow row per record with a digest of
    its key and bytes; only corrupt records keep their bytes. The first offset of each
    digest is found with a partial aggregate and joined back, so a message delivered
    very many times never gathers in one window. Side outputs under ``out_dir``: the
    quarantine table (corrupt records as received) and the counts per status.
    """
    out_dir = out_dir or work_dir(spark, "validate_messages")
    records = topic(spark, data_dir)
    key = F.coalesce(F.concat(F.lit("key "), F.hex("msg_key"), F.lit(" ")), F.lit("none ")).cast("binary")
    staged = records.select(
        "kafka_offset",
        "kafka_partition",
        F.sha2(F.concat(key, F.col("value")), 256).alias("digest"),
        F.struct(*records.columns).alias("record"),
        "value",
    )
    decoded = decode_readings(staged, "value", keep=("kafka_offset", "kafka_partition", "digest", "record"))
    no_time = parse_timestamp("ts_text").isNull()
    status = F.when(F.col("corrupt"), "corrupt").when(no_time, "no_time").otherwise("ok")
    narrow = decoded.select(
        "kafka_offset",
        "kafka_partition",
        "digest",
        status.alias("status"),
        F.when(F.col("corrupt"), F.col("record")).alias("record"),
    )
    write_parquet(narrow, f"{out_dir}/records")
    narrow = spark.read.parquet(f"{out_dir}/records")
    firsts = narrow.groupBy("kafka_partition", "digest").agg(F.min("kafka_offset").alias("first_offset"))
    classified = narrow.join(firsts, ["kafka_partition", "digest"]).select(
        "kafka_offset", "status", (F.col("kafka_offset") > F.col("first_offset")).alias("redelivered")
    )
    write_parquet(classified, f"{out_dir}/status")
    write_parquet(narrow.where("status = 'corrupt'").select("record.*"), f"{out_dir}/quarantine")
    result = spark.read.parquet(f"{out_dir}/status")
    write_report(result.groupBy("status").count(), f"{out_dir}/status_counts", header=True)
    return result


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per meter key and parsed time: the one that arrived last."""
    readings = decode_topic(topic(spark, data_dir)).where(~F.col("corrupt") & F.col("ts").isNotNull())
    return series.latest_per_key(readings, ["meter_key", "ts"], ["received_at", "kafka_offset"], ["kafka_offset"])


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows and decoded live readings stacked by column name, duplicates kept."""
    hist = history(spark, data_dir).withColumns({c: F.col(c).cast("double") for c in FLAGS})
    live = _readings(spark, data_dir).select("kafka_offset", "meter_key", "ts", *FEATURES)
    stacked = stack(hist, live)
    return stacked.select("reading_id", "meter_id", "kafka_offset", "meter_key", "ts", *FEATURES, LABEL)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the features of live messages lie from those the load model learned from."""
    return compare_distributions(history(spark, data_dir), _readings(spark, data_dir), FEATURES)


def encode_history(df: DataFrame) -> DataFrame:
    """History rows as live messages: (reading_id, msg_key, value)."""
    return df.select(
        "reading_id",
        meter_key("meter_id").alias("msg_key"),
        encode_readings(df).alias("value"),
    )


def publish_readings(spark: SparkSession, data_dir: str, sink: dict | str | None = None) -> DataFrame:
    """History rows as live-format JSON messages keyed by meter, published to ``sink``
    (Kafka options, or a folder of JSON Lines; a fresh folder by default)."""
    messages = encode_history(history(spark, data_dir))
    publish(messages.select(F.col("msg_key").alias("key"), "value"), sink or work_dir(spark, "published_readings"))
    return messages


def encode_decode_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows encoded as messages and decoded again."""
    messages = encode_history(history(spark, data_dir))
    as_bytes = messages.withColumn("value", F.col("value").cast("binary"))
    decoded = encode_flags(decode_readings(as_bytes, "value", keep=("reading_id", "msg_key")))
    return decoded.select(
        "reading_id",
        F.col("msg_key").alias("meter_key"),
        parse_timestamp("ts_text").alias("ts"),
        *FEATURES,
    )


def score_messages_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted load of every landed non-corrupt message, with the trained model."""
    model = registered_model(spark, data_dir)
    return score_messages(topic(spark, data_dir), model).select(*SCORED_COLUMNS)


def message_to_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's rises of predicted load above 10 kW, from scored live messages."""
    scored = score_messages_batch(spark, data_dir)
    onsets = series.alert_onsets(
        scored, "ts", "predicted_load_kw", keys=["meter_key"], tiebreak=["kafka_offset"]
    )
    return onsets.select("meter_key", "ts", "kafka_offset", "predicted_load_kw")


def scored_meter_alert_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current alert state of each meter from its newest scored live message.

    The per-meter form of the monitor's alert status: for every meter key (messages
    without a key form one series) the newest message with a parsed time, ties broken
    by the higher offset; ``active`` when its predicted load is above 10 kW.
    """
    scored = score_messages_batch(spark, data_dir)
    return series.alert_status(
        scored, "ts", "predicted_load_kw", keys=["meter_key"], tiebreak=["kafka_offset"]
    )


LATE_AFTER_SECONDS = 60


def late_message_report(spark: SparkSession, data_dir: str, late_after_s: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per hour of receipt: how many readings arrived late, early, and the worst delay.

    Over non-corrupt records with a parsed time, delay = receive time − reading time
    in whole seconds (the reading time is UTC). ``late`` counts delays above
    ``late_after_s``, ``ahead`` counts readings stamped after their receipt. The report
    sizes how long a stream must wait for stragglers. One partial aggregate.
    """
    readings = decode_topic(topic(spark, data_dir)).where(~F.col("corrupt") & F.col("ts").isNotNull())
    received = F.unix_timestamp("received_at")
    delay = received - F.unix_timestamp("ts")
    hour = F.timestamp_seconds(F.floor(received / 3600) * 3600).alias("receive_hour")
    return readings.groupBy(hour).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(delay > late_after_s, 1)).alias("late"),
        F.count(F.when(delay < 0, 1)).alias("ahead"),
        F.max(delay).alias("max_delay_s"),
    )


def _decoded_cte() -> str:
    """SQL common table expression ``d``: topic records decoded as by ``decode_topic``."""
    fields = ("ts",) + FEATURES
    present = " OR ".join(
        f"coalesce(json_type(txt, '$.\"{wire(c)}\"'), 'NULL') <> 'NULL'" for c in fields
    )
    cols = []
    for c in FEATURES:
        path = f"'$.\"{wire(c)}\"'"
        if c in FLAGS:
            cols.append(f"CASE WHEN NOT corrupt THEN json_extract_string(txt, {path}) END AS {c}")
        else:
            cols.append(
                f"CASE WHEN NOT corrupt AND json_type(txt, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
                f"THEN CAST(json_extract(txt, {path}) AS DOUBLE) END AS {c}"
            )
    ts_text = (
        "CASE WHEN NOT corrupt AND json_type(txt, '$.Timestamp') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        "THEN json_extract_string(txt, '$.Timestamp') END"
    )
    return f"""
t0 AS (SELECT kafka_offset, kafka_partition, received_at, msg_key, value,
              try(decode(msg_key)) AS meter_key, try(decode(value)) AS raw FROM meter_topic),
t AS (SELECT *, CASE WHEN json_valid(raw) THEN raw END AS txt FROM t0),
c AS (SELECT *, NOT coalesce(json_type(txt) = 'OBJECT' AND ({present}), false) AS corrupt FROM t),
d AS (SELECT kafka_offset, kafka_partition, received_at, msg_key, value, meter_key, corrupt,
             {ts_text} AS ts_text,
             CASE WHEN regexp_matches({ts_text}, '{ISO_TIMESTAMP_PATTERN}') THEN try_cast({ts_text} AS TIMESTAMP) END AS ts,
             {", ".join(cols)}
      FROM c)"""


DECODED_CTE = _decoded_cte()
_FLAG_SQL = "CASE WHEN {c} IN ('1', 'Yes', 'YES', 'True', 'true', 'Y') THEN 1.0 ELSE 0.0 END"

DECODE_MESSAGES_SQL = f"""WITH {DECODED_CTE}
SELECT kafka_offset, meter_key, corrupt, ts_text, {", ".join(FEATURES)} FROM d"""

PARSE_MESSAGE_TIMESTAMPS_SQL = f"""WITH {DECODED_CTE}
SELECT kafka_offset, ts_text, ts FROM d"""

ENCODE_FLAGS_SQL = f"""WITH {DECODED_CTE}
SELECT kafka_offset, {", ".join(_FLAG_SQL.format(c=c) + f" AS {c}" for c in FLAGS)} FROM d WHERE NOT corrupt"""

FILL_ZERO_FEATURES_SQL = f"""WITH {DECODED_CTE}
SELECT kafka_offset, {", ".join(
    (_FLAG_SQL.format(c=c) if c in FLAGS else f"coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, 0.0)") + f" AS {c}"
    for c in FEATURES)}
FROM d WHERE NOT corrupt"""

VALIDATE_MESSAGES_SQL = f"""WITH {DECODED_CTE}
SELECT kafka_offset,
       CASE WHEN corrupt THEN 'corrupt' WHEN ts IS NULL THEN 'no_time' ELSE 'ok' END AS status,
       kafka_offset > min(kafka_offset) OVER (PARTITION BY kafka_partition, msg_key, value) AS redelivered
FROM d"""

DEDUP_MESSAGES_SQL = f"""WITH {DECODED_CTE}
SELECT meter_key, ts, kafka_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_key, ts ORDER BY received_at DESC, kafka_offset DESC) AS rn
  FROM d WHERE NOT corrupt AND ts IS NOT NULL) WHERE rn = 1"""

UNION_BATCHES_SQL = f"""WITH {DECODED_CTE}
SELECT reading_id, meter_id, NULL::BIGINT AS kafka_offset, NULL::VARCHAR AS meter_key, ts,
       {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FEATURES)}, load_kw FROM grid_history
UNION ALL
SELECT NULL, NULL, kafka_offset, meter_key, ts,
       {", ".join(_FLAG_SQL.format(c=c) if c in FLAGS else c for c in FEATURES)}, NULL FROM d WHERE NOT corrupt"""

STREAM_HOURLY_LOAD_SQL = f"""WITH {DECODED_CTE}
SELECT CAST(hour(ts) AS INTEGER) AS hour_of_day, count(*) AS messages,
       avg(CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END) AS avg_power_kw
FROM d WHERE NOT corrupt AND ts IS NOT NULL GROUP BY 1"""

# Decoding the encoded history gives back every value (null and NaN as missing,
# missing flags as 0.0), the time to the microsecond, and the meter's key.
ENCODE_DECODE_ROUNDTRIP_SQL = (
    "SELECT reading_id, 'MTR-' || CAST(meter_id AS VARCHAR) AS meter_key, ts, "
    + ", ".join(
        f"CAST(coalesce({c}, 0) AS DOUBLE) AS {c}" if c in FLAGS
        else f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
        for c in FEATURES
    )
    + " FROM grid_history"
)

LATE_MESSAGE_REPORT_SQL = f"""WITH {DECODED_CTE},
x AS (SELECT CAST(floor(epoch_us(received_at) / 1000000) AS BIGINT) AS r,
             CAST(floor(epoch_us(received_at) / 1000000) AS BIGINT) - CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS delay
      FROM d WHERE NOT corrupt AND ts IS NOT NULL)
SELECT to_timestamp(CAST(floor(r / 3600) * 3600 AS BIGINT)) AS receive_hour, count(*) AS messages,
       count(*) FILTER (WHERE delay > {LATE_AFTER_SECONDS}) AS late, count(*) FILTER (WHERE delay < 0) AS ahead,
       max(delay) AS max_delay_s
FROM x GROUP BY 1"""

_VALID_FEATURES = ", ".join(f"CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END AS {c}" for c in FEATURES)
_LIVE_FEATURES = ", ".join(_FLAG_SQL.format(c=c) + f" AS {c}" if c in FLAGS else c for c in FEATURES)
_PAIRS = " UNION ALL ".join(f"SELECT '{c}' AS feature, side, CAST({c} AS DOUBLE) AS v FROM s" for c in FEATURES)

FEATURE_DRIFT_SQL = f"""WITH {DECODED_CTE},
s AS (SELECT 'h' AS side, {_VALID_FEATURES} FROM grid_history
      UNION ALL SELECT 'l', {_LIVE_FEATURES} FROM d WHERE NOT corrupt),
p AS ({_PAIRS}),
f AS (SELECT feature,
             avg(CASE WHEN v IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE side = 'h') AS history_missing,
             avg(CASE WHEN v IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE side = 'l') AS live_missing,
             avg(v) FILTER (WHERE side = 'h') AS history_mean, avg(v) FILTER (WHERE side = 'l') AS live_mean,
             count(v) FILTER (WHERE side = 'h') AS nh, count(v) FILTER (WHERE side = 'l') AS nl
      FROM p GROUP BY 1),
upto AS (SELECT DISTINCT feature, v, count(*) FILTER (WHERE side = 'h') OVER w AS h, count(*) FILTER (WHERE side = 'l') OVER w AS l
      FROM p WHERE v IS NOT NULL WINDOW w AS (PARTITION BY feature ORDER BY v RANGE UNBOUNDED PRECEDING))
SELECT feature, any_value(history_missing) AS history_missing, any_value(live_missing) AS live_missing,
       any_value(history_mean) AS history_mean, any_value(live_mean) AS live_mean,
       max(CASE WHEN nh > 0 AND nl > 0 THEN abs(h / nh - l / nl) END) AS distribution_gap
FROM f LEFT JOIN upto USING (feature) GROUP BY feature"""

_METER_SQL = "try_cast(nullif(regexp_extract(meter_key, '^MTR-(0|[1-9][0-9]*)$', 1), '') AS BIGINT)"

LIVE_READINGS_TABLE_SQL = f"""WITH {DECODED_CTE}
SELECT meter_id, ts, kafka_offset, {_LIVE_FEATURES} FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, ts ORDER BY received_at DESC, kafka_offset DESC) AS rn
  FROM (SELECT *, {_METER_SQL} AS meter_id FROM d)
  WHERE NOT corrupt AND ts IS NOT NULL AND meter_id IS NOT NULL) WHERE rn = 1"""

UNUSUAL_LIVE_POWER_SQL = f"""WITH {DECODED_CTE},
r AS (SELECT reading_id, meter_id, max(CASE WHEN NOT isnan(power_kw) THEN power_kw END) AS power_kw
      FROM grid_history GROUP BY ALL),
u AS (SELECT meter_id, avg(power_kw) AS m, stddev_samp(power_kw) AS s FROM r GROUP BY 1
      HAVING min(power_kw) < max(power_kw)),
l AS (SELECT kafka_offset, {_METER_SQL} AS meter_id, ts, power_kw FROM d WHERE NOT corrupt)
SELECT kafka_offset, meter_id, ts, power_kw, m AS usual_kw, (power_kw - m) / s AS deviations
FROM l JOIN u USING (meter_id) WHERE power_kw < m - 3 * s OR power_kw > m + 3 * s"""
