"""Live reading messages: JSON bytes on the wire ↔ typed reading columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.timestamps import format_timestamp, parse_timestamp
from meterflow.functions.values import STRICT_JSON, col_of, one_json_value, valid
from meterflow.schema import (
    FEATURES,
    FLAG_TRUE_VALUES,
    FLAGS,
    MEASURED_FEATURES,
    wire,
)

MESSAGE_FIELDS: tuple[str, ...] = ("ts",) + FEATURES

# Every field read as text: tells which fields are present and keeps flags as sent.
_RAW_SCHEMA = T.StructType(
    [T.StructField(wire(c), T.StringType()) for c in MESSAGE_FIELDS]
    + [T.StructField("_corrupt_record", T.StringType())]
)

# Measured fields read as JSON numbers only; text gives null.
_NUMBER_SCHEMA = T.StructType([T.StructField(wire(c), T.DoubleType()) for c in MEASURED_FEATURES])


def message_text(value: str | Column) -> Column:
    """Message bytes as UTF-8 text, or null when the bytes are not valid UTF-8."""
    text = col_of(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def decode_readings(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode JSON messages into ``corrupt``, ``ts_text`` and the 14 feature columns.

    A message is corrupt when its bytes are not UTF-8, it is not one JSON object, or
    none of the 15 known fields is present with a non-null value; every decoded field
    of a corrupt message is null. Known fields are matched by exact name (JSON escapes
    in names are decoded first) and unknown fields are ignored. The twelve measured
    fields accept JSON numbers only. The two flags keep their text: a string as is, a
    number as text, a boolean as ``true``/``false``, a list or object gives null. ``ts_text`` is the Timestamp
    when it is a string. Columns in ``keep`` pass through.
    """
    # Each step runs inside a one-row generator, so that its result is computed once: later
    # expressions and filters would otherwise copy it and parse the JSON again.
    df = df.select(*keep, F.explode(F.array(one_json_value(message_text(value)))).alias("_whole"))
    df = df.select(*keep, F.explode(F.array(F.when(F.col("_whole").startswith("{"), F.col("_whole")))).alias("_text"))
    text = F.col("_text")
    tree = F.try_parse_json(text)
    kinds = [F.schema_of_variant(F.try_variant_get(tree, f'$["{wire(c)}"]', "variant")).alias(c) for c in ("ts", *FLAGS)]
    raw = F.from_json(text, _RAW_SCHEMA, STRICT_JSON)
    num = F.from_json(text, _NUMBER_SCHEMA, STRICT_JSON)
    parsed = F.inline(F.array(F.struct(raw.alias("_raw"), num.alias("_num"), F.struct(*kinds).alias("_kind"))))
    staged = df.select(*keep, parsed)
    present = [F.col("_raw").getField(wire(c)).isNotNull() for c in MESSAGE_FIELDS]
    any_present = present[0]
    for p in present[1:]:
        any_present = any_present | p
    corrupt = (
        F.col("_raw").isNull()
        | F.col("_raw._corrupt_record").isNotNull()
        | ~any_present
    )
    ok = ~F.col("corrupt")
    ts_raw = F.col("_raw").getField(wire("ts"))
    out = [F.when(ok & F.col("_kind.ts").eqNullSafe("STRING"), ts_raw).alias("ts_text")]
    for c in FEATURES:
        if c in FLAGS:
            nested = F.coalesce(F.col(f"_kind.{c}").rlike("^(OBJECT|ARRAY)"), F.lit(False))
            out.append(F.when(ok & ~nested, F.col("_raw").getField(wire(c))).alias(c))
        else:
            out.append(F.when(ok, F.col("_num").getField(wire(c))).alias(c))
    return staged.withColumn("corrupt", F.coalesce(corrupt, F.lit(True))).select(
        *keep, "corrupt", *out
    )


def flag_value(c: str | Column) -> Column:
    """1.0 when the flag text is exactly one of the 'on' spellings, else 0.0."""
    return F.when(col_of(c).isin(*FLAG_TRUE_VALUES), F.lit(1.0)).otherwise(F.lit(0.0))


def encode_flags(df: DataFrame, cols: tuple[str, ...] = FLAGS) -> DataFrame:
    """Replace the text flags by 1.0 / 0.0 (case and white space matter)."""
    return df.withColumns({c: flag_value(c) for c in cols})


def fill_zero(df: DataFrame, cols: tuple[str, ...] = FEATURES) -> DataFrame:
    """Replace null and NaN in ``cols`` by 0.0, as the original scorer did."""
    return df.withColumns({c: F.coalesce(valid(c), F.lit(0.0)) for c in cols})


def encode_readings(df: DataFrame, ts: str = "ts") -> Column:
    """One JSON object per row, with wire names; null and NaN fields are left out.

    The timestamp is written as 'YYYY-MM-DDTHH:MM:SS' with '.ffffff' only when the
    microseconds are not zero; features are JSON numbers.
    """
    fields = [format_timestamp(ts).alias(wire("ts"))]
    for c in FEATURES:
        x = F.col(c)
        if c in FLAGS:
            fields.append(x.alias(wire(c)))
        else:
            fields.append(valid(x).alias(wire(c)))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def meter_key(meter_id: str | Column) -> Column:
    """The message key of a meter: 'MTR-' and the meter id digits."""
    return F.concat(F.lit("MTR-"), col_of(meter_id).cast("string"))


def meter_of_key(key: str | Column) -> Column:
    """The meter id in a message key: the inverse of :func:`meter_key`, null for other keys."""
    digits = F.regexp_extract(col_of(key), r"^MTR-(0|[1-9][0-9]*)\z", 1)
    return digits.try_cast("bigint")


def decode_topic(df: DataFrame) -> DataFrame:
    """Decode landed topic records: offset, key text, corrupt mark, parsed time, fields.

    Output: ``kafka_offset``, ``meter_key``, ``corrupt``, ``ts_text``, ``ts`` and the
    14 feature columns as decoded (flags still text).
    """
    keep = ("kafka_offset", "kafka_partition", "received_at", "meter_key")
    staged = df.withColumn("meter_key", F.col("msg_key").cast("string"))
    decoded = decode_readings(staged, "value", keep=keep)
    return decoded.withColumn("ts", parse_timestamp("ts_text"))
