"""Message decoding, flags, timestamps and encoding on made-up messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterflow.functions import electrical
from meterflow.functions.messages import decode_readings, encode_flags, encode_readings, fill_zero
from meterflow.functions.timestamps import format_timestamp, parse_timestamp


def _decode(spark, values):
    # Messages made up for the test, including malformed ones.
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, value binary")
    return {r["id"]: r for r in decode_readings(df, keep=("id",)).collect()}


def test_flags_keep_their_text_and_numbers_accept_only_numbers(spark):
    out = _decode(
        spark,
        [
            b'{"Overload Condition": 1, "Transformer Fault": true, "Voltage (V)": "2.5"}',
            b'{"Overload Condition": 1.0, "Current (A)": 3}',
        ],
    )
    assert out[0]["overload"] == "1" and out[0]["transformer_fault"] == "true"
    assert out[0]["voltage_v"] is None and not out[0]["corrupt"]
    assert out[1]["overload"] == "1.0" and out[1]["current_a"] == 3.0


def test_corrupt_messages(spark):
    out = _decode(
        spark,
        [b"{bad", b"", b"null", b'[{"Voltage (V)": 1}]', b'"text"', b"\xff\xfe{}", b"{}", b'{"Firmware": "x"}',
         b'{"Voltage (V)": null}', b'{"Timestamp": "2026-01-01T00:00:00", "Voltage (V)": 22'],
    )
    for i in range(10):
        assert out[i]["corrupt"], i
        assert out[i]["voltage_v"] is None and out[i]["ts_text"] is None


def test_escaped_field_names_match(spark):
    out = _decode(spark, [b'{"Temperature (\\u00b0C)": 31.5}', '{"Temperature (°C)": 30.0}'.encode()])
    assert out[0]["temperature_c"] == 31.5 and out[1]["temperature_c"] == 30.0


def test_numeric_timestamp_is_not_text(spark):
    out = _decode(spark, [b'{"Timestamp": 12345, "Voltage (V)": 1}'])
    assert out[0]["ts_text"] is None


def test_encode_flags_spellings(spark):
    on = ["1", "Yes", "YES", "True", "true", "Y"]
    off = ["yes", "TRUE", "1.0", "", None, " 1", "Y "]
    df = spark.createDataFrame([(v, v) for v in on + off], "overload string, transformer_fault string")
    got = [r["overload"] for r in encode_flags(df).collect()]
    assert got == [1.0] * len(on) + [0.0] * len(off)


def test_fill_zero_replaces_null_and_nan(spark):
    df = spark.createDataFrame([(None, float("nan"), 2.0)], "a double, b double, c double")
    assert fill_zero(df, ("a", "b", "c")).first().asDict() == {"a": 0.0, "b": 0.0, "c": 2.0}


def test_parse_timestamp_forms(spark):
    texts = ["2024-01-07T01:02:03", "2024-01-07 01:02:03", "2024-01-07T01:02:03.000456", "x", None, "",
             "2024-02-30T01:02:03", "2024-01-07", "2024-01-07T01:02:03Z", "2024-1-7T01:02:03",
             "2024-01-07T01:02:03.1234567"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert got[0] == got[1] == dt.datetime(2024, 1, 7, 1, 2, 3)
    assert got[2] == dt.datetime(2024, 1, 7, 1, 2, 3, 456)
    assert got[3:] == [None] * 8


def test_format_timestamp_keeps_microseconds_only_when_set(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 0, 0, 1),), (dt.datetime(2025, 1, 1, 0, 0, 1, 5),), (None,)], "ts timestamp_ntz"
    )
    assert [r[0] for r in df.select(format_timestamp("ts")).collect()] == [
        "2025-01-01T00:00:01", "2025-01-01T00:00:01.000005", None,
    ]


def test_encode_then_decode_recovers_values(spark):
    from meterflow.schema import FEATURES, HISTORY_SCHEMA

    rows = [
        (1, 7, dt.datetime(2025, 3, 1, 12, 0, 0, 123456), 230.0, 10.0, 2.3, 0.4, 0.9, 1.0, 0.5, 0.8, 1.2, 1, 0,
         30.0, 50.0, 0.1, 2.0),
        (2, 7, None, None, float("nan"), None, None, None, None, None, None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, HISTORY_SCHEMA)
    encoded = df.select("reading_id", encode_readings(df).cast("binary").alias("value"))
    decoded = encode_flags(decode_readings(encoded, keep=("reading_id",))).orderBy("reading_id").collect()
    first = decoded[0]
    assert parse_timestamp(F.lit(first["ts_text"])) is not None
    assert first["ts_text"] == "2025-03-01T12:00:00.123456"
    for i, c in enumerate(FEATURES):
        assert first[c] == float(rows[0][3 + i]), c
    assert decoded[1]["corrupt"]


def test_derived_quantities(spark):
    df = spark.createDataFrame(
        [(230.0, 10.0, 2.0, 3.0, 1.0), (230.0, None, 5.0, 1.0, 1.0), (None, 1.0, None, 1.0, 1.0)],
        "v double, a double, p double, s double, w double",
    )
    out = df.select(
        electrical.derive_power("v", "a").alias("kw"),
        electrical.derive_grid_supply("p", "s", "w").alias("grid"),
        electrical.derive_reactive_power("p", 0.2).alias("kvar"),
        F.round(F.lit(2.675), 2).alias("r"),
    ).collect()
    assert [r["kw"] for r in out] == [2.3, None, None]
    assert [r["grid"] for r in out] == [0.0, 3.0, None]
    assert [r["kvar"] for r in out] == [0.4, 1.0, None]
    assert out[0]["r"] == 2.68


def test_only_whole_json_objects_are_readings(spark):
    # Made-up messages: each breaks the format in one way.
    good = '{"Voltage (V)": 230.5, "Timestamp": "2026-01-05T00:00:00"}'
    texts = [good, f" {good} ", good + " garbage", good + good, "{'Voltage (V)': 1}", good + "]", good + "}", f"[{good}]", '"{}"', "{}", "", "5"]
    df = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "i int, value binary")
    found = {r["i"]: r["corrupt"] for r in decode_readings(df, keep=("i",)).collect()}
    assert [i for i, corrupt in sorted(found.items()) if not corrupt] == [0, 1]


def test_fields_of_an_unexpected_type(spark):
    # Made-up messages with fields of types that no meter sends.
    texts = [
        '{"Timestamp": true, "Overload Condition": {"a": 1}, "Transformer Fault": [1], "Voltage (V)": 1}',
        '{"Timestamp": {"a": 1}, "Overload Condition": "{x}", "Transformer Fault": 1.0, "Voltage (V)": "1"}',
        '{"Timestamp": "2026-01-05T00:00:00\\n", "Overload Condition": true, "Voltage (V)": true}',
    ]
    df = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "i int, value binary")
    rows = decode_readings(df, keep=("i",)).withColumn("ts", parse_timestamp("ts_text")).orderBy("i").collect()
    assert [(r["ts_text"], r["overload"], r["transformer_fault"], r["voltage_v"]) for r in rows] == [
        (None, None, None, 1.0),
        (None, "{x}", "1.0", None),
        ("2026-01-05T00:00:00\n", "true", None, None),
    ]
    assert [r["ts"] for r in rows] == [None] * 3
