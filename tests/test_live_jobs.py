"""Live readings table, unusual power, scored monitor, drift and backtest; made-up readings."""

from __future__ import annotations

import datetime as dt
import json
import random
import statistics

import pytest
from pyspark.sql import functions as F

from meterflow.operators import model as lm
from meterflow.operators.drift import compare_distributions
from meterflow.schema import TOPIC_SCHEMA, wire
from meterflow.sources.topic import read_topic_stream
from meterflow.streaming.days import DayTable
from meterflow.streaming import monitor_view, readings, unusual

ONCE = {"availableNow": True}
START = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def _record(offset: int, meter: str | None, ts: str | None, power: float | None, received: int | None = None):
    message = {wire("power_kw"): power, wire("ts"): ts, wire("voltage_v"): 230.0}
    value = json.dumps({k: v for k, v in message.items() if v is not None}).encode()
    at = START + dt.timedelta(seconds=offset if received is None else received)
    return offset, 0, at, meter.encode() if meter else None, value


def _land(spark, folder, rows):
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))


def test_readings_table_does_not_depend_on_batches_or_restarts(spark, tmp_path):
    draw = random.Random(3)
    records = []
    for i in range(120):
        ts = f"2026-01-0{draw.randint(1, 4)}T00:00:0{draw.randint(0, 5)}"
        key = draw.choice(["MTR-1", "MTR-2", "MTR-2", "MTR-007", None])
        records.append(_record(i, key, ts if i % 11 else "soon", None if i % 5 == 0 else float(i), draw.randint(0, 50)))
    records.append((120, 0, START, b"MTR-1", b"{bad"))

    expected, aside = {}, {}
    for offset, _, received, key, value in records:
        message = json.loads(value) if value != b"{bad" else None
        if message is None:
            aside[offset] = "corrupt"
        elif key not in (b"MTR-1", b"MTR-2"):
            aside[offset] = "no meter"
        elif message["Timestamp"] == "soon":
            aside[offset] = "no time"
        else:
            place = int(key[4:]), dt.datetime.fromisoformat(message["Timestamp"])
            row = received, offset, message.get(wire("power_kw"))
            expected[place] = max(expected.get(place, row), row, key=lambda r: r[:2])

    topic, table, quarantine = tmp_path / "topic", str(tmp_path / "table"), str(tmp_path / "quarantine")
    for part in (records[:50], records[50:80], records[80:]):
        _land(spark, topic, part)
        stream = read_topic_stream(spark, str(topic), max_files_per_trigger=1)
        readings.maintain_readings(stream, table, quarantine, str(tmp_path / "ckpt"), ONCE).awaitTermination()
    # A batch that is delivered again changes nothing.
    kept = DayTable(spark, table, readings._SCHEMA)
    readings.merge_batch(spark.createDataFrame(records[:9], TOPIC_SCHEMA), kept, quarantine, 0)
    found = {(r["meter_id"], r["ts"]): (r["kafka_offset"], r["power_kw"]) for r in readings.read_readings(spark, table).collect()}
    assert found == {place: row[1:] for place, row in expected.items()}
    kept_aside = spark.read.parquet(quarantine).collect()
    assert {r["kafka_offset"]: r["reason"] for r in kept_aside} == aside and len(kept_aside) == len(aside)


def test_unusual_power_is_judged_by_the_meters_own_past(spark):
    past = [(i, 1, 1.0 + i % 3) for i in range(30)] + [(i, 2, 5.0) for i in range(30, 40)] + [(40, 3, float("nan"))]
    usual = unusual.usual_power(spark.createDataFrame(past + past[:7], "reading_id long, meter_id long, power_kw double"))
    values = [p for _, m, p in past if m == 1]
    mean, spread = statistics.mean(values), statistics.stdev(values)
    sent = [("MTR-1", 2.0), ("MTR-1", mean + 3.1 * spread), ("MTR-1", -9.0), ("MTR-1", None), ("MTR-2", 50.0), ("MTR-3", 1.0), (None, 1.0)]
    topic = spark.createDataFrame([_record(i, k, None, p) for i, (k, p) in enumerate(sent)], TOPIC_SCHEMA)
    rows = {r["kafka_offset"]: r for r in unusual.judge_power(topic, usual).collect()}
    assert {i: r["verdict"] for i, r in rows.items()} == {
        1: "unusual", 2: "unusual", 3: "unjudged", 4: "unjudged", 5: "unjudged", 6: "unjudged"
    }
    assert rows[1]["deviations"] == pytest.approx(3.1) and rows[2]["usual_kw"] == pytest.approx(mean)


def test_scored_view_keeps_the_last_received_prediction_per_time(spark, tmp_path):
    schema = "ts timestamp_ntz, predicted_load_kw double, received_at timestamp, kafka_offset long"
    draw, day = random.Random(5), dt.datetime(2026, 1, 1)
    rows = [(day + dt.timedelta(minutes=draw.randint(0, 30)), float(i), START + dt.timedelta(seconds=draw.randint(0, 9)), i) for i in range(90)]
    rows.append((None, 1.0, START, 90))
    best = {}
    for row in rows[:-1]:
        best[row[0]] = max(best.get(row[0], row), row, key=lambda r: r[2:])
    expected = [(i + 1, ts, best[ts][3]) for i, ts in enumerate(sorted(best)[-20:])]
    folder, view = str(tmp_path / "scored"), str(tmp_path / "view")
    for at in range(0, len(rows), 30):
        spark.createDataFrame(rows[at : at + 30], schema).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(schema).parquet(folder)
        monitor_view.recent_scored(stream, view, str(tmp_path / "ckpt"), 20, ONCE).awaitTermination()
    seen = monitor_view.read_view(spark, view, columns=("ts", "kafka_offset")).collect()
    assert [tuple(r) for r in seen] == expected


def test_distribution_gap_equals_brute_force(spark):
    draw = random.Random(7)
    left = [(draw.choice([None, float("nan"), -0.0, 0.0, 1.0, draw.gauss(0, 2)]), None) for _ in range(300)]
    right = [(draw.choice([None, 0.0, 2.0, draw.gauss(1, 2)]), 1.0) for _ in range(200)]
    frames = [spark.createDataFrame(x, "a double, b double") for x in (left, right)]
    rows = {r["feature"]: r for r in compare_distributions(*frames, ["a", "b"]).collect()}
    l, r = ([v for v, _ in x if v is not None and v == v] for x in (left, right))
    gap = max(abs(sum(v <= x for v in l) / len(l) - sum(v <= x for v in r) / len(r)) for x in l + r)
    assert rows["a"]["distribution_gap"] == pytest.approx(gap)
    assert rows["a"]["history_missing"] == pytest.approx(1 - len(l) / 300)
    assert rows["a"]["live_mean"] == pytest.approx(statistics.mean(r))
    assert tuple(rows["b"])[1:] == (1.0, 0.0, None, 1.0, None)
    same = compare_distributions(frames[0], frames[0], ["a"]).first()
    assert same["distribution_gap"] == 0.0
    none = frames[0].limit(0)
    assert tuple(compare_distributions(none, none, ["a"]).first()) == ("a", None, None, None, None, None)


def test_backtest_trains_on_earlier_months_only(spark):
    draw = random.Random(9)
    rows = []
    for month, n in ((1, 6), (2, 40), (4, 50), (5, 1)):
        for _ in range(n):
            x = draw.gauss(0, 1)
            load = 2.0 if month == 1 else 3 * x + draw.gauss(0, 0.1)
            rows.append((dt.datetime(2025, month, draw.randint(1, 28)), x, 1.0, None, load))
    df = spark.createDataFrame(rows + [(None, 1.0, 1.0, None, 1.0)], "ts timestamp_ntz, x double, same double, none double, load_kw double")
    found = lm.backtest(df, ["x", "same", "none"]).orderBy("month").collect()
    assert [(r["month"].month, r["train_rows"], r["test_rows"]) for r in found] == [(2, 6, 40), (4, 46, 50), (5, 96, 1)]
    # Equal loads in the first month: that load is predicted.
    errors = [(row[4] - 2.0) ** 2 for row in rows if row[0].month == 2]
    assert found[0]["rmse"] == pytest.approx(statistics.mean(errors) ** 0.5)
    train = df.where("ts < '2025-04-01'")
    scored = lm.predict_load(df.where(F.month("ts") == 4), lm.fit_load_model(train, ["x"], clean=True))
    assert found[1]["rmse"] == pytest.approx(lm.evaluate_model(scored).first()["rmse"]) and found[2]["r2"] is None
    earlier = lm.backtest(df.where("ts < '2025-05-01'"), ["x", "same", "none"]).orderBy("month").collect()
    assert [tuple(r) for r in earlier] == [tuple(r) for r in found[:2]]
