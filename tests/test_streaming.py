"""Streams against their batch results, across several batches and a restart."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from meterflow.operators import model as lm
from meterflow.operators import series
from meterflow.schema import TOPIC_SCHEMA
from meterflow.sources.topic import read_topic_stream
from meterflow.operators import series
from meterflow.streaming import alerts, archive, profile
from meterflow.streaming.scoring import score_messages, write_predictions

ONCE = {"availableNow": True}
T0 = dt.datetime(2026, 1, 5, 0, 0, 0)


def _message(i, load_kw=None, ts=None):
    body = {"Timestamp": (ts or T0 + dt.timedelta(minutes=i)).isoformat(), "Voltage (V)": 230.0 + i % 5,
            "Current (A)": 2.0 + i % 3, "Power Consumption (kW)": 0.5 + (i % 7) / 10}
    return json.dumps(body).encode()


def _land(spark, folder, start, count, extra=()):
    # Topic records made up for the test; a few are corrupt.
    rows = [(start + i, 0, T0 + dt.timedelta(minutes=start + i), f"MTR-{i % 3}".encode(), _message(start + i))
            for i in range(count)]
    rows += list(extra)
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_archive_writes_at_most_twenty_per_file_and_survives_restart(spark, tmp_path):
    topic, out, ckpt = str(tmp_path / "topic"), str(tmp_path / "archive"), str(tmp_path / "ckpt")
    # A corrupt record made up for the test: broken JSON, a line break, invalid UTF-8.
    bad = [(1000, 0, T0, None, b"{bad\n\xff")]
    _land(spark, topic, 0, 44, extra=bad)
    q = archive.archive_stream(read_topic_stream(spark, topic), out, ckpt, 20, ONCE)
    q.awaitTermination()
    sizes = sorted(sum(1 for _ in open(f)) for f in glob.glob(f"{out}/*.json"))
    assert sizes == [5, 20, 20]
    _land(spark, topic, 44, 5)
    archive.archive_stream(read_topic_stream(spark, topic), out, ckpt, 20, ONCE).awaitTermination()
    back = archive.read_archive(spark, out)
    assert back.count() == 50 and back.select("kafka_offset").distinct().count() == 50
    assert back.where("kafka_offset = 1000").first()["value"] == bytearray(b"{bad\n\xff")


def test_merged_archive_keeps_every_record_once(spark, tmp_path, monkeypatch):
    topic, out, ckpt = str(tmp_path / "topic"), str(tmp_path / "archive"), str(tmp_path / "ckpt")
    land = lambda: archive.archive_stream(read_topic_stream(spark, topic), out, ckpt, 20, ONCE).awaitTermination()
    offsets = lambda df: sorted(r["kafka_offset"] for r in df.select("kafka_offset").collect())
    # A corrupt record made up for the test.
    _land(spark, topic, 0, 204, extra=[(1000, 0, T0, None, b"{bad\n\r\xff")])
    land()
    before = archive.read_archive(spark, out)
    size = sum(os.path.getsize(f) for f in glob.glob(f"{out}/*.json"))

    def stopped(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(archive.snapshots, "write_snapshot", stopped)
        with pytest.raises(InterruptedError):
            archive.merge_files(spark, out, size // 3)
    everything = [*range(204), 1000]
    assert offsets(archive.read_archive(spark, out)) == everything

    assert archive.merge_files(spark, out, size // 3)
    after = archive.read_archive(spark, out)
    assert offsets(before) == offsets(after) == everything
    assert after.where("kafka_offset = 1000").first()["value"] == bytearray(b"{bad\n\r\xff")
    sizes = lambda: sorted(os.path.getsize(f"{out}/{f}") for f in archive.archive_files(spark, out))
    assert sum(sizes()) == size and sum(sizes()[:2]) > size // 3 >= sizes()[-1]
    assert archive.merge_files(spark, out, size // 3) == []

    _land(spark, topic, 204, 30)
    land()  # the stream goes on, and a later merge takes up its files and earlier merged ones
    everything = [*range(234), 1000]
    assert offsets(archive.read_archive(spark, out)) == everything
    archive.merge_files(spark, out)
    assert len(archive.archive_files(spark, out)) == 1
    assert offsets(archive.read_archive(spark, out)) == everything


def test_archive_costs_one_file_for_twenty_records(spark, tmp_path):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "archive")
    _land(spark, topic, 0, 205)
    archive.archive_stream(read_topic_stream(spark, topic), out, str(tmp_path / "ckpt"), 20, ONCE).awaitTermination()
    assert len([f for f in os.listdir(out) if os.path.isfile(f"{out}/{f}")]) == 11


def test_merging_does_not_list_every_small_file_in_one_place(spark, tmp_path, monkeypatch):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "archive")
    _land(spark, topic, 0, 205)
    archive.archive_stream(read_topic_stream(spark, topic), out, str(tmp_path / "ckpt"), 1, ONCE).awaitTermination()
    grouped, group = [], archive.group_files
    monkeypatch.setattr(archive, "group_files", lambda sizes, limit: grouped.append(len(sizes)) or group(sizes, limit))
    assert len(archive.merge_files(spark, out)) == 205
    assert grouped == [1] and len(archive.archive_files(spark, out)) == 1


def test_no_two_groups_of_files_fit_together():
    draw = random.Random(5)
    for limit in (1, 50, 1000):
        sizes = {str(i): draw.choice([0, 1, 7, 40, 60, draw.randrange(200)]) for i in range(150)}
        groups = archive.group_files(sizes, limit)
        assert sorted(f for g in groups for f in g) == sorted(sizes)
        totals = sorted(sum(sizes[f] for f in g) for g in groups)
        assert len(totals) == 1 or totals[0] + totals[1] > limit
        assert all(len(g) == 1 or sum(sizes[f] for f in g) <= limit for g in groups)


def test_onsets_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    src, root, ckpt = str(tmp_path / "rows"), str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    draw = random.Random(3)
    rows = [(m, T0 + dt.timedelta(hours=9 * h), 100 * h + m, draw.choice([5.0, 12.0])) for h in range(180) for m in range(3)]
    landed = [(0, dt.datetime(2099, 1, 1), 9999, 50.0)]  # a meter clock set wrong, made up for the test
    landed += draw.sample(rows, len(rows))  # two months, backfilled in any order
    schema = "meter int, ts timestamp_ntz, id int, load double"
    for k in range(0, len(landed), 110):
        spark.createDataFrame(landed[k : k + 110], schema).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).parquet(src)
        alerts.alert_stream(stream, root, ckpt, "ts", "load", ["meter"], ["id"], trigger=ONCE).awaitTermination()
        seen = spark.createDataFrame(landed[: k + 110], schema)
        expected = series.alert_onsets(seen, "ts", "load", ["meter"], ["id"]).select("meter", "ts", "id", "load")
        got = alerts.read_onsets(spark, root).select("meter", "ts", "id", "load")
        assert sorted(got.collect()) == sorted(expected.collect())


def test_days_keep_few_versions(spark, tmp_path):
    src, root, ckpt = str(tmp_path / "rows"), str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    for k in range(6):
        row = [(T0 + dt.timedelta(minutes=k), 5.0 + 10 * (k % 2)), (None, 99.0)]
        spark.createDataFrame(row, "ts timestamp_ntz, load double").coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema("ts timestamp_ntz, load double").option("maxFilesPerTrigger", 1).parquet(src)
    alerts.alert_stream(stream, root, ckpt, "ts", "load", trigger=ONCE).awaitTermination()
    assert len(glob.glob(f"{root}/rows/batch=*/day=2026-01-05")) == 3
    assert len(glob.glob(f"{root}/rows/batch=*/_SUCCESS")) == 6
    assert alerts.read_onsets(spark, root).count() == 3


def test_live_profile_equals_batch_over_many_batches(spark, tmp_path):
    topic, out, ckpt = str(tmp_path / "topic"), str(tmp_path / "profile"), str(tmp_path / "ckpt")
    for k in range(3):
        _land(spark, topic, 100 * k, 40, extra=[(5000 + k, 0, T0, None, b"null")])
    stream = read_topic_stream(spark, topic, max_files_per_trigger=1)
    profile.stream_hourly_load(stream, out, ckpt, ONCE).awaitTermination()
    live = {r["hour_of_day"]: (r["messages"], r["avg_power_kw"]) for r in profile.read_profile(spark, out).collect()}
    batch_totals = profile.hourly_power_totals(spark.read.parquet(topic)).collect()
    batch = {r["hour_of_day"]: (r["messages"], r["power_sum"] / r["power_count"]) for r in batch_totals}
    assert live.keys() == batch.keys()
    for h in batch:
        assert live[h][0] == batch[h][0]
        assert abs(live[h][1] - batch[h][1]) < 1e-9
    # A restart with nothing new leaves the profile as it is.
    profile.stream_hourly_load(read_topic_stream(spark, topic), out, ckpt, ONCE).awaitTermination()
    again = {r["hour_of_day"]: r["messages"] for r in profile.read_profile(spark, out).collect()}
    assert again == {h: v[0] for h, v in live.items()}


def _prediction_file(folder, name, items, mtime):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        for ts, load in items:
            f.write(json.dumps({"Timestamp": ts, "Predicted Load (kW)": load}) + "\n")
    os.utime(path, (mtime, mtime))


def test_alert_state_survives_batch_break_and_restart(spark, tmp_path):
    src, root, ckpt = str(tmp_path / "rows"), str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    schema = "ts timestamp_ntz, load double"
    first = [(T0 + dt.timedelta(minutes=30 * i), v) for i, v in enumerate([9.0, 10.0, 11.0])]
    second = [(T0 + dt.timedelta(minutes=30 * (i + 3)), v) for i, v in enumerate([12.0, 10.0, 13.0])]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(schema).parquet(src)
    alerts.alert_stream(stream, root, ckpt, "ts", "load", trigger=ONCE).awaitTermination()
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(schema).parquet(src)
    alerts.alert_stream(stream, root, ckpt, "ts", "load", trigger=ONCE).awaitTermination()
    got = sorted(r["load"] for r in alerts.read_onsets(spark, root).collect())
    assert got == [11.0, 13.0]


def test_stream_scoring_equals_batch_scoring(spark, tmp_path):
    train = spark.createDataFrame(
        [(230.0 + i % 5, 2.0 + i % 3, 0.5 + (i % 7) / 10, 0.1 * i) for i in range(60)],
        "voltage_v double, current_a double, power_kw double, load_kw double",
    )
    from meterflow.schema import FEATURES

    for c in FEATURES:
        if c not in train.columns:
            train = train.withColumn(c, F.lit(1.0) + F.rand(seed=len(c)))
    model_path = str(tmp_path / "model")
    lm.save_model(lm.fit_load_model(train, FEATURES, "load_kw", clean=True), model_path)
    model = lm.load_model(model_path, FEATURES)
    topic = str(tmp_path / "topic")
    _land(spark, topic, 0, 30, extra=[(999, 0, T0, None, b"{bad")])
    _land(spark, topic, 30, 30)
    out, ckpt = str(tmp_path / "pred"), str(tmp_path / "ckpt")
    stream = read_topic_stream(spark, topic, max_files_per_trigger=1)
    write_predictions(score_messages(stream, model), out, ckpt, ONCE).awaitTermination()
    write_predictions(score_messages(read_topic_stream(spark, topic), model), out, ckpt, ONCE).awaitTermination()
    from meterflow.plans.stream_jobs import read_predictions

    live = {r["kafka_offset"]: r["predicted_load_kw"] for r in read_predictions(spark, out).collect()}
    batch = {r["kafka_offset"]: r["predicted_load_kw"] for r in score_messages(spark.read.parquet(topic), model).collect()}
    assert len(live) == 60 and 999 not in live
    assert live.keys() == batch.keys()
    for k in batch:
        assert abs(live[k] - batch[k]) < 1e-9
