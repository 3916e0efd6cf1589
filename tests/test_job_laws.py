"""Jobs whose results are checked by their laws and by brute force on real tables."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.plans import history_jobs as hj
from meterflow.plans import message_jobs as mj
from meterflow.plans import model_jobs as tj
from meterflow.plans import stream_jobs as sj
from meterflow.schema import FEATURES, WIRE_NAMES

from conftest import duck


def test_numeric_columns_and_target(spark, small):
    cols = [r["column_name"] for r in hj.numeric_columns(spark, small).orderBy("position").collect()]
    assert cols == list(FEATURES) + ["load_kw"]
    rows = tj.resolve_target(spark, small).orderBy("position").collect()
    assert rows[0]["role"] == "label" and rows[0]["column_name"] == "load_kw"
    assert [r["column_name"] for r in rows[1:]] == list(FEATURES)


def test_split_share_overall_and_per_month(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    from meterflow.operators.model import split_train_test

    hist = hj.history(spark, data_dir)
    assert tj.split_train_test(spark, data_dir).count() == hist.count()
    marked = split_train_test(hist)
    per_month = marked.groupBy(F.month("ts").alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("is_test").cast("double")).alias("share")
    )
    for r in per_month.collect() + [marked.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("is_test").cast("double")).alias("share")).first()]:
        assert abs(r["share"] - 0.2) <= 0.005 + 3 * math.sqrt(0.16 / r["n"]), r
    copies = marked.groupBy(*hist.columns).agg(F.countDistinct("is_test").alias("sides"))
    assert copies.where("sides > 1").count() == 0


def _usable_arrays(con):
    cols = ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES)
    ok = " AND ".join(f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in FEATURES + ("load_kw",))
    rows = con.execute(f"SELECT reading_id, {cols}, load_kw FROM grid_history WHERE {ok}").fetchall()
    a = np.array(rows, dtype=float)
    return a[:, 0].astype(np.int64), a[:, 1:-1], a[:, -1]


def test_ridge_coefficients_and_predictions_match_closed_form(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    ids, x, y = _usable_arrays(duck(data_dir))
    train = ids % 5 != 0
    xt, yt = x[train], y[train]
    xm, ym = xt.mean(axis=0), yt.mean()
    cov = (xt - xm).T @ (xt - xm) / len(yt)
    c = (xt - xm).T @ (yt - ym) / len(yt)
    sigma_y = np.sqrt(((yt - ym) ** 2).mean())
    w = np.linalg.solve(cov + (0.1 / sigma_y) * np.diag(np.diag(cov)), c)
    b = ym - w @ xm
    got = {r["term"]: r["coefficient"] for r in tj.fit_load_model(spark, data_dir).collect()}
    assert got["intercept"] == pytest.approx(b, rel=1e-6, abs=1e-9)
    for name, want in zip(FEATURES, w):
        assert got[name] == pytest.approx(want, rel=1e-5, abs=1e-9), name
    preds = {r["reading_id"]: r["predicted_load_kw"] for r in tj.predict_load(spark, data_dir).collect()}
    want_preds = b + x[~train] @ w
    assert len(preds) == len(set(ids[~train]))
    for rid, p in zip(ids[~train][:200], want_preds[:200]):
        assert preds[int(rid)] == pytest.approx(p, rel=1e-6, abs=1e-6)
    ev = tj.evaluate_model(spark, data_dir).first()
    err = y[~train] - want_preds
    assert ev["rows"] == int((~train).sum())
    assert ev["rmse"] == pytest.approx(np.sqrt((err**2).mean()), rel=1e-6)
    assert ev["r2"] == pytest.approx(1 - (err**2).mean() / y[~train].var(), rel=1e-6)


def test_model_roundtrip_predicts_the_same(spark, small):
    before = sorted((r["reading_id"], r["predicted_load_kw"]) for r in tj.predict_load(spark, small).collect())
    after = sorted((r["reading_id"], r["predicted_load_kw"]) for r in tj.model_roundtrip(spark, small).collect())
    assert before == after


def test_train_load_model_reports_kw_metrics(spark, small):
    r = tj.train_load_model(spark, small).first()
    labelled = hj.drop_unlabelled(spark, small)
    assert r["test_rows"] == labelled.where(F.pmod("reading_id", F.lit(5)) == 0).count()
    assert r["train_rows"] + r["test_rows"] == labelled.count()
    assert 0 < r["rmse"] < 5 and r["r2"] > 0.5


def test_publish_and_round_trip(spark, small):
    messages = mj.publish_readings(spark, small).collect()
    hist = {r["reading_id"]: r for r in hj.history(spark, small).collect()}
    assert len(messages) == hj.history(spark, small).count()
    wire = {v: k for k, v in WIRE_NAMES.items()}
    for m in messages[:300]:
        obj = json.loads(m["value"])
        h = hist[m["reading_id"]]
        assert m["msg_key"] == f"MTR-{h['meter_id']}"
        for k, v in obj.items():
            if k != "Timestamp":
                assert float(v) == float(h[wire[k]])
        for c in FEATURES:
            if h[c] is None or (isinstance(h[c], float) and math.isnan(h[c])):
                assert WIRE_NAMES[c] not in obj
    back = {r["reading_id"]: r for r in mj.encode_decode_roundtrip(spark, small).collect()}
    for rid, h in list(hist.items())[:300]:
        b = back[rid]
        assert b["ts"] == h["ts"]
        for c in FEATURES:
            v = h[c]
            missing = v is None or (isinstance(v, float) and math.isnan(v))
            if c in ("overload", "transformer_fault"):
                assert b[c] == (0.0 if missing else float(v))
            else:
                assert b[c] == (None if missing else float(v))


def test_score_stream_equals_batch_and_alerts_follow(spark, small):
    stream = {r["kafka_offset"]: r for r in sj.score_stream(spark, small).collect()}
    batch = {r["kafka_offset"]: r for r in mj.score_messages_batch(spark, small).collect()}
    assert stream.keys() == batch.keys()
    for k, r in batch.items():
        assert stream[k]["predicted_load_kw"] == pytest.approx(r["predicted_load_kw"], rel=1e-9, abs=1e-9)
        assert stream[k]["ts"] == r["ts"]
    decoded = mj.decode_messages(spark, small)
    assert len(batch) == decoded.where(~F.col("corrupt")).count()
    onsets = mj.message_to_alert(spark, small).collect()
    for o in onsets:
        assert o["predicted_load_kw"] > 10.0


def test_archive_keeps_every_record_byte_for_byte(spark, small):
    archived = {r["kafka_offset"]: bytes(r["value"]) for r in sj.archive_stream(spark, small).collect()}
    source = {r["kafka_offset"]: bytes(r["value"]) for r in mj.topic(spark, small).collect()}
    assert archived == source


def test_approx_quantiles_within_rank_bounds(spark, small):
    con = duck(small)
    vals = {}
    for h, v in con.execute(
        "SELECT hour(ts), power_kw FROM grid_history WHERE ts IS NOT NULL AND power_kw IS NOT NULL AND NOT isnan(power_kw)"
    ).fetchall():
        vals.setdefault(h, []).append(v)
    for r in hj.approx_load_quantiles(spark, small).collect():
        xs = sorted(vals[r["hour_of_day"]])
        n = len(xs)
        assert r["values"] == n
        for q, name in ((0.5, "p50_kw"), (0.9, "p90_kw"), (0.99, "p99_kw")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[name]]
            assert any(abs(rk - target) <= 0.01 * n + 1 for rk in ranks), (r, q)


def test_scored_meter_alert_status_uses_newest_message(spark, small):
    scored = mj.score_messages_batch(spark, small).where("ts IS NOT NULL").toPandas()
    scored = scored.sort_values(["ts", "kafka_offset"])
    newest = scored.groupby(scored["meter_key"].fillna("<none>")).tail(1)
    got = {(r["meter_key"] or "<none>"): r for r in mj.scored_meter_alert_status(spark, small).collect()}
    assert len(got) == len(newest)
    for _, row in newest.iterrows():
        r = got[row["meter_key"] if row["meter_key"] is not None else "<none>"]
        v = 0.0 if row["predicted_load_kw"] != row["predicted_load_kw"] else row["predicted_load_kw"]
        assert r["last_value"] == pytest.approx(v) and r["active"] == (v > 10.0)
        assert r["updated_at"] == row["ts"].to_pydatetime()


def test_explore_uses_the_cleaned_table_when_present(spark, small, tmp_path):
    cleaned = str(tmp_path / "cleaned")
    hj.clean_history(spark, small, out_dir=cleaned)
    from_cleaned = {(r["profile"], r["bucket"]): r["avg_load_kw"]
                    for r in hj.explore_history(spark, small, cleaned_dir=cleaned, out_dir=str(tmp_path / "a")).collect()}
    from_raw = {(r["profile"], r["bucket"]): r["avg_load_kw"]
                for r in hj.explore_history(spark, small, cleaned_dir=str(tmp_path / "none"), out_dir=str(tmp_path / "b")).collect()}
    assert from_cleaned.keys() == from_raw.keys()
    for k, v in from_raw.items():
        assert from_cleaned[k] == pytest.approx(v, rel=1e-9, abs=1e-12)
    written = spark.read.csv(str(tmp_path / "b" / "profiles")).where("profile = 'hour'").count()
    assert written == sum(1 for p, _ in from_raw if p == "hour")


def test_kafka_options():
    from meterflow.sources.topic import kafka_options

    assert kafka_options("broker:9092", "readings", starting="earliest") == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "readings",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }


def test_quarantine_and_counts_match_the_classification(spark, small, tmp_path):
    found = mj.validate_messages(spark, small, str(tmp_path / "out"))
    statuses = {r["status"]: r["count"] for r in found.groupBy("status").count().collect()}
    counts = spark.read.option("header", True).csv(str(tmp_path / "out" / "status_counts"))
    assert {r["status"]: int(r["count"]) for r in counts.collect()} == statuses
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    topic = spark.read.parquet(f"{small}/meter_topic.parquet")
    expected = topic.join(found.where("status = 'corrupt'"), "kafka_offset", "left_semi").select("kafka_offset", "value")
    assert quarantine.count() == statuses["corrupt"]
    assert sorted(quarantine.select("kafka_offset", "value").collect()) == sorted(expected.collect())
