"""The load model: ridge against its closed form, splits, save and load."""

from __future__ import annotations

import numpy as np
import pytest

from meterflow.operators import model as lm


def _ridge_closed_form(x, y, reg):
    """Standardized ridge as MLlib defines it, solved with the normal equations."""
    n = len(y)
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    cov = xc.T @ xc / n
    c = xc.T @ yc / n
    sigma_y = np.sqrt((yc**2).mean())
    a = cov + (reg / sigma_y) * np.diag(np.diag(cov))
    w = np.linalg.solve(a, c)
    return ym - w @ xm, w


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 3)) * [1.0, 5.0, 0.2] + [0, 10, 1]
    y = 1.5 + x @ [0.7, -0.2, 3.0] + rng.normal(scale=0.3, size=400)
    rows = [(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    model = lm.fit_load_model(df, ["a", "b", "c"], "y", reg_param=0.1)
    b, w = _ridge_closed_form(x, y, 0.1)
    got = dict(lm.coefficients(model))
    assert got["intercept"] == pytest.approx(b, rel=1e-6)
    for name, want in zip("abc", w):
        assert got[name] == pytest.approx(want, rel=1e-6)


def test_split_is_fixed_by_values_not_partitioning(spark):
    rows = [(i % 50, float(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, v double")
    one = {(r["k"], r["v"]): r["is_test"] for r in lm.split_train_test(df.coalesce(1)).collect()}
    four = {(r["k"], r["v"]): r["is_test"] for r in lm.split_train_test(df.repartition(4)).collect()}
    assert one == four
    share = sum(one.values()) / len(one)
    assert abs(share - 0.2) < 0.005 + 3 * (0.16 / len(one)) ** 0.5


def test_save_refuses_overwrite_and_load_checks_features(spark, tmp_path):
    df = spark.createDataFrame([(float(i), float(i % 7), 2.0 * i + 1) for i in range(50)], "a double, b double, y double")
    model = lm.fit_load_model(df, ["a", "b"], "y", clean=True)
    path = str(tmp_path / "m")
    lm.save_model(model, path)
    with pytest.raises(Exception):
        lm.save_model(model, path)
    lm.save_model(model, path, overwrite=True)
    loaded = lm.load_model(path, ["a", "b"])
    with pytest.raises(ValueError):
        lm.load_model(path, ["b", "a"])
    before = [r["predicted_load_kw"] for r in lm.predict_load(df, model).collect()]
    after = [r["predicted_load_kw"] for r in lm.predict_load(df, loaded).collect()]
    assert before == after


def test_cleaned_model_fills_missing_with_training_means(spark):
    train = spark.createDataFrame([(float(i), 3.0 * i) for i in range(1, 21)], "a double, y double")
    model = lm.fit_load_model(train, ["a"], "y", clean=True)
    probe = spark.createDataFrame([(None,), (10.5,)], "a double")
    preds = [r["predicted_load_kw"] for r in lm.predict_load(probe, model).collect()]
    assert preds[0] == pytest.approx(preds[1])
    col = lm.prediction_column(model)
    assert probe.select(col.alias("p")).collect()[1]["p"] == pytest.approx(preds[1])


def test_evaluate_model(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.5)], "load_kw double, predicted_load_kw double")
    r = lm.evaluate_model(df).first()
    assert r["rows"] == 3
    assert r["rmse"] == pytest.approx((0.5 / 3) ** 0.5)
    assert r["r2"] == pytest.approx(1 - (0.5 / 3) / (2 / 3))
    const = spark.createDataFrame([(1.0, 1.5)], "load_kw double, predicted_load_kw double")
    assert lm.evaluate_model(const).first()["r2"] is None


def test_resolve_target(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0, 4.0)], "reading_id bigint, a double, load double, b double")
    assert lm.resolve_target(df) == ("load", ["a", "b"])
    df2 = spark.createDataFrame([(1, 2.0, 3.0)], "reading_id bigint, a double, z double")
    assert lm.resolve_target(df2) == ("z", ["a"])
    with pytest.raises(ValueError):
        lm.resolve_target(spark.createDataFrame([(1, 2.0)], "reading_id bigint, z double"))


def test_scoring_fills_a_missing_field_with_the_training_mean(spark):
    import json

    from pyspark.sql import functions as F

    from meterflow.schema import FEATURES, TOPIC_SCHEMA
    from meterflow.streaming.scoring import score_messages

    rows = [tuple(float(i % 9 + j) for j in range(len(FEATURES))) + (float(i),) for i in range(40)]
    train = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in FEATURES) + ", load_kw double")
    model = lm.fit_load_model(train, FEATURES, "load_kw", clean=True)
    mean_temp = train.agg(F.avg("temperature_c")).first()[0]
    # Messages made up for the test: the same reading with and without a temperature.
    full = {"Timestamp": "2026-01-05T00:00:00", "Voltage (V)": 3.0, "Temperature (°C)": mean_temp}
    missing = {"Timestamp": "2026-01-05T00:00:01", "Voltage (V)": 3.0}
    topic = spark.createDataFrame(
        [(1, 0, None, None, json.dumps(full).encode()), (2, 0, None, None, json.dumps(missing).encode())], TOPIC_SCHEMA
    )
    by_mean = {r["kafka_offset"]: r["predicted_load_kw"] for r in score_messages(topic, model).collect()}
    by_zero = {r["kafka_offset"]: r for r in score_messages(topic, model, fill="zero").collect()}
    assert by_mean[2] == pytest.approx(by_mean[1])
    assert by_zero[2]["predicted_load_kw"] != pytest.approx(by_mean[2])
    assert by_zero[2]["temperature_c"] == 0.0
