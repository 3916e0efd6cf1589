"""Prediction files on disk: listing, reading lines, parsing, merging."""

from __future__ import annotations

import datetime as dt
import os
from meterflow.sources import prediction_files as pf

GOOD = '{"Timestamp": "2026-01-05T01:00:0%d", "Predicted Load (kW)": %s}'


def _write(path, text, mtime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def test_missing_folder_lists_nothing(spark, tmp_path):
    assert pf.list_files(spark, str(tmp_path / "nothing")).count() == 0


def test_display_text(spark):
    from meterflow.functions.display import alert_message, load_text

    df = spark.createDataFrame([(1.23456,), (None,), (12.345,), (10.004,)], "x double")
    out = df.select(load_text("x").alias("t"), alert_message("x").alias("m")).collect()
    assert [r["t"] for r in out] == ["1.235", "", "12.345", "10.004"]
    assert out[0]["m"] == "No alert. Last predicted load: 1.23 kW."
    assert out[1]["m"] == "No alert. Last predicted load: 0.00 kW."
    assert out[2]["m"] == "Alert: Predicted load 12.35 kW exceeds threshold 10.0 kW."
    assert out[3]["m"] == "Alert: Predicted load 10.00 kW exceeds threshold 10.0 kW."


def test_newest_prediction_files_are_read_whole(spark, tmp_path):
    # Files made up for the test; each has one malformed line.
    root = tmp_path / "out"
    for i in range(5):
        _write(str(root / "predictions" / f"p{i}.json"), GOOD % (i, float(i)) + "\n{bad\n", 1_700_000_000 + i)
    _write(str(root / "predictions" / "_SUCCESS.json"), GOOD % (9, 9.0) + "\n", 1_800_000_000)
    rows = pf.read_newest_predictions(spark, str(root), n=3).collect()
    assert sorted(r["predicted_load_kw"] for r in rows) == [2.0, 3.0, 4.0]
    assert pf.read_newest_predictions(spark, str(tmp_path / "none")).count() == 0


def test_union_batches_keeps_rows_and_fills_missing(spark):
    from meterflow.operators.batches import union_batches

    a = spark.createDataFrame([(1, 2.0), (1, 2.0)], "id int, x double")
    b = spark.createDataFrame([("k", 3.0)], "key string, x double")
    out = union_batches(a, b).collect()
    assert len(out) == 3 and out[2]["id"] is None and out[0]["key"] is None
