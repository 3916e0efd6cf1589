"""History sources and sinks: CSV round trip, fallback, reports."""

from __future__ import annotations

import pytest

from meterflow.plans.history_jobs import history, load_with_fallback
from meterflow.schema import HISTORY_SCHEMA
from meterflow.sources.history import read_csv, read_with_fallback, write_csv

from conftest import assert_same_rows


def test_csv_round_trip_keeps_everything(spark, odd, tmp_path):
    src = history(spark, odd)
    path = str(tmp_path / "csv")
    write_csv(src, path)
    back = read_csv(spark, path, HISTORY_SCHEMA)
    assert back.schema == src.schema
    assert_same_rows(back.toPandas(), src.toPandas(), rel=0, abs_=0)
    nan = "isnan(power_kw) OR isnan(load_kw) OR isnan(temperature_c)"
    assert back.where(nan).count() == src.where(nan).count() > 0


def test_fallback_only_on_missing_path(spark, small, tmp_path):
    raw = f"{small}/grid_history.parquet"
    r = load_with_fallback(spark, str(tmp_path / "none"), raw).first()
    assert r["source"] == "raw" and r["rows"] == history(spark, small).count()
    cleaned = tmp_path / "cleaned"
    history(spark, small).limit(10).write.parquet(str(cleaned))
    assert load_with_fallback(spark, str(cleaned), raw).first().asDict() == {"source": "cleaned", "rows": 10}
    broken = tmp_path / "broken"
    broken.mkdir()
    # A deliberately corrupt Parquet file, made up for the test.
    (broken / "part-0.parquet").write_bytes(b"not parquet")
    with pytest.raises(Exception):
        read_with_fallback(spark, str(broken), raw)[0].count()
