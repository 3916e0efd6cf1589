"""Profiles and correlations on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from meterflow.operators import profiles


def test_weekday_bucket_starts_on_sunday(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 7, 12), 1.0), (dt.datetime(2024, 1, 13, 12), 3.0), (None, 5.0)],
        "ts timestamp_ntz, power_kw double",
    )
    rows = {r["day_of_week"]: r["avg_load_kw"] for r in profiles.weekday_load(df).collect()}
    assert rows == {1: 1.0, 7: 3.0, None: 5.0}


def test_correlation_pairs_and_zero_filling(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (4.0, None)], "power_kw double, temperature_c double"
    )
    pair = profiles.load_correlations(df, factors=["temperature_c"]).first()
    assert pair["pairs"] == 3 and pair["correlation"] == pytest.approx(1.0)
    zero = profiles.load_correlations(df, factors=["temperature_c"], nulls="zero").first()
    assert zero["pairs"] == 4 and zero["correlation"] == pytest.approx(-0.2)


def test_constant_or_short_sides_give_null_and_absent_factors_are_skipped(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0)], "power_kw double, solar_kw double")
    with pytest.warns(UserWarning):
        rows = profiles.load_correlations(df, factors=["solar_kw", "wind_kw"]).collect()
    assert [r["factor"] for r in rows] == ["solar_kw"] and rows[0]["correlation"] is None
    one = spark.createDataFrame([(1.0, 2.0)], "power_kw double, solar_kw double")
    assert profiles.load_correlations(one, factors=["solar_kw"]).first()["correlation"] is None


def test_summary_is_typed_and_ignores_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (3.0,), (None,)], "x double")
    r = profiles.summary_stats(df, ["x"]).first()
    assert (r["count"], r["mean"], r["min"], r["max"]) == (2, 2.0, 1.0, 3.0)
    assert r["stddev"] == pytest.approx(2**0.5)
