"""Cleaning operators on small tables built here, including odd rows."""

from __future__ import annotations

import math

import pytest

from meterflow.operators import cleaning
from meterflow.operators.cleaning import Cleaner, CleanerModel


def _col(df, name):
    return [r[name] for r in df.orderBy("id").collect()]


def test_impute_int_column_uses_fractional_mean(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, None)], "id int, x int")
    assert _col(cleaning.impute_mean(df, ["x"]), "x")[3] == pytest.approx(2 / 3)


def test_impute_treats_nan_as_missing(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (3, 3.0), (4, None)], "id int, x double")
    assert _col(cleaning.impute_mean(df, ["x"]), "x") == [1.0, 2.0, 3.0, 2.0]


def test_cap_outliers_clamps_once(spark):
    rows = [(i, 0.0) for i in range(19)] + [(19, 100.0)]
    df = spark.createDataFrame(rows, "id int, x double")
    out = _col(cleaning.cap_outliers(df, ["x"]), "x")
    assert out[:19] == [0.0] * 19
    assert out[19] == pytest.approx(5 + 3 * math.sqrt(500))


def test_standardize(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, None)], "id int, x double")
    assert _col(cleaning.standardize(df, ["x"]), "x") == [-1.0, 0.0, 1.0, None]


def test_constant_column_and_single_row_give_zero_without_error(spark):
    const = spark.createDataFrame([(i, 7.0) for i in range(5)], "id int, x double")
    out, _ = cleaning.clean(const, ["x"])
    assert _col(out, "x") == [0.0] * 5
    one = spark.createDataFrame([(1, 4.0)], "id int, x double")
    out, _ = cleaning.clean(one, ["x"])
    assert _col(out, "x") == [0.0]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(1, None, 1.0), (2, None, 2.0)], "id int, x double, y double")
    out, model = cleaning.clean(df, ["x", "y"])
    assert _col(out, "x") == [None, None]
    assert model.statistics()[0]["fill_value"] is None


def _three_step(values, k=3.0):
    """Fill, cap and standardize written out step by step, each over the last output."""
    present = [v for v in values if v is not None and not math.isnan(v)]
    m = sum(present) / len(present)
    filled = [m if v is None or math.isnan(v) else v for v in values]
    mean = sum(filled) / len(filled)
    sd = math.sqrt(sum((v - mean) ** 2 for v in filled) / (len(filled) - 1))
    capped = [min(max(v, mean - k * sd), mean + k * sd) if sd > 0 else v for v in filled]
    cm = sum(capped) / len(capped)
    csd = math.sqrt(sum((v - cm) ** 2 for v in capped) / (len(capped) - 1)) or 1.0
    return [(v - cm) / csd for v in capped]


def test_two_pass_cleaner_equals_three_step_brute_force(spark):
    values = [float(v) for v in range(30)] + [None, float("nan"), 400.0, -250.0, None, 3.5]
    df = spark.createDataFrame(list(enumerate(values)), "id int, x double")
    out, _ = cleaning.clean(df, ["x"])
    expected = _three_step(values)
    for got, want in zip(_col(out, "x"), expected):
        assert got == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_cleaned_columns_have_mean_zero_and_unit_spread(spark, small):
    from meterflow.plans.history_jobs import clean_history
    from meterflow.schema import MEASURED
    from pyspark.sql import functions as F

    cleaned = clean_history(spark, small)
    row = cleaned.agg(*[F.avg(c).alias(f"m_{c}") for c in MEASURED], *[F.stddev(c).alias(f"s_{c}") for c in MEASURED]).first()
    for c in MEASURED:
        assert abs(row[f"m_{c}"]) < 1e-9
        assert row[f"s_{c}"] == pytest.approx(1.0, rel=1e-9) or row[f"s_{c}"] == 0.0


def test_cleaner_model_saves_and_loads(spark, tmp_path):
    df = spark.createDataFrame([(1, 1.0, 5), (2, None, 6), (3, 9.0, None)], "id int, x double, y int")
    model = Cleaner(inputCols=["x", "y"]).fit(df)
    model.write().save(str(tmp_path / "cleaner"))
    loaded = CleanerModel.load(str(tmp_path / "cleaner"))
    assert loaded.statistics() == model.statistics()
    assert loaded.transform(df).collect() == model.transform(df).collect()


def test_numeric_columns_excludes_identifiers_and_fails_without_any(spark):
    df = spark.createDataFrame([(1, 2, "a", 1.5)], "reading_id bigint, meter_id bigint, s string, v double")
    assert cleaning.numeric_columns(df) == ["v"]
    with pytest.raises(ValueError):
        cleaning.numeric_columns(df.select("reading_id", "s"))


def test_select_columns(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert cleaning.select_columns(df, ["a"], ["b", "c"]).columns == ["a", "b"]
    with pytest.raises(ValueError):
        cleaning.select_columns(df, ["c"])


def test_constant_column_with_a_gap_is_not_scaled(spark):
    df = spark.createDataFrame([(0.1,)] * 1000 + [(None,)], "x double")
    cleaned, model = cleaning.clean(df, ["x"])
    assert model.statistics()[0]["scale_stddev"] == 1.0
    assert all(abs(r["x"]) < 1e-9 for r in cleaned.collect())
