"""Episodes, gap filling, monthly models and rolling statistics against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from meterflow.operators import daily_stats, model
from meterflow.operators.episodes import overload_episodes
from meterflow.operators.gaps import fill_gaps
from meterflow.operators.load_groups import day_profiles, group_profiles
from meterflow.operators.monthly_models import fit_monthly_models
from meterflow.plans import meter_jobs

T0 = dt.datetime(2026, 1, 5)


def missing(value) -> bool:
    return value is None or value != value


def test_episodes_cross_hours_and_match_a_plain_loop(spark):
    rng = random.Random(2)
    rows = [(m, T0 + dt.timedelta(minutes=rng.choice([0, 5, 20, 70]) + 25 * i), i, rng.choice([9.0, 10.0, 12.0, 13.5, 14.0, None, float("nan")] if m else [12.0, 13.0])) for i in range(200) for m in range(3)]
    rows = [(m, t, 3 * i + m, load) for m, t, i, load in rows]
    df = spark.createDataFrame(rows + rows[::7] + [(0, None, -1, 99.0)], "m int, ts timestamp_ntz, id int, load double")
    want = []
    for m in range(3):
        mine = sorted((r for r in rows if r[0] == m), key=lambda r: r[1:3])
        run = None
        for i, (_, t, row_id, load) in enumerate(mine):
            if missing(load) or load <= 10:
                run = None
                continue
            held = min((mine[i + 1][1] - t).total_seconds() / 3600, 1) if i + 1 < len(mine) else 1
            if run is None:
                run = [m, row_id, t, t, 0, load, 0.0]
                want.append(run)
            run[3:] = [t, run[4] + 1, max(run[5], load), run[6] + load * held]
    got = overload_episodes(df, "ts", "load", "id", ["m"]).collect()
    assert len(got) == len(want)
    for g, w in zip(sorted(map(tuple, got)), sorted(map(tuple, want))):
        assert g[:6] == w[:6] and g[6] == pytest.approx(w[6])


def test_gaps_are_filled_along_time(spark):
    rng = random.Random(4)
    value = lambda: rng.choice([None, None, float("nan"), rng.uniform(0, 9)])
    rows = [(rng.randrange(3), T0 + dt.timedelta(hours=rng.choice([1, 2, 3, 40, 41, 90, 200, 201, 202])), i, value(), None, value()) for i in range(60)]
    rows += [(7, T0, 100, None, None, None), (8, None, 101, None, None, 3.0), rows[5]]
    df = spark.createDataFrame(rows, "m int, ts timestamp_ntz, id int, x double, y double, z double")

    def plain(row, c):
        values = [r[c] for r in rows if not missing(r[c])]
        if not missing(row[c]):
            return row[c]
        points = {}
        for r in sorted(rows, key=lambda r: r[2]):
            if r[0] == row[0] and r[1] and not missing(r[c]):
                points[r[1]] = r[c]
        t = row[1]
        if not points or t is None:
            return sum(values) / len(values) if values else None
        before, after = max((p for p in points if p <= t), default=None), min((p for p in points if p >= t), default=None)
        if before is None or after is None or before == after:
            return points[before or after]
        return points[before] + (points[after] - points[before]) * ((t - before) / (after - before))

    want = sorted((r[:3] + tuple(plain(r, c) for c in (3, 4, 5)) for r in rows), key=lambda r: r[2])
    for long_series in (0, 20, 1000):  # every series by the day, some, none
        got = fill_gaps(df, ["x", "y", "z"], "ts", "id", ["m"], long_series).collect()
        assert len(got) == len(rows)
        for g, w in zip(sorted(map(tuple, got), key=lambda r: r[2]), want):
            assert g[:3] == w[:3] and g[3:] == tuple(None if v is None else pytest.approx(v) for v in w[3:])


def test_monthly_models_equal_separate_fits(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        month, a = 1 + i % 3, rng.gauss(230, 4)
        b, c = rng.gauss(0, 1) if month != 2 else 5.0, rng.uniform(0, 3)
        rows.append((dt.datetime(2026, month, 1 + i % 28), a, b, c, 0.1 * a - 2 * b + month * c + rng.gauss(0, 0.1)))
    rows += [(dt.datetime(2026, 4, 1), 1.0 * i, 2.0, 3.0, 7.25) for i in range(5)] + [(None, 1.0, 1.0, 1.0, 1.0), (T0, None, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, a double, b double, c double, load double").repartition(5)
    found = {}
    for r in fit_monthly_models(df, ["a", "b", "c"], "load").collect():
        found.setdefault(r["month"].month, {})[r["term"]] = r["coefficient"]
    assert found[4] == {"intercept": 7.25, "a": 0.0, "b": 0.0, "c": 0.0} and found[2]["b"] == 0.0
    for month, features in ((1, ["a", "b", "c"]), (2, ["a", "c"]), (3, ["a", "b", "c"])):
        own = df.where((F.month("ts") == month) & F.col("a").isNotNull())
        expected = dict(model.coefficients(model.fit_load_model(own, features, "load")))
        assert {k: found[month][k] for k in expected} == {k: pytest.approx(v, rel=1e-8, abs=1e-8) for k, v in expected.items()}
    assert fit_monthly_models(df.limit(0), ["a", "b", "c"], "load").count() == 0


def test_rolling_statistics_grow_day_by_day(spark, tmp_path, caplog):
    rng = random.Random(8)
    days = [0, 1, 2, 5, 9, 33, 34, 70]
    rows = [(T0 + dt.timedelta(days=d, minutes=i), rng.choice([None, float("nan"), rng.gauss(230, 5)]), None if d < 70 else 1.0) for d in days for i in range(40)]
    df = spark.createDataFrame(rows + [(None, 1.0, 1.0)], "ts timestamp_ntz, x double, y double")
    whole, grown = str(tmp_path / "whole"), str(tmp_path / "grown")
    daily_stats.add_days(df, whole, ["x", "y", "absent"])
    assert "absent" in caplog.text
    for last in (2, 9, 70):
        daily_stats.add_days(df.where(F.col("ts") < F.lit(T0 + dt.timedelta(days=last + 1))), grown, ["x", "y"])
    key = lambda r: (r["column_name"], r["day"])
    results = [sorted(daily_stats.rolling_stats(spark, path).collect(), key=key) for path in (whole, grown)]
    for r, other in zip(*results):
        assert r[:4] == other[:4] and r["stddev"] == other["stddev"]
        end = dt.datetime.combine(r["day"], dt.time()) + dt.timedelta(days=1)
        column = 1 if r["column_name"] == "x" else 2
        values = sorted(x[column] for x in rows if end - dt.timedelta(days=30) <= x[0] < end and not missing(x[column]))
        assert r["count"] == len(values)
        if values:
            assert (r["min"], r["max"]) == (values[0], values[-1]) and r["mean"] == pytest.approx(statistics.fmean(values), rel=1e-12)
            assert abs(values.index(r["median"]) + 1 - math.ceil(len(values) / 2)) <= 0.01 * len(values) + 1 or len(set(values)) == 1
        assert r["stddev"] == (pytest.approx(statistics.stdev(values), rel=1e-9, abs=1e-12) if len(values) > 1 else None)
    assert len(results[0]) == 2 * len(days) == len(results[1])
    with pytest.raises(ValueError, match="ts"):
        daily_stats.add_days(df.drop("ts"), grown, ["x"])


def test_rescoring_counts_changed_alerts(spark, small, tmp_path):
    rows = meter_jobs.rescore_predictions(spark, small, str(tmp_path / "out"))
    changes = {r["alert_change"]: int(r["predictions"]) for r in spark.read.csv(str(tmp_path / "out" / "changes"), header=True).collect()}
    found = {r["alert_change"]: r["count"] for r in rows.groupBy("alert_change").count().collect()}
    assert {k: v for k, v in changes.items() if v} == found and rows.where("new_load_kw IS NULL").count() == 0
    old, new = F.coalesce(F.nanvl("old_load_kw", F.lit(0.0)), F.lit(0.0)) > 10, F.col("new_load_kw") > 10
    assert rows.where((F.col("alert_change") == "raised") != (new & ~old)).count() == 0
    assert rows.where((F.col("alert_change") == "cleared") != (old & ~new)).count() == 0
    assert rows.count() == rows.select("ts").distinct().count() > 100


def test_profiles_ignore_height_and_missing_values(spark):
    day = [(h, 1.0 + h % 5) for h in range(20)]  # no readings from 20:00 on
    rows = [(m, T0 + dt.timedelta(hours=h), height * load) for m, height in ((1, 1.0), (2, 0.3)) for h, load in day]
    rows += [(1, None, 9.0), (1, T0, None), (1, T0, float("nan")), (3, T0, 0.0), (4, T0, float("inf")), (5, T0, -2.0)]
    df = spark.createDataFrame(rows, "m int, ts timestamp_ntz, load double")
    got = {r["m"]: r["profile"] for r in day_profiles(df, ["m"], "ts", "load").collect()}
    mean = sum(load for _, load in day) / 20
    assert got.keys() == {1, 2} and got[1] == got[2]
    assert got[1] == pytest.approx([load / mean for _, load in day] + [1.0] * 4, abs=1e-8)


def test_groups_have_members_and_the_nearest_centre(spark, small):
    rng = random.Random(6)
    near = lambda base: [x + rng.uniform(0, 0.1) for x in base]
    shapes = [[float(h in range(6 * s, 6 * s + 6)) * 4 for h in range(24)] for s in range(4)]
    rows = [(i, near(shapes[i % 4])) for i in range(200)]
    grouped = group_profiles(spark.createDataFrame(rows, "m int, profile array<double>")).collect()
    assert len({(r["m"] % 4, r["group_id"]) for r in grouped}) == len({r["group_id"] for r in grouped}) == 4
    for different, expected in ((0, 0), (1, 1), (3, 3), (4, 4), (6, 4)):
        rows = [(i, [1.0] * 23 + [10.0 ** -(i % different)]) for i in range(60 if different else 0)]
        got = group_profiles(spark.createDataFrame(rows, "m int, profile array<double>")).collect()
        assert len(got) == len(rows) and {r["group_id"] for r in got} == set(range(1, expected + 1))

    rows = meter_jobs.history(spark, small).dropDuplicates(["reading_id"])
    profiles = {r["meter_id"]: r["profile"] for r in day_profiles(rows, ["meter_id"], "ts", "power_kw").collect()}
    groups = {r["meter_id"]: r for r in meter_jobs.meter_load_groups(spark, small).collect()}
    assert groups.keys() == profiles.keys()
    members = {}
    for m, r in groups.items():
        members.setdefault(r["group_id"], []).append(profiles[m])
    centres = {g: [statistics.fmean(hour) for hour in zip(*found)] for g, found in members.items()}
    assert centres.keys() == {1, 2, 3, 4}
    for m, r in groups.items():
        assert r["distance"] == pytest.approx(math.dist(profiles[m], centres[r["group_id"]]), abs=1e-7)
        assert r["distance"] <= min(math.dist(profiles[m], c) for c in centres.values()) + 1e-7
