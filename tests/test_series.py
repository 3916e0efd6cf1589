"""Ordered operators: onsets, latest rows, numbering, compared with brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from meterflow.operators import series

T0 = dt.datetime(2026, 1, 5, 0, 0, 0)


def _onsets_brute(rows, threshold=10.0):
    """rows: (key, ts, tiebreak, load); onsets per key in (ts, tiebreak) order."""
    out = []
    by_key = {}
    for r in sorted(rows, key=lambda r: (str(r[0]), r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        prev = False
        for r in rs:
            load = r[3]
            act = (0.0 if load is None or load != load else load) > threshold
            if act and not prev:
                out.append(r)
            prev = act
    return sorted(out, key=lambda r: (str(r[0]), r[1], r[2]))


def test_example_loads_give_two_onsets(spark):
    loads = [9.0, 10.0, 11.0, 12.0, 10.0, 13.0]
    df = spark.createDataFrame(
        [(T0 + dt.timedelta(minutes=40 * i), v) for i, v in enumerate(loads)], "ts timestamp_ntz, load double"
    )
    got = [r["load"] for r in series.alert_onsets(df, "ts", "load").orderBy("ts").collect()]
    assert got == [11.0, 13.0]


def test_onsets_across_buckets_and_keys_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        key = rng.choice(["a", "b", None])
        ts = T0 + dt.timedelta(minutes=rng.randrange(0, 60 * 72))
        load = rng.choice([None, float("nan"), 5.0, 10.0, 10.5, 15.0])
        rows.append((key, ts, i, load))
    rows += [rows[3], rows[10]]  # exact copies
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, rid int, load double")
    got = series.alert_onsets(df, "ts", "load", keys=["k"], tiebreak=["rid"]).collect()
    got = sorted(((r["k"], r["ts"], r["rid"], r["load"]) for r in got), key=lambda r: (str(r[0]), r[1], r[2]))
    want = _onsets_brute(rows)
    assert [(a, b, c) for a, b, c, _ in got] == [(a, b, c) for a, b, c, _ in want]


def test_repeated_rows_keep_onsets_and_intervals_when_sorts_spill(spark):
    key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    rows = [(m, T0 + dt.timedelta(hours=h, minutes=20 * k), 12.0 if h % 2 else 5.0) for m in range(5) for h in range(48) for k in range(3)]
    df = spark.createDataFrame(rows * 2, "m int, ts timestamp_ntz, load double").repartition(3)
    conf = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().conf()
    conf.set(key, "17")
    try:
        assert series.alert_onsets(df, "ts", "load", keys=["m"]).distinct().count() == 5 * 24
        assert series.alert_onsets(df, "ts", "load", keys=["m"]).count() == 5 * 24
        following = series.next_in_series(df, "ts", ["m"], [], F.date_trunc("day", F.col("ts")))
        held = following.agg(F.sum(F.timestamp_diff("SECOND", "ts", "next_ts"))).first()[0]
        assert held == 5 * (48 * 3600 - 1200)
    finally:
        conf.remove(key)


def test_alert_status_states(spark):
    schema = "ts timestamp_ntz, load double"
    for load in (10.0, float("nan"), None):
        df = spark.createDataFrame([(T0, 50.0), (T0 + dt.timedelta(seconds=1), load)], schema)
        r = series.alert_status(df, "ts", "load").first()
        assert not r["active"] and r["last_value"] == (10.0 if load == 10.0 else 0.0)
    empty = spark.createDataFrame([], schema)
    r = series.alert_status(empty, "ts", "load").collect()
    assert len(r) == 1 and not r[0]["active"] and r[0]["last_value"] == 0.0 and r[0]["updated_at"] is None


def test_latest_per_key_keeps_last_arrival(spark):
    df = spark.createDataFrame([(T0, 1.0, 1), (T0, 2.0, 2)], "ts timestamp_ntz, load double, arrival int")
    rows = series.latest_per_key(df, ["ts"], ["arrival"], ["load"]).collect()
    assert [r["load"] for r in rows] == [2.0]


def test_latest_n_keeps_newest_oldest_first(spark):
    df = spark.createDataFrame([(T0 + dt.timedelta(seconds=i), float(i)) for i in range(1005)], "ts timestamp_ntz, v double")
    rows = series.latest_n(df, ["ts"], 1000).collect()
    assert len(rows) == 1000
    assert [r["position"] for r in rows] == list(range(1, 1001))
    assert rows[0]["v"] == 5.0 and rows[-1]["v"] == 1004.0


def test_number_rows_matches_sorted_order(spark):
    from pyspark.sql import functions as F

    rng = random.Random(3)
    rows = [(rng.choice([None, rng.randrange(50)]), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "t int, id int").repartition(5)
    out = series.number_rows(df, [F.col("t").asc_nulls_last(), F.col("id").asc()]).collect()
    got = {r["id"]: r["position"] for r in out}
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert [got[r[1]] for r in order] == list(range(1, 2001))


def test_unsteady_series_across_many_hours(spark):
    rows = []
    for i in range(400):
        key = "hot" if i % 5 else None
        load = 11.0 if (i // 3) % 2 else 9.0
        rows.append((key, T0 + dt.timedelta(minutes=7 * i), i, load))
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, rid int, load double")
    got = sorted(r["rid"] for r in series.alert_onsets(df, "ts", "load", keys=["k"], tiebreak=["rid"]).collect())
    assert got == sorted(r[2] for r in _onsets_brute(rows))


def test_next_in_series_matches_brute_force(spark):
    from pyspark.sql import functions as F

    rng = random.Random(11)
    rows = [(rng.choice([1, 2, None]), i, T0 + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 5))) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, rid int, ts timestamp_ntz")
    got = {r["rid"]: r["next_ts"] for r in series.next_in_series(df, "ts", ["k"], ["rid"], F.date_trunc("day", "ts")).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[1]))
        for a, b in zip(ordered, ordered[1:] + [None]):
            want[a[1]] = b[2] if b else None
    assert got == want


def test_newest_rows_of_each_key_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["busy", "busy", "busy", "a", None]), rng.randrange(60), i, i / 2) for i in range(900)]
    df = spark.createDataFrame(rows, "k string, t int, id int, load double").repartition(6)
    newest = series.latest_n(df, ["t", "id"], 20, keys=["k"])
    want = []
    for key in ("busy", "a", None):
        kept = sorted((r for r in rows if r[0] == key), key=lambda r: r[1:3])[-20:]
        want += [(*r, place + 1) for place, r in enumerate(kept)]
    assert sorted(map(tuple, newest.collect()), key=str) == sorted(want, key=str)
    plan = newest._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
