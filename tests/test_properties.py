"""Property checks against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterflow.functions.display import load_text
from meterflow.functions.timestamps import ISO_TIMESTAMP_PATTERN, parse_timestamp
from meterflow.functions.values import valid

_STRICT = re.compile(ISO_TIMESTAMP_PATTERN.replace(r"\z", r"\Z"))


def _python_parse(text):
    if text is None or not _STRICT.match(text):
        return None
    date, time = text[:10], text[11:]
    frac = ""
    if "." in time:
        time, frac = time.split(".")
    try:
        y, mo, d = (int(x) for x in date.split("-"))
        h, mi, s = (int(x) for x in time.split(":"))
        return dt.datetime(y, mo, d, h, mi, s, int((frac + "000000")[:6]) if frac else 0)
    except ValueError:
        return None


_digits = st.text("0123456789", min_size=1, max_size=3)
_texts = st.one_of(
    st.builds(
        lambda y, mo, d, sep, h, mi, s, frac: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}",
        st.integers(1, 9999),
        st.integers(0, 13),
        st.integers(0, 32),
        st.sampled_from(["T", " ", "t", "  ", "_"]),
        st.integers(0, 25),
        st.integers(0, 61),
        st.integers(0, 61),
        st.one_of(st.just(""), st.builds(lambda n: "." + n, st.text("0123456789", min_size=0, max_size=8))),
    ),
    st.text(max_size=25),
    st.none(),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_texts, min_size=300, max_size=300))
def test_parse_timestamp_matches_strict_python_parse(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["ts"] for r in df.select("i", parse_timestamp("t").alias("ts")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _python_parse(t), t


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.floats(allow_infinity=False), st.integers(-10**6, 10**6).map(lambda n: n / 1000)), min_size=200, max_size=200))
def test_valid_and_load_text(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    rows = {r["i"]: r for r in df.select("i", valid("x").alias("v"), load_text("x").alias("t")).collect()}
    for i, v in enumerate(values):
        missing = v is None or math.isnan(v)
        assert rows[i]["v"] == (None if missing else v)
        if v is None:
            assert rows[i]["t"] == ""
        elif not math.isnan(v) and abs(v) < 1e12:
            assert float(rows[i]["t"]) == float(f"{v:.3f}") or abs(float(rows[i]["t"]) - v) <= 0.0005 + 1e-9
