"""Importing CSV exports by header; all files are made up for the tests."""

from __future__ import annotations

import datetime as dt
import logging

import pytest

from meterflow.schema import HISTORY_SCHEMA
from meterflow.sources.exports import import_exports


def _load(spark, tmp_path, files: dict[str, str]):
    folder = tmp_path / "in"
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_text(text, encoding="utf-8")
    table, aside = import_exports(spark, str(folder), str(tmp_path / "out"))
    assert table.schema == HISTORY_SCHEMA
    return {r["reading_id"]: r for r in table.collect()}, aside.collect()


def test_values_follow_each_files_header(spark, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        rows, aside = _load(
            spark,
            tmp_path,
            {
                "a.csv": "Timestamp,reading_id,meter_id,Current (A),Voltage (V),Temperature (°C)\n"
                "2025-01-01T00:00:00.000001,1,7,2.5,230.0,NaN\n,2,7,,231.0,30.5\n",
                "b.csv": "Voltage (V),meter_id,Remark,Current (A),reading_id,Timestamp\n"
                '232.0,8,"one, two",3.5,3,2025-01-02T00:00:00\n\n',
            },
        )
    assert aside == []
    assert {i: (r["meter_id"], r["voltage_v"], r["current_a"]) for i, r in rows.items()} == {
        1: (7, 230.0, 2.5),
        2: (7, 231.0, None),
        3: (8, 232.0, 3.5),
    }
    assert rows[1]["ts"] == dt.datetime(2025, 1, 1, 0, 0, 0, 1) and rows[2]["ts"] is None
    assert rows[1]["temperature_c"] != rows[1]["temperature_c"] and rows[3]["temperature_c"] is None
    assert "Temperature (°C)" in caplog.text and "load_kw" in caplog.text


def test_lines_that_do_not_fit_are_set_aside(spark, tmp_path):
    good = "2025-01-01T00:00:00,1,7,1\n"
    bad = ["2025-01-01T00:00:00,2,7,high", "yesterday,3,7,1", "2025-01-01T00:00:00,4,7", "2025-01-01T00:00:00,5,7,1,9"]
    header = "Timestamp,reading_id,meter_id,Overload Condition\n"
    rows, aside = _load(spark, tmp_path, {"a.csv": header + good + "\n".join(bad) + "\n"})
    assert list(rows) == [1] and rows[1]["overload"] == 1
    assert sorted(r["line"] for r in aside) == sorted(bad)
    assert all(r["file"].endswith("a.csv") for r in aside)


@pytest.mark.parametrize("missing", ["Timestamp", "reading_id", "meter_id"])
def test_a_missing_required_column_is_named(spark, tmp_path, missing):
    header = [c for c in ("Timestamp", "reading_id", "meter_id") if c != missing]
    good = "Timestamp,reading_id,meter_id\n2025-01-01T00:00:00,1,7\n"
    with pytest.raises(ValueError, match=missing):
        _load(spark, tmp_path, {"a.csv": good, "b.csv": ",".join(header) + "\n1,2\n"})


def test_no_files_with_lines(spark, tmp_path):
    assert _load(spark, tmp_path, {"a.csv": ""}) == ({}, [])
