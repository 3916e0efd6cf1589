"""Physical plans: pruning, partial aggregation, shared shuffles, single parses."""

from __future__ import annotations

from meterflow.plans import history_jobs as hj
from meterflow.plans import message_jobs as mj
from meterflow.plans import meter_jobs as rj


def _final_plan(df) -> str:
    """The plan as executed (after adaptive re-planning), without the initial plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_flagship_reads_two_columns_and_aggregates_partially(spark, small):
    plan = _final_plan(hj.flagship_hourly_load(spark, small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 1
    assert "ReadSchema: struct<ts:timestamp_ntz,power_kw:double>" in plan
    assert "partial_avg" in plan


def test_meter_onsets_scan_and_shuffle_once(spark, small):
    plan = _final_plan(hj.meter_alert_onsets(spark, small))
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan
    assert "Join" not in plan


def test_messages_are_parsed_once(spark, small):
    plan = _final_plan(mj.dedup_messages(spark, small))
    assert plan.count("from_json(") <= 6
    assert plan.count("from_json(StructField(Timestamp,StringType") == 1
    assert "RoundRobinPartitioning" not in plan
    assert "partial_max_by" in plan


def test_daily_energy_scans_and_shuffles_the_rows_once(spark, small):
    plan = _final_plan(hj.meter_daily_energy(spark, small))
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan
    assert "Join" not in plan


def test_episodes_scan_and_shuffle_the_rows_once(spark, small):
    plan = _final_plan(rj.overload_episodes(spark, small))
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan
    assert "Join" not in plan


def test_gap_filling_deals_out_rows_before_it_widens_them(spark, small):
    plan = _final_plan(rj.fill_gaps_by_time(spark, small))
    assert plan.count("REPARTITION_BY_NUM") == 1
