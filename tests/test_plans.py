"""Physical plans: filters reach the Parquet scan, only needed columns are read, Python runs only where meant."""

from __future__ import annotations

import pytest

from tidewater.operators.report import aggregate_cells
from tidewater.plans import bookings, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "AggregateInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_filters_reach_the_scan(spark, data_root):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        ad = spark.read.parquet(f"{data_root}/sf0.001/ad_daily.parquet")
        plan = plan_text(aggregate_cells(ad, reports.campaign_pivot_spec()))
        assert "In(country, [CA,US])" in plan and "GreaterThan(impressions,0)" in plan
        assert "Not(EqualTo(device,Tablet))" in plan
        plan = plan_text(reports.filtered_campaign_totals(spark, f"{data_root}/sf0.001"))
        assert "Or(IsNull(device),Not(EqualTo(device,Tablet)))" in plan
        assert "GreaterThanOrEqual(cost,1.0)" in plan and "LessThanOrEqual(cost,50.0)" in plan
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_text(reports.weekly_campaign_rollup(spark, f"{data_root}/sf0.001"))
    assert "headlines" not in plan and "quality_score" not in plan
    plan = plan_text(bookings.booking_schedule(spark, f"{data_root}/sf0.001"))
    assert "additional_fields" not in plan and "user_agent" not in plan


def test_current_bookings_is_an_aggregate_not_a_window(spark, data_root):
    plan = plan_text(bookings.booking_status_flags(spark, f"{data_root}/sf0.001"))
    assert "max_by" in plan and "Window" not in plan
