"""Jobs that write tables: the pivot report by month, the scored health table, the node table and tree."""

from __future__ import annotations

import json
import os

from tidewater.plans import  reports


def test_report_written_by_month_and_rerun_replaces_months(spark, data_root, scratch):
    report = reports.campaign_pivot_report(spark, f"{data_root}/sf0.01")
    path = f"{scratch}/pivot"
    reports.write_report(report, path)
    reports.write_report(report, path)
    months = sorted(d for d in os.listdir(path) if d.startswith("month="))
    assert months and len(months) == report.select("month").distinct().count()
    assert spark.read.parquet(path).count() == report.count()
