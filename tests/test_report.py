"""Pivot report semantics on the twelve-row campaign demo and on NULL cases."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tidewater.functions import predicates as P
from tidewater.operators.report import (
    Dimension, ReportSpec, SortBy, count_of, mean_of, nunique_of, ratio_of_sums, row_measure, run_report,
    run_saved_report, sql_predicate, total_of,
)

DEMO = [
    ("A", "Mobile", "2025-05-01", "US", 100, 500, 80, 200), ("A", "Desktop", "2025-05-01", "US", 80, 400, 64, 160),
    ("A", "Tablet", "2025-05-01", "US", 20, 100, 16, 40), ("B", "Mobile", "2025-05-01", "CA", 60, 300, 48, 120),
    ("B", "Desktop", "2025-05-01", "CA", 40, 200, 32, 80), ("B", "Tablet", "2025-05-01", "CA", 10, 50, 8, 20),
    ("A", "Mobile", "2025-06-01", "US", 150, 700, 120, 300), ("A", "Desktop", "2025-06-01", "US", 90, 500, 72, 200),
    ("A", "Tablet", "2025-06-01", "US", 30, 150, 24, 60), ("B", "Mobile", "2025-06-01", "CA", 70, 350, 56, 140),
    ("B", "Desktop", "2025-06-01", "CA", 50, 250, 40, 100), ("B", "Tablet", "2025-06-01", "CA", 20, 60, 16, 40),
]


@pytest.fixture
def demo(spark):
    df = spark.createDataFrame(DEMO, "Campaign string, Device string, Date string, Country string, "
                                     "clicks long, impr long, cost long, revenue long")
    return df.withColumn("Date", F.col("Date").cast("timestamp_ntz"))


def metrics():
    return [total_of("Clicks", "clicks"), total_of("Impressions", "impr"),
            ratio_of_sums("CTR", "clicks", "impr"), ratio_of_sums("CPC", "cost", "clicks"),
            row_measure("single_profit", F.col("revenue") - F.col("cost"), "sum")]


def test_demo_report_keeps_mobile_cells_and_totals(demo):
    spec = ReportSpec(rows=[Dimension("Campaign")], columns=[Dimension("Device")],
                      slicers=[Dimension("Date", "month", alias="month")], metrics=metrics(),
                      where="WHERE Country IN ('US', 'CA') AND impr > 0 AND NOT (Device = 'Tablet')",
                      having="HAVING CTR >= 0.15 AND Clicks >= 100",
                      sort_by=[SortBy("CTR"), SortBy("Clicks")], topn=10, totals=True)
    out = run_report(demo, spec)
    assert not any(c.endswith("/ Desktop") for c in out.columns)
    rows = {(r["month"], r["is_total"]): r for r in out.collect()}
    may, june = datetime.date(2025, 5, 1), datetime.date(2025, 6, 1)
    assert rows[(may, False)]["Campaign"] == "A"
    assert rows[(may, False)]["CTR / Mobile"] == pytest.approx(0.2)
    assert rows[(may, False)]["single_profit / Mobile"] == 120
    assert rows[(june, False)]["CTR / Mobile"] == pytest.approx(0.214286, abs=1e-6)
    assert rows[(june, True)]["Clicks / Mobile"] == 150
    assert rows[(june, True)]["Campaign"] is None


def test_top1_without_having_sorts_on_first_device_and_totals_include_hidden_rows(demo):
    spec = ReportSpec(rows=[Dimension("Campaign")], columns=[Dimension("Device")],
                      slicers=[Dimension("Date", "month", alias="month")], metrics=metrics(),
                      where=F.col("Country").isin("US", "CA") & (F.col("impr") > 0) & (F.col("Device") != "Tablet"),
                      sort_by=[SortBy("CTR"), SortBy("Clicks")], topn=1, totals=True)
    rows = {(r["month"], r["is_total"]): r for r in run_report(demo, spec).collect()}
    may, june = datetime.date(2025, 5, 1), datetime.date(2025, 6, 1)
    assert rows[(may, False)]["Campaign"] == "A" and rows[(may, False)]["position"] == 1
    assert rows[(may, True)]["CTR / Desktop"] == pytest.approx(0.4)
    assert rows[(may, True)]["Clicks / Desktop"] == 120 and rows[(may, True)]["Clicks / Mobile"] == 160
    assert rows[(june, False)]["Campaign"] == "B"
    assert rows[(june, True)]["CTR / Desktop"] == pytest.approx(0.38)
    assert rows[(june, True)]["Clicks / Mobile"] == 220


def test_null_measures_follow_report_rules(spark):
    # x = [1, NULL, 1]: sum 2, count 2, mean 1, nunique 2; x = [NULL]: sum 0, count 0, mean NULL, nunique 1.
    df = spark.createDataFrame([("a", 1), ("a", None), ("a", 1), ("b", None)], "k string, x long")
    spec = ReportSpec(rows=[Dimension("k")], metrics=[total_of("s", "x"), count_of("c", "x"), mean_of("m", "x"),
                                                       nunique_of("u", "x")])
    got = {r["k"]: r for r in run_report(df, spec).collect()}
    assert (got["a"]["s"], got["a"]["c"], got["a"]["m"], got["a"]["u"]) == (2, 2, 1.0, 2)
    assert (got["b"]["s"], got["b"]["c"], got["b"]["m"], got["b"]["u"]) == (0, 0, None, 1)


def test_not_equal_keeps_missing_rows(spark):
    df = spark.createDataFrame([(1,), (None,), (2,)], "x long")
    assert df.where(P.not_equal("x", 1)).count() == 2
    assert df.where(P.compare("x", 1, "gt")).count() == 1
    assert df.where(~P.compare("x", 1, "gt")).count() == 2
    assert df.where(P.in_set("x", [])).count() == 0
    assert df.where(P.in_set("x", [2, None])).count() == 2
    assert df.where(P.between("x", 1, 2, "left")).count() == 1


def test_pattern_helpers(spark):
    df = spark.createDataFrame([("Deep Massage",), ("a_b",), ("axb",), (None,), ("back\\slash",)], "s string")
    assert df.where(P.contains("s", "massage", case_insensitive=True)).count() == 1
    assert df.where(P.like("s", "a_b")).count() == 2
    assert df.where(P.like("s", "back\\slash")).count() == 1
    assert df.where(P.regex_match("s", "MASS", flags="i")).count() == 1
    assert df.where(P.not_like("s", "a%")).count() == 3


def test_sql_filter_keywords_are_optional():
    assert str(sql_predicate("WHERE x > 1")) == str(sql_predicate("x > 1"))
    assert str(sql_predicate("having x > 1")) == str(sql_predicate("x > 1"))
    with pytest.raises(ValueError):
        sql_predicate("WHERE   ")


def test_totals_do_not_change_with_top_n(demo):
    def totals(k):
        spec = ReportSpec(rows=[Dimension("Campaign")], slicers=[Dimension("Date", "m", alias="month")],
                          metrics=[total_of("Clicks", "clicks")], sort_by=[SortBy("Clicks")], topn=k, totals=True)
        return sorted((r["month"], r["Clicks"]) for r in run_report(demo, spec).where("is_total").collect())
    assert totals(1) == totals(10)


def test_result_does_not_depend_on_partitioning(demo):
    spec = ReportSpec(rows=[Dimension("Campaign")], columns=[Dimension("Device")], metrics=metrics(),
                      sort_by=[SortBy("Clicks")], totals=True)
    a = sorted(map(tuple, run_report(demo, spec).collect()), key=repr)
    b = sorted(map(tuple, run_report(demo.repartition(7), spec).collect()), key=repr)
    assert a == b


def test_unknown_sort_key_raises(demo):
    spec = ReportSpec(rows=[Dimension("Campaign")], metrics=[total_of("Clicks", "clicks")], sort_by=[SortBy("nope")])
    with pytest.raises(ValueError):
        run_report(demo, spec)


def test_saved_definition_round_trip(demo):
    definition = {
        "rows": ["Campaign"], "columns": [], "slicers": [{"name": "Date", "time_grain": "M", "alias": "month"}],
        "metrics": [{"name": "clicks", "agg": "sum", "expr": "clicks"},
                    {"name": "ctr", "agg": "ratio", "numerator": "clicks", "denominator": "impr"}],
        "where": "Device <> 'Tablet'", "having": None, "sort_by": [{"name": "clicks"}], "topn": 1,
        "limit": None, "totals": False,
    }
    rows = run_saved_report(demo, definition).collect()
    assert sorted((r["month"], r["Campaign"], r["clicks"]) for r in rows) == [
        (datetime.date(2025, 5, 1), "A", 180), (datetime.date(2025, 6, 1), "A", 240)]
    with pytest.raises(ValueError):
        run_saved_report(demo, {**definition, "bogus": 1})


def test_week_grain_starts_on_monday(spark):
    df = spark.createDataFrame([("2026-01-04",), ("2026-01-05",), ("not a date",)], "d string")
    spec = ReportSpec(rows=[Dimension("d", "w", alias="week")])
    got = sorted((r["week"], r["rows"]) for r in run_report(df, spec).collect() if r["week"] is not None)
    assert got == [(datetime.date(2025, 12, 29), 1), (datetime.date(2026, 1, 5), 1)]


def test_single_slice(demo):
    from tidewater.operators.report import single_slice
    spec = ReportSpec(rows=[Dimension("Campaign")], slicers=[Dimension("Date", "y", alias="year")],
                      metrics=[total_of("Clicks", "clicks")])
    assert single_slice(run_report(demo, spec), ["year"]).count() == 2
    monthly = ReportSpec(rows=[Dimension("Campaign")], slicers=[Dimension("Date", "m", alias="month")],
                         metrics=[total_of("Clicks", "clicks")])
    with pytest.raises(ValueError):
        single_slice(run_report(demo, monthly), ["month"])
