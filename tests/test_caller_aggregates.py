"""Aggregates written in Python, and reports with more column values than columns; all rows are made up."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from tidewater.operators import caller_aggregates, report
from tidewater.operators.report import Dimension, Measure, ReportSpec, SortBy, count_rows, run_report, total_of
from tidewater.plans import reports


def test_groups_are_merged_from_small_states(spark, monkeypatch):
    monkeypatch.setattr(caller_aggregates, "HELD_GROUPS", 2)
    seen = spark.sparkContext.accumulator(0)
    n = 40_000

    def partial(values):
        seen.add(1)
        assert len(values) <= 10_000  # an Arrow batch, never a whole group
        return len(values), float(values.fillna(0).sum()), float((values.fillna(0) ** 2).sum())

    spread = caller_aggregates.Steps(partial, lambda a, b: tuple(x + y for x, y in zip(a, b)), lambda s: s[2] / s[0] - (s[1] / s[0]) ** 2)
    # A third of the rows is in one group; one key is null.
    df = spark.range(n).select(F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.concat(F.lit("g"), F.col("id") % 7)).alias("k"),
                               (F.col("id") % 100).cast("double").alias("v")).repartition(6)
    rows = run_report(df, ReportSpec(rows=[Dimension("k")], metrics=[count_rows(), Measure("spread", F.col("v"), steps=spread)])).collect()
    groups = {}
    for i in range(n):
        groups.setdefault("hot" if i % 3 == 0 else f"g{i % 7}" if i % 3 == 1 else None, []).append(i % 100)
    assert {r.k: r.rows for r in rows} == {k: len(v) for k, v in groups.items()}
    assert {r.k: round(r.spread, 6) for r in rows} == {k: round(statistics.pvariance(v), 6) for k, v in groups.items()}
    assert seen.value > len(groups)


def test_small_groups_are_reduced_about_once(spark):
    calls, groups = spark.sparkContext.accumulator(0), 500

    def partial(values):
        calls.add(1)
        return float(values.sum())

    # Every task of the input has rows of every group.
    df = spark.range(groups * 16).select((F.col("id") % groups).alias("k"), F.lit(1.0).alias("v")).repartition(8)
    found = caller_aggregates.aggregate_by_steps(df, ["k"], {"v": (F.col("v"), caller_aggregates.Steps(partial, lambda a, b: a + b, lambda s: s))}).collect()
    assert len(found) == groups and {r.v for r in found} == {16.0}
    assert calls.value < 1.2 * groups


def test_campaign_report_with_callers_measures(spark, scratch):
    costs = [float(i) for i in range(1, 31)] + [None]
    rows = [("A", "2026-01-05", 1, c, 100.0) for c in costs] + [("B", "2026-01-09", 5, None, None)]
    spark.createDataFrame(rows, "campaign string, day string, clicks long, cost double, revenue double").withColumn("day", F.to_date("day")).write.parquet(f"{scratch}/ad_daily.parquet")
    a, b = sorted(reports.custom_report_measure(spark, scratch).collect(), key=lambda r: r.campaign)
    assert (a.clicks, a.cost_iqr, round(a.top_cost_share, 9), round(a.margin, 9)) == (31, 14.5, round(sum(range(21, 31)) / sum(range(1, 31)), 9), 0.845)
    assert (b.clicks, b.cost_iqr, b.top_cost_share, b.margin) == (5, None, None, None)


CELLS = [("s1", "a", "x1", 1), ("s1", "a", "x2", 5), ("s1", "b", "x1", 3), ("s1", "c", "x2", 9), ("s2", "a", "x3", 2), ("s2", "b", None, 4), ("s1", None, "x1", 2)]


@pytest.mark.parametrize("topn", [None, 2])
def test_long_form_holds_the_cells_of_the_wide_form(spark, topn):
    df = spark.createDataFrame(CELLS, "s string, r string, c string, v long")
    spec = dict(rows=[Dimension("r")], columns=[Dimension("c")], slicers=[Dimension("s")], metrics=[total_of("v", "v")], sort_by=[SortBy("v")], totals=True, topn=topn)
    wide = run_report(df, ReportSpec(**spec)).collect()
    long = run_report(df, ReportSpec(**spec, long_form=True)).collect()
    expected = {(w.s, w.r, c, w[f"v / {c}"], w.is_total, w.position) for w in wide for c in ("x1", "x2", "x3") if w[f"v / {c}"]}
    assert {(w.s, w.r, w.c, w.v, w.is_total, w.position) for w in long} == expected


def test_more_values_than_columns_stay_in_rows(spark):
    n = report.MAX_PIVOT_VALUES * 2
    df = spark.range(n).select(F.lit("r").alias("r"), F.col("id").alias("c"), F.lit(1).alias("v"))
    found = run_report(df, ReportSpec(rows=[Dimension("r")], columns=[Dimension("c")], metrics=[total_of("v", "v")]))
    assert found.columns == ["r", "c", "v", "is_total", "position"] and found.count() == n
