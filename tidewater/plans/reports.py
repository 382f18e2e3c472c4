"""Campaign reports over the daily ad report table (``ad_daily``).

Each job is one declarative :class:`~tidewater.operators.report.ReportSpec` or a
single grouped aggregate; Spark plans the filters into the Parquet scan and
runs the aggregates with map-side partial aggregation, so the hot brand
campaign (a tenth of all rows) costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import predicates as P
from tidewater.operators.caller_aggregates import Steps
from tidewater.operators.report import (
    Dimension,
    aggregate_cells,
    ReportSpec,
    SortBy,
    count_of,
    count_rows,
    max_of,
    mean_of,
    min_of,
    nunique_of,
    ratio_of_sums,
    Measure,
    row_measure,
    run_report,
    run_saved_report,
    total_of,
)
from tidewater.sources.tables import new_work_dir, read_table

DEVICES = ("Desktop", "Mobile", "Other")
PIVOT_METRICS = ("clicks", "impressions", "ctr", "cpc", "single_profit")


def _snake_label(metric: str, values) -> str:
    return "_".join([metric] + [str(v).lower() for v in values])


def campaign_device_metrics():
    """Clicks, impressions, CTR, CPC and single profit of one report cell."""
    return [
        total_of("clicks", "clicks"),
        total_of("impressions", "impressions"),
        ratio_of_sums("ctr", "clicks", "impressions", 0.0),
        ratio_of_sums("cpc", "cost", "clicks", 0.0),
        row_measure("single_profit", F.col("revenue") - F.col("cost"), agg="sum"),
    ]


def campaign_device_filter():
    """US and CA rows with impressions, without tablets; NULLs drop the row."""
    return (F.col("country").isin("US", "CA") & (F.col("impressions") > 0)
            & (F.col("device") != "Tablet"))


def _pivot_output(report: DataFrame) -> DataFrame:
    metric_cols = [f"{m}_{d.lower()}" for m in PIVOT_METRICS for d in DEVICES]
    return report.select(
        F.col("month"), F.col("campaign"), F.col("is_total"), F.col("position"),
        *[F.col(c).cast("double" if not c.startswith(("clicks", "impressions")) else "bigint").alias(c)
          for c in metric_cols])


def campaign_pivot_spec(having: str | None = "ctr >= 0.15 AND clicks >= 100", topn: int = 10,
                        sort_by: Sequence[str] = ("ctr", "clicks")) -> ReportSpec:
    """Campaigns by device per month, ranked by CTR then clicks, with totals."""
    return ReportSpec(
        rows=[Dimension("campaign")],
        columns=[Dimension("device")],
        slicers=[Dimension("day", "month", alias="month")],
        metrics=campaign_device_metrics(),
        where=campaign_device_filter(),
        having=having,
        sort_by=[SortBy(name) for name in sort_by],
        topn=topn,
        totals=True,
        pivot_values=[(d,) for d in DEVICES],
        pivot_label=_snake_label,
    )


def campaign_pivot_report_frame(ad_daily: DataFrame, having: str | None = "ctr >= 0.15 AND clicks >= 100",
                                topn: int = 10, sort_by: Sequence[str] = ("ctr", "clicks")) -> DataFrame:
    """Monthly campaign-by-device report with a cell filter, top ``topn`` per month and totals."""
    return _pivot_output(run_report(ad_daily, campaign_pivot_spec(having, topn, sort_by)))


def campaign_pivot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns by device per month: cells with CTR >= 0.15 and 100+ clicks, top 10, totals; written as a table by month."""
    report = campaign_pivot_report_frame(read_table(spark, data_dir, "ad_daily"))
    path = f"{new_work_dir(spark, 'campaign-report')}/table"
    write_report(report, path)
    return spark.read.schema(report.schema).parquet(path).select(*report.columns)


def campaign_top_desktop_frame(ad_daily: DataFrame) -> DataFrame:
    """Per month, the campaign with the best desktop CTR, then clicks; campaigns without desktop cells come last."""
    return campaign_pivot_report_frame(ad_daily, having=None, topn=1, sort_by=("ctr_desktop", "clicks_desktop"))


def campaign_pivot_top1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same report without a cell filter: the top campaign per month by desktop figures, totals over all."""
    return campaign_top_desktop_frame(read_table(spark, data_dir, "ad_daily"))


def write_report(report: DataFrame, path: str, partition_by: str = "month") -> None:
    """Write a report as a Parquet table partitioned by its slicer.

    Dynamic partition overwrite replaces only the slices present in ``report``,
    so rerunning a month rewrites that month alone.
    """
    (report.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))


def account_day_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and day: rows, sums, count, mean, min, max and distinct devices."""
    ad = read_table(spark, data_dir, "ad_daily")
    spec = ReportSpec(
        rows=[Dimension("account_id"), Dimension("day")],
        metrics=[
            count_rows("rows"),
            total_of("clicks_sum", "clicks"),
            total_of("cost_sum", F.col("cost")),
            count_of("cost_count", "cost"),
            mean_of("cost_avg", "cost"),
            min_of("cost_min", "cost"),
            max_of("cost_max", "cost"),
            nunique_of("device_nunique", "device"),
        ],
    )
    cells = aggregate_cells(ad, spec)
    return cells.select(
        "account_id", "day", "rows", F.col("clicks_sum").cast("bigint").alias("clicks_sum"),
        F.col("cost_sum").cast("double").alias("cost_sum"), "cost_count", "cost_avg",
        "cost_min", "cost_max", "device_nunique")


def weekly_campaign_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (Monday-start) totals per account and campaign, campaign text as stored."""
    ad = read_table(spark, data_dir, "ad_daily")
    spec = ReportSpec(
        rows=[Dimension("account_id"), Dimension("campaign"), Dimension("day", "week", alias="week")],
        metrics=[
            count_rows("rows"),
            total_of("impressions", "impressions"),
            total_of("clicks", "clicks"),
            total_of("cost", "cost"),
            total_of("conversions", "conversions"),
            total_of("revenue", "revenue"),
        ],
    )
    cells = aggregate_cells(ad, spec)
    return cells.select(
        "account_id", "campaign", "week", "rows",
        F.col("impressions").cast("bigint").alias("impressions"),
        F.col("clicks").cast("bigint").alias("clicks"),
        *[F.col(c).cast("double").alias(c) for c in ("cost", "conversions", "revenue")])


def filtered_campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign totals under two-valued predicates: not-equal keeps NULLs, pattern, set and range tests."""
    ad = read_table(spark, data_dir, "ad_daily")
    keep = P.all_of([
        P.not_equal("device", "Tablet"),
        P.contains("campaign", "massage", case_insensitive=True),
        P.in_set("country", ["US", "CA", None]),
        P.between("cost", 1, 50),
    ])
    return (ad.where(keep).groupBy("campaign")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost")))


# A stored report: weekly campaigns of account 1 by country, five best by clicks, with totals.
WEEKLY_COUNTRY_REPORT = """
{
  "rows": ["campaign"],
  "columns": ["country"],
  "slicers": [{"name": "day", "time_grain": "week", "alias": "week"}],
  "metrics": [
    {"name": "clicks", "agg": "sum", "expr": "clicks"},
    {"name": "cost", "agg": "sum", "expr": "cost"},
    {"name": "cpc", "agg": "ratio", "numerator": "cost", "denominator": "clicks", "fill": 0.0}
  ],
  "where": "account_id = 1",
  "having": "clicks > 0",
  "sort_by": [{"name": "clicks", "ascending": false}],
  "topn": 5,
  "limit": null,
  "totals": true,
  "pivot_values": ["CA", "US"]
}
"""


def saved_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored report definition (weekly campaigns by country) run against the ad report."""
    return run_saved_report(read_table(spark, data_dir, "ad_daily"), WEEKLY_COUNTRY_REPORT)


def report_sql_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly campaign report whose row and cell filters arrive as SQL text."""
    spec = ReportSpec(
        rows=[Dimension("account_id"), Dimension("campaign")],
        slicers=[Dimension("day", "month", alias="month")],
        metrics=[total_of("clicks", "clicks"), total_of("impressions", "impressions"),
                 ratio_of_sums("ctr", "clicks", "impressions")],
        where="WHERE country IN ('US', 'CA') AND impressions > 0 AND device IS NOT NULL",
        having="HAVING clicks >= 20",
        sort_by=[SortBy("ctr")],
        totals=True,
    )
    return run_report(read_table(spark, data_dir, "ad_daily"), spec)


def top_share_measure(name: str, column: str, n: int = 10) -> Measure:
    """A caller's aggregate: the share of a sum that its ``n`` largest values make up; null if the sum is 0.

    Its state is a sum and ``n`` values, however many rows a group has.
    """
    def partial(values: pd.Series) -> tuple[float, list[float]]:
        present = np.sort(values.dropna().to_numpy())
        return float(present.sum()), present[::-1][:n].tolist()

    def merge(a: tuple[float, list[float]], b: tuple[float, list[float]]) -> tuple[float, list[float]]:
        return a[0] + b[0], sorted(a[1] + b[1], reverse=True)[:n]

    return Measure(name, F.col(column).cast("double"), steps=Steps(partial, merge, lambda s: sum(s[1]) / s[0] if s[0] else None))


def custom_report_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly campaign report with a caller's expressions (profit margin, spread of cost) and a caller's aggregate.

    The spread is the distance between the quartiles of cost; the aggregate is
    the share of cost that the ten costliest rows make up.
    """
    margin = F.try_divide(F.col("revenue") - F.col("cost"), F.col("revenue"))
    quartiles = F.percentile("cost", F.array(F.lit(0.25), F.lit(0.75)))
    spec = ReportSpec(
        rows=[Dimension("campaign")],
        slicers=[Dimension("day", "month", alias="month")],
        metrics=[total_of("clicks", "clicks"), row_measure("margin", margin, "mean"),
                 Measure("cost_iqr", quartiles[1] - quartiles[0]),
                 top_share_measure("top_cost_share", "cost")],
        sort_by=[SortBy("clicks")],
    )
    return run_report(read_table(spark, data_dir, "ad_daily"), spec)
