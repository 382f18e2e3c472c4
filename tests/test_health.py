"""Rolling robust statistics, daily score and CSV cleaning on small hand-built series."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tidewater.operators.rolling import robust_z, trailing, with_frame_median_mad


def test_rolling_median_mad_and_z_on_frame_of_three(spark):
    xs = [1, 2, 4, 4, 10]
    df = spark.createDataFrame([("s", i, float(x)) for i, x in enumerate(xs)], "k string, day int, x double")
    stats = with_frame_median_mad(df, F.col("x"), trailing(["k"], "day", 3), "f_")
    out = (stats.select("day", "x", F.col("f_median").alias("m"), F.col("f_mad").alias("mad"),
                        F.col("f_rows").alias("n"))
           .withColumn("lenient", F.coalesce(robust_z(F.col("x"), F.col("m"), F.col("mad")), F.lit(0.0)))
           .withColumn("strict", F.when(F.col("n") == 3, robust_z(F.col("x"), F.col("m"), F.col("mad"))))
           .orderBy("day").collect())
    assert [r["m"] for r in out] == [1, 1.5, 2, 4, 4]
    assert [r["mad"] for r in out] == [0, 0.5, 1, 0, 0]
    assert [round(r["lenient"], 4) for r in out] == [0, 0.6745, 1.349, 0, 0]
    assert [None if r["strict"] is None else round(r["strict"], 4) for r in out] == [None, None, 1.349, None, None]


def _series(spark, rows):
    return spark.createDataFrame(
        [(1, "c", datetime.date(2026, 1, 1) + datetime.timedelta(days=i), *r) for i, r in enumerate(rows)],
        "account_id long, campaign string, day date, impressions long, clicks long, cost double, conversions double")
