"""Data-quality and trend views: ad report deliveries, campaign spellings, relevance trends, lead times.

Each is a grouped aggregate with map-side partial aggregation; the one window
(relevance trend) runs per ad over its weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import ad_id, relevance_score, valid_ad_row
from tidewater.sources.tables import read_table

# A row counts as late when it was loaded this many days or more after its day.
LATE_DAYS = 14
METRICS = ("impressions", "clicks", "cost", "conversions", "revenue")


def ad_delivery_quality_frame(ad_daily: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per account and day: rows, distinct rows, repeated deliveries, late loads and empty metric cells.

    ``repeated_rows`` is rows minus distinct ``row_id``s (copies share a row id).
    """
    late = F.datediff(F.to_date("loaded_at"), F.col("day")) >= late_days
    missing = sum(F.col(m).isNull().cast("int") for m in METRICS)
    return ad_daily.groupBy("account_id", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("row_id").alias("distinct_rows"),
        F.count_if(late).alias("late_rows"),
        F.sum(missing).cast("long").alias("missing_metric_cells"),
        F.count_if(F.col("device").isNull()).alias("missing_device"),
        F.count_if(F.col("country").isNull()).alias("missing_country"),
    ).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def ad_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and day: repeated deliveries, late loads and empty cells of the ad report."""
    return ad_delivery_quality_frame(read_table(spark, data_dir, "ad_daily"))


def campaign_name_variants_frame(ad_daily: DataFrame) -> DataFrame:
    """Campaign names that differ only by outer blanks or letter case, per account.

    One row per (account, trimmed lower-cased name) with more than one stored
    spelling: the spellings in code-point order and the rows under each.
    """
    spellings = (ad_daily.groupBy("account_id", "campaign").agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("normalized", F.lower(F.trim("campaign"))))
    grouped = spellings.groupBy("account_id", "normalized").agg(
        F.sort_array(F.collect_list(F.struct("campaign", "rows"))).alias("variants"))
    return grouped.where(F.size("variants") > 1).select(
        "account_id", "normalized", F.size("variants").alias("spellings"),
        F.transform("variants", lambda v: v["campaign"]).alias("campaigns"),
        F.transform("variants", lambda v: v["rows"]).alias("rows"))


def campaign_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns stored under several spellings (outer blanks, letter case) in the ad report."""
    return campaign_name_variants_frame(read_table(spark, data_dir, "ad_daily"))


def ad_relevance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad and week (Monday start): mean relevance, change from the ad's previous week, falling flag.

    Weeks without a relevance value are left out; an ad's first week has no change.
    The window runs per ad over its weeks, so its size is bounded by the calendar.
    """
    ad = read_table(spark, data_dir, "ad_daily")
    rows = ad.where(valid_ad_row()).select(
        ad_id().alias("ad_id"), F.date_trunc("week", F.col("day").cast("timestamp_ntz")).cast("date").alias("week"),
        relevance_score("ad_relevance").cast("double").alias("rel"))
    weekly = rows.groupBy("ad_id", "week").agg(F.avg("rel").alias("avg_relevance"),
                                               F.count("rel").alias("scored_rows"))
    weekly = weekly.where(F.col("avg_relevance").isNotNull())
    prev = F.lag("avg_relevance").over(Window.partitionBy("ad_id").orderBy("week"))
    return (weekly.withColumn("change", F.col("avg_relevance") - prev)
            .withColumn("falling", F.coalesce(F.col("change") < 0, F.lit(False))))


def booking_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service and start month: bookings, and days from a booking's first fetch to its start.

    A booking's start is that of its newest fetch; its first fetch is the
    earliest ``fetched_at`` of any of its versions (one aggregate per id).
    """
    b = read_table(spark, data_dir, "bookings")
    per_id = b.groupBy("id").agg(
        F.max_by(F.struct("service_id", "start_datetime"), "fetched_at").alias("cur"),
        F.min("fetched_at").alias("first_fetch"))
    lead = per_id.select(
        F.col("cur.service_id").alias("service_id"),
        F.trunc(F.col("cur.start_datetime").cast("date"), "MM").alias("month"),
        F.datediff(F.col("cur.start_datetime").cast("date"), F.col("first_fetch").cast("date")).alias("lead_days"))
    return lead.groupBy("service_id", "month").agg(
        F.count(F.lit(1)).alias("bookings"), F.avg("lead_days").alias("avg_lead_days"),
        F.min("lead_days").alias("min_lead_days"), F.max("lead_days").alias("max_lead_days"),
        F.count_if(F.col("lead_days") <= 7).alias("within_week"))
