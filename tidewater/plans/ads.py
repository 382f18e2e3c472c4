"""Ad creative and quality jobs over the daily ad report (``ad_daily``).

An ad is identified by :func:`~tidewater.functions.text.ad_id`. Every per-ad
statistic is one hash aggregate keyed by that id (``min_by``/``max_by`` pick
the first or latest row), so no job rescans the table per ad and a hot
campaign only costs partial-aggregate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import (
    ad_id,
    creative_parts,
    leading_number,
    or_empty,
    relevance_score,
    valid_ad_row,
)
from tidewater.operators.ordering import with_global_position, with_group_position
from tidewater.plans.exports import account_of, classify_rows, node_entries, with_cells
from tidewater.sources.tables import read_table

HOT_BRAND_CAMPAIGN = "Brand | Core Search"


def valid_ad_rows(ad_daily: DataFrame) -> DataFrame:
    """Rows with campaign, ad group and day, tagged with their ``ad_id``."""
    return ad_daily.where(valid_ad_row()).withColumn("ad_id", ad_id())


def ad_creatives_frame(ad_daily: DataFrame) -> DataFrame:
    """Per ad: URL, headlines and descriptions of its first row (smallest ``row_id``)."""
    first = (valid_ad_rows(ad_daily)
             .groupBy("ad_id")
             .agg(F.min_by(F.struct("campaign", "ad_group", "final_url", "headlines", "descriptions"),
                           "row_id").alias("r")))
    return first.select(
        "ad_id", F.col("r.campaign").alias("campaign"), F.col("r.ad_group").alias("ad_group"),
        or_empty("r.final_url").alias("final_url"),
        F.coalesce(creative_parts("r.headlines"), F.array().cast("array<string>")).alias("headlines"),
        F.coalesce(creative_parts("r.descriptions"), F.array().cast("array<string>")).alias("descriptions"))


def ad_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creative of each ad: final URL, headlines and descriptions from its first report row."""
    return ad_creatives_frame(read_table(spark, data_dir, "ad_daily"))


def ad_quality_summary_frame(ad_daily: DataFrame) -> DataFrame:
    """Per ad: mean and latest quality score and relevance (0 when absent)."""
    rows = valid_ad_rows(ad_daily).select(
        "ad_id", "day", "row_id",
        leading_number("quality_score").alias("qs"),
        relevance_score("ad_relevance").cast("double").alias("rel"))
    return rows.groupBy("ad_id").agg(
        F.coalesce(F.avg("qs"), F.lit(0.0)).alias("avg_qs"),
        F.coalesce(F.avg("rel"), F.lit(0.0)).alias("avg_relevance"),
        F.max_by(F.struct("qs", "rel"), F.struct(F.col("day"), -F.col("row_id"))).alias("latest"),
    ).select(
        "ad_id", "avg_qs", "avg_relevance",
        F.coalesce(F.col("latest.qs"), F.lit(0.0)).alias("latest_qs"),
        F.coalesce(F.col("latest.rel"), F.lit(0.0)).alias("latest_relevance"))


def ad_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad: average and latest quality score and ad relevance."""
    return ad_quality_summary_frame(read_table(spark, data_dir, "ad_daily"))


def ad_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ads ranked by average quality score, best first; ties by ad id."""
    summary = ad_quality_summary(spark, data_dir).select("ad_id", "avg_qs")
    ranked = with_global_position(summary, [F.col("avg_qs").desc(), F.col("ad_id").asc()])
    return ranked.select("ad_id", F.col("position").cast("int").alias("position"), "avg_qs")


def ad_search_frame(ad_daily: DataFrame, term: str, campaign: str | None = None) -> DataFrame:
    """Ads whose creative text (URL, headlines, descriptions, campaign, group) contains ``term``, any case.

    With ``campaign``, only that campaign's ads are searched.
    """
    creatives = ad_creatives_frame(ad_daily)
    if campaign is not None:
        creatives = creatives.where(F.col("campaign") == campaign)
    text = F.concat_ws(" ", "final_url", F.array_join("headlines", " "),
                       F.array_join("descriptions", " "), "campaign", "ad_group")
    return (creatives.where(F.lower(text).contains(term.lower()))
            .select("ad_id", "campaign", "ad_group"))


def ad_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ads whose creative text mentions 'gift', ignoring case."""
    return ad_search_frame(read_table(spark, data_dir, "ad_daily"), "gift")


def aligned_ad_series_frame(ad_daily: DataFrame, campaign: str, account_id: int) -> DataFrame:
    """Daily score and relevance of one campaign's ads on the union of their dates.

    Every (ad, day) pair of the grid is produced from a per-ad day sequence over
    the campaign's date span, kept where some ad of the campaign has a row that
    day; days without the ad's own row give NULLs.
    """
    rows = (valid_ad_rows(ad_daily)
            .where((F.col("campaign") == campaign) & (F.col("account_id") == account_id)))
    per_day = rows.groupBy("ad_id", "day").agg(
        F.max_by(F.struct(F.col("quality_score"), F.col("ad_relevance")), "row_id").alias("r"))
    days = rows.select("day").distinct()
    span = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if span is None or span["lo"] is None:
        return per_day.select("ad_id", "day", F.lit(None).cast("double").alias("qs"),
                              F.lit(None).cast("int").alias("relevance")).limit(0)
    lo, hi = span["lo"], span["hi"]
    grid = (rows.select("ad_id").distinct()
            .select("ad_id", F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY"))).alias("day")))
    # The day table holds at most one row per calendar day of the span [lo, hi].
    grid = grid.join(F.broadcast(days), "day", "left_semi")
    qs = leading_number("r.quality_score")
    return (grid.join(per_day, ["ad_id", "day"], "left")
            .select("ad_id", "day",
                    F.when(qs != 0, qs).alias("qs"),
                    relevance_score("r.ad_relevance").cast("int").alias("relevance")))


def aligned_ad_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and relevance of the brand campaign's ads, aligned on the union of their dates."""
    return aligned_ad_series_frame(read_table(spark, data_dir, "ad_daily"), HOT_BRAND_CAMPAIGN, 1)


def distinct_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct campaign texts of valid rows, numbered in code-point order."""
    ad = read_table(spark, data_dir, "ad_daily")
    campaigns = ad.where(valid_ad_row()).select("campaign").distinct()
    ranked = with_global_position(campaigns, [F.col("campaign").asc()])
    return ranked.select("campaign", F.col("position").cast("int").alias("position"))


# -- URLs ---------------------------------------------------------------------

_URL = r"^(?i)(https?)://(?:[^/?#]*@)?([^/?#:@]+)(?::(\d*))?([^?#]*)"


def url_parts(url) -> dict:
    """Origin, directory, stem and extension of absolute http(s) URLs (NULL otherwise)."""
    u = F.col(url) if isinstance(url, str) else url
    scheme = F.lower(F.regexp_extract(u, _URL, 1))
    host = F.lower(F.regexp_extract(u, _URL, 2))
    port = F.regexp_extract(u, _URL, 3)
    raw_path = F.regexp_extract(u, _URL, 4)
    path = F.when(raw_path == "", F.lit("/")).otherwise(raw_path)
    default_port = F.when(scheme == "https", F.lit("443")).otherwise(F.lit("80"))
    origin = F.concat(scheme, F.lit("://"), host,
                      F.when((port != "") & (port != default_port), F.concat(F.lit(":"), port))
                      .otherwise(F.lit("")))
    directory = F.regexp_extract(path, r"^(.*/)", 1)
    file = F.regexp_extract(path, r"([^/]*)$", 1)
    extension = F.regexp_extract(file, r"(\.[^.]*)$", 1)
    return {"ok": F.regexp_like(u, F.lit(_URL)) & (host != ""), "origin": origin,
            "directory": directory, "file": file, "extension": extension}


def url_breakdown_frame(urls: DataFrame) -> DataFrame:
    """Count URLs (column ``url``) per origin, directory, file stem and extension.

    Landing URLs repeat across many report rows, so each distinct URL is
    counted first (partial aggregation before the shuffle) and parsed once.
    """
    distinct = urls.where(F.col("url").isNotNull()).groupBy("url").agg(F.count(F.lit(1)).alias("n"))
    p = url_parts("url")
    parts = distinct.select(
        "n", p["ok"].alias("ok"), p["origin"].alias("origin"), p["directory"].alias("directory"),
        p["file"].alias("file"), p["extension"].alias("extension")).where("ok")
    parts = parts.withColumn("stem", F.expr("left(file, length(file) - length(extension))"))
    return (parts.groupBy("origin", "directory", "stem", "extension")
            .agg(F.sum("n").cast("long").alias("urls")))


def url_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored page URLs and ad landing URLs split into origin, directory, stem and extension, counted."""
    pages = read_table(spark, data_dir, "site_pages").select(F.col("url"))
    ads = read_table(spark, data_dir, "ad_daily").select(F.col("final_url").alias("url"))
    return url_breakdown_frame(pages.unionByName(ads))


# Sort keys for ranking ads: text keys in locale (UNICODE collation) order, scores best first.
RANK_TEXT_KEYS = {"campaign": "campaign", "ad_group": "ad_group", "headline": "first_headline"}
RANK_SCORE_KEYS = ("avg_qs", "avg_relevance", "latest_qs", "latest_relevance")


def rank_ads_frame(ad_daily: DataFrame, by: str = "avg_qs") -> DataFrame:
    """All ads with a 1-based position by one key; ties by ad id.

    Text keys (campaign, ad group, first headline) sort in UNICODE collation
    order, ascending; score keys sort descending.
    """
    summary = ad_quality_summary_frame(ad_daily)
    creatives = ad_creatives_frame(ad_daily).select(
        "ad_id", "campaign", "ad_group", F.try_element_at("headlines", F.lit(1)).alias("first_headline"))
    ads = summary.join(creatives, "ad_id")
    if by in RANK_TEXT_KEYS:
        key = F.collate(F.coalesce(F.col(RANK_TEXT_KEYS[by]), F.lit("")), "UNICODE").asc()
    elif by in RANK_SCORE_KEYS:
        key = F.col(by).desc()
    else:
        raise ValueError(f"unknown ranking key {by!r}")
    return with_global_position(ads, [key, F.col("ad_id").asc()])


def all_ad_series_frame(ad_daily: DataFrame) -> DataFrame:
    """Score and relevance of every valid report row, numbered per ad by day and ``row_id``.

    Copies of a row count once; a score of 0 or a missing one is NULL.
    """
    rows = valid_ad_rows(ad_daily).dropDuplicates(["row_id"])
    qs = leading_number("quality_score")
    series = rows.select("row_id", "ad_id", "day", F.when(qs != 0, qs).cast("double").alias("qs"),
                         relevance_score("ad_relevance").cast("int").alias("relevance"))
    numbered = with_group_position(series, ["ad_id"], [F.col("day"), F.col("row_id")])
    return numbered.select("row_id", "ad_id", F.col("position").cast("long").alias("position"), "day", "qs", "relevance")


def ad_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ad's quality score and relevance over time, ready to chart."""
    return all_ad_series_frame(read_table(spark, data_dir, "ad_daily"))


def ad_series_frame(ad_daily: DataFrame, ad: str) -> DataFrame:
    """One ad's (day, score, relevance) in day order; a score of 0 or a missing one is NULL.

    Several rows on one day keep the one with the greatest ``row_id``.
    """
    rows = valid_ad_rows(ad_daily).where(F.col("ad_id") == ad)
    per_day = rows.groupBy("day").agg(
        F.max_by(F.struct("quality_score", "ad_relevance"), "row_id").alias("r"))
    qs = leading_number("r.quality_score")
    return per_day.select("day", F.when(qs != 0, qs).alias("qs"),
                          relevance_score("r.ad_relevance").cast("int").alias("relevance")).orderBy("day")


# -- headlines and budgets ----------------------------------------------------------------


def headline_performance_frame(ad_daily: DataFrame) -> DataFrame:
    """Impressions, clicks and conversions of all ads that carry a headline, per account.

    Many report rows show the same ad with the same headlines. So rows carry a
    96-bit hash of these texts while copies are dropped and figures added up;
    each task shuffles the texts themselves once.
    """
    figures, shown = ["impressions", "clicks", "conversions"], ["account_id", "ad_id", "headlines"]
    keys = {"_key": F.xxhash64(*shown), "_key2": F.hash(*shown)}
    rows = valid_ad_rows(ad_daily)
    totals = (rows.select("row_id", *[k.alias(name) for name, k in keys.items()], *figures).dropDuplicates(["row_id"])
              .groupBy(*keys).agg(*[F.sum(c).alias(c) for c in figures]))
    # Hashes pass over nulls: lists that differ only in nulls share a key, and have the same headlines.
    texts = rows.select(*shown).distinct().withColumns(keys).dropDuplicates(list(keys))
    headline = F.explode(F.array_distinct(F.transform("headlines", lambda h: F.trim(h))))
    per_ad = (texts.join(totals, list(keys)).select("account_id", "ad_id", headline.alias("headline"), *figures)
              .where(~F.col("headline").isin("", "--"))
              .groupBy("account_id", "headline", "ad_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures]))
    found = per_ad.groupBy("account_id", "headline").agg(
        F.count(F.lit(1)).alias("ads"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"), F.sum("conversions").cast("double").alias("conversions"))
    return found.withColumn("ctr", F.coalesce(F.try_divide(F.col("clicks"), F.col("impressions")), F.lit(0.0)))


def headline_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ad headlines work: figures of all ads that carry each headline."""
    return headline_performance_frame(read_table(spark, data_dir, "ad_daily"))


def budget_pacing_frame(ad_daily: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Each campaign's spend per day against the budget in the account's export that was in force on that day."""
    spend = (ad_daily.select("row_id", "account_id", F.trim("campaign").alias("campaign"), "day", "cost").dropDuplicates(["row_id"])
             .groupBy("account_id", "campaign", "day").agg(F.coalesce(F.sum("cost"), F.lit(0.0)).alias("spend")))
    tagged = export_rows.withColumn("account_id", account_of(F.col("file_name")))
    export = ["account_id", "file_name", "file_modified"]
    # Days and exports of an account in one line: each day takes the last export before it.
    none = F.lit(None)
    line = (spend.select("account_id", "day", none.cast("timestamp_ntz").alias("file_modified"), none.cast("string").alias("file_name")).distinct()
            .unionByName(tagged.select(*export, F.to_date("file_modified").alias("day")).distinct()))
    order = Window.partitionBy("account_id").orderBy("day", F.col("file_modified").asc_nulls_last(), "file_name")
    last = F.last(F.when(F.col("file_name").isNotNull(), F.struct("file_name", "file_modified")), ignorenulls=True)
    in_force = line.withColumn("last", last.over(order)).where(F.col("file_name").isNull()).select("account_id", "day", "last.*")
    text = F.trim(F.replace(F.col("v"), F.lit(","), F.lit("")))
    budgets = (node_entries(with_cells(classify_rows(tagged), ["budget"]), export).where("k = 'budget' and ad_group = '' and asset_group = ''")
               .select(*export, "campaign", F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?$"), text.cast("double")).alias("budget")))
    return (spend.join(in_force, ["account_id", "day"], "left").join(budgets, [*export, "campaign"], "left")
            .select("account_id", "campaign", "day", "spend", "budget", F.try_divide("spend", "budget").alias("used"), F.col("file_name").alias("export_file")))


def campaign_budget_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend of every campaign against the budget that was set at the time."""
    return budget_pacing_frame(read_table(spark, data_dir, "ad_daily"), read_table(spark, data_dir, "export_rows"))
