"""Readers for the delimited report files the jobs start from.

* Daily campaign performance CSV: two preamble lines, the header on line 3.
* Tab-separated ad quality reports: the same layout; a file that is not whole
  fails the read.
* UTF-16 editor exports: tab-separated with a byte-order mark, header on line
  1, all text; short rows are padded with empty fields.

Columns go by header name, in any order. Spark splits large files, and every
part is parsed where it is read (see :mod:`tidewater.sources.delivered_files`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.delivered_files import folder_records


def file_name_of(path: Column) -> Column:
    """The last part of a file URI, percent-decoded ('%20' back to a blank; '+' kept)."""
    last = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.url_decode(F.replace(last, F.lit("+"), F.lit("%2B")))


def _report_rows(records: DataFrame, lines_above: int) -> DataFrame:
    """``records`` with their file's name; ``line_no`` numbers them, after the lines above and without empty lines."""
    return records.select(file_name_of(F.col("file_path")).alias("file_name"), F.col("file_modified").cast("timestamp_ntz").alias("file_modified"),
                          (F.col("record_no") + lines_above).alias("line_no"), "fields")


def _field(name: str) -> Column:
    return F.coalesce(F.col("fields")[name], F.lit(""))


# -- daily performance CSV ------------------------------------------------------------

PERF_HEADER = ("Day", "Campaign", "Impr.", "Clicks", "Cost", "Conversions")
PERF_COLUMNS = ("day", "campaign", "impressions", "clicks", "cost", "conversions")


def read_performance_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Performance CSV files as text lines in the shape of ``perf_rows``.

    The account id is the number after 'Campaign performance ' in the file name.
    """
    t = _report_rows(folder_records(spark, paths, ",", preamble=2), 3)
    account = F.regexp_extract("file_name", r"Campaign performance (\d+)", 1).try_cast("long")
    return t.select(F.xxhash64("file_name", "line_no").alias("line_id"), account.alias("account_id"),
                    _field("Campaign").alias("campaign"), "file_name", "line_no",
                    *[_field(h).alias(c) for h, c in zip(PERF_HEADER, PERF_COLUMNS) if c != "campaign"])


# -- ad quality report TSV -----------------------------------------------------------

HEADLINES, DESCRIPTIONS = 15, 4
AD_REPORT_HEADER = (("Day", "Account", "Campaign", "Ad group", "Ad type", "Final URL")
                    + tuple(f"Headline {i}" for i in range(1, HEADLINES + 1))
                    + tuple(f"Description {i}" for i in range(1, DESCRIPTIONS + 1))
                    + ("Custom parameter", "Device", "Country", "Impr.", "Clicks", "Cost", "Conversions",
                       "Revenue", "Quality Score", "Ad relevance"))


def read_ad_report_tsv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Tab-separated ad report files as rows of the ``ad_daily`` shape.

    A file with an unclosed quote, or with a record whose field count differs
    from the header's, fails the read, so a corrupt file is rejected rather than
    half-loaded. ``row_id`` is derived from the file and line, ``loaded_at`` is
    the file's modification time.
    """
    records = folder_records(spark, paths, "\t", preamble=2, whole_only=True)
    whole = F.when(F.col("record_no").isNull(), F.raise_error(F.concat(F.lit("not a whole file: "), F.col("file_path"))).cast("boolean")).otherwise(F.lit(True))
    t = _report_rows(records.where(whole), 3)

    def number(header: str, kind: str) -> Column:
        return F.when(_field(header) != "", _field(header)).cast(kind)

    return t.select(
        F.xxhash64("file_name", "line_no").alias("row_id"), number("Account", "long").alias("account_id"),
        _field("Day").try_cast("date").alias("day"), _field("Campaign").alias("campaign"), _field("Ad group").alias("ad_group"),
        _field("Ad type").alias("ad_type"), _field("Final URL").alias("final_url"),
        F.array(*[_field(f"Headline {i}") for i in range(1, HEADLINES + 1)]).alias("headlines"),
        F.array(*[_field(f"Description {i}") for i in range(1, DESCRIPTIONS + 1)]).alias("descriptions"),
        _field("Custom parameter").alias("custom_parameter"), _field("Device").alias("device"), _field("Country").alias("country"),
        number("Impr.", "long").alias("impressions"), number("Clicks", "long").alias("clicks"),
        *[number(h, "double").alias(h.lower()) for h in ("Cost", "Conversions", "Revenue")],
        _field("Quality Score").alias("quality_score"), _field("Ad relevance").alias("ad_relevance"),
        F.col("file_modified").alias("loaded_at"))


# -- UTF-16 editor exports ------------------------------------------------------------

EXPORT_HEADER = {
    "Campaign": "campaign", "Ad Group": "ad_group", "Asset Group": "asset_group",
    "Campaign Type": "campaign_type", "Budget": "budget", "Bid Strategy Type": "bid_strategy",
    "Status": "status", "Max CPC": "max_cpc", "Final URL": "final_url",
    "Headline 1": "headline_1", "Headline 2": "headline_2", "Headline 3": "headline_3",
    "Description 1": "description_1", "Description 2": "description_2", "Path 1": "path_1",
    "Callout text": "callout_text", "Phone Number": "phone_number", "Keyword": "keyword",
    "Location": "location", "Radius": "radius",
}


def read_editor_exports(spark: SparkSession, paths: str | Sequence[str],
                        header: dict[str, str] = EXPORT_HEADER, encoding: str = "utf-16-le") -> DataFrame:
    """UTF-16 tab-separated editor exports in the shape of ``export_rows``.

    Short rows are padded with '' and extra fields dropped. Files of the other
    byte order need ``encoding='utf-16-be'``; the wrong one is an error.
    """
    t = _report_rows(folder_records(spark, paths, "\t", encoding), 1)
    return t.select(F.xxhash64("file_name", "line_no").alias("line_id"), "file_name", "file_modified",
                    "line_no", *[_field(h).alias(c) for h, c in header.items()])


def latest_export_path(spark: SparkSession, pattern: str) -> str:
    """Path of the newest file matching ``pattern``; an error when none matches.

    Only the file listing is read (``binaryFile`` without its content column).
    """
    listing = spark.read.format("binaryFile").load(pattern).select("path", "modificationTime")
    row = listing.agg(F.max_by("path", "modificationTime").alias("p")).first()
    if row is None or row["p"] is None:
        raise FileNotFoundError(f"no export matches {pattern}")
    return row["p"]
