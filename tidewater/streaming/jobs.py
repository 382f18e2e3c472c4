"""Structured Streaming forms of the incremental jobs.

Every job is ``run_*(spark, source, output, checkpoint, ...)``: it streams
Parquet files from ``source`` with an ``availableNow`` trigger (use any other
trigger in production by passing ``trigger``), keeps its progress and state
in ``checkpoint``, and writes micro-batches idempotently under ``output``. A
matching ``*_table(spark, output)`` resolves the output into the current
table. Running a job again with the same checkpoint processes only files
that arrived since, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators.latest import latest_by_key
from tidewater.plans import logs
from tidewater.plans.ingest import bookings_table, upsert_bookings
from tidewater.plans.workbooks import LOG_SHEET, distinct_names, snapshot_rows, table_changes
from tidewater.sources.tables import new_work_dir, read_table
from tidewater.streaming.io import (
    ARRIVAL,
    batch_folder_writer,
    compact_batches,
    numbered_folders,
    read_batches,
    read_stream,
    run_available,
)


def _start(df: DataFrame, output: str, checkpoint: str, mode: str, trigger: dict | None, write=None):
    w = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(write or batch_folder_writer(output)))
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _schema(spark: SparkSession, source: str) -> StructType:
    return spark.read.parquet(source).schema


# -- log counters ---------------------------------------------------------------------

LOG_COUNTS_SCHEMA = "total long, info long, warn long, error long, debug long, requests long, healthy boolean"


def run_log_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                   trigger: dict | None = None, max_files_per_trigger: int | None = None) -> None:
    """Running log counters over all lines seen; each batch writes the complete one-row result."""
    lines = read_stream(spark, source, _schema(spark, source), max_files_per_trigger)
    parsed = lines.select(*[c.alias(n) for n, c in logs.parsed_columns(F.col("value")).items()])
    counts = logs.with_health(parsed.groupBy().agg(*logs.counter_aggs()))
    run_available(_start(counts, output, checkpoint, "complete", trigger))


def log_counts_table(spark: SparkSession, output: str) -> DataFrame:
    """The counters written by the latest batch."""
    rows = read_batches(spark, output, StructType.fromDDL(LOG_COUNTS_SCHEMA))
    return rows.withColumn("_k", F.lit(0)).transform(
        lambda df: latest_by_key(df, "_k", "batch_id")).drop("_k", "batch_id")


def stream_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log counters kept by a checkpointed stream over the server log lines."""
    work = new_work_dir(spark, "log-counts")
    run_log_counts(spark, _table_path(data_dir, "app_logs"), f"{work}/out", f"{work}/checkpoint")
    return log_counts_table(spark, f"{work}/out")


# -- workbook change log ------------------------------------------------------------


def change_log_rows(events: DataFrame, log_sheet: str = LOG_SHEET) -> DataFrame:
    """Edits (outside the log sheet) and new sheets as change-log rows."""
    kept = events.where(((F.col("event") == "Edit") & (F.col("sheet") != log_sheet))
                        | (F.col("event") == "NewSheet"))
    return kept.select(
        "seq", F.col("logged_at").alias("time"), "event", "workbook", "sheet",
        F.when(F.col("event") == "Edit", F.col("address")).otherwise(F.lit("")).alias("name_or_addr"),
        F.lit("").alias("more"))


def run_change_log(spark: SparkSession, source: str, output: str, checkpoint: str,
                   trigger: dict | None = None, max_files_per_trigger: int | None = None) -> None:
    events = read_stream(spark, source, _schema(spark, source), max_files_per_trigger)
    run_available(_start(change_log_rows(events), output, checkpoint, "append", trigger))


CHANGE_LOG_SCHEMA = ("seq long, time timestamp_ntz, event string, workbook string, sheet string, "
                     "name_or_addr string, more string")


def change_log_table(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, StructType.fromDDL(CHANGE_LOG_SCHEMA)).drop("batch_id")


def stream_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits and new-sheet events appended to a change log by a checkpointed stream."""
    work = new_work_dir(spark, "change-log")
    run_change_log(spark, _table_path(data_dir, "workbook_events"), f"{work}/out", f"{work}/checkpoint")
    return change_log_table(spark, f"{work}/out")


# -- table snapshots ----------------------------------------------------------------

TABLE_EVENTS_SCHEMA = ("workbook string, sheet string, seq long, event string, table_name string, "
                       "address string, logged_at timestamp_ntz")
KNOWN_SCHEMA = "workbook string, sheet string, known_seq long, known array<struct<name:string,address:string>>"


def known_tables(spark: SparkSession, state: str, before: int | None = None) -> DataFrame:
    """Each sheet's last applied snapshot, as of the newest batch (or the last one ``before`` a batch)."""
    done = [n for n, complete in numbered_folders(spark, state, "batch_id=").items() if complete and (before is None or n < before)]
    return spark.read.schema(KNOWN_SCHEMA).parquet(f"{state}/batch_id={max(done)}") if done else spark.createDataFrame([], KNOWN_SCHEMA)


def apply_snapshots(snapshots: DataFrame, known: DataFrame) -> DataFrame:
    """The snapshots that count, with the table lists before (``prev``) and after (``cur``) each.

    They are applied in order of arrival. One whose ``seq`` isn't above all that
    its sheet has applied is stale and left out.
    """
    arrived = Window.partitionBy("workbook", "sheet").orderBy(*ARRIVAL)
    earlier = F.max("seq").over(arrived.rowsBetween(Window.unboundedPreceding, -1))
    rows = (snapshots.select("workbook", "sheet", "seq", "is_baseline", "logged_at", *ARRIVAL, distinct_names(F.col("tables")).alias("cur"))
            .join(known, ["workbook", "sheet"], "left"))
    # greatest() passes over nulls; it is null only for a sheet's first snapshot.
    applied = rows.withColumn("last", F.greatest(earlier, F.col("known_seq"))).where(F.col("last").isNull() | (F.col("seq") > F.col("last")))
    return applied.withColumn("prev", F.coalesce(F.lag("cur").over(arrived), F.col("known"), F.array()))


def _snapshot_events(batch: DataFrame, batch_id: int, state: str) -> DataFrame:
    """Table events of one micro-batch; the state after it is written as a folder of its own, which a rerun replaces."""
    known = known_tables(batch.sparkSession, state, batch_id)
    applied = apply_snapshots(snapshot_rows(batch), known)
    newest = applied.groupBy("workbook", "sheet").agg(F.max("seq").alias("known_seq"), F.max_by("cur", "seq").alias("known"))
    after = latest_by_key(known.unionByName(newest), ["workbook", "sheet"], "known_seq")
    after.write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")
    return table_changes(applied, "logged_at")


def run_snapshot_diff(spark: SparkSession, source: str, output: str, checkpoint: str,
                      trigger: dict | None = None, max_files_per_trigger: int | None = None) -> None:
    """Table creations and deletions per batch; ``output/known`` keeps each sheet's tables between batches and restarts."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch_folder_writer(output)(_snapshot_events(batch, batch_id, f"{output}/known"), batch_id)

    events = read_stream(spark, source, _schema(spark, source), max_files_per_trigger)
    run_available(_start(events, output, checkpoint, "append", trigger, write))


def table_events_table(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, StructType.fromDDL(TABLE_EVENTS_SCHEMA)).drop("batch_id")


def stream_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table creations and deletions from a stream of table-list snapshots that keeps each sheet's known tables."""
    work = new_work_dir(spark, "snapshot-diff")
    run_snapshot_diff(spark, _table_path(data_dir, "workbook_events"), f"{work}/out", f"{work}/checkpoint")
    return table_events_table(spark, f"{work}/out").drop("logged_at")


def run_change_monitor(spark: SparkSession, source: str, output: str, checkpoint: str,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None) -> None:
    """The whole monitor: edits, new sheets and table changes go to one change log, in one pass over the events."""
    def write(batch: DataFrame, batch_id: int) -> None:
        tables = _snapshot_events(batch, batch_id, f"{output}/known").select(
            "seq", F.col("logged_at").alias("time"), "event", "workbook", "sheet", F.col("table_name").alias("name_or_addr"), F.col("address").alias("more"))
        batch_folder_writer(output)(change_log_rows(batch).unionByName(tables), batch_id)

    events = read_stream(spark, source, _schema(spark, source), max_files_per_trigger)
    run_available(_start(events, output, checkpoint, "append", trigger, write))


def workbook_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One change log of edits, new sheets and table creations and deletions."""
    work = new_work_dir(spark, "change-feed")
    run_change_monitor(spark, _table_path(data_dir, "workbook_events"), f"{work}/out", f"{work}/checkpoint")
    return change_log_table(spark, f"{work}/out")


# -- ad report totals -------------------------------------------------------------------

AD_TOTALS_SCHEMA = ("account_id long, campaign string, day date, rows long, impressions long, clicks long, "
                    "cost double")
AD_TOTAL_KEYS = ("account_id", "campaign", "day")


def run_ad_daily_totals(spark: SparkSession, source: str, output: str, checkpoint: str,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None) -> None:
    """Daily totals per account and campaign; late rows update their day (no watermark).

    Update mode: each batch writes the new totals of the keys it touched.
    """
    rows = read_stream(spark, source, _schema(spark, source), max_files_per_trigger)
    totals = rows.groupBy(*AD_TOTAL_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("long").alias("impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("clicks"),
        F.coalesce(F.sum("cost"), F.lit(0.0)).cast("double").alias("cost"))
    run_available(_start(totals, output, checkpoint, "update", trigger))


def ad_daily_totals_table(spark: SparkSession, output: str) -> DataFrame:
    """Current totals: per key, the row of the latest batch that updated it."""
    log = read_batches(spark, output, StructType.fromDDL(AD_TOTALS_SCHEMA))
    return latest_by_key(log, list(AD_TOTAL_KEYS), "batch_id").drop("batch_id")


def compact_ad_daily_totals(spark: SparkSession, output: str) -> int | None:
    """Fold the written batches into one snapshot of current totals (newest row per key)."""
    return compact_batches(spark, output, StructType.fromDDL(AD_TOTALS_SCHEMA),
                           lambda rows: latest_by_key(rows, list(AD_TOTAL_KEYS), "batch_id"))


def stream_ad_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per account and campaign from a checkpointed stream of report rows."""
    work = new_work_dir(spark, "ad-totals")
    run_ad_daily_totals(spark, _table_path(data_dir, "ad_daily"), f"{work}/out", f"{work}/checkpoint")
    return ad_daily_totals_table(spark, f"{work}/out")


# -- booking versions -----------------------------------------------------------------

def run_booking_upsert(spark: SparkSession, source: str, output: str, checkpoint: str,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None) -> None:
    """Merge each batch of fetched booking versions by id into the bookings table ``output``.

    A batch writes the version of the table that has its number, so a batch
    that runs again after a stop replaces what it wrote.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_bookings(batch.sparkSession, batch, output, batch_id + 1)

    rows = read_stream(spark, source, _schema(spark, source), max_files_per_trigger)
    run_available(_start(rows, output, checkpoint, "append", trigger, merge))


def stream_booking_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bookings table maintained from a checkpointed stream of fetched versions."""
    work = new_work_dir(spark, "booking-upsert")
    run_booking_upsert(spark, _table_path(data_dir, "bookings"), f"{work}/table", f"{work}/checkpoint")
    return bookings_table(spark, f"{work}/table")


# -- promo code redemptions -----------------------------------------------------------

USES_SCHEMA = "promo_code_id long, uses long"


def run_redemptions(spark: SparkSession, source: str, output: str, checkpoint: str,
                    trigger: dict | None = None, max_files_per_trigger: int | None = None) -> None:
    """Uses per code: distinct booking ids that carry the code, counted once however often re-fetched."""
    rows = read_stream(spark, source, _schema(spark, source), max_files_per_trigger)
    uses = (rows.where(F.col("promo_code_id").isNotNull()).select("id", "promo_code_id")
            .dropDuplicates(["id", "promo_code_id"])
            .groupBy("promo_code_id").agg(F.count(F.lit(1)).alias("uses")))
    run_available(_start(uses, output, checkpoint, "update", trigger))


def redeemed_codes(codes: DataFrame, uses: DataFrame) -> DataFrame:
    """Final state per code after ``uses``: count lowered to a floor of 0.

    A code with new uses and none left can't be used any more, also if it was marked as used before.
    """
    j = codes.join(uses, codes["id"] == uses["promo_code_id"], "left").withColumn(
        "uses", F.coalesce(F.col("uses"), F.lit(0)).cast("long"))
    frozen = F.coalesce(F.col("is_used"), F.lit(False)) | (F.col("can_be_used_count") == -1)
    count = F.when(frozen, F.col("can_be_used_count")).otherwise(
        F.greatest(F.col("can_be_used_count") - F.col("uses"), F.lit(0)))
    used_up = (F.col("uses") > 0) & (count == 0)
    return j.select(
        F.col("id"), "uses", count.cast("long").alias("can_be_used_count"),
        F.when(used_up, F.lit(True)).otherwise(F.col("is_used")).alias("is_used"),
        F.when(used_up, F.lit(False)).otherwise(F.col("can_be_used")).alias("can_be_used"))


def redemptions_table(spark: SparkSession, output: str, codes: DataFrame) -> DataFrame:
    log = read_batches(spark, output, StructType.fromDDL(USES_SCHEMA))
    uses = latest_by_key(log, "promo_code_id", "batch_id").drop("batch_id")
    return redeemed_codes(codes, uses)


def compact_redemptions(spark: SparkSession, output: str) -> int | None:
    """Fold the written use counts into one snapshot (newest count per code)."""
    return compact_batches(spark, output, StructType.fromDDL(USES_SCHEMA),
                           lambda rows: latest_by_key(rows, "promo_code_id", "batch_id"))


def stream_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promo code counts lowered by a checkpointed stream of bookings that use them."""
    work = new_work_dir(spark, "redemptions")
    run_redemptions(spark, _table_path(data_dir, "bookings"), f"{work}/out", f"{work}/checkpoint")
    return redemptions_table(spark, f"{work}/out", read_table(spark, data_dir, "promo_codes"))
