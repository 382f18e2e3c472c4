"""Batch change detection over workbook table-list snapshots (``workbook_events``).

Per (workbook, sheet), each snapshot is compared with the one before it in
``seq`` order (:func:`~tidewater.operators.ordering.with_previous`, a
skew-safe ``lag``): names that appear are
creations, names that vanish are deletions, and a baseline snapshot only
sets the known names. The streaming form, which also drops stale snapshots,
is :mod:`tidewater.streaming.jobs`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.ordering import with_previous
from tidewater.sources.tables import read_table

#: The sheet that change monitors write their log to; it isn't watched itself.
LOG_SHEET = "Store"


def distinct_names(tables: Column) -> Column:
    """A snapshot's tables without NULL names, keeping the first of a repeated name."""
    t = F.coalesce(tables, F.array())
    return F.filter(t, lambda x, i: x["name"].isNotNull() & ~F.exists(
        F.slice(t, 1, i), lambda y: F.coalesce(y["name"] == x["name"], F.lit(False))))


def snapshot_rows(events: DataFrame, log_sheet: str = LOG_SHEET) -> DataFrame:
    return events.where((F.col("event") == "Snapshot") & (F.col("sheet") != log_sheet))


def table_changes(snapshots: DataFrame, *more: str) -> DataFrame:
    """Tables created and deleted between the lists ``prev`` and ``cur`` of each snapshot that is no baseline; columns ``more`` are kept."""
    def names(arr: Column) -> Column:
        return F.transform(arr, lambda x: x["name"])

    created = F.filter("cur", lambda x: ~F.array_contains(names(F.col("prev")), x["name"]))
    deleted = F.filter("prev", lambda x: ~F.array_contains(names(F.col("cur")), x["name"]))
    changes = F.concat(
        F.transform(created, lambda x: F.struct(F.lit("TableCreated").alias("event"), x["name"].alias("table_name"), x["address"].alias("address"))),
        F.transform(deleted, lambda x: F.struct(F.lit("TableDeleted").alias("event"), x["name"].alias("table_name"), F.lit("").alias("address"))))
    return (snapshots.where(~F.coalesce("is_baseline", F.lit(False)))
            .select("workbook", "sheet", "seq", *more, F.explode(changes).alias("c")).select("workbook", "sheet", "seq", "c.*", *more))


def snapshot_diff_frame(events: DataFrame, log_sheet: str = LOG_SHEET) -> DataFrame:
    snaps = snapshot_rows(events, log_sheet).select("workbook", "sheet", "seq", "is_baseline", distinct_names(F.col("tables")).alias("cur"))
    # The previous snapshot of the same sheet, found without sending a sheet's rows to one task.
    snaps = with_previous(snaps, ["workbook", "sheet"], "seq", ["cur"], prefix="prev_")
    return table_changes(snaps.withColumn("prev", F.coalesce(F.col("prev_cur"), F.array())))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table creations and deletions per workbook sheet from successive snapshots."""
    return snapshot_diff_frame(read_table(spark, data_dir, "workbook_events"))
