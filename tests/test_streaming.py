"""Streams over several landed files, stopped and restarted, equal their batch forms."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import normalize_rows
from tidewater.plans import workbooks
from tidewater.streaming import jobs


def land_in_parts(df, folder: str, parts: int, order: str | None = None) -> list[str]:
    """Write ``df`` as ``parts`` files in separate folders, to be moved into a landing folder in order."""
    staged = []
    if order is None:
        ranked = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    else:
        ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for p in range(parts):
        path = f"{folder}/stage-{p}"
        ranked.where(F.col("_part") == (p if order is None else p + 1)).drop("_part").coalesce(1) \
            .write.mode("overwrite").parquet(path)
        staged.append(path)
    return staged


def arrive(staged: list[str], landing: str) -> None:
    os.makedirs(landing, exist_ok=True)
    for i, path in enumerate(staged):
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                os.link(f"{path}/{name}", f"{landing}/{i:04d}-{name}")


def test_ad_totals_stream_restart_equals_batch(spark, data_root, scratch):
    ad = spark.read.parquet(f"{data_root}/sf0.001/ad_daily.parquet")
    staged = land_in_parts(ad, scratch, 4)
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    arrive(staged[:2], landing)
    jobs.run_ad_daily_totals(spark, landing, out, ck, max_files_per_trigger=1)
    arrive(staged[2:], f"{landing}-late")
    for name in sorted(os.listdir(f"{landing}-late")):
        os.link(f"{landing}-late/{name}", f"{landing}/z-{name}")
    jobs.run_ad_daily_totals(spark, landing, out, ck, max_files_per_trigger=1)
    got = jobs.ad_daily_totals_table(spark, out)
    want = ad.groupBy("account_id", "campaign", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("impressions"), F.lit(0)).alias("impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"), F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost"))
    assert normalize_rows(got.collect()) == normalize_rows(want.select(*got.columns).collect())
    # A rerun with nothing new changes nothing.
    jobs.run_ad_daily_totals(spark, landing, out, ck)
    assert jobs.ad_daily_totals_table(spark, out).count() == want.count()


def test_snapshot_stream_in_seq_order_equals_batch(spark, data_root, scratch):
    ev = spark.read.parquet(f"{data_root}/sf0.01/workbook_events.parquet")
    staged = land_in_parts(ev, scratch, 4, order=F.col("seq"))
    arrive(staged, f"{scratch}/landing")
    jobs.run_snapshot_diff(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    got = jobs.table_events_table(spark, f"{scratch}/out").drop("logged_at")
    want = workbooks.snapshot_diff_frame(ev)
    assert normalize_rows(got.collect()) == normalize_rows(want.select(*got.columns).collect())


def test_snapshot_stream_drops_stale_snapshots(spark, scratch):
    rows = [(1, "w", "s", "Snapshot", True, [("a", "A1"), ("b", "B1")]),
            (3, "w", "s", "Snapshot", False, [("b", "B1"), ("c", "C1")]),
            (2, "w", "s", "Snapshot", False, []),
            (4, "w", "s", "Snapshot", False, None),
            (5, "w", "Store", "Snapshot", False, [("z", "Z1")])]
    ev = spark.createDataFrame(rows, "seq long, workbook string, sheet string, event string, is_baseline boolean, "
                                     "tables array<struct<name:string,address:string>>") \
        .withColumns({"address": F.lit(None).cast("string"), "logged_at": F.lit(None).cast("timestamp_ntz")})
    ev.coalesce(1).write.parquet(f"{scratch}/landing")
    jobs.run_snapshot_diff(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck")
    got = sorted((r["seq"], r["event"], r["table_name"], r["address"])
                 for r in jobs.table_events_table(spark, f"{scratch}/out").collect())
    assert got == [(3, "TableCreated", "c", "C1"), (3, "TableDeleted", "a", ""),
                   (4, "TableDeleted", "b", ""), (4, "TableDeleted", "c", "")]


def test_snapshot_stream_keeps_known_tables_across_restarts(spark, scratch):
    schema = ("seq long, workbook string, sheet string, event string, is_baseline boolean, tables array<struct<name:string,address:string>>, "
              "address string, logged_at timestamp_ntz")
    # The second landing repeats an old snapshot; a missing baseline flag counts as false.
    landings = [[(1, "w", "s", "Snapshot", True, [("a", "A1")], None, None), (2, "w", "t", "Snapshot", None, [("x", "X1")], None, None)],
                [(1, "w", "s", "Snapshot", False, [], None, None), (5, "w", "s", "Edit", False, None, "B2", None), (6, "w", "s", "Snapshot", False, [("b", "B1")], None, None)],
                [(7, "w", "s", "Snapshot", False, [("b", "B1"), ("c", "C1")], None, None)]]
    for i, rows in enumerate(landings):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/stage-{i}")
        os.makedirs(f"{scratch}/landing", exist_ok=True)
        for name in os.listdir(f"{scratch}/stage-{i}"):
            if name.endswith(".parquet"):
                os.link(f"{scratch}/stage-{i}/{name}", f"{scratch}/landing/{i}-{name}")
        for run, kind in ((jobs.run_snapshot_diff, "tables"), (jobs.run_change_monitor, "log")):
            run(spark, f"{scratch}/landing", f"{scratch}/{kind}", f"{scratch}/{kind}-ck")
    expected = [(2, "TableCreated", "x"), (6, "TableCreated", "b"), (6, "TableDeleted", "a"), (7, "TableCreated", "c")]
    assert sorted(tuple(r)[2:5] for r in jobs.table_events_table(spark, f"{scratch}/tables").collect()) == expected
    log = jobs.change_log_table(spark, f"{scratch}/log").select("seq", "event", "name_or_addr").collect()
    assert sorted(map(tuple, log)) == sorted([*expected, (5, "Edit", "B2")])


def test_redemption_stream_counts_each_booking_once(spark, data_root, scratch):
    b = spark.read.parquet(f"{data_root}/sf0.001/bookings.parquet")
    staged = land_in_parts(b, scratch, 3)
    arrive(staged, f"{scratch}/landing")
    codes = spark.read.parquet(f"{data_root}/sf0.001/promo_codes.parquet")
    jobs.run_redemptions(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    got = {r["id"]: r["uses"] for r in jobs.redemptions_table(spark, f"{scratch}/out", codes).collect()}
    want = {r["promo_code_id"]: r["n"] for r in b.where("promo_code_id IS NOT NULL")
            .groupBy("promo_code_id").agg(F.count_distinct("id").alias("n")).collect()}
    assert all(got[k] == want.get(k, 0) for k in got)
    assert len(got) == codes.count()


def test_change_log_stream_equals_batch(spark, data_root, scratch):
    ev = spark.read.parquet(f"{data_root}/sf0.001/workbook_events.parquet")
    arrive(land_in_parts(ev, scratch, 2), f"{scratch}/landing")
    jobs.run_change_monitor(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    feed = jobs.change_log_table(spark, f"{scratch}/out")
    edits = jobs.change_log_rows(ev)
    assert feed.where(F.col("event").isin("Edit", "NewSheet")).count() == edits.count()
    assert set(r[0] for r in feed.select("event").distinct().collect()) <= {"Edit", "NewSheet", "TableCreated",
                                                                            "TableDeleted"}


def test_compacted_totals_read_the_same(spark, data_root, scratch):
    ad = spark.read.parquet(f"{data_root}/sf0.001/ad_daily.parquet")
    staged = land_in_parts(ad, scratch, 4)
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    arrive(staged[:2], landing)
    jobs.run_ad_daily_totals(spark, landing, out, ck, max_files_per_trigger=1)
    before = normalize_rows(jobs.ad_daily_totals_table(spark, out).collect())
    assert jobs.compact_ad_daily_totals(spark, out) is not None
    assert normalize_rows(jobs.ad_daily_totals_table(spark, out).collect()) == before
    for i, path in enumerate(staged[2:]):
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                os.link(f"{path}/{name}", f"{landing}/late-{i}-{name}")
    jobs.run_ad_daily_totals(spark, landing, out, ck, max_files_per_trigger=1)
    got = jobs.ad_daily_totals_table(spark, out)
    want = ad.groupBy("account_id", "campaign", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("impressions"), F.lit(0)).alias("impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"), F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost"))
    assert normalize_rows(got.collect()) == normalize_rows(want.select(*got.columns).collect())
