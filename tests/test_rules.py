"""Per-record booking, billing and promotion rules on small hand-built rows."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.plans import bookings, clients
from tidewater.streaming.jobs import redeemed_codes


def test_dayparts(spark):
    df = spark.createDataFrame([("2026-01-01 11:59:00", None, None), ("2026-01-01T12:00:00", None, None),
                                (None, "18:00", None), ("", "", 3_600_000 * 13), (None, None, None),
                                ("bad", None, 3_600_000 * 20)],
                               "date_start string, start_time string, start_ts_ms long")
    got = [r[0] for r in df.select(bookings.daypart(bookings.start_hour())).collect()]
    assert got == ["morning", "afternoon", "evening", "afternoon", "evening", "evening"]
    assert df.select(bookings.start_hour()).collect()[4][0] is None


def test_phones_and_masks(spark):
    # Made-up contact details for the test.
    df = spark.createDataFrame([("(555) 010-0199", "ann@example.com"), ("+1 (555) 010-0199", "x"),
                                ("", None), ("12", "@d")], "phone string, email string")
    got = df.select(clients.ten_digit_phone("phone"), clients.masked_email("email")).collect()
    assert [r[0] for r in got] == ["5550100199", None, None, None]
    assert [r[1] for r in got] == ["a****@example.com", "x****@", "", "****@d"]


def test_duration_minutes(spark):
    df = spark.createDataFrame([("1 hr 30 min",), ("1 hr 30 mins",), (None,), ("2h",), ("45 Min",)], "t string")
    assert [r[0] for r in df.select(bookings.duration_minutes("t")).collect()] == [90, 60, 0, 120, 45]


def test_hours_minutes(spark):
    df = spark.createDataFrame([(6000,), (5,), (None,), (61,)], "m long")
    assert [r[0] for r in df.select(bookings.hours_minutes("m")).collect()] == ["100:00", "00:05", None, "01:01"]


def test_last_wins_map(spark):
    df = spark.createDataFrame([([("a", "1"), ("b", "2"), ("a", "3"), (None, "x")],), ([],)],
                               "f array<struct<field:string,value:string>>")
    got = [r[0] for r in df.select(bookings.last_wins_map("f", "field", "value")).collect()]
    assert got == [{"a": "3", "b": "2"}, {}]


def test_redemptions(spark):
    codes = spark.createDataFrame([(1, 2, False, True), (2, -1, False, True), (3, 5, True, False), (4, 3, False, True)],
                                  "id long, can_be_used_count long, is_used boolean, can_be_used boolean")
    uses = spark.createDataFrame([(1, 3), (2, 3), (3, 1), (4, 1)], "promo_code_id long, uses long")
    got = {r["id"]: (r["can_be_used_count"], r["is_used"], r["can_be_used"])
           for r in redeemed_codes(codes, uses).collect()}
    assert got == {1: (0, True, False), 2: (-1, False, True), 3: (5, True, False), 4: (2, False, True)}


def test_report_status_order(spark):
    df = spark.createDataFrame([
        ("canceled", None, "paid", True, False), ("confirmed", 1, "paid", False, False),
        ("confirmed", 1, None, False, False), ("confirmed", None, None, False, True), ("pending", None, None, False, False),
    ], "status string, invoice_id long, invoice_status string, invoice_payment_received boolean, ticket_is_used boolean")
    df = df.withColumns({"start_datetime": F.lit(datetime.datetime(2026, 7, 1)).cast("timestamp_ntz"),
                         "end_datetime": F.lit(datetime.datetime(2026, 7, 1, 1)).cast("timestamp_ntz"),
                         "is_confirmed": F.lit(True), "testing_status": F.lit(None).cast("string"),
                         "can_be_edited": F.lit(True), "can_be_canceled": F.lit(None).cast("boolean"),
                         "id": F.lit(1)})
    got = [r["report_status"] for r in bookings.booking_status_flags_frame(df).collect()]
    assert got == ["Cancelled", "Paid", "Payment Pending", "Completed", "Pending"]
