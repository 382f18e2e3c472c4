"""Landed web responses and merged clients; all responses and people here are made up for the tests."""

from __future__ import annotations

import datetime
import json
from decimal import Decimal

from tidewater.plans import clients

RESPONSES = "response_id long, kind string, url string, fetch_id long, page long, fetched_at timestamp_ntz, content binary"


def at(hour):
    return datetime.datetime(2026, 3, 1, hour)


def booking(i, **fields):
    return {"id": i, "code": f"C{i}", "duration": "60", "is_confirmed": "true", "start_datetime": "2026-03-02T10:00:00",
            "service": {"id": 7, "name": "Cut", "price": "12.50"}, "client": {"name": "Ann"}, "unknown": [1], **fields}


def response(i, fetch, page, hour, content, kind="booking_list"):
    text = content if isinstance(content, str) else json.dumps(content)
    return (i, kind, "https://a.example/", fetch, page, at(hour), text.encode())


LISTS = [
    response(1, 1, 1, 1, {"data": [booking(1), booking(2), "text", 5, {"id": "x"}, {"code": "none"}], "metadata": {"pages_count": 2}}),
    response(2, 1, 2, 1, [booking("3", duration=30, start_datetime="tomorrow", is_confirmed=False)]),
    response(3, 2, 1, 2, {"data": [booking(1, status="late", duration="1.5", service=None), booking(1, status="later")], "metadata": {"pages_count": 2}}),
    response(4, 2, 2, 2, '{"data": [{"id": 9}'), response(5, 3, 1, 3, {"message": "busy"}), response(6, 3, 1, 3, ""),
    response(7, 4, 1, 9, [booking(8)], kind="web_page"),
]


def test_client_value_merges_repeated_clients(spark):
    patrons = spark.createDataFrame([(1, "a@x.example", None), (2, " A@x.example", "555-010-0199"), (3, None, "(555) 010 0199"), (4, "", "")], "id long, email string, phone string")
    item = "struct<id:long,price:decimal(18,2),quantity:long>"
    visits = spark.createDataFrame(
        [(10, 1, "ok", at(3), at(1), (Decimal("10.00"),), [(1, Decimal("2.50"), 2)]), (10, 1, "ok", at(3), at(0), (Decimal("99.00"),), []),
         (11, 3, "ok", at(5), at(1), (None,), None), (12, 2, " Cancelled", at(1), at(1), (Decimal("5.00"),), []), (13, 77, "ok", at(1), at(1), (Decimal("5.00"),), [])],
        f"id long, client_id long, status string, start_datetime timestamp_ntz, fetched_at timestamp_ntz, service struct<price:decimal(18,2)>, products array<{item}>")
    found = clients.client_value_frame(patrons, visits.withColumn("attributes", visits.products)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == [(1, 3, 2, Decimal("20.00"), at(3), at(5)), (4, 1, 0, Decimal("0.00"), None, None)]
