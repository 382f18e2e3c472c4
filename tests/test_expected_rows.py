"""Booking, billing, catalog, promotion and log jobs on a few made-up records, with results worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal as D

import pytest
from tidewater.functions import predicates
from tidewater.plans import bookings


def at(text):
    return datetime.datetime.fromisoformat(f"2026-{text}")


ITEMS = "array<struct<id:long,price:decimal(18,2),quantity:long>>"
SCHEMAS = {
    "bookings": "id long, code string, status string, is_confirmed boolean, start_datetime timestamp_ntz, end_datetime timestamp_ntz, duration long, client_id long, "
                "service_id long, provider_id long, provider_name string, invoice_id long, invoice_status string, invoice_payment_received boolean, "
                "ticket_is_used boolean, testing_status string, can_be_edited boolean, can_be_canceled boolean, "
                f"service struct<id:long,name:string,duration_text:string,price:decimal(18,2)>, products {ITEMS}, attributes {ITEMS}, "
                "additional_fields array<struct<id:long,field:string,value:string>>, resources array<struct<id:long,name:string>>, "
                "promo_code_id long, user_agent string, fetched_at timestamp_ntz",
    "patrons": "id long, name string, email string, phone string, address1 string, address2 string, city string, state_id string, zip string, country_id long, "
               "full_address string, can_be_edited boolean, is_deleted boolean, email_promo_subscribed boolean, sms_promo_subscribed boolean",
    "invoices": "id long, due_datetime timestamp_ntz, payment_datetime timestamp_ntz, refund_datetime timestamp_ntz, amount decimal(18,2), rest_amount decimal(18,2), "
                "payed_amount decimal(18,2), currency string, payment_received boolean, status string, payment_system string",
    "offerings": "id long, kind string, name string, category_id long, category_name string, duration long, duration_type string, price decimal(18,2), "
                 "tax_ratio decimal(9,6), sales_limit long, sold long, package_limit long, is_use_package_limit boolean, can_be_purchased boolean, is_active boolean, "
                 "is_visible boolean, contents array<struct<kind:string,id:long,price:decimal(18,2),quantity:long>>, picture_path string",
    "promotions": "id long, description string, promotion_type string, discount_type string, discount decimal(18,2), price decimal(18,2), currency string, "
                  "tax struct<id:long,name:string,ratio:decimal(9,6)>, duration_type string, duration long, client_type string, allow_usage_count long, "
                  "is_active boolean, is_visible boolean, is_unlimited boolean, affect_services boolean, affect_products boolean, affect_packages boolean, "
                  "affect_paid_attributes boolean, affect_memberships boolean, service_restrictions array<long>, "
                  "booking_restrictions array<struct<start_date:string,end_date:string,start_time:string,end_time:string>>",
    "promo_codes": "id long, promotion_id long, client_id long, code string, start_date timestamp_ntz, expired_date timestamp_ntz, is_used boolean, "
                   "can_be_used boolean, can_be_used_count long",
    "app_logs": "file_name string, line_no long, value string",
}
FIRM = [(1, "pressure", "firm"), (2, "pressure", "soft")]
ONE = dict(id=1, code="AB1", status="confirmed", is_confirmed=True, start_datetime=at("06-01 11:00"), end_datetime=at("06-01 13:00"), duration=6000, client_id=1, service_id=10,
           provider_id=3, provider_name="Milo N. (Body)", invoice_id=100, invoice_status="paid", can_be_edited=True, service=(10, "Facial", "1 hr 30 min", D("50.00")),
           products=[(1, D("10.00"), 2), (2, None, 3)], attributes=[(3, D("1.50"), 1)], additional_fields=FIRM, promo_code_id=500,
           user_agent="Mozilla/5.0 Chrome/120.0 mobile Safari/537", fetched_at=at("05-02 00:00"))
TABLES = {
    "bookings": [
        ONE, ONE | dict(status="pending", code="OLD", fetched_at=at("05-01 00:00")),
        dict(id=2, code="222", status="cancelled", start_datetime=at("03-05 09:30"), end_datetime=at("03-05 10:00"), duration=5, client_id=2, service_id=11, provider_id=3,
             provider_name="", service=(11, "Wax", None, D("30.00")), additional_fields=FIRM, promo_code_id=501, fetched_at=at("05-01 00:00")),
        dict(id=3, code="ab1", status="pending", start_datetime=at("05-31 23:00"), end_datetime=at("06-01 00:30"), client_id=1, service_id=12, provider_id=3,
             provider_name="Milo N. (Body)", invoice_id=999, invoice_status="unpaid", service=(12, "Cut", "45 mins", None), additional_fields=FIRM, promo_code_id=500,
             user_agent="Firefox/99", fetched_at=at("05-03 00:00"))],
    "patrons": [dict(id=1, name=" Ann ", address1="A", address2="", city="C", state_id="S", country_id=1, can_be_edited=True, sms_promo_subscribed=True)],
    "invoices": [dict(id=100, due_datetime=at("05-01 00:00"), payment_datetime=at("05-02 00:00"), amount=D("100.00"), rest_amount=D("20.00"), payed_amount=D("80.00"),
                      currency="usd ", payment_received=True, status="Partial paid", payment_system="pay_PAL"),
                 dict(id=101, due_datetime=at("07-01 00:00"), refund_datetime=at("01-01 00:00"), currency="EUR")],
    "offerings": [dict(id=1, kind="service", name="Foot Care 30 mins", category_id=5, category_name="Feet", duration=30, price=D("20.50"), contents=[]),
                  dict(id=2, kind="service", name="Foot Care 60min", category_id=5, duration=60, contents=[]),
                  dict(id=3, kind="service", name="Lone", category_id=9, duration=1, contents=[]),
                  dict(id=4, kind="package", name="P", duration=2, duration_type="hours", price=D("80.00"), tax_ratio=D("0.15"), sales_limit=10, sold=12, package_limit=5,
                       is_use_package_limit=True, can_be_purchased=True, is_active=True, is_visible=True, picture_path="/p.png",
                       contents=[("product", 7, D("10.00"), 3), ("service", 2, D("50.00"), 2), ("service", 1, D("40.00"), 1), ("attribute", 8, None, 1)]),
                  dict(id=5, kind="package", name="Q", duration=1, duration_type="days", sales_limit=0, sold=3, can_be_purchased=True, is_active=True, contents=[])],
    "promotions": [dict(id=1, description="x" * 101, promotion_type="discount", discount_type="fixed_amount", discount=D("8.00"), currency="USD", tax=(1, "t", None),
                        client_type="new", allow_usage_count=3, is_active=True, is_visible=True, affect_services=True, service_restrictions=[10],
                        booking_restrictions=[("2026-06-01", "2026-06-30", "10:00:00", "12:00:00")]),
                   dict(id=2, description="d", promotion_type="gift_card", discount=D("0.00"), price=D("10.05"), currency="USD", tax=(1, "t", D("0.1")), duration_type="month",
                        duration=6, client_type="all", allow_usage_count=0, is_active=True, is_unlimited=True, service_restrictions=[], booking_restrictions=[]),
                   dict(id=3, description="e", promotion_type="discount", discount_type="percentage", discount=D("12.50"), currency="USD", tax=(1, "t", None), client_type="all",
                        allow_usage_count=0, is_active=True, is_visible=True, affect_services=True, service_restrictions=[], booking_restrictions=[])],
    "promo_codes": [dict(id=500, promotion_id=1, client_id=1, code="GOOD12", start_date=at("05-01 00:00"), expired_date=at("07-01 00:00"), can_be_used=True, can_be_used_count=1),
                    dict(id=501, promotion_id=2, code="bad-1", is_used=True, can_be_used_count=-1)],
    "app_logs": [dict(file_name="f", line_no=i, value=v) for i, v in enumerate(["[t1] [INFO] a\rb", "x [t2] [DEBUG] Request: y slow", "  at stack", "[t3] [ERROR] boom"], 1)],
}
NONE = [None] * 6


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    for name, rows in TABLES.items():
        columns = spark.createDataFrame([], SCHEMAS[name]).columns
        spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def test_number_and_text_helpers(spark):
    df = spark.createDataFrame([(6, 3, float("nan")), (1, 0, 1.0), (None, 2, None)], "a int, b int, c double")
    rows = df.select(predicates.safe_div("a", "b"), predicates.safe_div("a", "b", None), predicates.concat_text("a", "b"),
                     predicates.is_missing("c"), predicates.is_missing("c", floating=True)).collect()
    assert [tuple(r) for r in rows] == [(2.0, 2.0, "63", False, True), (0.0, None, "10", False, False), (0.0, None, None, True, True)]
