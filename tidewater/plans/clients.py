"""Client (``patrons``) profile jobs: flags, display address, masked email, phones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.components import connected_components
from tidewater.plans.bookings import MONEY, booking_prices, current_bookings_frame, not_canceled
from tidewater.sources.tables import read_table


def _flag(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(False))


def _is_set(name: str) -> Column:
    c = F.col(name).cast("string")
    return c.isNotNull() & (c != "")


def client_profiles_frame(patrons: DataFrame) -> DataFrame:
    """Active, editable, consent and complete-address flags and the display address."""
    parts = ["address1", "address2", "city", "state_id", "zip"]
    joined = F.concat_ws(", ", *[F.when(_is_set(p), F.col(p).cast("string")) for p in parts])
    address = (F.when(_is_set("full_address"), F.col("full_address"))
               .when(joined != "", joined)
               .otherwise(F.lit("No address available")))
    complete = _is_set("address1") & _is_set("city") & _is_set("state_id") & _is_set("zip") & _is_set("country_id")
    return patrons.select(
        "id",
        (~_flag("is_deleted")).alias("is_active"),
        (_flag("can_be_edited") & ~_flag("is_deleted")).alias("is_editable"),
        (_flag("email_promo_subscribed") | _flag("sms_promo_subscribed")).alias("is_subscribed"),
        complete.alias("has_complete_address"),
        address.alias("address"))


def client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: active, editable, marketing consent, complete address flags and display address."""
    return client_profiles_frame(read_table(spark, data_dir, "patrons"))


def masked_email(email) -> Column:
    """First character, '****@', then the domain; '' when there is no email."""
    e = F.col(email) if isinstance(email, str) else email
    local = F.substring_index(e, "@", 1)
    domain = F.when(e.contains("@"), F.split_part(e, F.lit("@"), F.lit(2))).otherwise(F.lit(""))
    return (F.when(e.isNull() | (e == ""), F.lit(""))
            .otherwise(F.concat(F.substring(local, 1, 1), F.lit("****@"), domain)))


def masked_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked email of each client."""
    return read_table(spark, data_dir, "patrons").select("id", masked_email("email").alias("masked_email"))


def ten_digit_phone(phone) -> Column:
    """Digits of a phone text, kept only when exactly ten remain."""
    digits = F.regexp_replace(F.col(phone) if isinstance(phone, str) else phone, r"[^0-9]", "")
    return F.when(F.length(digits) == 10, digits)


def clean_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-digit phones and name-phone pairs of clients with a non-empty raw phone."""
    p = read_table(spark, data_dir, "patrons")
    return (p.where(F.col("phone").isNotNull() & (F.col("phone") != ""))
            .select("id", "name", F.col("phone").alias("raw_phone"), ten_digit_phone("phone").alias("digits")))


def client_master_ids_frame(patrons: DataFrame) -> DataFrame:
    """Every client with the smallest id of the clients that shared emails or phones lead to, and their number.

    Clients that share a value are linked to the smallest id among them, not
    to each other, so a value that very many share gives one link for each.
    """
    email = F.lower(F.trim("email"))
    shared = (patrons.select("id", F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), F.when(email != "", email).alias("value")),
        F.struct(F.lit("phone").alias("kind"), ten_digit_phone("phone").alias("value")))).alias("key"))
        .where("key.value is not null"))
    first = shared.groupBy("key").agg(F.min("id").alias("a"))
    groups = connected_components(shared.join(first, "key").select("a", F.col("id").alias("b")))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    members = groups.join(sizes, "component").withColumnRenamed("node", "id")
    return patrons.select("id").join(members, "id", "left").select(
        "id", F.coalesce("component", "id").alias("master_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"))


def client_master_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients stored more than once, each with the id of its master record."""
    return client_master_ids_frame(read_table(spark, data_dir, "patrons"))


def client_value_frame(patrons: DataFrame, bookings: DataFrame) -> DataFrame:
    """Bookings, revenue, first and last visit of every real client, whose stored records count as one."""
    service, items = booking_prices()
    kept = current_bookings_frame(bookings, ["client_id", "status", "start_datetime", "service", "products", "attributes"]).where(not_canceled())
    # Added up per stored client before the join, so a busy client is one row there.
    visits = kept.groupBy(F.col("client_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(service + items).alias("total"), F.min("start_datetime").alias("first"), F.max("start_datetime").alias("last"))
    clients = client_master_ids_frame(patrons)
    return clients.join(visits, "id", "left").groupBy("master_id").agg(
        F.max("group_size").alias("client_records"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("bookings"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(MONEY).alias("revenue"), F.min("first").alias("first_start"), F.max("last").alias("last_start"))


def client_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each real client is worth, with repeated client records merged."""
    return client_value_frame(read_table(spark, data_dir, "patrons"), read_table(spark, data_dir, "bookings"))
