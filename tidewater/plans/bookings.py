"""Booking-service jobs over fetched booking versions (``bookings``).

The service is polled, so one booking id appears once per fetch. Every job
starts from :func:`current_bookings`, the newest fetch of each id, computed
as a hash aggregate on ``id`` with ``max_by``. All rules are column
expressions over that table; "now" is an explicit ``as_of`` argument.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.latest import latest_by_key
from tidewater.sources.tables import read_table

AS_OF = datetime.datetime(2026, 6, 1, 12, 0, 0)


def current_bookings_frame(bookings: DataFrame, columns: Sequence[str] | None = None,
                           versions: str | None = None) -> DataFrame:
    """Per id, the bookings row with the greatest ``fetched_at``."""
    return latest_by_key(bookings, "id", "fetched_at", columns, versions)


def current_bookings(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return current_bookings_frame(read_table(spark, data_dir, "bookings"), columns)


def _flag(name: str) -> Column:
    """A boolean column in which NULL counts as false."""
    return F.coalesce(F.col(name), F.lit(False))


def _ts(value: datetime.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


# -- invoice join and lookups ------------------------------------------------------


def join_nullable_key(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left equi-join in which rows with a NULL key bypass the shuffle.

    NULL keys never match, but a hash shuffle sends them all to one task; split
    them off and put them back with NULL right-hand columns.
    """
    right_cols = [c for c in right.columns if c != right_key]
    matched = left.where(F.col(left_key).isNotNull()).join(
        right.withColumnRenamed(right_key, "_rk"), F.col(left_key) == F.col("_rk"), "left").drop("_rk")
    unmatched = left.where(F.col(left_key).isNull()).select(
        *left.columns, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols])
    return matched.unionByName(unmatched)


def booking_invoice_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current booking with its invoice's amounts, dates and status."""
    cur = current_bookings(spark, data_dir, ["invoice_id", "fetched_at"]).select(
        F.col("id").alias("booking_id"), "invoice_id")
    inv = read_table(spark, data_dir, "invoices").select(
        "id", "amount", "rest_amount", F.col("status").alias("invoice_status"),
        "payment_received", "due_datetime", "payment_datetime")
    return join_nullable_key(cur, inv, "invoice_id", "id").select(
        "booking_id", "invoice_id", "amount", "rest_amount", "invoice_status",
        "payment_received", "due_datetime", "payment_datetime")


def booking_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve references: all digits is a booking id, anything else an exact code."""
    cur = current_bookings(spark, data_dir, ["code", "fetched_at"])
    refs = (cur.select(F.col("code").alias("reference"))
            .unionByName(cur.select(F.col("id").cast("string").alias("reference")))
            .where(F.col("reference").isNotNull()).distinct())
    is_digits = F.col("reference").rlike(r"^[0-9]+\z")
    by_id = (refs.where(is_digits).withColumn("_id", F.col("reference").try_cast("bigint"))
             .join(cur.select(F.col("id").alias("_id"), F.col("id").alias("booking_id")), "_id", "left")
             .select("reference", "booking_id"))
    codes = cur.groupBy("code").agg(F.min("id").alias("booking_id"))
    by_code = (refs.where(~is_digits)
               .join(codes.withColumnRenamed("code", "reference"), "reference", "left")
               .select("reference", "booking_id"))
    return by_id.unionByName(by_code)


# -- per-booking rules -----------------------------------------------------------------


def status_flag_columns(as_of: datetime.datetime) -> dict[str, Column]:
    now = _ts(as_of)
    start, end = F.col("start_datetime"), F.col("end_datetime")
    status = F.col("status")
    is_past = F.coalesce(now > end, F.lit(False))
    requires_payment = (F.col("invoice_id").isNotNull()
                        & ~F.coalesce(F.col("invoice_status").isin("paid", "cancelled"), F.lit(False)))
    payment_received = _flag("invoice_payment_received") | F.coalesce(F.col("invoice_status") == "paid",
                                                                      F.lit(False))
    upcoming = F.coalesce(now < start, F.lit(False))
    confirmed_status = F.coalesce(status == "confirmed", F.lit(False))
    ticket_free = ~_flag("ticket_is_used")
    return {
        "is_active": F.coalesce((start <= now) & (now <= end), F.lit(False)),
        "is_past": is_past,
        "is_upcoming": upcoming,
        "requires_payment": requires_payment,
        "payment_received": payment_received,
        "confirmed": _flag("is_confirmed") & confirmed_status,
        "needs_testing": F.col("testing_status").isNotNull(),
        "modifiable": _flag("can_be_edited") & ticket_free & confirmed_status & upcoming,
        "cancellable": _flag("can_be_canceled") & ticket_free & confirmed_status & upcoming,
    }


def report_status(flags: dict[str, Column]) -> Column:
    """Cancelled, Paid, Payment Pending, Completed, else the capitalised status."""
    status = F.col("status")
    return (F.when(status.isin("cancelled", "canceled"), F.lit("Cancelled"))
            .when(flags["payment_received"], F.lit("Paid"))
            .when(flags["requires_payment"], F.lit("Payment Pending"))
            .when(_flag("ticket_is_used") | flags["is_past"], F.lit("Completed"))
            .otherwise(F.concat(F.upper(F.substring(status, 1, 1)), F.substring(status, 2, 1 << 30))))


def booking_status_flags_frame(current: DataFrame, as_of: datetime.datetime = AS_OF) -> DataFrame:
    flags = status_flag_columns(as_of)
    return current.select("id", *[c.alias(n) for n, c in flags.items()],
                          report_status(flags).alias("report_status"))


def booking_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timing, payment, confirmation and change-permission flags and report status per booking."""
    cols = ["status", "is_confirmed", "start_datetime", "end_datetime", "invoice_id", "invoice_status",
            "invoice_payment_received", "ticket_is_used", "testing_status", "can_be_edited",
            "can_be_canceled", "fetched_at"]
    return booking_status_flags_frame(current_bookings(spark, data_dir, cols))


def hours_minutes(minutes) -> Column:
    """Minutes as ``HH:MM``; hours keep all their digits (6000 is ``100:00``)."""
    m = F.col(minutes) if isinstance(minutes, str) else minutes
    return F.when(m.isNotNull(), F.format_string("%02d:%02d", F.floor(m / 60).cast("long"), F.pmod(m, F.lit(60))))


def booking_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration as HH:MM, booking date and 'HH:MM - HH:MM' time range per current booking."""
    cur = current_bookings(spark, data_dir, ["duration", "start_datetime", "end_datetime", "fetched_at"])
    return cur.select(
        "id", hours_minutes("duration").alias("duration_text"),
        F.to_date("start_datetime").alias("booking_date"),
        F.concat(F.date_format("start_datetime", "HH:mm"), F.lit(" - "),
                 F.date_format("end_datetime", "HH:mm")).alias("time_range"))


MONEY = "decimal(18,2)"


def items_total(items) -> Column:
    """Sum of price x quantity over an item list; a NULL price or quantity adds 0."""
    arr = F.col(items) if isinstance(items, str) else items
    return F.aggregate(
        F.coalesce(arr, F.array()),
        F.lit(0).cast("decimal(38,2)"),
        lambda acc, x: acc + F.coalesce((x["price"] * x["quantity"]).cast("decimal(38,2)"),
                                        F.lit(0).cast("decimal(38,2)")))


def booking_prices() -> tuple[Column, Column]:
    """The price of a booking's service, and of its products and attributes together."""
    service = F.coalesce(F.col("service.price"), F.lit(0).cast(MONEY)).cast(MONEY)
    return service, (items_total("products") + items_total("attributes")).cast(MONEY)


def booking_total_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service price plus products and attributes at price x quantity, exact decimals."""
    cur = current_bookings(spark, data_dir, ["service", "products", "attributes", "fetched_at"])
    service, items = booking_prices()
    return cur.select("id", service.alias("service_price"), items.alias("items_price"),
                      (service + items).cast(MONEY).alias("total_price"))


def last_wins_map(entries, key: str, value: str) -> Column:
    """Map from a list of structs; for a repeated key the last element wins; NULL keys are skipped."""
    arr = F.coalesce(F.col(entries) if isinstance(entries, str) else entries, F.array())
    kept = F.filter(
        arr,
        lambda x, i: x[key].isNotNull() & ~F.exists(
            F.slice(arr, i + 2, F.size(arr) - i - 1),
            lambda y: F.coalesce(y[key] == x[key], F.lit(False))))
    return F.map_from_entries(F.transform(kept, lambda x: F.struct(x[key].alias("k"), x[value].alias("v"))))


def booking_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake form as a field-to-value map (last repeat wins) and the primary resource."""
    cur = current_bookings(spark, data_dir, ["additional_fields", "resources", "fetched_at"])
    first = F.try_element_at("resources", F.lit(1))
    return cur.select(
        "id", last_wins_map("additional_fields", "field", "value").alias("intake"),
        first["id"].alias("primary_resource_id"), first["name"].alias("primary_resource_name"))


def start_hour() -> Column:
    """Hour of the raw start: the time text of ``date_start``/``start_time``, else epoch ms (UTC)."""
    text = F.coalesce(F.nullif(F.col("date_start"), F.lit("")), F.nullif(F.col("start_time"), F.lit("")))
    time_part = F.when(text.rlike("[ T]"), F.regexp_extract(text, r"^[^ T]*[ T](.*)$", 1)).otherwise(text)
    hh = F.substring_index(time_part, ":", 1)
    hour = F.when(hh.rlike(r"^\s*[0-9]+\s*$"), F.trim(hh).try_cast("int"))
    ms_hour = F.floor(F.pmod(F.col("start_ts_ms"), F.lit(86_400_000)) / 3_600_000).cast("int")
    return F.coalesce(hour, ms_hour)


def daypart(hour: Column) -> Column:
    return (F.when(hour < 12, F.lit("morning")).when(hour < 18, F.lit("afternoon"))
            .otherwise(F.lit("evening")))


def bookings_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bookings counted by morning (< 12), afternoon (< 18) and evening."""
    cur = current_bookings(spark, data_dir, ["date_start", "start_time", "start_ts_ms", "fetched_at"])
    hours = cur.select(start_hour().alias("hour")).where(F.col("hour").isNotNull())
    return hours.groupBy(daypart(F.col("hour")).alias("daypart")).agg(F.count(F.lit(1)).alias("bookings"))


# Unit words of duration texts and the minutes they stand for; other words add 0.
DURATION_UNITS = {"h": 60, "hr": 60, "m": 1, "min": 1}


def duration_minutes(text, units: dict[str, int] = DURATION_UNITS) -> Column:
    """Sum of number x unit over every 'number word' pair of a duration text."""
    t = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    nums = F.regexp_extract_all(t, F.lit(r"(\d+)\s*([A-Za-z]+)"), 1)
    words = F.regexp_extract_all(t, F.lit(r"(\d+)\s*([A-Za-z]+)"), 2)
    unit_map = F.create_map(*[x for k, v in units.items() for x in (F.lit(k), F.lit(v))])
    per_pair = F.zip_with(nums, words, lambda n, w: n.cast("long") * F.coalesce(
        F.element_at(unit_map, F.lower(w)), F.lit(0)).cast("long"))
    return F.aggregate(per_pair, F.lit(0).cast("long"), lambda a, x: a + x)


def booking_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message fields per current booking: client, minutes and service line, date, time, provider."""
    cur = current_bookings(spark, data_dir, ["client_id", "service", "provider_name", "start_datetime",
                                             "fetched_at"])
    patrons = read_table(spark, data_dir, "patrons").select(F.col("id").alias("client_id"),
                                                             F.trim("name").alias("client_name"))
    minutes = duration_minutes("service.duration_text")
    return (cur.join(patrons, "client_id", "left")
            .select("id", "client_name", minutes.alias("minutes"),
                    F.concat(minutes.cast("string"), F.lit(" Minutes - "), F.col("service.name"))
                    .alias("service_line"),
                    F.date_format("start_datetime", "yyyy-MM-dd").alias("date"),
                    F.date_format("start_datetime", "HH:mm").alias("time"),
                    F.trim(F.substring_index("provider_name", "(", 1)).alias("provider")))


def filter_bookings_frame(current: DataFrame, statuses: Sequence[str], provider_id: int,
                          field: str, value: str, start: datetime.date, end: datetime.date) -> DataFrame:
    """Current bookings by status list, provider, one intake field value and an inclusive date range."""
    day = F.to_date("start_datetime")
    keep = (F.col("status").isin(list(statuses)) & (F.col("provider_id") == provider_id)
            & F.exists(F.coalesce(F.col("additional_fields"), F.array()),
                       lambda x: (x["field"] == field) & (x["value"] == value))
            & (day >= F.lit(start)) & (day <= F.lit(end)))
    return current.where(F.coalesce(keep, F.lit(False))).select("id", "status", "start_datetime")


def filter_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed or pending bookings of provider 3 with firm pressure, March to May 2026."""
    cur = current_bookings(spark, data_dir, ["status", "provider_id", "additional_fields", "start_datetime",
                                             "fetched_at"])
    return filter_bookings_frame(cur, ["confirmed", "pending"], 3, "pressure", "firm",
                                 datetime.date(2026, 3, 1), datetime.date(2026, 5, 31))


def paginate_bookings_frame(current: DataFrame, page: int, per_page: int) -> DataFrame:
    """One page of bookings ordered by id, with the total and the page count (at least 1).

    The page is a top-k with offset: each task keeps only its first
    ``page * per_page`` ids, so no full sort runs.
    """
    total = current.count()
    pages = max(1, -(-total // per_page))
    first = (page - 1) * per_page
    rows = current.select("id").orderBy("id").offset(first).limit(per_page)
    return rows.select(
        "id",
        (F.row_number().over(Window.orderBy("id")) + F.lit(first)).cast("long").alias("position"),
        F.lit(total).cast("long").alias("total"), F.lit(pages).cast("long").alias("pages"))


def paginate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 3 (10 per page) of current bookings ordered by id."""
    return paginate_bookings_frame(current_bookings(spark, data_dir, ["fetched_at"]), 3, 10)


def distinct_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-empty provider names of current bookings, with their booking counts."""
    cur = current_bookings(spark, data_dir, ["provider_name", "fetched_at"])
    return (cur.where(F.col("provider_name").isNotNull() & (F.col("provider_name") != ""))
            .groupBy("provider_name").agg(F.count(F.lit(1)).alias("bookings")))


# -- user agents ------------------------------------------------------------------

BROWSERS = ("Chrome", "Firefox", "Safari", "Edge")


def browser_columns(ua) -> dict[str, Column]:
    """Mobile flag and the leftmost 'Name/digits' browser token of a user agent."""
    u = F.col(ua) if isinstance(ua, str) else ua
    pattern = "(" + "|".join(BROWSERS) + r")/(\d+)"
    name = F.regexp_extract(u, pattern, 1)
    version = F.regexp_extract(u, pattern, 2)
    found = u.isNotNull() & (name != "")
    return {
        "is_mobile": F.coalesce(u.rlike("(?i)(Mobi|Android|iPhone)"), F.lit(False)),
        "browser": F.when(found, name).otherwise(F.lit("Unknown")),
        "version": F.when(found, F.coalesce(version.try_cast("int"), F.lit(0))).otherwise(F.lit(0)),
    }


def browser_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bookings counted by mobile flag, browser name and major version."""
    cur = current_bookings(spark, data_dir, ["user_agent", "fetched_at"])
    cols = browser_columns("user_agent")
    return (cur.select(*[c.alias(n) for n, c in cols.items()])
            .groupBy("is_mobile", "browser", "version").agg(F.count(F.lit(1)).alias("bookings")))


# -- workload, loyalty and billing ----------------------------------------------------


def not_canceled() -> Column:
    """A booking without a status counts as not canceled."""
    return F.coalesce(~F.lower(F.trim("status")).isin("canceled", "cancelled"), F.lit(True))


def client_retention_frame(bookings: DataFrame) -> DataFrame:
    """Clients by the month of their first kept booking, and how many of them have one that many months later."""
    kept = current_bookings_frame(bookings, ["client_id", "status", "start_datetime"]).where(
        not_canceled() & F.col("client_id").isNotNull() & F.col("start_datetime").isNotNull())
    # A client's months are few, however many bookings the client has.
    months = kept.groupBy("client_id").agg(F.collect_set(F.trunc("start_datetime", "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("clients"))
    sizes = counts.where("months_later = 0").select("cohort_month", F.col("clients").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_later", "clients", "cohort_size", (F.col("clients") / F.col("cohort_size")).alias("share"))


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clients of a monthly cohort come back one, two or more months after their first booking."""
    return client_retention_frame(read_table(spark, data_dir, "bookings"))


def invoice_reconciliation_frame(bookings: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every invoice that exists or is booked, with what its bookings add up to and the first thing amiss."""
    service, items = booking_prices()
    booked = (current_bookings_frame(bookings, ["invoice_id", "service", "products", "attributes"])
              .where(F.col("invoice_id").isNotNull())
              .groupBy("invoice_id").agg(F.count(F.lit(1)).alias("bookings"), F.sum(service + items).alias("total")))
    known = invoices.select(F.col("id").alias("invoice_id"), "amount", F.lit(True).alias("known"))
    both = booked.join(known, "invoice_id", "full").select(
        "invoice_id", F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings"),
        F.coalesce("total", F.lit(0)).cast(MONEY).alias("booked_total"), "amount", "known")
    difference = (F.col("amount") - F.col("booked_total")).cast(MONEY)
    finding = (F.when(F.col("known").isNull(), F.lit("no invoice")).when(F.col("bookings") == 0, F.lit("no booking"))
               .when(F.col("amount").isNull(), F.lit("no amount")).when(difference == 0, F.lit("match"))
               .otherwise(F.lit("mismatch")))
    return both.select("invoice_id", "bookings", "booked_total", "amount", difference.alias("difference"),
                       finding.alias("finding"))


def invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice checked against the bookings it bills."""
    return invoice_reconciliation_frame(read_table(spark, data_dir, "bookings"), read_table(spark, data_dir, "invoices"))


def provider_day_load_frame(bookings: DataFrame) -> DataFrame:
    """Booked and busy minutes and the most bookings at once, per provider and start day.

    A booking is a step up at its start and a step down at its end. Steps at
    the same instant are added up before the shuffle; a running sum over the
    rest tells how many bookings run until the next step.
    """
    start, end = F.col("start_datetime"), F.col("end_datetime")
    kept = current_bookings_frame(bookings, ["provider_id", "status", "start_datetime", "end_datetime"]).where(
        not_canceled() & F.col("provider_id").isNotNull() & (end > start))
    day = ["provider_id", "day"]

    def micros(t: Column) -> Column:
        return F.timestamp_diff("MICROSECOND", F.lit(datetime.datetime(1970, 1, 1)).cast("timestamp_ntz"), t)

    def step(at: Column, up: int) -> Column:
        return F.struct(micros(at).alias("at"), F.lit(up).alias("up"), F.lit(max(up, 0)).alias("starts"))

    steps = (kept.select("provider_id", F.to_date(start).alias("day"), F.inline(F.array(step(start, 1), step(end, -1))))
             .groupBy(*day, "at").agg(F.sum("up").alias("up"), F.sum("starts").alias("starts")))
    in_time = Window.partitionBy(*day).orderBy("at")
    running = steps.select(*day, "starts", F.sum("up").over(in_time).alias("running"),
                           (F.lead("at").over(in_time) - F.col("at")).alias("lasts"))
    minute = 60_000_000
    return running.groupBy(*day).agg(
        F.sum("starts").alias("bookings"), (F.sum(F.col("running") * F.col("lasts")) / minute).alias("booked_minutes"),
        (F.sum(F.when(F.col("running") > 0, F.col("lasts"))) / minute).alias("busy_minutes"),
        F.max("running").alias("max_parallel"))


def provider_day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's booked time, busy time and parallel bookings per day."""
    return provider_day_load_frame(read_table(spark, data_dir, "bookings"))


# -- reminders and resources ------------------------------------------------------------


def booking_reminders_frame(bookings: DataFrame, patrons: DataFrame, as_of: datetime.datetime = AS_OF, hours: int = 24) -> DataFrame:
    """Kept bookings that start after ``as_of`` and less than ``hours`` later, with the client's contact details."""
    start = F.col("start_datetime")
    soon = current_bookings_frame(bookings, ["client_id", "status", "start_datetime", "service", "provider_name"]).where(
        not_canceled() & (start > _ts(as_of)) & (start < _ts(as_of + datetime.timedelta(hours=hours))))
    contacts = patrons.select(F.col("id").alias("client"), F.col("name").alias("client_name"), "email", "phone")
    return join_nullable_key(soon, contacts, "client_id", "client").select(
        F.col("id").alias("booking_id"), "start_datetime", "client_id", "client_name", "email", "phone",
        F.col("service.name").alias("service_name"), "provider_name")


def booking_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reminders to send now: bookings of the next 24 hours with the client's email and phone."""
    return booking_reminders_frame(read_table(spark, data_dir, "bookings"), read_table(spark, data_dir, "patrons"))


def resource_conflicts_frame(bookings: DataFrame) -> DataFrame:
    """The periods in which at least two bookings hold a resource.

    Bookings are steps up and down, added up per instant before the shuffle. A
    resource's steps are dealt out by day; what one day hands on to the next (how
    many bookings hold the resource, and since when it is in conflict) comes
    from one row per day. So a busy resource is never sorted in one task.
    """
    start, end = F.col("start_datetime"), F.col("end_datetime")
    kept = current_bookings_frame(bookings, ["status", "start_datetime", "end_datetime", "resources"]).where(not_canceled() & (end > start))
    held = kept.select(start.alias("from"), end.alias("to"), F.explode(F.array_distinct("resources.id")).alias("resource_id")).where("resource_id is not null")
    steps = (held.select("resource_id", F.inline(F.array(F.struct(F.col("from").alias("at"), F.lit(1).alias("up"), F.lit(1).alias("starts")),
                                                         F.struct(F.col("to").alias("at"), F.lit(-1).alias("up"), F.lit(0).alias("starts")))))
             .groupBy("resource_id", "at").agg(F.sum("up").alias("up"), F.sum("starts").alias("starts")).withColumn("day", F.to_date("at")))

    day = ["resource_id", "day"]
    earlier = Window.partitionBy("resource_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    in_day = Window.partitionBy(*day).orderBy("at")

    def from_earlier_days(daily: DataFrame, value: Column, name: str) -> DataFrame:
        return daily.select(*day, value.over(earlier).alias(name))

    open_before = from_earlier_days(steps.groupBy(*day).agg(F.sum("up").alias("up")), F.sum("up"), "open_before")
    running = steps.join(open_before, day).withColumn("running", F.coalesce("open_before", F.lit(0)) + F.sum("up").over(in_day))
    running = running.withColumn("before", F.col("running") - F.col("up"))
    begins = F.when((F.col("running") >= 2) & (F.col("before") < 2), F.col("at"))
    since = from_earlier_days(running.groupBy(*day).agg(F.max(begins).alias("last")), F.max("last"), "since_before")
    # An instant belongs to the conflict that begins at it or before it; the first instant with under two bookings ends it.
    parts = (running.where("running >= 2 or before >= 2").select(*day, "at", "starts", "running", begins.alias("begins")).join(since, day)
             .withColumn("from_time", F.coalesce(F.max("begins").over(in_day), F.col("since_before"))))
    holding = F.when(F.col("at") == F.col("from_time"), F.col("running")).when(F.col("running") >= 2, F.col("starts"))
    return parts.groupBy("resource_id", "from_time").agg(
        F.max("at").alias("to_time"), F.sum(holding).alias("bookings"), F.max("running").alias("max_parallel"))


def resource_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a room or other resource is booked more than once at the same time."""
    return resource_conflicts_frame(read_table(spark, data_dir, "bookings"))
