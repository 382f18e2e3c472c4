"""Hand-made rows for rules that the usual tables don't touch."""

from __future__ import annotations

import datetime
import json
import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.predicates import like
from tidewater.plans import ads, audits, reports
from tidewater.sources import records
from tidewater.streaming import io
from tidewater.streaming.jobs import redeemed_codes


def test_compaction_leaves_a_stopped_batch_to_its_rerun(spark, scratch):
    schema, write = StructType.fromDDL("x long"), io.batch_folder_writer(f"{scratch}/out")
    for n in range(3):
        write(spark.range(n * 3, n * 3 + 3).select(F.col("id").alias("x")), n)
    os.remove(f"{scratch}/out/batch_id=2/_SUCCESS")  # as if the batch had been stopped
    assert io.read_batches(spark, f"{scratch}/out", schema).count() == 6
    assert io.compact_batches(spark, f"{scratch}/out", schema) == 1
    write(spark.range(6, 10).select(F.col("id").alias("x")), 2)
    assert sorted(r.x for r in io.read_batches(spark, f"{scratch}/out", schema).collect()) == list(range(10))


def test_used_codes_with_new_uses_cannot_be_used(spark):
    codes = spark.createDataFrame([(1, True, True, 0), (2, False, True, 1), (3, False, True, -1), (4, True, True, 0)],
                                  "id long, is_used boolean, can_be_used boolean, can_be_used_count long")
    uses = spark.createDataFrame([(1, 2), (2, 1), (3, 5)], "promo_code_id long, uses long")
    got = {r.id: (r.can_be_used_count, r.is_used, r.can_be_used) for r in redeemed_codes(codes, uses).collect()}
    assert got == {1: (0, True, False), 2: (0, True, False), 3: (-1, False, True), 4: (0, True, True)}


def test_urls_with_user_info(spark):
    urls = spark.createDataFrame([("https://user:pw@Host.example:8443/a/b.html?x=@y",)], "url string")  # made up for the test
    row = ads.url_breakdown_frame(urls).first()
    assert (row.origin, row.directory, row.stem, row.extension) == ("https://host.example:8443", "/a/", "b", ".html")


def test_patterns_of_a_column_take_backslashes_as_they_are(spark):
    rows = spark.createDataFrame([("a\\b", "a\\b"), ("5%", "5\\%"), ("5\\x", "5\\%")], "x string, p string")
    assert [r[0] for r in rows.select(like("x", F.col("p"))).collect()] == [True, False, True]


def test_campaigns_without_desktop_cells_rank_last(spark):
    day = datetime.date(2026, 3, 1)
    rows = [(day, "a", "Mobile", "US", 100, 90, 1.0, 2.0), (day, "b", "Mobile", "US", 100, 10, 1.0, 2.0), (day, "b", "Mobile", "CA", 10, 1, 1.0, 2.0)]
    schema = "day date, campaign string, device string, country string, impressions long, clicks long, cost double, revenue double"
    top = lambda r: reports.campaign_top_desktop_frame(spark.createDataFrame(r, schema)).where("not is_total").first().campaign
    assert top([(*r[:1], {"a": "b", "b": "a"}[r[1]], *r[2:]) for r in rows]) == "a"  # no desktop figures at all: by name
    assert top([*rows, (day, "z", "Desktop", "US", 100, 1, 1.0, 2.0)]) == "z"


def test_json_walk_has_no_row_limit(spark):
    docs = spark.range(350_000).select("id", F.lit('{"a": 1, "b": {"token": 2}}').alias("profile_json"))
    assert audits.json_key_paths(spark, docs, "profile_json", "profile").count() == 3 * 350_000


def test_completeness_of_landed_pages(spark, scratch):
    def complete(name, pages, size=2):
        os.makedirs(f"{scratch}/{name}")
        for i, text in enumerate(pages):
            with open(f"{scratch}/{name}/{i}.json", "w") as f:
                f.write(text)
        return records.page_completeness(records.read_pages(spark, f"{scratch}/{name}", StructType.fromDDL("id long")), size).first().complete

    page = lambda n, of: json.dumps({"data": [{"id": n}, {"id": -n}], "metadata": {"page": n, "pages_count": of}})
    bare = json.dumps([{"id": 8}, {"id": 9}])
    assert complete("all", [page(1, 2), page(2, 2)]) and complete("mixed", [page(1, 3), bare, page(3, 3)])
    assert not complete("missing", [page(1, 3), page(3, 3)])
    assert not complete("cut", [page(1, 2), page(2, 2)[:-30]]) and not complete("full", [bare])
    assert complete("short", [bare, "[]"])
