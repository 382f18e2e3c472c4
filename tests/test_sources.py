"""Files written to a fresh folder and read back: preamble CSV, ad report TSV, UTF-16 exports, JSON pages."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import types as T
from tidewater.sources import records, text_files


def write(path: str, text: str, encoding: str = "utf-8") -> None:
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)


def ad_line(day, campaign, qs="7", extra=""):
    fields = [day, "1", campaign, "Group", "Text ad", "https://a.example/x?a=1&amp;b=2"] + ["H"] * 15 + ["D"] * 4 + \
             ["", "Mobile", "US", "10", "2", "1.5", "0", "3.0", qs, "Average"]
    return "\t".join(fields) + extra + "\n"


def test_ad_report_tsv_reads_and_corrupt_file_fails(spark, scratch):
    header = "\t".join(text_files.AD_REPORT_HEADER) + "\n"
    good = f"{scratch}/good"
    os.makedirs(good)
    write(f"{good}/report.tsv", "Ad report\nAll time\n" + header + ad_line("2026-01-02", "Brand") + "\n"
          + ad_line("2026-01-03", "Brand", "--"))
    rows = text_files.read_ad_report_tsv(spark, good).orderBy("day").collect()
    assert [(str(r["day"]), r["quality_score"], len(r["headlines"])) for r in rows] == [
        ("2026-01-02", "7", 15), ("2026-01-03", "--", 15)]
    bad = f"{scratch}/bad"
    os.makedirs(bad)
    # A deliberately corrupted line, made up for the test: an unclosed quote.
    write(f"{bad}/report.tsv", "Ad report\nAll time\n" + header + ad_line("2026-01-02", "Brand") + 'x\t"broken\n')
    with pytest.raises(Exception):
        text_files.read_ad_report_tsv(spark, bad).collect()


def test_utf16_editor_export(spark, scratch):
    cols = list(text_files.EXPORT_HEADER)
    rows = ["\t".join(cols), "\t".join([" Spa ", "", "", "Search", "10"] + [""] * 15),
            "\t".join([" Spa ", "", "", "Search", "20"] + [""] * 15),
            "\t".join(["Spa", "Group A", "", "", "", "", "", "", "", "Great headline"])]
    write(f"{scratch}/Account 7 export 2026-05-01.csv", "\r\n".join(rows) + "\r\n", encoding="utf-16")
    got = text_files.read_editor_exports(spark, f"{scratch}/*.csv").orderBy("line_no").collect()
    assert [r["line_no"] for r in got] == [2, 3, 4]
    assert got[0]["campaign"] == " Spa " and got[1]["budget"] == "20"
    assert got[2]["headline_1"] == "Great headline" and got[2]["radius"] == ""
    assert text_files.latest_export_path(spark, f"{scratch}/*.csv").endswith("Account 7 export 2026-05-01.csv")


RECORD = T.StructType([T.StructField("id", T.LongType()), T.StructField("code", T.StringType())])


def test_paged_json(spark, scratch):
    os.makedirs(f"{scratch}/pages")
    write(f"{scratch}/pages/p1.json", json.dumps({"data": [{"id": 1, "code": "a"}, {"id": 2, "code": "b"}],
                                                  "metadata": {"page": 1, "pages_count": 2}}))
    write(f"{scratch}/pages/p2.json", json.dumps({"data": [{"id": 2, "code": "b"}],
                                                  "metadata": {"page": 2, "pages_count": 2}}))
    pages = records.read_pages(spark, f"{scratch}/pages", RECORD)
    assert records.page_records(pages).count() == 3
    summary = records.page_completeness(pages).first()
    assert (summary["items_count"], summary["complete"]) == (3, True)
    os.makedirs(f"{scratch}/bare")
    write(f"{scratch}/bare/p1.json", json.dumps([{"id": i, "code": "x"} for i in range(3)]))
    assert records.page_completeness(records.read_pages(spark, f"{scratch}/bare", RECORD), 3).first()["complete"] is False
    assert records.page_completeness(records.read_pages(spark, f"{scratch}/bare", RECORD), 5).first()["complete"] is True


def test_entity_coercion(spark):
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("ok", T.BooleanType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("items", T.ArrayType(T.StructType([T.StructField("q", T.LongType())]))),
        T.StructField("note", T.StringType())])
    df = spark.createDataFrame([('{"id": "12", "ok": "true", "price": 1.5, "items": [{"q": "2.0"}], "junk": 1}',),
                                ('{"id": "x", "ok": 0, "price": "abc"}',), ("not json",)], "j string")
    got = records.load_entities_frame(df, "j", schema, {"note": "none"}).collect()
    assert len(got) == 2
    first = got[0] if got[0]["id"] == 12 else got[1]
    assert first["ok"] is True and float(first["price"]) == 1.5 and first["items"][0]["q"] == 2
    other = got[1] if first is got[0] else got[0]
    assert other["id"] is None and other["ok"] is None and other["price"] is None and other["note"] == "none"
    assert "junk" not in first.asDict()
