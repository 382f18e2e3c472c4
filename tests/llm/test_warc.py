"""Archives: an exact round trip of small pages made up for the test."""

import base64
import gzip
import hashlib
import zlib

from tidewater.llm import warc

PAGES = [(5, "https://a.example/5", "<p>é</p>\r\n\r\nWARC/1.1\r\n\r\n"), (3, None, "<p>é</p>\r\n\r\nWARC/1.1\r\n\r\n"), (4, "u\r\nX: y", "<b>"),
         (9, "u", ""), (8, "u", None), (7, "u", "x" * 300_000), (6, "u", "same"), (6, "u", "same"), (None, "u", "same"), (None, "u", "only"), (None, "u", "only")]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def table(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string").repartition(3)


def test_round_trip(spark, scratch):
    warc.write_archives(warc.archive_records(table(spark, PAGES)), f"{scratch}/w")
    got = sorted(map(tuple, warc.read_archives(spark, f"{scratch}/w").collect()), key=str)
    kinds = ["revisit", "response", "response", "revisit", "response", "response", "response", "revisit", "revisit", "response", "revisit"]
    names = [3, None, None, 8, None, None, None, 6, 6, None, None]
    assert got == sorted([(i, len((h or "").encode()), digest(h), k, n) for (i, _, h), k, n in zip(PAGES, kinds, names, strict=True)], key=str)


def test_small_payloads_are_stored_and_files_are_plain_archives(spark, scratch):
    warc.write_archives(warc.archive_records(table(spark, PAGES), min_revisit_bytes=5), f"{scratch}/w")
    rows = warc.read_archives(spark, f"{scratch}/w").collect()
    assert {r.record_type for r in rows if r.payload_bytes < 5} == {"response"}
    records = [x for f in spark.read.format("binaryFile").load(f"{scratch}/w").collect() for x in warc.parse_archive(bytes(f.content))]
    assert len(records) == len(PAGES) and all(h["warc-record-id"].startswith("<urn:uuid:") for h, _ in records)
    data = b"WARC/1.1\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    assert [b for _, b in warc.parse_archive(gzip.compress(data) + gzip.compress(data))] == [b"ab", b"ab"]


def test_each_record_is_compressed_by_itself_and_files_are_bounded_by_bytes(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "WRITTEN_BYTES", 100_000)
    monkeypatch.setattr(warc, "WRITES_PER_FILE", 2)
    monkeypatch.setattr(warc, "MEMBER_BYTES", 250_000)
    pages = [(i, "u", f"{i} " * 20_000) for i in range(20)] + [(99, "u", "y" * 600_000)]
    warc.write_archives(warc.archive_records(table(spark, pages).coalesce(1)).coalesce(1), f"{scratch}/w")
    files = [bytes(f.content) for f in spark.read.format("binaryFile").load(f"{scratch}/w").collect()]
    assert len(files) > 4
    members = []
    for data in files:
        while data:
            member = zlib.decompressobj(31)
            members.append(member.decompress(data))
            data = member.unused_data
    whole = [m for m in members if m.startswith(b"WARC/1.1") and m.endswith(b"\r\n\r\n")]
    assert len(whole) == 20 and len(members) == 23  # the longest record takes three members
    assert {r.page_id for r in warc.read_archives(spark, f"{scratch}/w").collect()} == {p[0] for p in pages}


def test_empty_table(spark, scratch):
    warc.write_archives(warc.archive_records(table(spark, [])), f"{scratch}/w")
    assert warc.read_archives(spark, f"{scratch}/w").count() == 0
