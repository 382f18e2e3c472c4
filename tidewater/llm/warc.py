"""Web pages in WARC archives that store each distinct payload once."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import new_work_dir, read_table

MIN_REVISIT_BYTES = 0
#: Bytes of records, before compression, that are written at once, and how often that happens per file: files hold about 64 MB.
WRITTEN_BYTES, WRITES_PER_FILE = 4 << 20, 16
#: Bytes of a compressed member at most; its length then ends in a zero byte.
MEMBER_BYTES = (1 << 24) - 1

_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_digest(sha1: Column) -> Column:
    """A SHA-1 of 40 hex digits in base 32: 40 bits, ten hex digits, give eight characters."""
    digits = [F.lpad(F.conv(F.substring(sha1, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, record_id: Column, block: Column, written_at: str, *more: Column) -> Column:
    """The text of one record; header lines of ``more`` that are null for a row are left out."""
    address = F.regexp_replace(F.coalesce("url", F.concat(F.lit("urn:page:"), F.col("page_id").cast("string")), F.lit("urn:page")),
                               r"[\x00-\x20\x7f]", "%20")
    return F.concat(F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id),
        F.lit(f"WARC-Date: {written_at}"), F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32_digest(F.col("sha1"))), F.concat(F.lit("X-Page-ID: "), F.col("page_id").cast("string")),
        *more, F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))), F.lit(_END), block)


def _record_id(key: Column) -> Column:
    digits = F.md5(F.concat_ws(" ", key.cast("string"), F.col("sha1")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def archive_records(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """One column ``record``: a WARC record for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Headers are grouped by payload digest. The page with the smallest id of
    each digest becomes the ``response`` that holds the payload, all others
    become ``revisit`` records that refer to it; payloads under
    ``min_revisit_bytes`` are always responses. Payloads travel by page, not by
    digest, so many copies of one page don't meet in a task. A null html is an
    empty payload. Of repeated rows of an id, one is the response. Pages
    without an id come after all others.
    """
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
             .withColumns({"sha1": F.sha1("html"), "place": F.coalesce("page_id", F.lit((1 << 63) - 1)),
                           "short": F.octet_length("html") < min_revisit_bytes if min_revisit_bytes > 0 else F.lit(False)}))
    heads = pages.where("not short").select("page_id", "url", "sha1", "place")
    firsts = heads.groupBy("sha1").agg(F.min("place").alias("first"))
    holders = (pages.where("not short").join(firsts.withColumn("place", F.col("first")), ["sha1", "place"])
               .withColumn("copy", F.row_number().over(Window.partitionBy("sha1", "place").orderBy("url"))))
    revisits = (heads.join(firsts, "sha1").where("place <> first").select("page_id", "url", "sha1", "first")
                .union(holders.where("copy > 1").select("page_id", "url", "sha1", "first")))
    new_id = F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                      F.octet_length("html").cast("string"), F.lit(_END), F.col("html"))
    kind = F.lit("Content-Type: application/http; msgtype=response")
    stored = holders.where("copy = 1").select(_record("response", _record_id(F.col("first")), answer, written_at, kind).alias("record"))
    if min_revisit_bytes > 0:
        stored = stored.union(pages.where("short").select(_record("response", new_id, answer, written_at, kind)))
    return (stored.union(revisits.select(_record("revisit", new_id, F.lit(""), written_at, F.lit(f"WARC-Profile: {_PROFILE}"),
                                           F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("first")))))))


def write_archives(records: DataFrame, path: str) -> None:
    """Write records as WARC files in which each record is compressed by itself, so that readers can go to any of them.

    Records of 16 MB or more take several compressed members. The length at the
    end of a member has a zero as its last byte; the text writer puts it there
    as its line separator, and so writes the files byte for byte.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([b"".join(members)[:-1]], pa.binary())], names=["value"])

        for batch in batches:
            for record in batch.column(0):
                data = record.as_buffer().to_pybytes() + _END.encode()
                members += [gzip.compress(data[at:at + MEMBER_BYTES], 6, mtime=0) for at in range(0, len(data), MEMBER_BYTES)]
                size += len(data)
                if size >= WRITTEN_BYTES:
                    yield row()
                    members, size = [], 0
        if members:
            yield row()

    (records.select(F.col("record").cast("binary")).mapInArrow(run, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", WRITES_PER_FILE).text(path))


def _decompressed(data: bytes) -> bytes:
    """The content of one or many compressed members."""
    parts, at = [], 0
    while at < len(data):
        member = zlib.decompressobj(31)
        while not member.eof and at < len(data):
            some = data[at:at + 65536]
            parts.append(member.decompress(some))
            at += len(some) - len(member.unused_data)
    return b"".join(parts)


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of a WARC file, compressed or not."""
    if data[:2] == b"\x1f\x8b":
        data = _decompressed(data)
    at, blank = 0, _END.encode()
    while at < len(data):
        end = data.index(blank, at)
        headers = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        headers = {k.lower(): v for k, v in headers.items()}
        begin, at = end + 4, end + 4 + int(headers["content-length"])
        yield headers, data[begin:at]
        at += 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of every record of the archives in ``path``.

    Digests and sizes are those of the stored payloads; revisit records take
    theirs, and the page they refer to, from the response that they name.
    """
    schema = "page_id long, record_id string, record_type string, names string, payload_bytes long, payload_digest string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for headers, block in parse_archive(content.as_py()):
                    page = headers.get("x-page-id")
                    size = digest = None
                    if headers["warc-type"] == "response":
                        payload = block.split(_END.encode(), 1)[1]
                        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    rows.append((page and int(page), headers["warc-record-id"], headers["warc-type"], headers.get("warc-refers-to"), size, digest))
                columns = list(zip(*rows, strict=True)) or [()] * 6
                types = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                                 names=[x.split()[0] for x in schema.split(", ")])

    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)
    named = records.where("record_type = 'response'").select(
        F.col("record_id").alias("names"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("n"), F.col("payload_digest").alias("d"))
    return records.join(named, "names", "left").select(
        "page_id", F.coalesce("payload_bytes", "n").alias("payload_bytes"), F.coalesce("payload_digest", "d").alias("payload_digest"),
        "record_type", "refers_to")


def corpus_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated archives and describe each page as read back from them."""
    path = f"{new_work_dir(spark, 'archives')}/warc"
    write_archives(archive_records(read_table(spark, data_dir, "pages")), path)
    return read_archives(spark, path)
