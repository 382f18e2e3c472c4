"""Landed JSON from the booking service: paged responses and loosely typed entity records.

A response page is either ``{"data": [...], "metadata": {"page": n,
"pages_count": m}}`` or a bare ``[...]``. Pages are read whole (one file per
page) and unwrapped with ``from_json``; records keep their page and position.

Entity records arrive with scalars in any JSON type. :func:`coerce_records`
parses them against a string-leaved copy of the target schema and casts each
leaf with ``try_cast`` semantics (a value that does not convert becomes
NULL), recursing through arrays and nested structs; undeclared fields are
dropped and defaults fill NULLs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.text_files import file_name_of

# Records per page when a page carries no metadata: a shorter page is the last.
DEFAULT_PAGE_SIZE = 100


def read_pages(spark: SparkSession, path: str, record_schema: T.StructType) -> DataFrame:
    """One row per landed page: file, page number, page count and its records (in order)."""
    files = spark.read.text(path, wholetext=True).select(
        file_name_of(F.col("_metadata.file_path")).alias("file_name"), "value")
    wrapped = T.StructType([
        T.StructField("data", T.ArrayType(record_schema)),
        T.StructField("metadata", T.StructType([T.StructField("page", T.LongType()),
                                                T.StructField("pages_count", T.LongType())]))])
    is_array = F.ltrim(F.col("value")).startswith("[")
    obj = F.from_json("value", wrapped)
    arr = F.from_json("value", T.ArrayType(record_schema))
    return files.select(
        "file_name", F.try_parse_json("value").isNotNull().alias("parsed"),
        F.when(is_array, arr).otherwise(obj["data"]).alias("records"),
        F.when(is_array, F.lit(None)).otherwise(obj["metadata"]["page"]).alias("page"),
        F.when(is_array, F.lit(None)).otherwise(obj["metadata"]["pages_count"]).alias("pages_count"))


def page_records(pages: DataFrame) -> DataFrame:
    """All records of all pages (duplicates kept), with their page and 0-based position."""
    return pages.select("file_name", "page", F.posexplode(F.coalesce("records", F.array())).alias("position", "r")) \
        .select("file_name", "page", "position", "r.*")


def page_completeness(pages: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Items read and whether the fetch is complete.

    Complete means that every page parses, and that there is a page for each
    number up to the page count that the pages name; pages without metadata
    stand for numbers that no other page has. If no page names a count, some
    page has to hold fewer than ``page_size`` records: it is the last one.
    """
    n = F.size(F.coalesce("records", F.array()))
    whole = F.col("parsed") & F.col("records").isNotNull()
    counts = pages.agg(F.sum(n).cast("long").alias("items_count"), F.count(F.lit(1)).alias("pages_read"), F.min(whole.cast("int")).alias("whole"),
                       F.max("pages_count").alias("wanted"), F.count_distinct("page").alias("numbered"), F.max("page").alias("last"),
                       F.count_if(F.col("page").isNull()).alias("bare"), F.count_if(n < page_size).alias("short"))
    there = F.when(F.col("wanted").isNull(), F.col("short") > 0).otherwise(
        (F.col("numbered") + F.col("bare") >= F.col("wanted")) & (F.coalesce("last", F.lit(0)) <= F.col("wanted")))
    return counts.select("items_count", "pages_read", F.coalesce((F.col("whole") == 1) & there, F.lit(False)).alias("complete"))


# -- loosely typed entities -------------------------------------------------------------------


def _text_leaves(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _text_leaves(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_text_leaves(dt.elementType))
    if isinstance(dt, T.MapType):
        return T.MapType(T.StringType(), _text_leaves(dt.valueType))
    return T.StringType()


def _cast(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, T.StructType):
        return F.when(c.isNotNull(), F.struct(*[_cast(c[f.name], f.dataType).alias(f.name) for f in dt.fields]))
    if isinstance(dt, T.ArrayType):
        return F.transform(c, lambda x: _cast(x, dt.elementType))
    if isinstance(dt, T.MapType):
        return F.transform_values(c, lambda _, v: _cast(v, dt.valueType))
    if isinstance(dt, T.StringType):
        return c
    if isinstance(dt, T.BooleanType):
        low = F.lower(F.trim(c))
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if isinstance(dt, (T.LongType, T.IntegerType, T.ShortType)):
        # Integral text may arrive as '12.0'; go through decimal, keep whole values only.
        d = c.try_cast("decimal(38,6)")
        return F.when(d == F.floor(d), d.try_cast(dt))
    return c.try_cast(dt)


def coerce_records(text: Column, schema: T.StructType, defaults: Mapping[str, object] | None = None) -> Column:
    """A JSON record text as a struct of ``schema``: declared fields only, cast, defaults applied."""
    parsed = F.from_json(text, _text_leaves(schema))
    defaults = defaults or {}
    fields = []
    for f in schema.fields:
        v = _cast(parsed[f.name], f.dataType)
        if f.name in defaults:
            v = F.coalesce(v, F.lit(defaults[f.name]).cast(f.dataType))
        fields.append(v.alias(f.name))
    # from_json gives a struct of NULLs for text that is not a JSON object; keep only objects.
    return F.when(F.json_object_keys(text).isNotNull(), F.struct(*fields))


def load_entities_frame(records: DataFrame, text_column: str, schema: T.StructType,
                        defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Typed entities from landed JSON texts; invalid JSON gives no row."""
    typed = records.select(coerce_records(F.col(text_column), schema, defaults).alias("e"))
    return typed.where(F.col("e").isNotNull()).select("e.*")
