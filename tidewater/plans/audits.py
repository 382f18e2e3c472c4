"""Sensitive-data audits of booking intake fields and client profile JSON.

Findings say where and which rule fired, never the value itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.sensitive import sensitive_rule
from tidewater.plans.bookings import current_bookings
from tidewater.sources.tables import read_table


def sensitive_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake fields of current bookings that hold sensitive data: booking, position, field, rule."""
    cur = current_bookings(spark, data_dir, ["additional_fields", "fetched_at"])
    fields = cur.select(F.col("id").alias("booking_id"),
                        F.posexplode(F.coalesce(F.col("additional_fields"), F.array())).alias("pos", "f"))
    flagged = fields.select(
        "booking_id", (F.col("pos") + 1).cast("int").alias("idx"), F.col("f.field").alias("field"),
        sensitive_rule(F.col("f.field"), F.col("f.value")).alias("rule"))
    return flagged.where(F.col("rule").isNotNull())


# Walks parsed JSON one level per recursion step: an object yields its keys, an
# array its positions. The recursion stops where a value is neither. JSON text
# nests at most 1000 levels deep before the parser rejects it, so the walk
# never needs more steps than that. LIMIT ALL lifts the limit on the number of
# rows that a recursive query has by default.
_KEY_PATHS = """
WITH RECURSIVE walk(id, path, last_key, v) MAX RECURSION LEVEL 1000 AS (
  SELECT id, '{root}', CAST(NULL AS STRING), doc FROM (SELECT id, try_parse_json({column}) AS doc FROM {{docs}})
  WHERE doc IS NOT NULL
  UNION ALL
  SELECT w.id, w.path || '.' || coalesce(e.key, CAST(e.pos AS STRING)), coalesce(e.key, CAST(e.pos AS STRING)),
         e.value
  FROM walk w, LATERAL variant_explode(w.v) AS e
)
SELECT id, path, last_key FROM walk WHERE last_key IS NOT NULL LIMIT ALL
"""


def json_key_paths(spark: SparkSession, docs: DataFrame, column: str, root: str) -> DataFrame:
    """Every dotted path (objects by key, arrays by position) of each row's JSON text.

    Rows with NULL or invalid JSON give no paths.
    """
    query = _KEY_PATHS.format(root=root, column=column)
    return spark.sql(query, docs=docs.select("id", column))


def json_key_audit_frame(spark: SparkSession, patrons: DataFrame, term: str = "token") -> DataFrame:
    paths = json_key_paths(spark, patrons, "profile_json", "profile")
    return (paths.where(F.lower("last_key").contains(term.lower()))
            .select("id", "path").distinct())


def json_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dotted paths in client profile JSON whose last key contains 'token', any case."""
    return json_key_audit_frame(spark, read_table(spark, data_dir, "patrons"))
