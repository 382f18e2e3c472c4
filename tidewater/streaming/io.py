"""Stream sources and idempotent sinks shared by the streaming jobs.

Sources are file streams over Parquet (a landing folder, or one table file).
Each row carries its arrival order: the file's modification time and path
and the row's index inside the file (``_metadata``), so stateful jobs can
apply rows in stored order whatever the micro-batch boundaries are.

Sinks write each micro-batch to its own ``batch_id=N`` folder with
overwrite: a batch that is re-run after a failure replaces its own output, so
a restart never writes a row twice. Readers resolve the folders into the
current table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

ARRIVAL = ("_arrival_time", "_arrival_file", "_arrival_row")


def read_stream(spark: SparkSession, source: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over Parquet ``source`` (a folder, or a single ``.parquet`` file).

    Adds the arrival-order columns ``_arrival_time``, ``_arrival_file`` and ``_arrival_row``.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source.rstrip("/")
    if path.endswith(".parquet") and not _is_dir(spark, path):
        # A single file streams through a one-file glob under its folder.
        parent, name = path.rsplit("/", 1)
        reader = reader.option("basePath", parent)
        path = f"{parent}/{name[:-1]}[{name[-1]}]"
    return reader.parquet(path).select(
        "*",
        F.col("_metadata.file_modification_time").alias("_arrival_time"),
        F.col("_metadata.file_path").alias("_arrival_file"),
        F.col("_metadata.row_index").alias("_arrival_row"))


def _is_dir(spark: SparkSession, path: str) -> bool:
    if "://" not in path:
        return os.path.isdir(path)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def batch_folder_writer(path: str):
    """``foreachBatch`` function writing each micro-batch to ``path/batch_id=N`` (overwrite)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
    return write


def numbered_folders(spark: SparkSession, path: str, prefix: str) -> dict[int, bool]:
    """``{n: complete}`` for sub-folders ``<prefix>n`` of ``path``; complete means ``_SUCCESS`` is there."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    out = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].removeprefix("-").isdigit():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out[int(name[len(prefix):])] = done
    return out


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows written by :func:`batch_folder_writer`, with their ``batch_id``.

    Only finished batches are read: a batch that was stopped part-way is written
    again by the restarted stream. When a compacted snapshot exists (see :func:`compact_batches`), the newest
    complete one is read together with the batches written after it.
    """
    full = StructType(schema.fields + [StructField("batch_id", LongType(), True)])
    path = path.rstrip("/")
    compacted = [n for n, done in numbered_folders(spark, path, "compacted=").items() if done]
    since = max(compacted) if compacted else -1
    batches = sorted(n for n, done in numbered_folders(spark, path, "batch_id=").items() if done and n > since)
    parts = []
    if compacted:
        parts.append(spark.read.schema(full).parquet(f"{path}/compacted={since}"))
    if batches:
        parts.append(spark.read.schema(full).option("basePath", path)
                     .parquet(*[f"{path}/batch_id={n}" for n in batches]))
    if not parts:
        return spark.createDataFrame([], full)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compact_batches(spark: SparkSession, path: str, schema: StructType,
                    resolve: Callable[[DataFrame], DataFrame] | None = None) -> int | None:
    """Write the resolved output so far as one snapshot ``compacted=N`` (N: newest batch).

    ``resolve`` turns all rows (with ``batch_id``) into the rows worth keeping,
    for example the newest row per key; by default every row is kept. Readers
    then skip the batch folders up to N. Nothing is deleted: older folders stay
    for whoever owns them.
    """
    rows = read_batches(spark, path, schema)
    stopped = [n for n, done in numbered_folders(spark, path.rstrip("/"), "batch_id=").items() if not done]
    if stopped:  # it will be written again, and has to stay after the snapshot
        rows = rows.where(F.col("batch_id") < min(stopped))
    newest = rows.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    kept = resolve(rows) if resolve else rows
    kept.withColumn("batch_id", F.lit(newest).cast("long")).write.mode("overwrite").parquet(
        f"{path.rstrip('/')}/compacted={newest}")
    return newest


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
