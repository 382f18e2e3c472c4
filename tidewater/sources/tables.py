"""Access to the Parquet tables the jobs read, and to the session's shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Nothing is selected here on purpose: each job projects the columns it
    needs, and Catalyst prunes the Parquet scan to exactly those.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job-owned tables.

    On a cluster this is ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint directory), which the cluster points at shared storage. Only
    when neither is set in a local session, as in tests, a fresh local folder
    is created and registered as the session's checkpoint directory. On a
    cluster, whose machines couldn't share such a folder, that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    if not spark.conf.get("spark.master", "local").startswith("local") or spark.conf.get("spark.master", "").startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    local = tempfile.mkdtemp(prefix="tidewater-")
    spark.conf.set("spark.checkpoint.dir", local)
    try:
        spark.sparkContext.setCheckpointDir(local)
    except Exception:
        pass  # sessions without a SparkContext read the setting above
    return local


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under :func:`work_root` for one run of a job."""
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    This cuts the lineage: later stages and lost executors start from the
    files, not from the computation behind them.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
