"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tidewater-tests-")
    session = (SparkSession.builder.master("local[8]")
               .appName("tidewater-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")


def normalize_value(v):
    """A comparable form: floats to 9 significant digits, midnight datetimes as dates, containers recursively."""
    try:
        import numpy as np
        import pandas as pd
    except ImportError:
        np = pd = None
    if v is None:
        return None
    if pd is not None and (v is pd.NA or v is pd.NaT):
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool) or (np is not None and isinstance(v, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, decimal.Decimal)) or (np is not None and isinstance(v, (np.integer, np.floating))):
        return float(f"{float(v):.9g}")
    if pd is not None and isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        return v.date()
    if isinstance(v, dict):
        return tuple(sorted((k, normalize_value(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(normalize_value(x) for x in v)
    if isinstance(v, (list, tuple)) or (np is not None and isinstance(v, np.ndarray)):
        return tuple(normalize_value(x) for x in v)
    return v


def normalize_rows(rows) -> list:
    return sorted((tuple(normalize_value(v) for v in r) for r in rows), key=repr)
