"""Global positions, latest versions and idempotent landing."""

from __future__ import annotations

import os

from tidewater.operators.latest import latest_by_key


def test_latest_by_key_counts_versions(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (2, 1, "c")], "id long, t long, v string")
    got = sorted(map(tuple, latest_by_key(df, "id", "t", ["v"], versions="n").collect()))
    assert got == [(1, "b", 2, 2), (2, "c", 1, 1)]
