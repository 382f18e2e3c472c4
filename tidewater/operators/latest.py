"""Latest version per key: the current-table view of fetched records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str | Sequence[str], order: str, columns: Sequence[str] | None = None,
                  versions: str | None = None) -> DataFrame:
    """One row per ``key``: the values of the row with the greatest ``order``.

    A hash aggregate with ``max_by`` rather than a window: partial aggregation
    keeps one candidate per key per task before the shuffle, so heavily
    re-fetched keys cost no more than others. Rows tied on ``(key, order)``
    must be copies. With ``versions``, that column counts the distinct
    ``order`` values seen for the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in (columns or df.columns) if c not in keys]
    if order not in cols:
        cols.append(order)
    aggs = [F.max_by(F.struct(*cols), order).alias("_r")]
    if versions:
        aggs.append(F.count_distinct(order).alias(versions))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols], *([versions] if versions else []))
