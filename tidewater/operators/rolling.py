"""Trailing-frame robust statistics over ordered series.

Frames are ``rowsBetween(1 - n, 0)`` windows partitioned by the series keys
and ordered by the series' order column. Frame values are gathered with
``collect_list`` over the frame (at most ``n`` values), sorted, and reduced
with array functions, so the median absolute deviation uses *that frame's*
median -- which two stacked rolling medians would not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def trailing(keys: Sequence[str], order: str, n: int) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - n, 0)


def whole_series(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys)


def sorted_median(s: Column) -> Column:
    """Median of an already sorted, NULL-free array; an even count averages the middle two."""
    k = F.size(s)
    lo = F.element_at(s, F.floor((k + 1) / 2).cast("int"))
    hi = F.element_at(s, F.floor(k / 2).cast("int") + 1)
    return F.when(k > 0, (lo.cast("double") + hi.cast("double")) / 2)


def array_median(arr: Column) -> Column:
    """Median of a NULL-free array."""
    return sorted_median(F.array_sort(arr))


def with_frame_median_mad(df: DataFrame, x: Column, frame: WindowSpec, prefix: str) -> DataFrame:
    """Adds ``{prefix}median``, ``{prefix}mad``, ``{prefix}present`` and ``{prefix}rows`` over ``frame``.

    The frame's values are sorted once into a column; the MAD's deviations
    refer to the median column, so no expression is re-evaluated per element.
    NULLs are left out of the statistics; the counts let callers decide what a
    frame with gaps or too few rows means.
    """
    vals, med = f"{prefix}values", f"{prefix}median"
    out = df.withColumns({
        vals: F.array_sort(F.collect_list(x).over(frame)),
        f"{prefix}present": F.count(x).over(frame),
        f"{prefix}rows": F.count(F.lit(1)).over(frame),
    })
    out = out.withColumn(med, sorted_median(F.col(vals)))
    out = out.withColumn(f"{prefix}mad", array_median(F.transform(F.col(vals), lambda v: F.abs(v - F.col(med)))))
    return out.drop(vals)


# Scale that makes the MAD a consistent estimate of a normal standard deviation.
MAD_SCALE = 0.6745


def robust_z(x: Column, m: Column, mad: Column) -> Column:
    """``|x - m| / (mad / 0.6745)``; NULL when the MAD is 0 or missing."""
    return F.try_divide(F.abs(x - m), mad / F.lit(MAD_SCALE))


def minmax(x: Column, series: WindowSpec) -> Column:
    """``(x - min) / (max - min)`` over the whole series; 0 for a constant series."""
    lo, hi = F.min(x).over(series), F.max(x).over(series)
    return F.coalesce(F.try_divide(x - lo, hi - lo), F.lit(0.0))
