"""Evaluate expensive column expressions once per row.

Catalyst merges adjacent projections and may substitute a column's defining
expression wherever the column is used -- including inside the lambda of a
higher-order function, where it is then evaluated once per array element.
For regular-expression scans over whole pages that turns a linear job into
a quadratic one. Passing the values through a one-element ``explode`` puts a
``Generate`` between the projections, which Catalyst does not merge across,
so each expression is computed exactly once per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, keep: Sequence[str], columns: Mapping[str, Column]) -> DataFrame:
    """``df.select(*keep, *columns)``, with each of ``columns`` evaluated once per row."""
    packed = F.struct(*[c.alias(n) for n, c in columns.items()])
    return (df.select(*keep, F.explode(F.array(packed)).alias("_once"))
            .select(*keep, *[F.col(f"_once.{n}").alias(n) for n in columns]))
