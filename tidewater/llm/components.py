"""Links between rows of large groups, found within tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Merger:
    """Groups of array positions, joined by pairs; ``parent`` leads to each group's smallest position."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.parent[a], self.parent[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))
            while True:
                up = self.parent[self.parent]
                if (up == self.parent).all():
                    break
                self.parent = up


def deal_groups(rows: DataFrame, keys: Sequence[str], member: str, group_rows: int) -> DataFrame:
    """Sort ``rows`` into tasks so that any two rows with equal ``keys`` meet in a task, under one value of ``group``.

    A group above ``group_rows`` is dealt to parts by the hash of ``member``,
    and each pair of its parts becomes a group of its own. So no task gets more
    than about twice ``group_rows`` rows of a group, and no pair is missed.
    """
    large = (rows.groupBy(*keys).count().where(F.col("count") > group_rows)
             .select(*keys, F.ceil(F.col("count") / group_rows).cast("int").alias("_parts")))
    part = F.pmod(F.xxhash64(member), F.col("_parts")).cast("int")
    pair = F.array_sort(F.array("_part", "_other"))
    return (rows.join(large, list(keys), "left").withColumn("_parts", F.coalesce("_parts", F.lit(1))).withColumn("_part", part)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
            .select(F.xxhash64(*keys, pair).alias("group"), *[c for c in rows.columns if c not in keys])
            .repartition("group").sortWithinPartitions("group"))


def whole_groups(batches: Iterator[pa.RecordBatch], least_rows: int) -> Iterator[pa.Table]:
    """Tables of about ``least_rows`` rows from batches sorted by their first column, which never end inside a group."""
    kept, rows = [], 0
    for batch in batches:
        kept.append(batch)
        rows += batch.num_rows
        if rows >= least_rows:
            table = pa.Table.from_batches(kept)
            keys = table.column(0).to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if last:
                yield table.slice(0, last)
            kept, rows = table.slice(last).to_batches(), len(keys) - last
    if rows:
        yield pa.Table.from_batches(kept)
