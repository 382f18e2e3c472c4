"""Aggregates that a caller writes in Python, without gathering a group in one place.

Rows are dealt by group, and large partitions are split, so a group that holds a
third of all rows is spread over several tasks. Each task reduces the rows it has
to one small state per group; then the states of a group are merged. As rows of
a group lie together, the caller's functions run about once per group or batch,
however many groups there are.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Groups whose states a task holds before it hands them on.
HELD_GROUPS = 100_000


@dataclass(frozen=True)
class Steps:
    """``partial`` turns values into a state, ``merge`` joins two states, ``finish`` gives the result of type ``result``.

    States are plain Python objects. They should stay small however many values they stand for.
    """

    partial: Callable[[pd.Series], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    result: str = "double"


def group_text(keys: Sequence[str]) -> Column:
    """One text for each combination of key values; null is a value like others."""
    return F.to_json(F.struct(*keys), {"ignoreNullFields": "false"}) if keys else F.lit("")


def aggregate_by_steps(df: DataFrame, keys: Sequence[str], measures: dict[str, tuple[Column, Steps]]) -> DataFrame:
    """``_group`` (see :func:`group_text`) and one column for each of ``measures``, given as input column and steps."""
    names, steps = list(measures), [s for _, s in measures.values()]

    def packed(states: dict[str, list]) -> pd.DataFrame:
        return pd.DataFrame({"_group": list(states), "state": [pickle.dumps(s) for s in states.values()]}, dtype=object)

    def merged(one: list, other: list) -> list:
        return [s.merge(a, b) for s, a, b in zip(steps, one, other)]

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[str, list] = {}
        for rows in batches:
            for group, part in rows.groupby("_group", sort=False):
                found = [s.partial(part[name]) for name, s in zip(names, steps)]
                states[group] = merged(states[group], found) if group in states else found
            if len(states) > HELD_GROUPS:
                yield packed(states)
                states = {}
        yield packed(states)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["_group"], batch["state"]))
        done = []
        for group, states in groupby(rows, key=lambda row: row[0]):
            total = pickle.loads(next(states)[1])
            for _, state in states:
                total = merged(total, pickle.loads(state))
            done.append((group, *[s.finish(t) for s, t in zip(steps, total)]))
            if len(done) == 10_000:
                yield pd.DataFrame(done, columns=["_group", *names], dtype=object)
                done = []
        yield pd.DataFrame(done, columns=["_group", *names], dtype=object)

    values = [value.alias(name) for name, (value, _) in measures.items()]
    dealt = df.select(group_text(keys).alias("_group"), *values).hint("rebalance", "_group").sortWithinPartitions("_group")
    states = dealt.mapInPandas(reduce, "_group string, state binary")
    columns = ", ".join(f"`{name}` {s.result}" for name, s in zip(names, steps))
    return states.repartition("_group").sortWithinPartitions("_group").mapInPandas(finish, f"_group string, {columns}")
