"""Declarative pivot reports: filter, group, measure, having, pivot, slice, total, top-N.

A :class:`ReportSpec` describes a report; :func:`run_report` turns it into one
lazy Spark plan:

1. add time-grain columns and apply ``where`` (pushed to the scan by Catalyst);
2. one ``groupBy(slicers + rows + columns).agg(measures)`` -- partial
   aggregation runs before the shuffle, so a hot key costs one row per task;
3. ``having`` per cell;
4. the pivot as conditional aggregation over the (small) cell table, with
   fixed or discovered column values; with more values than a table can have
   columns, the report keeps one row per cell;
5. a total row per slice, summed over the kept row keys before the cut;
6. ``row_number`` per slice for the sort and the top-N cut. Spark plans the
   cut as a per-partition group limit before the window's shuffle.

The output is one DataFrame: slicer columns, row columns, metric columns,
``is_total`` and ``position`` (NULL on total rows). Totals carry NULL row keys.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.caller_aggregates import Steps, aggregate_by_steps, group_text
from tidewater.operators.ordering import with_group_position
from tidewater.sources.tables import work_root

_GRAINS = {
    "d": "day", "day": "day",
    "w": "week", "week": "week",
    "m": "month", "month": "month",
    "q": "quarter", "quarter": "quarter",
    "y": "year", "year": "year",
}

# Most values that are looked up from the data and become columns, as in Spark's own pivot.
MAX_PIVOT_VALUES = 10_000


@dataclass(frozen=True)
class Dimension:
    """A grouping column, optionally truncated to a time grain.

    With a grain, the key is the start of the day, week (Monday), month,
    quarter or year as a date; text that is not a date becomes NULL. The key is
    named ``alias``, else ``__{name}@{grain}__``.
    """

    name: str
    time_grain: str | None = None
    alias: str | None = None

    @property
    def grain(self) -> str | None:
        if self.time_grain is None:
            return None
        g = _GRAINS.get(self.time_grain.lower())
        if g is None:
            raise ValueError(f"unknown time grain {self.time_grain!r}")
        return g

    @property
    def key(self) -> str:
        if self.alias:
            return self.alias
        if self.time_grain is None:
            return self.name
        return f"__{self.name}@{self.time_grain}__"

    def column(self) -> Column:
        src = F.col(self.name)
        if self.grain is None:
            return src
        ts = src.try_cast(T.TimestampNTZType())
        return F.date_trunc(self.grain, ts).cast("date")


@dataclass(frozen=True)
class Measure:
    """A named aggregate. ``numeric`` measures take part in totals.

    With ``steps``, ``agg`` is a column of input values, which a caller's own
    Python functions aggregate (see :mod:`tidewater.operators.caller_aggregates`).
    """

    name: str
    agg: Column
    numeric: bool = True
    steps: Steps | None = None


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def total_of(name: str, expr) -> Measure:
    """Sum of present values; a group with none gives 0."""
    e = _c(expr)
    return Measure(name, F.coalesce(F.sum(e), F.lit(0).cast(T.LongType())))


def count_rows(name: str = "rows") -> Measure:
    return Measure(name, F.count(F.lit(1)))


def count_of(name: str, expr) -> Measure:
    """Count of present values."""
    return Measure(name, F.count(_c(expr)))


def mean_of(name: str, expr) -> Measure:
    return Measure(name, F.avg(_c(expr)))


def min_of(name: str, expr) -> Measure:
    return Measure(name, F.min(_c(expr)))


def max_of(name: str, expr) -> Measure:
    return Measure(name, F.max(_c(expr)))


def nunique_of(name: str, expr) -> Measure:
    """Exact distinct count in which a missing value counts as one more value."""
    return Measure(name, F.count_distinct(F.struct(_c(expr).alias("v"))))


def ratio_of_sums(name: str, numerator, denominator, fill: float = 0.0) -> Measure:
    """``sum(n) / sum(d)``; ``fill`` when the divisor sums to 0 or nothing."""
    n = F.coalesce(F.sum(_c(numerator)), F.lit(0)).cast("double")
    d = F.coalesce(F.sum(_c(denominator)), F.lit(0)).cast("double")
    return Measure(name, F.coalesce(F.try_divide(n, d), F.lit(float(fill))))


_ROW_AGGS: dict[str, Callable[[str, Column], Measure]] = {
    "sum": total_of,
    "mean": mean_of,
    "avg": mean_of,
    "min": min_of,
    "max": max_of,
    "count": count_of,
    "nunique": nunique_of,
}


def row_measure(name: str, expr, agg: str = "mean") -> Measure:
    """Evaluate ``expr`` per row, then aggregate with sum, mean, min, max, count or nunique."""
    if agg not in _ROW_AGGS:
        raise ValueError(f"unknown aggregate {agg!r}")
    return _ROW_AGGS[agg](name, _c(expr))


@dataclass(frozen=True)
class SortBy:
    """Sort on a metric or key name; descending unless ``ascending``."""

    name: str
    ascending: bool = False


def default_label(metric: str, values: Sequence[str]) -> str:
    """``metric / v1 / v2``, leaving out empty parts."""
    return " / ".join([metric] + [str(v) for v in values if v not in (None, "")])


@dataclass(frozen=True)
class ReportSpec:
    rows: Sequence[Dimension] = ()
    columns: Sequence[Dimension] = ()
    slicers: Sequence[Dimension] = ()
    metrics: Sequence[Measure] = ()
    where: Column | str | None = None
    having: Column | str | None = None
    sort_by: Sequence[SortBy] = ()
    topn: int | None = None
    limit: int | None = None
    totals: bool = False
    pivot_values: Sequence[tuple] | None = None
    long_form: bool = False
    pivot_label: Callable[[str, Sequence[str]], str] = field(default=default_label)


def sql_predicate(text: str) -> Column:
    """A filter given as Spark SQL text, with an optional leading WHERE or HAVING."""
    s = text.strip()
    head = s.split(None, 1)
    if head and head[0].upper() in ("WHERE", "HAVING"):
        s = head[1] if len(head) > 1 else ""
    if not s.strip():
        raise ValueError("empty filter text")
    return F.expr(s)


def _predicate(p: Column | str | None) -> Column | None:
    if p is None:
        return None
    if isinstance(p, str):
        return sql_predicate(p)
    return p


def _dims(ds: Sequence[Dimension | str]) -> list[Dimension]:
    return [d if isinstance(d, Dimension) else Dimension(d) for d in ds]


def aggregate_cells(df: DataFrame, spec: ReportSpec) -> DataFrame:
    """Grain columns, ``where``, one grouped aggregate and ``having``: the report's cells."""
    rows, cols, slicers = _dims(spec.rows), _dims(spec.columns), _dims(spec.slicers)
    dims = slicers + rows + cols
    grains = {d.key: d.column() for d in dims if d.grain is not None or d.key != d.name}
    base = df.withColumns(grains) if grains else df
    where = _predicate(spec.where)
    if where is not None:
        base = base.where(where)
    metrics = list(spec.metrics) or [count_rows("rows")]
    keys = [d.key for d in dims]
    builtin = [m for m in metrics if m.steps is None] or [count_rows("_rows")]
    cells = base.groupBy(*keys).agg(*[m.agg.alias(m.name) for m in builtin])
    own = {m.name: (m.agg, m.steps) for m in metrics if m.steps is not None}
    if own:
        cells = cells.withColumn("_group", group_text(keys)).join(aggregate_by_steps(base, keys, own), "_group")
    cells = cells.select(*keys, *[m.name for m in metrics])
    having = _predicate(spec.having)
    if having is not None:
        cells = cells.where(having)
    return cells


def _join_on_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join two aggregates of the same groups; NULL keys match each other."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def _pivot_values(cells: DataFrame, col_keys: list[str], spec: ReportSpec) -> list[tuple] | None:
    """The column values; None if the report is to keep one row per cell."""
    if spec.long_form:
        return None
    if spec.pivot_values is not None:
        return [tuple(v) if isinstance(v, (tuple, list)) else (v,) for v in spec.pivot_values]
    # Only the distinct labels come back to the driver, as with Spark's pivot.
    present = cells.where(functools.reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in col_keys]))
    labels = (present.select(*col_keys).distinct()
              .orderBy(*col_keys).limit(MAX_PIVOT_VALUES + 1).collect())
    return [tuple(r) for r in labels] if len(labels) <= MAX_PIVOT_VALUES else None


def _label_key(col_keys: list[str], value: tuple) -> Column:
    return functools.reduce(lambda a, b: a & b,
                            [F.col(k) == F.lit(v) for k, v in zip(col_keys, value)])


def _with_positions(table: DataFrame, slice_keys: list[str], order: list[Column], k: int | None) -> DataFrame:
    """``table`` with each row's ``position`` in its slice, cut after the first ``k``."""
    if order and k is not None:
        # A top-N cut: Spark keeps each task's first k rows per slice before the shuffle.
        w = Window.partitionBy(*slice_keys).orderBy(*order) if slice_keys else Window.orderBy(*order)
        return table.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    if order:
        # Every row is ranked: number them without sorting a whole slice in one task.
        return with_group_position(table, slice_keys, order)
    return table.withColumn("position", F.lit(None).cast("int"))


def _directed(target: Column, s: SortBy) -> Column:
    return target.asc_nulls_last() if s.ascending else target.desc_nulls_last()


def _long_report(cells: DataFrame, spec: ReportSpec, slice_keys: list[str], row_keys: list[str], col_keys: list[str],
                 metrics: Sequence[Measure], k: int | None) -> DataFrame:
    """The report with one row per cell: column values stay values of the columns ``col_keys``.

    Rows have the positions that they have in the wide form. A total row per
    slice and column value adds up the cells before the cut.
    """
    keys, names = slice_keys + row_keys, [m.name for m in metrics]
    present = cells.where(functools.reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in col_keys]))
    sorted_by = [s.name for s in spec.sort_by if s.name in names]
    unknown = {s.name for s in spec.sort_by} - set(names) - set(row_keys)
    if unknown:
        raise ValueError(f"unknown sort keys {sorted(unknown)}")
    first = present.agg(F.min(F.struct(*col_keys))).scalar() if sorted_by else None
    table = cells.groupBy(*keys).agg(F.count("*").alias("_n"), *[
        F.max(F.when(F.struct(*col_keys) == first, F.col(name))).alias(f"_by_{name}") for name in dict.fromkeys(sorted_by)])
    order = [_directed(F.col(f"_by_{s.name}" if s.name in names else s.name), s) for s in spec.sort_by]
    places = _with_positions(table, slice_keys, order + [F.col(c).asc_nulls_last() for c in row_keys], k).select(*keys, "position")
    out = slice_keys + row_keys + col_keys + names + ["is_total", "position"]
    result = _join_on_keys(present, places, keys).withColumn("is_total", F.lit(False)).select(*out)
    if spec.totals:
        kinds = {f.name: f.dataType for f in cells.schema}
        sums = [F.coalesce(F.sum(m.name), F.lit(0)).cast(kinds[m.name]).alias(m.name) if m.numeric
                else F.first(F.lit(None).cast(kinds[m.name])).alias(m.name) for m in metrics]
        totals = present.groupBy(*slice_keys, *col_keys).agg(*sums).withColumns(
            {c: F.lit(None).cast(kinds[c]) for c in row_keys} | {"is_total": F.lit(True), "position": F.lit(None).cast("int")})
        result = result.unionByName(totals.select(*out))
    return result


def run_report(df: DataFrame, spec: ReportSpec) -> DataFrame:
    """Run ``spec`` over ``df`` and return the shaped report as one DataFrame.

    Values of ``columns`` become columns of the result. With ``long_form``, or
    if more than ``MAX_PIVOT_VALUES`` values are found, they stay in rows: one
    row per cell, in which the column keys stand beside the row keys.
    """
    rows, cols, slicers = _dims(spec.rows), _dims(spec.columns), _dims(spec.slicers)
    row_keys = [d.key for d in rows]
    col_keys = [d.key for d in cols]
    slice_keys = [d.key for d in slicers]
    metrics = list(spec.metrics) or [count_rows("rows")]
    numeric = {m.name for m in metrics if m.numeric}
    cells = aggregate_cells(df, spec)
    if spec.totals or (col_keys and spec.sort_by):
        # The cells feed the ranked rows, the totals and the sort flags. Write
        # them once to the shared checkpoint folder, so the source is scanned
        # once and the later stages restart from the cells after a failure.
        work_root(df.sparkSession)
        cells = cells.checkpoint(eager=True)

    cut = [n for n in (spec.topn, spec.limit) if n is not None]
    k = min(cut) if cut else None
    metric_cols: list[str] = []
    sort_cols: dict[str, Column] = {}
    if col_keys:
        values = _pivot_values(cells, col_keys, spec)
        if values is None:
            return _long_report(cells, spec, slice_keys, row_keys, col_keys, metrics, k)
        labelled = [(m.name, v, spec.pivot_label(m.name, [str(x) for x in v]))
                    for m in sorted(metrics, key=lambda m: m.name) for v in values]
        aggs = [F.max(F.when(_label_key(col_keys, v), F.col(name))).alias(label)
                for name, v, label in labelled]
        table = cells.groupBy(*(slice_keys + row_keys)).agg(*aggs)
        metric_cols = [label for _, _, label in labelled]
        numeric_cols = [label for name, _, label in labelled if name in numeric]
        if spec.sort_by:
            # Pandas-style pivot: a sort on a metric name uses its first column
            # that holds any cell. Which values hold cells is one scalar
            # subquery (a struct of flags) that Spark evaluates once.
            present = cells.agg(F.struct(*[F.max(_label_key(col_keys, v).cast("int")).alias(f"has{i}")
                                           for i, v in enumerate(values)]).alias("p")).scalar()
            wanted = {sb.name for sb in spec.sort_by}
            for m in [m for m in metrics if m.name in wanted]:
                expr = None
                for i, v in enumerate(values):
                    label = spec.pivot_label(m.name, [str(x) for x in v])
                    cond = F.coalesce(present[f"has{i}"] == 1, F.lit(False))
                    expr = F.when(cond, F.col(label)) if expr is None else expr.when(cond, F.col(label))
                sort_cols[m.name] = expr
    else:
        table = cells
        metric_cols = [m.name for m in metrics]
        numeric_cols = [m.name for m in metrics if m.numeric]

    order: list[Column] = []
    for s in spec.sort_by:
        if s.name in metric_cols or s.name in row_keys:
            target = F.col(s.name)
        elif s.name in sort_cols:
            target = sort_cols[s.name]
        else:
            raise ValueError(f"unknown sort key {s.name!r}")
        order.append(_directed(target, s))
    order += [F.col(k).asc_nulls_last() for k in row_keys]

    details = _with_positions(table.withColumn("is_total", F.lit(False)), slice_keys, order, k)
    out_cols = slice_keys + row_keys + metric_cols + ["is_total", "position"]
    result = details.select(*out_cols)
    if spec.totals:
        sums = [F.coalesce(F.sum(c), F.lit(0)).cast(table.schema[c].dataType).alias(c)
                for c in numeric_cols]
        others = [F.lit(None).cast(table.schema[c].dataType).alias(c)
                  for c in metric_cols if c not in numeric_cols]
        grouped = table.groupBy(*slice_keys) if slice_keys else table.groupBy()
        totals = (grouped.agg(*sums) if sums else grouped.agg(F.count(F.lit(1)).alias("_n")))
        totals = totals.select(
            *slice_keys,
            *[F.lit(None).cast(table.schema[r].dataType).alias(r) for r in row_keys],
            *[F.col(c) for c in numeric_cols], *others,
            F.lit(True).alias("is_total"), F.lit(None).cast("int").alias("position"))
        result = result.unionByName(totals.select(*out_cols))
    return result


def single_slice(report: DataFrame, slicers: Sequence[str]) -> DataFrame:
    """The report itself when it holds exactly one slice; an error otherwise.

    Only the first two distinct slicer tuples are looked up.
    """
    n = report.select(*slicers).distinct().limit(2).count() if slicers else 1
    if n != 1:
        raise ValueError(f"expected exactly one slice, found {'none' if n == 0 else 'several'}")
    return report


# -- saved report definitions ----------------------------------------------------------

SPEC_KEYS = ("rows", "columns", "slicers", "metrics", "where", "having", "sort_by", "topn", "limit", "totals")


def _dim_from(d) -> Dimension:
    if isinstance(d, str):
        return Dimension(d)
    return Dimension(d["name"], d.get("time_grain"), d.get("alias"))


def measure_from_dict(m: dict) -> Measure:
    """A measure from its stored form; expressions are Spark SQL text.

    ``{"name", "agg": "sum"|"mean"|"min"|"max"|"count"|"nunique", "expr"}``,
    ``{"name", "agg": "rows"}`` or ``{"name", "agg": "ratio", "numerator", "denominator", "fill"}``.
    """
    agg = m.get("agg", "mean")
    if agg == "rows":
        return count_rows(m["name"])
    if agg == "ratio":
        return ratio_of_sums(m["name"], F.expr(m["numerator"]), F.expr(m["denominator"]), m.get("fill", 0.0))
    return row_measure(m["name"], F.expr(m["expr"]), agg)


def spec_from_dict(d: dict) -> ReportSpec:
    """A :class:`ReportSpec` from a stored definition with the ten top-level keys."""
    unknown = set(d) - set(SPEC_KEYS) - {"pivot_values"}
    if unknown:
        raise ValueError(f"unknown report keys: {sorted(unknown)}")
    pivot = d.get("pivot_values")
    return ReportSpec(
        rows=[_dim_from(x) for x in d.get("rows", [])],
        columns=[_dim_from(x) for x in d.get("columns", [])],
        slicers=[_dim_from(x) for x in d.get("slicers", [])],
        metrics=[measure_from_dict(m) for m in d.get("metrics", [])],
        where=d.get("where"),
        having=d.get("having"),
        sort_by=[SortBy(s["name"], s.get("ascending", False)) if isinstance(s, dict) else SortBy(s)
                 for s in d.get("sort_by", [])],
        topn=d.get("topn"),
        limit=d.get("limit"),
        totals=bool(d.get("totals", False)),
        pivot_values=[tuple(v) if isinstance(v, list) else (v,) for v in pivot] if pivot is not None else None,
    )


def run_saved_report(df: DataFrame, definition: str | dict) -> DataFrame:
    """Run a stored report definition (JSON text or dict) against ``df``."""
    import json

    d = json.loads(definition) if isinstance(definition, str) else definition
    return run_report(df, spec_from_dict(d))
