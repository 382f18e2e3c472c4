"""Two-valued predicate and scalar helpers for report filters and measures.

Report predicates are two-valued: a comparison with a missing operand is
*false* (never NULL), so ``not_equal(x, 1)`` keeps rows where ``x`` is NULL and
``~p`` keeps rows where ``p`` could not be evaluated. Each helper guards its
operands with ``isNotNull()`` instead of wrapping the result in ``coalesce``:
the guarded form still pushes down to the Parquet scan.

Strings passed as *values* or *patterns* are literals; strings passed as the
left operand name columns.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(x: ColumnOrName) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _v(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def _present(*cols: Column) -> Column:
    return functools.reduce(lambda a, b: a & b, [c.isNotNull() for c in cols])


def compare(left: ColumnOrName, right, op: str) -> Column:
    """Two-valued comparison; ``op`` is one of ``eq ne gt ge lt le``.

    A missing operand makes every comparison false except ``ne``, which is the
    negation of ``eq`` and therefore true.
    """
    a, b = _c(left), _v(right)
    ops = {
        "eq": lambda: a == b,
        "gt": lambda: a > b,
        "ge": lambda: a >= b,
        "lt": lambda: a < b,
        "le": lambda: a <= b,
    }
    if op == "ne":
        return ~compare(left, right, "eq")
    if op not in ops:
        raise ValueError(f"unknown comparison {op!r}")
    return _present(a, b) & ops[op]()


def equal(left: ColumnOrName, right) -> Column:
    return compare(left, right, "eq")


def not_equal(left: ColumnOrName, right) -> Column:
    return compare(left, right, "ne")


def in_set(left: ColumnOrName, values: Iterable) -> Column:
    """Membership in a literal list; an empty list is false; a ``None`` entry matches NULL."""
    values = list(values)
    a = _c(left)
    plain = [v for v in values if v is not None]
    parts = []
    if plain:
        parts.append(a.isNotNull() & a.isin(plain))
    if len(plain) != len(values):
        parts.append(a.isNull())
    if not parts:
        return F.lit(False)
    return functools.reduce(lambda x, y: x | y, parts)


def between(left: ColumnOrName, low, high, inclusive: str = "both") -> Column:
    """Range test; ``inclusive`` is ``both``, ``left``, ``right`` or ``neither``."""
    lo_op = "ge" if inclusive in ("both", "left") else "gt"
    hi_op = "le" if inclusive in ("both", "right") else "lt"
    if inclusive not in ("both", "left", "right", "neither"):
        raise ValueError(f"unknown inclusive={inclusive!r}")
    return compare(left, low, lo_op) & compare(left, high, hi_op)


def is_missing(x: ColumnOrName, floating: bool = False) -> Column:
    """NULL test; for floating columns NaN also counts as missing."""
    c = _c(x)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def like(x: ColumnOrName, pattern, case_insensitive: bool = False) -> Column:
    """Whole-string ``%``/``_`` match with no escape character; NULL never matches.

    Backslashes in a literal pattern are doubled so they match themselves.
    """
    c = _c(x)
    if isinstance(pattern, str):
        p = F.lit(pattern.replace("\\", "\\\\"))
    else:
        p = F.replace(pattern, F.lit("\\"), F.lit("\\\\"))
    m = F.ilike(c, p) if case_insensitive else F.like(c, p)
    return _present(c, p) & m


def not_like(x: ColumnOrName, pattern, case_insensitive: bool = False) -> Column:
    return ~like(x, pattern, case_insensitive)


def contains(x: ColumnOrName, sub, case_insensitive: bool = False) -> Column:
    """LIKE ``%sub%``: wildcards inside ``sub`` stay active, as in the report language."""
    if isinstance(sub, str):
        return like(x, f"%{sub}%", case_insensitive)
    return like(x, F.concat(F.lit("%"), sub, F.lit("%")), case_insensitive)


def regex_match(x: ColumnOrName, pattern, flags: str | None = None, negate: bool = False) -> Column:
    """Unanchored (Java) regular-expression search; flag ``i`` ignores case."""
    c = _c(x)
    p = _v(pattern)
    if flags:
        if set(flags) - {"i"}:
            raise ValueError("only the 'i' flag is supported")
        p = F.concat(F.lit("(?iu)"), p)
    m = _present(c, p) & F.regexp_like(c, p)
    return ~m if negate else m


def all_of(preds: Sequence[Column]) -> Column:
    """AND of a list of predicates; an empty list keeps everything."""
    return functools.reduce(lambda a, b: a & b, preds, F.lit(True))


def safe_div(numerator: ColumnOrName, denominator: ColumnOrName, fill: float | None = 0.0) -> Column:
    """``n / d``, or ``fill`` when ``d`` is 0 or either side is missing."""
    q = F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))
    return q if fill is None else F.coalesce(q, F.lit(float(fill)))


def concat_text(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Both sides as text, joined; NULL when either side is missing."""
    return F.concat(_c(a).cast("string"), _c(b).cast("string"))
