"""Column expressions shared by the pillar scores, marts and monitors.

All of them are plain ``Column`` builders, so they stay inside Spark's
generated code: no Python runs per row.  Weighted blends use exact decimal
arithmetic and half-up rounding, because a binary double can move a score
across a tier boundary (for example 49.9 instead of 50.0).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: ColumnOrName) -> Column:
    """ISO date or date-time text to ``timestamp_ntz``.

    A date gives midnight; ``T`` or a space may separate the time, which may
    carry a fraction.  NULL stays NULL.  Under ANSI mode any other text fails
    the job rather than silently becoming NULL.
    """
    return _col(c).cast("timestamp_ntz")


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Signed whole days between the dates of two times (``end - start``)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def shift_days(day: ColumnOrName, n: int) -> Column:
    """A date moved by ``n`` days (negative goes back)."""
    return F.date_add(F.to_date(_col(day)), n)


def band_score(value: ColumnOrName, bands: Sequence[tuple[str, float, int]],
               default: int, on_null: int | None = None) -> Column:
    """Map a value to a score through ordered thresholds; the first match wins.

    ``bands`` holds ``(op, bound, score)`` with ``op`` one of
    ``<=``, ``<``, ``>=``, ``>``, ``==``.  NULL gives ``on_null`` when set,
    otherwise it falls through to ``default``.
    """
    v = _col(value)
    ops = {"<=": lambda a, b: a <= b, "<": lambda a, b: a < b,
           ">=": lambda a, b: a >= b, ">": lambda a, b: a > b,
           "==": lambda a, b: a == b}
    expr = None
    if on_null is not None:
        expr = F.when(v.isNull(), F.lit(on_null))
    for op, bound, score in bands:
        cond = ops[op](v, F.lit(bound))
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    if expr is None:
        return F.lit(default).cast("int")
    return expr.otherwise(F.lit(default)).cast("int")


def category_score(value: ColumnOrName, mapping: Mapping[object, int], default: int) -> Column:
    """Exact, case-sensitive value to a score; anything else (NULL too) is ``default``."""
    v = _col(value)
    expr = None
    for key, score in mapping.items():
        cond = v == F.lit(key)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(default)).cast("int")


def penalty_score(penalties: Sequence[tuple[ColumnOrName, int]], base: int = 100) -> Column:
    """``max(0, base - sum(weight * count))``."""
    total = reduce(lambda acc, p: acc - _col(p[0]) * F.lit(p[1]), penalties, F.lit(base))
    return F.greatest(F.lit(0), total).cast("int")


def weighted_score(parts: Sequence[tuple[ColumnOrName, str]], scale: int = 1) -> Column:
    """Exact weighted sum rounded half up to ``scale`` places, as ``decimal(4, scale)``.

    Weights are decimal text (``"0.35"``) so that the blend never passes
    through a binary double.
    """
    terms = [_col(c).cast("decimal(10,4)") * F.lit(Decimal(w)) for c, w in parts]
    total = reduce(lambda a, b: a + b, terms)
    return F.round(total, scale).cast(f"decimal(4,{scale})")


def assign_tier(score: ColumnOrName, cuts: Sequence[tuple[float, str]], default: str) -> Column:
    """Inclusive lower bounds, highest first, to a label."""
    s = _col(score)
    expr = None
    for bound, label in cuts:
        cond = s >= F.lit(Decimal(str(bound)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def round_half_up(c: ColumnOrName, scale: int) -> Column:
    """Half-up rounding (``round``; never banker's ``bround``)."""
    return F.round(_col(c), scale)


def safe_percent(part: ColumnOrName, total: ColumnOrName, scale: int = 2) -> Column:
    """``100 * part / total`` rounded half up, exact; NULL when total is 0 or NULL."""
    p = _col(part).cast("decimal(20,0)")
    t = _col(total).cast("decimal(20,0)")
    pct = F.when(t == 0, F.lit(None)).otherwise(p * F.lit(Decimal(100)) / t)
    return F.round(pct, scale).cast(f"decimal(5,{scale})")


def plain_text(c: ColumnOrName) -> Column:
    """Text for comparing without regard to case and outer white space."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def cents(c: ColumnOrName) -> Column:
    """Money rounded half up to two places, exact from there on."""
    return _col(c).cast("decimal(18,2)")


def int_flag(c: ColumnOrName) -> Column:
    """0/1 integer flag to boolean by ``= 1``; other numbers are false, NULL stays NULL."""
    return _col(c) == F.lit(1)


def composite_key(cols: Iterable[ColumnOrName], sep: str = ".") -> Column:
    """Concatenate with a separator; NULL if any part is NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.concat(*parts)


def format_id(prefix: str, n: ColumnOrName, width: int) -> Column:
    """Prefix plus a zero-padded number that is never truncated; NULL stays NULL."""
    num = _col(n)
    return F.when(num.isNotNull(), F.format_string(f"{prefix}%0{width}d", num))


def fill_default(c: ColumnOrName, value: object) -> Column:
    return F.coalesce(_col(c), F.lit(value))


def clamp(c: ColumnOrName, lo: object | None = None, hi: object | None = None) -> Column:
    out = _col(c)
    if lo is not None:
        out = F.greatest(F.lit(lo), out)
    if hi is not None:
        out = F.least(F.lit(hi), out)
    return out
