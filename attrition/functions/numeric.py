"""Null- and NaN-safe numeric column helpers that stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int = 4) -> Column:
    """Round a double half-to-even on its binary value (as NumPy does)."""
    scale = float(10**digits)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def safe_div(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den, ``default`` when den is 0 or null."""
    q = F.try_divide(num.cast("double"), den.cast("double"))
    return q if default is None else F.coalesce(q, F.lit(default))


def parse_plain_number(c: str | Column, default: float = 0.0) -> Column:
    """Trim text and read it as a finite plain decimal; anything else is ``default``."""
    t = F.trim(col_(c))
    v = t.try_cast("double")
    ok = t.rlike(PLAIN_NUMBER) & v.isNotNull() & (F.abs(v) < F.lit(float("inf")))
    return F.when(ok, v).otherwise(F.lit(default))


def nan_to_null(c: str | Column) -> Column:
    x = col_(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def clip(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))
